"""Reports on subscriber activity and message delivery per gateway."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from gaugeway.functions.timestamps import (
    HOUR,
    MINUTE,
    elapsed_micros,
    period,
    period_start,
)
from gaugeway.operators.delivery import (
    with_request_position,
    plan_deliveries,
    session_boundary_events,
)
from gaugeway.operators.ordered import with_running_aggregates, group_consecutive_runs
from gaugeway.operators.quota import GATEWAY_WINDOW_KEYS, shed_hub_load
from gaugeway.operators.sessions import SUBSCRIBER_KEYS, sessions_by_timeout
from gaugeway.operators.skew import range_block_id
from gaugeway.session import materialize
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings

_ARRIVAL_COLUMNS = ["gateway_id", "arrived_at", "seq"]
_SLICE_DURATION = 10 * MINUTE


def delivery_rate(
    requests: DataFrame, sessions: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute delivery metrics per gateway and hour after load shedding, fan-out and eviction."""
    settings.require_hourly_windows()
    flagged = materialize(
        shed_hub_load(requests.select(_ARRIVAL_COLUMNS), settings).drop("seq")
    )
    delivery_plan = plan_deliveries(flagged.filter("passed"), sessions, settings)

    # Count requests delivered at least once as the union of a window's session slot ranges.
    slot_window = Window.partitionBy(GATEWAY_WINDOW_KEYS).orderBy("first_slot")
    end_slot = expr("first_slot + delivered")
    prev_max_end = F.max(end_slot).over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_slots = greatest(end_slot - greatest("first_slot", prev_max_end), lit(0))
    deliveries = delivery_plan.withColumns(
        {"heard": new_slots, "evictions": expr("int(evicted)")}
    )

    count_cols = ("requests", "passed", "heard", "offered", "delivered", "evictions")
    return (
        flagged.selectExpr(
            *GATEWAY_WINDOW_KEYS, "1 AS requests", "int(passed) AS passed"
        )
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("gateway_id", period_start("window_start", HOUR).alias("hour_start"))
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .selectExpr("*", "try_divide(delivered, offered) AS delivery_rate")
    )


def unheard_spans(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find runs of consecutive requests that arrived while their gateway had no subscribers."""
    boundaries = session_boundary_events(
        sessions.select("gateway_id", "start_at", "end_at")
    )
    order_cols = ["arrived_at", "seq"]
    block_id = range_block_id(requests, order_cols)
    timeline = with_running_aggregates(
        requests.select(_ARRIVAL_COLUMNS).unionByName(
            boundaries, allowMissingColumns=True
        ),
        ["gateway_id"],
        order_cols,
        block_id,
        sums={"listeners": col("change")},
    )
    flagged = timeline.filter("seq IS NOT NULL").selectExpr(
        *_ARRIVAL_COLUMNS, "listeners = 0 AS unheard"
    )
    return (
        group_consecutive_runs(flagged, ["gateway_id"], order_cols, block_id, "unheard")
        .filter("unheard")
        .selectExpr(
            "gateway_id",
            "first.seq AS first_seq",
            "first.arrived_at AS first_at",
            "last.seq AS last_seq",
            "last.arrived_at AS last_at",
            "size AS requests",
        )
    )


def peak_subscribers(sessions: DataFrame) -> DataFrame:
    """Compute session count, peak concurrency and total connected time per gateway and hour.

    Sessions are split at ten-minute boundaries so the sweep line can process each gateway's time
    slices independently.
    """
    session_slices = (
        sessions.filter("start_at < end_at")
        .selectExpr(
            "gateway_id", "unix_micros(start_at) AS start", "unix_micros(end_at) AS end"
        )
        .withColumn(
            "first_slice",
            period("timestamp_micros(start)", _SLICE_DURATION) * _SLICE_DURATION,
        )
        .selectExpr(
            "*", f"explode(sequence(first_slice, end - 1, {_SLICE_DURATION})) AS slice"
        )
    )
    boundaries_sql = f"""stack(2, greatest(start, slice), 1, slice = first_slice OR pmod(slice, {HOUR}) = 0,
        least(end, slice + {_SLICE_DURATION}), -1, false) AS (instant, change, enters_hour)"""
    sweep_window = Window.partitionBy("gateway_id", "slice").orderBy("instant")
    return (
        session_slices.selectExpr("gateway_id", "slice", boundaries_sql)
        .groupBy("gateway_id", "slice", "instant")
        .agg(expr("sum(change) AS change"), expr("count_if(enters_hour) AS entering"))
        .withColumn("connected", F.sum("change").over(sweep_window))
        .groupBy(
            "gateway_id",
            period_start("timestamp_micros(slice)", HOUR).alias("hour_start"),
        )
        .agg(
            expr("sum(entering) AS sessions"),
            expr("max(connected) AS peak"),
            expr(
                "timestamp_micros(max_by(instant, struct(connected, -instant))) AS peak_at"
            ),
            expr("sum(change * (slice - instant)) AS connected_us"),
        )
    )


def subscriber_catch_up(
    requests: DataFrame, actions: DataFrame, backlog: int = 10
) -> DataFrame:
    """Return the last ``backlog`` requests on each subscriber's gateway before it registered."""
    registrations = (
        actions.filter("action = 'register'")
        .groupBy(SUBSCRIBER_KEYS)
        .agg(expr("min(action_at) AS arrived_at"))
    )
    timeline = materialize(
        with_request_position(
            requests.select(*_ARRIVAL_COLUMNS, "sensor"), registrations
        )
    )
    backlog_positions = (
        timeline.filter("seq IS NULL")
        .selectExpr("*", f"explode(sequence(1, {backlog})) AS recency")
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "recency",
            "arrived_at AS start_at",
            "position + 1 - recency AS position",
        )
    )
    arrivals = timeline.filter("seq IS NOT NULL").drop("subscriber_id")
    age_us = elapsed_micros("arrived_at", "start_at").alias("age_us")
    return backlog_positions.join(arrivals, ["gateway_id", "position"]).select(
        *SUBSCRIBER_KEYS, "recency", "seq", "sensor", age_us
    )


def heartbeat_timeout_sweep(
    requests: DataFrame, actions: DataFrame, timeouts: Sequence[int] = (30, 60, 120, 0)
) -> DataFrame:
    """Count timed-out sessions and offered frames per gateway and timeout (0 disables it)."""
    boundaries = session_boundary_events(
        sessions_by_timeout(actions, timeouts).drop("subscriber_id")
    )
    return (
        with_request_position(
            requests.select(_ARRIVAL_COLUMNS), materialize(boundaries)
        )
        .filter("seq IS NULL")
        .groupBy("gateway_id", "timeout_s")
        .agg(
            expr("count_if(change > 0) AS sessions"),
            expr("count_if(change > 0 AND end_reason = 'timeout') AS timed_out"),
            expr("count_if(change > 0 AND end_reason IS NULL) AS still_open"),
            expr("sum(-change * position) AS offered"),
        )
    )
