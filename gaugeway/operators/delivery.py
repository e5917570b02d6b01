"""Fan out a gateway's frames to its subscribers, and evict slow subscribers.

A session covers ``start_at <= arrived_at < end_at``. That range join is rewritten as an equi-join
on gateway and quota window, which also reduces skew: a hot gateway gets one join key per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from gaugeway.functions.timestamps import END_OF_TIME, MINUTE, period, period_start
from gaugeway.operators.ordered import with_running_aggregates
from gaugeway.operators.quota import GATEWAY_WINDOW_KEYS, arrival_order, with_window
from gaugeway.operators.sessions import SUBSCRIBER_KEYS
from gaugeway.operators.skew import range_block_id, lookup_join, rare_join, split_join
from gaugeway.session import materialize, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings

_WINDOWS_PER_CHUNK = 4096
_SLOTS_PER_BLOCK = 16


def route_to_gateways(readings: DataFrame, ingestors: DataFrame) -> DataFrame:
    """Add the ``gateway_id`` that each reading's ingestor forwards to, or null if there is none."""
    return readings.join(
        ingestors.select("ingestor_id", "gateway_id"), "ingestor_id", "left"
    )


def explode_session_windows(
    sessions: DataFrame, traffic: DataFrame, window_micros: int
) -> DataFrame:
    """Explode each session into one row per overlapping ``window_start`` in the ``traffic`` range.

    Clipping to the time range of the gateway's traffic bounds open sessions, and keeps a
    micro-batch from expanding the whole history.
    """
    traffic_bounds = traffic.groupBy("gateway_id").agg(
        expr("min(window_start) AS _first"), expr("max(window_start) AS _last")
    )
    clipped_bounds = {
        "_first": period("greatest(start_at, _first)", window_micros),
        "_last": period("least(end_at, _last)", window_micros),
    }
    chunks = f"explode(sequence(_first, _last, {_WINDOWS_PER_CHUNK}))"
    windows = (
        f"explode(sequence(_chunk, least(_chunk + {_WINDOWS_PER_CHUNK - 1}, _last)))"
    )
    return (
        split_join(sessions, traffic_bounds, ["gateway_id"])
        .withColumns(clipped_bounds)
        .filter("_first <= _last")
        .selectExpr("*", f"{chunks} AS _chunk")
        .selectExpr("*", f"{windows} AS _window")
        .selectExpr(
            *sessions.columns,
            f"timestamp_micros(_window * {window_micros}) AS window_start",
        )
    )


def fan_out(
    frames: DataFrame, sessions: DataFrame, bucket_micros: int = MINUTE
) -> DataFrame:
    """Join each frame to every ``subscriber_id`` connected to its gateway when it arrived.

    No quota applies, so the join's ``bucket_micros`` can be longer than a quota window.
    For streaming input, call this once per micro-batch.
    """
    windowed = frames.withColumn(
        "window_start", period_start("arrived_at", bucket_micros)
    )
    intervals = sessions.select(*SUBSCRIBER_KEYS, "start_at", "end_at")
    session_windows = explode_session_windows(intervals, windowed, bucket_micros)
    return (
        windowed.join(session_windows, GATEWAY_WINDOW_KEYS)
        .filter("start_at <= arrived_at AND (end_at IS NULL OR arrived_at < end_at)")
        .select("subscriber_id", *frames.columns)
    )


def plan_deliveries(
    admitted: DataFrame,
    sessions: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
    history: tuple[DataFrame, DataFrame] | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Compute which of the requests ``admitted`` by the hub each session receives per window.

    A session is ``offered`` consecutive slots starting at ``first_slot`` and receives the first
    ``delivered`` of them, after ``frames_before`` earlier frames. ``evicted`` marks the window in
    which it exceeds its capacity. Individual requests are not joined to sessions here, and the
    gateway's quota bounds the size of each window's array of arrival times.

    Streaming callers pass ``delivered`` and ``evicted`` from earlier batches as ``history``: one
    table by session, and one by session and window. To save a scan of ``admitted``, pass as
    ``traffic`` a smaller table that covers all of its gateways and windows.
    """
    window_arrivals = admitted.groupBy(GATEWAY_WINDOW_KEYS).agg(
        expr("collect_list(arrived_at) AS _times")
    )
    intervals = sessions.select(*SUBSCRIBER_KEYS, "start_at", "end_at")
    session_windows = explode_session_windows(
        intervals, admitted if traffic is None else traffic, settings.window
    )
    if history is None:
        session_windows = session_windows.selectExpr(
            "*", "0L AS _received", "0L AS _used"
        )
    else:
        session_windows = _apply_delivery_history(session_windows, *history)

    count_before_start = (
        "if(start_at <= window_start, 0, size(filter(_times, t -> t < start_at)))"
    )
    ends_in_window = (
        f"unix_micros(end_at) < unix_micros(window_start) + {settings.window}"
    )
    count_before_end = (
        f"size(if({ends_in_window}, filter(_times, t -> t < end_at), _times))"
    )
    remaining_capacity = settings.subscriber_capacity - col("_used")
    offers = (
        split_join(session_windows, window_arrivals, GATEWAY_WINDOW_KEYS)
        .withColumns(
            {"_skipped": expr(count_before_start), "_room": remaining_capacity}
        )
        .selectExpr(
            "* EXCEPT (_times)", f"bigint({count_before_end} - _skipped) AS offered"
        )
    )
    # This sorts only one row per session and window, regardless of how many frames are offered.
    over_preceding = (
        "OVER (PARTITION BY gateway_id, subscriber_id ORDER BY window_start "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return offers.selectExpr(
        "*",
        f"count_if(offered > _room) {over_preceding} = 0 AS _connected",
        f"_received + coalesce(sum(offered) {over_preceding}, 0) AS frames_before",
    ).selectExpr(
        *SUBSCRIBER_KEYS,
        "window_start",
        "_skipped + 1 AS first_slot",
        "offered",
        "if(_connected, least(offered, _room), 0) AS delivered",
        "_connected AND offered > _room AS evicted",
        "frames_before",
    )


def _apply_delivery_history(
    session_windows: DataFrame, session_totals: DataFrame, window_totals: DataFrame
) -> DataFrame:
    """Drop evicted sessions, and add prior delivery counts per session and per window."""
    per_session = session_totals.selectExpr(
        *SUBSCRIBER_KEYS, "delivered AS _received", "evicted AS _gone"
    )
    per_window = window_totals.selectExpr(
        *SUBSCRIBER_KEYS, "window_start", "delivered AS _used"
    )
    return (
        session_windows.join(per_session, SUBSCRIBER_KEYS, "left")
        .filter("_gone IS NOT TRUE")
        .join(per_window, [*SUBSCRIBER_KEYS, "window_start"], "left")
        .fillna(0, ["_received", "_used"])
    )


def fan_out_requests(admitted: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per request and receiving ``subscriber_id``, with that feed's ``frame_no``.

    Sessions and requests are joined on blocks of slots, so rows fan out only after the shuffle and
    a hot window is still spread over several tasks.
    """
    slot_ranges = plan.filter("delivered > 0").selectExpr(
        *SUBSCRIBER_KEYS,
        "window_start",
        "first_slot AS _first",
        "first_slot + delivered - 1 AS _last",
        "frames_before - first_slot + 1 AS _offset",
    )
    blocks = expr(
        f"sequence(_first div {_SLOTS_PER_BLOCK}, _last div {_SLOTS_PER_BLOCK})"
    )
    return (
        admitted.withColumn("_block", expr(f"slot div {_SLOTS_PER_BLOCK}"))
        .join(
            slot_ranges.withColumn("_block", explode(blocks)),
            [*GATEWAY_WINDOW_KEYS, "_block"],
        )
        .filter("slot BETWEEN _first AND _last")
        .withColumn("frame_no", expr("_offset + slot"))
        .drop("slot", "_block", "_first", "_last", "_offset")
    )


def count_receivers(admitted: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``deliveries``, the number of sessions that receive each request, without fanning out."""
    boundaries = (
        "stack(2, first_slot, 1L, first_slot + int(delivered), -1L) AS (slot, _change)"
    )
    deltas = (
        plan.filter("delivered > 0")
        .selectExpr(*GATEWAY_WINDOW_KEYS, boundaries)
        .groupBy(*GATEWAY_WINDOW_KEYS, "slot")
        .agg(expr("sum(_change) AS _change"))
    )
    receiver_count = F.sum("_change").over(
        Window.partitionBy(GATEWAY_WINDOW_KEYS).orderBy("slot")
    )
    return (
        admitted.unionByName(deltas, allowMissingColumns=True)
        .withColumn("deliveries", coalesce(receiver_count, lit(0)))
        .filter("_change IS NULL")
        .drop("_change")
    )


def with_request_position(
    requests: DataFrame, events: DataFrame, block_id: Column | None = None
) -> DataFrame:
    """Union requests with other gateway ``events``, and add ``position`` to both.

    Events have an ``arrived_at`` but no ``seq``. A request's position is its row number in the
    gateway's arrival order; an event's is the number of requests strictly before it. Subtracting
    two events' positions counts the requests between them. An optional ``count`` column weights
    each request row. See ``with_running_aggregates`` for ``block_id``.
    """
    weight = "count" if "count" in requests.columns else "int(seq IS NOT NULL)"
    return with_running_aggregates(
        requests.unionByName(events, allowMissingColumns=True),
        ["gateway_id"],
        arrival_order(requests),
        (
            range_block_id(requests, arrival_order(requests))
            if block_id is None
            else block_id
        ),
        sums={"position": expr(weight)},
    )


def session_boundary_events(sessions: DataFrame) -> DataFrame:
    """Return a start event (``change`` = 1) and an end event (``change`` = -1) per session."""
    boundaries = f"stack(2, start_at, 1, coalesce(end_at, {END_OF_TIME}), -1) AS (arrived_at, change)"
    return sessions.selectExpr("* EXCEPT (start_at, end_at)", boundaries)


def evict_slow_subscribers(
    requests: DataFrame, sessions: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each session's offered, delivered and lost requests when no gateway quota applies.

    The first request that exceeds a subscriber's capacity within one window evicts it permanently.
    Requests per window are unbounded here, so results are derived from arrival-order positions.
    """
    capacity = settings.subscriber_capacity
    positioned = _with_position_where_needed(requests, sessions, settings)
    arrivals = positioned.filter("seq IS NOT NULL")
    offer_ranges = (
        positioned.filter("seq IS NULL")
        .groupBy(SUBSCRIBER_KEYS)
        .agg(
            expr("min(arrived_at) AS start_at"),
            expr("max(arrived_at) AS end_at"),
            expr("min(position) + 1 AS first_offer"),
            expr("max(position) AS last_offer"),
        )
    )
    bursts = (
        with_window(arrivals, settings)
        .groupBy(GATEWAY_WINDOW_KEYS)
        .agg(expr("min(position) AS burst_start"), expr("max(position) AS burst_end"))
        .filter(f"burst_start + {capacity} <= burst_end")
    )
    overflows = (
        split_join(
            explode_session_windows(offer_ranges, bursts, settings.window),
            bursts,
            GATEWAY_WINDOW_KEYS,
        )
        .selectExpr("*", f"greatest(first_offer, burst_start) + {capacity} AS position")
        .filter("position <= least(last_offer, burst_end)")
        .groupBy(SUBSCRIBER_KEYS)
        .agg(expr("min(position) AS position"))
    )
    evictions = rare_join(
        arrivals.drop("subscriber_id"), overflows, ["gateway_id", "position"], "inner"
    )
    return offer_ranges.join(evictions, SUBSCRIBER_KEYS, "left").selectExpr(
        *SUBSCRIBER_KEYS,
        "last_offer + 1 - first_offer AS offered",
        "coalesce(position, last_offer + 1) - first_offer AS delivered",
        "coalesce(last_offer + 1 - position, 0) AS lost",
        "seq AS evicted_seq",
        "arrived_at AS evicted_at",
    )


def _with_position_where_needed(
    requests: DataFrame, sessions: DataFrame, settings: RelaySettings
) -> DataFrame:
    """Add ``position`` to session boundary events and requests, pre-aggregating where possible.

    A window that contains no session boundary and cannot overflow is reduced to a single count row.
    """
    order = arrival_order(requests)
    windowed = with_window(requests.select("gateway_id", *order), settings)
    boundaries, window_counts, block_id = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            session_boundary_events(
                sessions.select(*SUBSCRIBER_KEYS, "start_at", "end_at")
            )
        ),
        lambda: materialize(windowed.groupBy(GATEWAY_WINDOW_KEYS).count()),
        lambda: range_block_id(requests, order),
    )
    over_capacity = window_counts.filter(
        f"count > {settings.subscriber_capacity}"
    ).select(GATEWAY_WINDOW_KEYS)
    detail_windows = over_capacity.union(
        with_window(boundaries, settings).select(GATEWAY_WINDOW_KEYS)
    ).distinct()
    detail_rows = lookup_join(
        windowed, detail_windows, GATEWAY_WINDOW_KEYS, "semi"
    ).withColumn("count", lit(1))
    summary_rows = window_counts.join(
        detail_windows, GATEWAY_WINDOW_KEYS, "anti"
    ).selectExpr("*", "window_start AS arrived_at", "0L AS seq")
    return materialize(
        with_request_position(
            detail_rows.unionByName(summary_rows, True), boundaries, block_id
        )
    )
