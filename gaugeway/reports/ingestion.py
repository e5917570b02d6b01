"""Reports on ingestor load, dropped readings and the effect of alternative quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeway.functions.timestamps import HOUR, period, period_start, shift_timestamp
from gaugeway.functions.topics import topic_matches
from gaugeway.operators.decode import ERRORS, decode_readings, valid_readings
from gaugeway.operators.ordered import with_running_aggregates
from gaugeway.operators.quota import (
    INGESTOR_WINDOW_KEYS,
    split_load,
    assign_slots,
    window_loads,
    with_window,
)
from gaugeway.operators.skew import split_join
from gaugeway.session import materialize
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings


def ingest_counters(
    messages: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return processed and dropped totals per ingestor, plus a grand total row with a null id."""
    loads = window_loads(valid_readings(messages, settings), ingestors, settings)
    ingestor_ids = messages.select("ingestor_id").union(ingestors.select("ingestor_id"))
    # A rollup of empty input has no grand total row, but that row must always be present.
    ids_with_total = ingestor_ids.union(
        messages.sparkSession.sql("SELECT bigint(NULL)")
    )
    totals = (
        loads.unionByName(ids_with_total, allowMissingColumns=True)
        .withColumn("ingestor_id", expr("explode(array(ingestor_id, NULL))"))
        .groupBy("ingestor_id")
        .agg(expr("sum(processed) AS processed"), expr("sum(dropped) AS dropped"))
        .fillna(0, ["processed", "dropped"])
    )
    return totals.selectExpr(
        "*", "try_divide(dropped, processed + dropped) AS drop_share"
    )


def status_report(
    readings: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return quota usage, running counters and a status line per ingestor and non-empty window."""
    return status_lines(
        materialize(window_loads(readings, ingestors, settings).drop("readings"))
    )


def status_lines(loads: DataFrame) -> DataFrame:
    """Build the ``status_report`` from materialized ``window_loads`` output.

    Running totals use hourly blocks, since an hour of windows fits in a single task.
    """
    running_totals = with_running_aggregates(
        loads.withColumn("used", col("processed")),
        ["ingestor_id"],
        ["window_start"],
        period("window_start", HOUR),
        sums={"processed": col("processed"), "dropped": col("dropped")},
    )
    # format_number rounds ties to even, as the services' own logs do; "%.1f" would round them up.
    line_sql = """concat('QUEUE ', used, '/', capacity, ' (', format_number(percent, 1), '%)',
        ' processed=', processed, ' dropped=', dropped)"""
    return running_totals.selectExpr(
        *INGESTOR_WINDOW_KEYS,
        "used",
        "capacity",
        "used / capacity * 100 AS percent",
        "processed",
        "dropped",
    ).withColumn("line", expr(line_sql))


def ingest_funnel(
    messages: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count off-topic, rejected (by error type), dropped and processed messages per hour."""
    settings.require_hourly_windows()
    tagged = messages.withColumns(
        {
            "payload_bytes": expr("coalesce(length(payload), 0)"),
            "subscribed": topic_matches(col("topic"), settings.topic_pattern),
        }
    )
    agg_exprs = {
        "received": "count(*)",
        "payload_bytes": "sum(payload_bytes)",
        "off_topic": "count_if(NOT subscribed)",
        **{error: f"count_if(subscribed AND error = '{error}')" for error in ERRORS},
    }
    window_counts = (
        with_window(decode_readings(tagged), settings)
        .groupBy(INGESTOR_WINDOW_KEYS)
        .agg(
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()),
            expr("count_if(subscribed AND error IS NULL) AS readings"),
        )
    )
    return (
        split_load(window_counts, ingestors, settings)
        .groupBy(period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in (*agg_exprs, "dropped", "processed")
            ),
            expr("count(DISTINCT ingestor_id) AS active_ingestors"),
        )
    )


def overload_episodes(
    readings: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each run of consecutive overloaded windows with its drop count and busiest sensor."""
    windowed = materialize(
        with_window(readings, settings).select(*INGESTOR_WINDOW_KEYS, "sensor")
    )
    # Gaps and islands: window index minus row number is constant across consecutive windows. This
    # sorts only one row per overloaded window, regardless of an ingestor's reading count.
    row_number = F.row_number().over(
        Window.partitionBy("ingestor_id").orderBy("window_start")
    )
    over_episode = "OVER (PARTITION BY ingestor_id, _episode)"
    episodes = (
        _overloaded_windows(windowed, ingestors, settings)
        .withColumn("_episode", period("window_start", settings.window) - row_number)
        .withColumn("window_end", shift_timestamp("window_start", settings.window))
        .selectExpr(
            *INGESTOR_WINDOW_KEYS,
            f"min(window_start) {over_episode} AS start_at",
            f"max(window_end) {over_episode} AS end_at",
            f"sum(processed) {over_episode} AS processed",
            f"sum(dropped) {over_episode} AS dropped",
        )
    )
    episode_cols = ["ingestor_id", "start_at", "end_at", "processed", "dropped"]
    return (
        split_join(windowed, episodes, INGESTOR_WINDOW_KEYS)
        .groupBy(*episode_cols, "sensor")
        .agg(expr("count(*) AS readings"))
        .groupBy(episode_cols)
        .agg(
            expr("min_by(sensor, struct(-readings, sensor)) AS top_sensor"),
            expr("max(readings) AS top_readings"),
        )
    )


def queue_sizing(
    readings: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
    max_loss_percent: int = 1,
) -> DataFrame:
    """Find the minimum capacity per ingestor that would have dropped at most ``max_loss_percent``.

    At capacity c, any k windows with s readings in total drop at least ``s - k * c``, with equality
    for the set of windows that exceed c. The required capacity is therefore the largest lower bound
    given by the k busiest windows, over all k. This needs only a histogram of window sizes rather
    than a search.
    """
    partition_clause = "PARTITION BY ingestor_id"
    histogram = (
        window_loads(readings, ingestors, settings)
        .groupBy("ingestor_id", "capacity", col("readings").alias("n"))
        .agg(expr("count(*) AS windows"))
        .selectExpr(
            "*",
            f"sum(windows) OVER ({partition_clause} ORDER BY n DESC) AS k",
            f"sum(n * windows) OVER ({partition_clause} ORDER BY n DESC) AS s",
            f"sum(n * windows) OVER ({partition_clause}) AS readings",
        )
    )
    bound_sql = f"(s - readings * {max_loss_percent} div 100 + k - 1) div k"
    return (
        histogram.selectExpr(
            "*", f"greatest(max({bound_sql}) OVER ({partition_clause}), 1) AS needed"
        )
        .groupBy("ingestor_id", "readings")
        .agg(
            expr("max(n) AS peak"),
            expr("max(capacity) AS capacity"),
            expr("sum(greatest(n - capacity, 0) * windows) AS dropped_now"),
            expr("max(needed) AS needed"),
            expr("sum(greatest(n - needed, 0) * windows) AS dropped_then"),
        )
    )


def fair_share_quota(
    readings: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare FIFO (``first_come``) and round-robin (``fair``) admissions per ingestor and sensor.

    The policies differ only in overloaded windows, so only those are ranked.
    """
    order_cols = ["arrived_at", "seq"]
    capacity = col("capacity")
    windowed = materialize(
        with_window(readings, settings).select(
            *INGESTOR_WINDOW_KEYS, "sensor", *order_cols
        )
    )
    overloaded = _overloaded_windows(windowed, ingestors, settings)
    ranked = split_join(
        windowed,
        overloaded.select(*INGESTOR_WINDOW_KEYS, "capacity"),
        INGESTOR_WINDOW_KEYS,
    )
    ranked = assign_slots(
        ranked, INGESTOR_WINDOW_KEYS, order_cols, capacity, "first_slot"
    )
    ranked = assign_slots(
        ranked, [*INGESTOR_WINDOW_KEYS, "sensor"], order_cols, capacity, "turn"
    )
    ranked = ranked.withColumn("turn", expr("coalesce(turn, capacity + 1)"))
    ranked = assign_slots(
        ranked, INGESTOR_WINDOW_KEYS, ["turn", *order_cols], capacity, "fair_slot"
    )

    group_keys = ["ingestor_id", "sensor"]
    sent = windowed.selectExpr(
        *group_keys, "1 AS readings", "1 AS first_come", "1 AS fair"
    )
    drops = ranked.selectExpr(
        *group_keys, "0", "-int(first_slot IS NULL)", "-int(fair_slot IS NULL)"
    )
    agg_exprs = [
        expr(f"sum({name}) AS {name}") for name in ("readings", "first_come", "fair")
    ]
    return sent.union(drops).groupBy(group_keys).agg(*agg_exprs)


def _overloaded_windows(
    windowed: DataFrame, ingestors: DataFrame, settings: RelaySettings
) -> DataFrame:
    counts = windowed.groupBy(INGESTOR_WINDOW_KEYS).agg(expr("count(*) AS readings"))
    return (
        split_load(counts, ingestors, settings).filter("dropped > 0").drop("readings")
    )
