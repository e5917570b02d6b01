"""Streaming alerts for sensors that stop reporting or report out-of-range values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    timestamp_micros,
    when,
)

from gaugeway.functions.timestamps import SECOND, period, shift_timestamp
from gaugeway.operators.ordered import with_running_aggregates
from gaugeway.operators.skew import range_block_id
from gaugeway.session import run_concurrently
from gaugeway.sources.inputs import read_stream, require_locations
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import (
    ReadingDeduplicator,
    SettlingTable,
    max_epoch_micros,
)

_QUEUE_ORDER = ["queued_at", "reading_id"]


def read_silence_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all silence alerts. ``back_at`` is null until the sensor reports again."""
    return (
        _silences_table(spark, output)
        .read()
        .filter("alert_at IS NOT NULL")
        .drop("settled")
    )


def read_range_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all range alerts. ``cleared_at`` is null while an alert is open."""
    return _range_alerts_table(spark, output).read().drop("settled")


def start_silence_alerts(
    spark: SparkSession,
    *,
    readings: str,
    output: str,
    checkpoint: str,
    silence_seconds: int = 3 * 3600,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Start a job that alerts when a sensor queues no readings for more than ``silence_seconds``.

    The current time is the latest ``queued_at`` in the stream, so a reading from any sensor can
    trigger alerts for the inactive ones.
    """
    require_locations(readings=readings, output=output, checkpoint=checkpoint)
    table = _silences_table(spark, output)
    timeout = silence_seconds * SECOND

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        activity_df = batch_df.union(
            table.unsettled(before=batch).select("sensor", "last_seen_at")
        )
        stream_time = timestamp_micros(
            lit(max_epoch_micros(activity_df, "queued_at")).cast("long")
        )
        deadline = shift_timestamp("last_seen_at", timeout)
        next_seen_at = lead("first_at").over(
            Window.partitionBy("sensor").orderBy("first_at")
        )
        # Null sensors never alert, but their latest timestamp is kept to track stream time.
        is_alert = isnotnull("sensor") & (coalesce("back_at", stream_time) > deadline)
        # No gap within a timeout-sized window can exceed the timeout, so its min and max suffice.
        silences_df = (
            activity_df.groupBy("sensor", period("queued_at", timeout))
            .agg(
                expr("min(queued_at) AS first_at"),
                expr("max(queued_at) AS last_seen_at"),
            )
            .withColumn("back_at", next_seen_at)
            .withColumns(
                {"alert_at": when(is_alert, deadline), "settled": isnotnull("back_at")}
            )
        )
        table.replace(silences_df.filter("alert_at IS NOT NULL OR NOT settled"), batch)

    stream = read_stream(
        spark, readings, "sensor_readings", checkpoint, **pacing.source_options()
    )
    return StreamJob(
        stream.select("sensor", "queued_at"), process_batch, checkpoint, pacing
    )


def start_range_alerts(
    spark: SparkSession,
    *,
    readings: str,
    output: str,
    checkpoint: str,
    low: float = 10.0,
    high: float = 30.0,
    margin: float = 1.0,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Start a job that opens an alert when a value falls outside ``low <= value < high``.

    Hysteresis prevents flapping: an alert clears only on a value at least ``margin`` inside both
    thresholds.
    """
    require_locations(readings=readings, output=output, checkpoint=checkpoint)
    table = _range_alerts_table(spark, output)
    deduplicator = ReadingDeduplicator(spark, output)
    side_expr = f"""CASE WHEN value < {low}D THEN 'low' WHEN value >= {high}D THEN 'high'
        WHEN value BETWEEN {low + margin}D AND {high - margin}D THEN 'clear' END AS side"""

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        deduped_df = deduplicator.new_measurements(batch_df, batch)
        # Carry each open alert forward as its opening reading, weighted by its reading count.
        open_alerts_df = table.unsettled(before=batch).select(
            "sensor", "opened_at", "reading_id", "side", "readings"
        )
        classified_df = deduped_df.selectExpr(
            "sensor", *_QUEUE_ORDER, side_expr, "1L AS weight"
        ).union(open_alerts_df)
        run_concurrently(
            spark,
            lambda: table.replace(_build_range_alerts(classified_df), batch),
            lambda: deduplicator.advance(deduped_df, batch),
        )

    stream = read_stream(
        spark, readings, "sensor_readings", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, process_batch, checkpoint, pacing)


def _build_range_alerts(classified_df: DataFrame) -> DataFrame:
    """Build at most one alert per segment of a sensor's readings; a clearing reading ends one."""
    segments_df = with_running_aggregates(
        classified_df,
        ["sensor"],
        _QUEUE_ORDER,
        range_block_id(classified_df, _QUEUE_ORDER),
        sums={"earlier": col("weight"), "stretch": expr("int(side = 'clear')")},
        inclusive=False,
    )
    opening_expr = "min(struct(queued_at, reading_id, side, earlier)) FILTER (WHERE side != 'clear')"
    return (
        segments_df.groupBy("sensor", "stretch")
        .agg(
            expr(f"{opening_expr} AS opening"),
            expr("max(queued_at) FILTER (WHERE side = 'clear') AS cleared_at"),
            expr("max(earlier + if(side = 'clear', 0, weight)) AS until"),
        )
        .filter("opening IS NOT NULL")
        .selectExpr(
            "sensor",
            "opening.reading_id",
            "opening.queued_at AS opened_at",
            "opening.side",
            "cleared_at",
            "until - opening.earlier AS readings",
            "cleared_at IS NOT NULL AS settled",
        )
    )


def _silences_table(spark: SparkSession, output: str) -> SettlingTable:
    schema = (
        "sensor string, last_seen_at timestamp, alert_at timestamp, back_at timestamp"
    )
    return SettlingTable(spark, f"{output}/silences", schema)


def _range_alerts_table(spark: SparkSession, output: str) -> SettlingTable:
    schema = (
        "sensor string, reading_id bigint, opened_at timestamp, side string, "
        "cleared_at timestamp, readings bigint"
    )
    return SettlingTable(spark, f"{output}/range_alerts", schema)
