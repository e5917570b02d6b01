"""Hourly sensor statistics, finalized after a grace period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit, unix_micros

from gaugeway.functions.timestamps import HOUR, SECOND, period_start
from gaugeway.session import run_concurrently
from gaugeway.sources.inputs import read_stream, require_locations
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import (
    ReadingDeduplicator,
    SettlingTable,
    max_epoch_micros,
)

_SENSOR_HOUR_KEYS = ["sensor", "hour_start"]


def hourly_stats_table(spark: SparkSession, output: str) -> SettlingTable:
    """Return the table of hourly statistics for on-time readings. Closed hours are ``settled``."""
    schema = (
        "sensor string, hour_start timestamp, on_time bigint, "
        "total double, min_value double, max_value double"
    )
    return SettlingTable(spark, f"{output}/hours", schema)


def late_readings_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "reading_id bigint, sensor string, hour_start timestamp, "
        "taken_at timestamp, queued_at timestamp, value double"
    )
    return VersionedTable(spark, f"{output}/late_readings", schema)


def read_hourly_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read per-sensor statistics for open and closed hours, with the count of ``late`` readings."""
    late_counts_df = (
        late_readings_table(spark, output).read().groupBy(_SENSOR_HOUR_KEYS).count()
    )
    return (
        hourly_stats_table(spark, output)
        .read()
        .join(late_counts_df, _SENSOR_HOUR_KEYS, "full")
        .selectExpr(
            *_SENSOR_HOUR_KEYS,
            "coalesce(on_time, 0) AS on_time",
            "coalesce(count, 0) AS late",
            "total / on_time AS mean_value",
            "min_value",
            "max_value",
        )
    )


def start_close_hours(
    spark: SparkSession,
    *,
    readings: str,
    output: str,
    checkpoint: str,
    grace_seconds: int = 1800,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Aggregate readings by ``taken_at`` hour, and route late arrivals to a separate table.

    Hours close based on ``queued_at``. A watermark on ``taken_at`` would let one sensor whose clock
    runs ahead close every sensor's hours early.
    """
    require_locations(readings=readings, output=output, checkpoint=checkpoint)
    stats_table = hourly_stats_table(spark, output)
    late_table = late_readings_table(spark, output)
    deduplicator = ReadingDeduplicator(spark, output)
    close_time = unix_micros("hour_start") + HOUR + grace_seconds * SECOND

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        deduped_df = deduplicator.new_measurements(batch_df, batch)
        hourly_df = deduped_df.withColumn("hour_start", period_start("taken_at", HOUR))
        prev_stream_time = lit(deduplicator.position(before=batch))
        is_late = greatest(unix_micros("queued_at"), prev_stream_time) >= close_time
        on_time_df = hourly_df.filter(~is_late).selectExpr(
            *_SENSOR_HOUR_KEYS, "1L", "value", "value", "value"
        )
        stream_time = greatest(
            lit(max_epoch_micros(deduped_df, "queued_at")), prev_stream_time
        )
        updated_df = (
            stats_table.unsettled(before=batch)
            .drop("settled")
            .union(on_time_df)
            .groupBy(_SENSOR_HOUR_KEYS)
            .agg(
                expr("sum(on_time) AS on_time"),
                expr("sum(total) AS total"),
                expr("min(min_value) AS min_value"),
                expr("max(max_value) AS max_value"),
            )
        )
        run_concurrently(
            spark,
            lambda: stats_table.replace(
                updated_df.withColumn("settled", close_time <= stream_time), batch
            ),
            lambda: late_table.append(hourly_df.filter(is_late), batch),
            lambda: deduplicator.advance(deduped_df, batch),
        )

    stream = read_stream(
        spark, readings, "sensor_readings", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, process_batch, checkpoint, pacing)
