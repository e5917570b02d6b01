"""Filtering, deduplication and hourly aggregation of readings for time series analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeway.functions.numbers import is_finite
from gaugeway.functions.timestamps import HOUR, period

TAKEN_ORDER = ["taken_at", "reading_id"]


def filter_valid_measurements(readings: DataFrame) -> DataFrame:
    """Return the readings that have a sensor, a timestamp and a finite value."""
    return readings.filter("sensor IS NOT NULL AND taken_at IS NOT NULL").filter(
        is_finite("value")
    )


def drop_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``value``, since grouping would normalize -0.0 to 0.0."""
    return readings.dropDuplicates(
        [name for name in readings.columns if name != "value"]
    )


def distinct_measurements(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the id, sensor, timestamp, value and ``extra_columns`` of valid readings, deduplicated."""
    projected = filter_valid_measurements(readings).select(
        "sensor", *TAKEN_ORDER, "value", *extra_columns
    )
    return drop_duplicate_readings(projected)


def hourly_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with arrays of ``hours`` (since the epoch, ascending) and their ``means``.

    A series has at most one point per hour (8,784 per year), regardless of the reporting rate.
    """
    return (
        readings.groupBy(*keys, period("taken_at", HOUR).alias("hour"))
        .agg(expr("avg(value) AS mean"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(hour, mean))) AS points"))
        .selectExpr(*keys, "points.hour AS hours", "points.mean AS means")
    )
