"""Daily summaries and resampling for sensors that report at irregular intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeway.functions.timestamps import DAY, HOUR, MINUTE, period, utc_date
from gaugeway.operators.ordered import with_adjacent_rows
from gaugeway.operators.quantiles import exact_median
from gaugeway.operators.skew import range_block_id
from gaugeway.series.readings import (
    TAKEN_ORDER,
    distinct_measurements,
    filter_valid_measurements,
)


def sensor_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the open, close, median, standard deviation and weighted mean per sensor and UTC day.

    Each value is weighted by the time until the next reading or midnight, whichever comes first.
    """
    group_keys = ["sensor", "taken_date"]
    measurements = distinct_measurements(readings).withColumn(
        "taken_date", utc_date("taken_at")
    )
    valid_until = (
        f"coalesce(unix_micros(next.taken_at), (unix_date(taken_date) + 1L) * {DAY})"
    )
    stddev = "if(count(*) > 1 AND min(value) = max(value), 0D, stddev_samp(value))"
    daily_stats = (
        with_adjacent_rows(
            measurements,
            group_keys,
            TAKEN_ORDER,
            range_block_id(readings, TAKEN_ORDER),
            ["taken_at"],
        )
        .selectExpr("*", f"{valid_until} - unix_micros(taken_at) AS weight")
        .groupBy(group_keys)
        .agg(
            expr("count(*) AS readings"),
            expr("max(value) FILTER (WHERE previous IS NULL) AS open_value"),
            expr("max(value) FILTER (WHERE next IS NULL) AS close_value"),
            expr(f"{stddev} AS stddev_value"),
            expr(
                f"sum(value * (weight / {DAY})) / (sum(weight) / {DAY}) AS weighted_mean"
            ),
        )
    )
    return daily_stats.join(
        exact_median(measurements, group_keys, "value"), group_keys
    ).selectExpr(
        *group_keys,
        "readings",
        "open_value",
        "close_value",
        "median AS median_value",
        "stddev_value",
        "weighted_mean",
    )


def resample_readings(
    readings: DataFrame, step: int = 15 * MINUTE, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Resample each sensor at ``step`` intervals, interpolating linearly over gaps up to ``max_gap``.

    Timestamp ties are broken by the highest id. Only the first and last reading of each grid cell
    are needed, so high-volume sensors are pre-aggregated to one row per cell before sorting.
    """
    cells = (
        filter_valid_measurements(readings)
        .selectExpr("*", "struct(unix_micros(taken_at) AS t, value) AS point")
        .groupBy("sensor", period("taken_at", step).alias("cell"))
        .agg(
            expr("max_by(point, struct(-point.t, reading_id)) AS after"),
            expr("max_by(point, struct(point.t, reading_id)) AS last"),
        )
    )
    window = "OVER (PARTITION BY sensor ORDER BY cell)"
    grid_cells = f"""CASE WHEN after.t - before.t <= {max_gap} THEN sequence(cell_before + 1, cell)
                    WHEN after.t = cell * {step} THEN array(cell) END"""
    fraction = "((t - before.t) / (after.t - before.t))"
    interpolated_value = f"before.value + (after.value - before.value) * {fraction}"
    return (
        cells.withColumn("before", expr(f"lag(last) {window}"))
        .withColumn("cell_before", period("timestamp_micros(before.t)", step))
        .selectExpr("*", f"explode({grid_cells}) AS grid_cell")
        .selectExpr("*", f"grid_cell * {step} AS t")
        .selectExpr(
            "sensor",
            "timestamp_micros(t) AS grid_at",
            f"if(t = after.t, after.value, {interpolated_value}) AS value",
            "t != after.t AS interpolated",
        )
    )
