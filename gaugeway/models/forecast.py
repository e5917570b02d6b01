"""A day-ahead forecast of each sensor's hourly mean."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from gaugeway.functions.timestamps import HOUR, period
from gaugeway.series.readings import distinct_measurements
from gaugeway.session import materialize

_LEVEL_HOURS = 24


def forecast_readings(
    readings: DataFrame, cutoff: datetime, min_readings: int = 48
) -> DataFrame:
    """Return ``forecast``, ``baseline`` (the mean) and ``actual`` for the 24 hours from ``cutoff``.

    The forecast is the sensor's recent level, extrapolated along its day-over-day trend, plus its
    seasonal offset for that hour of the day. All three are medians, so they are robust to spikes
    and stuck values. Trend and offsets are fitted on all readings both taken and queued before the
    cutoff, which must fall on the hour. The level uses the last 24 hours of those readings.
    """
    first_hour, remainder = divmod(int(cutoff.timestamp()), 3600)
    if remainder or cutoff.tzinfo is None:
        raise ValueError("cutoff must be a whole hour with a time zone")
    train_filter = "FILTER (WHERE is_known)"
    hourly = materialize(
        distinct_measurements(readings, "queued_at")
        .withColumn("is_known", greatest("taken_at", "queued_at") < lit(cutoff))
        .groupBy("sensor", period("taken_at", HOUR).alias("hour"))
        .agg(
            expr("avg(value) AS actual"),
            expr(f"count(*) {train_filter} AS n"),
            expr(f"sum(value) {train_filter} AS total"),
            expr(
                f"percentile_approx(value, array(0.4, 0.6), 1000) {train_filter} AS middle"
            ),
        )
        .selectExpr("* EXCEPT (middle)", "middle[0] / 2 + middle[1] / 2 AS typical")
    )
    seasonal_offset = "coalesce(try_element_at(offsets, pmod(hour, 24)), 0)"
    return (
        _fit_daily_patterns(hourly.filter("n > 0"))
        .filter(f"readings >= {min_readings}")
        .selectExpr(
            "*", f"explode(sequence({first_hour}L, {first_hour + 23}L)) AS hour"
        )
        .join(hourly.select("sensor", "hour", "actual"), ["sensor", "hour"], "left")
        .selectExpr(
            "sensor",
            f"timestamp_micros(hour * {HOUR}) AS hour_start",
            f"level + trend * least(hour - level_hour, 48) + {seasonal_offset} AS forecast",
            "baseline",
            "actual",
        )
    )


def _fit_daily_patterns(hourly: DataFrame) -> DataFrame:
    """Estimate each sensor's level, trend per hour, and seasonal offsets by hour of the day."""
    day_window = "OVER (PARTITION BY sensor, hour - hour_of_day)"
    hour_window = "OVER (PARTITION BY sensor, hour_of_day)"
    lag_window = "OVER (PARTITION BY sensor, hour_of_day ORDER BY hour)"
    offsets = "collect_list(struct(hour_of_day, offset)) FILTER (WHERE is_latest)"
    return (
        hourly.selectExpr(
            "*",
            "pmod(hour, 24) AS hour_of_day",
            "row_number() OVER (PARTITION BY sensor ORDER BY hour DESC) AS age",
        )
        .selectExpr("*", f"median(typical) {day_window} AS day_level")
        .selectExpr(
            "*",
            f"median(typical - day_level) {hour_window} AS offset",
            f"(typical - lag(typical) {lag_window}) / (hour - lag(hour) {lag_window}) AS slope",
            f"lead(hour) {lag_window} IS NULL AS is_latest",
        )
        .groupBy("sensor")
        .agg(
            expr("sum(n) AS readings"),
            expr("sum(total) / sum(n) AS baseline"),
            expr(
                f"median(typical - offset) FILTER (WHERE age <= {_LEVEL_HOURS}) AS level"
            ),
            expr(f"median(hour) FILTER (WHERE age <= {_LEVEL_HOURS}) AS level_hour"),
            expr("coalesce(median(slope), 0) AS trend"),
            expr(f"map_from_entries({offsets}) AS offsets"),
        )
    )
