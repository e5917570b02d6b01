"""Sensor fault detection: spikes and stuck values."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from gaugeway.functions.timestamps import DAY, HOUR, elapsed_micros, period
from gaugeway.operators.ordered import group_consecutive_runs
from gaugeway.operators.skew import range_block_id, lookup_join
from gaugeway.series.readings import (
    TAKEN_ORDER,
    distinct_measurements,
    filter_valid_measurements,
)

_LOOKBACK_KEYS = ["sensor", "lookback"]
_TIMELINE_ORDER = ["phase", "turn"]


def detect_stuck_sensors(
    readings: DataFrame, min_readings: int = 6, min_span: int = HOUR
) -> DataFrame:
    """Return each sensor's constant-value runs that reach both ``min_readings`` and ``min_span``."""
    block_id = range_block_id(readings, TAKEN_ORDER)
    runs = group_consecutive_runs(
        distinct_measurements(readings), ["sensor"], TAKEN_ORDER, block_id, "value"
    )
    return runs.selectExpr(
        "sensor",
        "first.reading_id AS first_reading_id",
        "value",
        "first.taken_at AS start_at",
        "last.taken_at AS end_at",
        "size AS readings",
        "is_latest AS ongoing",
    ).filter(
        (col("readings") >= min_readings)
        & (elapsed_micros("start_at", "end_at") >= min_span)
    )


def detect_spikes(
    readings: DataFrame,
    sigmas: float = 4.0,
    min_history: int = 12,
    lookback: int = DAY,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return readings more than ``sigmas`` standard deviations from their sensor's trailing mean.

    A sliding window would process each sensor in a single task and rescan the ``lookback`` for
    every reading. Instead, time is bucketed into periods of length ``lookback``, and each reading's
    history combines the head of its own period with the tail of the previous one. If a sensor has
    more than ``block_rows`` readings in any period, its periods are split into blocks of equal row
    counts and the moments are merged across blocks. Values are never subtracted from a running
    aggregate, so an outlier leaves no rounding error after it exits the window.
    """
    period_counts = readings.groupBy("sensor", period("taken_at", lookback)).count()
    hot_sensors = (
        period_counts.filter(f"count > {block_rows}")
        .selectExpr("sensor", "true AS busy")
        .distinct()
    )
    flagged = lookup_join(
        filter_valid_measurements(readings), hot_sensors, ["sensor"], "left"
    )
    block_id = range_block_id(
        _build_lookback_events(flagged.filter("busy"), lookback), _TIMELINE_ORDER
    )
    events = _build_lookback_events(distinct_measurements(flagged, "busy"), lookback)
    block_events = events.withColumn("block", when(col("busy"), block_id).otherwise(0))

    def build_window_sql(direction: str) -> str:
        order_by = ", ".join(f"{column} {direction}" for column in _TIMELINE_ORDER)
        return f"OVER (PARTITION BY sensor, lookback, block ORDER BY {order_by})"

    history_moments = _merge_moments_sql(
        "earlier_blocks", "head", "tail", "later_blocks"
    )
    z_score = "try_divide(value - mean, sqrt(try_divide(m2, n - 1)))"
    return (
        block_events.repartition(*_LOOKBACK_KEYS, "block")
        .join(
            _cross_block_moments(block_events.filter("busy")),
            [*_LOOKBACK_KEYS, "block"],
            "left",
        )
        .selectExpr("*", f"{_moments_sql('leaving', build_window_sql('DESC'))} AS tail")
        .filter("leaving IS NULL")
        .selectExpr("*", f"{_moments_sql('entering', build_window_sql('ASC'))} AS head")
        .filter("entering IS NULL")
        .selectExpr("*", f"inline(array(struct({', '.join(history_moments)})))")
        .filter(f"n >= {min_history} AND low < high AND abs({z_score}) > {sigmas}")
        .selectExpr(
            "reading_id",
            "sensor",
            "taken_at",
            "value",
            "n AS history",
            "mean AS history_mean",
            f"{z_score} AS z_score",
        )
    )


def _build_lookback_events(measurements: DataFrame, lookback: int) -> DataFrame:
    """Expand each reading into three events: scoring, ``entering`` the window and ``leaving`` it.

    Scoring events sort before entry and exit events with the same timestamp, so even rows that
    share a timestamp can be split across blocks.
    """
    events_sql = "stack(3, 0, 0L, NULL, NULL, 0, 1L, value, NULL, 1, 1L, NULL, value)"
    return measurements.selectExpr(
        "*", f"{events_sql} AS (later, turn, entering, leaving)"
    ).withColumns(
        {
            "lookback": period("taken_at", lookback) + col("later"),
            "phase": expr(f"timestamp_micros(pmod(unix_micros(taken_at), {lookback}))"),
            "turn": expr("shiftleft(turn, 32) + hash(reading_id)"),
        }
    )


def _cross_block_moments(block_events: DataFrame) -> DataFrame:
    """Compute the moments of entry events in ``earlier_blocks`` and exit events in ``later_blocks``."""

    def merge_preceding_blocks(
        block_moments: DataFrame, column: str, direction: str
    ) -> DataFrame:
        window = (
            f"OVER (PARTITION BY sensor, lookback ORDER BY block {direction} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        # Increase in the sum of squared deviations when a block is merged with all preceding blocks.
        correction = (
            f"pow({column}.mean - mean, 2) * {column}.n * try_divide(n, {column}.n + n)"
        )
        m2_increment = f"{column}.m2 + coalesce({correction}, 0)"
        preceding_moments = f"""struct(n, mean, sum({m2_increment}) {window} AS m2,
            min({column}.low) {window} AS low, max({column}.high) {window} AS high)"""
        return (
            block_moments.withColumn("n", expr(f"sum({column}.n) {window}"))
            .withColumn(
                "mean", expr(f"try_divide(sum({column}.mean * {column}.n) {window}, n)")
            )
            .withColumn(column, expr(preceding_moments))
            .drop("n", "mean")
        )

    block_moments = block_events.groupBy(*_LOOKBACK_KEYS, "block").agg(
        expr(f"{_moments_sql('entering')} AS earlier_blocks"),
        expr(f"{_moments_sql('leaving')} AS later_blocks"),
    )
    return merge_preceding_blocks(
        merge_preceding_blocks(block_moments, "earlier_blocks", "ASC"),
        "later_blocks",
        "DESC",
    )


def _moments_sql(column: str, window: str = "") -> str:
    """Build SQL for the count, mean, sum of squared deviations, min and max of a group or window."""
    return f"""struct(
        count({column}) {window} AS n, avg({column}) {window} AS mean,
        var_pop({column}) {window} * count({column}) {window} AS m2,
        min({column}) {window} AS low, max({column}) {window} AS high)"""


def _merge_moments_sql(*parts: str) -> list[str]:
    """Build the SQL fields that merge ``_moments_sql`` structs, any of which may be null or empty."""

    def build_sum_sql(terms: Iterable[str]) -> str:
        return f"({' + '.join(f'coalesce({term}, 0)' for term in terms)})"

    n = build_sum_sql(f"{part}.n" for part in parts)
    cross_terms = (
        f"({a}.mean - {b}.mean) * ({a}.mean - {b}.mean) * {a}.n * {b}.n"
        for a, b in combinations(parts, 2)
    )
    return [
        f"{n} AS n",
        f"try_divide({build_sum_sql(f'{part}.mean * {part}.n' for part in parts)}, {n}) AS mean",
        f"{build_sum_sql(f'{part}.m2' for part in parts)} + try_divide({build_sum_sql(cross_terms)}, {n}) AS m2",
        f"least({', '.join(f'{part}.low' for part in parts)}) AS low",
        f"greatest({', '.join(f'{part}.high' for part in parts)}) AS high",
    ]
