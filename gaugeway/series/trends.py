"""Sensor drift estimation and level shift detection."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline

from gaugeway.functions.timestamps import DAY, HOUR, elapsed_micros, utc_date, utc_hour
from gaugeway.series.readings import distinct_measurements, hourly_series
from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)


def sensor_drift(
    readings: DataFrame,
    max_clock_error: int = 7 * DAY,
    min_dates: int = 3,
    min_hours: int = 12,
) -> DataFrame:
    """Fit a linear trend plus a daily sinusoid to each sensor's values by ordinary least squares.

    Least squares needs only the covariances of the variables, so the fit is one aggregation and a
    closed-form solution. Readings with clock skew above ``max_clock_error`` are excluded. A sensor
    must cover enough dates and hours of the day to separate the trend from daily seasonality.
    """
    phase = f"2 * pi() * pmod(unix_micros(taken_at), {DAY}) / {DAY}"
    features = (
        distinct_measurements(readings, "queued_at")
        .filter(F.abs(elapsed_micros("queued_at", "taken_at")) <= max_clock_error)
        .withColumns({"date": utc_date("taken_at"), "hour": utc_hour("taken_at")})
        .selectExpr(
            "*",
            f"unix_micros(taken_at) / {DAY} AS t",
            f"sin({phase}) AS s",
            f"cos({phase}) AS c",
            "value AS y",
        )
    )
    moments = features.groupBy("sensor").agg(
        expr("count(*) AS readings"),
        expr("count(DISTINCT date) AS dates"),
        expr("bit_count(bit_or(shiftleft(1, hour))) AS hours"),
        expr("min(t) AS first_t"),
        *(expr(f"avg({a}) AS mean_{a}") for a in "tscy"),
        *(
            expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in combinations_with_replacement("tscy", 2)
        ),
    )

    # Solve the normal equations for the coefficients of t, s and c with Cramer's rule.
    cov_matrix = [["tt", "ts", "tc"], ["ts", "ss", "sc"], ["tc", "sc", "cc"]]
    coefficients = [
        f"try_divide({_determinant([*cov_matrix[:i], ['ty', 'sy', 'cy'], *cov_matrix[i + 1 :]])}, "
        f"{_determinant(cov_matrix)}) AS per_{name}"
        for i, name in enumerate("tsc")
    ]
    return (
        moments.filter(f"dates >= {min_dates} AND hours >= {min_hours}")
        .selectExpr("*", *coefficients)
        .selectExpr(
            "sensor",
            "readings",
            "mean_y - per_t * (mean_t - first_t) - per_s * mean_s - per_c * mean_c AS level",
            "per_t AS drift_per_day",
            "hypot(per_s, per_c) AS swing",
            "sqrt(abs(yy - per_t * ty - per_s * sy - per_c * cy)) AS rmse",
        )
    )


def _determinant(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return (
        f"({a}*({e}*{i} - {f}*{h}) - {b}*({d}*{i} - {f}*{g}) + {c}*({d}*{h} - {e}*{g}))"
    )


def level_shifts(
    readings: DataFrame, min_step: float = 3.0, min_hours: int = 24
) -> DataFrame:
    """Detect sustained level shifts in each sensor's hourly means using binary segmentation.

    Each segment is split at the point that minimizes the squared error, with at least ``min_hours``
    points on each side. If the two means differ by more than ``min_step``, the change point is
    accepted and both sides are searched recursively. ``depth`` is the recursion level.
    """

    @arrow_udf(
        "array<struct<index int, mean_before double, mean_after double, depth int>>"
    )
    def find_change_points_udf(series: pa.Array) -> pa.Array:
        fields = {
            "index": "int32",
            "mean_before": "double",
            "mean_after": "double",
            "depth": "int32",
        }
        change_points = [
            _find_change_points(means.values.to_numpy(), min_step, min_hours)
            for means in series
        ]
        return pa.array(change_points, pa.list_(pa.struct(fields)))

    return (
        hourly_series(distinct_measurements(readings), ["sensor"])
        .select("sensor", "hours", inline(find_change_points_udf("means")))
        .selectExpr(
            "sensor",
            f"timestamp_micros(hours[index] * {HOUR}) AS shift_at",
            "mean_before",
            "mean_after",
            "depth",
        )
    )


def _find_change_points(
    means: np.ndarray, min_step: float, min_segment_size: int
) -> list[tuple]:
    change_points, pending = [], [(0, len(means), 1)]
    while pending:
        start, end, depth = pending.pop()
        if end - start < 2 * min_segment_size:
            continue
        split = start + _find_best_split(means[start:end], min_segment_size)
        mean_before = means[start:split].mean()
        mean_after = means[split:end].mean()
        if abs(mean_before - mean_after) > min_step:
            change_points.append((split, mean_before, mean_after, depth))
            pending += [(start, split, depth + 1), (split, end, depth + 1)]
    return change_points


def _find_best_split(segment: np.ndarray, min_segment_size: int) -> int:
    """Return the earliest split index that minimizes squared error (maximizes explained variance)."""
    n = len(segment)
    left_sizes = np.arange(min_segment_size, n - min_segment_size + 1)
    scaled = segment / (np.abs(segment).max() or 1.0)
    gains = np.cumsum(scaled - scaled.mean())[left_sizes - 1] ** 2 / (
        left_sizes * (n - left_sizes)
    )
    candidates = left_sizes[gains >= gains.max() * (1 - 1e-9)].tolist()
    if len(candidates) == 1:
        return candidates[0]
    # Break near ties with exact arithmetic so that floating-point error cannot affect the result.
    prefix_sums = list(accumulate(map(Fraction, segment.tolist())))
    return max(
        candidates,
        key=lambda k: (prefix_sums[k - 1] - prefix_sums[-1] * k / n) ** 2
        / (k * (n - k)),
    )
