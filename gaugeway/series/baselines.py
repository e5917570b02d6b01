"""Per-sensor baseline mean and standard deviation, estimated by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, expr, isnull, lag, lead, when

from gaugeway.operators.skew import repartition_with_salt, split_join
from gaugeway.series.readings import distinct_measurements
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_OUTCOME_DTYPES = {
    "kept": "int64",
    "rounds": "int32",
    "baseline": "double",
    "spread": "double",
    "low_value": "double",
    "high_value": "double",
    "settled": "bool",
}
_OUTCOME_DDL = (
    "struct<kept bigint, rounds int, baseline double, spread double, "
    "low_value double, high_value double, settled boolean>"
)


def clipped_baselines(
    readings: DataFrame, sigmas: float = 3.0, tail: int = 128
) -> DataFrame:
    """Compute sensor baselines by clipping at ``sigmas`` standard deviations until convergence.

    Clipping removes values from the tails, so only extreme values are needed individually. Each
    pass keeps a sensor's ``tail`` lowest and highest values, aggregates the rest into moments, and
    clips this bounded summary for as many iterations as possible. A sensor needs another pass over
    its remaining values only if a clipping bound falls inside the aggregated range.
    """

    @arrow_udf(_OUTCOME_DDL)
    def sigma_clip_udf(summaries: pa.Array) -> pa.Array:
        bin_arrays = (
            [field.to_numpy() for field in bins.values.flatten()] for bins in summaries
        )
        return pa.array(
            [_sigma_clip(*bins, sigmas) for bins in bin_arrays],
            pa.struct(_OUTCOME_DTYPES),
        )

    values = distinct_measurements(readings).select("sensor", "reading_id", "value")
    remaining, results = values, []
    while True:
        summaries = summarize_tails(remaining, tail).withColumn(
            "outcome", sigma_clip_udf("cells")
        )
        results.append(materialize(summaries.select("sensor", "readings", "outcome.*")))
        unconverged = (
            results[-1]
            .filter("NOT settled")
            .select("sensor", "low_value", "high_value")
        )
        if unconverged.isEmpty():
            break
        remaining = split_join(values, unconverged, ["sensor"])
        remaining = remaining.filter("value BETWEEN low_value AND high_value")

    def get_converged_value(col_name: str) -> Column:
        return expr(f"max({col_name}) FILTER (WHERE settled)").alias(col_name)

    return (
        reduce(DataFrame.union, results)
        .groupBy("sensor")
        .agg(
            get_converged_value("kept"),
            expr("max(readings) - max(kept) AS removed"),
            expr("int(sum(rounds)) AS rounds"),
            *map(
                get_converged_value, ["baseline", "spread", "low_value", "high_value"]
            ),
        )
    )


def summarize_tails(values: DataFrame, tail: int) -> DataFrame:
    """Summarize each sensor's values as at most ``2 * tail + 1`` bins of moments in ``cells``.

    Each extreme value gets its own bin, and all other values share one. Extremes are found in two
    stages: first within each salted slice, then across those candidates.
    """

    def keep_if_extreme(value_col: str, *partition_cols: str | Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(value_col)
        lower = lag(value_col, tail).over(window)
        higher = lead(value_col, tail).over(window)
        return when(lower.isNull() | higher.isNull(), col(value_col))

    candidates = (
        repartition_with_salt(values, ["sensor"], by=["reading_id"])
        .withColumn("extreme", keep_if_extreme("value", "sensor", "_slice"))
        .groupBy("sensor", "extreme")
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) * count(*) AS m2"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )
    over_bin = "OVER (PARTITION BY sensor, extreme)"
    pooled_moments_sql = """struct(sum(n) AS n, coalesce(extreme, max(pooled)) AS mean,
        nvl2(extreme, 0, sum(m2 + n * (mean - pooled) * (mean - pooled))) AS m2,
        min(low) AS low, max(high) AS high) AS cell"""
    return (
        candidates.repartition("sensor")
        .withColumn("extreme", keep_if_extreme("extreme", "sensor", isnull("extreme")))
        .selectExpr("*", f"sum(n * mean) {over_bin} / sum(n) {over_bin} AS pooled")
        .groupBy("sensor", "extreme")
        .agg(expr(pooled_moments_sql))
        .groupBy("sensor")
        .agg(expr("collect_list(cell) AS cells"), expr("sum(cell.n) AS readings"))
    )


def _sigma_clip(
    n: np.ndarray,
    mean: np.ndarray,
    m2: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    sigmas: float,
) -> tuple:
    """Clip whole bins until convergence, or until a clipping bound falls inside a bin.

    In the latter case, ``settled`` is false and the result holds the bounds for the next pass.
    """
    iterations = 0
    while True:
        count = int(n.sum())
        min_value = low.min()
        max_value = high.max()
        if min_value == max_value:
            return (
                count,
                iterations,
                min_value,
                0.0 if count > 1 else None,
                min_value,
                max_value,
                True,
            )
        pooled_mean = (n * mean).sum() / count
        stddev = np.sqrt((m2 + n * (mean - pooled_mean) ** 2).sum() / (count - 1))
        lower_bound = pooled_mean - sigmas * stddev
        upper_bound = pooled_mean + sigmas * stddev
        clip_mask = (low < lower_bound) | (high > upper_bound)
        if not clip_mask.any():
            return count, iterations, pooled_mean, stddev, min_value, max_value, True
        iterations += 1
        if (clip_mask & (low <= upper_bound) & (high >= lower_bound)).any():
            return (
                None,
                iterations,
                None,
                None,
                max(lower_bound, min_value),
                min(upper_bound, max_value),
                False,
            )
        n, mean, m2, low, high = (
            column[~clip_mask] for column in (n, mean, m2, low, high)
        )
