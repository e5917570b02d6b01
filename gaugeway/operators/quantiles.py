"""Exact order statistics per group, without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from gaugeway.operators.skew import split_join

SKETCH_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per entry in ``percentiles``.

    For a group of n non-null values, each result is the value at rank ``ceil(percent * n / 100)``.
    """
    buckets = _build_rank_buckets(
        df, keys, value_col, [p / 100 for p in percentiles.values()], accuracy
    )
    return buckets.groupBy(*keys).agg(
        *(
            expr(
                f"min(_value) FILTER (WHERE _rank * 100 >= {percent} * _count) AS {name}"
            )
            for name, percent in percentiles.items()
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls. Even counts average the middle pair."""
    lower = "min(_value) FILTER (WHERE _rank * 2 >= _count)"
    upper = "min(_value) FILTER (WHERE _rank * 2 > _count)"
    buckets = _build_rank_buckets(df, keys, value_col, [0.5], accuracy)
    return buckets.groupBy(*keys).agg(expr(f"{lower} / 2 + {upper} / 2 AS median"))


def _build_rank_buckets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Aggregate each group into a few ordered buckets that preserve the target ranks exactly.

    A quantile sketch with a guaranteed rank error gives an interval around each target rank. Each
    distinct value inside an interval gets its own bucket, and all values between two intervals
    share one. A bucket holds its minimum ``_value``, the ``_rank`` of its last row and the group's
    ``_count``. ``df`` is read twice.
    """
    margin = 2 / accuracy
    bounds = [
        min(max(q + sign * margin, 0.0), 1.0) for q in quantiles for sign in (-1, 1)
    ]
    values = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, f"{value_col} AS _value"
    )
    group_bounds = values.groupBy(*keys).agg(
        percentile_approx(expr("double(_value)"), bounds, accuracy).alias("_bounds")
    )

    def count_bounds(comparison: str, start: int) -> str:
        indexes = range(start, len(bounds), 2)
        return " + ".join(
            f"int(double(_value) {comparison} _bounds[{i}])" for i in indexes
        )

    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        split_join(values, group_bounds, keys)
        .selectExpr(
            "*",
            f"{count_bounds('>=', 0)} AS _entered",
            f"{count_bounds('>', 1)} AS _left",
        )
        .groupBy(
            *keys, "_entered", expr("if(_entered > _left, _value, NULL) AS _inside")
        )
        .agg(expr("min(_value) AS _value"), expr("count(*) AS _rows"))
        .selectExpr(
            *keys,
            "_value",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _value) AS _rank",
            f"sum(_rows) OVER ({partition_clause}) AS _count",
        )
    )
