"""Skew-resistant running aggregates, lag/lead and consecutive runs per key.

A plain window sends all rows of a key to one task. Here they are also partitioned by ``block_id``,
a number that is non-decreasing along ``order`` and usually comes from ``range_block_id``. Rows are
sorted only within their block, and each block contributes one or two summary rows to a cross-block
step. The first order column must be non-null, and ``with_running_aggregates`` does not carry values
across blocks for a null key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, struct, when


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
    split: Column | None = None,
) -> DataFrame:
    """Add the named running ``sums`` and ``maxima`` over each key's rows, skipping nulls.

    The window frame covers all preceding rows, plus the current row if ``inclusive``. The maximum
    of a struct that starts with the order columns is the latest such struct, which supports
    as-of lookups. ``df`` is evaluated twice, so materialize it first if it is expensive.

    ``split`` is a predicate on the keys. Keys that do not match stay in one block and need no
    summary rows. If it is the literal false, ``df`` is evaluated only once.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_functions = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
    if split is not None:
        block_id = when(split, block_id).otherwise(0)
    rows = df.withColumns({"_block": block_id, **sums, **maxima})
    split_rows = rows if split is None else rows.filter(split)

    def build_over_clause(
        partition_by: Sequence[str], order_by: Sequence[str], frame_end: str
    ) -> str:
        return (
            f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )

    block_keys = [*keys, "_block"]
    over_prior_blocks = build_over_clause(keys, ["_block"], "1 PRECEDING")
    over_block = build_over_clause(
        block_keys, order, "CURRENT ROW" if inclusive else "1 PRECEDING"
    )
    carried = split_rows.groupBy(block_keys).agg(
        *(
            expr(f"{f}({f}({n})) {over_prior_blocks} AS _carried_{n}")
            for n, f in agg_functions.items()
        )
    )
    carried_names = [f"_carried_{name}" for name in agg_functions]
    sum_exprs = {
        n: f"coalesce(_carried_{n}, 0) + coalesce(sum({n}) {over_block}, 0)"
        for n in sums
    }
    max_exprs = {n: f"greatest(_carried_{n}, max({n}) {over_block})" for n in maxima}
    return (
        rows.repartition(*block_keys)
        .join(carried.dropna("all", subset=carried_names), block_keys, "left")
        .withColumns({name: expr(sql) for name, sql in (sum_exprs | max_exprs).items()})
        .drop("_block", *carried_names)
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` within each key.

    Only the first and last row of each block need a cross-block lookup.
    """
    row_struct = f"struct({', '.join(columns)})"

    def build_lag_lead(partition_column: str) -> dict[str, str]:
        over = f"OVER (PARTITION BY {', '.join(keys)}, {partition_column} ORDER BY {', '.join(order)})"
        return {
            "previous": f"lag({row_struct}) {over}",
            "next": f"lead({row_struct}) {over}",
        }

    return (
        df.withColumn("_block", block_id)
        .repartition(*keys, "_block")
        .withColumns(
            {name: expr(sql) for name, sql in build_lag_lead("_block").items()}
        )
        .withColumn("_lane", expr("if(previous IS NULL OR next IS NULL, NULL, _block)"))
        .withColumns(
            {
                n: expr(f"coalesce({n}, {sql})")
                for n, sql in build_lag_lead("_lane").items()
            }
        )
        .drop("_block", "_lane")
    )


def group_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    label: str,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same ``label``.

    Besides the keys and the label, a run has ``first`` and ``last`` (structs of the order
    columns), its ``size``, and ``is_latest``, which marks the key's final run.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(block_keys).orderBy(*order)
    label_changed = ~col(label).eqNullSafe(lag(label).over(block_window))
    partial_runs = (
        df.select(*keys, *order, label, block_id.alias("_block"))
        .repartition(*block_keys)
        .withColumns(
            {
                "_changes": label_changed,
                "_opens": lag(order[0]).over(block_window).isNull(),
                "_closes": lead(order[0]).over(block_window).isNull(),
            }
        )
        .withColumn("_piece", count_if("_changes").over(block_window))
        .groupBy(*block_keys, "_piece", label)
        .agg(
            F.min(struct(*order)).alias("first"),
            F.max(struct(*order)).alias("last"),
            expr("count(*) AS size"),
            expr("bool_or(_opens) AS _opens"),
            expr("bool_or(_closes) AS _closes"),
        )
    )

    # Only runs at a block boundary can span blocks, so only those are shuffled to one task per key.
    merge_keys = [*keys, "_lane"]
    merge_window = Window.partitionBy(merge_keys).orderBy("first")
    continues_run = col("_opens") & col(label).eqNullSafe(lag(label).over(merge_window))
    is_latest = col("_closes") & lead("size").over(merge_window).isNull()
    return (
        partial_runs.withColumn("_lane", expr("if(_opens OR _closes, NULL, _block)"))
        .withColumns({"_starts": ~continues_run, "is_latest": is_latest})
        .withColumn("_run", count_if("_starts").over(merge_window))
        .groupBy(*merge_keys, "_run", label)
        .agg(
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("sum(size) AS size"),
            expr("bool_or(is_latest) AS is_latest"),
        )
        .drop("_lane", "_run")
    )
