"""Pack documents into training sequences of several allowed lengths, using best-fit bin packing.

This is best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Each chunk
goes into the open sequence, of any length, where it leaves the least remaining capacity. If it fits
in none, a new sequence is opened with the length that holds it at the lowest cost per token.
Finally, every sequence is downsized to the cheapest length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gaugeway.llm.batches import limit_arrow_batch_size
from gaugeway.operators.skew import split_join
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_PLACEMENT_SCHEMA = "id long, piece int, token_start long, n_tokens int, sequence_id long, capacity int, offset int"


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: int = 64,
    attention_parity: int = 65_536,
) -> dict[int, float]:
    """Return the cost of a training step for each sequence length, in units of one token.

    The cost is the sum of a fixed ``overhead``, the token count and an attention term. The attention
    term is quadratic in the length, and equals the token cost at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float],
    length_column: str = "n_tokens",
    id_column: str = "doc_id",
    pool_size: int = 4096,
) -> DataFrame:
    """Assign every token of ``docs`` to a sequence; ``costs`` maps each allowed length to its cost.

    Only documents over the maximum length are split, into chunks of that length and a remainder.
    The result has one row per chunk: the integer id, ``piece`` (0-based), ``token_start`` in the
    document, ``n_tokens``, ``sequence_id``, that sequence's ``capacity`` and the ``offset`` in it.

    Chunks are hashed into pools of about ``pool_size``, which are packed independently. Ties go to
    the smaller id and the earlier sequence, so partitioning does not change the result. Duplicate
    rows and rows with a null id are packed like any other, and spread across the pools however many
    there are. A null or non-positive length produces no chunks.
    """
    costs = dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(f"costs must price some positive lengths, got {costs}")
    limit_arrow_batch_size(docs.sparkSession)
    max_length = max(costs)
    doc_lengths = docs.select(
        col(id_column).cast("long"), col(length_column).cast("long")
    ).toDF("id", "n")
    chunks = (
        _number_duplicates(doc_lengths, pool_size)
        .filter("n > 0")
        .selectExpr(
            "*", f"posexplode(sequence(0, n - 1, {max_length})) AS (piece, token_start)"
        )
        .withColumn("n_tokens", expr(f"int(least(n - token_start, {max_length}))"))
    )
    num_pools = max(math.ceil(chunks.count() / pool_size), 1)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("id", "ascending"),
            ("piece", "ascending"),
        ]
        ordered = pool.select(["id", "piece", "token_start", "n_tokens"]).sort_by(
            sort_keys
        )
        bin_ids, offsets, capacities = best_fit(ordered["n_tokens"].to_pylist(), costs)
        return (
            ordered.append_column(
                "sequence_id", pa.array(np.add(bin_ids, key[0].as_py() << 32))
            )
            .append_column(
                "capacity", pa.array(np.take(capacities, bin_ids), pa.int32())
            )
            .append_column("offset", pa.array(offsets, pa.int32()))
        )

    return (
        chunks.withColumn(
            "pool", pmod(xxhash64("id", "n", "copy", "piece"), lit(num_pools))
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
        .withColumnRenamed("id", id_column)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` in input order. Return each item's bin and offset, and each bin's capacity."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, loads = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            remaining, bin_id = open_bins.pop(best_fit_idx)
        else:
            remaining = next(c for c in by_unit_cost if c >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bin_ids, offsets, [next(c for c in by_cost if c >= load) for load in loads]


def fill_sequences(
    placements: DataFrame,
    docs: DataFrame,
    costs: Mapping[int, float],
    pad_token_id: int,
    tokens_column: str = "tokens",
    id_column: str = "doc_id",
) -> DataFrame:
    """Build sequences from the ``placements`` that ``pack_documents`` made with the same ``costs``.

    The result has one row per sequence: ``sequence_id``, its ``tokens`` padded with
    ``pad_token_id``, and the ``ids`` and ``offsets`` of its chunks, from which a trainer builds
    attention masks. Chunks are joined to their tokens by id, so rows that share an id, including
    null, are treated as duplicates.
    """
    limit_arrow_batch_size(docs.sparkSession)
    max_length = max(costs)
    chunks_sql = f"transform(sequence(1, size(tokens), {max_length}), at -> slice(tokens, at, {max_length}))"
    chunks = (
        docs.select(
            col(id_column).cast("long").alias("id"), col(tokens_column).alias("tokens")
        )
        .filter("size(tokens) > 0")
        .selectExpr("struct(id) AS key", f"posexplode({chunks_sql}) AS (piece, tokens)")
        .dropDuplicates(["key", "piece"])
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "key.id", "tokens")))
    packed_tokens = flatten("parts.tokens")
    pad_tokens = array_repeat(
        lit(pad_token_id), col("capacity") - F.size(packed_tokens)
    )
    join_key = struct(col(id_column).alias("id")).alias("key")
    keyed_placements = placements.select(
        join_key, "piece", "sequence_id", "capacity", "offset"
    )
    return (
        split_join(keyed_placements, chunks, ["key", "piece"])
        .groupBy("sequence_id", "capacity")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concat(packed_tokens, pad_tokens).alias("tokens"),
            col("parts.id").alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _number_duplicates(df: DataFrame, batch_size: int) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows, generated ``batch_size`` at a time."""
    row_counts = materialize(df.groupBy(*df.columns).count())
    duplicates = (
        row_counts.filter("count > 1")
        .selectExpr("*", f"explode(sequence(1, count - 1, {batch_size})) AS first")
        .repartition(*df.columns, "first")
        .selectExpr(
            *df.columns,
            f"explode(sequence(first, least(first + {batch_size}, count) - 1))",
        )
    )
    return row_counts.selectExpr(*df.columns, "0L AS copy").union(duplicates)
