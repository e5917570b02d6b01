"""Data skew mitigation: salting, range partitioning and skew-aware joins.

Partitioning a window by group and salt does not guarantee that the group is spread across tasks.
If the rows are already partitioned by group, Spark skips the shuffle, so an explicit repartition is
required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from gaugeway.session import materialize, parallelism

MAX_BROADCAST_BYTES = 32 << 20
MAX_EXCEPTIONS = 10_000
MAX_SLICES = 4096
_SAMPLES_PER_BLOCK = 8
_LANES_PER_BLOCK = 8


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` and a ``_slice`` salt column that splits each group evenly.

    The salt is a hash of ``by`` rather than a random value, so task retries are deterministic.
    """
    salt = expr(f"pmod(hash({', '.join(by)}), {_num_slices(df)})")
    return df.withColumn("_slice", salt).repartition(*keys, "_slice")


def salted_group_size(df: DataFrame, rows_per_slice: int) -> int:
    """Return the size of a ``repartition_with_salt`` group given the row count of each slice."""
    return rows_per_slice * _num_slices(df)


def range_block_id(df: DataFrame, order: Sequence[str]) -> Column:
    """Return a block ID, non-decreasing in ``order``, that splits ``df`` into similar-sized ranges.

    ``order`` must start with a timestamp and an ID column. Range boundaries come from a bounded
    sample, so a burst is split into many narrow blocks, even within one timestamp. The boundaries
    only affect how work is distributed: the expression is valid for any rows with these columns, so
    ``df`` can be a cheaper proxy for the actual data.
    """
    time_col, id_col = order[:2]
    sort_key = f"array(unix_micros({time_col}), bigint({id_col}))"
    num_blocks = _num_slices(df)
    sample_modulus = df.count() // (num_blocks * _SAMPLES_PER_BLOCK) + 1
    sample = df.filter(f"pmod(xxhash64({time_col}, {id_col}), {sample_modulus}) = 0")
    bounds_sql = f"filter(sort_array(collect_set({sort_key})), (p, i) -> i % {_SAMPLES_PER_BLOCK} = 0)"
    bounds_json = sample.selectExpr(f"to_json({bounds_sql})").first()[0]

    # Binary search for the number of boundaries at or before each row's sort key.
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(bounds_json.count("[").bit_length()))
    )
    bound = f"get(from_json('{bounds_json}', 'array<array<bigint>>'), n + step - 1)"
    search = f"aggregate(array({steps}), 0, (n, step) -> if({bound} <= {sort_key}, n + step, n))"
    # Make the result non-nullable, or a join on it would repeat the search to filter out nulls.
    return expr(f"coalesce({search}, 0)")


def key_hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash keys into a bounded number of buckets (``lane``), cheap to count at any cardinality."""
    return pmod(xxhash64(*keys), lit(_LANES_PER_BLOCK * _num_slices(df))).alias("lane")


def is_hot_bucket(bucket: Column, bucket_counts: DataFrame) -> Column:
    """Return whether a row's ``key_hash_bucket`` exceeds the average ``range_block_id`` block size.

    ``bucket_counts`` holds the ``count`` per bucket. If a bucket fits in a block, so does every key
    in it, and those keys do not need to be split.
    """
    bucket_sizes = dict(bucket_counts.select("lane", "count").collect())
    rows_per_block = sum(bucket_sizes.values()) / _num_slices(bucket_counts)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > rows_per_block
    ]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def split_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a per-key aggregate in a way that lets Spark split hot keys.

    Adaptive query execution splits skewed partitions only if both inputs come directly from a
    shuffle and the next operator does not rely on their partitioning. An aggregation on the same
    keys before or after the join prevents this. An extra derived join key forces separate shuffles.
    """
    hash_col = "_route"
    while hash_col in map(str.lower, rows.columns):
        hash_col = f"_{hash_col}"
    key_hash = expr(f"hash(string({keys[0]})) AS {hash_col}")
    joined = rows.select("*", key_hash).join(
        per_key.select("*", key_hash), [*keys, hash_col], how
    )
    return joined.drop(hash_col)


def fits_broadcast(materialized: DataFrame) -> bool:
    """Whether a materialized result measures no more than ``MAX_BROADCAST_BYTES``."""
    size_bytes = materialized.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a typically small lookup table, avoiding a shuffle if it can be broadcast.

    By default, Spark only learns the actual size after shuffling both sides. ``per_key`` is instead
    materialized and measured first, and broadcast only if it is within ``MAX_BROADCAST_BYTES``.
    """
    lookup = materialize(per_key)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return split_join(rows, lookup, keys, how)


def rare_join(
    rows: DataFrame, exceptions: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join to a few fixed-width ``exceptions``, collecting instead of materializing them.

    Falls back to ``lookup_join`` if there are more than ``MAX_EXCEPTIONS``.
    """
    collected = exceptions.limit(MAX_EXCEPTIONS + 1).toArrow()
    if len(collected) > MAX_EXCEPTIONS:
        return lookup_join(rows, exceptions, keys, how)
    lookup = (
        rows.sparkSession.createDataFrame(collected)
        if len(collected)
        else exceptions.limit(0)
    )
    return rows.join(broadcast(lookup), list(keys), how)


def _num_slices(df: DataFrame) -> int:
    """Return the slice count: several per task, as slices are hash-partitioned and can collide."""
    return min(8 * parallelism(df.sparkSession), MAX_SLICES)
