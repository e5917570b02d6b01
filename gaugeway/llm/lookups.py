"""Join a corpus to a lookup table that matches few of its rows, without shuffling all the others.

The lookup table is broadcast if its measured size allows. Otherwise a size-bounded Bloom filter is
broadcast instead, and only the rows that pass it reach the exact shuffle join. The filter sets all
bits of a key in one word (Putze, Sanders and Singler, 2007), so built-in expressions can probe it.
It has no false negatives, and is skipped when it would not be selective enough.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gaugeway.llm.columns import unique_column_name
from gaugeway.operators.skew import fits_broadcast, split_join
from gaugeway.session import materialize

# A page is a row of 64 words of 64 bits, so the largest filter is about 26 MB.
MAX_PAGES = 50_000
_PAGE_BITS = 64 * 64
_BITS_PER_KEY = 16
_MAX_PROBES = 4


def join_with_prefilter(
    rows: DataFrame, lookup_df: DataFrame, key: str, also: Column | None = None
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df`` on ``key``, which must have the same type on both sides.

    Rows that satisfy ``also`` are kept even if unmatched, with nulls as in a left join.
    """
    matched_col = unique_column_name(rows, "paired")
    materialized = materialize(lookup_df)
    keep_unmatched = lit(False) if also is None else also
    flagged_lookup = materialized.withColumn(matched_col, lit(True))
    how = "inner" if also is None else "left"
    if fits_broadcast(materialized):
        joined = rows.join(broadcast(flagged_lookup), key, how)
    else:
        flagged, bloom_col = _with_bloom_flag(rows, materialized, key)
        candidates = flagged.filter(col(bloom_col) | keep_unmatched).drop(bloom_col)
        joined = split_join(candidates, flagged_lookup, [key], how)
    return joined.filter(col(matched_col) | keep_unmatched).drop(matched_col)


def anti_join_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose ``key`` is null or not in ``excluded_keys``.

    ``excluded_keys`` has a single column of the same type as ``key``. If it is too large to
    broadcast, ``rows`` is scanned twice.
    """
    key_col = unique_column_name(rows, "key")
    keyed = rows.withColumn(key_col, key)
    materialized = materialize(excluded_keys.toDF(key_col))
    if fits_broadcast(materialized):
        return keyed.join(broadcast(materialized), key_col, "left_anti").drop(key_col)
    flagged, bloom_col = _with_bloom_flag(keyed, materialized, key_col)
    false_positives = split_join(
        flagged.filter(col(bloom_col)), materialized, [key_col], "left_anti"
    )
    return (
        flagged.filter(~col(bloom_col))
        .drop(key_col, bloom_col)
        .union(false_positives.drop(key_col, bloom_col))
    )


def _with_bloom_flag(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, str]:
    """Add a Bloom filter membership flag, and return the DataFrame and the flag's column name.

    The flag is false only where ``key`` is definitely not in ``lookup_df``.
    """
    bloom_col = unique_column_name(rows, "passes")
    entry_col = unique_column_name(rows, "entry")
    num_keys = lookup_df.count()
    num_pages = min(math.ceil(num_keys * _BITS_PER_KEY / _PAGE_BITS), MAX_PAGES)
    num_probes = min(num_pages * _PAGE_BITS // (2 * num_keys), _MAX_PROBES)
    if not num_probes:
        return rows.withColumn(bloom_col, lit(True)), bloom_col

    def slice_hash(index: int) -> Column:
        return shiftright(xxhash64(key), 6 * index).bitwiseAND(63).cast("int")

    bits = (
        call_function("shiftleft", expr("1L"), slice_hash(i)) for i in range(num_probes)
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    word_idx = slice_hash(_MAX_PROBES)
    page_idx = shiftrightunsigned(xxhash64(key), 6 * (_MAX_PROBES + 1)) % num_pages
    bloom_filter = (
        lookup_df.groupBy(page_idx.alias("page"), word_idx.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy("page")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS filled"))
        .selectExpr(
            "page",
            "transform(sequence(0, 63), at -> coalesce(filled[at], 0L)) AS words",
        )
        .select(struct("page", "words").alias(entry_col))
    )
    joined = rows.join(broadcast(bloom_filter), page_idx == col(entry_col).page, "left")
    might_contain = col(entry_col).words[word_idx].bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn(bloom_col, might_contain).drop(entry_col), bloom_col
