"""Merge a gateway's ingest streams. A malformed body terminates only its own stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gaugeway.operators.decode import READING_FIELDS
from gaugeway.operators.encode import decode_protobuf, flatten_requests
from gaugeway.operators.skew import rare_join, split_join
from gaugeway.session import materialize

STREAM_KEYS = ["gateway_id", "stream_id"]
REQUEST_COLUMNS = ["seq", "arrived_at", *STREAM_KEYS, "ingestor_id", *READING_FIELDS]

_BEFORE_BREAK = "(broken_at IS NULL OR arrived_at < broken_at OR (arrived_at = broken_at AND seq < broken_seq))"


def merge_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union named inputs (all batch or all streaming), keeping duplicates and adding ``source``."""
    tagged = [df.select(lit(name).alias("source"), "*") for name, df in streams.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def find_stream_breaks(
    decoded: DataFrame,
    known_breaks: DataFrame | None = None,
    stream_keys: Sequence[str] = STREAM_KEYS,
) -> DataFrame:
    """Return ``broken_at`` and ``broken_seq`` for each stream's first malformed body.

    ``known_breaks`` holds the breaks found in earlier batches.
    """
    breaks = decoded.filter("error IS NOT NULL").selectExpr(
        *stream_keys, "arrived_at AS broken_at", "seq AS broken_seq"
    )
    if known_breaks is not None:
        breaks = breaks.unionByName(known_breaks)
    first_break = expr("min(struct(broken_at, broken_seq)) AS first")
    return breaks.groupBy(*stream_keys).agg(first_break).select(*stream_keys, "first.*")


def filter_before_breaks(
    decoded: DataFrame, breaks: DataFrame, stream_keys: Sequence[str] = STREAM_KEYS
) -> DataFrame:
    """Keep the requests that arrived before their stream's first malformed body."""
    return (
        rare_join(decoded, breaks, stream_keys, "left")
        .filter(_BEFORE_BREAK)
        .select(decoded.columns)
    )


def merged_requests(recorded: DataFrame, captured: DataFrame) -> DataFrame:
    """Union the requests recorded as fields with those captured as protobuf bytes."""
    decoded = materialize(decode_protobuf(captured).drop("body"))
    return merge_streams(
        {
            "fields": flatten_requests(recorded).select(REQUEST_COLUMNS),
            "wire": filter_before_breaks(decoded, find_stream_breaks(decoded)).select(
                REQUEST_COLUMNS
            ),
        }
    )


def summarize_stream_endings(captured: DataFrame) -> DataFrame:
    """Return each captured stream's break position and its accepted, lost and malformed counts."""
    decoded = materialize(
        decode_protobuf(captured).select(*STREAM_KEYS, "arrived_at", "seq", "error")
    )
    return (
        split_join(decoded, find_stream_breaks(decoded), STREAM_KEYS, "left")
        .groupBy(STREAM_KEYS)
        .agg(
            expr("min(arrived_at) AS opened_at"),
            expr("min(broken_seq) AS broken_seq"),
            expr("min(broken_at) AS broken_at"),
            expr(f"count_if({_BEFORE_BREAK}) AS accepted"),
            expr(f"count_if(error IS NULL AND NOT {_BEFORE_BREAK}) AS lost"),
            expr("count(error) AS malformed"),
        )
    )
