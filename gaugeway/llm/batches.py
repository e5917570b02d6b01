"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 4 << 20
MAX_SLICE_ROWS = 4096


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    With Spark's default of 64 MiB, each Python worker retains twice as much memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into slices of at most ``max_bytes`` to bound the size of derived arrays.

    A text over the limit gets its own slice. Nulls become empty strings.
    """
    texts = texts.fill_null("")
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, side="right")
            - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield texts[start:stop]
        start = stop


def to_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, since Spark does not guarantee that strings are valid UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode texts, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in to_bytes(texts)]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset for each of ``lengths``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal ``values``."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )
