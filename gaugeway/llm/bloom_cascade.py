"""A Bloom filter cascade for exact set membership over a known universe of keys.

The structure follows Larisch et al., "CRLite" (2017). Level 0 encodes the members, level 1 the
non-members that pass level 0, level 2 the members that pass level 1, and so on until a level has no
false positives. A key is a member if it passes an odd number of levels. The size depends on the
number of members, and only logarithmically on the size of the universe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_or,
    bool_or,
    col,
    lit,
)

from gaugeway.llm.batches import to_bytes
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LEVEL_BYTES = 256 << 20
# False positive rate of the deeper levels, which keeps their combined size below the first level's.
_DEEPER_ERROR_RATE = 1 / 16
_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BloomFilter:
    """One level of the cascade, with its bit array stored as 64-bit ``words``."""

    words: np.ndarray
    probes: int
    seed: int

    def contains(self, keys: list[bytes]) -> np.ndarray:
        word_indices, bit_masks = self.places(keys)
        return (self.words[word_indices] & bit_masks).all(axis=1)

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a word index and single-bit mask for each key and probe, using double hashing."""
        digests = b"".join(xxhash.xxh3_128_digest(key, self.seed) for key in keys)
        hash_pairs = np.frombuffer(digests, "<u8").reshape(-1, 2)
        hashes = hash_pairs[:, :1] + hash_pairs[:, 1:] * np.arange(
            self.probes, dtype=np.uint64
        )
        return (hashes % len(self.words)).astype(np.int64), np.uint64(1) << (
            hashes >> 58
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the members and universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @property
    def size_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask for ``keys``, which must be non-null strings."""
        encoded = keys.dictionary_encode()
        unique_keys = to_bytes(encoded.dictionary)
        levels_passed, candidates = np.zeros(len(unique_keys), int), np.arange(
            len(unique_keys)
        )
        for level in self.levels:
            candidates = candidates[
                level.contains([unique_keys[i] for i in candidates.tolist()])
            ]
            levels_passed[candidates] += 1
        return (levels_passed % 2 == 1)[encoded.indices.to_numpy()]


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade of ``members`` that is exact for every key in ``universe``.

    Both inputs must have a single string column. The universe is never shuffled and is scanned
    twice: once for its cardinality, which sets the first level's false positive rate, and once for
    that level's false positives. Null and duplicate keys are ignored. Raises ``ValueError`` if a
    level would exceed ``MAX_LEVEL_BYTES`` (about 100 million members).
    """
    members_df = materialize(members.toDF("key").dropna().distinct())
    universe_df = universe.toDF("key").dropna()
    count = members_df.count()
    if not count:
        return BloomCascade(())
    universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
    levels = [
        _encode(
            members_df,
            count,
            min(count / (universe_size + 1), _DEEPER_ERROR_RATE),
            seed=0,
        )
    ]
    candidates_df = materialize(
        members_df.withColumn("listed", lit(True))
        .union(
            _apply_bloom_filter(universe_df, levels[0]).withColumn("listed", lit(False))
        )
        .groupBy("key")
        .agg(bool_or("listed").alias("listed"))
    )
    while True:
        false_positives_df = candidates_df.filter(
            col("listed") == (len(levels) % 2 == 0)
        )
        if not (count := false_positives_df.count()):
            return BloomCascade(tuple(levels))
        levels.append(
            _encode(false_positives_df, count, _DEEPER_ERROR_RATE, seed=len(levels))
        )
        candidates_df = materialize(_apply_bloom_filter(candidates_df, levels[-1]))


def _apply_bloom_filter(keys: DataFrame, level: BloomFilter) -> DataFrame:
    @arrow_udf("boolean")
    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(BloomCascade((level,)).contains(batch))

    return keys.filter(might_contain("key"))


def _encode(keys: DataFrame, count: int, error_rate: float, seed: int) -> BloomFilter:
    """Build a filter of ``count`` distinct keys on executors, collecting only the merged words."""
    n_words = math.ceil(-count * math.log(error_rate) / math.log(2) ** 2 / 64)
    if 8 * n_words > MAX_LEVEL_BYTES:
        raise ValueError(f"{count} keys need a filter of over {MAX_LEVEL_BYTES} bytes")
    probes = math.ceil(-math.log2(error_rate))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_filter = BloomFilter(np.zeros(n_words, np.uint64), probes, seed)
        for batch in batches:
            np.bitwise_or.at(
                local_filter.words, *local_filter.places(to_bytes(batch["key"]))
            )
        nonzero = np.flatnonzero(local_filter.words)
        yield pa.record_batch(
            {"word": nonzero, "bits": local_filter.words[nonzero].view(np.int64)}
        )

    merged = (
        keys.select("key")
        .repartition(math.ceil(count / _KEYS_PER_TASK))
        .mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64), probes, seed)
