"""Near-duplicate detection using MinHash (Broder, 1997) with LSH banding.

1. Documents with the same set of word shingles are deduplicated to one representative.
2. Representatives whose signatures match on a band share a bucket.
3. Full signatures are compared within buckets. Each connected component is a candidate group.
4. Edges are verified on the full shingle sets within candidate groups. Each set is thus shuffled
   once rather than once per band or pair, and only for documents that have a likely match.
5. Alternating large-star and small-star steps compute connected components from the edges.

Boilerplate shared by many documents produces hot buckets of dissimilar documents. Such a bucket
becomes a candidate group without a full search, and a prefix filter then splits it without losing
edges.

Words are split on ASCII whitespace, with A to Z lower-cased. Shingles are represented by 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, struct, when

from gaugeway.llm.batches import (
    limit_arrow_batch_size,
    offsets,
    to_bytes,
    run_starts,
    slice_by_bytes,
)
from gaugeway.llm.columns import unique_column_name
from gaugeway.llm.linking import Matcher, plan_candidate_groups, find_spanning_edges
from gaugeway.llm.lookups import join_with_prefilter, anti_join_keys
from gaugeway.llm.prefixes import prefix_components
from gaugeway.operators.components import connected_components
from gaugeway.operators.skew import lookup_join, split_join
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHINGLES_PER_BATCH = 512
# Groups that still have many outliers after this many splits are searched tile by tile.
_MAX_GROUP_SPLITS = 3


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about five in a million at the threshold, and
    under one in a hundred million at 0.85. A pair below the threshold is never matched.

    Attributes:
        shingle_words: Consecutive words per shingle. A shorter text is one shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        bands: Number of LSH bands, and therefore buckets per document.
        band_rows: Number of MinHash values per band.
        block_size: Approximate number of bucket or candidate group members searched together.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_size: int = 256
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )
        for name in ("shingle_words", "bands", "band_rows", "block_size"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def signature_matcher(self, payloads: Sequence[bytes]) -> Matcher:
        """Build a signature matcher that allows five standard deviations below the threshold."""
        signatures = np.frombuffer(b"".join(payloads), "<u2").reshape(len(payloads), -1)
        expected = self.hashes * self.threshold
        min_matches = expected - 5 * math.sqrt(expected * (1 - self.threshold))
        return (
            lambda member, candidates: (
                signatures[candidates] == signatures[member]
            ).sum(axis=1)
            >= min_matches
        )

    def set_matcher(self, payloads: Sequence[bytes]) -> Matcher:
        """Build a matcher that checks the Jaccard threshold exactly, using integer arithmetic."""
        threshold = self.exact_threshold
        sizes = np.array([len(payload) // 8 for payload in payloads])
        encoded = pa.array(np.frombuffer(b"".join(payloads), "<u8")).dictionary_encode()
        sets = np.split(encoded.indices.to_numpy(), offsets(sizes)[1:-1])
        member_mask = np.zeros(len(encoded.dictionary), np.int32)

        def match_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            member_mask[sets[member]] = 1
            is_shared = member_mask.take(
                np.concatenate([sets[i] for i in candidates.tolist()])
            )
            member_mask[sets[member]] = 0
            intersection = np.add.reduceat(
                is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[member] + sizes[candidates] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return match_candidates


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents that match directly or transitively, returning one row per integer id.

    The columns are the id, ``n_shingles``, ``component_id`` (the smallest id in the cluster),
    ``kept`` (whether the id equals ``component_id``) and ``n_rows``. Rows that share an id are
    treated as duplicates of one document and counted in ``n_rows``. Null or blank texts have no
    shingles and match nothing. The same goes for rows with a null id, which are reported as a
    single row marked as kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    sketch = _sketch(when(col("id").isNotNull(), col("text")), minhash)
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    representative = F.min(struct("id", "n_shingles", "signature")).alias("first")
    distinct_sketches = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )

    candidates = _with_shingle_sets(
        join_with_prefilter(
            texts, _find_candidate_groups(distinct_sketches, minhash), "id"
        ),
        minhash,
    )
    roots = connected_components(
        _find_verified_edges(candidates, minhash, _MAX_GROUP_SPLITS)
    )

    clusters = distinct_sketches.join(roots, col("id") == col("node"), "left").select(
        "digest", coalesce("root", "id").alias("root")
    )
    return (
        split_join(sketches.drop("signature"), clusters, ["digest"], "left")
        .groupBy("id")
        .agg(
            expr("max(n_shingles) AS n_shingles"),
            expr("least(id, min(root)) AS component_id"),
            expr("least(id, min(root)) <=> id AS kept"),
            expr("count(*) AS n_rows"),
        )
        .withColumnRenamed("id", id_column)
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per ``cluster_near_duplicates`` cluster, and all rows with a null id."""
    key_col = unique_column_name(docs, "key")
    doc_id = col(id_column).cast("long")
    clusters = cluster_near_duplicates(
        docs.select(id_column, text_column).toDF("id", "text"), minhash, "id"
    )
    duplicates = materialize(
        clusters.filter("NOT kept OR n_rows > 1").select("id", "kept").dropna()
    )
    unique_docs = anti_join_keys(docs, doc_id, duplicates.select("id"))
    repeated_ids = duplicates.filter("kept").select("id").toDF(key_col)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = join_with_prefilter(
        docs.withColumn(key_col, doc_id), repeated_ids, key_col
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def _find_candidate_groups(distinct_sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Group documents by LSH bucket and signature match, in ``plan_candidate_groups`` format."""
    band_bytes = 2 * minhash.band_rows
    bands = distinct_sketches.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    buckets = bands.selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS group",
        "id",
        f"{2 * minhash.hashes} AS bytes",
    )
    signatures = distinct_sketches.selectExpr("id", "signature AS payload")
    candidates = plan_candidate_groups(buckets, minhash.block_size).join(
        signatures, "id"
    )
    edges = find_spanning_edges(
        candidates,
        minhash.signature_matcher,
        lambda hot_buckets: hot_buckets.select("label", "bulk"),
    )
    sizes = distinct_sketches.selectExpr("id", "8 * n_shingles AS bytes")
    return _components_to_groups(connected_components(edges), sizes, minhash)


def _find_verified_edges(
    candidates: DataFrame, minhash: MinHash, max_splits: int
) -> DataFrame:
    """Verify edges within candidate groups, splitting hot groups up to ``max_splits`` levels deep."""

    def split_and_verify(hot_groups: DataFrame) -> DataFrame:
        roots = prefix_components(hot_groups, minhash.exact_threshold)
        subgroups = _components_to_groups(
            roots, hot_groups.selectExpr("id", "length(payload) AS bytes"), minhash
        )
        regrouped = lookup_join(hot_groups.select("id", "payload"), subgroups, ["id"])
        return _find_verified_edges(regrouped, minhash, max_splits - 1)

    return find_spanning_edges(
        candidates, minhash.set_matcher, split_and_verify if max_splits else None
    )


def _components_to_groups(
    roots: DataFrame, sizes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Convert components to ``plan_candidate_groups`` format; ``sizes`` has ``bytes`` per ``id``."""
    members = roots.selectExpr(
        "root AS group", "explode(array(node, root)) AS id"
    ).distinct()
    return plan_candidate_groups(members.join(sizes, "id"), minhash.block_size)


def _sketch(text: Column, minhash: MinHash) -> Column:
    """Compute a text's shingle count, shingle set digest and signature (16 bits per MinHash)."""
    rng = np.random.default_rng(minhash.seed)
    multipliers, addends = rng.integers(
        1 << 64, size=(2, minhash.hashes, 1), dtype=np.uint64
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        # The upper half of a * x + b modulo 2**64 is a strongly universal hash of a 32-bit x.
        min_hashes = np.full(minhash.hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashed = multipliers * (shingles[start : start + _SHINGLES_PER_BATCH] >> 32)
            hashed += addends
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype("<u2").tobytes()

    @arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, minhash.shingle_words)
        rows = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                compute_signature(shingles),
            )
            for shingles in sets
        ]
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "signature": pa.binary(),
        }
        return pa.array(rows, pa.struct(fields))

    return sketch(text)


def _with_shingle_sets(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace ``text`` with its shingle set as ``payload``.

    Empty sets are dropped, and (id, set) pairs are deduplicated within each partition.
    """

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sets = _shingle_sets(batch["text"], minhash.shingle_words)
            payloads = []
            for doc_id, shingles in zip(batch["id"].to_pylist(), sets):
                key = doc_id, xxhash.xxh3_64_intdigest(shingles)
                is_new = len(shingles) and key not in seen
                payloads.append(shingles.astype("<u8").tobytes() if is_new else None)
                seen.add(key)
            payload = pa.array(payloads, pa.binary())
            yield batch.drop_columns("text").append_column(
                "payload", payload
            ).drop_null()

    return members.select("group", "id", "size", "blocks", "text").mapInArrow(
        shingle_partition, "group long, id long, size long, blocks long, payload binary"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for words in _word_hashes(texts):
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1
        shingles = words[:num_shingles].copy()
        for offset in range(1, width):
            shingles ^= shingles >> 29
            shingles *= _HASH_MULTIPLIER
            shingles += words[offset : offset + num_shingles]
        shingles.sort()
        yield shingles[run_starts(shingles)]


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in slice_by_bytes(texts):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(chunk))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        vocab_hashes = map(xxhash.xxh3_64_intdigest, to_bytes(encoded.dictionary))
        word_hashes = np.fromiter(vocab_hashes, np.uint64).take(
            encoded.indices.to_numpy()
        )
        yield from np.split(word_hashes, words.offsets.to_numpy()[1:-1])
