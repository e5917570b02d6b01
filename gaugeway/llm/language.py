"""Language identification using rank-order profiles of character n-grams.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists
the most frequent n-grams of a text or language by rank. An n-gram is one to four characters of a
lower-cased, space-padded word. It is identified by a 48-bit hash, which also breaks ties.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
    when,
)

from gaugeway.functions.binding import let
from gaugeway.llm.batches import (
    limit_arrow_batch_size,
    ranks_in_runs,
    run_starts,
    slice_by_bytes,
    to_strings,
)
from gaugeway.llm.columns import with_struct_fields
from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 48
NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = ord(" ")
_CHUNK_CHARS = 1 << 16
_SALT_BUCKETS = 64

_Counts = tuple[np.ndarray, np.ndarray]
"""Sorted keys and their counts. A key packs a text index (high bits) and an n-gram hash."""


class LanguageProfiles:
    """Ranked n-gram profiles for each language, used to classify texts."""

    def __init__(
        self, ranked: Mapping[str, Sequence[int]], size: int, text_size: int
    ) -> None:
        self.ranked = {language: list(ranked[language]) for language in sorted(ranked)}
        self.size, self.text_size = size, text_size
        self._grams = np.array(sorted(set().union(*ranked.values())), np.uint64)
        # One row per language. -1 marks a missing n-gram; the last column is for unseen n-grams.
        self._ranks = np.full(
            (len(ranked), len(self._grams) + 1), -1, np.min_scalar_type(-size)
        )
        for row, ngrams in zip(self._ranks, self.ranked.values()):
            row[np.searchsorted(self._grams, np.array(ngrams, np.uint64))] = np.arange(
                len(ngrams)
            )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language as ``lang_pred``, with ``score`` and ``margin``."""
        text_ids, ngrams = _text_profiles(texts, self.text_size)
        text_ranks = ranks_in_runs(text_ids)
        columns = pc.index_in(ngrams, pa.array(self._grams)).fill_null(-1).to_numpy()
        max_dist = np.bincount(text_ids, minlength=len(texts)) * self.size
        best_lang = np.full(len(texts), UNDETERMINED, object)
        best_dist = np.full(len(texts), np.inf)
        second_dist = max_dist
        for language, row in zip(self.ranked, self._ranks):
            ranks = row[columns]
            out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - text_ranks))
            dist = np.bincount(text_ids, out_of_place, len(texts))
            second_dist = np.minimum(second_dist, np.maximum(dist, best_dist))
            is_closer = (dist < best_dist) & (max_dist > 0)
            best_lang[is_closer], best_dist[is_closer] = language, dist[is_closer]
        scores = [
            np.maximum(d - best_dist, 0) / np.maximum(d, 1)
            for d in (max_dist, second_dist)
        ]
        fields = [pa.array(best_lang, pa.string()), *scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "margin"])


def fit_profiles(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    size: int = 2000,
    text_size: int = 300,
) -> LanguageProfiles:
    """Rank each language's ``size`` most frequent n-grams, without sampling or truncating texts.

    Prediction uses a text's ``text_size`` most frequent n-grams. Rows with a null text or language
    are ignored, and rows are not deduplicated. More than ``MAX_LANGUAGES`` languages raises
    ``ValueError``, which bounds the size of the model sent to each task.
    """
    if not 0 < text_size <= size:
        raise ValueError(
            f"text_size must be from 1 to size, got {text_size} and {size}"
        )
    limit_arrow_batch_size(labelled.sparkSession)
    counts = (
        labelled.select(
            col(language).cast("string").alias("language"), col(text).alias("text")
        )
        .dropna()
        .mapInArrow(_count_by_language, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg((-F.sum("n")).alias("rarity"))
    )
    # Rank within salt buckets so only each bucket's top n-grams reach the per-language aggregation.
    salted_window = Window.partitionBy("language", col("gram") % _SALT_BUCKETS).orderBy(
        "rarity", "gram"
    )
    candidates = counts.withColumn("place", row_number().over(salted_window)).filter(
        f"place <= {size}"
    )
    top_ngrams = F.slice(sort_array(collect_list(struct("rarity", "gram"))), 1, size)
    ranked = dict(
        candidates.groupBy("language").agg(top_ngrams["gram"]).take(MAX_LANGUAGES + 1)
    )
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"column {language} names over {MAX_LANGUAGES} languages")
    return LanguageProfiles(ranked, size, text_size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the minimum out-of-place distance, and its confidence.

    ``score`` is 1 minus the ratio of that distance to the maximum possible: 1 for identical ranks
    and 0 for no shared n-grams. ``margin`` is computed the same way against the distance to the
    second-best language. Ties have a margin of 0 and resolve to the language that sorts first.

    Text that is null or has no letters yields ``und`` with 0 for both, as does all text if
    ``profiles`` is empty. Texts are never truncated, and rows are classified independently, without
    a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, _predict_language(profiles, text))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    min_margin: float = 0.05,
    text: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, whose text is in one of ``languages`` (default: all in ``profiles``).

    Drops texts with no letters, texts below ``min_score`` (a poor match for every profile), and
    ambiguous texts below ``min_margin``, such as an even mix of two languages.
    """
    allowed_languages = list(profiles.ranked if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        is_confident = (prediction.score >= min_score) & (
            prediction.margin >= min_margin
        )
        return prediction.lang_pred.isin(allowed_languages) & is_confident

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(let(_predict_language(profiles, text), is_accepted))


def _predict_language(profiles: LanguageProfiles, text: str) -> Column:
    @arrow_udf("lang_pred string, score double, margin double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [profiles.predict(chunk) for chunk in slice_by_bytes(texts)]
        )

    return predict_batch(when(col(text).rlike(r"\p{L}"), col(text)))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            joined = (
                " ".join(to_strings(chunk))
                for chunk in slice_by_bytes(texts, 4 * _CHUNK_CHARS)
            )
            ngrams, counts = _totals(
                partial for text in joined for partial in _count_ngrams_by_chunk([text])
            )
            columns = [
                pa.repeat(language, len(ngrams)),
                ngrams.astype(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["language", "gram", "n"])


def _text_profiles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes for each text's top ``size`` n-grams, in rank order."""
    offset, profiles = 0, []
    for chunk in slice_by_bytes(texts, _CHUNK_CHARS // 2):
        keys, counts = _totals(_count_ngrams_by_chunk(to_strings(chunk)))
        text_ids = (keys >> NGRAM_HASH_BITS).view(np.int64)
        # Sorting packed (text, inverted count, position) integers is much faster than an argsort.
        max_count = counts.max(initial=0)
        index_bits = len(keys).bit_length()
        sort_keys = text_ids * (max_count + 1) + max_count - counts
        order = np.sort(sort_keys << index_bits | np.arange(len(keys))) & (
            (1 << index_bits) - 1
        )
        top = order[ranks_in_runs(text_ids) < size]
        profiles.append(
            (offset + text_ids[top], keys[top] & ((1 << NGRAM_HASH_BITS) - 1))
        )
        offset += len(chunk)
    return tuple(map(np.concatenate, zip(*profiles)))


def _count_ngrams_by_chunk(texts: list[str]) -> Iterator[_Counts]:
    """Yield partial n-gram counts for chunks of at most ``_CHUNK_CHARS`` characters."""
    padded = [f" {text} " for text in texts]
    code_points = _normalize_code_points("".join(padded) + " " * MAX_NGRAM_LENGTH)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint16), list(map(len, padded)))
    for offset in range(0, len(text_ids), _CHUNK_CHARS):
        yield _count_ngrams(
            code_points[offset:], text_ids[offset : offset + _CHUNK_CHARS]
        )


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lower-cased code points, replacing all but letters and combining marks with spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


def _count_ngrams(code_points: np.ndarray, text_ids: np.ndarray) -> _Counts:
    """Count the n-grams that start within the first ``len(text_ids)`` code points."""
    n = len(text_ids)
    code_points = code_points[: n + MAX_NGRAM_LENGTH].astype(np.uint64)
    in_word = code_points != _SPACE
    prefix = text_ids.astype(np.uint64) << NGRAM_HASH_BITS
    hashes = np.zeros(n, np.uint64)
    same_word = np.ones(n, bool)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[offset : offset + n]) * np.uint64(
            NGRAM_HASH_MULTIPLIER
        )
        if offset < 2:
            valid = in_word[:n] | in_word[offset : offset + n]
        else:
            valid = same_word = same_word & in_word[offset - 1 : offset - 1 + n]
        keys.append((hashes >> (64 - NGRAM_HASH_BITS) | prefix).compress(valid))
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def _totals(partials: Iterator[_Counts]) -> _Counts:
    """Sum partial counts in linear time by merging only once pending keys outnumber merged ones."""

    def merge(buffer: list[_Counts]) -> _Counts:
        keys, counts = map(np.concatenate, zip(*buffer))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    buffer, n_pending = [next(partials)], 0
    for partial in partials:
        buffer.append(partial)
        n_pending += len(partial[0])
        if n_pending > max(len(buffer[0][0]), _CHUNK_CHARS):
            buffer, n_pending = [merge(buffer)], 0
    return merge(buffer) if buffer[1:] else buffer[0]
