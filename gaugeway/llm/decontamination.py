"""Find benchmark passages in training documents by winnowing, in built-in expressions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k consecutive words and keeps the
smallest hash of every w consecutive ones. Any span of k + w - 1 words thus selects a fingerprint
that depends on nothing but the span, so two texts that share such a span share a fingerprint. Only
fingerprints are joined, about one for four words. Each hit is then extended to the windows that
selected it, and these are compared word for word, so the result is exact.

A word is a run of digits, letters a to z and non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from gaugeway.functions.binding import let
from gaugeway.llm.lookups import join_with_prefilter, anti_join_keys
from gaugeway.session import materialize

_WORD = r"[a-z0-9\x80-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Measure how much of each document is made of passages of ``benchmark`` (item_id, text).

    Any ``window`` consecutive words of an item are a window, and so is a whole shorter item. A word
    is hit if it lies in an occurrence of a window. Beside the id, the result has:

    * ``n_words`` and ``n_hit``: the document's words, and those that are hit;
    * ``items``: the ids of the items that occur, as sorted strings;
    * ``spans``: the runs of hit words, each from ``start`` up to ``stop``, counted from 0;
    * ``contaminated``: whether some words, and at least the share ``min_share``, are hit.

    A null text has no words, in either table. Repeated rows count once. A null id is an id like any
    other in ``docs``; an item without one hits words but is not listed. Texts are read whole.
    """
    found = _measure_contamination(docs, benchmark, window, min_share, id_column, text)
    return found.select(col("key.id").alias(id_column), *found.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows, unchanged, that ``find_contamination`` does not call contaminated."""
    found = _measure_contamination(docs, benchmark, window, min_share, id_column, text)
    return anti_join_keys(
        docs, _document_key(id_column, text), found.filter("contaminated").select("key")
    )


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array, which is empty for null."""
    is_ascii = octet_length(text) == F.length(text)
    folded = translate(text, ascii_uppercase, ascii_lowercase)
    lowered = coalesce(when(is_ascii, lower(text)).otherwise(folded), lit(""))
    return regexp_extract_all(lowered, lit(_WORD), 0)


def winnow(words: Column, span: int) -> Column:
    """The fingerprints that every ``span`` consecutive ``words`` select.

    Each has its ``hash`` and the starts of the ``first`` and ``last`` span that selected it.
    """

    def runs(minima: Column) -> Column:
        def fingerprints(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: struct(
                    minima[start].alias("hash"),
                    start.alias("first"),
                    (coalesce(get(starts, i + 1), size(minima)) - 1).alias("last"),
                ),
            )

        def changes(i: Column) -> Column:
            return (i == 0) | (minima[i] != get(minima, i - 1))

        return let(F.filter(_starts(minima, 1), changes), fingerprints)

    return let(_span_minima(words, span), runs)


def _measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_share: float,
    id_column: str,
    text: str,
) -> DataFrame:
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    texts = docs.select(
        _document_key(id_column, text).alias("key"), col(text).alias("text")
    )
    windows = materialize(_benchmark_windows(benchmark, window))
    scanned = materialize(_fingerprint_hits(texts, windows, window))
    covered = _verify_hits(
        texts, scanned.filter("size(hits) > 0").select("key", "hits"), windows
    )

    share = Fraction(min_share).limit_denominator(1_000_000)
    positions = coalesce("positions", F.array())
    n_hit = size(positions).cast("long")
    enough = n_hit * share.denominator >= col("n_words") * share.numerator
    return scanned.join(covered, "key", "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("items", F.array()).alias("items"),
        _positions_to_runs(positions).alias("spans"),
        ((n_hit > 0) & enough).alias("contaminated"),
    )


def _document_key(id_column: str, text: str) -> Column:
    """Tells documents apart even if their ids are null or clash."""
    return struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item's windows, with the fingerprint that any occurrence of them must select.

    A short item is looked up by its first 1, 2, 4, ... words. So documents are winnowed at a few
    span lengths at most, however many lengths the items have.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        split_words(col("text")).alias("words"),
    )

    def cut(words: Column) -> Column:
        length = least(size(words), lit(window))
        return transform(
            _starts(words, length), lambda i: F.slice(words, i + 1, length)
        )

    words, length = col("words"), size("words")
    spans = [window, *(1 << bit for bit in reversed(range((window - 1).bit_length())))]
    lookups = [
        when(
            length >= span,
            struct(lit(span).alias("span"), _span_minima(words, span)[0].alias("hash")),
        )
        for span in spans
    ]
    return (
        items.select("item", explode_outer(let(words, cut)).alias("words"))
        .filter(length > 0)
        .select(
            "item",
            array_join(words, " ").alias("phrase"),
            length.alias("length"),
            coalesce(*lookups).alias("lookup"),
        )
        .select("item", "phrase", "length", "lookup.*")
    )


def _fingerprint_hits(texts: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Each document's ``n_words``, and the ``hits`` of its fingerprints among the benchmark's."""
    spans = windows.agg(sort_array(collect_set("span"))).first()[0] or [window]
    wanted = windows.groupBy("hash").agg(collect_set("length").alias("lengths"))
    selected = let(
        col("words"), lambda words: concat(*(winnow(words, n) for n in spans))
    )
    fingerprints = (
        texts.select("key", split_words(col("text")).alias("words"))
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            selected.alias("selected"),
        )
        .select(
            "key", "n_words", posexplode_outer("selected").alias("nth", "fingerprint")
        )
        .select("key", "n_words", "nth", "fingerprint.*")
    )
    hit = when(col("lengths").isNotNull(), struct("first", "last", "lengths"))
    # One row of each document stays in any case, to carry its number of words.
    return (
        join_with_prefilter(
            fingerprints, wanted, "hash", also=expr("coalesce(nth, 0) = 0")
        )
        .groupBy("key", "n_words")
        .agg(collect_set(hit).alias("hits"))
    )


def _verify_hits(
    texts: DataFrame, suspects: DataFrame, windows: DataFrame
) -> DataFrame:
    """The hit word ``positions`` and the ``items`` of the documents in which windows do occur."""

    def phrases(words: Column) -> Column:
        def around(hit: Column) -> Column:
            def starting(start: Column) -> Column:
                def phrase(length: Column) -> Column:
                    joined = array_join(F.slice(words, start + 1, length), " ")
                    return struct(start.alias("start"), joined.alias("phrase"))

                return transform(hit.lengths, phrase)

            return flatten(transform(sequence(hit.first, hit.last), starting))

        return flatten(transform("hits", around))

    def union(column: str | Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column))))

    candidates = join_with_prefilter(texts, suspects, "key").select(
        "key", inline_outer(let(split_words(col("text")), phrases))
    )
    known = windows.groupBy("phrase", "length").agg(
        sort_array(collect_set("item")).alias("items")
    )
    covered = sequence("start", col("start") + col("length") - 1)
    return (
        join_with_prefilter(candidates, known, "phrase")
        .groupBy("key")
        .agg(union(covered).alias("positions"), union("items").alias("items"))
    )


def _span_minima(words: Column, span: int) -> Column:
    """For each start of ``span`` words, the smallest hash of the k-grams within them."""
    k = span // 2 + 1
    grams = _sliding_reduce(transform(words, lambda word: xxhash64(word)), k, xxhash64)
    return _sliding_reduce(grams, span - k + 1, least)


def _sliding_reduce(
    array: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Combine every ``width`` consecutive elements. Picking them is much faster than slicing."""

    def windows(items: Column) -> Column:
        return transform(
            _starts(items, width),
            lambda i: combine(*(get(items, i + n) for n in range(width))),
        )

    return let(array, windows) if width > 1 else array


def _starts(array: Column, width: int | Column) -> Column:
    """The positions, from 0, at which ``width`` consecutive elements of ``array`` begin."""
    last = size(array) - width
    return when(last >= 0, sequence(lit(0), last)).otherwise(F.array())


def _positions_to_runs(positions: Column) -> Column:
    """Sorted ``positions`` as runs of consecutive ones."""
    firsts = F.filter(
        positions, lambda at, i: ~get(positions, i - 1).eqNullSafe(at - 1)
    )
    lasts = F.filter(positions, lambda at, i: ~get(positions, i + 1).eqNullSafe(at + 1))
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )
