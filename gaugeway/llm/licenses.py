"""Recognize licences by digests of canonical text, in built-in expressions only.

The canonical form follows the SPDX matching guidelines. It ignores case, white space, punctuation,
comment marks, list numbers, copyright lines and equivalent spellings. Any other change of wording,
such as an added "not", gives another digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from gaugeway.functions.binding import let
from gaugeway.operators.skew import lookup_join

# Equivalent spellings, as they appear once blanks and hyphens are gone, and their canonical forms.
SPELLINGS = {
    "&": "and",
    "licence": "license",
    "isation": "ization",
    "ise": "ize",
    "yse": "yze",
    "dgement": "dgment",
    "logue": "log",
    "favour": "favor",
    "centre": "center",
    "offence": "offense",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
    "copyrightowner": "copyrightholder",
    "https": "http",
}
# A copyright line needs a sign or a year, so a wrapped "copyright notice ..." is not taken for one.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9<\[])|©|\(c\) *+[0-9])[^\r\n]*+"
_LIST_NUMBER = r"[0-9]{1,2}[.)](?=\s)"
_RIGHTS_RESERVED = r"[^\p{L}\p{N}©]*+all rights reserved"
_IGNORED = (
    rf"(?m)^[^\p{{L}}\p{{N}}(©\r\n]*+(?:{_COPYRIGHT_LINE}(?:{_RIGHTS_RESERVED})?|{_LIST_NUMBER})"
    rf"|[.:;] ++{_LIST_NUMBER}"
)


def canonical_digest(text: Column) -> Column:
    """The hexadecimal SHA-256 of the canonical form of ``text``, or null if that is empty."""
    return _digest(array_join(_canonical_lines(text), ""))


def scan_licenses(
    docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Look each whole text up among the ``known`` ones (license, text), and each of its lines too.

    Beside the id, the result has the text's canonical ``digest``, the ``license`` that the entire
    text is, as for a licence file, and as ``notices`` the sorted licences that single lines are.

    A text that is null, or of which nothing is canonical, has no digest and no licence. If known
    texts tie on a digest, the name that sorts first is taken. Repeated rows count once, and a null
    id is an id like any other. Texts are read whole and never shuffled, and only their digests are
    if ``known`` is too large to broadcast.
    """
    digests = (
        known.select(canonical_digest(col("text")).alias("probe"), "license")
        .dropna()
        .groupBy("probe")
        .agg(F.min("license").alias("license"))
    )

    def probes(lines: Column) -> Column:
        return transform(array_prepend(lines, array_join(lines, "")), _digest)

    probed = docs.select(
        col(id_column).alias("id"),
        let(_canonical_lines(col(text)), probes).alias("probes"),
    ).select("id", get("probes", 0).alias("digest"), posexplode_outer("probes"))
    whole = col("pos") == 0
    return (
        lookup_join(
            probed.withColumnRenamed("col", "probe"), digests, ["probe"], "left"
        )
        .filter(whole | col("license").isNotNull())
        .groupBy("id", "digest")
        .agg(
            F.min(when(whole, col("license"))).alias("license"),
            sort_array(collect_set(when(~whole, col("license")))).alias("notices"),
        )
        .withColumnRenamed("id", id_column)
    )


def _canonical_lines(text: Column) -> Column:
    """The letters and digits of each line that matter, before spellings are unified."""
    kept = regexp_replace(lower(coalesce(text, lit(""))), _IGNORED, "")
    # Most of what goes is blanks, and a plain replacement removes those far faster than a pattern.
    return split(
        regexp_replace(replace(kept, lit(" ")), r"[^a-z\p{L}\p{N}&\n]+", ""), "\n"
    )


def _digest(letters: Column) -> Column:
    for variant, canonical in SPELLINGS.items():
        letters = replace(letters, lit(variant), lit(canonical))
    return let(letters, lambda form: when(form != "", sha2(form, 256)))
