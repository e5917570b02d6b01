"""Group similar rejected payloads into families so that one device bug is reported once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    when,
)

from gaugeway.functions.json_text import extract_top_level, decode_utf8
from gaugeway.session import materialize

_DIGITS_OR_ESCAPE = r"\d+(?:\.\d+)?|\\u\p{XDigit}{4}|\\\\"
_QUOTED = r'"(?:[^"\\]+|\\(?s:.)?)*+'
_TOKEN = rf'{_QUOTED}(?:"\s*:|")?|[\p{{L}}\p{{N}}_.+-]+|\S'
_ZONE = r"(?:Z|[+-]9:9)"
UNEXPLAINED = "<usual spelling>"


def group_rejected_payloads(decoded: DataFrame) -> DataFrame:
    """Return one row per family of rejected payloads, with a ``template`` and an example.

    Payloads are tokenized, with names, numbers and timestamps masked. A rejected payload's
    ``fault`` is its first token bigram that appears in no valid payload. Families are keyed by
    error and fault, so key order, extra members and the truncation point do not split a family.
    The template is the family's most frequent token sequence.

    ``decoded`` is the output of ``decode_readings``, including both valid and rejected rows.
    """
    masked = regexp_replace(decode_utf8(col("payload")), _DIGITS_OR_ESCAPE, "9")
    masked_payloads = decoded.groupBy(
        "error", coalesce(masked, lit("")).alias("masked")
    ).agg(
        expr("count(*) AS messages"),
        expr("min(seq) AS example_seq"),
        expr("min(arrived_at) AS first_seen"),
        expr("max(arrived_at) AS last_seen"),
    )
    summary_aggs = [
        expr("sum(messages) AS messages"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    ]
    # Decoding ignores nested members, so their bigrams must not count as valid at the top level.
    top_level = coalesce(extract_top_level(col("masked")), "masked")
    shapes = materialize(
        masked_payloads.groupBy("error", _tokenize(top_level).alias("tokens"))
        .agg(expr("min(example_seq) AS example_seq"), *summary_aggs)
        .withColumn("shape", expr("sha2(to_json(struct(error, tokens)), 256)"))
    )

    # Truncated payloads get the same fault regardless of the truncation point.
    bigrams = shapes.selectExpr(
        "shape",
        "error",
        """posexplode(zip_with(array_prepend(tokens, '<start>'), tokens, (a, b) ->
            CASE WHEN b IS NOT NULL THEN concat(a, ' ', b)
                 WHEN a IN ('<start>', '}', 'null') THEN concat(a, ' <end>')
                 ELSE '<early end>' END)) AS (position, pair)""",
    )
    valid_bigrams = bigrams.filter("error IS NULL").select("pair").distinct()
    faults = (
        bigrams.filter("error IS NOT NULL")
        .join(valid_bigrams, "pair", "left_anti")
        .groupBy("shape")
        .agg(expr("min_by(pair, position) AS fault"))
    )
    frequency_order = "struct(messages, -example_seq)"
    return (
        shapes.filter("error IS NOT NULL")
        .join(faults, "shape", "left")
        .fillna(UNEXPLAINED, ["fault"])
        .groupBy("error", "fault")
        .agg(
            expr(f"max_by(array_join(tokens, ''), {frequency_order}) AS template"),
            expr(f"max_by(example_seq, {frequency_order}) AS example_seq"),
            expr("count(*) AS variants"),
            *summary_aggs,
        )
    )


def _tokenize(masked: Column) -> Column:
    """Tokenize text in which every number has already been masked as 9."""

    def normalize_token(token: Column) -> Column:
        zone_masked = regexp_replace(token, f'{_ZONE}"', '<zone>"')
        return (
            when(
                token.rlike(rf'\A{_QUOTED}"\s*:\z'),
                regexp_replace(token, r'"\s*:\z', '":'),
            )
            .when(token.rlike(rf"\A{_QUOTED}\z"), None)
            .when(token.rlike(rf'\A"9-9-9T9:9:9{_ZONE}"\z'), '"<time>"')
            .when(token.rlike(r'\A"-?9"\z'), '"<number>"')
            .when(token.rlike(r'\A"[-+:/ 9TZ]*"\z'), zone_masked)
            .when(token.startswith('"'), '"<text>"')
            .when(token.rlike(r"\A-?9\.?\z"), "<number>")
            .when(
                token.rlike(r"\A(?:-?9[eE][+-]?9|true|false|null|NaN|-?Infinity|\W)\z"),
                token,
            )
            .otherwise("<word>")
        )

    # A string that ends a truncated container may be a key or a value, so treat it as truncated.
    text = when(masked.rlike(r"\A\s*[\[{]"), rtrim(masked, lit('"'))).otherwise(masked)
    return array_compact(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), normalize_token)
    )
