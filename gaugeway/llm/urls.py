"""Allow and block URLs by host and path rules, using Bloom filter cascades instead of joins."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    left,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    translate,
)

from gaugeway.llm.batches import run_starts
from gaugeway.llm.bloom_cascade import build_cascade
from gaugeway.llm.columns import unique_column_name, with_struct_fields
from gaugeway.session import materialize

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, both empty if the URL is null or lacks ``://``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, and the path from there up to
    ``?`` or ``#``.
    """
    text, pattern = coalesce(url, lit("")), "://([^/?#]*)([^?#]*)"
    return _ascii_lower(regexp_extract(text, pattern, 1)), regexp_extract(
        text, pattern, 2
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``RULE_SCHEMA``. A rule matches its host and all subdomains by path prefix; a null
    or empty path matches any path. A rule's name is its host plus its path. The longest name takes
    precedence, with ties broken by the longer host. A name that is both allowed and blocked is
    blocked. If no rule matches, as for a null or malformed URL, the verdict is ``default``.

    A URL's candidate keys are the names that a matching rule could have. One cascade, built over
    the keys of all ``pages``, tests which keys are rules, and a second tests which rules block.
    Pages are scanned three times but never shuffled, so hot hosts and duplicate rows cause no skew.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    named_rules = _with_rule_names(rules)
    host, path = split_url(col(url))
    parsed = pages.withColumns({"host": host, "path": path})
    keys = _candidate_rule_keys(named_rules)
    rule_filter = build_cascade(
        named_rules.select("name"), parsed.select(explode_outer(keys))
    )
    block_filter = build_cascade(
        named_rules.filter("verdict = 'block'").select("name"),
        named_rules.select("name"),
    )

    @arrow_udf("rule string, verdict string")
    def match_first_rule(candidates: pa.Array) -> pa.Array:
        names = candidates.flatten()
        row_idx = candidates.value_parent_indices().to_numpy()
        match_idx = np.flatnonzero(rule_filter.contains(names))
        best_idx = match_idx[run_starts(row_idx[match_idx])]
        rule_idx = np.full(len(candidates), -1)
        verdicts = np.full(len(candidates), default)
        rule_idx[row_idx[best_idx]] = best_idx
        verdicts[row_idx[best_idx]] = np.where(
            block_filter.contains(names.take(best_idx)), "block", "allow"
        )
        rule = names.take(pa.array(rule_idx, mask=rule_idx < 0))
        return pa.StructArray.from_arrays(
            [rule, pa.array(verdicts)], ["rule", "verdict"]
        )

    # Spark cannot pass nested lambdas to a Python UDF, so use explode to get a plain keys column.
    keys_col = unique_column_name(parsed, "keys")
    longest_first = array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    keyed = parsed.withColumn(keys_col, explode(array(longest_first)))
    return with_struct_fields(keyed, match_first_rule(keys_col)).drop(keys_col)


def _with_rule_names(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    cleaned = rules.select(
        "verdict", _ascii_lower(col("host")).alias("host"), path.alias("path")
    )
    named_rules = materialize(cleaned.withColumn("name", concat("host", "path")))
    is_well_formed = expr("host RLIKE '^[^/]+$' AND path RLIKE '^(/|$)'")
    is_valid = col("verdict").isin(*VERDICTS) & is_well_formed
    if invalid := named_rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"a rule needs a verdict, a host, and a path from '/' or none: {invalid}"
        )
    return named_rules


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build the rule names that could match ``host`` and ``path``, longest host first.

    Only host label counts and path lengths that occur in ``rules`` are enumerated.
    """
    n_labels = size(split("host", r"\."))
    depths, lengths = rules.agg(
        collect_set(n_labels), collect_set(F.length("path"))
    ).first()

    def filter_at_most(limit: Column, values: list[int]) -> Column:
        sorted_values = lit(sorted(values, reverse=True)).cast("array<int>")
        return F.filter(sorted_values, lambda value: value <= limit)

    def build_domain_keys(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        prefix_lengths = filter_at_most(F.length("path"), lengths)
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    return flatten(transform(filter_at_most(n_labels, depths), build_domain_keys))


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
