"""MQTT topic patterns: ``+`` matches one level and a trailing ``#`` matches any remaining levels."""

from __future__ import annotations

import re

from pyspark.sql import Column

_WELL_FORMED_PATTERN = r"(?:(?:\+|[^/+#]*+)/)*+(?:\+|#|[^/+#]*+)"


def validate_pattern(pattern: str) -> None:
    """Raise ``ValueError`` if the pattern is empty or has a misplaced wildcard."""
    if not pattern or not re.fullmatch(_WELL_FORMED_PATTERN, pattern):
        raise ValueError(f"ill-formed topic pattern: {pattern!r}")


def is_well_formed(pattern: Column) -> Column:
    """Check a column of patterns against the ``validate_pattern`` rules. Never returns null."""
    matches = (pattern != "") & pattern.rlike(rf"\A{_WELL_FORMED_PATTERN}\z")
    return pattern.isNotNull() & matches


def topic_matches(topic: Column, pattern: str) -> Column:
    """Check whether ``topic`` matches a fixed pattern.

    The literal part of the pattern becomes an equality or prefix predicate, which is pushed down to
    Parquet scans and checked against their statistics. Only ``+`` needs a regular expression.
    """
    validate_pattern(pattern)
    prefix = re.split("[+#]", pattern)[0]
    if prefix == pattern:
        return topic == pattern

    # Topics that start with "$" are reserved for the broker and do not match leading wildcards.
    matches_prefix = topic.startswith(prefix) if prefix else ~topic.startswith("$")
    if "+" not in pattern:
        return matches_prefix | (topic == prefix[:-1])

    levels = pattern.removesuffix("/#").split("/")
    levels_regex = "/".join(
        "[^/]*+" if level == "+" else re.escape(level) for level in levels
    )
    suffix_regex = r"(?:/|\z)" if pattern.endswith("#") else r"\z"
    return matches_prefix & topic.rlike(rf"\A{levels_regex}{suffix_regex}")
