"""Match messages against a table of topic patterns using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeway.functions.topics import is_well_formed
from gaugeway.operators.skew import lookup_join


def split_filters(filters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split subscriptions into ``(well_formed, malformed)`` by their ``topic_filter``."""
    well_formed = is_well_formed(col("topic_filter"))
    return filters.filter(well_formed), filters.filter(~well_formed)


def match_topics(topics: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each distinct ``topic`` to the well-formed subscriptions that match it.

    A pattern's shape is its depth and wildcard positions. Even a large set of patterns has few
    distinct shapes, and a topic matches at most one pattern per shape. That pattern is derived from
    the topic and used as the join key, which avoids a cross join of topics and patterns.
    """
    shapes = (
        filters.selectExpr(
            "transform(array_remove(split(topic_filter, '/'), '#'), l -> l = '+') AS is_wild",
            "endswith(topic_filter, '#') AS is_open",
        )
        .distinct()
        .selectExpr("*", "size(is_wild) AS depth")
    )
    pattern = """array_join(concat(
        zip_with(slice(levels, 1, depth), is_wild, (l, wild) -> if(wild, '+', l)),
        if(is_open, array('#'), array())), '/')"""
    return (
        topics.select("topic")
        .distinct()
        .selectExpr("topic", "split(topic, '/') AS levels")
        .selectExpr("*", "explode(sequence(0, size(levels))) AS depth")
        .join(shapes, "depth")
        .filter("is_open OR depth = size(levels)")
        .selectExpr("topic", f"{pattern} AS topic_filter")
        .filter("NOT (startswith(topic, '$') AND left(topic_filter, 1) IN ('+', '#'))")
        # Deduplicate: a topic containing a wildcard character can generate the same pattern twice.
        .distinct()
        .join(filters, "topic_filter")
    )


def route_messages(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per message and matching subscription, with the filter ID and ``consumer``."""
    matches = match_topics(messages, split_filters(filters)[0])
    return lookup_join(messages, matches.drop("topic_filter"), ["topic"])
