"""Traffic by branch of the topic hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def topic_tree_rollup(messages: DataFrame) -> DataFrame:
    """Count messages, bytes, distinct topics and receivers at or below each topic prefix.

    Messages are pre-aggregated by topic and receiver, so only the aggregates are exploded by depth.
    """
    return (
        messages.groupBy("topic", "ingestor_id")
        .agg(expr("count(*) AS n"), expr("sum(coalesce(length(payload), 0)) AS bytes"))
        .selectExpr("*", "explode(sequence(1, size(split(topic, '/')))) AS depth")
        .selectExpr("*", "substring_index(topic, '/', depth) AS branch")
        .groupBy("branch", "depth")
        .agg(
            expr("sum(n) AS messages"),
            expr("sum(if(topic = branch, n, 0)) AS own_messages"),
            expr("sum(bytes) AS payload_bytes"),
            expr("count(DISTINCT topic) AS topics"),
            expr("count(DISTINCT ingestor_id) AS receivers"),
        )
    )
