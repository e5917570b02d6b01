"""Streaming heavy-hitter detection for broker topics using a Misra-Gries summary.

Merging follows Agarwal et al., "Mergeable Summaries" (PODS 2012): with k counters, a count is never
overestimated, and is underestimated by at most ``total / (k + 1)``, regardless of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnotnull, lit

from gaugeway.session import materialize
from gaugeway.sources.inputs import read_stream, require_locations
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import StateTable

MAX_COUNTERS = 4000


def topic_summary_table(spark: SparkSession, output: str) -> StateTable:
    """Return the state table of up to ``MAX_COUNTERS`` topics, plus a null-topic row for the total."""
    return StateTable(spark, f"{output}/topic_summary", "topic string, messages bigint")


def merge_topic_summary(
    summary: DataFrame, messages: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge a batch of messages into the summary, then prune it to at most ``max_counters`` topics."""
    increments = messages.selectExpr(
        "explode(array(topic, NULL)) AS topic", "1L AS messages"
    )
    merged = (
        increments.union(summary)
        .groupBy("topic")
        .agg(expr("sum(messages) AS messages"))
    )
    # The total row sorts first, so if the limit is reached, the last row is the first topic to evict.
    top_counts = materialize(
        merged.orderBy(desc("messages"), "topic").limit(max_counters + 2)
    )
    decrement = top_counts.agg(
        expr(f"if(count(*) = {max_counters + 2}, min(messages), 0)")
    ).first()[0]
    decremented = top_counts.withColumn(
        "messages", expr(f"messages - if(topic IS NULL, 0, {decrement})")
    )
    return decremented.filter("messages > 0")


def heavy_topics(
    summary: DataFrame, min_share: float = 0.002, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return topics that may have at least ``min_share`` of all messages, with no false negatives."""
    total = (
        summary.filter("topic IS NULL")
        .agg(expr("coalesce(sum(messages), 0)"))
        .first()[0]
    )
    threshold = (min_share - 1 / (max_counters + 1)) * total
    heavy_hitters = summary.filter(isnotnull("topic") & (col("messages") >= threshold))
    return heavy_hitters.withColumn("total", lit(total).cast("long"))


def start_heavy_topics(
    spark: SparkSession,
    *,
    messages: str,
    output: str,
    checkpoint: str,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Start a stream that maintains a bounded summary of the message log's most frequent topics."""
    require_locations(messages=messages, output=output, checkpoint=checkpoint)
    summary_table = topic_summary_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        summary_table.replace(
            merge_topic_summary(summary_table.read_before(batch_id), batch_df), batch_id
        )

    stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream.select("topic"), process_batch, checkpoint, pacing)
