"""Output tables shared by several jobs: message log, quarantine, readings and feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when

from gaugeway.functions.timestamps import utc_date
from gaugeway.sources.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_HEADER_SCHEMA,
    READING_SCHEMA,
)
from gaugeway.sources.versioned import BatchId, VersionedTable

DEFAULT_TOPIC = "sensors/temperature"
UNASSIGNED_INGESTOR = 0

FEED_ORDER = ["gateway_id", "subscriber_id", "frame_no"]
FEED_SCHEMA = (
    "gateway_id bigint, subscriber_id bigint, frame_no bigint, "
    "source string, seq bigint, arrived_at timestamp, frame string"
)


def message_log(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of broker messages, partitioned by UTC arrival date."""
    return VersionedTable(
        spark, path, f"{MESSAGE_SCHEMA}, arrival_date date", ["arrival_date"]
    )


def quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of rejected messages, with their raw payload and rejection reason."""
    return VersionedTable(
        spark, f"{output}/quarantine", f"{MESSAGE_SCHEMA}, error string"
    )


def readings_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of valid readings, partitioned by UTC arrival date.

    Repaired readings have a non-null ``first_error``.
    """
    schema = f"{MESSAGE_HEADER_SCHEMA}, {READING_SCHEMA}, first_error string, arrival_date date"
    return VersionedTable(spark, f"{output}/readings", schema, ["arrival_date"])


def feeds_table(
    spark: SparkSession, output: str, extra_columns: str = ""
) -> VersionedTable:
    """Return the table of delivered frames. ``extra_columns`` is DDL appended to ``FEED_SCHEMA``."""
    return VersionedTable(
        spark, f"{output}/feeds", ", ".join(filter(None, [FEED_SCHEMA, extra_columns]))
    )


def with_arrival_date(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_date", utc_date("arrived_at"))


def publish_messages(
    payloads: DataFrame,
    log: VersionedTable,
    topic: str | Column = DEFAULT_TOPIC,
    batch_id: BatchId | None = None,
) -> None:
    """Append rows of ``seq``, ``arrived_at`` and ``payload`` to a message log under ``topic``.

    A missing or null ``ingestor_id`` defaults to ``UNASSIGNED_INGESTOR``. If any topic is null, is
    empty or contains a wildcard, an error is raised and nothing is published.
    """
    if isinstance(topic, str) and (not topic or {"+", "#"} & set(topic)):
        raise ValueError(f"cannot publish to topic {topic!r}")
    ingestor_id = col("ingestor_id") if "ingestor_id" in payloads.columns else lit(None)
    topic_error = raise_error(
        concat_ws(" ", lit("cannot publish to topic"), lit(topic))
    )
    validated_topic = when(lit(topic).rlike(r"\A[^+#]+\z"), lit(topic)).otherwise(
        topic_error
    )
    messages = payloads.withColumns(
        {
            "topic": validated_topic,
            "ingestor_id": coalesce(ingestor_id, lit(UNASSIGNED_INGESTOR)),
        }
    )
    log.append(with_arrival_date(messages), batch_id)


def write_feeds(
    deliveries: DataFrame, feeds: VersionedTable, batch_id: BatchId | None = None
) -> None:
    """Write frames in feed order. Append if a streaming ``batch_id`` is given, otherwise overwrite.

    Connections are too numerous and short-lived to use as a partition key. Instead, each file is
    sorted, which lets Parquet page statistics locate a subscriber and avoids an extra shuffle.
    """
    sorted_deliveries = deliveries.sortWithinPartitions(*FEED_ORDER)
    if batch_id:
        feeds.append(sorted_deliveries, batch_id)
    else:
        feeds.replace(sorted_deliveries)


def read_feed(
    spark: SparkSession, output: str, gateway_id: int, subscriber_id: int
) -> DataFrame:
    """Read one subscriber's frames in delivery order."""
    subscriber_filter = (col("gateway_id") == gateway_id) & (
        col("subscriber_id") == subscriber_id
    )
    return (
        feeds_table(spark, output).read().filter(subscriber_filter).orderBy("frame_no")
    )
