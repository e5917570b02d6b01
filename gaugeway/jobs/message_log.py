"""Ingestion, routing and maintenance jobs for the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, from_json, get, lit

from gaugeway.operators.encode import protobuf_to_payloads
from gaugeway.operators.routing import route_messages, split_filters
from gaugeway.session import materialize, run_concurrently
from gaugeway.sources.inputs import require_locations
from gaugeway.sources.outputs import (
    DEFAULT_TOPIC,
    message_log,
    publish_messages,
    with_arrival_date,
)
from gaugeway.sources.schemas import INPUT_SCHEMAS, MESSAGE_SCHEMA
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob


def damaged_lines_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/damaged_lines", "file string, line string")


def unconverted_bodies_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = f"{INPUT_SCHEMAS['wire_requests']}, error string"
    return VersionedTable(spark, f"{output}/unconverted_bodies", schema)


def routed_messages_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = f"{MESSAGE_SCHEMA}, consumer string, filter_id bigint"
    return VersionedTable(spark, f"{output}/routed_messages", schema, ["filter_id"])


def ill_formed_filters_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/ill_formed_filters", INPUT_SCHEMAS["topic_filters"]
    )


def load_message_files(
    spark: SparkSession,
    *,
    files: str,
    log: str,
    output: str,
    checkpoint: str,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Append a directory of JSON Lines messages with base64 payloads to the message log.

    Lines that are malformed or missing any field other than the payload are quarantined under
    ``output`` with their source file path. The checkpoint tracks which files have been loaded.
    """
    require_locations(files=files, log=log, output=output, checkpoint=checkpoint)
    log_table = message_log(spark, log)
    quarantine_table = damaged_lines_table(spark, output)

    def process_batch(lines: DataFrame, batch_id: BatchId) -> None:
        parsed_df = materialize(_parse_lines(lines))
        valid_df = parsed_df.filter("line IS NULL").select("message.*")
        run_concurrently(
            spark,
            lambda: log_table.append(with_arrival_date(valid_df), batch_id),
            lambda: quarantine_table.append(
                parsed_df.filter("line IS NOT NULL"), batch_id
            ),
        )

    reader = spark.readStream.options(**pacing.source_options())
    stream_df = reader.text(files).selectExpr("value", "_metadata.file_path AS file")
    return StreamJob(stream_df, process_batch, checkpoint, pacing)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``message``, setting ``line`` and ``file`` only for corrupt records."""
    # Wrap the line so that trailing content, such as a concatenated second message, is detected.
    wrapped_json = concat(lit('{"messages":['), "value", lit('],"end":true}'))
    schema = f"messages array<struct<{MESSAGE_SCHEMA}>>, end boolean, damage string"
    options = {"columnNameOfCorruptRecord": "damage", "timeZone": "UTC"}
    checks = ["size(found.messages) = 1", "found.end", "found.damage IS NULL"]
    checks += [
        f"message.{c} IS NOT NULL"
        for c in ("seq", "arrived_at", "ingestor_id", "topic")
    ]
    return (
        lines.withColumn("found", from_json(wrapped_json, schema, options))
        .withColumn("message", get("found.messages", 0))
        .withColumn("line", expr(f"if({' AND '.join(checks)}, NULL, value)"))
        .selectExpr("message", "line", "nvl2(line, file, NULL) AS file")
    )


def protobuf_to_json(
    wire_requests: DataFrame, log: str, output: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish captured protobuf requests as JSON messages so that ingestion can replay them.

    Bodies that are malformed or cannot be represented in JSON are quarantined under ``output``.
    """
    spark = wire_requests.sparkSession
    json_df = materialize(protobuf_to_payloads(wire_requests))
    valid_df = json_df.filter("error IS NULL")
    invalid_df = json_df.filter("error IS NOT NULL")
    run_concurrently(
        spark,
        lambda: publish_messages(valid_df, message_log(spark, log), topic),
        lambda: unconverted_bodies_table(spark, output).append(invalid_df),
    )


def route_topic_filters(messages: DataFrame, filters: DataFrame, output: str) -> None:
    """Write routed messages partitioned by subscription, and record malformed topic filters."""
    spark = messages.sparkSession
    routed_df = route_messages(messages, filters).hint("rebalance", "filter_id")
    run_concurrently(
        spark,
        lambda: routed_messages_table(spark, output).replace(routed_df),
        lambda: ill_formed_filters_table(spark, output).replace(
            split_filters(filters)[1]
        ),
    )


def compact_message_log(
    spark: SparkSession, *, log: str, keep_days: int = 3, rows_per_file: int = 2_000_000
) -> list[str]:
    """Compact the log's last ``keep_days`` days into sorted files and expire older data.

    Returns the directories the log no longer references. They are safe to delete once all
    currently running streams have read past them.
    """
    if keep_days < 1:
        raise ValueError(f"keep_days must be at least 1, got {keep_days}")
    table = message_log(spark, log)
    latest_date = table.read().agg(F.max("arrival_date")).first()[0]
    if latest_date is not None:
        table.compact(
            ["seq"], rows_per_file, f"arrival_date > DATE '{latest_date}' - {keep_days}"
        )
    return table.unused_folders()
