"""Streaming job that publishes sensor readings as JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from gaugeway.operators.encode import encode_readings, to_requests
from gaugeway.session import spread
from gaugeway.sources.inputs import read_stream, require_locations
from gaugeway.sources.outputs import DEFAULT_TOPIC, message_log, publish_messages
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob


def to_messages(readings: DataFrame) -> DataFrame:
    """Encode queued readings as messages, using ``reading_id`` as the sequence number."""
    sequenced_readings = readings.selectExpr(
        "*", "reading_id AS seq", "queued_at AS arrived_at"
    )
    return encode_readings(to_requests(sequenced_readings))


def start_publisher(
    spark: SparkSession,
    *,
    readings: str,
    log: str,
    checkpoint: str,
    topic: str | Column = DEFAULT_TOPIC,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Append one JSON message per queued reading to the message log, exactly once.

    ``topic`` is either a fixed topic name or a column computed from the readings.
    """
    require_locations(readings=readings, log=log, checkpoint=checkpoint)
    log_table = message_log(spark, log)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        publish_messages(
            to_messages(spread(batch_df, "reading_id")), log_table, topic, batch
        )

    stream = read_stream(
        spark, readings, "sensor_readings", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, process_batch, checkpoint, pacing)
