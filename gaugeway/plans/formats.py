"""Queries that convert whole tables between readings, JSON, protobuf and frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from gaugeway.functions.numbers import lower_hex
from gaugeway.jobs import message_log, protobuf_files
from gaugeway.operators import encode
from gaugeway.operators.decode import READING_FIELDS
from gaugeway.plans.folder import DataFolder
from gaugeway.session import scratch_path, spread
from gaugeway.sources import outputs
from gaugeway.sources.inputs import read_table, table_path
from gaugeway.streaming.publisher import start_publisher, to_messages


def to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each queued reading to a request, filling missing fields with zero values."""
    requests = encode.to_requests(read_table(spark, data_dir, "sensor_readings"))
    return requests.select("reading_id", *READING_FIELDS)


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each queued reading to the JSON payload that its publisher sends."""
    encoded = encode.encode_readings(
        encode.to_requests(_read_queued_readings(spark, data_dir))
    )
    return encoded.selectExpr("reading_id", "string(payload) AS payload")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queued readings in one batch, with one topic per publisher; return the log."""
    log = outputs.message_log(spark, scratch_path(spark, "log"))
    topic = expr("concat('sensors/', publisher_id)")
    outputs.publish_messages(
        to_messages(_read_queued_readings(spark, data_dir)), log, topic
    )
    return log.read().selectExpr(
        "seq", "arrived_at", "topic", "string(payload) AS payload"
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queued readings into a message log, and return the log with parsed payloads."""
    root = scratch_path(spark, "publisher")
    readings = table_path(data_dir, "sensor_readings")
    log = f"{root}/log"
    checkpoint = f"{root}/checkpoint"
    start_publisher(spark, readings=readings, log=log, checkpoint=checkpoint).wait()
    return _read_published_messages(spark, log).select(
        "seq", "arrived_at", "topic", "payload", "sensor", "value", "time_text"
    )


def encode_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each queued reading to a hex-encoded proto3 request."""
    encoded = encode.encode_protobuf(
        encode.to_requests(_read_queued_readings(spark, data_dir))
    )
    return encoded.select(
        "reading_id",
        lower_hex("body").alias("body_hex"),
        length("body").alias("body_bytes"),
    )


def decode_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured body into a typed request, or flag it as malformed."""
    decoded = encode.decode_protobuf(read_table(spark, data_dir, "wire_requests"))
    return decoded.select("seq", "error", *READING_FIELDS)


def protobuf_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish captured bodies as JSON, and return the payload or error for each."""
    output = scratch_path(spark, "conversion")
    log = f"{output}/log"
    message_log.protobuf_to_json(
        read_table(spark, data_dir, "wire_requests"), log, output
    )
    rejected = message_log.unconverted_bodies_table(spark, output).read()
    combined = _read_published_messages(spark, log).unionByName(
        rejected, allowMissingColumns=True
    )
    return combined.select("seq", "error", "sensor", "value", "time_text", "payload")


def export_protobuf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the queued readings as protobuf files, and summarize their contents."""
    output = scratch_path(spark, "export")
    protobuf_files.export_protobuf_files(_read_queued_readings(spark, data_dir), output)
    return protobuf_files.summarize_export(spark, output)


def encode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each recorded request as a frame, listing its JSON keys in ``members``."""
    frames = encode.encode_frames(spread(DataFolder(spark, data_dir).requests(), "seq"))
    # Quotes inside JSON strings are escaped, so this pattern only matches actual keys.
    keys = array_join(regexp_extract_all("frame", lit(r'[{,]"(\w+)":'), 1), ",")
    return frames.select(
        "seq", "frame", when(col("frame") != "", keys).alias("members")
    )


def encode_event_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the events table, whose schema differs from requests, as a frame."""
    events = read_table(spark, data_dir, "events").select(
        "event_id", struct("*").alias("event")
    )
    frames = encode.encode_frames(events, column="event")
    return frames.selectExpr("event_id", "frame", "frame != '' AS encoded")


def _read_queued_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "sensor_readings"), "reading_id")


def _read_published_messages(spark: SparkSession, log: str) -> DataFrame:
    """Read a message log, casting each payload to a string and parsing its three JSON fields."""
    parsed_payload = (
        "from_json(payload, 'sensor string, value double, timestamp string')"
    )
    return (
        outputs.message_log(spark, log)
        .read()
        .withColumn("payload", col("payload").cast("string"))
        .selectExpr(
            "*", f"inline(array({parsed_payload})) AS (sensor, value, time_text)"
        )
    )
