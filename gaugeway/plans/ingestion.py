"""Queries on the ingestion pipeline, from broker messages through ingestor quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnull, when

from gaugeway.functions.numbers import lower_hex
from gaugeway.jobs import archive, message_log
from gaugeway.operators import decode, quota
from gaugeway.operators.decode import READING_FIELDS
from gaugeway.plans.folder import DataFolder
from gaugeway.reports import ingestion, payloads, topics
from gaugeway.session import materialize, scratch_path
from gaugeway.sources import inputs
from gaugeway.sources.inputs import read_table, table_path
from gaugeway.sources.outputs import quarantine_table, readings_table

_HEADER_COLUMNS = ["seq", "arrived_at", "ingestor_id", "topic"]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full schema-validated message log, with a SHA-256 digest of each payload."""
    log = inputs.read_messages(spark, table_path(data_dir, "broker_messages"))
    return log.selectExpr(*_HEADER_COLUMNS, "sha2(payload, 256) AS payload_sha256")


def filter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages matching the ingestion subscription, with their payload sizes."""
    subscribed = decode.filter_topic(read_table(spark, data_dir, "broker_messages"))
    return subscribed.selectExpr(
        *_HEADER_COLUMNS, "coalesce(length(payload), 0L) AS payload_bytes"
    )


def route_topic_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to every subscription whose pattern matches its topic."""
    data = DataFolder(spark, data_dir)
    output = scratch_path(spark, "routing")
    messages = data.table("broker_messages")
    filters = data.table("topic_filters")
    message_log.route_topic_filters(messages, filters, output)
    routed = message_log.routed_messages_table(spark, output).read()
    return routed.select("filter_id", "seq", "consumer", "topic")


def topic_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic for every branch of the topic hierarchy."""
    return topics.topic_tree_rollup(read_table(spark, data_dir, "broker_messages"))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each subscribed message into a typed reading with defaults, or an error code."""
    received = decode.receive_messages(DataFolder(spark, data_dir).messages())
    return received.select("seq", "error", *READING_FIELDS)


def split_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings, leaving fields that are missing from the payload as null."""
    valid, _ = decode.split_invalid(DataFolder(spark, data_dir).decoded())
    return valid.select("seq", "ingestor_id", *READING_FIELDS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill defaults in each valid reading for forwarding; list the filled keys in ``defaulted``."""
    valid, _ = decode.split_invalid(DataFolder(spark, data_dir).decoded())
    missing_keys = [
        when(isnull(f), key) for f, key in zip(READING_FIELDS, decode.PAYLOAD_KEYS)
    ]
    filled = decode.fill_defaults(
        valid.withColumn("defaulted", concat_ws(",", *missing_keys))
    )
    return filled.select("seq", *READING_FIELDS, "defaulted")


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected messages to separate tables, and return the quarantined rows."""
    output = scratch_path(spark, "quarantine")
    archive.archive_readings(read_table(spark, data_dir, "broker_messages"), output)
    quarantined = (
        quarantine_table(spark, output)
        .read()
        .withColumn("payload_hex", lower_hex("payload"))
    )
    return quarantined.select(
        "seq", "ingestor_id", "arrived_at", "topic", "error", "payload_hex"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log, repair quarantined messages, and return the recovered readings."""
    output = scratch_path(spark, "recovery")
    archive.archive_readings(read_table(spark, data_dir, "broker_messages"), output)
    archive.replay_quarantine(spark, output=output)
    recovered = readings_table(spark, output).read().filter("first_error IS NOT NULL")
    return recovered.select("seq", "first_error", *READING_FIELDS)


def sample_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of the rejected payloads per day and error."""
    _, rejected = decode.split_invalid(DataFolder(spark, data_dir).decoded())
    return payloads.sample_rejected_payloads(rejected)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in device payloads per day."""
    subscribed = decode.filter_topic(DataFolder(spark, data_dir).messages())
    return payloads.payload_field_census(subscribed)


def defaulted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero values that are defaults for missing fields, per sensor."""
    return payloads.defaulted_fields(DataFolder(spark, data_dir).decoded())


def shed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid reading is admitted under its ingestor's quota."""
    data = DataFolder(spark, data_dir)
    arrivals = materialize(
        data.valid_readings().select("seq", "arrived_at", "ingestor_id")
    )
    flagged = quota.shed_load(arrivals, data.table("ingestors"))
    return flagged.select("seq", "ingestor_id", "window_start", "admitted")


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute processed and dropped totals per ingestor and fleet-wide."""
    data = DataFolder(spark, data_dir)
    return ingestion.ingest_counters(data.messages(), data.table("ingestors"))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingestor's status line for every five-second interval with readings."""
    data = DataFolder(spark, data_dir)
    return ingestion.status_report(data.valid_readings(), data.table("ingestors"))


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fleet-wide message outcomes per hour."""
    data = DataFolder(spark, data_dir)
    return ingestion.ingest_funnel(data.messages(), data.table("ingestors"))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each ingestor was overloaded."""
    data = DataFolder(spark, data_dir)
    return ingestion.overload_episodes(data.valid_readings(), data.table("ingestors"))


def queue_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the queue size each ingestor would have needed for a drop rate of at most 1%."""
    data = DataFolder(spark, data_dir)
    return ingestion.queue_sizing(data.valid_readings(), data.table("ingestors"))


def fair_share_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensors would benefit from fair-share quota allocation during overload."""
    data = DataFolder(spark, data_dir)
    return ingestion.fair_share_quota(data.valid_readings(), data.table("ingestors"))
