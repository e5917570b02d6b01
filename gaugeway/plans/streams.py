"""Queries that replay stored tables through a streaming job, restarting it between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeway.functions.numbers import lower_hex
from gaugeway.operators.decode import READING_FIELDS
from gaugeway.operators.sessions import SUBSCRIBER_KEYS
from gaugeway.plans.folder import DataFolder
from gaugeway.session import scratch_path
from gaugeway.sketches import heavy_topics
from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.inputs import read_table, table_path
from gaugeway.sources.outputs import FEED_ORDER, feeds_table
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.streaming import (
    alerts,
    broadcast,
    gateway,
    hourly,
    ingestion,
    matching,
    metrics,
    relay,
    sessions,
)
from gaugeway.streaming.replay import replay
from gaugeway.streaming.runner import Pacing, StreamJob


def run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protobuf requests forwarded by the ingestion job."""
    data = DataFolder(spark, data_dir)
    start_job = partial(ingestion.start_ingestion, ingestors=data.path("ingestors"))
    output = replay(
        start_job, {"messages": data.table("broker_messages")}, "arrived_at", slices=2
    )
    requests_df = ingestion.requests_table(spark, output).read()
    body_hex = lower_hex("body").alias("body_hex")
    return requests_df.select(
        "seq", "ingestor_id", "arrived_at", *READING_FIELDS, body_hex
    )


def run_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds that the gateway job builds from both request logs."""
    data = DataFolder(spark, data_dir)
    start_job = partial(gateway.start_gateway, actions=data.path("subscriber_actions"))
    logs = {
        "requests": data.table("gateway_requests"),
        "wire_requests": data.table("wire_requests"),
    }
    feeds = feeds_table(spark, replay(start_job, logs, "arrived_at", slices=2))
    return feeds.read().select(*FEED_ORDER, "source", "seq", "arrived_at", "frame")


def run_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds that the end-to-end relay builds from raw broker messages."""
    data = DataFolder(spark, data_dir)
    start_job = partial(
        relay.start_relay,
        ingestors=data.path("ingestors"),
        actions=data.path("subscriber_actions"),
    )
    output = replay(
        start_job, {"messages": data.table("broker_messages")}, "arrived_at", slices=2
    )
    feeds_df = feeds_table(spark, output, READING_SCHEMA).read()
    return feeds_df.select(
        *SUBSCRIBER_KEYS, "seq", "arrived_at", *READING_FIELDS, "frame"
    )


def run_service_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway feeds built from the ingestion output, both request logs and an idle log."""
    data = DataFolder(spark, data_dir)
    scratch_dir = scratch_path(spark, "chain")
    ingested_dir = ingestion.requests_table(spark, scratch_dir).path
    idle_dir = f"{scratch_dir}/idle"
    for log_dir in (ingested_dir, idle_dir):
        FileSystem(spark, scratch_dir).make_folder(log_dir)
    ingest = partial(
        ingestion.start_ingestion,
        ingestors=data.path("ingestors"),
        output=scratch_dir,
        checkpoint=f"{scratch_dir}/checkpoint",
    )

    def start_chain(
        spark: SparkSession,
        messages: str,
        wire_requests: str,
        pacing: Pacing,
        **paths: str,
    ) -> StreamJob:
        ingest(spark, messages=messages, pacing=pacing).wait()
        return gateway.start_gateway(
            spark,
            wire_requests={
                "ingestion": ingested_dir,
                "wire": wire_requests,
                "idle": idle_dir,
            },
            actions=data.path("subscriber_actions"),
            pacing=pacing,
            **paths,
        )

    logs = {
        "messages": data.table("broker_messages"),
        "requests": data.table("gateway_requests"),
        "wire_requests": data.table("wire_requests"),
    }
    feeds = gateway.gateway_feeds_table(
        spark, replay(start_chain, logs, "arrived_at", slices=2)
    )
    return feeds.read().select(
        *FEED_ORDER, "source", "stream_id", "seq", "arrived_at", "frame"
    )


def broadcast_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broadcast hub's feeds of requests, request counts and outage notices."""
    data = DataFolder(spark, data_dir)
    start_job = partial(
        broadcast.start_broadcast,
        ingestors=data.path("ingestors"),
        actions=data.path("subscriber_actions"),
    )
    logs = {
        "requests": data.table("gateway_requests"),
        "outages": data.table("link_outages"),
    }
    output = replay(start_job, logs, {"requests": "arrived_at", "outages": "down_at"})
    event_exprs = [
        "source AS kind",
        "seq AS event_id",
        "arrived_at AS event_at",
        "frame",
    ]
    return feeds_table(spark, output).read().selectExpr(*FEED_ORDER, *event_exprs)


def stream_status_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingestor's live status after a replay in ``seq`` order, including late rows."""
    data = DataFolder(spark, data_dir)
    start_job = partial(metrics.start_status_counters, ingestors=data.path("ingestors"))
    output = replay(start_job, {"messages": data.table("broker_messages")}, "seq")
    return metrics.status_table(spark, output).read()


def stream_gateway_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's request count, rate and lag over sliding five-minute windows."""
    logs = {"requests": read_table(spark, data_dir, "gateway_requests")}
    output = replay(metrics.start_gateway_metrics, logs, "arrived_at")
    return metrics.gateway_metrics_table(spark, output).read()


def stream_subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and closed sessions as of the end of the connection log."""
    logs = {"actions": read_table(spark, data_dir, "subscriber_actions")}
    output = replay(sessions.start_subscriber_sessions, logs, "action_at")
    return sessions.read_sessions(spark, output)


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings, dropping duplicates re-sent within ten minutes."""
    logs = {"messages": read_table(spark, data_dir, "broker_messages")}
    output = replay(matching.start_dedup, logs, "arrived_at")
    return matching.unique_readings_table(spark, output).read()


def stream_hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestor-to-gateway latency of each request."""
    data = DataFolder(spark, data_dir)
    logs = {
        "messages": data.table("broker_messages"),
        "requests": data.table("gateway_requests"),
    }
    return matching.hops_table(
        spark, replay(matching.start_hop_latency, logs, "arrived_at")
    ).read()


def stream_close_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly reading statistics, allowing 30 minutes of lateness after each hour ends."""
    logs = {"readings": read_table(spark, data_dir, "sensor_readings")}
    return hourly.read_hourly_stats(
        spark, replay(hourly.start_close_hours, logs, "queued_at")
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sensors that sent no readings for over three hours."""
    logs = {"readings": read_table(spark, data_dir, "sensor_readings")}
    return alerts.read_silence_alerts(
        spark, replay(alerts.start_silence_alerts, logs, "queued_at")
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sensors whose readings left the range from 10 to 30."""
    logs = {"readings": read_table(spark, data_dir, "sensor_readings")}
    return alerts.read_range_alerts(
        spark, replay(alerts.start_range_alerts, logs, "queued_at")
    )


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topics with about 0.2% or more of all messages. The sketch is order-independent."""
    output = scratch_path(spark, "topics")
    messages_path = table_path(data_dir, "broker_messages")
    heavy_topics.start_heavy_topics(
        spark, messages=messages_path, output=output, checkpoint=f"{output}/checkpoint"
    ).wait()
    return heavy_topics.heavy_topics(
        heavy_topics.topic_summary_table(spark, output).read()
    )
