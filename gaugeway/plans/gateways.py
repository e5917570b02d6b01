"""Queries on gateway requests and delivery to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeway.jobs import backfill
from gaugeway.operators import delivery, merge, quota
from gaugeway.operators.encode import encode_frames
from gaugeway.operators.sessions import SUBSCRIBER_KEYS
from gaugeway.plans.folder import DataFolder
from gaugeway.reports import audience
from gaugeway.session import materialize, scratch_path
from gaugeway.sources import outputs
from gaugeway.sources.inputs import read_table


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all ingest streams into one request feed, without deduplicating."""
    return DataFolder(spark, data_dir).merged_requests()


def wire_stream_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a malformed body terminated each captured stream, and the resulting loss."""
    return merge.summarize_stream_endings(read_table(spark, data_dir, "wire_requests"))


def shed_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request passes its gateway's quota."""
    flagged = quota.shed_hub_load(read_table(spark, data_dir, "gateway_requests"))
    return flagged.select("seq", "gateway_id", "window_start", "passed")


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one session per subscriber, ended by an unregister event or a heartbeat timeout."""
    return DataFolder(spark, data_dir).sessions()


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each frame to every subscriber connected when it arrived, without applying quotas."""
    data = DataFolder(spark, data_dir)
    deliveries = delivery.fan_out(encode_frames(data.requests()), data.sessions())
    return deliveries.select(*SUBSCRIBER_KEYS, "seq", "arrived_at", "frame")


def write_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feeds from the recorded requests in one batch, applying quotas, and return them."""
    data = DataFolder(spark, data_dir)
    feeds = outputs.feeds_table(spark, scratch_path(spark, "hub"))
    passed = materialize(quota.shed_hub_load(data.requests()).filter("passed"))
    plan = delivery.plan_deliveries(passed, data.sessions())
    outputs.write_feeds(delivery.fan_out_requests(encode_frames(passed), plan), feeds)
    return feeds.read().drop("source")


def evict_slow_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frames each subscriber received before its first overflow, and those it lost."""
    data = DataFolder(spark, data_dir)
    return delivery.evict_slow_subscribers(
        data.table("gateway_requests"), data.sessions()
    )


def backfill_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full relay pipeline as a batch, and return the outcome of every message."""
    data = DataFolder(spark, data_dir)
    output = scratch_path(spark, "backfill")
    backfill.backfill_relay(
        spark,
        messages=data.path("broker_messages"),
        ingestors=data.path("ingestors"),
        actions=data.path("subscriber_actions"),
        output=output,
    )
    return backfill.message_outcomes_table(spark, output).read()


def delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and delivery rate per gateway and hour."""
    data = DataFolder(spark, data_dir)
    return audience.delivery_rate(data.table("gateway_requests"), data.sessions())


def unheard_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a gateway's frames were lost because it had no subscribers."""
    data = DataFolder(spark, data_dir)
    return audience.unheard_spans(data.table("gateway_requests"), data.sessions())


def peak_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent subscribers per gateway and hour."""
    return audience.peak_subscribers(DataFolder(spark, data_dir).sessions())


def subscriber_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent requests before each subscriber connected."""
    data = DataFolder(spark, data_dir)
    return audience.subscriber_catch_up(
        data.requests(), data.table("subscriber_actions")
    )


def heartbeat_timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heartbeat timeouts of 30, 60 and 120 seconds, and no timeout, per gateway."""
    data = DataFolder(spark, data_dir)
    requests = data.table("gateway_requests")
    actions = data.table("subscriber_actions")
    return audience.heartbeat_timeout_sweep(requests, actions)
