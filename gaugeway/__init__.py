"""Ingest, relay and analyse sensor telemetry with Apache Spark.

This module exports the relay's operators and the jobs that run them. Reports, time series,
sketches and models have their own subpackages, and ``gaugeway.plans`` has predefined queries.
"""

from gaugeway.jobs.backfill import backfill_relay
from gaugeway.jobs.forwarding import forward_readings
from gaugeway.operators.decode import (
    decode_readings,
    fill_defaults,
    filter_topic,
    split_invalid,
    valid_readings,
)
from gaugeway.operators.delivery import evict_slow_subscribers, fan_out
from gaugeway.operators.encode import (
    decode_frames,
    decode_protobuf,
    encode_frames,
    encode_protobuf,
    encode_readings,
    to_requests,
)
from gaugeway.operators.merge import merge_streams
from gaugeway.operators.quota import shed_hub_load, shed_load
from gaugeway.operators.sessions import subscriber_sessions
from gaugeway.reports.ingestion import ingest_counters, status_report
from gaugeway.session import get_session
from gaugeway.settings import RelaySettings
from gaugeway.sources.inputs import read_messages, read_table
from gaugeway.sources.outputs import publish_messages, read_feed, write_feeds
from gaugeway.streaming.broadcast import as_events, start_broadcast, start_hub
from gaugeway.streaming.forwarder import start_forwarder
from gaugeway.streaming.gateway import start_gateway
from gaugeway.streaming.ingestion import start_ingestion
from gaugeway.streaming.publisher import start_publisher
from gaugeway.streaming.relay import start_relay
from gaugeway.streaming.runner import Pacing, StreamJob

__all__ = [
    "Pacing",
    "RelaySettings",
    "StreamJob",
    "as_events",
    "backfill_relay",
    "decode_frames",
    "decode_protobuf",
    "decode_readings",
    "encode_frames",
    "encode_protobuf",
    "encode_readings",
    "evict_slow_subscribers",
    "fan_out",
    "fill_defaults",
    "filter_topic",
    "forward_readings",
    "get_session",
    "ingest_counters",
    "merge_streams",
    "publish_messages",
    "read_feed",
    "read_messages",
    "read_table",
    "shed_hub_load",
    "shed_load",
    "split_invalid",
    "start_broadcast",
    "start_forwarder",
    "start_gateway",
    "start_hub",
    "start_ingestion",
    "start_publisher",
    "start_relay",
    "status_report",
    "subscriber_sessions",
    "to_requests",
    "valid_readings",
    "write_feeds",
]
