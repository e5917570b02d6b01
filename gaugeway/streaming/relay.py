"""End-to-end streaming job that relays broker messages to subscriber feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeway.session import materialize
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_validated_input, read_stream, require_locations
from gaugeway.sources.outputs import feeds_table
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.hub import Hub
from gaugeway.streaming.ingestion import IngestionStage
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.sessions import SessionSource


def start_relay(
    spark: SparkSession,
    *,
    messages: str,
    ingestors: str,
    output: str,
    checkpoint: str,
    actions: str | None = None,
    sessions: str | None = None,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Ingest the message log and deliver the admitted readings to their gateways' subscribers.

    Writes the feeds, quarantine and counters tables under ``output``. Readings from an ingestor
    without a gateway are counted as processed and then discarded. Subscribers are read from the
    connection log at ``actions``, or from the output of the sessions job at ``sessions``.
    """
    require_locations(
        messages=messages, ingestors=ingestors, output=output, checkpoint=checkpoint
    )
    session_source = SessionSource(
        spark, actions, sessions, output, checkpoint, settings, pacing
    )
    hub = Hub(
        session_source,
        feeds_table(spark, output, READING_SCHEMA),
        output,
        settings,
        pacing,
    )

    def forward_to_hub(admitted: DataFrame, batch: BatchId) -> None:
        routed = admitted.filter("gateway_id IS NOT NULL").drop("ingestor_id")
        hub.process(materialize(routed), batch)

    ingestion = IngestionStage(
        read_validated_input(spark, ingestors, "ingestors"),
        forward_to_hub,
        output,
        settings,
        pacing,
    )
    stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **pacing.source_options()
    )
    return StreamJob(
        stream, ingestion.process, checkpoint, pacing, beside=session_source.catching_up
    )
