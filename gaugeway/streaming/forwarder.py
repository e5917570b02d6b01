"""Streaming job that forwards broker messages as requests through a caller-supplied sender."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeway.jobs.forwarding import OpenSender, send_requests
from gaugeway.operators.encode import encode_protobuf
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_validated_input, read_stream, require_locations
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.ingestion import IngestionStage
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob


def outcomes_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of send outcomes per admitted reading. ``body`` is set only if sent."""
    schema = (
        "seq bigint, ingestor_id bigint, gateway_id bigint, arrived_at timestamp, "
        "outcome string, error string, close_error string, body binary"
    )
    return VersionedTable(spark, f"{output}/outcomes", schema)


def start_forwarder(
    spark: SparkSession,
    open_sender: OpenSender | None,
    *,
    messages: str,
    ingestors: str,
    output: str,
    checkpoint: str,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Validate readings from the message log, shed excess load, and send the rest downstream.

    Tasks use ``open_sender(ingestor_id, gateway_id)`` as a context manager and pass the sender each
    request, including its protobuf ``body``; see ``send_requests``. ``enrich`` may add columns that
    the sender needs. Senders are closed within their micro-batch, so a graceful shutdown drains and
    closes them. A batch is never resent once its outcomes are committed.

    Writes the outcomes, quarantine and counters tables under ``output``.
    """
    require_locations(
        messages=messages, ingestors=ingestors, output=output, checkpoint=checkpoint
    )
    outcomes = outcomes_table(spark, output)

    def send_batch(admitted_df: DataFrame, batch: BatchId) -> None:
        requests_df = encode_protobuf(enrich(admitted_df) if enrich else admitted_df)
        outcomes_df = send_requests(
            requests_df, open_sender, per=["ingestor_id", "gateway_id"]
        )
        outcomes.append(
            outcomes_df.withColumn("body", expr("if(outcome = 'sent', body, NULL)")),
            batch,
        )

    ingestion = IngestionStage(
        read_validated_input(spark, ingestors, "ingestors"),
        send_batch,
        output,
        settings,
        pacing,
    )
    stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, ingestion.process, checkpoint, pacing)
