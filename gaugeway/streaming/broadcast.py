"""Hub job for events with any schema, using the same feeds and quotas as sensor requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from gaugeway.functions.timestamps import shift_timestamp
from gaugeway.operators.delivery import route_to_gateways
from gaugeway.operators.encode import encode_frames, flatten_requests
from gaugeway.operators.quota import with_window
from gaugeway.session import materialize
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_validated_input, read_stream, require_locations
from gaugeway.sources.outputs import feeds_table
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.hub import Hub
from gaugeway.streaming.merging import start_merged
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.sessions import SessionSource

METRICS = "metrics"
_EVENT_COLUMNS = ["gateway_id", "seq", "arrived_at", "frame"]


def as_events(df: DataFrame, id_col: str, time_col: str, payload: Column) -> DataFrame:
    """Convert rows with a ``gateway_id`` to events whose frame is the struct or map ``payload``."""
    columns = {"seq": col(id_col), "arrived_at": col(time_col), "event": payload}
    return encode_frames(df.withColumns(columns), "event").select(_EVENT_COLUMNS)


def start_hub(
    spark: SparkSession,
    events: Mapping[str, DataFrame],
    *,
    output: str,
    checkpoint: str,
    counted: str | None = None,
    actions: str | None = None,
    sessions: str | None = None,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Start a job that broadcasts events to their gateways' subscribers.

    ``events`` maps each event type to a stream built with ``as_events``. Feeds are ordered by time,
    type and ID, stored as ``arrived_at``, ``source`` and ``seq``. Duplicate events are sent once.
    If ``counted`` names an event type, a metrics event is emitted at the end of each window that
    contains that type, with the event count in ``requests``.
    """
    require_locations(events=",".join(events), output=output, checkpoint=checkpoint)
    session_source = SessionSource(
        spark, actions, sessions, output, checkpoint, settings, pacing
    )
    hub = Hub(session_source, feeds_table(spark, output), output, settings, pacing)
    streams = {
        event_type: df.select(_EVENT_COLUMNS) for event_type, df in events.items()
    }
    timer_sources = [METRICS] if counted else []
    if counted:
        timer_cols = {
            "arrived_at": shift_timestamp("window_start", settings.window),
            "frame": lit(""),
        }
        timers_df = with_window(streams[counted], settings).withColumns(timer_cols)
        streams[METRICS] = timers_df.withColumn("seq", lit(0)).select(_EVENT_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        metrics_json = to_json(struct(col("count").alias("requests")))
        frame = when(col("source").isin(timer_sources), metrics_json).otherwise(
            col("frame")
        )
        deduped_df = (
            batch_df.groupBy("source", *_EVENT_COLUMNS)
            .count()
            .withColumn("frame", frame)
            .drop("count")
        )
        hub.process(
            materialize(deduped_df), batch, order=["arrived_at", "source", "seq"]
        )

    return start_merged(
        streams,
        process_batch,
        output,
        checkpoint,
        pacing,
        timer_sources,
        session_source.catching_up,
    )


def start_broadcast(
    spark: SparkSession,
    *,
    requests: str,
    outages: str,
    ingestors: str,
    output: str,
    checkpoint: str,
    actions: str | None = None,
    sessions: str | None = None,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Broadcast requests, per-window request counts and link outage events to subscribers."""
    require_locations(requests=requests, outages=outages, ingestors=ingestors)

    def read_source(path: str, table: str) -> DataFrame:
        return read_stream(spark, path, table, checkpoint, **pacing.source_options())

    ingestors_df = read_validated_input(spark, ingestors, "ingestors")
    outages_df = route_to_gateways(
        read_source(outages, "link_outages"), ingestors_df
    ).dropna(subset="gateway_id")
    events = {
        "request": encode_frames(
            flatten_requests(read_source(requests, "gateway_requests"))
        ),
        "outage": as_events(
            outages_df, "outage_id", "down_at", struct("ingestor_id", "reason")
        ),
    }
    return start_hub(
        spark,
        events,
        output=output,
        checkpoint=checkpoint,
        counted="request",
        actions=actions,
        sessions=sessions,
        settings=settings,
        pacing=pacing,
    )
