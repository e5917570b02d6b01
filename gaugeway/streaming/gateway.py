"""Gateway job that fans out request streams to subscriber feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeway.operators.decode import READING_FIELDS
from gaugeway.operators.encode import decode_protobuf, flatten_requests
from gaugeway.operators.merge import (
    STREAM_KEYS,
    filter_before_breaks,
    find_stream_breaks,
)
from gaugeway.session import run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_stream, require_locations
from gaugeway.sources.outputs import feeds_table
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.hub import Hub
from gaugeway.streaming.merging import start_merged
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.sessions import SessionSource
from gaugeway.streaming.state import BucketedState, id_bucket

LogPaths = str | Mapping[str, str] | None
"""A single log path, or a mapping of log names to paths."""

_SOURCE_STREAM_KEYS = [*STREAM_KEYS, "source"]


def gateway_feeds_table(spark: SparkSession, output: str) -> VersionedTable:
    return feeds_table(spark, output, "stream_id bigint")


def ended_streams_table(spark: SparkSession, output: str) -> BucketedState:
    """Return the table of ingest streams terminated by a malformed body, with its position."""
    schema = "gateway_id bigint, stream_id bigint, source string, broken_at timestamp, broken_seq bigint"
    return BucketedState(
        spark, f"{output}/ended_streams", schema, id_bucket("stream_id")
    )


def start_gateway(
    spark: SparkSession,
    *,
    output: str,
    checkpoint: str,
    requests: LogPaths = None,
    wire_requests: LogPaths = None,
    actions: str | None = None,
    sessions: str | None = None,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Merge request logs, shed excess load, and write each connected subscriber's feed.

    ``requests`` logs contain decoded fields. ``wire_requests`` logs contain protobuf bodies, such
    as those written by the ingestion job. Log names become the feeds' ``source``; a single path is
    named "fields" or "wire" respectively. An idle log does not block the others. Subscribers come
    from the connection log at ``actions``, or from the sessions job's output at ``sessions``.

    Writes the feeds and ended_streams tables under ``output``.
    """
    field_logs = _normalize_log_paths(requests, "fields")
    wire_logs = _normalize_log_paths(wire_requests, "wire")
    if field_logs.keys() & wire_logs.keys():
        raise ValueError("every request log needs a name of its own")
    require_locations(output=output, checkpoint=checkpoint)
    require_locations(**field_logs | wire_logs or {"requests": None})

    def read_source(path: str, table: str) -> DataFrame:
        df = read_stream(spark, path, table, checkpoint, **pacing.source_options())
        df = df.filter("gateway_id IS NOT NULL")
        if table == "wire_requests":
            df = decode_protobuf(df)
        else:
            df = flatten_requests(df).withColumn("error", lit(None).cast("string"))
        return df.select("seq", "arrived_at", *STREAM_KEYS, *READING_FIELDS, "error")

    streams = {
        name: read_source(path, "gateway_requests") for name, path in field_logs.items()
    }
    streams |= {
        name: read_source(path, "wire_requests") for name, path in wire_logs.items()
    }
    session_source = SessionSource(
        spark, actions, sessions, output, checkpoint, settings, pacing
    )
    hub = Hub(
        session_source, gateway_feeds_table(spark, output), output, settings, pacing
    )
    ended_streams = ended_streams_table(spark, output)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        is_wire = col("source").isin(*wire_logs)
        wire_df = batch_df.filter(is_wire)
        known_breaks_df = ended_streams.read_buckets(
            ended_streams.touched(wire_df), batch
        )
        breaks_df = find_stream_breaks(
            wire_df, known_breaks_df.filter(is_wire), _SOURCE_STREAM_KEYS
        )
        accepted_df = filter_before_breaks(batch_df, breaks_df, _SOURCE_STREAM_KEYS)

        def record_breaks() -> None:
            if buckets := ended_streams.touched(wire_df.filter("error IS NOT NULL")):
                state_df = ended_streams.read_buckets(buckets, batch)
                ended_streams.replace(
                    find_stream_breaks(wire_df, state_df, _SOURCE_STREAM_KEYS), batch
                )

        run_concurrently(
            spark, record_breaks, lambda: hub.process(accepted_df.drop("error"), batch)
        )

    return start_merged(
        streams,
        process_batch,
        output,
        checkpoint,
        pacing,
        (),
        session_source.catching_up,
    )


def _normalize_log_paths(paths: LogPaths, default_name: str) -> dict[str, str]:
    return {default_name: paths} if isinstance(paths, str) else dict(paths or {})
