"""Streaming deduplication and hop latency, keyed on reading content because readings have no id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lit, struct, unix_micros, when

from gaugeway.functions.numbers import normalize_zero
from gaugeway.functions.timestamps import SECOND, elapsed_micros, period
from gaugeway.operators.decode import READING_FIELDS, valid_readings
from gaugeway.operators.encode import flatten_requests
from gaugeway.operators.ordered import with_running_aggregates
from gaugeway.operators.skew import range_block_id, is_hot_bucket, key_hash_bucket
from gaugeway.session import materialize, spread, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_stream, require_locations
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.merging import start_merged
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import StateTable, max_epoch_micros

_HOP_EVENT_SCHEMA = (
    "source string, seq bigint, arrived_at timestamp, gateway_id bigint, ingestor_id bigint, "
    f"{READING_SCHEMA}"
)
_CONTENT_KEYS = ["sensor", "seconds", "nanos", "value", "ingestor_id"]


def unique_readings_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = f"seq bigint, arrived_at timestamp, {READING_SCHEMA}"
    return VersionedTable(spark, f"{output}/unique_readings", schema)


def hops_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "request_seq bigint, gateway_id bigint, message_seq bigint, hop_us bigint"
    return VersionedTable(spark, f"{output}/hops", schema)


def start_dedup(
    spark: SparkSession,
    *,
    messages: str,
    output: str,
    checkpoint: str,
    pause_seconds: int = 600,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Deduplicate readings, dropping any that follow an identical one within ``pause_seconds``.

    Dropped duplicates also extend the deduplication window, which ``dropDuplicatesWithinWatermark``
    cannot express. Only the first occurrence in each period of ``pause_seconds`` can be kept, so
    any number of duplicates can be pre-aggregated per period on the map side.
    """
    require_locations(messages=messages, output=output, checkpoint=checkpoint)
    output_table = unique_readings_table(spark, output)
    state_table = StateTable(
        spark, f"{output}/state/recent_readings", f"{READING_SCHEMA}, last_at timestamp"
    )
    max_gap_us = pause_seconds * SECOND

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        occurrences = materialize(
            valid_readings(spread(batch_df, "seq"), settings)
            .groupBy(*READING_FIELDS, period("arrived_at", max_gap_us).alias("period"))
            .agg(
                expr("min(struct(arrived_at, seq, value)) AS first"),
                expr("max(arrived_at) AS last_at"),
            )
            .unionByName(state_table.read_before(batch), allowMissingColumns=True)
        )
        arrival_window = Window.partitionBy(*READING_FIELDS).orderBy(
            "period", "last_at"
        )
        deduplicated = (
            occurrences.withColumn("previous_at", lag("last_at").over(arrival_window))
            .filter("first IS NOT NULL")
            .filter(
                isnull("previous_at")
                | (elapsed_micros("previous_at", "first.arrived_at") > max_gap_us)
            )
        )
        run_concurrently(
            spark,
            lambda: output_table.append(
                deduplicated.drop("value").select("*", "first.*"), batch
            ),
            lambda: state_table.replace(
                _filter_within_retention(occurrences, "last_at", max_gap_us), batch
            ),
        )

    stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, process_batch, checkpoint, pacing)


def start_hop_latency(
    spark: SparkSession,
    *,
    messages: str,
    requests: str,
    output: str,
    checkpoint: str,
    max_hop_seconds: int = 10,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Compute each request's hop latency from the latest message with the same content.

    The message must precede the request by at most ``max_hop_seconds``. This uses an as-of join,
    because a stream-stream join would match each request with every duplicate of the message.
    """
    require_locations(
        messages=messages, requests=requests, output=output, checkpoint=checkpoint
    )
    options = pacing.source_options()
    max_hop_us = max_hop_seconds * SECOND
    message_stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **options
    )
    request_stream = read_stream(
        spark, requests, "gateway_requests", checkpoint, **options
    )
    streams = {
        "message": valid_readings(message_stream, settings).drop("topic"),
        "request": flatten_requests(request_stream).drop("stream_id"),
    }
    output_table = hops_table(spark, output)
    state_table = StateTable(
        spark, f"{output}/state/recent_messages", _HOP_EVENT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        events = batch_df.to(state_table.schema).union(state_table.read_before(batch))
        bucket = key_hash_bucket(events, _CONTENT_KEYS)
        aggregates = expr("count(*) AS count"), expr("max(arrived_at) AS arrived_at")
        bucket_stats = materialize(events.groupBy(bucket).agg(*aggregates))
        candidates = events.filter("source = 'message'")
        run_concurrently(
            spark,
            lambda: output_table.append(
                _match_hops(events, max_hop_us, is_hot_bucket(bucket, bucket_stats)),
                batch,
            ),
            lambda: state_table.replace(
                _filter_within_retention(
                    candidates, "arrived_at", max_hop_us, bucket_stats
                ),
                batch,
            ),
        )

    return start_merged(streams, process_batch, output, checkpoint, pacing)


def _match_hops(events: DataFrame, max_hop_us: int, is_hot_key: Column) -> DataFrame:
    """As-of join each request to its message. Messages sort before requests on timestamp ties.

    Most content keys occur only a few times, so only ``is_hot_key`` rows are split into blocks.
    """
    is_message = col("source") == "message"
    order_cols = ["arrived_at", "turn"]
    # Order does not matter among events with the same source and timestamp.
    tiebreaker = F.hash("seq") + when(is_message, 0).otherwise(1 << 32)
    timeline = events.withColumns(
        {"value": normalize_zero("value"), "turn": tiebreaker}
    )
    max_exprs = {"message": when(is_message, struct("arrived_at", "seq"))}
    hop_us = elapsed_micros("message.arrived_at", "arrived_at")
    block_id = range_block_id(timeline.filter(is_hot_key), order_cols)
    return (
        with_running_aggregates(
            timeline,
            _CONTENT_KEYS,
            order_cols,
            block_id,
            maxima=max_exprs,
            split=is_hot_key,
        )
        .filter(~is_message)
        .withColumn("message", when(hop_us <= max_hop_us, col("message")))
        .select(
            col("seq").alias("request_seq"),
            "gateway_id",
            col("message.seq").alias("message_seq"),
            hop_us.alias("hop_us"),
        )
    )


def _filter_within_retention(
    df: DataFrame,
    time_col: str,
    retention_us: int,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Keep rows within ``retention_us`` of the latest time in ``reference_df`` (default: ``df``)."""
    latest_us = max_epoch_micros(df if reference_df is None else reference_df, time_col)
    return df.filter(unix_micros(time_col) + retention_us >= lit(latest_us))
