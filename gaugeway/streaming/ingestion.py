"""Ingestion job that converts admitted broker messages to protobuf requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from gaugeway.operators.decode import receive_messages, split_invalid
from gaugeway.operators.delivery import route_to_gateways
from gaugeway.operators.encode import encode_protobuf
from gaugeway.operators.quota import (
    INGESTOR_WINDOW_KEYS,
    shed_load,
    with_capacity,
    with_window,
)
from gaugeway.session import materialize, spread, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_validated_input, read_stream, require_locations
from gaugeway.sources.outputs import quarantine_table
from gaugeway.sources.schemas import READING_SCHEMA, REQUEST_HEADER_SCHEMA
from gaugeway.sources.scratch import columnar
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import PeriodState


def requests_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the admitted requests table: a gateway protobuf log with one stream per ingestor."""
    return VersionedTable(
        spark,
        f"{output}/requests",
        f"{REQUEST_HEADER_SCHEMA}, {READING_SCHEMA}, body binary",
    )


def counters_table(
    spark: SparkSession, output: str, pacing: Pacing = BACKLOG_PACING
) -> PeriodState:
    """Return the table of counters per ingestor and window."""
    schema = (
        "ingestor_id bigint, window_start timestamp, processed bigint, dropped bigint"
    )
    return PeriodState(
        spark, f"{output}/counters", schema, "window_start", pacing.state_minutes
    )


def read_counters(spark: SparkSession, output: str) -> DataFrame:
    """Read the cumulative ``processed`` and ``dropped`` counts for each ingestor."""
    totals = [F.sum(name).alias(name) for name in ("processed", "dropped")]
    return counters_table(spark, output).read().groupBy("ingestor_id").agg(*totals)


class IngestionStage:
    """First stage of the relay: decode, quarantine, shed load, count, and ``forward`` the rest.

    Per-window counters are retained indefinitely, so an arbitrarily late message can only use its
    window's remaining quota. Forwarded readings carry their ingestor's ``gateway_id``, or null.
    """

    def __init__(
        self,
        ingestors: DataFrame,
        forward: Callable[[DataFrame, BatchId], None],
        output: str,
        settings: RelaySettings,
        pacing: Pacing,
    ) -> None:
        self._spark = ingestors.sparkSession
        self._ingestors = ingestors
        self._forward = forward
        self._settings = settings
        self._quarantine = quarantine_table(self._spark, output)
        self._counters = counters_table(self._spark, output, pacing)

    def process(self, messages: DataFrame, batch: BatchId) -> None:
        decoded_df = with_window(
            receive_messages(spread(messages, "seq"), self._settings), self._settings
        )
        observation = Observation()
        observed_df = self._counters.watch(decoded_df, isnull("error"), observation)
        with columnar(observed_df.drop("window_start")) as received_df:
            self._admit(received_df, self._counters.touched(observation), batch)

    def _admit(
        self, received_df: DataFrame, buckets: list[int], batch: BatchId
    ) -> None:
        valid_df, rejected_df = split_invalid(received_df)
        arrivals_df = with_window(valid_df, self._settings).select(INGESTOR_WINDOW_KEYS)
        state_df = self._counters.read_buckets(buckets, batch)
        windows_df = materialize(self._recounted(state_df, arrivals_df))

        def forward_admitted() -> None:
            usage_df = state_df.withColumnRenamed("processed", "used")
            counts_df = windows_df.filter("count > 0").select(
                *INGESTOR_WINDOW_KEYS, "count", "capacity"
            )
            flagged_df = shed_load(
                valid_df.drop("topic"),
                self._ingestors,
                self._settings,
                usage_df,
                counts_df,
            )
            admitted_df = flagged_df.filter("admitted").drop("admitted", "window_start")
            self._forward(route_to_gateways(admitted_df, self._ingestors), batch)

        run_concurrently(
            self._spark,
            forward_admitted,
            lambda: self._quarantine.append(rejected_df, batch),
            lambda: self._counters.replace(windows_df, batch),
        )

    def _recounted(self, state_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        """Return updated counters with each window's ``capacity`` and ``count`` of new arrivals."""
        windows_df = (
            state_df.unionByName(arrivals_df, allowMissingColumns=True)
            .groupBy(INGESTOR_WINDOW_KEYS)
            .agg(
                expr("coalesce(sum(processed), 0) AS used"),
                expr("sum(coalesce(processed + dropped, 1)) AS readings"),
                expr("count_if(processed IS NULL) AS count"),
            )
        )
        processed = expr("used + least(count, greatest(capacity - used, 0))")
        return (
            with_capacity(windows_df, self._ingestors, self._settings)
            .withColumns(
                {"processed": processed, "dropped": col("readings") - processed}
            )
            .drop("used", "readings")
        )


def start_ingestion(
    spark: SparkSession,
    *,
    messages: str,
    ingestors: str,
    output: str,
    checkpoint: str,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Validate readings from the message log, shed excess load, and store the rest as requests.

    Writes the requests, quarantine and counters tables under ``output``.
    """
    require_locations(
        messages=messages, ingestors=ingestors, output=output, checkpoint=checkpoint
    )
    requests = requests_table(spark, output)

    def write_requests(admitted_df: DataFrame, batch: BatchId) -> None:
        requests_df = admitted_df.withColumn("stream_id", col("ingestor_id"))
        requests.append(encode_protobuf(requests_df), batch)

    ingestion = IngestionStage(
        read_validated_input(spark, ingestors, "ingestors"),
        write_requests,
        output,
        settings,
        pacing,
    )
    stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, ingestion.process, checkpoint, pacing)
