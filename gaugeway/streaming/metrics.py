"""Streaming jobs that maintain ingestor status and gateway metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gaugeway.functions.timestamps import SECOND
from gaugeway.operators.decode import valid_readings
from gaugeway.operators.encode import flatten_requests
from gaugeway.operators.quota import (
    INGESTOR_WINDOW_KEYS,
    split_load,
    with_capacity,
    with_window,
)
from gaugeway.reports.ingestion import status_lines
from gaugeway.reports.latency import with_lag
from gaugeway.session import materialize, spread, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_validated_input, read_stream, require_locations
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import PeriodState, StateTable

_COUNTERS = ("processed", "dropped", "overloaded_windows")
_COUNTER_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNTERS)


def status_table(spark: SparkSession, output: str) -> StateTable:
    """Return the table of each ingestor's latest window, its usage, and cumulative counters."""
    schema = (
        f"ingestor_id bigint, window_start timestamp, used bigint, {_COUNTER_SCHEMA}"
    )
    return StateTable(spark, f"{output}/status", schema)


def increments_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of counter increments per micro-batch and ingestor."""
    schema = f"batch bigint, ingestor_id bigint, {_COUNTER_SCHEMA}"
    return VersionedTable(spark, f"{output}/increments", schema)


def gateway_metrics_table(
    spark: SparkSession, output: str, pacing: Pacing = BACKLOG_PACING
) -> PeriodState:
    schema = (
        "gateway_id bigint, window_start timestamp, requests bigint, per_second double, "
        "timed bigint, slow bigint, max_lag_us bigint"
    )
    path = f"{output}/gateway_metrics"
    return PeriodState(spark, path, schema, "window_start", pacing.state_minutes)


def read_status_report(
    ingestors: DataFrame, output: str, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the status lines for all windows that the status job has counted so far."""
    counts = _window_counts_table(ingestors.sparkSession, output).read()
    return status_lines(split_load(counts, ingestors, settings))


def start_status_counters(
    spark: SparkSession,
    *,
    messages: str,
    ingestors: str,
    output: str,
    checkpoint: str,
    settings: RelaySettings = DEFAULT_SETTINGS,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Incrementally update each ingestor's status, accounting for arbitrarily late messages.

    Window counts are partitioned by period, and each batch rewrites only the affected periods.
    """
    require_locations(
        messages=messages, ingestors=ingestors, output=output, checkpoint=checkpoint
    )
    ingestors_df = read_validated_input(spark, ingestors, "ingestors")
    status = status_table(spark, output)
    increments = increments_table(spark, output)
    counts_table = _window_counts_table(spark, output, pacing)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        batch_counts = materialize(
            with_window(valid_readings(spread(batch_df, "seq"), settings), settings)
            .groupBy(INGESTOR_WINDOW_KEYS)
            .agg(expr("count(*) AS added"))
        )
        merged_counts = (
            counts_table.read_buckets(counts_table.touched(batch_counts), batch)
            .unionByName(batch_counts, allowMissingColumns=True)
            .groupBy(INGESTOR_WINDOW_KEYS)
            .agg(
                expr("sum(added) AS added"),
                expr("coalesce(sum(readings), 0) AS earlier"),
            )
            .selectExpr("*", "earlier + coalesce(added, 0) AS readings")
        )
        changes = with_capacity(
            merged_counts.filter("added > 0"), ingestors_df, settings
        ).selectExpr(
            *INGESTOR_WINDOW_KEYS,
            "least(readings, capacity) AS used",
            "least(readings, capacity) - least(earlier, capacity) AS processed",
            "greatest(readings, capacity) - greatest(earlier, capacity) AS dropped",
            "bigint(earlier <= capacity AND readings > capacity) AS overloaded_windows",
        )
        batch_increments = _per_ingestor(changes).withColumn("batch", lit(batch.number))
        run_concurrently(
            spark,
            lambda: counts_table.replace(merged_counts, batch),
            lambda: increments.append(batch_increments, batch),
            lambda: status.replace(
                _per_ingestor(changes.union(status.read_before(batch))), batch
            ),
        )

    stream = read_stream(
        spark, messages, "broker_messages", checkpoint, **pacing.source_options()
    )
    return StreamJob(stream, process_batch, checkpoint, pacing)


def _window_counts_table(
    spark: SparkSession, output: str, pacing: Pacing = BACKLOG_PACING
) -> PeriodState:
    path = f"{output}/window_counts"
    schema = "ingestor_id bigint, window_start timestamp"
    return PeriodState(
        spark, path, f"{schema}, readings bigint", "window_start", pacing.state_minutes
    )


def _per_ingestor(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ingestor_id").agg(
        expr("max(window_start) AS window_start"),
        expr("max(struct(window_start, used)).used AS used"),
        *(expr(f"sum({name}) AS {name}") for name in _COUNTERS),
    )


def start_gateway_metrics(
    spark: SparkSession,
    *,
    requests: str,
    output: str,
    checkpoint: str,
    window_seconds: int = 300,
    slide_seconds: int = 60,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Maintain each gateway's request count, rate and lag over sliding arrival-time windows.

    Each batch is merged into the stored windows of the affected periods. There is no watermark,
    so late requests are always counted.
    """
    require_locations(requests=requests, output=output, checkpoint=checkpoint)
    metrics_table = gateway_metrics_table(spark, output, pacing)
    window = F.window(
        "arrived_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        batch_metrics = materialize(
            batch_df.groupBy("gateway_id", window["start"].alias("window_start")).agg(
                expr("count(*) AS requests"),
                expr("count(lag_us) AS timed"),
                expr(f"count_if(lag_us > {SECOND}) AS slow"),
                expr("max(lag_us) AS max_lag_us"),
            )
        )
        merged_metrics = (
            metrics_table.read_buckets(metrics_table.touched(batch_metrics), batch)
            .unionByName(batch_metrics, allowMissingColumns=True)
            .groupBy("gateway_id", "window_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("requests", "timed", "slow")),
                expr(f"sum(requests) / {window_seconds} AS per_second"),
                expr("max(max_lag_us) AS max_lag_us"),
            )
        )
        metrics_table.replace(merged_metrics, batch)

    stream = read_stream(
        spark, requests, "gateway_requests", checkpoint, **pacing.source_options()
    )
    request_lags = with_lag(flatten_requests(stream)).select(
        "gateway_id", "arrived_at", "lag_us"
    )
    return StreamJob(request_lags, process_batch, checkpoint, pacing)
