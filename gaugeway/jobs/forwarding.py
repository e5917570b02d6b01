"""Forward admitted readings through a caller-supplied sender and schedule retries after outages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from gaugeway.functions.timestamps import elapsed_micros
from gaugeway.operators.outages import merge_outages, with_outage
from gaugeway.session import materialize, register_pickle_by_value
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.sources.versioned import MergedTable, VersionedTable

register_pickle_by_value(__name__)

Send = Callable[[dict[str, Any]], None]
OpenSender = Callable[..., AbstractContextManager[Send]]

_ATTEMPT_SCHEMA = f"seq bigint, ingestor_id bigint, arrived_at timestamp, {READING_SCHEMA}, error string"
_RESULT_COLUMNS = ("outcome", "error", "close_error")


def send_outcomes_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of send attempts, whose ``status`` is sent, failed, resent or dead."""
    schema = (
        f"{_ATTEMPT_SCHEMA}, close_error string, status string, retry_at timestamp, "
        "batch bigint, sent boolean"
    )
    return MergedTable(spark, f"{output}/send_outcomes", schema, ["batch", "sent"])


def dead_letters_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the dead-letter table of readings whose link never recovered."""
    return VersionedTable(spark, f"{output}/dead_letters", _ATTEMPT_SCHEMA)


def send_requests(
    requests: DataFrame, open_sender: OpenSender | None, per: Sequence[str] = ()
) -> DataFrame:
    """Lazily send each row, adding ``outcome``, ``error`` and ``close_error`` columns.

    Each task enters ``open_sender`` once per distinct key in the ``per`` columns, passing the key
    values as arguments, and calls the sender with each row as a dict. The outcome is open_failed,
    send_failed or sent. A close error does not affect outcomes and is recorded on the connection's
    last row. None of these errors fails the job. A retried Spark task resends its rows, so
    receivers should tolerate duplicate ``seq`` values.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_by_key(batch, per))
        for key, group in groupby(chunks, itemgetter(0)):
            yield from _send_batches(open_sender, key, (batch for _, batch in group))

    result_fields = [StructField(name, StringType()) for name in _RESULT_COLUMNS]
    grouped_df = (
        requests.sortWithinPartitions(*per, "arrived_at", "seq") if per else requests
    )
    return grouped_df.mapInArrow(
        send_partition, StructType([*requests.schema, *result_fields])
    )


def forward_readings(
    requests: DataFrame, open_sender: OpenSender | None, output: str, batch: int = 0
) -> None:
    """Send requests with ``send_requests`` and write the outcomes idempotently.

    Existing outcomes for the same ``batch`` are overwritten. See ``start_forwarder`` for streaming.
    """
    outcomes_df = send_requests(requests, open_sender).selectExpr(
        "*",
        "if(error IS NULL, 'sent', 'failed') AS status",
        f"{batch}L AS batch",
        "error IS NULL AS sent",
    )
    partitions = [f"batch={batch}/sent={sent}" for sent in ("true", "false")]
    send_outcomes_table(requests.sparkSession, output).replace_touched(
        outcomes_df, partitions
    )


def retry_failed_sends(outages: DataFrame, output: str) -> None:
    """Schedule each failed send for retry when its link recovers, or dead-letter it.

    Only failed rows are rewritten. A failure outside any outage is due for retry immediately.
    """
    spark = outages.sparkSession
    table = send_outcomes_table(spark, output)
    table.replace_touched(
        with_outage(
            table.read().filter("NOT sent"), materialize(merge_outages(outages))
        )
        .withColumn("retry_at", expr("if(outage IS NULL, arrived_at, outage.up_at)"))
        .withColumn("status", expr("if(retry_at IS NULL, 'dead', 'resent')"))
    )
    dead_letters_table(spark, output).replace(
        table.read().filter("NOT sent AND status = 'dead'")
    )


def read_retries(spark: SparkSession, output: str) -> DataFrame:
    """Return failed sends with their retry time and delay."""
    failed_df = send_outcomes_table(spark, output).read().filter("NOT sent")
    retry_delay = elapsed_micros("arrived_at", "retry_at").alias("wait_us")
    return failed_df.select("seq", "ingestor_id", "retry_at", retry_delay, "status")


def _split_by_key(
    batch: pa.RecordBatch, per: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, slice)`` for each run of consecutive rows with equal ``per`` columns."""
    keys = zip(*(batch[name].to_pylist() for name in per)) if per else [()] * len(batch)
    start = 0
    for key, run in groupby(keys):
        size = len(list(run))
        yield key, batch.slice(start, size)
        start += size


def _send_batches(
    open_sender: OpenSender | None, key: tuple, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send batches over one connection, buffering the last result to attach any close error."""

    def build_result(close_error: str | None = None) -> pa.RecordBatch:
        failure_outcome = "send_failed" if send else "open_failed"
        outcomes = ["sent" if error is None else failure_outcome for error in errors]
        close_errors = [None] * (len(errors) - 1) + [close_error]
        arrays = [
            pa.array(column, pa.string()) for column in (outcomes, errors, close_errors)
        ]
        return pa.record_batch(
            [*pending.columns, *arrays], [*pending.schema.names, *_RESULT_COLUMNS]
        )

    send, open_error, pending, errors = None, "no sender", None, []
    with ExitStack() as connection:
        try:
            send = open_sender and connection.enter_context(open_sender(*key))
        except Exception as exc:
            open_error = f"cannot open sender: {exc}"
        for batch in batches:
            if pending is not None:
                yield build_result()
            pending = batch
            errors = [
                _capture_error(send, row) if send else open_error
                for row in batch.to_pylist()
            ]
        yield build_result(_capture_error(connection.close))


def _capture_error(func: Callable[..., None], *args: Any) -> str | None:
    try:
        func(*args)
    except Exception as exc:
        return str(exc)
    return None
