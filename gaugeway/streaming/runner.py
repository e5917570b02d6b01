"""Start, drain and stop streaming jobs.

Most jobs run the batch operators on each micro-batch and persist their state in small tables.
``applyInPandasWithState`` would send all rows of a hot ingestor, gateway or sensor to one Python
task. The batch operators split hot keys, stay in the JVM, and match the batch results exactly.
Every write is keyed by batch id, so retrying a batch after a failure is idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeway.sources.versioned import BatchId

DRAIN_SECONDS = 5.0


@dataclass(frozen=True)
class Pacing:
    """Trigger, rate limit and state partitioning settings for a streaming job.

    Attributes:
        interval: Trigger interval, such as "5 seconds". If set, the job runs until stopped.
            Otherwise it processes the available files and terminates.
        files_per_batch: Maximum number of files per batch from each input.
        bytes_per_batch: Approximate maximum bytes per batch if ``files_per_batch`` is unset, so a
            failure in a long backlog costs only one batch. 0 reads all files at once, which suits
            unordered files.
        more_to_come: Whether a job without an interval will receive more input later. If so, a job
            that merges sources must not treat the end of the available data as end of input.
        max_wait_seconds: Maximum arrival-time lag of an active source behind the others before a
            job that merges them stops waiting for it.
        state_minutes: Time range of each state partition, which is rewritten as a unit. It should
            cover a few batches. The value is fixed by the job's first run.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 << 30
    more_to_come: bool = False
    max_wait_seconds: int | None = None
    state_minutes: int = 10

    def source_options(self) -> dict[str, int]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return (
            {"maxBytesPerTrigger": self.bytes_per_batch} if self.bytes_per_batch else {}
        )


BACKLOG_PACING = Pacing()


class IntakeClosed(Exception):
    """Raised to reject a batch during shutdown, leaving it uncommitted for the next run."""


class StreamJob:
    """A running query that calls ``process_batch`` with each micro-batch and its ``BatchId``.

    ``on_backlog_complete`` may add input once the backlog is done, which ``wait`` also processes.
    Each batch runs inside the context manager returned by ``beside``.
    """

    def __init__(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, BatchId], None],
        checkpoint: str,
        pacing: Pacing = BACKLOG_PACING,
        on_backlog_complete: Callable[[], None] | None = None,
        beside: Callable[[], AbstractContextManager] = nullcontext,
    ) -> None:
        self._process = process_batch
        self._finale = on_backlog_complete
        self._beside = beside
        self.last_batch: BatchId | None = None
        self._in_flight = threading.Lock()
        self._stopping = threading.Event()
        trigger = (
            {"processingTime": pacing.interval}
            if pacing.interval
            else {"availableNow": True}
        )
        self._writer = (
            stream.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        self.query = self._writer.start()

    def wait(self) -> None:
        """Block until the job terminates, and raise if it failed."""
        self.query.awaitTermination()
        if self._finale and not self._stopping.is_set():
            self._finale()
            self._finale = None
            self.start_again()
            self.query.awaitTermination()

    def start_again(self) -> None:
        """Restart a terminated job to process newly arrived input."""
        self.query = self._writer.start()

    def stop(self, deadline: float = DRAIN_SECONDS) -> None:
        """Stop accepting batches and wait for the in-flight batch to finish.

        After ``deadline`` seconds the batch is cancelled and ``TimeoutError`` is raised. No data
        is lost, since the batch is retried on the next start.
        """
        self._stopping.set()
        if not self._in_flight.acquire(timeout=deadline):
            threading.Thread(target=self.query.stop, daemon=True).start()
            raise TimeoutError(
                f"admitted rows were not drained within {deadline} seconds"
            )
        self._in_flight.release()
        self.query.stop()
        error = self.query.exception()
        if error and IntakeClosed.__name__ not in str(error):
            raise error

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with self._in_flight:
            if self._stopping.is_set():
                raise IntakeClosed
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with self._beside():
                self._process(batch_df, BatchId(query_id, batch_number))
            self.last_batch = BatchId(query_id, batch_number)
