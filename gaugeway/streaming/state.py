"""Tables that persist streaming state between micro-batches.

Each batch writes its own version directory and reads those of earlier batches. This makes retries
safe, and the amount that a batch lists, reads and writes does not grow with the job's history.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, unix_micros, when

from gaugeway.functions.timestamps import MINUTE, period
from gaugeway.series.readings import distinct_measurements
from gaugeway.session import materialize
from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.versioned import BatchId, ParquetTable, write_to_staging
from gaugeway.streaming.runner import BACKLOG_PACING

# Retain superseded versions for this many batches so that in-progress reads can finish.
GRACE_BATCHES = 100
_PROBED_PERIODS = 64


def max_epoch_micros(df: DataFrame, time: str) -> int | None:
    """Return the maximum of column ``time`` in epoch microseconds, or None if ``df`` is empty."""
    return df.agg(expr(f"unix_micros(max({time}))")).first()[0]


class StateTable(ParquetTable):
    """A small state table that each batch overwrites in full."""

    _REPLACED_PART = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._written: dict[str, str] = {}
        self._replaced: deque[tuple[int, str]] = deque()

    def folders(self) -> list[str]:
        return self._latest()

    def last_batch(self) -> BatchId | None:
        for folder in self._latest():
            batch_number, _, query_id = folder.removeprefix("version=").partition("_")
            return BatchId(query_id, int(batch_number))
        return None

    def read_before(self, batch: BatchId) -> DataFrame:
        return self.read_folders(self._latest(before=batch))

    def replace(self, df: DataFrame, batch: BatchId) -> None:
        rebalanced = df.hint("rebalance", *self.partition_by)
        self._publish(write_to_staging(self.path, self.writer(rebalanced)), batch)

    def _latest(self, subdir: str = "", before: BatchId | None = None) -> list[str]:
        """Return the latest version in ``subdir`` as a one-element list, or an empty list if none."""
        prefix = f"{subdir}version="
        if before and self._fs.exists(f"{self.path}/{prefix}{before.plus(-1).name}"):
            return [prefix + before.plus(-1).name]
        versions = self._fs.glob(self.path, f"{prefix}*")
        if before and not all(name.endswith(before.stream) for name in versions):
            raise ValueError(f"{self.path} belongs to a stream with another checkpoint")
        return [name for name in versions if not before or name < prefix + before.name][
            -1:
        ]

    def _publish(self, staging_path: str, batch: BatchId, subdir: str = "") -> None:
        """Commit ``staging_path`` as the latest version and delete expired ones this instance wrote."""
        target_path = f"{self.path}/{subdir}version={batch.name}"
        if self._fs.exists(target_path):
            self._fs.delete(staging_path)
            return
        self._fs.rename(staging_path, target_path)
        if subdir in self._written:
            self._replaced.append(
                (batch.number, self._written[subdir] + self._REPLACED_PART)
            )
        self._written[subdir] = target_path
        while self._replaced and self._replaced[0][0] + GRACE_BATCHES <= batch.number:
            self._fs.delete(self._replaced.popleft()[1])


class SettlingTable(StateTable):
    """A result table whose rows may change until they are finalized (``settled``).

    Pending rows also serve as the job's state. Each batch overwrites them and appends the newly
    finalized rows.
    """

    _REPLACED_PART = "/settled=false"

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, settled boolean", ["settled"])

    def folders(self) -> list[str]:
        latest = self._latest()
        finalized_partitions = self._fs.glob(self.path, "version=*/settled=true")
        return [folder for folder in finalized_partitions if [folder] < latest] + latest

    def unsettled(self, before: BatchId) -> DataFrame:
        return self.read_before(before).filter("NOT settled")


class BucketedState(StateTable):
    """State that never expires, partitioned so that each batch accesses only a few buckets."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket: Column
    ) -> None:
        super().__init__(spark, path, schema)
        self._bucket = bucket.alias("bucket")

    def folders(self) -> list[str]:
        versions = self._fs.glob(self.path, "bucket=*/version=*")
        return list({folder.partition("/")[0]: folder for folder in versions}.values())

    def buckets(self) -> list[int]:
        return [
            int(name.removeprefix("bucket="))
            for name in self._fs.glob(self.path, "bucket=*")
        ]

    def watch(
        self, rows: DataFrame, condition: Column, observation: Observation
    ) -> DataFrame:
        """Attach ``observation`` to collect the buckets of rows matching ``condition`` when computed."""
        return rows.observe(
            observation, collect_set(when(condition, self._bucket)).alias("buckets")
        )

    def touched(self, rows: DataFrame | Observation) -> list[int]:
        """Return the bucket ids of ``rows``. An observation from ``watch`` avoids an extra scan."""
        if isinstance(rows, Observation):
            return sorted(rows.get["buckets"])
        bucket_rows = rows.select(self._bucket).distinct().collect()
        return sorted(bucket for (bucket,) in bucket_rows if bucket is not None)

    def read_buckets(self, buckets: Iterable[int], before: BatchId) -> DataFrame:
        return self.read_folders(
            [
                folder
                for bucket in buckets
                for folder in self._latest(f"bucket={bucket}/", before)
            ]
        )

    def replace(self, df: DataFrame, batch: BatchId) -> None:
        """Overwrite only the buckets present in ``df``."""
        rebalanced = (
            df.to(self.schema).select("*", self._bucket).hint("rebalance", "bucket")
        )
        staging_path = write_to_staging(
            self.path, rebalanced.write.partitionBy("bucket").parquet
        )
        for bucket_dir in self._fs.glob(staging_path, "bucket=*"):
            self._publish(f"{staging_path}/{bucket_dir}", batch, f"{bucket_dir}/")
        self._fs.delete(staging_path)


class PeriodState(BucketedState):
    """State bucketed on column ``time`` into periods of ``minutes``, fixed by the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        minutes: int = BACKLOG_PACING.state_minutes,
    ) -> None:
        layout_dir = min(
            FileSystem(spark, path).glob(path, "minutes=*"),
            default=f"minutes={minutes}",
        )
        self.length = int(layout_dir.removeprefix("minutes=")) * MINUTE
        super().__init__(
            spark, f"{path}/{layout_dir}", schema, period(time, self.length)
        )

    def spanning(self, start_us: int, end_us: int) -> Sequence[int]:
        """Return the buckets that overlap ``start_us`` to ``end_us`` (inclusive, epoch microseconds)."""
        bucket_range = range(start_us // self.length, end_us // self.length + 1)
        return (
            bucket_range
            if len(bucket_range) <= _PROBED_PERIODS
            else [n for n in self.buckets() if n in bucket_range]
        )


def id_bucket(column: str) -> Column:
    """Map an id to one of 256 buckets, keeping ranges of consecutive ids in the same bucket."""
    return expr(f"pmod(shiftright({column}, 16), 256)")


class ReadingDeduplicator:
    """Deduplicates a stream of readings ordered by ``queued_at``.

    Duplicates share their ``queued_at``, so only readings at a batch's latest timestamp can recur.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "reading_id bigint, queued_at timestamp"
        self._last = StateTable(spark, f"{output}/state/cursor", schema)

    def position(self, before: BatchId) -> int | None:
        """Return the latest ``queued_at`` seen before the given batch, in epoch microseconds."""
        return max_epoch_micros(self._last.read_before(before), "queued_at")

    def new_measurements(self, readings: DataFrame, batch: BatchId) -> DataFrame:
        deduplicated = distinct_measurements(readings, "queued_at")
        return materialize(
            deduplicated.join(self._last.read_before(batch), "reading_id", "left_anti")
        )

    def advance(self, new_readings: DataFrame, batch: BatchId) -> None:
        seen = new_readings.select("reading_id", "queued_at").union(
            self._last.read_before(batch)
        )
        latest_us = max_epoch_micros(seen, "queued_at")
        self._last.replace(seen.filter(unix_micros("queued_at") == latest_us), batch)
