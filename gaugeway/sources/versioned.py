"""Parquet tables with atomic, idempotent writes.

Spark's overwrite mode deletes the old data before the new data exists, and its append mode
duplicates a retried batch. Here each write goes to a hidden staging directory and is committed by a
single rename. All table metadata is encoded in directory names. Like streaming checkpoints, this
requires a single writer at a time and atomic directory renames. Switching to a table format such as
Delta or Iceberg only requires changing this module.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    input_file_name,
    regexp_extract,
)
from pyspark.sql.types import StructType

from gaugeway.sources.filesystem import FileSystem

# Directory of the base snapshot, which supersedes all earlier versions.
BASE_WRITE_DIR = "write=base"
# Extracts a data file's path relative to the table root.
DATA_FILE_PATTERN = '(version=[0-9]+/write=[^"]*[.]parquet)'

WriteFn = Callable[[str], None]


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch. Numbers increase monotonically, even across restarts."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.number:09d}_{self.stream}"

    def plus(self, offset: int) -> BatchId:
        return BatchId(self.stream, self.number + offset)


def write_to_staging(path: str, write_fn: WriteFn) -> str:
    """Run ``write_fn`` on a new hidden staging directory under ``path`` and return its path."""
    staging_dir = f"{path}/_staging/{uuid.uuid4().hex}"
    write_fn(staging_dir)
    return staging_dir


def publish_version(spark: SparkSession, path: str, write_fn: WriteFn) -> None:
    """Run ``write_fn`` on a staging directory and, on success, commit it as the latest version."""
    fs = FileSystem(spark, path)
    fs.rename(
        write_to_staging(path, write_fn),
        f"{path}/{_version_dir_name(_latest_version_number(fs, path) + 1)}",
    )


def latest_version(spark: SparkSession, path: str) -> str:
    """Return the directory most recently committed by ``publish_version``."""
    version = _latest_version_number(FileSystem(spark, path), path)
    if version < 0:
        raise FileNotFoundError(f"nothing has been saved at {path}")
    return f"{path}/{_version_dir_name(version)}"


class ParquetTable(ABC):
    """Base class for tables stored as Parquet directories under ``path``, with a DDL ``schema``.

    Writes drop columns that are not in the schema and fill missing columns with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._ddl = schema
        self._fs = FileSystem(spark, path)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the directories in the table's current snapshot, relative to ``path``."""

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self) -> DataFrame:
        return self.read_folders(self.folders())

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            empty_expr = f"inline(CAST(NULL AS array<struct<{self._ddl}>>))"
            return self.spark.range(0).selectExpr(empty_expr).limit(0)
        reader = self.spark.read.schema(self._ddl).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).to(
            self.schema
        )

    def writer(self, df: DataFrame, **options: int | str) -> WriteFn:
        """Return a function that writes ``df`` with this table's schema and partitioning."""
        writer = df.to(self.schema).write.options(**options)
        return lambda folder: writer.parquet(
            folder, partitionBy=self.partition_by or None
        )


class VersionedTable(ParquetTable):
    """A table with a ``version=N/write=NAME`` directory per append. Overwrites add a version."""

    def folders(self) -> list[str]:
        base_version = max(
            self._fs.glob(self.path, f"version=*/{BASE_WRITE_DIR}"), default=""
        ).partition("/")[0]
        return [
            version
            for version in self._fs.glob(self.path, "version=*")
            if version >= base_version
        ]

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded versions, which the storage owner may delete."""
        superseded = set(self._fs.glob(self.path, "version=*")) - set(self.folders())
        return [f"{self.path}/{version}" for version in sorted(superseded)]

    def has(self, batch: BatchId) -> bool:
        return bool(self._fs.glob(self.path, f"version=*/write={batch.name}"))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df``, skipping the write if ``batch`` has already been committed."""
        if batch and self.has(batch):
            return
        staging_dir = write_to_staging(self.path, self.writer(df))
        version = _version_dir_name(max(_latest_version_number(self._fs, self.path), 0))
        write_name = batch.name if batch else f"load-{uuid.uuid4()}"
        self._fs.rename(staging_dir, f"{self.path}/{version}/write={write_name}")

    def replace(self, df: DataFrame) -> None:
        publish_version(
            self.spark,
            self.path,
            lambda folder: self.writer(df)(f"{folder}/{BASE_WRITE_DIR}"),
        )

    def compact(
        self,
        sort_by: Sequence[str] = (),
        rows_per_file: int = 2_000_000,
        predicate: str = "true",
    ) -> None:
        """Compact the table, keeping only rows that match ``predicate``, sorted by ``sort_by``.

        The new files are committed atomically, and only if the row counts match in every partition.
        Concurrent appends are safe. Each row records its source files in ``copied_from``, so that
        streaming readers can tell whether they have already read it.
        """
        old_versions = self.folders()
        new_version = _version_dir_name(_latest_version_number(self._fs, self.path) + 1)
        self._fs.make_folder(f"{self.path}/{new_version}")
        # Each stream's last batch may be replayed. An empty marker directory prevents duplicates.
        batch_dirs = sorted(
            path.split("/")[1] for path in self._fs.glob(self.path, "*/write=*_*")
        )
        for last_batch_dir in {
            name.partition("_")[2]: name for name in batch_dirs
        }.values():
            self._fs.make_folder(f"{self.path}/{new_version}/{last_batch_dir}")

        schema = f"{self._ddl}, copied_from array<string>"
        lineage_table = VersionedTable(self.spark, self.path, schema, self.partition_by)
        source_file = regexp_extract(input_file_name(), DATA_FILE_PATTERN, 1)
        retained_df = lineage_table.read_folders(old_versions).filter(predicate)
        compacted_df = retained_df.withColumn(
            "copied_from", array_append(coalesce("copied_from", array()), source_file)
        ).hint("rebalance", *self.partition_by)
        if sort_by:
            compacted_df = compacted_df.sortWithinPartitions(
                *self.partition_by, *sort_by
            )

        def count_by_partition(df: DataFrame) -> set[Row]:
            return set(df.groupBy(self.partition_by).count().collect())

        staging_dir = write_to_staging(
            self.path,
            lineage_table.writer(compacted_df, maxRecordsPerFile=rows_per_file),
        )
        if count_by_partition(
            self.spark.read.schema(self._ddl).parquet(staging_dir)
        ) != count_by_partition(retained_df):
            raise RuntimeError(
                f"compaction changed the row counts; {self.path} is untouched"
            )
        self._fs.rename(staging_dir, f"{self.path}/{new_version}/{BASE_WRITE_DIR}")


class MergedTable(ParquetTable):
    """A table updated by partition overwrite. Reads use the latest version of each partition."""

    def version(self) -> int:
        """Return the zero-based version of the latest merge, or -1 if there is none."""
        return _latest_version_number(self._fs, self.path)

    def folders(self) -> list[str]:
        return sorted(
            {folder.partition("/")[2]: folder for folder in self._stored()}.values()
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded partitions, which the storage owner may delete."""
        superseded = set(self._stored()) - set(self.folders())
        return [f"{self.path}/{folder}" for folder in sorted(superseded)]

    def read_touched(self, updates_df: DataFrame) -> DataFrame:
        """Read only the partitions that appear in ``updates_df``."""
        (partition_col,) = self.partition_by
        partition_values = [
            row[0] for row in updates_df.select(partition_col).distinct().collect()
        ]
        return self.read().filter(col(partition_col).isin(partition_values))

    def replace_touched(self, df: DataFrame, emptied: Collection[str] = ()) -> None:
        """Overwrite the partitions that appear in ``df``, and truncate those in ``emptied``."""

        def write_partitions(folder: str) -> None:
            self.writer(df)(folder)
            for partition in emptied:
                self._fs.make_folder(f"{folder}/{partition}")

        publish_version(self.spark, self.path, write_partitions)

    def _stored(self) -> list[str]:
        return self._fs.glob(
            self.path, "/".join(f"{c}=*" for c in ("version", *self.partition_by))
        )


def _version_dir_name(version: int) -> str:
    return f"version={version:09d}"


def _latest_version_number(fs: FileSystem, path: str) -> int:
    versions = fs.glob(path, "version=*")
    return int(versions[-1].removeprefix("version=")) if versions else -1
