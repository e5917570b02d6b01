"""Read and write files of length-delimited (varint-prefixed) protobuf requests.

Spark has no writer for this format, so tasks write it through ``pyarrow.fs``, which handles local,
HDFS, S3 and GCS locations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from gaugeway.functions.protobuf import add_length_prefix
from gaugeway.functions.timestamps import utc_date
from gaugeway.functions.wire import read_varint
from gaugeway.operators.encode import decode_protobuf, encode_protobuf, to_requests
from gaugeway.session import register_pickle_by_value
from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.versioned import latest_version, publish_version

register_pickle_by_value(__name__)

_RECORDS_PER_BATCH = 10_000


def export_protobuf_files(
    readings: DataFrame, output: str, file_bytes: int = 64 << 20
) -> None:
    """Export readings to files of about ``file_bytes``, partitioned by UTC ``queued_at`` date.

    The export replaces the previous one only after every record has been read back.
    """
    spark = readings.sparkSession
    records_df = (
        encode_protobuf(to_requests(readings))
        .withColumn("queued_date", utc_date("queued_at"))
        .sortWithinPartitions("queued_date", "reading_id")
        .select("queued_date", add_length_prefix("body").alias("record"))
    )

    def write_and_verify(folder: str) -> None:
        fs = FileSystem(spark, folder)
        fs.make_folder(folder)
        uri = fs.uri(folder)
        counts_df = records_df.mapInArrow(
            lambda batches: _write_files(batches, uri, file_bytes), "n bigint"
        )
        num_written = counts_df.agg(expr("coalesce(sum(n), 0)")).first()[0]
        # Remove temporary files left by task attempts that failed during this write.
        for temp_path in fs.glob(folder, "queued_date=*/_part-*.attempt-*"):
            fs.delete(f"{folder}/{temp_path}")
        if read_bodies(spark, folder).count() != num_written:
            raise RuntimeError(
                f"the files in {folder} do not hold the {num_written} records written"
            )

    publish_version(spark, f"{output}/protobuf_export", write_and_verify)


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``queued_date`` and ``body`` from ``folder``, failing on truncation."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.bin"}
    files_df = spark.read.load(folder, "binaryFile", **options).selectExpr(
        "date(regexp_extract(path, 'queued_date=([^/]+)/[^/]+$')) AS queued_date",
        "path",
        "content",
    )
    return files_df.mapInArrow(_split_files, "queued_date date, body binary")


def summarize_export(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest export's record count, byte size and time range per date and sensor."""
    return (
        decode_protobuf(
            read_bodies(spark, latest_version(spark, f"{output}/protobuf_export"))
        )
        .groupBy("queued_date", "sensor")
        .agg(
            expr("count(*) AS records"),
            F.sum(length(add_length_prefix("body"))).alias("file_bytes"),
            expr("min(seconds) AS min_seconds"),
            expr("max(seconds) AS max_seconds"),
        )
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition's records and yield the record count.

    File names and contents depend only on the partition, and each file is renamed into place once
    complete. Task retries are therefore idempotent: they only overwrite their own files.
    """
    fs, root = arrow_fs.FileSystem.from_uri(uri)
    task, num_written = TaskContext.get(), 0
    for (day, file_index), chunks in groupby(
        _group_records_by_file(batches, file_bytes), lambda chunk: chunk[0]
    ):
        folder = f"{root}/queued_date={day}"
        name = f"part-{task.partitionId():05d}-{file_index:04d}"
        temp_path = f"{folder}/_{name}.attempt-{task.taskAttemptId()}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as file:
            for _, records in chunks:
                file.write(b"".join(records))
                num_written += len(records)
        fs.move(temp_path, f"{folder}/{name}.bin")
    yield pa.record_batch({"n": [num_written]})


def _group_records_by_file(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[tuple[np.datetime64, int], np.ndarray]]:
    """Yield ``((date, file_index), records)`` for consecutive records in the same output file."""
    offset = 0
    for batch in batches:
        days, records = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        starts = np.cumsum([offset, *map(len, records)])
        file_indices = starts[:-1] // file_bytes
        offset = starts[-1]
        splits = (
            np.flatnonzero(
                (days[1:] != days[:-1]) | (file_indices[1:] != file_indices[:-1])
            )
            + 1
        )
        for first, chunk in zip([0, *splits], np.split(records, splits)):
            yield (days[first], file_indices[first]), chunk


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for day, path, content in zip(*batch.columns):
            try:
                bodies = pa.array(_split_records(content.as_py()), pa.binary())
            except ValueError as exc:
                raise ValueError(f"cut record in {path}") from exc
            table = pa.table(
                {"queued_date": pa.repeat(day, len(bodies)), "body": bodies}
            )
            yield from table.to_batches(_RECORDS_PER_BATCH)


def _split_records(content: bytes) -> list[bytes]:
    bodies, offset = [], 0
    while offset < len(content):
        size, start = read_varint(content, offset)
        offset = start + size
        bodies.append(content[start:offset])
    if offset > len(content):
        raise ValueError("the last record is cut")
    return bodies
