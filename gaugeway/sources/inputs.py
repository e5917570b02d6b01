"""Batch and streaming readers for Parquet inputs with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_extract

from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.schemas import INPUT_SCHEMAS
from gaugeway.sources.versioned import BASE_WRITE_DIR, DATA_FILE_PATTERN, VersionedTable


def require_locations(**locations: str | None) -> None:
    """Raise ``ValueError`` if any of a job's required locations is unset or empty."""
    missing = [name for name, location in locations.items() if not location]
    if missing:
        raise ValueError(f"missing location: {', '.join(missing)}")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the Parquet file or directory for ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read plain Parquet or a ``VersionedTable`` using the input schema of ``table``."""
    versioned_table = VersionedTable(spark, path, INPUT_SCHEMAS[table])
    if versioned_table.exists():
        return versioned_table.read()
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the input tables from a data directory."""
    return read_input(spark, table_path(data_dir, table), table)


def read_validated_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Like ``read_input``, but fail if a column is missing or has the wrong type.

    Spark would otherwise fill a missing column with nulls, and the job would write incorrect output.
    """
    df = read_input(spark, path, table)
    _validate_schema(df, spark.read, path)
    return df


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    checkpoint: str | None = None,
    **options: int,
) -> DataFrame:
    """Stream the files under ``path``, oldest first, using the input schema of ``table``.

    Existing files are validated as in ``read_validated_input``. For a compacted table, a new stream
    returns the same rows as a batch read. A resumed stream returns only unprocessed rows, and needs
    its ``checkpoint`` to identify them once superseded directories have been deleted.
    """
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    reader = spark.readStream.schema(
        f"{INPUT_SCHEMAS[table]}, copied_from array<string>"
    )
    raw_stream = reader.options(recursiveFileLookup=True, **options).parquet(path)
    deduplicated = raw_stream.filter(
        _compaction_dedup_predicate(spark, path, checkpoint)
    ).drop("copied_from")
    _validate_schema(deduplicated, spark.read.option("recursiveFileLookup", True), path)
    return deduplicated


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read a message log as a batch, or as a stream with the given ``checkpoint``."""
    if streaming:
        return read_stream(spark, path, "broker_messages", checkpoint)
    return read_validated_input(spark, path, "broker_messages")


def _compaction_dedup_predicate(
    spark: SparkSession, path: str, checkpoint: str | None
) -> str:
    """Build a SQL predicate that deduplicates rows copied by compaction and excludes expired rows.

    A rewritten row is kept only if none of its source files still exists or has already been read.
    This excludes all copies that compaction writes while the stream is running.
    """
    fs = FileSystem(spark, path)
    latest_base = max(fs.glob(path, f"version=*/{BASE_WRITE_DIR}"), default=None)
    if latest_base is None:
        return "copied_from IS NULL"
    file_paths = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    if checkpoint and FileSystem(spark, checkpoint).glob(
        checkpoint, "sources/*/[0-9]*"
    ):
        file_paths = file_paths.union(spark.read.text(f"{checkpoint}/sources/*/[0-9]*"))
    file_names = file_paths.select(
        regexp_extract("path", DATA_FILE_PATTERN, 1)
    ).distinct()
    known_files = [row[0] for row in file_names.collect()]
    retained_partitions = {
        posixpath.dirname(name).removeprefix(latest_base)
        for name in known_files
        if name.startswith(latest_base)
    }

    relative_path = f"regexp_extract(_metadata.file_path, '{DATA_FILE_PATTERN}')"
    version = f"split_part({relative_path}, '/', 1)"
    base_version = repr(latest_base.partition("/")[0])
    partition = f"regexp_extract({relative_path}, 'write=[^/]*(.*)/')"
    return f"""
        ({version} >= {base_version} OR {partition} IN ({", ".join(map(repr, ["/", *retained_partitions]))}))
        AND (copied_from IS NULL OR {version} <= {base_version}
             AND NOT exists(copied_from, f -> f IN ({", ".join(map(repr, ["", *known_files]))})))"""


def _validate_schema(df: DataFrame, reader: DataFrameReader, path: str) -> None:
    try:
        stored_types = dict(reader.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    for name, expected_type in df.dtypes:
        # Timestamps stored without a time zone are read as UTC.
        actual_type = stored_types.get(name, "nothing").replace(
            "timestamp_ntz", "timestamp"
        )
        if actual_type != expected_type:
            raise ValueError(
                f"{path}: column {name} must be {expected_type}, found {actual_type}"
            )
