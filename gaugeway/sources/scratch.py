"""Store intermediate results as Parquet in the shared scratch directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import timestamp_micros, unix_micros

from gaugeway.session import scratch_path
from gaugeway.sources.filesystem import FileSystem

ROW_GROUP_BYTES = 2 << 20


def splittable_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for temporary Parquet files that split evenly across tasks.

    A row group cannot be split across tasks. At the default size most files have a single row
    group, leaving all but one of their splits empty. Dictionary encoding is disabled because its
    cost outweighs the benefit for short-lived files.
    """
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    return df.write.options(**options)


@contextmanager
def columnar(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as Parquet files in shared storage, and delete them on exit.

    Scans of the result benefit from column pruning, whereas scans of ``materialize``'s result
    deserialize entire rows. Use this for large results that feed many narrow queries.
    """
    spark = df.sparkSession
    temp_dir = scratch_path(spark, "columnar")
    # Epoch microseconds are lossless and fast to read, whatever the session's timestamp encoding.
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    encoded_df = df.withColumns({name: unix_micros(name) for name in timestamp_cols})
    try:
        splittable_writer(encoded_df).parquet(temp_dir)
        stored_df = spark.read.schema(encoded_df.schema).parquet(temp_dir)
        yield stored_df.withColumns(
            {name: timestamp_micros(name) for name in timestamp_cols}
        )
    finally:
        FileSystem(spark, temp_dir).delete(temp_dir)
