"""Tests for the input files that a replay writes for its streaming job."""

from unittest.mock import Mock

from pyspark.sql.functions import spark_partition_id

from gaugeway.streaming.replay import replay


def test_large_replay_file_is_split_across_partitions(spark, configure):
    burst_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "0 AS time", "sha2(string(id), 256) AS text"
    )
    start_job = Mock()
    replay(start_job, {"log": burst_df}, "time", slices=1)
    configure("spark.sql.files.maxPartitionBytes", "4m")
    log_df = spark.read.parquet(
        start_job.call_args.kwargs["log"], recursiveFileLookup=True
    )
    rows_per_partition = [
        count for _, count in log_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 200_000
    assert max(rows_per_partition) < 100_000
