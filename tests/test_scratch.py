"""Tests that intermediate results preserve values, support column pruning and are cleaned up."""

import pytest

from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.scratch import columnar
from tests.support.tables import collect_sorted_tuples


def test_columnar_preserves_rows_and_types(spark, configure):
    configure("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS")
    events_df = spark.range(-2, 3).selectExpr(
        "id",
        "timestamp_micros(nullif(id, 0)) AS time",
        "string(nullif(id, 1)) AS label",
    )
    with columnar(events_df) as materialized_df, columnar(
        events_df.limit(0)
    ) as empty_df:
        assert materialized_df.dtypes == empty_df.dtypes == events_df.dtypes
        assert collect_sorted_tuples(materialized_df) == collect_sorted_tuples(
            events_df
        )
        assert collect_sorted_tuples(empty_df) == []


def test_columnar_supports_column_pruning(spark, capsys):
    with columnar(
        spark.range(3).selectExpr("id", "string(id) AS label")
    ) as materialized_df:
        materialized_df.select("id").explain("formatted")
    assert "ReadSchema: struct<id:bigint>" in capsys.readouterr().out


def test_columnar_cleans_up_after_failure(spark):
    with pytest.raises(RuntimeError), columnar(spark.range(3)) as materialized_df:
        scratch_dir = materialized_df.inputFiles()[0].rpartition("/")[0]
        assert FileSystem(spark, scratch_dir).exists(scratch_dir)
        raise RuntimeError
    assert not FileSystem(spark, scratch_dir).exists(scratch_dir)
