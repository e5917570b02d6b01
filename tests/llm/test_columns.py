from pyspark.sql.functions import xxhash64

from gaugeway.llm.columns import bounded_sample
from tests.llm.corpus import get_executed_plan
from tests.support.tables import values


def test_bounded_sample_prefilters_and_selects_smallest_hashes(spark):
    df = spark.range(100_000)
    sample_df = bounded_sample(df, 50, "id")
    assert values(sample_df, "id") == values(df.orderBy(xxhash64("id")).limit(50), "id")
    assert "Filter" in get_executed_plan(sample_df)


def test_bounded_sample_returns_requested_size_for_constant_key(spark):
    assert (
        bounded_sample(spark.range(10_000).selectExpr("7 AS id"), 3, "id").count() == 3
    )
