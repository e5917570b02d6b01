"""Approximate distinct counts of active sensors from stored HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from gaugeway.sources.outputs import with_arrival_date
from gaugeway.sources.versioned import VersionedTable

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def sensor_sketches_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "gateway_id bigint, arrival_date date, sketch binary, requests bigint"
    return VersionedTable(spark, path, schema)


def sketch_sensors(requests: DataFrame) -> DataFrame:
    """Build one sketch of sensor names per gateway and day. More sketches can be appended later."""
    return (
        with_arrival_date(requests.filter("sensor != ''"))
        .groupBy("gateway_id", "arrival_date")
        .agg(
            hll_sketch_agg("sensor", REGISTER_BITS).alias("sketch"),
            expr("count(*) AS requests"),
        )
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per gateway and day. Null keys mark subtotals and the grand total."""
    return sketches.cube("gateway_id", "arrival_date").agg(
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS sensors"),
        expr("sum(requests) AS requests"),
    )
