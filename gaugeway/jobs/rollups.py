"""Per-sensor tables that are updated incrementally from batches of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gaugeway.functions.timestamps import HOUR, day_slot, period_start, utc_date
from gaugeway.series.readings import distinct_measurements, filter_valid_measurements
from gaugeway.session import materialize
from gaugeway.sources.versioned import MergedTable, VersionedTable


def latest_readings_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "sensor string, reading_id bigint, publisher_id bigint, value double, "
        "taken_at timestamp, first_taken_at timestamp"
    )
    return VersionedTable(spark, f"{output}/latest_readings", schema)


def upsert_latest_readings(readings: DataFrame, output: str) -> None:
    """Upsert a batch into the table of each sensor's latest reading.

    The merge uses only max and min, so late, duplicate and out-of-order batches are safe.
    """
    table = latest_readings_table(readings.sparkSession, output)
    updates_df = filter_valid_measurements(readings).withColumn(
        "first_taken_at", col("taken_at")
    )
    merged_df = (
        updates_df.unionByName(table.read(), allowMissingColumns=True)
        .groupBy("sensor")
        .agg(
            expr("max(struct(taken_at, reading_id, publisher_id, value)) AS latest"),
            expr("min(first_taken_at) AS first_taken_at"),
        )
    )
    table.replace(merged_df.select("sensor", "latest.*", "first_taken_at"))


def merge_hourly_rollup(readings: DataFrame, output: str) -> None:
    """Merge a batch into the hourly statistics, rewriting only the affected day partitions.

    To avoid double counting, each merge first records its new reading IDs in a ledger. Ledger
    entries take effect only once the rollup version matching their ``merge_no`` is committed, so
    overlapping batches and a failure between the two writes are both safe.
    """
    spark = readings.sparkSession
    rollup = _rollup_table(spark, output)
    ledger = _merged_ids_table(spark, output)
    merge_no = rollup.version() + 1

    batch_df = distinct_measurements(readings, "queued_at")
    min_id, max_id = readings.agg(F.min("reading_id"), F.max("reading_id")).first()
    committed_df = ledger.read().filter(
        (col("merge_no") < merge_no) & col("reading_id").between(min_id, max_id)
    )
    new_df = materialize(batch_df.join(committed_df, "reading_id", "left_anti"))
    ledger.replace_touched(
        new_df.withColumn("merge_no", lit(merge_no)), [f"merge_no={merge_no}"]
    )

    updates_df = new_df.select(
        "sensor",
        period_start("taken_at", HOUR).alias("hour_start"),
        expr("1L AS readings"),
        *(col("value").alias(name) for name in ("min_value", "max_value", "total")),
        col("queued_at").alias("last_queued_at"),
        day_slot(utc_date("taken_at")).alias("day_slot"),
    )
    rollup.replace_touched(
        updates_df.unionByName(rollup.read_touched(updates_df))
        .groupBy("sensor", "hour_start", "day_slot")
        .agg(
            expr("sum(readings) AS readings"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
            expr("sum(total) AS total"),
            expr("max(last_queued_at) AS last_queued_at"),
        )
        .hint("rebalance", "day_slot")
    )


def read_hourly_rollup(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored statistics per sensor and UTC hour."""
    columns = ["sensor", "hour_start", "readings", "min_value", "max_value"]
    rollup_df = _rollup_table(spark, output).read()
    return rollup_df.selectExpr(
        *columns, "total / readings AS mean_value", "last_queued_at"
    )


def _rollup_table(spark: SparkSession, output: str) -> MergedTable:
    schema = (
        "sensor string, hour_start timestamp, readings bigint, min_value double, "
        "max_value double, total double, last_queued_at timestamp, day_slot int"
    )
    return MergedTable(spark, f"{output}/hourly_rollup", schema, ["day_slot"])


def _merged_ids_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "reading_id bigint, merge_no int"
    return MergedTable(spark, f"{output}/state/merged_ids", schema, ["merge_no"])
