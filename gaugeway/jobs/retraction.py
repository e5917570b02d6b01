"""Retract readings from days on which a sensor was found faulty, and recompute the statistics.

Retraction is a soft delete, derived from the stored verdicts at read time. Readings are never
moved, so reversing a verdict restores them without a rewrite, and failures cannot lose or
duplicate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from gaugeway.functions.timestamps import day_slot, utc_date
from gaugeway.series.readings import distinct_measurements
from gaugeway.sources.versioned import MergedTable, VersionedTable

_SENSOR_DAY = ["sensor", "taken_date"]


def store_readings(readings: DataFrame, output: str) -> None:
    """Append measurements that are not yet stored and update statistics for the affected days."""
    spark = readings.sparkSession
    table = _readings_table(spark, output)
    batch_df = _with_day_slot(
        distinct_measurements(readings, "publisher_id"), utc_date("taken_at")
    )
    day_slots = _collect_day_slots(batch_df)
    existing_df = table.read().filter(col("day_slot").isin(day_slots))
    table.append(
        batch_df.join(existing_df, "reading_id", "left_anti").hint(
            "rebalance", "day_slot"
        )
    )
    _update_statistics(spark, output, day_slots)


def apply_verdicts(inspections: DataFrame, output: str) -> None:
    """Upsert inspections into the verdicts table and update statistics for the affected days.

    The verdict with the highest ID is kept for each sensor and day, and null verdicts are ignored.
    Batches can therefore arrive in any order, and an interrupted batch is safe to reapply.
    """
    spark = inspections.sparkSession
    table = _verdicts_table(spark, output)
    updates_df = _with_day_slot(
        inspections.filter("faulty IS NOT NULL"), col("inspected_on")
    )
    table.replace_touched(
        updates_df.to(table.schema)
        .union(table.read_touched(updates_df))
        .groupBy(*_SENSOR_DAY, "day_slot")
        .agg(expr("max(struct(inspection_id, faulty)) AS latest"))
        .select("*", "latest.*")
        .hint("rebalance", "day_slot")
    )
    _update_statistics(spark, output, _collect_day_slots(updates_df))


def read_retained_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored readings that are not retracted."""
    return (
        _read_with_verdicts(spark, output)
        .filter("inspection_id IS NULL")
        .drop("inspection_id", "day_slot")
    )


def read_retracted_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the retracted readings, each with the ``inspection_id`` that retracted it."""
    return (
        _read_with_verdicts(spark, output)
        .filter("inspection_id IS NOT NULL")
        .drop("day_slot")
    )


def read_daily_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Return ``kept`` and ``withdrawn`` counts and retained-value stats per publisher and day."""
    return _statistics_table(spark, output).read().drop("day_slot")


def _update_statistics(spark: SparkSession, output: str, day_slots: list[int]) -> None:
    retained_filter = "FILTER (WHERE inspection_id IS NULL)"
    _statistics_table(spark, output).replace_touched(
        _read_with_verdicts(spark, output)
        .filter(col("day_slot").isin(day_slots))
        .groupBy("publisher_id", "taken_date", "day_slot")
        .agg(
            expr(f"count(*) {retained_filter} AS kept"),
            expr("count(inspection_id) AS withdrawn"),
            expr(f"min(value) {retained_filter} AS min_value"),
            expr(f"max(value) {retained_filter} AS max_value"),
            expr(f"avg(value) {retained_filter} AS mean_value"),
        )
        .hint("rebalance", "day_slot")
    )


def _read_with_verdicts(spark: SparkSession, output: str) -> DataFrame:
    faulty_df = _verdicts_table(spark, output).read().filter("faulty").drop("faulty")
    return (
        _readings_table(spark, output)
        .read()
        .join(faulty_df, [*_SENSOR_DAY, "day_slot"], "left")
    )


def _with_day_slot(df: DataFrame, date: Column) -> DataFrame:
    return df.withColumns({"taken_date": date, "day_slot": day_slot(date)})


def _collect_day_slots(df: DataFrame) -> list[int]:
    return df.agg(collect_set("day_slot")).first()[0]


def _readings_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "reading_id bigint, publisher_id bigint, sensor string, taken_at timestamp, value double, "
        "taken_date date, day_slot int"
    )
    return VersionedTable(spark, f"{output}/state/all_readings", schema, ["day_slot"])


def _verdicts_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "sensor string, taken_date date, inspection_id bigint, faulty boolean, day_slot int"
    return MergedTable(spark, f"{output}/verdicts", schema, ["day_slot"])


def _statistics_table(spark: SparkSession, output: str) -> MergedTable:
    schema = (
        "publisher_id bigint, taken_date date, kept bigint, withdrawn bigint, "
        "min_value double, max_value double, mean_value double, day_slot int"
    )
    return MergedTable(spark, f"{output}/daily_statistics", schema, ["day_slot"])
