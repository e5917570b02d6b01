"""Match readings to link outages and determine when the link recovers.

An outage covers ``down_at <= t < up_at`` and is open-ended if ``up_at`` is null. Overlapping
outages are made disjoint first, so each reading matches at most one and an equi-join can be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, sequence, struct

from gaugeway.functions.timestamps import DAY, END_OF_TIME, HOUR, elapsed_micros, period
from gaugeway.operators.ordered import with_running_aggregates
from gaugeway.operators.skew import range_block_id, lookup_join

_ORDER = ["down_at", "outage_id"]
_LONG_OUTAGE_THRESHOLD = 2 * DAY


def _with_previous_max_end(outages: DataFrame, block_id: Column) -> DataFrame:
    """Return distinct, non-empty outages with their ``end`` and the max end of preceding ones."""
    intervals = outages.distinct().withColumn(
        "end", expr(f"coalesce(up_at, {END_OF_TIME})")
    )
    return with_running_aggregates(
        intervals.filter("down_at < end"),
        ["ingestor_id"],
        _ORDER,
        block_id,
        maxima={"earlier_end": col("end")},
        inclusive=False,
    )


def merge_outages(outages: DataFrame) -> DataFrame:
    """Merge each ingestor's overlapping or adjacent outages into incidents with an outage count."""
    incident_start = expr("if(down_at <= earlier_end, NULL, down_at)")
    block_id = range_block_id(outages, _ORDER)
    intervals = _with_previous_max_end(outages, block_id)
    return (
        with_running_aggregates(
            intervals,
            ["ingestor_id"],
            _ORDER,
            block_id,
            maxima={"opened_at": incident_start},
        )
        .groupBy("ingestor_id", col("opened_at").alias("down_at"))
        .agg(
            expr(f"nullif(max(end), {END_OF_TIME}) AS up_at"),
            expr("count(*) AS outages"),
        )
    )


def trim_overlapping_outages(outages: DataFrame) -> DataFrame:
    """Trim each outage to the interval not already covered by an earlier outage."""
    return (
        _with_previous_max_end(outages, range_block_id(outages, _ORDER))
        .filter("earlier_end IS NULL OR earlier_end < end")
        .selectExpr(
            "ingestor_id",
            "greatest(down_at, earlier_end) AS down_at",
            "up_at",
            "reason",
        )
    )


def with_outage(df: DataFrame, disjoint_outages: DataFrame) -> DataFrame:
    """Add an ``outage`` struct holding the outage that covers ``arrived_at``, or null if none does.

    ``df`` is not sorted, and is shuffled only if the outages are too large to broadcast. Each row
    scans its ingestor's outages that overlap its arrival hour. The few outages that are open-ended
    or longer than ``_LONG_OUTAGE_THRESHOLD`` are collected per ingestor, not exploded by hour.
    """
    outage_cols = [name for name in disjoint_outages.columns if name != "ingestor_id"]
    outage_list = collect_list(struct(*outage_cols))
    is_short = (
        elapsed_micros("down_at", "up_at") <= _LONG_OUTAGE_THRESHOLD
    ).eqNullSafe(True)
    hours = sequence(period("down_at", HOUR), period("up_at", HOUR))
    short_outages = disjoint_outages.filter(is_short).withColumn(
        "_hour", explode(hours)
    )
    by_hour = short_outages.groupBy("ingestor_id", "_hour").agg(
        outage_list.alias("_short")
    )
    by_ingestor = (
        disjoint_outages.filter(~is_short)
        .groupBy("ingestor_id")
        .agg(outage_list.alias("_long"))
    )

    def build_match_sql(array_col: str) -> str:
        predicate = (
            f"o.down_at <= arrived_at AND arrived_at < coalesce(o.up_at, {END_OF_TIME})"
        )
        return f"get(filter({array_col}, o -> {predicate}), 0)"

    with_hour = df.withColumn("_hour", period("arrived_at", HOUR))
    with_candidates = lookup_join(with_hour, by_hour, ["ingestor_id", "_hour"], "left")
    return lookup_join(
        with_candidates, by_ingestor, ["ingestor_id"], "left"
    ).selectExpr(
        *df.columns,
        f"coalesce({build_match_sql('_short')}, {build_match_sql('_long')}) AS outage",
    )
