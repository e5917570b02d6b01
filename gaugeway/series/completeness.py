"""Reporting interval and completeness metrics per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from gaugeway.functions.timestamps import DAY, elapsed_micros
from gaugeway.operators.ordered import with_adjacent_rows
from gaugeway.operators.quantiles import exact_percentiles
from gaugeway.operators.skew import range_block_id, split_join
from gaugeway.session import materialize


def reporting_completeness(
    readings: DataFrame, max_clock_error: int = 7 * DAY
) -> DataFrame:
    """Compute each sensor's typical ``interval_us`` and its number of ``missed`` reports.

    A report is a distinct ``taken_at`` within ``max_clock_error`` of its ``queued_at``, regardless
    of value. The interval is the lower median of the gaps between reports, and a gap of about k
    intervals counts as k - 1 missed reports. Both metrics are null for a sensor with one report.
    """
    has_valid_clock = F.abs(elapsed_micros("taken_at", "queued_at")) <= max_clock_error
    reports = readings.filter(isnotnull("sensor") & has_valid_clock).select(
        "sensor", "taken_at"
    )
    block_id = range_block_id(reports, ["taken_at", "0"])
    gaps = materialize(
        with_adjacent_rows(
            reports.distinct(), ["sensor"], ["taken_at"], block_id, ["taken_at"]
        ).select("sensor", elapsed_micros("previous.taken_at", "taken_at").alias("gap"))
    )
    intervals = exact_percentiles(gaps, ["sensor"], "gap", {"interval_us": 50})
    expected_reports = "(2 * gap + interval_us) div (2 * interval_us)"
    return (
        split_join(gaps, intervals, ["sensor"], "left")
        .groupBy("sensor")
        .agg(
            expr("count(*) AS reports"),
            expr("max(interval_us) AS interval_us"),
            expr(
                f"sum(greatest({expected_reports} - 1, 0)) FILTER (WHERE gap IS NOT NULL) AS missed"
            ),
        )
        .withColumn("completeness", expr("reports / (reports + missed)"))
    )
