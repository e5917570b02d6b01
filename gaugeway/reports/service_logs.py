"""Reports on ingestor throughput and shutdowns, parsed from service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, when

from gaugeway.functions.timestamps import HOUR, period_start
from gaugeway.operators.ordered import with_adjacent_rows, with_running_aggregates
from gaugeway.operators.skew import range_block_id
from gaugeway.sources.schemas import INPUT_SCHEMAS
from gaugeway.sources.versioned import VersionedTable

LOG_ORDER = ["logged_at", "log_id"]

# Ingestor status line format, and the mapping from shutdown messages to outcomes.
_STATUS_LINE = (
    r"\AQUEUE \d{1,12}/\d{1,12} \(\d+\.\d%\) processed=\d{1,12} dropped=\d{1,12}\z"
)
_STATUS_NUMBERS = ("used", "capacity", "percent", "processed", "dropped")
_OUTCOMES = {
    "STOP drained": "drained",
    "STOP timed out": "timed_out",
    "STOP requested": "killed",
}
_IS_START = "startswith(entry, 'START') IS TRUE AS is_start"


def parse_status_and_start_lines(logs: DataFrame) -> DataFrame:
    """Parse and deduplicate status lines and START entries.

    For START entries, ``is_start`` is true and the counters are null.
    """
    numbers = regexp_extract_all("entry", lit(r"[\d.]+"), 0)
    is_status = col("entry").rlike(_STATUS_LINE)
    counter_exprs = [
        f"bigint(numbers[{index}]) AS {name}"
        for index, name in enumerate(_STATUS_NUMBERS)
        if name != "percent"
    ]
    return (
        logs.selectExpr("*", _IS_START)
        .filter(col("is_start") | is_status)
        .withColumn("numbers", when(~col("is_start"), numbers))
        .selectExpr("ingestor_id", *LOG_ORDER, "is_start", *counter_exprs)
        .distinct()
    )


def malformed_status_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/damaged_status_lines", INPUT_SCHEMAS["service_logs"]
    )


def quarantine_status_lines(logs: DataFrame, output: str) -> None:
    """Overwrite the quarantine table with the distinct malformed status lines."""
    entry = col("entry")
    malformed = logs.filter(
        entry.startswith("QUEUE") & ~entry.rlike(_STATUS_LINE)
    ).distinct()
    malformed_status_table(logs.sparkSession, output).replace(malformed)


def logged_counter_rates(logs: DataFrame) -> DataFrame:
    """Compute counter increases per ingestor and hour, accounting for resets on restart."""
    entries = parse_status_and_start_lines(logs)
    block_id = range_block_id(logs, LOG_ORDER)
    lines = with_adjacent_rows(
        entries, ["ingestor_id"], LOG_ORDER, block_id, ["processed", "dropped"]
    )
    # The previous counters are null after a START entry and for an ingestor's first entry.
    is_monotonic = "processed >= previous.processed AND dropped >= previous.dropped"
    return (
        lines.filter("NOT is_start")
        .selectExpr("*", f"({is_monotonic}) IS NOT TRUE AS is_reset")
        .groupBy("ingestor_id", period_start("logged_at", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS status_lines"),
            expr("count_if(is_reset) AS resets"),
            expr("sum(processed - if(is_reset, 0, previous.processed)) AS processed"),
            expr("sum(dropped - if(is_reset, 0, previous.dropped)) AS dropped"),
            expr("max(used) AS max_used"),
        )
    )


def shutdown_outcomes(logs: DataFrame) -> DataFrame:
    """Return each ingestor run with its shutdown outcome and the downtime until the next run."""
    when_clauses = " ".join(
        f"WHEN '{entry}' THEN '{name}'" for entry, name in _OUTCOMES.items()
    )
    entries = (
        logs.selectExpr(
            "* EXCEPT (entry)", _IS_START, f"CASE entry {when_clauses} END AS outcome"
        )
        .distinct()
        .selectExpr("*", "if(is_start, struct(logged_at, log_id), NULL) AS opens")
    )
    entries_with_run = with_running_aggregates(
        entries,
        ["ingestor_id"],
        LOG_ORDER,
        range_block_id(logs, LOG_ORDER),
        maxima={"open_run": col("opens")},
        inclusive=False,
    )
    # Emit each START entry twice: for its own run, and to mark the end of the prior run's downtime.
    membership_sql = """stack(2, coalesce(opens, open_run), true,
                        if(is_start, open_run, NULL), false) AS (run, is_member)"""
    last_at_sql = "max(logged_at) FILTER (WHERE is_member)"
    next_start_sql = "max(logged_at) FILTER (WHERE NOT is_member)"
    outcome_sql = (
        "max_by(outcome, struct(logged_at, log_id)) FILTER (WHERE outcome IS NOT NULL)"
    )
    return (
        entries_with_run.selectExpr(
            "ingestor_id", *LOG_ORDER, "outcome", membership_sql
        )
        .filter("run IS NOT NULL")
        .groupBy("ingestor_id", "run")
        .agg(
            expr(f"{last_at_sql} AS last_at"),
            expr("count_if(is_member) AS entries"),
            expr(f"coalesce({outcome_sql}, 'no_stop') AS outcome"),
            expr(
                f"unix_micros({next_start_sql}) - unix_micros({last_at_sql}) AS downtime_us"
            ),
        )
        .selectExpr(
            "run.log_id",
            "ingestor_id",
            "run.logged_at AS started_at",
            "* EXCEPT (ingestor_id, run)",
        )
    )
