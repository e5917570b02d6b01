"""Predict from an ingestor's status log lines whether it is about to drop readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, unix_micros

from gaugeway.functions.timestamps import SECOND, period, shift_timestamp
from gaugeway.models import logistic
from gaugeway.operators.ordered import with_adjacent_rows
from gaugeway.operators.skew import range_block_id
from gaugeway.reports.service_logs import LOG_ORDER, parse_status_and_start_lines
from gaugeway.session import materialize

# Each feature uses only the current and previous status lines.
FEATURES = {
    "fill": "fill",
    "fill_root": "sqrt(fill)",
    "fill_rise": "greatest(fill - previous.fill, 0)",
    "fill_fall": "greatest(previous.fill - fill, 0)",
    "is_full": "int(fill = 1)",
    "is_dropping": "int(dropped > previous.dropped)",
    "has_dropped": "int(dropped > 0)",
    "inflow": "least(greatest(try_divide(processed - previous.processed, capacity), 0), 2)",
}


def predict_overload(
    logs: DataFrame, cutoff: datetime, model_path: str, horizon: int = 30 * SECOND
) -> DataFrame:
    """Train on status lines before ``cutoff``, then predict a ``probability`` for the rest.

    ``overloaded`` is the observed label: whether the drop counter increased within ``horizon``.
    Lines whose horizon reaches the cutoff are excluded from training, since their labels are not
    yet known at the cutoff.
    """
    lines = parse_status_and_start_lines(logs).filter("NOT is_start")
    with_fill = lines.selectExpr("*", "least(try_divide(used, capacity), 1) AS fill")
    block = range_block_id(logs, LOG_ORDER)
    dataset = materialize(
        with_adjacent_rows(
            with_fill,
            ["ingestor_id"],
            LOG_ORDER,
            block,
            ["fill", "processed", "dropped"],
        )
        .join(_max_drops_within_horizon(lines, horizon), ["ingestor_id", "logged_at"])
        .selectExpr(
            "ingestor_id",
            *LOG_ORDER,
            "(coming_dropped > dropped) IS TRUE AS overloaded",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )
    train_df = dataset.filter(shift_timestamp("logged_at", horizon) < lit(cutoff))
    logistic.train(train_df, FEATURES, "overloaded", model_path)
    test_df = dataset.filter(col("logged_at") >= lit(cutoff))
    scored = logistic.score(test_df, FEATURES, model_path, "probability")
    return scored.select("log_id", "ingestor_id", "overloaded", "probability")


def _max_drops_within_horizon(lines: DataFrame, horizon: int) -> DataFrame:
    """Return the maximum drop counter over the following ``horizon``, per ingestor and timestamp.

    Time blocks overlap by the horizon, so each block can compute its lookahead independently.
    """
    block_size = 20 * horizon
    primary_block = period("logged_at", block_size)
    window = Window.partitionBy("ingestor_id", "block").orderBy(
        unix_micros("logged_at")
    )
    return (
        lines.groupBy("ingestor_id", "logged_at")
        .agg(expr("max(dropped) AS dropped"))
        .withColumn("seen_from", shift_timestamp("logged_at", -horizon))
        .withColumn(
            "block", explode(sequence(period("seen_from", block_size), primary_block))
        )
        .withColumn(
            "coming_dropped", F.max("dropped").over(window.rangeBetween(1, horizon))
        )
        .filter(col("block") == primary_block)
        .select("ingestor_id", "logged_at", "coming_dropped")
    )
