"""Predict a fault score per sensor and day, using technicians' inspection results as labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from gaugeway.functions.timestamps import utc_date
from gaugeway.models import logistic
from gaugeway.operators.ordered import with_adjacent_rows
from gaugeway.operators.skew import range_block_id
from gaugeway.series.readings import TAKEN_ORDER, distinct_measurements
from gaugeway.session import materialize

_SENSOR_DAY = ["sensor", "inspected_on"]

# ``kink`` is a reading's absolute deviation from the mean of its neighbours, which is small for a
# smooth daily cycle. Stuck sensors repeat values, noisy sensors have many deviations, and spiking
# sensors have a few large ones.
FEATURES = {
    "repeats": "avg(int(value = previous.value AND value = next.value))",
    "roughness": "avg(if(kink > 2, 2, kink))",
    "kinks": "avg(int(kink > 1.5))",
    "spikes": "log1p(count_if(kink > 6)) / log1p(count(*))",
}


def compute_daily_features(readings: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per sensor and UTC day, using only that day's readings."""
    dated = distinct_measurements(readings).withColumn(
        "inspected_on", utc_date("taken_at")
    )
    return (
        with_adjacent_rows(
            dated,
            _SENSOR_DAY,
            TAKEN_ORDER,
            range_block_id(readings, TAKEN_ORDER),
            ["value"],
        )
        .selectExpr("*", "abs(value - previous.value / 2 - next.value / 2) AS kink")
        .groupBy(_SENSOR_DAY)
        .agg(*(expr(sql).alias(name) for name, sql in FEATURES.items()))
    )


def classify_faulty_sensors(
    readings: DataFrame, inspections: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on labelled inspections before ``cutoff``; add a ``score`` to those on or after it."""
    dataset = materialize(
        inspections.join(compute_daily_features(readings), _SENSOR_DAY, "left")
    )
    is_train = col("inspected_on") < lit(cutoff)
    logistic.train(
        dataset.filter(is_train & isnotnull("faulty")), FEATURES, "faulty", model_path
    )
    scored = logistic.score(dataset.filter(~is_train), FEATURES, model_path, "score")
    return scored.select(*inspections.columns, "score")
