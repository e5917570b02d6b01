"""Reports on sensor-to-gateway latency and its breakdown into clock offset and link delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cume_dist, expr

from gaugeway.functions.timestamps import DAY, MAX_SECONDS, SECOND
from gaugeway.operators.ordered import with_running_aggregates
from gaugeway.operators.quantiles import exact_percentiles
from gaugeway.operators.skew import range_block_id, split_join
from gaugeway.session import materialize
from gaugeway.sources.outputs import with_arrival_date

# Maximum group size for which the median is computed by sorting in a single task.
SMALL_GROUP_THRESHOLD = 100_000


def with_lag(requests: DataFrame) -> DataFrame:
    """Add ``taken_us`` and ``lag_us``, null if the event time is missing, unset or out of range."""
    micros_sql = f"seconds * {SECOND} + floor(nanos / 1000)"
    event_time_sql = f"if(seconds BETWEEN 1 AND {MAX_SECONDS}, {micros_sql}, NULL)"
    return requests.selectExpr(
        "*",
        f"{event_time_sql} AS taken_us",
        f"unix_micros(arrived_at) - {event_time_sql} AS lag_us",
    )


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact nearest-rank lag percentiles per gateway and day."""
    group_keys = ["gateway_id", "arrival_date"]
    lags = with_arrival_date(with_lag(requests))
    counts = lags.groupBy(group_keys).agg(
        expr("count(lag_us) AS timed"),
        expr("count_if(lag_us IS NULL) AS untimed"),
        expr("count_if(lag_us < 0) AS ahead"),
        expr("max(lag_us) AS max_us"),
    )
    percentiles = exact_percentiles(
        lags, group_keys, "lag_us", {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    )
    return counts.join(percentiles, group_keys, "left").selectExpr(
        "* EXCEPT (max_us)", "max_us"
    )


def reordered_requests(requests: DataFrame) -> DataFrame:
    """Count out-of-order readings per sensor and report their maximum lateness.

    Readings timestamped more than a day in the future are excluded, since a single one would make
    all subsequent readings appear out of order.
    """
    order_cols = ["arrived_at", "seq"]
    with_running_max = with_running_aggregates(
        with_lag(requests).filter(f"lag_us >= {-DAY}"),
        ["sensor"],
        order_cols,
        range_block_id(requests, order_cols),
        maxima={"newest_us": col("taken_us")},
        inclusive=False,
    )
    return with_running_max.groupBy("sensor").agg(
        expr("count(*) AS requests"),
        expr("count_if(taken_us < newest_us) AS reordered"),
        expr("greatest(max(newest_us - taken_us), 0) AS max_setback_us"),
    )


def clock_offsets(
    requests: DataFrame, passes: int = 5, small_group: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Decompose each ingestor-sensor pair's median lag into link delay, clock offset and residual.

    Uses Tukey's median polish. Groups do not change between passes, so their sizes are checked
    once. Medians are computed with a window function if no group exceeds ``small_group`` rows, and
    by bracketing with ``exact_percentiles`` otherwise.
    """
    lags = with_lag(requests).filter("ingestor_id IS NOT NULL AND sensor != ''")
    medians = exact_percentiles(
        lags, ["ingestor_id", "sensor"], "lag_us", {"lag_us": 50}
    )
    pairs = materialize(medians.selectExpr("*", "0L AS delay_us", "0L AS offset_us"))
    output_cols = pairs.columns

    effects = [
        ("ingestor_id", "delay_us", "offset_us"),
        ("sensor", "offset_us", "delay_us"),
    ]
    all_groups_small = {
        key: pairs.groupBy(key).count().filter(f"count > {small_group}").isEmpty()
        for key, _, _ in effects
    }
    for key, effect_col, other_effect_col in effects * passes:
        pairs = pairs.withColumn(effect_col, expr(f"lag_us - {other_effect_col}"))
        if all_groups_small[key]:
            pairs = _replace_by_median(pairs, key, effect_col)
        else:
            group_medians = exact_percentiles(
                pairs, [key], effect_col, {effect_col: 50}
            )
            pairs = materialize(
                split_join(pairs.drop(effect_col), group_medians, [key])
            )
    return pairs.selectExpr(
        *output_cols, "lag_us - delay_us - offset_us AS residual_us"
    )


def _replace_by_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    group_window = Window.partitionBy(key)
    ranked = df.withColumn("_share", cume_dist().over(group_window.orderBy(value_col)))
    median = F.min(expr(f"if(_share >= 0.5, {value_col}, NULL)")).over(group_window)
    return ranked.withColumn(value_col, median).drop("_share")
