"""Fleet-wide latency quantiles in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeway.functions.timestamps import HOUR, period_start
from gaugeway.reports.latency import with_lag

# A KLL sketch of this size retains fewer than 50,000 values and has a rank error of about 0.02%.
SKETCH_SIZE = 16_384


def approx_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate lag quantiles per hour, plus an overall row with a null ``hour_start``.

    Unlike ``percentile_approx``, which converts to double, KLL does not lose precision on large lags.
    """
    quantiles = [
        f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS p{percentile}_us"
        for percentile in (50, 90, 99)
    ]
    return (
        with_lag(requests)
        .filter("lag_us IS NOT NULL")
        .withColumn("hour_start", period_start("arrived_at", HOUR))
        .rollup("hour_start")
        .agg(
            expr("count(*) AS timed"),
            expr(f"kll_sketch_agg_bigint(lag_us, {SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr("hour_start", "timed", *quantiles)
    )
