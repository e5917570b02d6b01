"""Comparison of each sensor with the mean of its peers, the same publisher's other sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from gaugeway.functions.timestamps import HOUR, period
from gaugeway.operators.skew import split_join
from gaugeway.series.correlations import FLAT_SPAN
from gaugeway.series.readings import distinct_measurements
from gaugeway.session import materialize

_PUBLISHER_HOUR_KEYS = ["publisher_id", "hour"]


def peer_deviation(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compare each sensor's hourly means with the average of its peers' means, per publisher.

    ``bias`` and ``scatter`` are the mean and standard deviation of the difference over the ``hours``
    that have a peer. ``correlation`` requires at least ``min_hours`` such hours. To avoid a pairwise
    self-join, the peer sum is the hourly total minus the sensor's own value. The value with the
    largest magnitude is excluded from that total, as subtracting it could cause catastrophic
    cancellation.
    """
    hourly_means = materialize(
        distinct_measurements(readings, "publisher_id")
        .groupBy("publisher_id", "sensor", period("taken_at", HOUR).alias("hour"))
        .agg(expr("avg(value) AS own"))
    )
    hourly_max = hourly_means.groupBy(_PUBLISHER_HOUR_KEYS).agg(
        expr("max(struct(abs(own), sensor, own)) AS top"), expr("count(*) - 1 AS peers")
    )
    means_with_max = split_join(hourly_means, hourly_max, _PUBLISHER_HOUR_KEYS)
    sums_excluding_max = means_with_max.groupBy(_PUBLISHER_HOUR_KEYS).agg(
        expr("sum(own) FILTER (WHERE sensor != top.sensor) AS rest")
    )
    peer_sum = "if(sensor = top.sensor, rest, rest - own + top.own)"
    min_range = "least(max(own) - min(own), max(peer) - min(peer))"
    pearson = "try_divide(covar_pop(own, peer), stddev_pop(own) * stddev_pop(peer))"
    return (
        split_join(means_with_max, sums_excluding_max, _PUBLISHER_HOUR_KEYS)
        .withColumn("peer", expr(f"try_divide({peer_sum}, peers)"))
        .withColumn("own", expr("if(peers > 0, own, NULL)"))
        .groupBy("publisher_id", "sensor")
        .agg(
            expr("count(peer) AS hours"),
            expr("avg(own - peer) AS bias"),
            expr("stddev_samp(own - peer) AS scatter"),
            when(
                expr(f"count(peer) >= {min_hours} AND {min_range} >= {FLAT_SPAN}"),
                expr(pearson),
            ).alias("correlation"),
        )
    )
