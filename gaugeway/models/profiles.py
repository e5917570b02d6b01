"""Cluster sensors by their daily profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from gaugeway.functions.timestamps import utc_hour
from gaugeway.operators.quantiles import exact_median
from gaugeway.series.readings import distinct_measurements
from gaugeway.session import materialize

MAX_STARTS = 10
MAX_STEPS = 10_000


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return mean-centred hourly medians for sensors with readings in all 24 hours of the day."""
    with_hour = distinct_measurements(readings).withColumn("hour", utc_hour("taken_at"))
    return (
        exact_median(with_hour, ["sensor", "hour"], "value")
        .groupBy("sensor")
        .agg(
            expr("sort_array(collect_list(struct(hour, median))) AS hours"),
            expr("avg(median) AS mean"),
        )
        .filter("size(hours) = 24")
        .selectExpr("sensor", "transform(hours, h -> h.median - mean) AS profile")
    )


def cluster_daily_profiles(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each sensor's k-means ``cluster_id`` and its ``distance`` from the centroid.

    Clusters are numbered by their smallest sensor name, so ids do not depend on initialization.
    """
    labelled = _run_kmeans(materialize(daily_profiles(readings)), num_clusters)
    means = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}) AS centre"
    )
    centroids = (
        labelled.groupBy("label")
        .agg(expr("min(sensor) AS first_sensor"), means)
        .agg(
            expr(
                "sort_array(collect_list(struct(first_sensor, label, centre))) AS clusters"
            )
        )
        .selectExpr("posexplode(clusters) AS (cluster_id, cluster)")
        .select("cluster_id", "cluster.*")
    )
    squared_diffs = "zip_with(profile, centre, (p, c) -> (p - c) * (p - c))"
    # There is one centroid per cluster, so the broadcast has a fixed size.
    return labelled.join(broadcast(centroids), "label").selectExpr(
        "sensor",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )


def _run_kmeans(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty.

    Raises ``RuntimeError`` after ``MAX_STARTS`` failed attempts of up to ``MAX_STEPS`` iterations.
    """
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("label", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(predictionCol="label", k=k, tol=0.0, maxIter=MAX_STEPS)
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(features)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == k and model.summary.numIter < MAX_STEPS:
            return model.transform(features)
    raise RuntimeError(
        f"k-means did not converge on {k} clusters in {MAX_STARTS} starts"
    )
