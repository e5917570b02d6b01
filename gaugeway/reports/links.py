"""Reports on ingestor-to-gateway links: outages, data loss in transit and shared sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gaugeway.operators.components import connected_components
from gaugeway.operators.decode import READING_FIELDS
from gaugeway.operators.outages import merge_outages, with_outage
from gaugeway.operators.skew import split_join
from gaugeway.session import materialize


def outage_impact(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge outages into incidents and count the readings and distinct sensors each affected."""
    incidents = materialize(merge_outages(outages))
    arrivals = materialize(
        readings.select("ingestor_id", "arrived_at", "seq", "sensor")
    )
    impact = (
        with_outage(arrivals, incidents.drop("outages"))
        .filter("outage IS NOT NULL")
        .groupBy("ingestor_id", col("outage.down_at").alias("down_at"))
        .agg(expr("count(*) AS readings"), expr("count(DISTINCT sensor) AS sensors"))
    )
    joined = incidents.join(impact, ["ingestor_id", "down_at"], "left")
    return joined.fillna(0, ["readings", "sensors"])


def reconcile_hops(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Count matched, lost and surplus readings at the gateways per ingestor and sensor.

    The two sides share no id, so rows are matched by content. Using a union and an aggregation
    avoids a many-to-many join on duplicates.
    """
    match_keys = ["ingestor_id", *READING_FIELDS]
    combined = readings.selectExpr(*match_keys, "true AS is_sent").union(
        requests.selectExpr(*match_keys, "false")
    )
    return (
        combined.groupBy(match_keys)
        .agg(expr("count_if(is_sent) AS m"), expr("count_if(NOT is_sent) AS r"))
        .groupBy("ingestor_id", "sensor")
        .agg(
            expr("sum(m) AS sent"),
            expr("sum(r) AS received"),
            expr("sum(least(m, r)) AS matched"),
        )
        .selectExpr("*", "sent - matched AS lost", "received - matched AS surplus")
    )


def gateway_groups(requests: DataFrame) -> DataFrame:
    """Group gateways into connected components linked by roaming sensors.

    Each of a sensor's gateways is linked only to the one with the lowest id rather than pairwise,
    so a sensor seen at every gateway adds just one edge per gateway.
    """
    gateway_sensors = materialize(requests.select("gateway_id", "sensor").distinct())
    min_gateways = (
        gateway_sensors.filter("sensor != ''")
        .groupBy("sensor")
        .agg(expr("min(gateway_id) AS home"))
    )
    components = connected_components(
        split_join(gateway_sensors, min_gateways, ["sensor"]).select(
            "gateway_id", "home"
        )
    )
    members = (
        gateway_sensors.selectExpr("gateway_id", "0 AS sensors")
        .union(min_gateways.selectExpr("home", "1"))
        .groupBy("gateway_id")
        .agg(expr("sum(sensors) AS sensors"))
        .join(components.toDF("gateway_id", "root"), "gateway_id", "left")
        .selectExpr("gateway_id", "coalesce(root, gateway_id) AS group_id", "sensors")
    )
    group_sizes = members.groupBy("group_id").agg(
        expr("count(*) AS gateways"), expr("sum(sensors) AS sensors")
    )
    joined = split_join(members.drop("sensors"), group_sizes, ["group_id"])
    return joined.select("gateway_id", *group_sizes.columns)
