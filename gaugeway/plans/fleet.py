"""Fleet health queries: links, latency, coverage and service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeway.plans.folder import DataFolder
from gaugeway.reports import latency, links, service_logs
from gaugeway.session import scratch_path
from gaugeway.sketches import active_sensors, lost_readings
from gaugeway.sketches import latency as latency_sketch
from gaugeway.sources.inputs import read_table


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings and sensors affected by each link incident."""
    data = DataFolder(spark, data_dir)
    return links.outage_impact(data.table("link_outages"), data.valid_readings())


def reconcile_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingestor readings with gateway requests, per ingestor and sensor."""
    data = DataFolder(spark, data_dir)
    return links.reconcile_hops(data.valid_readings(), data.merged_requests())


def gateway_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of gateways connected by roaming sensors."""
    return links.gateway_groups(read_table(spark, data_dir, "gateway_requests"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sensor-to-gateway latency percentiles per gateway and day."""
    return latency.latency_percentiles(DataFolder(spark, data_dir).requests())


def reordered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and extent of out-of-order readings per sensor."""
    return latency.reordered_requests(DataFolder(spark, data_dir).requests())


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose observed latency into sensor clock offsets and ingestor link delays."""
    return latency.clock_offsets(DataFolder(spark, data_dir).requests())


def logged_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly processed and dropped counts from status lines; quarantine malformed lines."""
    logs = read_table(spark, data_dir, "service_logs")
    service_logs.quarantine_status_lines(logs, scratch_path(spark, "logs"))
    return service_logs.logged_counter_rates(logs)


def shutdown_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ingestor run drained, timed out or crashed."""
    return service_logs.shutdown_outcomes(read_table(spark, data_dir, "service_logs"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors per gateway and day, with rollups, from stored sketches."""
    sketches = active_sensors.sensor_sketches_table(
        spark, scratch_path(spark, "sketches")
    )
    sketches.append(
        active_sensors.sketch_sensors(read_table(spark, data_dir, "gateway_requests"))
    )
    return active_sensors.estimate_active_sensors(sketches.read())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide latency quantiles, per hour and overall."""
    return latency_sketch.approx_latency_quantiles(
        DataFolder(spark, data_dir).requests()
    )


def approx_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored Bloom filter to find valid readings that never reached a gateway."""
    data = DataFolder(spark, data_dir)
    expected_items = sum(
        data.table(name).count() for name in ("gateway_requests", "wire_requests")
    )
    bloom_table = lost_readings.bloom_filter_table(
        spark, scratch_path(spark, "received")
    )
    bloom_table.replace(
        lost_readings.build_bloom_filter(data.merged_requests(), expected_items)
    )
    lost = lost_readings.find_lost_readings(data.valid_readings(), bloom_table.read())
    return lost.select("seq", "ingestor_id", "sensor")
