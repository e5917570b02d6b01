"""Queries that train and apply a model. Those with a ``cutoff`` train only on earlier data."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeway.models import (
    faulty_sensors,
    forecast,
    overload,
    payload_families,
    profiles,
)
from gaugeway.plans.folder import DataFolder
from gaugeway.session import scratch_path
from gaugeway.sources.inputs import read_table


def forecast_readings(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 3, tzinfo=UTC),
) -> DataFrame:
    """Return forecast and actual hourly means per sensor for the day starting at ``cutoff``."""
    return forecast.forecast_readings(
        read_table(spark, data_dir, "sensor_readings"), cutoff
    )


def classify_faulty_sensors(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 2)
) -> DataFrame:
    """Predict a fault score for each inspection on or after ``cutoff``."""
    data = DataFolder(spark, data_dir)
    readings = data.table("sensor_readings")
    inspections = data.table("sensor_inspections")
    model_path = scratch_path(spark, "fault-model")
    return faulty_sensors.classify_faulty_sensors(
        readings, inspections, cutoff, model_path
    )


def predict_overload(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 24, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability of a drop within 30 seconds of each status line from ``cutoff``."""
    logs = read_table(spark, data_dir, "service_logs")
    return overload.predict_overload(
        logs, cutoff, scratch_path(spark, "overload-model")
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by the shape of their daily profile."""
    return profiles.cluster_daily_profiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def group_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar rejected payloads and derive a template for each group."""
    return payload_families.group_rejected_payloads(
        DataFolder(spark, data_dir).decoded()
    )
