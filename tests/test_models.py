"""Tests that models are accurate on held-out data, avoid data leakage and handle edge cases."""

import math
import statistics
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from gaugeway import decode_readings, read_table
from gaugeway.models.faulty_sensors import classify_faulty_sensors
from gaugeway.models.forecast import forecast_readings
from gaugeway.models.payload_families import group_rejected_payloads
from gaugeway.models.profiles import cluster_daily_profiles
from gaugeway.plans import learning, sql
from tests.support.tables import (
    assert_same_rows,
    at,
    frame,
    group_rows,
    load,
    load_measurements,
    message,
    payload,
    make_reading,
    rows,
    run_sql,
    collect_sorted_tuples,
    values,
)

FORECAST_DAY = datetime(2024, 3, 3, tzinfo=UTC)
FIRST_SCORED_DAY = date(2024, 3, 2)


def test_forecasts_include_correct_baseline_and_actual(spark, data_dir):
    expected = []
    for (sensor,), readings in group_rows(
        load_measurements(data_dir), "sensor"
    ).items():
        train_values = [
            r["value"]
            for r in readings
            if max(r["taken_at"], r["queued_at"]) < FORECAST_DAY
        ]
        for hour in (
            FORECAST_DAY + timedelta(hours=n)
            for n in range(24)
            if len(train_values) >= 48
        ):
            hour_values = [
                row["value"] for row in readings if row["hour_start"] == hour
            ]
            means = [
                statistics.fmean(sample) if sample else None
                for sample in (train_values, hour_values)
            ]
            row = sensor, hour, *means
            expected.append(
                dict(zip(("sensor", "hour_start", "baseline", "actual"), row))
            )
    forecasts = rows(learning.forecast_readings(spark, data_dir))
    assert all(math.isfinite(row.pop("forecast")) for row in forecasts)
    assert_same_rows(forecasts, expected)


def test_forecasts_outperform_mean_baseline(spark, sample_dir):
    forecasts_df = learning.forecast_readings(spark, sample_dir)
    mae_exprs = ["avg(abs(forecast - actual))", "avg(abs(baseline - actual))"]
    # The second comparison is stricter: it excludes baselines distorted by extreme outliers.
    for eval_df in (forecasts_df, forecasts_df.filter("abs(baseline) < 100")):
        forecast_mae, baseline_mae = eval_df.selectExpr(*mae_exprs).first()
        assert forecast_mae < 0.6 * baseline_mae


def test_forecasts_ignore_readings_after_cutoff(spark, awkward_dir):
    readings_df = read_table(spark, awkward_dir, "sensor_readings")
    train_df = readings_df.filter(greatest("taken_at", "queued_at") < lit(FORECAST_DAY))
    full_forecast_df = forecast_readings(readings_df, FORECAST_DAY).drop("actual")
    train_only_forecast_df = forecast_readings(train_df, FORECAST_DAY).drop("actual")
    assert_same_rows(rows(full_forecast_df), rows(train_only_forecast_df))


def test_forecast_uses_full_sixty_day_history(spark):
    def forecast_at_noon(old_peak):
        hourly_values = [
            old_peak * (hour % 24 == 12 and hour < 31 * 24) for hour in range(60 * 24)
        ]
        readings = [
            make_reading(hour, hour * 3600, value)
            for hour, value in enumerate(hourly_values)
        ]
        forecasts_df = forecast_readings(
            frame(spark, "sensor_readings", readings), at(60 * 86_400)
        )
        return collect_sorted_tuples(forecasts_df, "hour_start", "forecast")[12][1]

    assert (forecast_at_noon(0.0), forecast_at_noon(8.0)) == (0, 8)


def test_kmeans_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("gaugeway.models.profiles.MAX_STEPS", 1)
    monkeypatch.setattr("gaugeway.models.profiles.MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_daily_profiles(read_table(spark, sample_dir, "sensor_readings"))


def test_fault_scores_meet_auc_threshold_on_held_out_labels(spark, large_sample_dir):
    scored = rows(learning.classify_faulty_sensors(spark, large_sample_dir))
    faulty_scores, healthy_scores = (
        [r["score"] for r in scored if r["faulty"] is label] for label in (True, False)
    )
    # The labels are noisy, so estimating AUC requires many samples per class.
    assert min(len(faulty_scores), len(healthy_scores)) >= 50
    assert (
        statistics.fmean(
            (a > b) + (a == b) / 2 for a in faulty_scores for b in healthy_scores
        )
        >= 0.85
    )
    assert all(0 <= row.pop("score") <= 1 for row in scored)
    inspections = load(large_sample_dir, "sensor_inspections")
    assert_same_rows(
        scored, [r for r in inspections if r["inspected_on"] >= FIRST_SCORED_DAY]
    )


def test_fault_scores_default_to_half_without_training_labels(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, "sensor_readings")
    inspections_df = read_table(spark, awkward_dir, "sensor_inspections")
    scored_df = classify_faulty_sensors(
        readings_df, inspections_df, date(2000, 1, 1), str(tmp_path)
    )
    assert values(scored_df, "score") == [0.5] * inspections_df.count()


def overload_outcomes(data_dir):
    entries = run_sql(
        data_dir, f"{sql.load_query_sql('log_entries')} WHERE used IS NOT NULL"
    )
    for ingestor_entries in group_rows(entries, "ingestor_id").values():
        for entry in ingestor_entries:
            horizon_end = entry["logged_at"] + timedelta(seconds=30)
            horizon_entries = [
                other
                for other in ingestor_entries
                if entry["logged_at"] < other["logged_at"] <= horizon_end
            ]
            entry["overloaded"] = any(
                other["dropped"] > entry["dropped"] for other in horizon_entries
            )
            entry["held_out"] = entry["logged_at"] >= datetime(2024, 2, 24)
    return entries


def test_overload_is_labelled_for_every_held_out_log_entry(spark, data_dir):
    held_out = [entry for entry in overload_outcomes(data_dir) if entry["held_out"]]
    predictions = collect_sorted_tuples(learning.predict_overload(spark, data_dir))
    expected = sorted(
        (row["log_id"], row["ingestor_id"], row["overloaded"]) for row in held_out
    )
    assert [row[:3] for row in predictions] == expected
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_overload_predictions_outperform_base_rate(spark, sample_dir):
    entries = overload_outcomes(sample_dir)
    base_rate = statistics.fmean(
        entry["overloaded"] for entry in entries if not entry["held_out"]
    )
    predictions = collect_sorted_tuples(
        learning.predict_overload(spark, sample_dir), "overloaded", "probability"
    )
    squared_error = sum(
        (label - probability) ** 2 for label, probability in predictions
    )
    assert squared_error <= 0.7 * sum(
        (label - base_rate) ** 2 for label, _ in predictions
    )


def test_clusters_converge_and_explain_profile_variance(spark, sample_dir):
    profiles = {}
    for (sensor,), readings in group_rows(
        load_measurements(sample_dir), "sensor"
    ).items():
        values_by_hour = [
            [r["value"] for r in readings if r["taken_at"].hour == hour]
            for hour in range(24)
        ]
        if all(values_by_hour):
            medians = np.array(
                [statistics.median(hour_values) for hour_values in values_by_hour]
            )
            profiles[sensor] = medians - medians.mean()
    sensors, cluster_ids, distances = zip(
        *collect_sorted_tuples(learning.cluster_daily_profiles(spark, sample_dir))
    )
    assert list(sensors) == sorted(profiles)
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    points = np.array([profiles[sensor] for sensor in sensors])
    centroids = np.array(
        [points[np.array(cluster_ids) == cluster].mean(axis=0) for cluster in range(4)]
    )
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    assert distances == pytest.approx(min_distances)
    assert (min_distances**2).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("peaks", [[], [3, 3], [9, 3, 9]])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, peaks):
    readings = [
        make_reading(24 * n + hour, hour * 3600, float(hour == peak), f"s{n}")
        for n, peak in enumerate(peaks)
        for hour in range(24)
    ]
    actual = collect_sorted_tuples(
        cluster_daily_profiles(frame(spark, "sensor_readings", readings))
    )
    assert actual == [(f"s{n}", peaks.index(peak), 0.0) for n, peak in enumerate(peaks)]


def test_groups_payloads_with_same_device_bug_into_one_family(spark):
    # Synthetic payloads covering three bugs, with many variants of each.
    bodies = []
    for n in range(20):
        sensor = f"probe-{n:x}"
        timestamp = f"2024-02-26T00:00:{n:02d}.{n}{'Z' if n % 2 else '+01:00'}"
        valid_payload = payload(sensor, n / 3, timestamp)
        bodies += [
            valid_payload,
            valid_payload[: 3 * n + 2],
            payload(sensor, str(n), timestamp),
        ]
        bodies.append(payload(sensor, n, timestamp.replace("T", " ")))
    messages_df = frame(
        spark, "broker_messages", [message(n, n, body) for n, body in enumerate(bodies)]
    )
    families_df = group_rejected_payloads(decode_readings(messages_df))
    assert collect_sorted_tuples(families_df, "error", "fault", "messages") == [
        ("bad_timestamp", '"timestamp": "9-9-9 9:9:9<zone>"', 20),
        ("bad_value", '"value": "<number>"', 20),
        ("malformed_json", "<early end>", 20),
    ]
    template = '{"sensor":"<text>","value":"<number>","timestamp":"<time>"}'
    assert template in values(families_df, "template")


def test_every_rejected_payload_is_in_one_family(spark, data_dir):
    rejected = run_sql(data_dir, sql.load_query_sql("quarantine_invalid"))
    families = rows(learning.group_rejected_payloads(spark, data_dir))
    assert sum(family["messages"] for family in families) == len(rejected)
    examples = {(family["example_seq"], family["error"]) for family in families}
    assert examples <= {(row["seq"], row["error"]) for row in rejected}
