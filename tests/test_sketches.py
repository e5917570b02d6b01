"""Tests that sketch estimates match the exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from gaugeway.plans import fleet, sql, streams
from gaugeway.sketches import heavy_topics, lost_readings
from tests.support import naive
from tests.support.tables import load, run_sql, collect_sorted_tuples


def test_active_sensors(spark, data_dir):
    sensor_names = defaultdict(list)
    for row in load(data_dir, "gateway_requests"):
        for gateway in (row["gateway_id"], None) if row["sensor"] else ():
            for day in (row["arrived_at"].date(), None):
                sensor_names[gateway, day].append(row["sensor"])
    actual = collect_sorted_tuples(fleet.approx_active_sensors(spark, data_dir))
    assert len(actual) == len(sensor_names)
    for gateway, day, approx_count, request_count in actual:
        exact_count = len(set(sensor_names[gateway, day]))
        assert request_count == len(sensor_names[gateway, day])
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_latency_quantiles(spark, data_dir):
    lags_by_hour = defaultdict(list)
    for row in run_sql(
        data_dir, f"{sql.load_query_sql('requests')} WHERE lag_us IS NOT NULL"
    ):
        for hour in (
            row["arrived_at"].replace(minute=0, second=0, microsecond=0),
            None,
        ):
            lags_by_hour[hour].append(row["lag_us"])
    actual = collect_sorted_tuples(fleet.approx_latency_quantiles(spark, data_dir))
    assert len(actual) == len(lags_by_hour)
    for hour, lag_count, *estimates in actual:
        lags = sorted(lags_by_hour[hour and hour.replace(tzinfo=None)])
        assert lag_count == len(lags)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(lags, estimate) + 1
            max_rank = bisect_right(lags, estimate)
            tolerance = 0.002 * lag_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * lag_count <= max_rank + tolerance


def test_lost_readings(spark, data_dir):
    logs = load(data_dir, "gateway_requests"), load(data_dir, "wire_requests")
    received = {row["fields"] for row in naive.merged_requests(*logs)}
    expected = {
        (row["seq"], row["ingestor_id"], row["fields"][0])
        for row in naive.ingest(load(data_dir, "broker_messages"), [])
        if "fields" in row and row["fields"] not in received
    }
    actual = collect_sorted_tuples(fleet.approx_lost_readings(spark, data_dir))
    assert (
        len(set(actual)) == len(actual) >= len(expected) - max(5, 0.02 * len(expected))
    )
    assert set(actual) <= expected


def test_bloom_filter_uses_under_two_bytes_per_request(spark):
    readings_df = spark.range(400_000).selectExpr(
        "'s' sensor", "0D value", "id seconds", "0 nanos"
    )
    bloom_filter_df = lost_readings.build_bloom_filter(
        readings_df.filter("seconds % 2 = 0"), 200_000
    )
    assert bloom_filter_df.selectExpr("sum(length(bits))").first()[0] < 1.6 * 200_000
    lost_df = lost_readings.find_lost_readings(readings_df, bloom_filter_df).selectExpr(
        "seconds % 2 AS is_odd"
    )
    ((is_odd, count),) = collect_sorted_tuples(lost_df.groupBy("is_odd").count())
    assert is_odd and count > 0.99 * 200_000


def test_heavy_topics(spark, data_dir):
    exact_counts = Counter(row["topic"] for row in load(data_dir, "broker_messages"))
    actual = collect_sorted_tuples(streams.approx_heavy_topics(spark, data_dir))
    assert {
        t for t, n in exact_counts.items() if n >= 0.002 * exact_counts.total()
    } <= {row[0] for row in actual}
    for topic, approx_count, total in actual:
        assert total == exact_counts.total()
        assert (
            abs(approx_count - exact_counts[topic])
            <= 0.001 * total
            <= exact_counts[topic]
        )


def test_topic_summary_size_is_bounded_at_high_cardinality(spark):
    rng = random.Random(2)
    exact_counts = Counter()
    max_counters = 50
    summary_df = spark.createDataFrame([], "topic string, messages long")
    for _ in range(3):
        topics = [f"t{int(rng.paretovariate(0.3))}" for _ in range(5000)]
        exact_counts.update(topics)
        batch_df = spark.createDataFrame([(topic,) for topic in topics], "topic string")
        summary_df = heavy_topics.merge_topic_summary(
            summary_df, batch_df, max_counters
        )
    estimates = dict(collect_sorted_tuples(summary_df))
    assert estimates.pop(None) == exact_counts.total()
    assert len(estimates) <= max_counters < len(exact_counts) / 10
    for topic, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(topic, 0)
            <= exact_counts.total() / (max_counters + 1)
        )
