"""Tests for relay quotas, sessions and evictions, using examples small enough to check by hand."""

import pytest

from gaugeway import (
    RelaySettings,
    evict_slow_subscribers,
    fan_out,
    ingest_counters,
    merge_streams,
    shed_load,
    status_report,
    subscriber_sessions,
    valid_readings,
)
from gaugeway.reports.ingestion import ingest_funnel
from tests.support.tables import (
    at,
    frame,
    message,
    request,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def no_ingestors(spark):
    return frame(spark, "ingestors", [])


def readings_at(spark, *times):
    return valid_readings(
        frame(spark, "broker_messages", [message(t, t) for t in times])
    )


def requests_at(spark, *times):
    return frame(spark, "gateway_requests", [request(t, t) for t in times])


def sessions(spark, actions, timeout=60):
    rows = [
        (subscriber, 1, at(second), action) for subscriber, second, action in actions
    ]
    return subscriber_sessions(frame(spark, "subscriber_actions", rows), timeout)


def test_exhausted_quota_drops_new_readings_until_next_window(spark, no_ingestors):
    result_df = shed_load(
        readings_at(spark, 5, 2, 1, 0), no_ingestors, RelaySettings(queue_capacity=2)
    )
    assert collect_sorted_tuples(result_df, "seq", "admitted") == [
        (0, True),
        (1, True),
        (2, False),
        (5, True),
    ]


def test_ingest_counters_exclude_invalid_payloads(spark):
    messages_df = frame(
        spark, "broker_messages", [message(0, 0, b"{"), message(1, 0), message(2, 0)]
    )
    ingestors_df = frame(
        spark, "ingestors", [(1, "small", None, 1), (2, "idle", None, None)]
    )
    expected = [(None, 1, 1, 0.5), (1, 1, 1, 0.5), (2, 0, 0, None)]
    assert collect_sorted_tuples(ingest_counters(messages_df, ingestors_df)) == expected


def test_status_lines_include_cumulative_counters(spark, no_ingestors):
    settings = RelaySettings(queue_capacity=2, window_seconds=10)
    report_df = status_report(
        readings_at(spark, 0, 1, 9, 100_000), no_ingestors, settings
    )
    assert collect_sorted_tuples(report_df, "window_start", "line") == [
        (at(0), "QUEUE 2/2 (100.0%) processed=2 dropped=1"),
        (at(100_000), "QUEUE 1/2 (50.0%) processed=3 dropped=1"),
    ]


def test_status_percentage_is_rounded_from_exact_double_value(spark):
    sizes = [16, 32, 80, 400, 555, 2000, 4000]
    ingestors_df = frame(
        spark, "ingestors", [(size, "sized", None, size) for size in sizes]
    )
    readings_df = (
        ingestors_df.selectExpr(
            "ingestor_id", "explode(sequence(1, least(queue_size, 200))) AS used"
        )
        .selectExpr("*", "timestamp_seconds(used * 5) AS arrived_at")
        .selectExpr("ingestor_id", "arrived_at", "explode(sequence(1, used))")
    )
    for used, capacity, line in collect_sorted_tuples(
        status_report(readings_df, ingestors_df), "used", "capacity", "line"
    ):
        assert line.startswith(
            f"QUEUE {used}/{capacity} ({used / capacity * 100:.1f}%)"
        )


@pytest.mark.parametrize(
    "setting", ["queue_capacity", "hub_capacity", "window_seconds"]
)
def test_settings_reject_limits_below_one(setting):
    with pytest.raises(ValueError, match=setting):
        RelaySettings(**{setting: 0})


def test_hourly_reports_reject_windows_crossing_hour_boundaries(spark, no_ingestors):
    messages_df = frame(spark, "broker_messages", [])
    with pytest.raises(ValueError, match="divide an hour"):
        ingest_funnel(messages_df, no_ingestors, RelaySettings(window_seconds=7))


def test_late_pong_does_not_reopen_session(spark):
    sessions_df = sessions(
        spark, [(1, 0, "register"), (1, 50, "pong"), (1, 110, "pong")]
    )
    assert collect_sorted_tuples(sessions_df, "start_at", "end_at", "end_reason") == [
        (at(0), at(110), "timeout")
    ]


def test_unregister_at_deadline_overrides_timeout_and_unmatched_unregister_is_ignored(
    spark,
):
    sessions_df = sessions(
        spark, [(1, 0, "register"), (1, 60, "unregister"), (2, 5, "unregister")]
    )
    assert collect_sorted_tuples(
        sessions_df, "subscriber_id", "end_at", "end_reason"
    ) == [(1, at(60), "unregister")]


def test_fan_out_targets_subscribers_connected_at_arrival_time(spark):
    actions = [(1, 1, "register"), (1, 3, "unregister"), (2, 2, "register")]
    offers_df = fan_out(
        requests_at(spark, 0, 1, 2, 3, 90_000), sessions(spark, actions, timeout=0)
    )
    assert collect_sorted_tuples(offers_df, "subscriber_id", "seq") == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (2, 90_000),
    ]


def test_eviction_is_permanent_and_does_not_affect_other_subscribers(spark):
    sessions_df = sessions(
        spark, [(1, 0, "register"), (2, 1, "register"), (3, 9, "register")]
    )
    settings = RelaySettings(subscriber_capacity=2)
    result_df = evict_slow_subscribers(
        requests_at(spark, 0, 1, 2, 5), sessions_df, settings
    )
    assert collect_sorted_tuples(
        result_df, "subscriber_id", "offered", "delivered", "lost", "evicted_seq"
    ) == [
        (1, 4, 2, 2, 2),
        (2, 3, 3, 0, None),
        (3, 0, 0, 0, None),
    ]


def test_merge_streams_preserves_duplicates(spark):
    df = requests_at(spark, 0)
    assert values(merge_streams({"a": df, "b": df, "c": df.limit(0)}), "source") == [
        "a",
        "b",
    ]
