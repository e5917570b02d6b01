"""Query tests for ties and boundary conditions, with hand-calculated expected results."""

import hashlib
import math
from datetime import date

import pytest

from gaugeway.plans.catalog import QUERIES
from gaugeway.sources.schemas import INPUT_SCHEMAS
from tests.support.tables import (
    START,
    at,
    message,
    payload,
    request,
    collect_sorted_tuples,
    write_table,
)

HOUR, DAY, US = 3600, 86_400, 1_000_000
MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
TWO_SLOT_INGESTORS = [(1, "small", 1, 2)]


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given input tables, leaving all other tables empty."""

    def run_query(query_name, **tables):
        for table in INPUT_SCHEMAS:
            write_table(tmp_path, table, tables.get(table, []))
        return collect_sorted_tuples(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def make_sensor_messages(*events):
    return [
        message(n, second, payload(sensor)) for n, (second, sensor) in enumerate(events)
    ]


def make_session_actions(*intervals):
    """Build register/unregister actions, without pongs, for one subscriber per (start[, end])."""
    sessions = [
        (n, zip(interval, ["register", "unregister"]))
        for n, interval in enumerate(intervals, start=1)
    ]
    return [
        (n, 1, at(second), action)
        for n, events in sessions
        for second, action in events
    ]


def taken(seconds):
    return int(START.timestamp()) + seconds, 0


def log(*timed_entries):
    return [
        (n, 1, at(second), entry) for n, (second, entry) in enumerate(timed_entries)
    ] * 2


def test_topic_tree_rollup(query):
    specs = [("a", b"1", 1), ("a/", b"22", 1), ("a/", None, 2), ("/a", b"4444", 1)]
    messages = [
        message(n, 0, body, ingestor, topic)
        for n, (topic, body, ingestor) in enumerate(specs)
    ]
    assert query("topic_tree_rollup", broker_messages=messages) == [
        ("", 1, 1, 0, 4, 1, 1),
        ("/a", 2, 1, 1, 4, 1, 1),
        ("a", 1, 3, 1, 3, 2, 2),
        ("a/", 2, 2, 2, 2, 1, 2),
    ]


def test_payload_field_census(query):
    monday_payloads = [
        b'{"VALUE":1,"VALUE":2,"VALUE":"x","x":{"inner":1}}',
        b'[{"y":1}]',
        b'{"y":',
    ]
    messages = [message(n, 0, body) for n, body in enumerate(monday_payloads)]
    messages.append(message(9, DAY, b'{"\\u0078":{}}'))
    assert query("payload_field_census", broker_messages=messages) == [
        (MONDAY, "VALUE", "number", 1, MONDAY, True),
        (MONDAY, "VALUE", "string", 1, MONDAY, True),
        (MONDAY, "x", "object", 1, MONDAY, False),
        (TUESDAY, "x", "object", 1, MONDAY, False),
    ]


def test_defaulted_fields(query):
    payloads = [b"null", payload("", -0.0, "0001-01-01T00:00:00Z"), payload("a", None)]
    messages = [message(n, 0, body) for n, body in enumerate(payloads)]
    expected = [("", 2, 1, 1, 1, 1), ("a", 1, 0, 1, 0, 0)]
    assert query("defaulted_fields", broker_messages=messages) == expected


def test_sample_rejected_payloads(query):
    messages = [
        *(message(n, 0, b"{") for n in range(30)),
        message(30, DAY, None),
        message(31, 0),
    ]
    sampled_seqs = sorted(
        sorted(range(30), key=lambda n: hashlib.sha256(b"%d" % n).digest())[:20]
    )
    assert query("sample_rejected_payloads", broker_messages=messages) == [
        *((n, MONDAY, "malformed_json", "7b", 30, 1.5) for n in sampled_seqs),
        (30, TUESDAY, "malformed_json", None, 1, 1.0),
    ]


def test_ingest_funnel(query):
    payloads = [
        None,
        b"1",
        b'{"sensor":1}',
        b'{"value":""}',
        b'{"timestamp":1}',
        b"{}",
        b"{}",
        b"{}",
    ]
    messages = [message(n, HOUR - 1, body) for n, body in enumerate(payloads)]
    messages.append(message(9, HOUR, b"{}", topic="sensorsX"))
    assert query(
        "ingest_funnel", broker_messages=messages, ingestors=TWO_SLOT_INGESTORS
    ) == [
        (at(0), 8, 46, 0, 1, 1, 1, 1, 1, 1, 2, 1),
        (at(HOUR), 1, 2, 1, 0, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_overload_episodes(query):
    windows = {0: "bba", 5: "aab", 10: "cc", 15: "dddd"}
    messages = make_sensor_messages(
        *((second, sensor) for second, sensors in windows.items() for sensor in sensors)
    )
    assert query(
        "overload_episodes", broker_messages=messages, ingestors=TWO_SLOT_INGESTORS
    ) == [
        (1, at(0), at(10), 4, 2, "a", 3),
        (1, at(15), at(20), 2, 2, "d", 4),
    ]


def test_queue_sizing(query):
    messages = make_sensor_messages(
        *[(0, "s")] * 5, *((5 * n, "s") for n in range(1, 96))
    )
    expected = [(1, 100, 5, 2, 3, 4, 1)]
    assert (
        query("queue_sizing", broker_messages=messages, ingestors=TWO_SLOT_INGESTORS)
        == expected
    )


def test_fair_share_quota(query):
    messages = make_sensor_messages((0, "a"), (0, "a"), (1, "b"), (1, "c"), (5, "c"))
    expected = [(1, "a", 2, 2, 1), (1, "b", 1, 0, 1), (1, "c", 2, 1, 1)]
    assert (
        query(
            "fair_share_quota", broker_messages=messages, ingestors=TWO_SLOT_INGESTORS
        )
        == expected
    )


def test_delivery_rate(query):
    requests = [
        *(request(n, 1) for n in range(1030)),
        request(2000, 6),
        request(2001, HOUR),
    ]
    assert query(
        "delivery_rate",
        gateway_requests=requests,
        subscriber_actions=make_session_actions((0, 9)),
    ) == [
        (1, at(0), 1031, 1025, 256, 1025, 256, 1, 256 / 1025),
        (1, at(HOUR), 1, 1, 0, 0, 0, 0, None),
    ]


def test_unheard_spans(query):
    requests = [request(n, second) for n, second in enumerate([0, 9, 10, 20, DAY])]
    actions = make_session_actions((10, 20), (100, 110))
    assert query(
        "unheard_spans", gateway_requests=requests, subscriber_actions=actions
    ) == [
        (1, 0, at(0), 1, at(9), 2),
        (1, 3, at(20), 4, at(DAY), 2),
    ]


def test_peak_subscribers(query):
    actions = make_session_actions(
        (0, 10), (10, 20), (15, 15), (18, 19), (HOUR - 5, HOUR + 7)
    )
    assert query("peak_subscribers", subscriber_actions=actions) == [
        (1, at(0), 4, 2, at(18), 26 * US),
        (1, at(HOUR), 1, 1, at(HOUR), 7 * US),
    ]


def test_subscriber_catch_up(query):
    requests = [*(request(n, 3, sensor=None) for n in range(12)), request(12, 5)]
    actions = make_session_actions([5], [3])
    actual = query(
        "subscriber_catch_up", gateway_requests=requests, subscriber_actions=actions
    )
    assert actual == [
        (1, 1, recency, 12 - recency, "", 2 * US) for recency in range(1, 11)
    ]


def test_heartbeat_timeout_sweep(query):
    requests = [request(n, second) for n, second in enumerate([0, 30, 60, 120])]
    tables = {
        "gateway_requests": requests,
        "subscriber_actions": make_session_actions([0], (0, 60)),
    }
    assert query("heartbeat_timeout_sweep", **tables) == [
        (1, 0, 2, 0, 1, 6),
        (1, 30, 2, 2, 0, 2),
        (1, 60, 2, 1, 0, 4),
        (1, 120, 2, 1, 0, 5),
    ]


def test_outage_impact(query):
    intervals = [(at(0), at(10)), (at(10), at(20)), (at(25), at(25)), (at(30), None)]
    outages = [(n, 1, *interval, "down") for n, interval in enumerate(intervals)] * 2
    messages = make_sensor_messages((0, "a"), (10, "a"), (19, ""), (20, "b"), (25, "b"))
    assert query("outage_impact", broker_messages=messages, link_outages=outages) == [
        (1, at(0), at(20), 2, 3, 2),
        (1, at(30), None, 1, 0, 0),
    ]


def test_reordered_requests(query):
    event_times = [5, 5, 2, DAY + 11, 4, 6]
    requests = [
        request(n, 10, taken=taken(second)) for n, second in enumerate(event_times)
    ]
    assert query("reordered_requests", gateway_requests=requests) == [
        ("s", 5, 2, 3 * US)
    ]


def test_clock_offsets(query):
    lags = {(1, "a"): 1, (1, "b"): 11, (2, "a"): 3, (2, "b"): 14}
    requests = [
        (n, at(lag), 1, 1, ingestor, sensor, 1.0, taken(0))
        for n, ((ingestor, sensor), lag) in enumerate(lags.items())
    ]
    assert query("clock_offsets", gateway_requests=requests) == [
        (1, "a", US, US, 0, 0),
        (1, "b", 11 * US, US, 10 * US, 0),
        (2, "a", 3 * US, 3 * US, 0, 0),
        (2, "b", 14 * US, 3 * US, 10 * US, US),
    ]


def test_logged_counter_rates(query):
    format_status = "QUEUE {}/9 (0.0%) processed={} dropped={}".format
    entries = [
        (0, format_status(1, 10, 2)),
        (5, format_status(7, 15, 2)),
        (9, format_status(9, 99, 9).lower()),
    ]
    entries += [
        (HOUR, format_status(2, 20, 1)),
        (HOUR, "START"),
        (HOUR, format_status(3, 30, 4)),
    ]
    assert query("logged_counter_rates", service_logs=log(*entries)) == [
        (1, at(0), 2, 1, 15, 2, 7),
        (1, at(HOUR), 2, 2, 50, 5, 3),
    ]


def test_shutdown_outcomes(query):
    entries = [
        (0, "STOP drained"),
        (1, "START"),
        (2, "STOP drained"),
        (2, "STOP requested"),
    ]
    entries += [(7, "START workers=4"), (8, "STOP timed out"), (9, None), (9, "START")]
    assert query(
        "shutdown_outcomes", service_logs=log(*entries, (10, "stop drained"))
    ) == [
        (1, 1, at(1), at(2), 3, "killed", 5 * US),
        (4, 1, at(7), at(9), 3, "timed_out", 0),
        (7, 1, at(9), at(10), 2, "no_stop", None),
    ]
