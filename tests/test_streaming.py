"""Tests for streaming jobs across micro-batch boundaries, shutdowns, failures and restarts."""

import threading
import time
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, expr, struct

from gaugeway import (
    Pacing,
    RelaySettings,
    StreamJob,
    as_events,
    read_feed,
    read_messages,
    start_forwarder,
    start_gateway,
    start_hub,
    start_ingestion,
    start_publisher,
    start_relay,
)
from gaugeway.sketches import heavy_topics
from gaugeway.sources.inputs import read_stream
from gaugeway.sources.outputs import quarantine_table
from gaugeway.streaming import (
    alerts,
    gateway,
    hourly,
    ingestion,
    matching,
    metrics,
    sessions,
)
from gaugeway.streaming.forwarder import outcomes_table
from gaugeway.streaming.state import StateTable
from tests.support.failures import crash_after_writing, failing_writes
from tests.support.tables import (
    append_file,
    at,
    message,
    payload,
    make_reading,
    request,
    collect_sorted_tuples,
    values,
    write_table,
)

HOUR = 3600
TABLES = {
    "messages": "broker_messages",
    "requests": "gateway_requests",
    "wire_requests": "wire_requests",
    "readings": "sensor_readings",
    "actions": "subscriber_actions",
}


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run(spark, tmp_path, output):
    """Append a file to each named input, then run the job from its checkpoint to completion."""

    def run_job(start_job, pacing=Pacing(), **inputs):
        for name, new_rows in inputs.items():
            append_file(tmp_path / name, TABLES[name], new_rows)
        paths = {name: f"{tmp_path}/{name}" for name in (*inputs, "checkpoint")}
        start_job(spark, **paths, output=output, pacing=pacing).wait()

    return run_job


def subscribed(tmp_path, *start_times):
    actions = [
        (n, 1, at(start), "register") for n, start in enumerate(start_times, start=1)
    ]
    return write_table(tmp_path, "subscriber_actions", actions)


def make_wire_request(seq, seconds, body=b"", stream=1):
    return seq, at(seconds), 1, stream, 1, body


def count_state_rows(spark, output, state_name):
    return (
        StateTable(spark, f"{output}/state/{state_name}", "sensor string")
        .read()
        .count()
    )


@pytest.mark.parametrize("missing", ["messages", "ingestors", "output", "checkpoint"])
def test_empty_path_fails_at_startup(spark, missing):
    paths = dict.fromkeys(
        ["messages", "ingestors", "output", "checkpoint"], "somewhere"
    )
    with pytest.raises(ValueError, match=missing):
        start_ingestion(spark, **paths | {missing: ""})


def test_nonexistent_input_fails_at_startup(spark, tmp_path, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        start_publisher(
            spark, readings=f"{tmp_path}/absent", log=output, checkpoint=output
        )


class SlowConsumer:
    """Consumer that reads one message per micro-batch and blocks until `release` is set."""

    def __init__(self, spark, base_dir):
        self.busy = threading.Event()
        self.release = threading.Event()
        self.seen = []
        for seq in (1, 2):
            append_file(base_dir / "log", "broker_messages", [message(seq, seq)])
        stream_df = read_stream(
            spark, f"{base_dir}/log", "broker_messages", maxFilesPerTrigger=1
        )
        self.start = partial(
            StreamJob, stream_df, self.process, f"{base_dir}/checkpoint"
        )

    def process(self, batch_df, batch):
        seqs = values(batch_df, "seq")
        self.busy.set()
        self.release.wait(60)
        self.seen += seqs


def test_stop_drains_only_in_flight_batch(spark, tmp_path):
    consumer = SlowConsumer(spark, tmp_path)
    job = consumer.start(Pacing(interval="0 seconds"))
    assert consumer.busy.wait(60)
    threading.Timer(0.5, consumer.release.set).start()
    job.stop(deadline=60)
    assert consumer.seen == [1]
    consumer.start().wait()
    assert consumer.seen[-1] == 2


def test_stop_times_out_when_drain_exceeds_deadline(spark, tmp_path):
    consumer = SlowConsumer(spark, tmp_path)
    job = consumer.start(Pacing(interval="0 seconds"))
    assert consumer.busy.wait(60)
    with pytest.raises(TimeoutError):
        job.stop(deadline=0.001)
    consumer.release.set()
    job.query.stop()


def test_published_readings_are_ingested_once_after_write_failure(
    spark, tmp_path, output
):
    log = f"{tmp_path}/log"
    input_dir = f"{tmp_path}/readings"
    topic = expr("concat('sensors/', sensor)")
    publish = partial(
        start_publisher,
        spark,
        readings=input_dir,
        log=log,
        checkpoint=f"{tmp_path}/a",
        topic=topic,
    )
    append_file(
        input_dir, "sensor_readings", [make_reading(1, 0, 42.0, "sensor-A")] * 2
    )
    publish().wait()
    append_file(input_dir, "sensor_readings", [make_reading(2, 1, 99.9, "test-device")])
    with failing_writes("log"):
        publish().wait()
    publish().wait()
    topics = set(values(read_messages(spark, log), "topic"))
    assert topics == {"sensors/sensor-A", "sensors/test-device"}

    ingestors_path = write_table(tmp_path, "ingestors", [])
    checkpoint = f"{tmp_path}/b"
    ingest = partial(start_ingestion, spark, output=output, checkpoint=checkpoint)
    ingest(messages=log, ingestors=ingestors_path).wait()
    forwarded = collect_sorted_tuples(
        ingestion.requests_table(spark, output).read(), "sensor", "value"
    )
    assert forwarded == [("sensor-A", 42.0), ("sensor-A", 42.0), ("test-device", 99.9)]


@pytest.mark.parametrize("broken_table", ["requests", "counters"])
def test_restarts_and_late_rows_do_not_reset_quota(
    spark, run, tmp_path, output, broken_table
):
    start = partial(
        start_ingestion, ingestors=write_table(tmp_path, "ingestors", [(1, "i", 1, 2)])
    )
    run(start, messages=[message(1, 0)])
    with failing_writes(broken_table):
        run(
            start,
            messages=[
                message(2, 1, b"{"),
                message(3, 2),
                message(4, 3),
                message(5, 60),
            ],
        )
    run(start, messages=[message(6, 4), message(7, 2 * HOUR)])
    run(start, messages=[message(8, 1), message(9, 61), message(10, 62)])
    assert values(ingestion.requests_table(spark, output).read(), "seq") == [
        1,
        3,
        5,
        7,
        9,
    ]
    assert values(quarantine_table(spark, output).read(), "seq") == [2]
    assert collect_sorted_tuples(ingestion.read_counters(spark, output)) == [(1, 5, 4)]


def test_relay_preserves_quotas_and_evictions_after_failure(
    spark, run, tmp_path, output
):
    start = partial(
        start_relay,
        ingestors=write_table(tmp_path, "ingestors", [(1, "routed", 1, None)]),
        actions=subscribed(tmp_path, 0, 2),
        settings=RelaySettings(hub_capacity=4, subscriber_capacity=2),
    )
    with failing_writes("feeds"):
        run(start, messages=[message(0, 0), message(1, 1), message(9, 1, ingestor=2)])
    run(start, messages=[message(2, 2)])
    run(start, messages=[message(3, 3), message(4, 4), message(5, 5)])
    assert collect_sorted_tuples(read_feed(spark, output, 1, 1), "frame_no", "seq") == [
        (1, 0),
        (2, 1),
    ]
    assert collect_sorted_tuples(read_feed(spark, output, 1, 2), "frame_no", "seq") == [
        (1, 2),
        (2, 3),
        (3, 5),
    ]


def test_late_frame_is_delivered_to_sessions_active_at_event_time(
    spark, run, tmp_path, output
):
    actions = [(1, 1, at(0), "register"), (2, 1, at(5000), "register")]
    run(sessions.start_subscriber_sessions, actions=actions)
    ingestors_path = write_table(tmp_path, "ingestors", [(1, "routed", 1, None)])
    settings = RelaySettings(hub_capacity=2)
    late_batch = [message(3, 2), message(4, 5000), message(5, 3)]
    paths = {
        name: f"{tmp_path}/relay-{name}"
        for name in ("messages", "output", "checkpoint")
    }
    for batch in ([message(1, 1), message(2, 5001)], late_batch):
        append_file(paths["messages"], "broker_messages", batch)
        start_relay(
            spark, **paths, ingestors=ingestors_path, sessions=output, settings=settings
        ).wait()
    assert collect_sorted_tuples(
        read_feed(spark, paths["output"], 1, 1), "frame_no", "seq"
    ) == [(1, 1), (2, 3)]
    assert collect_sorted_tuples(
        read_feed(spark, paths["output"], 1, 2), "frame_no", "seq"
    ) == [(1, 2), (2, 4)]


def test_gateway_reads_appended_subscriber_actions(spark, run, output):
    run(start_gateway, requests=[request(1, 1)], actions=[(7, 1, at(0), "register")])
    new_actions = [(7, 1, at(59), "pong"), (8, 1, at(70), "register")]
    run(start_gateway, requests=[request(2, 100), request(3, 125)], actions=new_actions)
    assert [values(read_feed(spark, output, 1, n), "seq") for n in (7, 8)] == [
        [1, 2],
        [2, 3],
    ]


def test_live_gateway_delivers_all_requests_when_one_source_is_idle(
    spark, tmp_path, output
):
    append_file(
        tmp_path / "requests", "gateway_requests", [request(n, n) for n in range(39)]
    )
    (tmp_path / "wire_requests").mkdir()
    paths = {
        name: f"{tmp_path}/{name}"
        for name in ("requests", "wire_requests", "checkpoint")
    }
    pacing = Pacing(interval="1 second")
    deadline = time.monotonic() + 120
    actions_path = subscribed(tmp_path, 0)
    job = start_gateway(
        spark, **paths, actions=actions_path, output=output, pacing=pacing
    )
    while read_feed(spark, output, 1, 1).count() < 39 and time.monotonic() < deadline:
        job.query.awaitTermination(1)
    job.stop(deadline=60)
    assert values(read_feed(spark, output, 1, 1), "seq") == list(range(39))
    assert count_state_rows(spark, output, "held_rows") == 0


def test_chained_publisher_ingestion_and_gateway_match_relay(spark, tmp_path):
    def get_job_paths(job):
        return {
            "output": f"{tmp_path}/{job}",
            "checkpoint": f"{tmp_path}/{job}-checkpoint",
        }

    input_dir = write_table(
        tmp_path, "sensor_readings", [make_reading(n, n, n / 2) for n in range(8)]
    )
    log = f"{tmp_path}/log"
    actions_path = subscribed(tmp_path, 0)
    inputs = {
        "messages": log,
        "ingestors": write_table(tmp_path, "ingestors", [(0, "i", 1, 3)]),
    }
    start_publisher(
        spark, readings=input_dir, log=log, checkpoint=f"{tmp_path}/published"
    ).wait()
    start_ingestion(spark, **inputs, **get_job_paths("ingest")).wait()
    requests_path = ingestion.requests_table(spark, f"{tmp_path}/ingest").path
    start_gateway(
        spark,
        wire_requests=requests_path,
        actions=actions_path,
        **get_job_paths("gateway"),
    ).wait()
    start_relay(spark, **inputs, actions=actions_path, **get_job_paths("relay")).wait()
    chained_df, relay_df = (
        read_feed(spark, f"{tmp_path}/{job}", 1, 1) for job in ("gateway", "relay")
    )
    assert values(chained_df, "seq") == [0, 1, 2, 5, 6, 7]
    assert collect_sorted_tuples(
        chained_df, "frame_no", "frame"
    ) == collect_sorted_tuples(relay_df, "frame_no", "frame")


def test_hub_merges_events_with_different_schemas_into_one_feed(
    spark, tmp_path, output
):
    log = write_table(
        tmp_path, "gateway_requests", [request(1, 1), request(2, 6, value=1e999)]
    )
    stream_df = read_stream(spark, log, "gateway_requests")
    event_cols = {
        "map": create_map("sensor", "value"),
        "record": struct("sensor", "seq"),
    }
    events = {
        kind: as_events(stream_df, "seq", "arrived_at", col)
        for kind, col in event_cols.items()
    }
    paths = {"actions": subscribed(tmp_path, 0), "checkpoint": f"{tmp_path}/checkpoint"}
    start_hub(spark, events, output=output, counted="map", **paths).wait()
    first_window = ['{"s":1.0}', '{"sensor":"s","seq":1}', '{"requests":1}']
    second_window = ["", '{"sensor":"s","seq":2}', '{"requests":1}']
    feed = [row.frame for row in read_feed(spark, output, 1, 1).collect()]
    assert feed == first_window + second_window


def test_forwarder_sends_once_despite_sender_errors_and_crash(
    spark, run, tmp_path, output
):
    received_path = tmp_path / "received.txt"

    @contextmanager
    def open_sender(ingestor_id, gateway_id):
        with open(received_path, "a") as file:
            if gateway_id is None:
                raise ConnectionError("no gateway")
            yield lambda request: file.write(
                f"{request['seq']}:{1 / request['value']}\n"
            )
        raise ConnectionError("reset")

    ingestors_path = write_table(tmp_path, "ingestors", [(1, "i", 1, 3)])
    start = partial(start_forwarder, open_sender=open_sender, ingestors=ingestors_path)
    first_batch = [
        message(1, 0),
        message(2, 1, payload(value=0)),
        message(3, 1, ingestor=2),
    ]
    with crash_after_writing("outcomes"):
        run(start, messages=first_batch)
    run(start, messages=[message(4, 2), message(5, 3)])
    outcomes_df = outcomes_table(spark, output).read()
    expected = [(1, "sent"), (2, "send_failed"), (3, "open_failed"), (4, "sent")]
    assert collect_sorted_tuples(outcomes_df, "seq", "outcome") == expected
    assert "reset" in values(outcomes_df, "close_error")
    assert sorted(received_path.read_text().split()) == ["1:1.0", "4:1.0"]


def test_gateway_orders_sources_with_different_batch_boundaries(
    spark, run, tmp_path, output
):
    start = partial(start_gateway, actions=subscribed(tmp_path, 0))
    leading_rows = [request(1, 1), request(2, 4), request(3, 9)]
    lagging_rows = [
        make_wire_request(1, 1),
        make_wire_request(2, 2, b"\x0a"),
        make_wire_request(3, 3, stream=2),
    ]
    run(
        start,
        Pacing(more_to_come=True),
        requests=leading_rows,
        wire_requests=lagging_rows,
    )
    assert values(read_feed(spark, output, 1, 1), "source") == ["fields", "wire"]

    remaining_rows = [make_wire_request(4, 3.5), make_wire_request(5, 3.5, stream=2)]
    run(start, Pacing(files_per_batch=1), requests=[], wire_requests=remaining_rows)
    feed = [(row.source, row.seq) for row in read_feed(spark, output, 1, 1).collect()]
    assert feed[:2] == [("fields", 1), ("wire", 1)]
    assert feed[2:] == [("wire", 3), ("wire", 5), ("fields", 2), ("fields", 3)]
    ended_streams_df = gateway.ended_streams_table(spark, output).read()
    assert collect_sorted_tuples(ended_streams_df, "stream_id", "broken_seq") == [
        (1, 2)
    ]


def test_status_counters_are_corrected_by_very_late_rows(spark, run, tmp_path, output):
    ingestors_path = write_table(tmp_path, "ingestors", [(1, "small", 1, 2)])
    start = partial(metrics.start_status_counters, ingestors=ingestors_path)
    with failing_writes("status"):
        run(start, messages=[message(1, 0), message(2, 900 * HOUR)])
    run(start, messages=[message(3, 1), message(4, 2)])
    assert collect_sorted_tuples(metrics.status_table(spark, output).read()) == [
        (1, at(900 * HOUR), 1, 3, 1, 1)
    ]
    increments_df = metrics.increments_table(spark, output).read()
    assert collect_sorted_tuples(increments_df, "batch", "processed", "dropped") == [
        (0, 2, 0),
        (1, 1, 1),
    ]
    assert values(
        metrics.read_status_report(spark.read.parquet(ingestors_path), output), "line"
    ) == [
        "QUEUE 1/2 (50.0%) processed=3 dropped=1",
        "QUEUE 2/2 (100.0%) processed=2 dropped=1",
    ]


def test_gateway_metrics_count_each_request_once_including_late_data(
    spark, run, output
):
    start = partial(metrics.start_gateway_metrics, window_seconds=120)
    with failing_writes("gateway_metrics"):
        run(start, requests=[request(1, 0)])
    with crash_after_writing("gateway_metrics"):
        run(start, requests=[])
    run(start, requests=[request(3, 2 * HOUR, gateway=2)])
    run(start, requests=[request(2, 60)])
    metrics_df = (
        metrics.gateway_metrics_table(spark, output).read().filter("gateway_id = 1")
    )
    expected = [(at(-60), 1, 0), (at(0), 2, 1), (at(60), 1, 1)]
    assert (
        collect_sorted_tuples(metrics_df, "window_start", "requests", "slow")
        == expected
    )


def test_sessions_are_independent_of_simultaneous_action_order(spark, run, output):
    def run_batch(*actions):
        rows = [
            (subscriber, 1, at(second), action)
            for subscriber, second, action in actions
        ]
        run(sessions.start_subscriber_sessions, actions=rows)
        return collect_sorted_tuples(
            sessions.read_sessions(spark, output), "subscriber_id", "end_at", "state"
        )

    initial_sessions = run_batch(
        (1, 0, "register"), (2, 60, "unregister"), (3, 30, "register")
    )
    assert initial_sessions == [(1, at(60), "timeout"), (3, None, "open")]
    run_batch((1, 60, "unregister"), (2, 60, "register"), (3, 89, "pong"))
    assert run_batch((1, 100, "register"), (4, 149, None)) == [
        (1, at(60), "unregister"),
        (2, at(60), "unregister"),
        (3, at(149), "timeout"),
    ]


def test_duplicates_extend_dedup_window_and_expired_state_is_evicted(
    spark, run, output
):
    run(matching.start_dedup, messages=[message(1, 0), message(2, 600)])
    assert count_state_rows(spark, output, "recent_readings")
    second_batch = [
        message(3, 1200),
        message(4, 1801),
        message(5, 9000, payload("other")),
    ]
    run(matching.start_dedup, messages=second_batch)
    assert values(matching.unique_readings_table(spark, output).read(), "seq") == [
        1,
        4,
        5,
    ]
    assert count_state_rows(spark, output, "recent_readings") == 1


def test_request_is_buffered_until_message_stream_catches_up(spark, run, output):
    start = matching.start_hop_latency
    hops_table = matching.hops_table(spark, output)
    requests = [request(1, 55), request(2, 65), request(3, 66), request(4, 80)]
    early_messages = [message(1, 1), message(2, 55), message(3, 56, payload("other"))]
    run(start, Pacing(more_to_come=True), messages=early_messages, requests=requests)
    assert values(hops_table.read(), "request_seq") == [1]
    assert count_state_rows(spark, output, "recent_messages") == 1
    run(start, messages=[message(4, 79)], requests=[])
    expected = [(1, 2, 0), (2, 2, 10_000_000), (3, None, None), (4, 4, 1_000_000)]
    assert (
        collect_sorted_tuples(hops_table.read(), "request_seq", "message_seq", "hop_us")
        == expected
    )


def test_wait_for_lagging_source_is_bounded_by_max_wait(spark, run, output):
    requests = [request(1, 0), request(2, 31)]
    pacing = Pacing(more_to_come=True, max_wait_seconds=30)
    run(
        matching.start_hop_latency, pacing, messages=[message(1, -9)], requests=requests
    )
    assert values(matching.hops_table(spark, output).read(), "request_seq") == [1]


def test_closed_hourly_window_is_immutable(spark, run, output):
    run(hourly.start_close_hours, readings=[make_reading(1, 0, 1.0)])
    on_time = make_reading(2, 10, 3.0, delay=5389)
    too_late = make_reading(3, 10, 50.0, delay=5390)
    run(hourly.start_close_hours, readings=[make_reading(1, 0, 1.0), on_time, too_late])
    run(hourly.start_close_hours, readings=[too_late, make_reading(4, 20, 60.0)])
    assert collect_sorted_tuples(hourly.read_hourly_stats(spark, output)) == [
        ("s", at(0), 2, 2, 2.0, 1.0, 3.0)
    ]
    assert values(hourly.late_readings_table(spark, output).read(), "reading_id") == [
        3,
        4,
    ]


def test_silence_alert_fires_before_sensor_resumes_reporting(spark, run, output):
    def run_batch(*new_readings):
        run(alerts.start_silence_alerts, readings=new_readings)
        return collect_sorted_tuples(
            alerts.read_silence_alerts(spark, output), "sensor", "alert_at", "back_at"
        )

    assert (
        run_batch(make_reading(1, 0, None), make_reading(2, 3 * HOUR, 1.0, sensor=None))
        == []
    )
    assert run_batch(make_reading(3, 4 * HOUR, 1.0, sensor=None)) == [
        ("s", at(3 * HOUR), None)
    ]
    assert run_batch() == [("s", at(3 * HOUR), None)]
    assert run_batch(make_reading(4, 5 * HOUR, 1.0)) == [
        ("s", at(3 * HOUR), at(5 * HOUR))
    ]


def test_open_range_alert_persists_across_restarts(spark, run, output):
    def run_batch(*id_value_pairs):
        run(
            alerts.start_range_alerts,
            readings=[make_reading(n, n, v) for n, v in id_value_pairs],
        )
        alerts_df = alerts.read_range_alerts(spark, output)
        return collect_sorted_tuples(
            alerts_df, "reading_id", "side", "cleared_at", "readings"
        )

    assert run_batch((1, 10.0), (2, 30.0), (3, 29.5)) == [(2, "high", None, 2)]
    assert run_batch((3, 29.5), (4, 5.0)) == [(2, "high", None, 3)]
    assert run_batch((5, 29.0), (6, 9.9)) == [
        (2, "high", at(5), 3),
        (6, "low", None, 1),
    ]


def test_topic_summary_persists_across_restarts(spark, run, output):
    for topics in (["a", "b"], ["a"]):
        run(
            heavy_topics.start_heavy_topics,
            messages=[message(0, 0, topic=t) for t in topics],
        )
    summary_df = heavy_topics.topic_summary_table(spark, output).read()
    assert collect_sorted_tuples(heavy_topics.heavy_topics(summary_df)) == [
        ("a", 2, 3),
        ("b", 1, 3),
    ]
