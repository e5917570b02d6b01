"""Tests for idempotency and failure recovery of stored tables and their batch jobs."""

import os
import shutil
from contextlib import contextmanager, nullcontext
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from gaugeway import (
    backfill_relay,
    forward_readings,
    read_feed,
    read_messages,
    valid_readings,
)
from gaugeway.jobs import (
    archive,
    compression,
    forwarding,
    protobuf_files,
    retraction,
    rollups,
    route_history,
)
from gaugeway.jobs import message_log as log_jobs
from gaugeway.jobs.backfill import message_outcomes_table
from gaugeway.reports import service_logs
from gaugeway.sources import outputs
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming import state
from tests.support.failures import failing_writes
from tests.support.tables import (
    at,
    frame,
    message,
    payload,
    make_reading,
    request,
    collect_sorted_tuples,
    values,
    write_table,
)

DAY = 86_400


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def test_append_is_idempotent_per_batch_id(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    for stream, batch_number, row_id in [
        ("a", 0, 0),
        ("a", 1, 1),
        ("a", 1, 9),
        ("b", 0, 2),
    ]:
        table.append(spark.range(row_id, row_id + 1), BatchId(stream, batch_number))
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(output), "id")
        == [0, 1, 2]
    )


def test_retried_batch_reads_prior_state(spark, output):
    table = state.StateTable(spark, output, "id bigint")
    for batch_number, row_count in [(0, 1), (5, 2), (5, 9)]:
        table.replace(spark.range(row_count), BatchId("a", batch_number))
    assert [table.read_before(BatchId("a", n)).count() for n in (0, 1, 5, 6)] == [
        0,
        1,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.read_before(BatchId("b", 0))


def test_failed_replace_leaves_table_readable(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('boom'), id) AS id")
        )
    assert values(table.read(), "id") == [0, 1]


def test_compaction_preserves_rows_and_committed_batch_ids(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    table.append(spark.range(20), BatchId("a", 0))
    table.compact(rows_per_file=10)
    table.append(spark.range(20), BatchId("a", 0))
    assert values(table.read(), "id") == list(range(20))
    assert len(table.read().inputFiles()) == 2


def test_table_instance_deletes_only_versions_it_wrote(spark, output, monkeypatch):
    monkeypatch.setattr(state, "GRACE_BATCHES", 1)
    state.StateTable(spark, output, "id bigint").replace(
        spark.range(1), BatchId("a", 0)
    )
    table = state.StateTable(spark, output, "id bigint")
    for batch_number in (1, 2, 3):
        table.replace(spark.range(batch_number), BatchId("a", batch_number))
    assert [name[-3] for name in sorted(os.listdir(output)) if "=" in name] == [
        "0",
        "2",
        "3",
    ]
    assert table.read().count() == 3


@pytest.mark.parametrize("payload_column", ["'text' AS payload", "1 AS other"])
@pytest.mark.parametrize("streaming", [False, True])
def test_read_rejects_missing_column_or_type_mismatch(
    spark, output, payload_column, streaming
):
    messages_df = frame(spark, "broker_messages", [message(1, 0)])
    messages_df.selectExpr("* EXCEPT (payload)", payload_column).write.parquet(output)
    with pytest.raises(ValueError, match="payload must be binary"):
        read_messages(spark, output, streaming)


def test_backfill_overwrites_outputs_after_failure(spark, tmp_path, output):
    messages = [message(1, 2), message(2, 1), message(3, 3, b"{")]
    inputs = {
        "messages": write_table(tmp_path, "broker_messages", messages),
        "ingestors": write_table(tmp_path, "ingestors", [(1, "only", 4, None)]),
        "actions": write_table(
            tmp_path, "subscriber_actions", [(7, 4, at(0), "register")]
        ),
    }
    with failing_writes("outcomes"):
        backfill_relay(spark, **inputs, output=output)
    backfill_relay(spark, **inputs, output=output)
    assert [row.seq for row in read_feed(spark, output, 4, 7).collect()] == [2, 1]
    assert values(outputs.quarantine_table(spark, output).read(), "seq") == [3]
    assert values(message_outcomes_table(spark, output).read(), "deliveries") == [
        0,
        1,
        1,
    ]


def test_archive_deduplicates_overlapping_loads_and_resumes_after_failure(
    spark, output
):
    messages = [message(1, 0), message(2, 5, b"{"), message(3, DAY), message(4, 9)]
    with failing_writes("quarantine"):
        archive.archive_readings(frame(spark, "broker_messages", messages[:3]), output)
    archive.archive_readings(frame(spark, "broker_messages", messages[1:]), output)
    readings_df = outputs.readings_table(spark, output).read()
    assert values(readings_df, "seq") == [1, 3, 4]
    assert values(readings_df.filter("arrival_date = '2024-02-26'"), "seq") == [1, 4]
    assert values(outputs.quarantine_table(spark, output).read(), "seq") == [2]


def test_quarantine_replay_moves_repaired_rows_exactly_once(spark, output):
    bodies = [payload(value="2.5", timestamp=7), payload(value="high"), b"{"]
    messages_df = frame(
        spark, "broker_messages", [message(n, 0, body) for n, body in enumerate(bodies)]
    )
    archive.archive_readings(messages_df, output)
    with failing_writes("quarantine"):
        archive.replay_quarantine(spark, output=output)
    archive.replay_quarantine(spark, output=output)
    archive.archive_readings(messages_df, output)
    readings_df = outputs.readings_table(spark, output).read()
    assert collect_sorted_tuples(
        readings_df, "seq", "first_error", "value", "seconds"
    ) == [(0, "bad_value", 2.5, 7)]
    quarantined_df = outputs.quarantine_table(spark, output).read()
    assert collect_sorted_tuples(quarantined_df, "seq", "error") == [
        (1, "bad_value"),
        (2, "malformed_json"),
    ]


def test_upsert_does_not_overwrite_newer_reading_with_late_arrival(spark, output):
    for batch in (
        [make_reading(1, 50, 5.0)],
        [make_reading(2, 10, 1.0), make_reading(3, 0, 7.0, sensor="")],
    ):
        rollups.upsert_latest_readings(frame(spark, "sensor_readings", batch), output)
    latest_df = rollups.latest_readings_table(spark, output).read()
    expected = [("", 7.0, at(0)), ("s", 5.0, at(10))]
    assert (
        collect_sorted_tuples(latest_df, "sensor", "value", "first_taken_at")
        == expected
    )


def test_rollup_counts_each_reading_once_across_overlaps_and_failures(spark, output):
    readings = [
        make_reading(1, 0, 1.0),
        make_reading(2, DAY, 9.0),
        make_reading(3, 60, 2.0, delay=2 * DAY),
    ]
    overlapping_df = frame(
        spark, "sensor_readings", [readings[0], readings[2], readings[2]]
    )
    rollups.merge_hourly_rollup(frame(spark, "sensor_readings", readings[:2]), output)
    with failing_writes("hourly_rollup"):
        rollups.merge_hourly_rollup(overlapping_df, output)
    rollups.merge_hourly_rollup(overlapping_df, output)
    rollup_df = rollups.read_hourly_rollup(spark, output)
    expected = [(at(0), 2, 1.5), (at(DAY), 1, 9.0)]
    assert (
        collect_sorted_tuples(rollup_df, "hour_start", "readings", "mean_value")
        == expected
    )


def test_extreme_clock_skew_does_not_create_extra_rollup_partitions(spark, output):
    skewed_readings = [make_reading(n, n * 512 * DAY, 1.0) for n in range(40)]
    rollups.merge_hourly_rollup(
        frame(spark, "sensor_readings", skewed_readings), output
    )
    rollup_df = rollups.read_hourly_rollup(spark, output)
    assert (rollup_df.count(), len(rollup_df.inputFiles())) == (40, 1)


def test_reversed_verdict_restores_retracted_readings(spark, output):
    def apply_verdicts(*verdicts):
        batch = [
            (inspection_id, "s", date(2024, 2, 26), faulty)
            for inspection_id, faulty in verdicts
        ]
        retraction.apply_verdicts(frame(spark, "sensor_inspections", batch), output)
        return collect_sorted_tuples(
            retraction.read_daily_statistics(spark, output), "withdrawn", "mean_value"
        )

    readings = [
        make_reading(1, 0, 9.0),
        make_reading(2, 0, 1.0, "other"),
        make_reading(3, DAY, 4.0),
    ]
    for _ in range(2):
        retraction.store_readings(frame(spark, "sensor_readings", readings), output)
    with failing_writes("daily_statistics"):
        apply_verdicts((5, True))
    assert apply_verdicts((5, True), (6, None)) == [(0, 4.0), (1, 1.0)]
    assert values(retraction.read_retained_readings(spark, output), "reading_id") == [
        2,
        3,
    ]
    retracted_df = retraction.read_retracted_readings(spark, output)
    assert collect_sorted_tuples(retracted_df, "reading_id", "inspection_id") == [
        (1, 5)
    ]
    assert (
        apply_verdicts((7, False)) == apply_verdicts((5, True)) == [(0, 4.0), (0, 5.0)]
    )


def test_late_request_splits_route_history_interval(spark, output):
    def merge_requests(*requests):
        route_history.merge_route_history(
            frame(spark, "gateway_requests", requests), output
        )
        history_df = route_history.read_route_history(spark, output)
        return collect_sorted_tuples(
            history_df, "valid_from", "gateway_id", "valid_to", "requests"
        )

    initial_requests = [
        request(1, 0),
        request(2, 10),
        request(3, 30),
        request(4, 2 * DAY, gateway=2),
    ]
    initial_history = [(at(0), 1, at(2 * DAY), 3), (at(2 * DAY), 2, None, 1)]
    assert merge_requests(*initial_requests) == initial_history
    with failing_writes("route_history"):
        merge_requests(request(5, 20, gateway=3))
    assert merge_requests(initial_requests[1]) == initial_history
    assert merge_requests(request(5, 20, gateway=3), request(6, DAY, gateway=2)) == [
        (at(0), 1, at(20), 2),
        (at(20), 3, at(30), 1),
        (at(30), 1, at(DAY), 1),
        (at(DAY), 2, None, 2),
    ]


@pytest.mark.parametrize("busy_day", [1, 100])
def test_compression_keeps_changes_outside_dead_band_and_overwrites_output(
    spark, output, busy_day
):
    levels = [1.0, 1.5, 0.5, 1.75, 1.25, 9.0, 9.25]
    readings = [make_reading(n, n, level) for n, level in enumerate(levels)] + [
        make_reading(9, DAY, 9.0)
    ]
    readings_df = frame(spark, "sensor_readings", readings)
    for _ in range(2):
        compression.compress_readings(readings_df, output, busy_day=busy_day)
    compressed_df = compression.compressed_readings_table(spark, output).read()
    expected = [(0, 3, 0.5), (3, 2, 0.5), (5, 2, 0.25), (9, 1, 0.0)]
    assert (
        collect_sorted_tuples(compressed_df, "reading_id", "readings", "max_error")
        == expected
    )
    with pytest.raises(ValueError, match="dead_band"):
        compression.compress_readings(readings_df, output, dead_band=-1)


@pytest.fixture
def three_requests(spark):
    return valid_readings(
        frame(spark, "broker_messages", [message(t, t) for t in (10, 20, 30)])
    )


def test_requests_are_sent_once_and_failures_are_isolated(
    spark, three_requests, tmp_path
):
    received_path = tmp_path / "received.txt"

    @contextmanager
    def open_sender():
        def send(request):
            if request["seq"] == 20:
                raise ConnectionError("connection lost")
            file.write(f"{request['seq']} {request['sensor']}\n")

        with open(received_path, "a") as file:
            yield send

    forward_readings(three_requests, open_sender, str(tmp_path))
    outcomes_df = forwarding.send_outcomes_table(spark, str(tmp_path)).read()
    expected = [(10, True, None), (20, False, "connection lost"), (30, True, None)]
    assert collect_sorted_tuples(outcomes_df, "seq", "sent", "error") == expected
    assert sorted(received_path.read_text().splitlines()) == ["10 s", "30 s"]


def test_missing_sender_error_is_recorded_and_overwritten_on_replay(
    spark, three_requests, output
):
    outcomes_table = forwarding.send_outcomes_table(spark, output)
    forward_readings(three_requests, None, output, batch=1)
    forward_readings(three_requests, lambda: 1 / 0, output, batch=10)
    errors = set(values(outcomes_table.read(), "error"))
    assert errors == {"no sender", "cannot open sender: division by zero"}
    forward_readings(three_requests, lambda: nullcontext(len), output, batch=1)
    assert (
        collect_sorted_tuples(outcomes_table.read(), "batch", "sent")
        == [(1, True)] * 3 + [(10, False)] * 3
    )


def test_sender_close_error_does_not_change_sent_status(spark, three_requests, output):
    @contextmanager
    def open_sender():
        yield len
        raise ConnectionError("reset")

    forward_readings(three_requests.coalesce(1), open_sender, output)
    outcomes_df = forwarding.send_outcomes_table(spark, output).read()
    assert collect_sorted_tuples(outcomes_df, "sent", "close_error") == [
        (True, None),
        (True, None),
        (True, "reset"),
    ]


def test_retries_wait_for_link_recovery_and_skip_sent_rows(
    spark, three_requests, output
):
    forward_readings(
        three_requests.filter("seq = 10"), lambda: nullcontext(len), output, batch=0
    )
    forward_readings(three_requests.filter("seq > 10"), None, output, batch=1)
    intervals = [(at(20), at(22)), (at(22), at(25)), (at(29), None)]
    outages_df = frame(
        spark,
        "link_outages",
        [(n, 1, *interval, "down") for n, interval in enumerate(intervals)],
    )
    forwarding.retry_failed_sends(outages_df, output)
    outcomes_df = forwarding.send_outcomes_table(spark, output).read()
    expected = [(10, "sent", None), (20, "resent", at(25)), (30, "dead", None)]
    assert collect_sorted_tuples(outcomes_df, "seq", "status", "retry_at") == expected
    assert values(forwarding.dead_letters_table(spark, output).read(), "seq") == [30]


def test_load_quarantines_malformed_lines_and_skips_processed_files(spark, tmp_path):
    def make_line(seq, suffix=',"payload":"e30="}'):
        header = '"arrived_at":"2024-02-26T00:00:00.000001Z","ingestor_id":1,"topic":""'
        return f'{{"seq":{seq},{header}{suffix}'

    # These lines are deliberately malformed for the test.
    malformed_lines = [
        make_line(3, ""),
        make_line(4) + make_line(5),
        make_line('"x"'),
        make_line(6, ',"payload":"*"}'),
        "{}",
        "",
    ]
    locations = {
        name: f"{tmp_path}/{name}" for name in ("files", "log", "output", "checkpoint")
    }
    (tmp_path / "files").mkdir()
    for name, lines in {
        "a.jsonl": [make_line(1), *malformed_lines],
        "b.jsonl": [make_line(2, "}")],
    }.items():
        (tmp_path / "files" / name).write_text("\n".join(lines) + "\n")
        log_jobs.load_message_files(spark, **locations).wait()
    loaded = collect_sorted_tuples(
        read_messages(spark, locations["log"]), "seq", "arrived_at", "payload"
    )
    assert loaded == [(1, at(0.000001), b"{}"), (2, at(0.000001), None)]
    quarantined = collect_sorted_tuples(
        log_jobs.damaged_lines_table(spark, locations["output"]).read()
    )
    assert {os.path.basename(file) for file, _ in quarantined} == {"a.jsonl"}
    assert [text for _, text in quarantined] == sorted(malformed_lines)


@pytest.fixture
def fragmented_log(spark, output):
    log = outputs.message_log(spark, output)
    for start_seq in (0, 10):
        messages = [message(start_seq + day, day * DAY) for day in range(5)]
        outputs.publish_messages(frame(spark, "broker_messages", messages), log)
    return log


def consume_log(log, work_dir):
    """Start or resume a stream over ``log`` and return all ``seq`` values consumed so far."""
    checkpoint = f"{work_dir}/checkpoint"
    writer = read_messages(
        log.spark, log.path, streaming=True, checkpoint=checkpoint
    ).writeStream
    writer = writer.trigger(availableNow=True).option("checkpointLocation", checkpoint)
    writer.start(f"{work_dir}/followed").awaitTermination()
    return values(log.spark.read.parquet(f"{work_dir}/followed"), "seq")


def test_compaction_expires_old_days_for_batches_and_new_streams(
    spark, fragmented_log, tmp_path
):
    for _ in range(2):
        obsolete_dirs = log_jobs.compact_message_log(spark, log=fragmented_log.path)
    retained_seqs = [2, 3, 4, 12, 13, 14]
    assert (
        values(fragmented_log.read(), "seq")
        == consume_log(fragmented_log, tmp_path / "a")
        == retained_seqs
    )
    assert len(fragmented_log.read().inputFiles()) == 3
    for obsolete_dir in obsolete_dirs:
        shutil.rmtree(obsolete_dir)
        assert consume_log(fragmented_log, tmp_path / obsolete_dir[-1]) == retained_seqs
    assert values(spark.read.parquet(fragmented_log.path), "seq") == retained_seqs


@pytest.mark.parametrize("remove", [False, True])
def test_stream_resumed_across_compactions_reads_each_message_exactly_once(
    spark, fragmented_log, tmp_path, remove
):
    def publish(seq):
        published_seqs.append(seq)
        late_df = frame(spark, "broker_messages", [message(seq, 4 * DAY)])
        outputs.publish_messages(late_df, fragmented_log)

    published_seqs = consume_log(fragmented_log, tmp_path)
    for seq in (20, 30):
        publish(seq)
        for obsolete_dir in (
            log_jobs.compact_message_log(spark, log=fragmented_log.path) * remove
        ):
            shutil.rmtree(obsolete_dir)
        publish(seq + 1)
        assert consume_log(fragmented_log, tmp_path) == published_seqs


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, fragmented_log, monkeypatch
):
    original_writer = VersionedTable.writer
    monkeypatch.setattr(
        VersionedTable, "writer", lambda t, df, **_: original_writer(t, df.limit(5))
    )
    with pytest.raises(RuntimeError, match="row counts"):
        log_jobs.compact_message_log(spark, log=fragmented_log.path)
    assert fragmented_log.read().count() == 10


def test_publish_rejects_wildcard_null_and_empty_topics(spark, output):
    messages_df = frame(spark, "broker_messages", [message(1, 0)])
    log = outputs.message_log(spark, output)
    with pytest.raises(ValueError, match="cannot publish"):
        outputs.publish_messages(messages_df, log, "sensors/#")
    for topic_expr in ("concat(topic, '/#')", "nullif(topic, topic)", "left(topic, 0)"):
        with pytest.raises(PySparkException, match="cannot publish"):
            outputs.publish_messages(messages_df, log, expr(topic_expr))
    assert not log.exists()


def test_routing_partitions_by_filter_and_records_malformed_filters(spark, output):
    filters_df = frame(
        spark, "topic_filters", [(1, "a", "#"), (2, "b", "a#"), (3, "c", None)]
    )
    log_jobs.route_topic_filters(
        frame(spark, "broker_messages", [message(1, 0)]), filters_df, output
    )
    (file,) = log_jobs.routed_messages_table(spark, output).read().inputFiles()
    assert "/filter_id=1/" in file
    assert values(
        log_jobs.ill_formed_filters_table(spark, output).read(), "filter_id"
    ) == [2, 3]


def test_export_overwrites_previous_and_truncated_record_fails_validation(
    spark, tmp_path
):
    readings_df = frame(
        spark, "sensor_readings", [make_reading(n, n // 4 * DAY, 1.0) for n in range(6)]
    )
    protobuf_files.export_protobuf_files(readings_df.limit(1), str(tmp_path))
    protobuf_files.export_protobuf_files(
        readings_df.coalesce(1), str(tmp_path), file_bytes=42
    )
    files = list(tmp_path.glob("*/version=*1/queued_date=*/*"))
    assert [file.stat().st_size for file in files] == [42, 42, 42]
    summary_df = protobuf_files.summarize_export(spark, str(tmp_path))
    expected = [(date(2024, 2, 26), 4, 84), (date(2024, 2, 27), 2, 42)]
    assert (
        collect_sorted_tuples(summary_df, "queued_date", "records", "file_bytes")
        == expected
    )

    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PySparkException, match="cut record"):
        protobuf_files.summarize_export(spark, str(tmp_path)).collect()


def test_truncated_status_lines_are_quarantined(spark, output):
    entries = [
        "QUEUE 1/2 (50.0%) processed=1 dropped=0",
        "QUEUE 1/2 (50",
        "queue",
        None,
    ]
    logs_df = frame(
        spark, "service_logs", [(n, 1, at(n), entry) for n, entry in enumerate(entries)]
    )
    service_logs.quarantine_status_lines(logs_df.union(logs_df), output)
    assert values(
        service_logs.malformed_status_table(spark, output).read(), "log_id"
    ) == [1]
