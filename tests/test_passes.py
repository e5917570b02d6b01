"""Tests that streaming jobs limit scans per batch and that optimizations preserve results."""

from contextlib import nullcontext
from functools import partial

import pytest
from pyspark.sql.functions import struct, to_json

from gaugeway import Pacing, RelaySettings, read_feed, start_forwarder, start_gateway
from gaugeway.operators.quota import GATEWAY_WINDOW_KEYS, shed_hub_load, with_window
from gaugeway.sources.outputs import quarantine_table
from gaugeway.streaming.forwarder import outcomes_table
from gaugeway.streaming.ingestion import read_counters
from gaugeway.streaming.state import PeriodState
from tests.support.reads import count_rows_read
from tests.support.tables import (
    append_file,
    at,
    message,
    request,
    collect_sorted_tuples,
    values,
    write_table,
)

ROWS = 2000


@pytest.fixture
def locations(tmp_path):
    return {name: f"{tmp_path}/{name}" for name in ("output", "checkpoint")}


@pytest.fixture
def gateway(spark, tmp_path, locations):
    """Return a function that appends requests to the log and runs a single-subscriber gateway."""
    actions_path = write_table(
        tmp_path, "subscriber_actions", [(1, 1, at(0), "register")]
    )

    def run(requests, capacity, pacing=Pacing(bytes_per_batch=0)):
        append_file(tmp_path / "requests", "gateway_requests", requests)
        inputs = {"requests": f"{tmp_path}/requests", "actions": actions_path}
        settings = RelaySettings(hub_capacity=capacity)
        start_gateway(
            spark, **inputs, **locations, settings=settings, pacing=pacing
        ).wait()

    return run


def test_gateway_limits_scans_of_overloaded_batch(spark, gateway, locations):
    requests = [request(n, n // 101 * 5) for n in range(ROWS)]
    rows_read = count_rows_read(
        spark, partial(gateway, requests, 100, Pacing(more_to_come=True))
    )
    expected = [
        n for n in range(ROWS // 101 * 101) if n % 101 < 100 and n // 101 * 5 < 60
    ]
    assert values(read_feed(spark, locations["output"], 1, 1), "seq") == expected
    # One scan of the log, three of the batch (defer, count, rank) and two of the admitted rows
    # (plan, deliver).
    assert ROWS <= rows_read < 6.5 * ROWS


def test_gateway_counts_admitted_requests_across_quota_changes(
    spark, gateway, locations
):
    gateway(
        [request(1, 1), request(1, 1), request(2, 1), request(3, 1), request(4, 6)], 3
    )
    gateway([request(5, 2), request(6, 7), request(7, 7, gateway=None)], 1)
    gateway([request(8, 3), request(9, 3), request(10, 8)], 4)
    feed = read_feed(spark, locations["output"], 1, 1).collect()
    assert [row.seq for row in feed] == [1, 1, 2, 4, 8, 10]
    schema = "subscriber_id bigint, window_start timestamp, delivered bigint"
    windows = PeriodState(
        spark, f"{locations['output']}/state/hub_windows", schema, "window_start"
    )
    hub_counts_df = windows.read().filter("subscriber_id IS NULL")
    assert collect_sorted_tuples(hub_counts_df, "window_start", "delivered") == [
        (at(0), 4),
        (at(5), 2),
    ]


@pytest.mark.parametrize("rows", [0, 1200])
def test_optimized_hub_load_shedding_matches_baseline(spark, rows):
    # Covers duplicates, null keys, a burst, mild overloads, a window within quota and a window
    # whose quota is partly used.
    requests_df = spark.range(rows).selectExpr(
        "id div 2 AS seq",
        "if(seq % 50 = 1, NULL, if(seq < 400, 0, seq % 3)) AS gateway_id",
        "if(seq % 50 = 2, NULL, timestamp_seconds(if(seq < 400, 0, seq div 4))) AS arrived_at",
    )
    usage_df = spark.sql(
        "SELECT 0L AS gateway_id, timestamp_seconds(100) AS window_start, 2L AS used"
    )
    settings = RelaySettings(hub_capacity=3)
    counts_df = with_window(requests_df, settings).groupBy(GATEWAY_WINDOW_KEYS).count()
    optimized_df = shed_hub_load(
        requests_df, settings, usage_df, counts=counts_df, uses_slots=True
    )
    baseline_df = shed_hub_load(requests_df, settings, usage_df)
    row_json = to_json(struct(*baseline_df.columns)).alias("row")
    assert collect_sorted_tuples(
        optimized_df.select(row_json)
    ) == collect_sorted_tuples(baseline_df.select(row_json))


@pytest.fixture
def forwarder(spark, tmp_path, locations):
    """Return a function that appends messages to the log and runs the forwarder.

    The quota per window is two messages for ingestor 1 and one for any other ingestor.
    """
    ingestors_path = write_table(tmp_path, "ingestors", [(1, "i", 1, 2)])

    def run(messages):
        append_file(tmp_path / "messages", "broker_messages", messages)
        inputs = {
            "messages": f"{tmp_path}/messages",
            "ingestors": ingestors_path,
            **locations,
        }
        settings = RelaySettings(queue_capacity=1)
        job = start_forwarder(
            spark, lambda *_: nullcontext(len), **inputs, settings=settings
        )
        job.wait()

    return run


def test_forwarder_limits_scans_of_overloaded_batch(spark, forwarder, locations):
    # The malformed payload is synthetic test data.
    messages = [*(message(n, n // 4 * 5) for n in range(ROWS)), message(ROWS, 0, b"{")]
    rows_read = count_rows_read(spark, partial(forwarder, messages))
    outcomes_df = outcomes_table(spark, locations["output"]).read()
    assert collect_sorted_tuples(outcomes_df, "seq", "outcome") == [
        (n, "sent") for n in range(ROWS) if n % 4 < 2
    ]
    # One scan of the log and four of the batch (count, quarantine, send windows within quota,
    # rank overloaded windows).
    assert ROWS <= rows_read < 5.5 * ROWS


def test_forwarder_counters_handle_edge_case_rows_and_empty_batches(
    spark, forwarder, locations
):
    null_key_messages = [message(3, 1, ingestor=None), message(4, 1, ingestor=None)]
    forwarder(
        [
            message(1, 0),
            message(1, 0),
            message(2, 1),
            *null_key_messages,
            message(5, 9000, None),
        ]
    )
    forwarder([])
    forwarder([message(6, 2), message(7, 5)])
    output = locations["output"]
    assert values(outcomes_table(spark, output).read(), "seq") == [1, 1, 3, 4, 7]
    assert values(quarantine_table(spark, output).read(), "seq") == [5]
    assert collect_sorted_tuples(read_counters(spark, output)) == [
        (None, 1, 1),
        (1, 3, 2),
    ]
