"""Tests that the hop lookup splits only hot content keys, without changing the matches."""

import pytest

from gaugeway import Pacing
from gaugeway.operators.skew import is_hot_bucket, key_hash_bucket
from gaugeway.streaming.matching import hops_table, start_hop_latency
from tests.support.reads import count_rows_read
from tests.support.tables import (
    append_file,
    message,
    payload,
    request,
    collect_sorted_tuples,
    values,
)

ROWS = 2000


@pytest.fixture
def hops(spark, tmp_path):
    """Provide a function that runs one batch and returns its hops and the number of rows read."""

    def run_batch(messages, requests):
        append_file(tmp_path / "messages", "broker_messages", messages)
        append_file(tmp_path / "requests", "gateway_requests", requests)
        paths = {
            n: f"{tmp_path}/{n}"
            for n in ("messages", "requests", "output", "checkpoint")
        }
        pacing = Pacing(bytes_per_batch=0)
        rows_read = count_rows_read(
            spark, lambda: start_hop_latency(spark, **paths, pacing=pacing).wait()
        )
        hops_df = hops_table(spark, paths["output"]).read()
        return (
            collect_sorted_tuples(hops_df, "request_seq", "message_seq", "hop_us"),
            rows_read,
        )

    return run_batch


def test_non_skewed_keys_are_matched_in_one_pass(hops):
    messages = [message(n, n, payload(value=n)) for n in range(ROWS)]
    actual, rows_read = hops(
        messages, [request(n, n + 1, value=float(n)) for n in range(ROWS)]
    )
    assert actual == [(n, n, 1_000_000) for n in range(ROWS)]
    # The job scans both logs, then the batch for counting and for matching, and finally the
    # batch's messages to retain the latest ones.
    assert 2 * ROWS <= rows_read < 4 * 2 * ROWS


def test_handles_hot_duplicate_and_null_keys_in_one_batch(hops):
    hot_messages = [message(n, 20 * n) for n in range(50)]
    edge_case_messages = [
        *[message(50, 1, payload("", -0.0))] * 2,
        message(51, 1, None),
    ]
    hot_requests = [request(n, n) for n in range(1000)]
    edge_case_requests = [
        *[request(1000, 2, sensor=None, value=None)] * 2,
        request(1001, 2, taken=None),
    ]
    actual, _ = hops(
        hot_messages + edge_case_messages, hot_requests + edge_case_requests
    )
    expected_hops = [
        (n // 20, n % 20 * 1_000_000) if n % 20 <= 10 else (None, None)
        for n in range(1000)
    ]
    assert actual[:1000] == [(n, *hop) for n, hop in enumerate(expected_hops)]
    assert actual[1000:] == [
        (1000, 50, 1_000_000),
        (1000, 50, 1_000_000),
        (1001, None, None),
    ]


@pytest.mark.parametrize("rows", [0, 50_000])
def test_detects_hot_key_with_few_false_positives(spark, rows):
    keys_df = spark.range(rows).selectExpr("if(id % 5 = 0, NULL, id) AS key")
    bucket = key_hash_bucket(keys_df, ["key"])
    hot_keys = values(
        keys_df.filter(is_hot_bucket(bucket, keys_df.groupBy(bucket).count())), "key"
    )
    assert hot_keys.count(None) == rows // 5
    assert len(hot_keys) <= rows // 4
