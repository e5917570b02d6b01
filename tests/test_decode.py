import math
import random
import time

import pytest

from gaugeway import (
    RelaySettings,
    decode_readings,
    fill_defaults,
    filter_topic,
    split_invalid,
)
from gaugeway.operators.routing import route_messages
from gaugeway.reports.payloads import payload_field_census
from tests.support import naive
from tests.support.cases import ALL_PAYLOADS, INVALID_PAYLOADS, VALID_PAYLOADS
from tests.support.tables import frame, message, payload, collect_sorted_tuples, values

TOPICS = [
    "sensors",
    "sensors/",
    "sensors/a",
    "sensors/a/b",
    "sensorsX/a",
    "Sensors/a",
    "/sensors",
]
TOPICS += ["$SYS/a", "a.b/\n", "axb/c", ""]
MATCHES = {
    "sensors/#": ["sensors", "sensors/", "sensors/a", "sensors/a/b"],
    "sensors/+": ["sensors/", "sensors/a"],
    "sensors/a": ["sensors/a"],
    "+/a/#": ["Sensors/a", "sensors/a", "sensors/a/b", "sensorsX/a"],
    "+": ["", "sensors"],
    "a.b/+": ["a.b/\n"],
    "$SYS/#": ["$SYS/a"],
    "/#": ["", "/sensors"],
    "#": sorted(set(TOPICS) - {"$SYS/a"}),
}


def make_messages_df(spark, payloads):
    return frame(
        spark,
        "broker_messages",
        [message(n, 0, body) for n, body in enumerate(payloads)],
    )


def decode(spark, payloads):
    decoded_df = fill_defaults(decode_readings(make_messages_df(spark, payloads)))
    records = collect_sorted_tuples(decoded_df, "seq", "error", *naive.FIELDS)
    return [error or tuple(fields) for _, error, *fields in records]


@pytest.fixture(scope="module")
def topic_log(spark):
    return frame(
        spark, "broker_messages", [message(0, 0, topic=topic) for topic in TOPICS]
    )


@pytest.mark.parametrize("pattern", MATCHES)
def test_filter_topic_keeps_matching_topics(topic_log, pattern):
    assert values(filter_topic(topic_log, pattern), "topic") == MATCHES[pattern]


def test_routing_matches_individual_topic_filters(spark, topic_log):
    filters_df = frame(
        spark, "topic_filters", [(n, p, p) for n, p in enumerate(MATCHES)]
    )
    expected = sorted(
        (pattern, topic) for pattern in MATCHES for topic in MATCHES[pattern]
    )
    assert (
        collect_sorted_tuples(
            route_messages(topic_log, filters_df), "consumer", "topic"
        )
        == expected
    )


@pytest.mark.parametrize("pattern", ["", "##", "a/#/b", "a#", "a/+b", "a/# "])
def test_rejects_malformed_topic_patterns(topic_log, pattern):
    with pytest.raises(ValueError, match="ill-formed"):
        filter_topic(topic_log, pattern)
    with pytest.raises(ValueError, match="ill-formed"):
        RelaySettings(topic_pattern=pattern)


def test_fields_keep_full_precision(spark):
    precise = payload(
        "sensor-D", 25.060459624734243, "2024-01-01T02:00:07.123456789+02:00"
    )
    pre_epoch = payload(timestamp="1969-12-31T23:59:59.5Z")
    assert decode(spark, [precise, pre_epoch, b"{}"]) == [
        ("sensor-D", 25.060459624734243, 1704067207, 123456789),
        ("s", 1.0, -1, 500000000),
        ("", 0.0, -62135596800, 0),
    ]


def test_negative_zero_keeps_its_sign(spark):
    actual = decode(spark, [b'{"value":-0}', b'{"v\\u0061lue":-0}'])
    assert [math.copysign(1, value) for _, value, _, _ in actual] == [-1, -1]


def test_decodes_valid_edge_case_payloads(spark):
    actual = decode(spark, VALID_PAYLOADS)
    assert all(isinstance(fields, tuple) for fields in actual)
    assert actual == [naive.decode_payload(body) for body in VALID_PAYLOADS]


@pytest.mark.parametrize("error", INVALID_PAYLOADS)
def test_invalid_payloads_return_expected_error_code(spark, error):
    assert set(decode(spark, INVALID_PAYLOADS[error])) == {error}


def test_accepts_only_valid_calendar_dates(spark):
    years = [0, 1, 4, 100, 400, 1582, 1900, 2000, 2023, 2024, 2096, 9999]
    dates = [
        f"{y:04d}-{m:02d}-{d:02d}" for y in years for m in range(14) for d in range(33)
    ]
    payloads = [payload(timestamp=f"{day}T12:30:15-03:30") for day in dates]
    assert decode(spark, payloads) == [naive.decode_payload(body) for body in payloads]


def test_decoding_matches_reference_parser_on_fuzzed_payloads(spark):
    # The payloads are deliberately corrupted for this test.
    rng, payloads = random.Random(7), []
    fragments = [bytes([byte]) for byte in b'{}[]",:\\ \n0129.eE-+uZ\x00\xc3\xff']
    fragments += [
        b"",
        b"",
        b"null",
        b'"value":',
        b'"sensor":',
        b"[]",
        b"{}",
        b"\\u00",
        b"\\ud800",
    ]
    while len(payloads) < 30_000:
        body = rng.choice(ALL_PAYLOADS) or payload()
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(body) + 1)
            body = body[:pos] + rng.choice(fragments) + body[pos + rng.randrange(2) :]
        payloads.append(body)
    results = zip(payloads, decode(spark, payloads), strict=True)
    assert [
        (body, actual)
        for body, actual in results
        if actual != naive.decode_payload(body)
    ] == []


def test_large_payloads_are_not_truncated(spark):
    long_name = 'é"\\' * 100_000
    wide_payload = b"{" + b'"x":[1,{"y":[]}],' * 20_000 + b'"value":2}'
    actual = decode(
        spark,
        [
            payload(long_name),
            payload(long_name)[:-50],
            wide_payload,
            wide_payload + b"}",
        ],
    )
    assert actual[0][0] == long_name
    assert actual[1:] == [
        "malformed_json",
        ("", 2.0, naive.UNSET_SECONDS, 0),
        "malformed_json",
    ]


def make_nested_payload(depth):
    return b'{"value":2,"x":' + b'[0,{"k":' * depth + b"1" + b"}]" * depth + b"}"


def test_nesting_depth_is_unlimited(spark):
    valid = [make_nested_payload(1001), make_nested_payload(10_000)]
    malformed = [
        make_nested_payload(5000)[:-2] + b"}",
        make_nested_payload(5000).replace(b"1}]", b"1]}"),
    ]
    assert (
        decode(spark, valid + malformed)
        == [("", 2.0, naive.UNSET_SECONDS, 0)] * 2 + ["malformed_json"] * 2
    )
    field_counts_df = payload_field_census(make_messages_df(spark, valid + malformed))
    expected = [("value", "number", 2), ("x", "array", 2)]
    assert (
        collect_sorted_tuples(field_counts_df, "member_name", "json_type", "messages")
        == expected
    )


def test_decode_time_is_not_quadratic_in_nesting_depth(spark):
    def time_decode(payloads):
        start_time = time.perf_counter()
        decode(spark, payloads)
        return time.perf_counter() - start_time

    shallow_payload = b"[" + b",".join([make_nested_payload(10)] * 3000) + b"]"
    assert 10 * time_decode([shallow_payload]) > time_decode(
        [make_nested_payload(30_000)]
    )


def test_decoding_matches_reference_parser_on_fuzzed_nesting(spark):
    rng = random.Random(5)
    fragments = [b"[", b"]", b"{", b"}", b",", b'"k":', b"1", b'"],"', b" "]

    def generate_tokens(depth):
        kind = rng.randrange(3) if depth else 0
        count = rng.randrange(4) if kind else 0
        items = [
            [b'"k":'] * (kind - 1) + generate_tokens(depth - 1) for _ in range(count)
        ]
        inner = [token for item in items for token in (b",", *item)][1:]
        return [
            [rng.choice([b"1", b'"],"'])],
            [b"[", *inner, b"]"],
            [b"{", *inner, b"}"],
        ][kind]

    payloads = []
    for _ in range(20_000):
        tokens = [b"{", b'"x":', *generate_tokens(4), b",", b'"value":', b"3", b"}"]
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(tokens) + 1)
            tokens[pos : pos + rng.randrange(2)] = rng.sample(
                fragments, rng.randrange(2)
            )
        payloads.append(b"".join(tokens))
    results = zip(payloads, decode(spark, payloads), strict=True)
    assert [
        (body, actual)
        for body, actual in results
        if actual != naive.decode_payload(body)
    ] == []


def test_split_invalid_separates_rejected_rows_with_raw_payload(spark):
    valid_df, rejected_df = split_invalid(
        decode_readings(make_messages_df(spark, [payload(), b"\xff", None]))
    )
    assert collect_sorted_tuples(valid_df, "seq", "sensor") == [(0, "s")]
    assert collect_sorted_tuples(rejected_df, "seq", "payload") == [
        (1, b"\xff"),
        (2, None),
    ]
