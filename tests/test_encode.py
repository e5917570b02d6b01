import math
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest

from gaugeway import (
    decode_frames,
    decode_protobuf,
    decode_readings,
    encode_frames,
    encode_protobuf,
    encode_readings,
)
from gaugeway.functions.protobuf import double_bits
from gaugeway.jobs.frame_files import read_frame_files, write_frame_files
from gaugeway.sources.schemas import READING_SCHEMA
from tests.support import naive
from tests.support.cases import MALFORMED_BODIES, VALID_BODIES
from tests.support.tables import parse_json_pairs, collect_sorted_tuples, values


def requests(spark, records):
    return spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(records)], f"seq long, {READING_SCHEMA}"
    )


def decode_bodies(spark, bodies):
    bodies_df = spark.createDataFrame(enumerate(bodies), "seq long, body binary")
    records = collect_sorted_tuples(
        decode_protobuf(bodies_df), "seq", "error", *naive.FIELDS
    )
    return [None if error else tuple(fields) for _, error, *fields in records]


@pytest.fixture(scope="module")
def random_fields():
    rng, records = random.Random(3), []
    while len(records) < 2000:
        sensor = "".join(
            rng.choices('a "\\\t\n\r\x00é 🌡', k=rng.choice([0, 3, 70, 200]))
        )
        (value,) = struct.unpack("d", rng.randbytes(8))
        seconds = rng.choice(
            [0, -1, 127, 128, rng.randrange(naive.UNSET_SECONDS, 253402300800)]
        )
        nanos = rng.choice([0, 1, 500_000_000, rng.randrange(10**9)])
        if math.isfinite(value):
            records.append(
                (sensor, rng.choice([value, value, 0.0, 5e-324]), seconds, nanos)
            )
    return [*records, ("x" * 20_000, 1.0, 0, 0)]


def test_known_encodings(spark):
    requests_df = requests(
        spark,
        [("sensor-A", 42.0, 1704067200, 0), ("s1", 0.0, 0, 0), ("", -0.0, None, None)],
    )
    actual = collect_sorted_tuples(
        encode_frames(encode_protobuf(requests_df)), "seq", "body", "frame"
    )
    assert [body.hex() for _, body, _ in actual] == [
        "0a0873656e736f722d411100000000000045401a06088081c8ac06",
        "0a0273311a00",
        "110000000000000080",
    ]
    assert [parse_json_pairs(frame) for _, _, frame in actual] == [
        parse_json_pairs(
            '{"sensor":"sensor-A","value":42,"timestamp":{"seconds":1704067200}}'
        ),
        parse_json_pairs('{"sensor":"s1","timestamp":{}}'),
        (),
    ]


def test_encoded_bytes_match_protobuf_runtime(spark, random_fields):
    records = [
        *random_fields,
        ("n", math.nan, -(2**63), -1),
        ("i", -math.inf, 2**63 - 1, 2**31 - 1),
    ]
    actual = collect_sorted_tuples(
        encode_protobuf(requests(spark, records)), "seq", "body"
    )
    assert [body for _, body in actual] == [
        naive.encode_body(*request) for request in records
    ]


def test_varints_of_every_length_match_protobuf_runtime(spark):
    boundaries = [
        sign * (1 << bit) + offset
        for bit in range(63)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    records = [
        ("s", 1.0, value, value if abs(value) < 2**31 else 0) for value in boundaries
    ]
    actual = collect_sorted_tuples(
        encode_protobuf(requests(spark, records)), "seq", "body"
    )
    assert [body for _, body in actual] == [
        naive.encode_body(*request) for request in records
    ]


def test_protobuf_encoding_codegen_stays_below_jit_method_size_limit(spark, capsys):
    encode_protobuf(requests(spark, [("s", 1.0, 1, 1)])).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("encode", "column", "decode"),
    [
        (encode_readings, "payload", decode_readings),
        (encode_protobuf, "body", decode_protobuf),
        (encode_frames, "frame", decode_frames),
    ],
)
def test_encode_decode_round_trip(spark, random_fields, encode, column, decode):
    original_df = requests(spark, random_fields)
    decoded_df = decode(encode(original_df).select("seq", column))
    assert collect_sorted_tuples(
        decoded_df, *original_df.columns
    ) == collect_sorted_tuples(original_df)


def test_frames_round_trip_through_text_files(spark, random_fields, tmp_path):
    original_df = requests(spark, random_fields)
    frames_dir = f"{tmp_path}/frames"
    write_frame_files(encode_frames(original_df), frames_dir)
    assert collect_sorted_tuples(
        read_frame_files(spark, frames_dir), *original_df.columns
    ) == collect_sorted_tuples(original_df)


def test_json_encoding_is_empty_for_non_finite_values(spark):
    non_finite_df = requests(
        spark, [("s", value, 0, 0) for value in (math.nan, math.inf, -math.inf)]
    )
    encoded_df = encode_frames(encode_readings(non_finite_df))
    assert set(collect_sorted_tuples(encoded_df, "payload", "frame")) == {(b"", "")}


def test_empty_and_malformed_frames_are_flagged(spark):
    frames_df = spark.createDataFrame(
        [("",), ('{"sensor":"a","value":',)], "frame string"
    )
    actual = collect_sorted_tuples(decode_frames(frames_df), "error", "sensor")
    assert actual == [("empty_frame", None), ("malformed_frame", None)]


def test_decodes_edge_case_bodies_and_rejects_malformed_ones(spark):
    bodies = [*map(bytes.fromhex, [*VALID_BODIES, *MALFORMED_BODIES]), None]
    expected = [*VALID_BODIES.values(), *[None] * (len(MALFORMED_BODIES) + 1)]
    assert decode_bodies(spark, bodies) == expected


def test_decoding_matches_protobuf_runtime_on_fuzzed_bodies(spark):
    # The bodies are deliberately corrupted for this test.
    rng, bodies = random.Random(5), []
    typical_bodies = [
        naive.encode_body("sensör", 21.5, 1708905620, nanos).hex()
        for nanos in (0, 262695473)
    ]
    for _ in range(20_000):
        body = bytes.fromhex(
            rng.choice([*VALID_BODIES, *MALFORMED_BODIES, *typical_bodies * 10])
        )
        pos = rng.randrange(len(body) + 1)
        bodies.append(
            body[:pos]
            + rng.randbytes(rng.randrange(3))
            + body[pos + rng.randrange(2) :]
        )
    results = zip(bodies, decode_bodies(spark, bodies), strict=True)
    assert [
        (b.hex(), actual)
        for b, actual in results
        if repr(actual) != repr(naive.decode_body(b))
    ] == []


@pytest.mark.parametrize(
    ("event", "frame"),
    [
        ("map('msg', 'hello')", '{"msg":"hello"}'),
        ("map('n', 0, 'a', NULL)", '{"a":null,"n":0}'),
        (
            "struct('' AS b, array(struct(1 AS y, int(NULL) AS x)) AS a)",
            '{"a":[{"x":null,"y":1}],"b":""}',
        ),
        ("struct(map('k', array(1D, double('NaN'))) AS deep)", ""),
        ("CAST(NULL AS map<string, int>)", "null"),
    ],
)
def test_encodes_structs_and_maps_as_frames(spark, event, frame):
    events_df = spark.sql(f"SELECT {event} AS event")
    assert values(encode_frames(events_df, column="event"), "frame") == [frame]


def test_double_bits_matches_ieee_754_representation(spark):
    rng = random.Random(1)
    boundaries = [
        (exponent << 52) + mantissa
        for exponent in range(2047)
        for mantissa in (0, 1, 2**52 - 1)
    ]
    magnitudes = [
        *boundaries,
        0x7FF << 52,
        *(rng.randrange(0x7FF << 52) for _ in range(20_000)),
    ]
    bits = np.array(
        [*magnitudes, *(magnitude - 2**63 for magnitude in magnitudes), 0x7FF8 << 48]
    )
    doubles_df = spark.createDataFrame(
        pa.table({"bits": bits, "value": bits.view(np.float64)})
    )
    assert doubles_df.filter(double_bits("value") != doubles_df.bits).isEmpty()
