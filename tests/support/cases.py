"""Synthetic JSON payloads and protobuf bodies that cover validation edge cases."""

VALID_PAYLOADS = [
    b"{}",
    b" null\r\n",
    b'{"sensor":null,"value":null,"timestamp":null}',
    b'{"sensor":"","value":0,"timestamp":"0001-01-01T00:00:00Z"}',
    b'{"SENSOR":"a","x":[1],"Value":25.060459624734243}',
    b'{ "timestamp" : "2024-01-01T00:00:07.123456789987Z" ,\t"value" : 1E+2 }',
    b'{"timestamp":"2024-01-01T02:00:00+02:00"}',
    b'{"timestamp":"2024-02-29T02:00:00.5-23:59"}',
    b'{"timestamp":"1969-12-31T23:59:59.5Z"}',
    b'{"timestamp":"9999-12-31T23:59:59.999999999Z"}',
    b'{"timestamp":"2024-01-01T02:00:00\\u002b02:00"}',
    b'{"value":1,"value":2,"VALUE":3,"value":null}',
    b'{"v\\u0061lue":1.7976931348623157e308,"sensor":"a\\"b\\\\c\\/\\n\\u00fc"}',
    b'{"value":1e-999,"sensor":"\\ud83c\\udf21 \\ud83c \\udf21\\ud83c\\ud83c\\udf21 \\\\ud83c"}',
    b'{"value":-0.0,"sensor":"cut \xe2\x82 \xff \xed\xa0\x80 \xc0\xaf \xf0\x9f\x8c\xa1"}',
    b'{"old":{"sensor":7,"value":"x","deep":[[{"a":[1,{"b":"]}"}]}],{}]},"sensor":"kept"}',
    b'{"sensor":"a","note":"\\",\\"sensor\\":\\"b","":true,"list":[],"list":false}',
    '{"\u017fensor":5,"sensor":"line\u2028break}"}'.encode(),
]

INVALID_PAYLOADS = {
    "malformed_json": [
        None,
        b"",
        b"  ",
        b"invalid-json{",
        b"{'sensor':'a'}",
        b'{"value":NaN}',
        b'{"value":01}',
        b'{"value":1.}',
        b'{"value":+1}',
        b'{"sensor":"a"} x',
        b'{"sensor":"a"}]',
        b'{"sensor":"a"}}',
        b'{"sensor":"a"},2',
        b'{"sensor":"a"}\n{"sensor":"a"}',
        b'{"sensor":"a",}',
        b'{"sensor":"a", }',
        b'{"sensor":"a" "value":1}',
        b'{"sensor":"a\tb"}',
        b'{"sensor":"\\x"}',
        b'{"sensor":"cut',
        b'{"a":"[1,\n2]"}',
        b'{"a":[1,]}',
        b'{"a":{1:2}}',
        b'{"a":[[1}]}',
        b'\xef\xbb\xbf{"sensor":"a"}',
        b'{"sensor":"a"}\xff',
    ],
    "not_object": [b"[]", b"42", b"true", b'"{}"', b'[{"sensor":"a"},[[]]]'],
    "bad_sensor": [
        b'{"sensor":5}',
        b'{"value":"x","sensor":["a"]}',
        b'{"sensor":{},"sensor":"a"}',
    ],
    "bad_value": [
        b'{"value":"1.5"}',
        b'{"value":" 1.5"}',
        b'{"value":"1e999"}',
        b'{"value":"1","VALUE":"2e1","timestamp":0}',
        b'{"value":1e999}',
        b'{"value":-1.8e308,"value":1}',
        b'{"timestamp":"x","value":false}',
    ],
    "bad_timestamp": [
        b'{"timestamp":1700000000}',
        b'{"timestamp":17000000000}',
        b'{"timestamp":1700000000.0}',
        b'{"timestamp":""}',
        b'{"timestamp":"2024-01-01"}',
        b'{"timestamp":"2024-01-01T00:00:00.25"}',
        b'{"timestamp":"2024-02-30T00:00:00Z"}',
        b'{"timestamp":"1900-02-29T00:00:00Z","timestamp":"2000-02-29T00:00:00Z"}',
        b'{"timestamp":"2024-01-01T23:59:60Z"}',
        b'{"timestamp":"2024-01-01T24:00:00Z"}',
        b'{"timestamp":"2024-01-01t00:00:00z"}',
        b'{"timestamp":"2024-01-01 00:00:00Z"}',
        b'{"timestamp":"2024-01-01T00:00:00.Z"}',
        b'{"timestamp":"2024-01-01T00:00:00Z\\n"}',
    ],
}

ALL_PAYLOADS = VALID_PAYLOADS + [
    p for payloads in INVALID_PAYLOADS.values() for p in payloads
]

# Maps each hex-encoded body to its decoded (sensor, value, seconds, nanos).
VALID_BODIES = {
    "": ("", 0.0, None, None),
    "0a0273311a00": ("s1", 0.0, 0, 0),
    "1a0b088092b8c398feffffff01": ("", 0.0, -62135596800, 0),
    "1a0208071100000000000045400a0161": ("a", 42.0, 7, 0),
    "0a01610a0162": ("b", 0.0, None, None),
    "1a04080110021a020805": ("", 0.0, 5, 2),
    "1a0b10ffffffffffffffffff01": ("", 0.0, 0, -1),
    "080110021d000000002201ff": ("", 0.0, None, None),
    "230a01ff2b2c240a0161": ("a", 0.0, None, None),
    "8a00810061": ("a", 0.0, None, None),
    "11000000000000f07f": ("", float("inf"), None, None),
    "1a07088083d1ffaf07": ("", 0.0, 253402300800, 0),
}

MALFORMED_BODIES = [
    "0a",
    "0a0561",
    "110000",
    "1a0108",
    "20ffffffffffffffffffff01",
    "0001",
    "0e",
    "0f",
    "23",
    "24",
    "232c",
    "0a01ff",
    "0a01ff0a0161",
    "0a03eda080",
]
