"""Decode broker messages into typed readings. Every step supports batch and streaming input."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    try_validate_utf8,
    when,
)

from gaugeway.functions.binding import let
from gaugeway.functions.json_text import (
    WHITESPACE,
    COLON,
    FLAT_CONTAINER,
    LEAF,
    STRING_CONTENT,
    UNESCAPED,
    json_members,
    listed,
    extract_top_level,
    unescape_string,
    decode_utf8,
)
from gaugeway.functions.numbers import is_finite
from gaugeway.functions.timestamps import (
    RFC3339,
    UNSET_SECONDS,
    is_rfc3339,
    rfc3339_nanos,
    rfc3339_seconds,
)
from gaugeway.functions.topics import topic_matches
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings

PAYLOAD_KEYS = ("sensor", "value", "timestamp")
READING_FIELDS = ("sensor", "value", "seconds", "nanos")
ERRORS = ("malformed_json", "not_object", "bad_sensor", "bad_value", "bad_timestamp")

MemberRepair = Callable[[Column], Column]

# Fast path: nearly all payloads are valid and shallow, with no escapes in keys or timestamps and
# values too short to overflow. One regex pass validates them and captures their three fields.
_BOUNDED_NUMBER = r"-?(?:0|[1-9]\d{0,99})(?:\.\d+)?(?:[eE][+-]?\d\d?)?"
_KNOWN_KEY = f"(?i:{'|'.join(PAYLOAD_KEYS)})"
_FAST_PATH_MEMBER = (
    rf'"(?:(?i:sensor)"{COLON}("{STRING_CONTENT})"'
    rf'|(?i:value)"{COLON}({_BOUNDED_NUMBER})'
    rf'|(?i:timestamp)"{COLON}"({RFC3339})"'
    rf'|{_KNOWN_KEY}"{COLON}null'
    rf'|(?!{_KNOWN_KEY}"){UNESCAPED}"{COLON}(?:{LEAF}|{FLAT_CONTAINER}))'
)
_FAST_PATH_PAYLOAD = rf"\A{WHITESPACE}\{{{listed(_FAST_PATH_MEMBER)}(?=\}}{WHITESPACE}\z)(\}}){WHITESPACE}"


def filter_topic(
    messages: DataFrame, pattern: str = DEFAULT_SETTINGS.topic_pattern
) -> DataFrame:
    """Keep the messages whose topic matches the subscription ``pattern``."""
    return messages.filter(topic_matches(col("topic"), pattern))


def decode_readings(
    messages: DataFrame, repair: MemberRepair | None = None
) -> DataFrame:
    """Parse each ``payload``, adding the reading fields and an ``error`` column.

    A payload must be one JSON object, or null. Keys are ASCII case-insensitive, unknown keys and
    null members are skipped, and duplicate keys take the last value. Types are never coerced: one
    invalid member rejects the message, and ``error`` is the first of ``ERRORS`` that applies.
    ``sensor``, ``value``, ``seconds`` and ``nanos`` are null if omitted or the payload is rejected.

    ``repair`` may rewrite each ``json_members`` struct of a faulty payload before validation.
    """
    for columns in _decoding_steps(repair):
        messages = messages.select("*", *columns)
    return messages.drop("_captures", "_findings", "_found")


def fill_defaults(decoded: DataFrame) -> DataFrame:
    """Fill the missing fields of valid readings with zero values. Rejected rows stay null."""
    defaults = {
        "sensor": "''",
        "value": "0D",
        "seconds": f"{UNSET_SECONDS}L",
        "nanos": "0",
    }
    is_valid = "error IS NULL" if "error" in decoded.columns else "true"
    return decoded.withColumns(
        {
            name: expr(f"coalesce({name}, if({is_valid}, {defaults[name]}, NULL))")
            for name in defaults
        }
    )


def split_invalid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid readings, and the rejected rows with their ``error`` and raw bytes."""
    valid = decoded.filter("error IS NULL").drop("error", "payload", "body")
    rejected = decoded.filter("error IS NOT NULL").drop(*READING_FIELDS)
    return valid, rejected


def receive_messages(
    messages: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter by topic, decode and fill defaults. Only rejected rows keep their ``payload``."""
    decoded = fill_defaults(
        decode_readings(filter_topic(messages, settings.topic_pattern))
    )
    return decoded.withColumn("payload", expr("if(error IS NULL, NULL, payload)"))


def valid_readings(
    messages: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the valid readings from subscribed topics, with defaults filled."""
    return split_invalid(receive_messages(messages, settings))[0]


def normalize_payload_key(name: Column) -> Column:
    """Lowercase the ASCII letters in a member name for case-insensitive key matching."""
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


@cache
def _decoding_steps(repair: MemberRepair | None) -> list[list[Column]]:
    """Build the successive projections of ``decode_readings``, cached because they are large."""
    payload = col("payload")
    captures = col("_captures")
    result = col("_found")
    text = try_validate_utf8(payload.cast("string"))
    captured = regexp_replace(text, rf"{_FAST_PATH_PAYLOAD}|(?s:.+)", "$1\n$2\n$3\n$4")

    def parse_top_level(top_level: Column) -> Column:
        members = json_members(when(top_level.startswith("{"), top_level))
        members = transform(
            members, lambda m: m.withField("name", normalize_payload_key(m["name"]))
        )
        return let(
            transform(members, repair) if repair else members,
            lambda m: _validate_payload(top_level, m),
        )

    is_fast_path = get(captures, 3) == "}"
    slow_path_result = let(extract_top_level(decode_utf8(payload)), parse_top_level)
    parsed = when(is_fast_path, _captured_fields(captures)).otherwise(slow_path_result)
    return [
        [split(captured, "\n").alias("_captures")],
        [parsed.alias("_findings")],
        # The generator blocks predicate pushdown, which would duplicate the expressions above.
        [explode(array("_findings")).alias("_found")],
        [
            result["error"].alias("error"),
            result["sensor"].alias("sensor"),
            result["value"].try_cast("double").alias("value"),
            rfc3339_seconds(result["timestamp"]).alias("seconds"),
            rfc3339_nanos(result["timestamp"]).alias("nanos"),
        ],
    ]


def _findings(error: Column | None = None, texts: list[Column] | None = None) -> Column:
    """Build a struct of a payload's error and the text of each of its ``PAYLOAD_KEYS``."""
    values = [error, *(texts or [None] * len(PAYLOAD_KEYS))]
    names = ["error", *PAYLOAD_KEYS]
    return struct(
        *(lit(v).cast("string").alias(name) for name, v in zip(names, values))
    )


def _captured_fields(groups: Column) -> Column:
    sensor, value, timestamp = (get(groups, index) for index in range(3))
    # The capture includes the opening quote to distinguish an empty sensor name from a missing one.
    name = when(sensor != "", unescape_string(substr(sensor, lit(2))))
    return _findings(
        texts=[name, when(value != "", value), when(timestamp != "", timestamp)]
    )


def _validate_payload(top_level: Column, members: Column) -> Column:
    """Return any payload's error or fields, given its top level and, for an object, its members."""

    def get_member_error(member: Column) -> Column:
        name = member["name"]
        json_type = member["type"]
        text = member["text"]
        is_valid_value = (json_type == "number") & is_finite(text.try_cast("double"))
        is_valid_timestamp = (json_type == "string") & is_rfc3339(text)
        return (
            when(json_type == "null", None)
            .when((name == "sensor") & (json_type != "string"), "bad_sensor")
            .when((name == "value") & ~is_valid_value, "bad_value")
            .when((name == "timestamp") & ~is_valid_timestamp, "bad_timestamp")
        )

    def get_last_text(key: str) -> Column:
        matches = F.filter(
            members, lambda m: (m["name"] == key) & (m["type"] != "null")
        )
        return try_element_at(matches, lit(-1))["text"]

    first_error = get(
        array_intersect(lit(list(ERRORS)), transform(members, get_member_error)), 0
    )
    return (
        when(top_level.isNull(), _findings(lit("malformed_json")))
        .when(members.isNull() & (top_level != "null"), _findings(lit("not_object")))
        .when(first_error.isNotNull(), _findings(first_error))
        .otherwise(_findings(texts=[get_last_text(key) for key in PAYLOAD_KEYS]))
    )
