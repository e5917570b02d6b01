"""Conversions between readings, requests, JSON payloads, protobuf bodies and frames.

A request has the columns ``sensor``, ``value``, ``seconds`` and ``nanos``. The last two are both
null if it has no timestamp. Every function supports batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from gaugeway.functions import protobuf
from gaugeway.functions.json_text import contains_non_finite, with_sorted_keys
from gaugeway.functions.numbers import is_finite
from gaugeway.functions.timestamps import (
    MAX_NANOS,
    MAX_SECONDS,
    UNSET_SECONDS,
    rfc3339_text,
)
from gaugeway.functions.wire import request_fields
from gaugeway.operators.decode import READING_FIELDS, fill_defaults

FRAME_SCHEMA = (
    "sensor string, value double, timestamp struct<seconds bigint, nanos int>"
)


def to_requests(readings: DataFrame) -> DataFrame:
    """Convert publisher readings to requests, filling missing fields with zero values.

    Spark timestamps have microsecond precision, so valid ``nanos`` replace ``taken_at``'s fraction.
    """
    nanos = f"""
        CASE WHEN taken_at IS NOT NULL AND nanos BETWEEN 0 AND {MAX_NANOS} THEN nanos
             ELSE int(pmod(unix_micros(taken_at), 1000000) * 1000) END"""
    timestamped = readings.withColumns(
        {"seconds": unix_seconds("taken_at"), "nanos": expr(nanos)}
    )
    return fill_defaults(timestamped).drop("taken_at")


def flatten_requests(recorded: DataFrame) -> DataFrame:
    """Flatten the ``taken`` struct into request columns and restore zero values stored as null."""
    fields = {
        "sensor": "coalesce(sensor, '')",
        "value": "coalesce(value, 0D)",
        "seconds": "if(taken IS NULL, NULL, coalesce(taken.seconds, 0))",
        "nanos": "if(taken IS NULL, NULL, coalesce(taken.nanos, 0))",
    }
    return recorded.withColumns({name: expr(sql) for name, sql in fields.items()}).drop(
        "taken"
    )


def encode_readings(requests: DataFrame) -> DataFrame:
    """Add the JSON ``payload`` that publishers send. It is empty for NaN and infinite values."""
    timestamp = rfc3339_text(col("seconds"), col("nanos")).alias("timestamp")
    text = when(
        is_finite("value"), to_json(struct("sensor", "value", timestamp))
    ).otherwise("")
    return requests.withColumn("payload", text.cast("binary"))


def encode_protobuf(requests: DataFrame) -> DataFrame:
    """Serialize each request to proto3 bytes in a ``body`` column."""
    temp_columns = {
        "_bits": protobuf.double_bits("value"),
        "_time": protobuf.encode_timestamp("seconds", "nanos"),
    }
    body = protobuf.encode_request("sensor", "_bits", "_time")
    return (
        requests.withColumns(temp_columns).withColumn("body", body).drop(*temp_columns)
    )


def decode_protobuf(captured: DataFrame) -> DataFrame:
    """Decode each ``body`` into request fields, or nulls with the ``error`` malformed_protobuf."""
    return (
        captured.withColumn("_request", request_fields(col("body")))
        .selectExpr(
            "*",
            "if(_request IS NULL, 'malformed_protobuf', NULL) AS error",
            "_request.*",
        )
        .drop("_request")
    )


def protobuf_to_payloads(captured: DataFrame) -> DataFrame:
    """Decode each ``body`` and add its JSON ``payload``, or an ``error`` if conversion fails."""
    in_range = expr(
        f"seconds BETWEEN {UNSET_SECONDS} AND {MAX_SECONDS} AND nanos BETWEEN 0 AND {MAX_NANOS}"
    )
    encoding_error = when(~is_finite("value"), "bad_value").when(
        ~in_range, "bad_timestamp"
    )
    decoded = fill_defaults(decode_protobuf(captured))
    encoded = encode_readings(
        decoded.withColumn("error", coalesce("error", encoding_error))
    )
    return encoded.withColumns(
        {
            name: expr(f"if(error IS NULL, {name}, NULL)")
            for name in (*READING_FIELDS, "payload")
        }
    )


def encode_frames(df: DataFrame, column: str | None = None) -> DataFrame:
    """Add the JSON ``frame`` that subscribers receive. It is empty if a number is not finite.

    By default the rows are requests, and fields with zero values are omitted from the frame. If
    ``column`` is given, that struct or map is serialized in full as the event, with sorted keys.
    """
    if column is None:
        request = expr("""struct(
            if(sensor = '', NULL, sensor) AS sensor,
            if(value = 0, NULL, value) AS value,
            if(seconds IS NULL, NULL, struct(
                if(seconds = 0, NULL, seconds) AS seconds, if(nanos = 0, NULL, nanos) AS nanos
            )) AS timestamp)""")
        is_encodable = is_finite("value")
        text = to_json(request, {"ignoreNullFields": "true"})
    else:
        event = df[column]
        event_type = df.schema[column].dataType
        is_encodable = ~contains_non_finite(event, event_type)
        encoded = to_json(
            with_sorted_keys(event, event_type), {"ignoreNullFields": "false"}
        )
        text = coalesce(encoded, lit("null"))
    return df.withColumn("frame", when(is_encodable, text).otherwise(""))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Parse each ``frame`` into a request, or set ``error`` to empty_frame or malformed_frame."""
    options = {"columnNameOfCorruptRecord": "damage"}
    parsed = frames.withColumn(
        "_", from_json("frame", f"{FRAME_SCHEMA}, damage string", options)
    )
    error = """CASE WHEN coalesce(frame, '') = '' THEN 'empty_frame'
                    WHEN _ IS NULL OR _.damage IS NOT NULL THEN 'malformed_frame' END AS error"""
    recorded = parsed.selectExpr(
        "*", error, "_.sensor", "_.value", "_.timestamp AS taken"
    )
    return flatten_requests(recorded.drop("_")).withColumns(
        {name: expr(f"if(error IS NULL, {name}, NULL)") for name in READING_FIELDS}
    )
