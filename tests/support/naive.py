"""Row-by-row reference implementation of the relay logic, used to verify the Spark jobs."""

import codecs
import json
import math
import re
import struct
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache

import pytest

from gaugeway.settings import DEFAULT_SETTINGS
from tests.support.tables import EPOCH, to_epoch_micros

UNSET_SECONDS = -62135596800
FIELDS = ("sensor", "value", "seconds", "nanos")

_TIME = re.compile(
    r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)
codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))


def decode_payload(payload):
    """Decode a JSON payload to (sensor, value, seconds, nanos), or return an error code."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = (payload or b"").decode("utf-8", "replace_each_byte")
        document = json.loads(
            text,
            object_pairs_hook=tuple,
            parse_int=float,
            parse_constant=reject_constant,
        )
    except ValueError:
        return "malformed_json"
    if not isinstance(document, tuple | None):
        return "not_object"
    fields = {"sensor": [""], "value": [0.0], "timestamp": ["0001-01-01T00:00:00Z"]}
    for key, member in document or ():
        if key.isascii() and key.lower() in fields and member is not None:
            fields[key.lower()].append(member)
    if not all(isinstance(sensor, str) for sensor in fields["sensor"]):
        return "bad_sensor"
    if not all(
        isinstance(value, float) and math.isfinite(value) for value in fields["value"]
    ):
        return "bad_value"
    timestamps = [_parse_time(text) for text in fields["timestamp"]]
    if None in timestamps:
        return "bad_timestamp"
    return (
        re.sub("[\ud800-\udfff]", "\ufffd", fields["sensor"][-1]),
        fields["value"][-1],
        *timestamps[-1],
    )


def _parse_time(text):
    match = _TIME.fullmatch(text) if isinstance(text, str) else None
    if not match or text[11:13] == "24":
        return None
    # Python has no year 0, but the calendar repeats every 400 years.
    year, offset_days = ("0400", 146_097) if text.startswith("0000") else (text[:4], 0)
    try:
        instant = datetime.fromisoformat(year + match[1][4:] + match[3])
    except ValueError:
        return None
    return to_epoch_micros(instant) // 10**6 - offset_days * 86_400, int(
        (match[2] or "").ljust(9, "0")[:9]
    )


@cache
def _request_class():
    """Build the request message class using the official protobuf runtime."""
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, message_factory

    field_types = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="request.proto", syntax="proto3"
    )
    time_proto = file_proto.message_type.add(name="Time")
    time_proto.field.add(name="seconds", number=1, type=field_types.TYPE_INT64)
    time_proto.field.add(name="nanos", number=2, type=field_types.TYPE_INT32)
    request_proto = file_proto.message_type.add(name="Request")
    request_proto.field.add(name="sensor", number=1, type=field_types.TYPE_STRING)
    request_proto.field.add(name="value", number=2, type=field_types.TYPE_DOUBLE)
    request_proto.field.add(
        name="timestamp", number=3, type=field_types.TYPE_MESSAGE, type_name=".Time"
    )
    return message_factory.GetMessages([file_proto])["Request"]


def encode_body(sensor, value, seconds, nanos):
    if math.isnan(value):
        (value,) = struct.unpack(">d", bytes.fromhex("7ff8000000000000"))
    timestamp = None if seconds is None else {"seconds": seconds, "nanos": nanos}
    return _request_class()(
        sensor=sensor, value=value, timestamp=timestamp
    ).SerializeToString()


def decode_body(body):
    """Decode a protobuf body to (sensor, value, seconds, nanos), or return None if malformed."""
    request_class = _request_class()
    from google.protobuf.message import DecodeError

    try:
        request = request_class.FromString(body)
    except DecodeError:
        return None
    if not request.HasField("timestamp"):
        return request.sensor, request.value, None, None
    return (
        request.sensor,
        request.value,
        request.timestamp.seconds,
        request.timestamp.nanos,
    )


def to_request(reading):
    seconds, nanos = UNSET_SECONDS, 0
    if reading["taken_at"]:
        seconds, micros = divmod(to_epoch_micros(reading["taken_at"]), 10**6)
        has_valid_nanos = reading["nanos"] is not None and 0 <= reading["nanos"] < 10**9
        nanos = reading["nanos"] if has_valid_nanos else micros * 1000
    value = 0.0 if reading["value"] is None else reading["value"]
    return reading["sensor"] or "", value, seconds, nanos


def time_text(seconds, nanos):
    iso_seconds = (EPOCH + timedelta(seconds=seconds)).isoformat()[:19]
    return f"{iso_seconds}.{nanos:09d}".rstrip("0").rstrip(".") + "Z"


def payload_members(sensor, value, seconds, nanos):
    if not math.isfinite(value):
        return ""
    return (
        ("sensor", sensor),
        ("value", value),
        ("timestamp", time_text(seconds, nanos)),
    )


def frame_members(sensor, value, seconds, nanos):
    def omit_defaults(**members):
        return tuple((name, member) for name, member in members.items() if member)

    timestamp = (
        ()
        if seconds is None
        else (("timestamp", omit_defaults(seconds=seconds, nanos=nanos)),)
    )
    return (
        omit_defaults(sensor=sensor, value=value) + timestamp
        if math.isfinite(value)
        else ""
    )


def in_arrival_order(table):
    return sorted(
        table, key=lambda row: (row["arrived_at"], row["seq"], row.get("source"))
    )


def recorded_requests(table):
    requests = []
    for row in table:
        timestamp = [
            row["taken"] and (row["taken"][name] or 0) for name in ("seconds", "nanos")
        ]
        value = 0.0 if row["value"] is None else row["value"]
        requests.append(
            row
            | {"source": "fields", "fields": (row["sensor"] or "", value, *timestamp)}
        )
    return requests


def merged_requests(gateway_requests, wire_requests):
    merged = recorded_requests(gateway_requests)
    terminated_streams = set()
    for row in in_arrival_order(wire_requests):
        stream_key = (row["gateway_id"], row["stream_id"])
        fields = decode_body(row["body"])
        if fields is None:
            terminated_streams.add(stream_key)
        if stream_key not in terminated_streams:
            merged.append(row | {"source": "wire", "fields": fields})
    return merged


def sessions(actions, timeout=timedelta(seconds=60)):
    """Sessionize subscriber actions into ``{gateway_id: {subscriber_id: [start, end]}}``."""
    sessions_by_gateway = defaultdict(dict)
    action_order = {"register": 0, "pong": 1, "unregister": 2}
    valid_actions = [row for row in actions if row["action"] in action_order]
    for row in sorted(
        valid_actions, key=lambda row: (row["action_at"], action_order[row["action"]])
    ):
        intervals = sessions_by_gateway[row["gateway_id"]]
        subscriber = row["subscriber_id"]
        action_at = row["action_at"]
        if row["action"] == "register":
            intervals.setdefault(subscriber, [action_at, action_at + timeout])
        elif subscriber in intervals and action_at < intervals[subscriber][1]:
            intervals[subscriber][1] = (
                action_at + timeout if row["action"] == "pong" else action_at
            )
    return sessions_by_gateway


def ingest(messages, ingestors, settings=DEFAULT_SETTINGS):
    """Return each message with its ingestion ``outcome`` and, if valid, its decoded ``fields``."""
    ingestors_by_id = {row["ingestor_id"]: row for row in ingestors}
    window_counts = Counter()
    results = []
    for row in in_arrival_order(messages):
        ingestor = ingestors_by_id.get(row["ingestor_id"], {})
        fields = decode_payload(row["payload"])
        if row["topic"].split("/")[0] != "sensors":
            results.append(row | {"outcome": "off_topic"})
        elif isinstance(fields, str):
            results.append(row | {"outcome": "rejected"})
        else:
            window_key = (
                row["ingestor_id"],
                to_epoch_micros(row["arrived_at"]) // settings.window,
            )
            window_counts[window_key] += 1
            outcome = "unrouted" if ingestor.get("gateway_id") is None else "routed"
            if window_counts[window_key] > (
                max(ingestor.get("queue_size") or 0, 0) or settings.queue_capacity
            ):
                outcome = "dropped"
            results.append(row | ingestor | {"outcome": outcome, "fields": fields})
    return results


def simulate_hub(
    requests, actions, settings=DEFAULT_SETTINGS, ordered=in_arrival_order
):
    """Return each request with ``receivers``: frame numbers by subscriber, or None if dropped."""
    sessions_by_gateway = sessions(actions)
    window_counts = Counter()
    frame_counts = Counter()
    evicted = set()
    results = []
    for row in ordered(requests):
        gateway = row["gateway_id"]
        window = to_epoch_micros(row["arrived_at"]) // settings.window
        window_counts[gateway, window] += 1
        if window_counts[gateway, window] > settings.hub_capacity:
            results.append(row | {"receivers": None})
            continue
        receivers = {}
        for subscriber, (start, end) in sessions_by_gateway[gateway].items():
            if start <= row["arrived_at"] < end:
                window_counts[gateway, subscriber, window] += 1
                if (
                    window_counts[gateway, subscriber, window]
                    > settings.subscriber_capacity
                ):
                    evicted.add((gateway, subscriber))
                if (gateway, subscriber) not in evicted:
                    frame_counts[gateway, subscriber] += 1
                    receivers[subscriber] = frame_counts[gateway, subscriber]
        results.append(row | {"receivers": receivers})
    return results


def feeds(hub_results, columns):
    """Return a ``(gateway_id, subscriber_id, *columns, frame)`` tuple per request and receiver."""
    deliveries = []
    for row in hub_results:
        for subscriber, frame_no in (row["receivers"] or {}).items():
            record = row | dict(zip(FIELDS, row["fields"]), frame_no=frame_no)
            frame = frame_members(*row["fields"])
            deliveries.append(
                (
                    row["gateway_id"],
                    subscriber,
                    *(record[name] for name in columns),
                    frame,
                )
            )
    return deliveries
