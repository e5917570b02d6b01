"""The schemas of the input tables. They are always declared, never inferred."""

from __future__ import annotations

READING_SCHEMA = "sensor string, value double, seconds bigint, nanos int"
MESSAGE_HEADER_SCHEMA = (
    "seq bigint, arrived_at timestamp, ingestor_id bigint, topic string"
)
REQUEST_HEADER_SCHEMA = "seq bigint, arrived_at timestamp, gateway_id bigint, stream_id bigint, ingestor_id bigint"
MESSAGE_SCHEMA = f"{MESSAGE_HEADER_SCHEMA}, payload binary"

INPUT_SCHEMAS = {
    "broker_messages": MESSAGE_SCHEMA,
    "gateway_requests": (
        f"{REQUEST_HEADER_SCHEMA}, sensor string, value double, taken struct<seconds bigint, nanos int>"
    ),
    "wire_requests": f"{REQUEST_HEADER_SCHEMA}, body binary",
    "subscriber_actions": (
        "subscriber_id bigint, gateway_id bigint, action_at timestamp, action string"
    ),
    "sensor_readings": (
        "reading_id bigint, publisher_id bigint, queued_at timestamp, "
        "sensor string, value double, taken_at timestamp, nanos int"
    ),
    "sensor_inspections": "inspection_id bigint, sensor string, inspected_on date, faulty boolean",
    "ingestors": "ingestor_id bigint, client_name string, gateway_id bigint, queue_size int",
    "link_outages": (
        "outage_id bigint, ingestor_id bigint, down_at timestamp, up_at timestamp, reason string"
    ),
    "service_logs": "log_id bigint, ingestor_id bigint, logged_at timestamp, entry string",
    "topic_filters": "filter_id bigint, consumer string, topic_filter string",
    "events": "event_id bigint, user_id bigint, event_type string, value double, props string",
}
