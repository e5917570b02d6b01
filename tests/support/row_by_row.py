"""Reference results for queries that are hard to express in SQL, as tuples with JSON parsed."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from operator import itemgetter

import numpy as np

from gaugeway.settings import RelaySettings
from tests.support import naive
from tests.support.tables import group_rows, load, load_measurements


def _queued_requests(data_dir):
    return [(row, naive.to_request(row)) for row in load(data_dir, "sensor_readings")]


def _merged_requests(data_dir):
    gateway_requests = load(data_dir, "gateway_requests")
    wire_requests = load(data_dir, "wire_requests")
    return naive.merged_requests(gateway_requests, wire_requests)


def _simulate_ingestion(data_dir):
    return naive.ingest(load(data_dir, "broker_messages"), load(data_dir, "ingestors"))


def _simulate_relay(data_dir):
    routed = [
        row for row in _simulate_ingestion(data_dir) if row["outcome"] == "routed"
    ]
    return naive.simulate_hub(routed, load(data_dir, "subscriber_actions"))


def _simulate_gateway(data_dir, settings):
    requests = naive.recorded_requests(load(data_dir, "gateway_requests"))
    return naive.simulate_hub(requests, load(data_dir, "subscriber_actions"), settings)


def encode_readings(data_dir):
    return [
        (r["reading_id"], naive.payload_members(*f))
        for r, f in _queued_requests(data_dir)
    ]


def publish_messages(data_dir):
    return [
        (
            r["reading_id"],
            r["queued_at"],
            f"sensors/{r['publisher_id']}",
            naive.payload_members(*f),
        )
        for r, f in _queued_requests(data_dir)
    ]


def publish_readings(data_dir):
    expected = []
    for row, fields in _queued_requests(data_dir):
        members = naive.payload_members(*fields)
        decoded_values = dict(members).values() or [None] * 3
        header = row["reading_id"], row["queued_at"], "sensors/temperature"
        expected.append((*header, members, *decoded_values))
    return expected


def encode_protobuf(data_dir):
    bodies = [
        (r["reading_id"], naive.encode_body(*f)) for r, f in _queued_requests(data_dir)
    ]
    return [(reading_id, body.hex(), len(body)) for reading_id, body in bodies]


def decode_protobuf(data_dir):
    expected = []
    for row in load(data_dir, "wire_requests"):
        fields = naive.decode_body(row["body"])
        decode_result = (
            (None, *fields) if fields else ("malformed_protobuf", *[None] * 4)
        )
        expected.append((row["seq"], *decode_result))
    return expected


def protobuf_to_json(data_dir):
    def convert_fields(fields):
        if fields is None:
            return "malformed_protobuf", *[None] * 4
        sensor, value, seconds, nanos = (
            (*fields[:2], naive.UNSET_SECONDS, 0) if None in fields else fields
        )
        if not math.isfinite(value):
            return "bad_value", *[None] * 4
        if not (naive.UNSET_SECONDS <= seconds <= 253402300799 and 0 <= nanos < 10**9):
            return "bad_timestamp", *[None] * 4
        members = naive.payload_members(sensor, value, seconds, nanos)
        return None, *dict(members).values(), members

    wire_requests = load(data_dir, "wire_requests")
    return [
        (row["seq"], *convert_fields(naive.decode_body(row["body"])))
        for row in wire_requests
    ]


def export_protobuf_files(data_dir):
    groups = defaultdict(list)
    for row, fields in _queued_requests(data_dir):
        groups[row["queued_at"].date(), fields[0]].append(fields)
    expected = []
    for key, requests in groups.items():
        sizes = [len(naive.encode_body(*fields)) for fields in requests]
        total_bytes = sum(size + math.ceil(size.bit_length() / 7) for size in sizes)
        seconds = [fields[2] for fields in requests]
        expected.append((*key, len(requests), total_bytes, min(seconds), max(seconds)))
    return expected


def encode_frames(data_dir):
    expected = []
    for row in naive.recorded_requests(load(data_dir, "gateway_requests")):
        frame = naive.frame_members(*row["fields"])
        field_names = [*dict(frame), *dict(dict(frame).get("timestamp", ()))]
        expected.append(
            (row["seq"], frame, None if frame == "" else ",".join(field_names))
        )
    return expected


def encode_event_frames(data_dir):
    keys = ("event_id", "event_type", "props", "user_id", "value")
    expected = []
    for row in load(data_dir, "events"):
        is_encodable = math.isfinite(row["value"] or 0)
        frame = tuple((key, row[key]) for key in keys) if is_encodable else ""
        expected.append((row["event_id"], frame, is_encodable))
    return expected


def merge_streams(data_dir):
    header_columns = (
        "source",
        "seq",
        "arrived_at",
        "gateway_id",
        "stream_id",
        "ingestor_id",
    )
    return [
        (*map(row.get, header_columns), *row["fields"])
        for row in _merged_requests(data_dir)
    ]


def wire_stream_endings(data_dir):
    wire_requests = naive.in_arrival_order(load(data_dir, "wire_requests"))
    expected = []
    for stream_key, requests in group_rows(
        wire_requests, "gateway_id", "stream_id"
    ).items():
        malformed = [row for row in requests if naive.decode_body(row["body"]) is None]
        accepted_count = requests.index(malformed[0]) if malformed else len(requests)
        first_failure = (
            (malformed[0]["seq"], malformed[0]["arrived_at"])
            if malformed
            else (None, None)
        )
        counts = (
            accepted_count,
            len(requests) - accepted_count - len(malformed),
            len(malformed),
        )
        expected.append(
            (*stream_key, requests[0]["arrived_at"], *first_failure, *counts)
        )
    return expected


def fan_out(data_dir):
    unlimited_settings = RelaySettings(hub_capacity=10**9, subscriber_capacity=10**9)
    return naive.feeds(
        _simulate_gateway(data_dir, unlimited_settings), ["seq", "arrived_at"]
    )


def write_feeds(data_dir):
    return naive.feeds(
        _simulate_gateway(data_dir, RelaySettings()), ["frame_no", "seq", "arrived_at"]
    )


def run_ingestion(data_dir):
    return [
        (r["seq"], r["ingestor_id"], r["arrived_at"], *f, naive.encode_body(*f).hex())
        for r in _simulate_ingestion(data_dir)
        if (f := r.get("fields")) and r["outcome"] != "dropped"
    ]


def run_gateway(data_dir):
    hub_results = naive.simulate_hub(
        _merged_requests(data_dir), load(data_dir, "subscriber_actions")
    )
    return naive.feeds(hub_results, ["frame_no", "source", "seq", "arrived_at"])


def run_relay(data_dir):
    return naive.feeds(_simulate_relay(data_dir), ["seq", "arrived_at", *naive.FIELDS])


def run_service_chain(data_dir):
    routed = [
        row for row in _simulate_ingestion(data_dir) if row["outcome"] == "routed"
    ]
    ingested = [
        row | {"source": "ingestion", "stream_id": row["ingestor_id"]} for row in routed
    ]
    requests = ingested + _merged_requests(data_dir)
    hub_results = naive.simulate_hub(requests, load(data_dir, "subscriber_actions"))
    return naive.feeds(
        hub_results, ["frame_no", "source", "stream_id", "seq", "arrived_at"]
    )


def broadcast_events(data_dir):
    gateway_by_ingestor = {
        row["ingestor_id"]: row["gateway_id"] for row in load(data_dir, "ingestors")
    }
    events, window_counts = {}, Counter()
    for row in naive.recorded_requests(load(data_dir, "gateway_requests")):
        arrived_at = row["arrived_at"]
        events[arrived_at, "request", row["seq"], row["gateway_id"]] = (
            naive.frame_members(*row["fields"])
        )
        window_end = arrived_at.replace(microsecond=0) + timedelta(
            seconds=5 - arrived_at.second % 5
        )
        window_counts[window_end, "metrics", 0, row["gateway_id"]] += 1
    events |= {key: (("requests", count),) for key, count in window_counts.items()}
    for row in load(data_dir, "link_outages"):
        if (gateway := gateway_by_ingestor.get(row["ingestor_id"])) is not None:
            outage_frame = ("ingestor_id", row["ingestor_id"]), (
                "reason",
                row["reason"],
            )
            events[row["down_at"], "outage", row["outage_id"], gateway] = outage_frame
    sorted_events = [
        {"arrived_at": key[0], "gateway_id": key[3], "key": key}
        for key in sorted(events)
    ]
    return [
        (
            row["gateway_id"],
            *receiver,
            *row["key"][1:3],
            row["arrived_at"],
            events[row["key"]],
        )
        for row in naive.simulate_hub(
            sorted_events, load(data_dir, "subscriber_actions"), ordered=list
        )
        for receiver in (row["receivers"] or {}).items()
    ]


def compress_readings(data_dir):
    segments = []
    for row in sorted(
        load_measurements(data_dir), key=itemgetter("sensor", "taken_at", "reading_id")
    ):
        sensor = row["sensor"]
        taken_at = row["taken_at"]
        value = row["value"]
        same_sensor_day = segments and (segments[-1][1], segments[-1][2].date()) == (
            sensor,
            taken_at.date(),
        )
        if same_sensor_day and (error := abs(value - segments[-1][3])) <= 0.5:
            segments[-1][4:] = (
                segments[-1][4] + 1,
                taken_at,
                max(segments[-1][6], error),
            )
        else:
            segments.append(
                [row["reading_id"], sensor, taken_at, value, 1, taken_at, 0.0]
            )
    return segments


def backfill_relay(data_dir):
    results_by_seq = {
        row["seq"]: (row["ingestor_id"], row["outcome"], 0)
        for row in _simulate_ingestion(data_dir)
    }
    for row in _simulate_relay(data_dir):
        receivers = row["receivers"]
        outcome = (
            "hub_dropped"
            if receivers is None
            else "delivered" if receivers else "unheard"
        )
        results_by_seq[row["seq"]] = row["ingestor_id"], outcome, len(receivers or ())
    assert len({outcome for _, outcome, _ in results_by_seq.values()}) == 7
    return [(seq, *result) for seq, result in results_by_seq.items()]


def reconcile_hops(data_dir):
    sent = Counter(
        (r["ingestor_id"], *r["fields"])
        for r in _simulate_ingestion(data_dir)
        if "fields" in r
    )
    received = Counter(
        (r["ingestor_id"], *r["fields"]) for r in _merged_requests(data_dir)
    )
    totals = defaultdict(lambda: np.zeros(5, int))
    for join_key in sent | received:
        n_sent = sent[join_key]
        n_received = received[join_key]
        totals[join_key[:2]] += (
            n_sent,
            n_received,
            min(n_sent, n_received),
            max(n_sent - n_received, 0),
            max(n_received - n_sent, 0),
        )
    return [(*key, *counts.tolist()) for key, counts in totals.items()]


def clipped_baselines(data_dir):
    expected = []
    for (sensor,), readings in group_rows(
        load_measurements(data_dir), "sensor"
    ).items():
        values, clip_iterations = [row["value"] for row in readings], 0
        while True:
            mean = statistics.mean(values)
            stddev = statistics.stdev(values) if len(values) > 1 else None
            inliers = [
                value
                for value in values
                if not stddev or abs(value - mean) <= 3 * stddev
            ]
            if inliers == values:
                break
            values, clip_iterations = inliers, clip_iterations + 1
        counts = len(values), len(readings) - len(values), clip_iterations
        expected.append((sensor, *counts, mean, stddev, min(values), max(values)))
    return expected


def level_shifts(data_dir):
    def sum_squared_errors(segment):
        return statistics.pvariance(segment) * len(segment)

    def find_change_points(hours, means, depth):
        split_indices = range(24, len(means) - 23)
        costs = {
            k: sum_squared_errors(means[:k]) + sum_squared_errors(means[k:])
            for k in split_indices
        }
        if costs:
            k = min(costs, key=costs.get)
            mean_before = statistics.fmean(means[:k])
            mean_after = statistics.fmean(means[k:])
            if abs(mean_before - mean_after) > 3:
                yield hours[k], mean_before, mean_after, depth
                yield from find_change_points(hours[:k], means[:k], depth + 1)
                yield from find_change_points(hours[k:], means[k:], depth + 1)

    expected = []
    for (sensor,), readings in group_rows(
        load_measurements(data_dir), "sensor"
    ).items():
        hourly = sorted(group_rows(readings, "hour_start").items())
        means = [
            Fraction(statistics.fmean(r["value"] for r in hour_rows))
            for _, hour_rows in hourly
        ]
        expected += [
            (sensor, *shift)
            for shift in find_change_points([hour for (hour,), _ in hourly], means, 1)
        ]
    return expected


def sensor_drift(data_dir):
    max_time_skew = timedelta(days=7)
    valid_readings = [
        r
        for r in load_measurements(data_dir)
        if abs(r["taken_at"] - r["queued_at"]) <= max_time_skew
    ]
    expected = []
    for (sensor,), readings in group_rows(valid_readings, "sensor").items():
        times, y = [row["taken_at"] for row in readings], np.array(
            [row["value"] for row in readings]
        )
        if (
            len({time.date() for time in times}) >= 3
            and len({time.hour for time in times}) >= 12
        ):
            start_time = min(times)
            t = np.array([(time - start_time) / timedelta(days=1) for time in times])
            x = np.column_stack([t**0, t, np.sin(math.tau * t), np.cos(math.tau * t)])
            intercept, slope, sin_coef, cos_coef = coefficients = np.linalg.lstsq(x, y)[
                0
            ]
            rmse = np.sqrt(np.mean((y - x @ coefficients) ** 2))
            expected.append(
                (
                    sensor,
                    len(readings),
                    intercept,
                    slope,
                    math.hypot(sin_coef, cos_coef),
                    rmse,
                )
            )
    return expected
