"""Generate a small synthetic fleet with frequent ties, boundaries, bursts, nulls and duplicates.

Timestamps are coarse-grained so that events often coincide with each other and with window,
session and outage boundaries. Rows are written in random order.
"""

import math
import random
from datetime import timedelta

from tests.support import naive
from tests.support.cases import ALL_PAYLOADS, MALFORMED_BODIES, VALID_BODIES
from tests.support.tables import EPOCH, START, at, payload, write_table

SENSOR_NAMES = [
    "hot",
    "hot",
    "hot",
    "a",
    "A",
    "a ",
    "",
    "ü",
    "\uffee",
    "\U0001f321",
    'q"\\,{"value":',
]
TOPICS = ["sensors", "sensors/", "sensors//a/b", "sensors/+"]
TOPICS += ["Sensors/a", "/sensors/a", "$SYS/a", ""]
PATTERNS = [None, "", "#", "+", "+/+", "+/#", "/+/#"]
PATTERNS += ["sensors/#", "sensors/#", "sensors/+", "$SYS/#"]
PATTERNS += [
    "sensors/a",
    "sensors/",
    "sensors/#/a",
    "sensors/a#",
    "sensors/.",
    "sensors/+/+/b/#",
]
EDGE_CASE_VALUES = [None, 0.0, -0.0, math.nan, math.inf, -math.inf, 1e21, 2.5e-8]

# Traffic spans 30 minutes around midnight, with a burst across several windows just before it.
MIDNIGHT = 86_400
FIRST_SECOND = int(START.timestamp())


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    tables = {
        "ingestors": [
            (1, "unsized", 1, None),
            (2, "tiny", 1, 2),
            (3, "negative", 2, -1),
            (4, "unrouted", None, 3),
            (5, "large", 1, 2000),
            (9, "idle", 3, 0),
        ],
        "topic_filters": [
            (n, rng.choice([None, "desk"]), p) for n, p in enumerate(PATTERNS)
        ],
        "events": [
            (n % 5, None, SENSOR_NAMES[n], v, '{"k": 1}')
            for n, v in enumerate(EDGE_CASE_VALUES)
        ],
        "broker_messages": _generate_messages(rng),
        "gateway_requests": _generate_requests(rng),
        "wire_requests": _generate_wire_requests(rng),
        "subscriber_actions": _with_duplicates(rng, _generate_actions(rng)),
        "link_outages": _with_duplicates(rng, _generate_outages(rng)),
        "service_logs": _with_duplicates(rng, _generate_logs(rng)),
        "sensor_readings": _with_duplicates(rng, _generate_readings(rng)),
        "sensor_inspections": [
            (
                n,
                rng.choice([*SENSOR_NAMES, "unheard"]),
                at(MIDNIGHT * (n % 7)).date(),
                verdict,
            )
            for n, verdict in enumerate([True, False, None] * 10)
        ],
    }
    for name, records in tables.items():
        write_table(data_dir, name, rng.sample(records, len(records)))


def _with_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 10)


def _random_second(rng, step=5):
    return MIDNIGHT + rng.randrange(-900, 900, step)


def _generate_arrivals(rng, baseline_count, burst_count):
    times = [
        _random_second(rng) + rng.choice([0, 0, 2.5]) for _ in range(baseline_count)
    ]
    times += [
        MIDNIGHT + rng.choice([-15, -10, -10, -9, -8, -7.5, -6, -5])
        for _ in range(burst_count)
    ]
    times += [4 * MIDNIGHT, 5 * MIDNIGHT]
    return enumerate(map(at, rng.sample(times, len(times))))


def _generate_messages(rng):
    records = []
    for seq, arrived_at in _generate_arrivals(rng, 900, 2600):
        default_body = payload(
            rng.choice(SENSOR_NAMES), rng.choice([0.0, -0.0, 1.5, rng.randrange(40)])
        )
        body = (
            ALL_PAYLOADS[seq // 12 % len(ALL_PAYLOADS)]
            if seq % 12 == 0
            else default_body
        )
        topic = rng.choice(TOPICS) if rng.random() < 0.1 else "sensors/a"
        records.append(
            (seq, arrived_at, rng.choice([1] * 14 + [2, 2, 3, 4, 5, 7]), topic, body)
        )
    return records


def _generate_requests(rng):
    edge_case_times = [
        None,
        (None, None),
        (-62135596800, 0),
        (253402300799, 999999999),
        (253402300800, 0),
    ]
    records = []
    for seq, arrived_at in _generate_arrivals(rng, 900, 1800):
        recent_time = (
            FIRST_SECOND + _random_second(rng),
            rng.choice([None, 999, -1, 123456789]),
        )
        taken = rng.choice(
            [
                recent_time,
                recent_time,
                (FIRST_SECOND, None),
                rng.choice(edge_case_times),
            ]
        )
        gateway = rng.choice([1] * 12 + [2, 3])
        ingestor = rng.choice([1, 1, 2, 3, None])
        value = rng.choice([1.5, 1.5, rng.choice(EDGE_CASE_VALUES)])
        sensor = rng.choice([None, *SENSOR_NAMES])
        records.append((seq, arrived_at, gateway, 1, ingestor, sensor, value, taken))
    gateway_chain = rng.sample(range(10, 50), 40)
    for n, gateway in enumerate(gateway_chain):
        for link in (n, n + 1):
            sensor = f"link-{link}" if link % 30 else None
            records.append(
                (len(records), at(MIDNIGHT), gateway, 1, None, sensor, None, None)
            )
    return records


def _generate_wire_requests(rng):
    records = []
    for seq, arrived_at in _generate_arrivals(rng, 300, 300):
        body = naive.encode_body(
            rng.choice(SENSOR_NAMES), rng.choice([1.5, -0.0]), FIRST_SECOND, 0
        )
        if seq % 5 == 0:
            body = bytes.fromhex(rng.choice(list(VALID_BODIES)))
        if seq < len(MALFORMED_BODIES):
            body = bytes.fromhex(MALFORMED_BODIES[seq])
        stream_key = rng.choice([1, 1, 2]), rng.randrange(8)
        records.append((seq, arrived_at, *stream_key, rng.choice([1, 2, None]), body))
    return records


def _generate_actions(rng):
    records = [(0, 1, at(MIDNIGHT - 4000), "register")]
    records += [
        (0, 1, at(MIDNIGHT + offset), "pong") for offset in range(-4000, 1100, 50)
    ]
    for subscriber in range(1, 90):
        gateway = rng.choice([1, 1, 2, 8])
        start = _random_second(rng, 10)
        if subscriber < 12:
            start = MIDNIGHT + rng.choice([-20, -10, -8, -6, -5.5])
        key = subscriber % 80, gateway
        records.append((*key, at(start), rng.choice(["register"] * 6 + ["Register"])))
        for _ in range(rng.randrange(7)):
            action = rng.choice(["pong"] * 5 + ["unregister", "register", "PONG", None])
            offset = rng.choice([-30, 0, 0, 1, 30, 60, 60, 90, 120, 150])
            records.append((*key, at(start + offset), action))
    return records


def _generate_outages(rng):
    records = [(99, 3, at(MIDNIGHT + 300), None, None)]
    for outage_id in range(60):
        down_second = _random_second(rng, 30)
        up_at = at(
            down_second
            + rng.choice([-30, 0, 30, 30, 60, 60, 700 if outage_id < 3 else 30])
        )
        ingestor = rng.choice([1, 2, 3, 8])
        reason = rng.choice([None, "", "a", "b"])
        records.append((outage_id, ingestor, at(down_second), up_at, reason))
    return records


def _generate_logs(rng):
    other_entries = [
        None,
        "START workers=4",
        "STARTLED",
        "start",
        "STOP requested",
        "STOP drained",
    ]
    other_entries += [
        "STOP timed out",
        "STOP drained ",
        "QUEUE 1/2 (50.0%) processed=1",
    ]
    other_entries.append("QUEUE 1/2 (50.0%) processed=1 dropped=0\n")
    other_entries.append("QUEUE 0/0 (0.0%) processed=0 dropped=0")
    records = []
    for log_id in range(500):
        second = rng.randrange(-1500, 1500, 10)
        counters = f"processed={second + 1500 + rng.randrange(9)} dropped={(second + 1500) // 400}"
        status = f"QUEUE {rng.randrange(9)}/8 (1.0%) {counters}"
        entry = rng.choice(other_entries) if rng.random() < 0.3 else status
        records.append(
            (log_id, rng.choice([1, 1, 2]), at(second - 2 * MIDNIGHT), entry)
        )
    return records


def _generate_readings(rng):
    points = [("once", 5.0, at(900)), ("twice", 5.0, at(0)), ("twice", 7.0, at(7200))]
    points += [("hot", 20.0, None), (None, 20.0, at(8 * MIDNIGHT))]
    points += [("hot", 20.0, EPOCH - timedelta(seconds=s)) for s in (0.5, 1000, -1000)]
    points += [("flat", 0.1, at(hour * 3600)) for hour in range(100)]
    for phase, sensor in enumerate(SENSOR_NAMES):
        second, stuck_value = 0, None
        while second < 7 * MIDNIGHT:
            second += rng.choice(
                [0, 1, 450, 900, 1800, 1800, 3600, 7200, 10_800, 10_801]
            )
            level = (
                20
                + 6 * math.sin(second / MIDNIGHT * math.tau + phase)
                + rng.gauss(0, 1)
            )
            level += 7 * (phase % 2) * (second > 3 * MIDNIGHT)
            if rng.random() < 0.06:
                stuck_value = rng.choice([None, None, None, 0.0, 29.0])
            value = (
                level if stuck_value is None else stuck_value or rng.choice([0.0, -0.0])
            )
            if rng.random() < 0.06:
                value = rng.choice(
                    [*EDGE_CASE_VALUES[: phase + 1], 10.0, 11.0, 30.0, 90.0, 9.5]
                )
            points.append((sensor, value, at(second)))
    records = []
    for reading_id, (sensor, value, taken_at) in enumerate(
        rng.sample(points, len(points))
    ):
        delay = timedelta(seconds=rng.choice([0] * 12 + [-600, 1800, 5400, 90_000]))
        queued_at = max(taken_at or START, START) + delay
        nanos = rng.choice([None, -1, 0, 120_000_000, 999_999_999, 1_000_000_000])
        publisher = rng.choice([1, 2]) if sensor == "hot" else len(sensor or "") % 2 + 1
        records.append(
            (reading_id, publisher, queued_at, sensor, value, taken_at, nanos)
        )
    return records
