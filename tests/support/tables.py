"""Helpers for building, reading and comparing small test tables."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gaugeway.sources.schemas import INPUT_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2024, 2, 26, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def to_epoch_micros(timestamp):
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def payload(sensor="s", value=1.0, timestamp="2024-02-26T00:00:00Z"):
    return json.dumps(
        {"sensor": sensor, "value": value, "timestamp": timestamp}
    ).encode()


def message(seq, seconds, body=payload(), ingestor=1, topic="sensors/a"):
    return seq, at(seconds), ingestor, topic, body


def request(seq, seconds, gateway=1, sensor="s", value=1.0, taken=(1708905600, 0)):
    return seq, at(seconds), gateway, 1, 1, sensor, value, taken


def make_reading(reading_id, seconds, value, sensor="s", delay=0, publisher_id=1):
    return (
        reading_id,
        publisher_id,
        at(seconds + delay),
        sensor,
        value,
        at(seconds),
        None,
    )


def arrow_table(table_name, records):
    """Build an Arrow table from tuples, using the schema of the input table ``table_name``."""
    ddl = INPUT_SCHEMAS[table_name].replace("timestamp", "timestamptz")
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        db.execute(f"CREATE TABLE t ({ddl.replace('<', '(').replace('>', ')')})")
        schema = db.sql("FROM t").to_arrow_table().schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def frame(spark, table_name, records):
    return spark.createDataFrame(arrow_table(table_name, records))


def write_table(directory, table_name, records):
    path = f"{directory}/{table_name}.parquet"
    pq.write_table(arrow_table(table_name, records), path)
    return path


def append_file(directory, table_name, records):
    """Add a file to a streaming source directory, with a later mtime than the existing files."""
    Path(directory).mkdir(exist_ok=True)
    file_index = len(os.listdir(directory))
    staging_path = f"{directory}/_draft"
    pq.write_table(arrow_table(table_name, records), staging_path)
    os.utime(staging_path, (START.timestamp() + file_index,) * 2)
    os.rename(staging_path, f"{directory}/{file_index:03d}.parquet")


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_measurements(data_dir):
    """Load deduplicated readings with a sensor, timestamp and finite value; add ``hour_start``."""
    readings_by_id = {
        row["reading_id"]: row for row in load(data_dir, "sensor_readings")
    }
    return [
        row | {"hour_start": row["taken_at"].replace(minute=0, second=0, microsecond=0)}
        for row in readings_by_id.values()
        if None not in (row["sensor"], row["taken_at"], row["value"])
        and math.isfinite(row["value"])
    ]


def group_rows(records, *keys):
    groups = {}
    for row in records:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def run_sql(data_dir, sql):
    with duckdb.connect() as db:
        for table_name in INPUT_SCHEMAS:
            db.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return db.sql(sql).to_arrow_table().to_pylist()


def rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = [tuple(row.values()) for row in rows(df.select(*columns or df.columns))]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def parse_json_pairs(text):
    """Parse JSON into nested key-value pairs, so comparisons check key order but not formatting."""
    return json.loads(text, object_pairs_hook=tuple) if text else text


def collect_parsed_rows(df):
    """Collect all rows, applying ``parse_json_pairs`` to any ``frame`` or ``payload`` column."""
    return [
        row
        | {
            name: parse_json_pairs(row[name])
            for name in ("frame", "payload")
            if name in row
        }
        for row in rows(df)
    ]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and float rounding errors."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_rows(records):
    def to_naive_utc(value):
        is_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_aware else value

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, repr(row)

    normalized = [
        {name: to_naive_utc(value) for name, value in row.items()} for row in records
    ]
    return sorted(normalized, key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
