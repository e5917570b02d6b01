"""Dead-band compression of readings for long-term storage."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros

from gaugeway.functions.timestamps import utc_date
from gaugeway.operators.ordered import with_adjacent_rows, with_running_aggregates
from gaugeway.operators.skew import range_block_id, lookup_join
from gaugeway.series.readings import TAKEN_ORDER, distinct_measurements
from gaugeway.session import materialize, register_pickle_by_value
from gaugeway.sources.versioned import VersionedTable

register_pickle_by_value(__name__)

_SENSOR_DAY = ["sensor", "taken_date"]
_COMPRESSED_SCHEMA = (
    "reading_id bigint, sensor string, taken_at {time}, value double, readings bigint, "
    "until_at {time}, max_error double"
)


@dataclass
class _CompressedReading:
    reading_id: int
    sensor: str
    taken_at: int
    value: float
    readings: int = 0
    until_at: int = 0
    max_error: float = 0.0


def compressed_readings_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the compressed readings table, partitioned by date.

    Each row represents ``readings`` original readings, all within ``max_error`` of its value.
    """
    schema = f"{_COMPRESSED_SCHEMA.format(time='timestamp')}, taken_date date"
    return VersionedTable(
        spark, f"{output}/compressed_readings", schema, ["taken_date"]
    )


def compress_readings(
    readings: DataFrame, output: str, dead_band: float = 0.5, busy_day: int = 100_000
) -> None:
    """Store only the readings that differ from the last stored one by more than ``dead_band``.

    State resets for each sensor and UTC day, and a rerun overwrites the table. Each decision depends
    on the previous one, so tasks stream over sorted readings, holding one at a time. A sensor-day
    with more than ``busy_day`` readings is first split at jumps that must be stored regardless of
    earlier readings.
    """
    if not dead_band >= 0:
        raise ValueError(f"dead_band must not be negative, got {dead_band}")
    measurements = distinct_measurements(readings)
    with_date = materialize(measurements.withColumn("taken_date", utc_date("taken_at")))
    skewed_days = with_date.groupBy(_SENSOR_DAY).count().filter(f"count > {busy_day}")
    with_skew_counts = lookup_join(with_date, skewed_days, _SENSOR_DAY, "left")
    unsplit_days = with_skew_counts.filter("count IS NULL").withColumn("part", lit(0))
    segments = unsplit_days.unionByName(
        _segment_at_jumps(with_skew_counts.filter("count > 0"), dead_band)
    )
    timestamp_cols = {name: timestamp_micros(name) for name in ("taken_at", "until_at")}
    compressed = (
        segments.repartition(*_SENSOR_DAY, "part")
        .sortWithinPartitions("taken_date", "sensor", "part", *TAKEN_ORDER)
        .selectExpr(
            "reading_id", "unix_micros(taken_at)", "value", *_SENSOR_DAY, "part"
        )
        .mapInArrow(
            partial(_apply_dead_band, dead_band=dead_band),
            _COMPRESSED_SCHEMA.format(time="bigint"),
        )
        .withColumns(timestamp_cols)
        .withColumn("taken_date", utc_date("taken_at"))
    )
    compressed_readings_table(readings.sparkSession, output).replace(
        compressed.hint("rebalance", "taken_date")
    )


def _segment_at_jumps(readings: DataFrame, dead_band: float) -> DataFrame:
    """Assign segment IDs, starting a new segment at each jump larger than twice ``dead_band``.

    No stored value can be within the dead band of the readings on both sides of such a jump.
    """
    block_id = range_block_id(readings, TAKEN_ORDER)
    with_adjacent = materialize(
        with_adjacent_rows(readings, _SENSOR_DAY, TAKEN_ORDER, block_id, ["value"])
    )
    jump_flag = expr(f"int(abs(value - previous.value) > {2.000001 * dead_band}D)")
    return with_running_aggregates(
        with_adjacent, _SENSOR_DAY, TAKEN_ORDER, block_id, sums={"part": jump_flag}
    ).drop("previous", "next")


def _apply_dead_band(
    batches: Iterator[pa.RecordBatch], dead_band: float
) -> Iterator[pa.RecordBatch]:
    current_segment_key, buffer = None, []
    for batch in batches:
        for reading_id, taken_at, value, *segment_key in zip(
            *batch.to_pydict().values()
        ):
            if (
                segment_key != current_segment_key
                or abs(value - buffer[-1].value) > dead_band
            ):
                current_segment_key = segment_key
                buffer.append(
                    _CompressedReading(reading_id, segment_key[0], taken_at, value)
                )
            last = buffer[-1]
            last.readings, last.until_at = last.readings + 1, taken_at
            last.max_error = max(last.max_error, abs(value - last.value))
        if len(buffer) > 1:
            yield pa.RecordBatch.from_pylist(list(map(vars, buffer[:-1])))
            del buffer[:-1]
    if buffer:
        yield pa.RecordBatch.from_pylist(list(map(vars, buffer)))
