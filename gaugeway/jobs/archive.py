"""Durable storage for valid readings and rejected payloads, and recovery from quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from gaugeway.functions.json_text import NUMBER
from gaugeway.functions.timestamps import is_rfc3339, rfc3339_text
from gaugeway.operators.decode import (
    decode_readings,
    fill_defaults,
    receive_messages,
    split_invalid,
)
from gaugeway.session import materialize, spread, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.outputs import quarantine_table, readings_table, with_arrival_date


def archive_readings(
    messages: DataFrame, output: str, settings: RelaySettings = DEFAULT_SETTINGS
) -> None:
    """Append subscribed messages to the readings table, or to the quarantine table if rejected.

    Messages whose ``seq`` is already stored are skipped, so loads can safely overlap or repeat,
    and an interrupted load can be resumed by rerunning it.
    """
    spark = messages.sparkSession
    readings = readings_table(spark, output)
    quarantine = quarantine_table(spark, output)
    new_messages = spread(messages, "seq")
    if readings.exists() or quarantine.exists():
        existing_seqs = (
            readings.read().select("seq").union(quarantine.read().select("seq"))
        )
        new_messages = new_messages.join(
            _filter_to_seq_range(messages, existing_seqs), "seq", "left_anti"
        )
    valid, rejected = split_invalid(
        materialize(receive_messages(new_messages, settings))
    )
    run_concurrently(
        spark,
        lambda: readings.append(with_arrival_date(valid)),
        lambda: quarantine.append(rejected),
    )


def replay_quarantine(spark: SparkSession, *, output: str) -> None:
    """Move quarantined payloads that ``repair_member`` can fix into the readings table.

    Recovered rows retain their ``first_error``. They are appended before being removed from
    quarantine, so an interruption loses no data and a rerun creates no duplicates.
    """
    readings = readings_table(spark, output)
    quarantine = quarantine_table(spark, output)
    quarantined = quarantine.read().withColumnRenamed("error", "first_error")
    retried = materialize(fill_defaults(decode_readings(quarantined, repair_member)))
    recovered, still_rejected = split_invalid(retried)
    new_readings = recovered.join(
        _filter_to_seq_range(recovered, readings.read()), "seq", "left_anti"
    )
    readings.append(with_arrival_date(new_readings))
    quarantine.replace(still_rejected.withColumn("error", col("first_error")))


def repair_member(member: Column) -> Column:
    """Fix common device errors: quoted values, epoch-second timestamps and missing time zones."""
    name = member["name"]
    json_type = member["type"]
    text = member["text"]

    def make_member(new_type: str, new_text: Column) -> Column:
        return struct(
            name.alias("name"), lit(new_type).alias("type"), new_text.alias("text")
        )

    utc_text = concat(text, lit("Z"))
    is_quoted = (
        (name == "value") & (json_type == "string") & text.rlike(rf"\A{NUMBER}\z")
    )
    is_epoch = (
        (name == "timestamp") & (json_type == "number") & text.rlike(r"\A\d{1,10}\z")
    )
    is_missing_zone = (
        (name == "timestamp") & (json_type == "string") & is_rfc3339(utc_text)
    )
    return (
        when(is_quoted, make_member("number", text))
        .when(
            is_epoch, make_member("string", rfc3339_text(text.try_cast("long"), lit(0)))
        )
        .when(is_missing_zone, make_member("string", utc_text))
        .otherwise(member)
    )


def _filter_to_seq_range(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Filter ``existing`` to the ``seq`` range of ``incoming`` for statistics-based file skipping."""
    min_seq, max_seq = incoming.agg(F.min("seq"), F.max("seq")).first()
    return existing.filter(col("seq").between(min_seq, max_seq))
