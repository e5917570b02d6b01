"""Reports on payload quality: unknown keys, missing fields and rejected payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    inline,
    row_number,
    transform,
)

from gaugeway.functions.json_text import (
    member_prefixes,
    name_and_type,
    extract_top_level,
    decode_utf8,
)
from gaugeway.functions.numbers import lower_hex
from gaugeway.operators.decode import PAYLOAD_KEYS, normalize_payload_key
from gaugeway.session import materialize
from gaugeway.sources.outputs import with_arrival_date


def payload_field_census(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level key and JSON type to detect schema drift."""
    prefixes = member_prefixes(extract_top_level(decode_utf8(col("payload"))))
    member_cols = ["member_name", "json_type"]
    return (
        with_arrival_date(messages)
        .groupBy("arrival_date", prefixes.alias("heads"))
        .count()
        .select(
            "*",
            inline(array_distinct(transform("heads", name_and_type))).alias(
                *member_cols
            ),
        )
        .groupBy("arrival_date", *member_cols)
        .agg(expr("sum(count) AS messages"))
        .withColumn(
            "first_seen", F.min("arrival_date").over(Window.partitionBy(member_cols))
        )
        .withColumn(
            "known", normalize_payload_key(col("member_name")).isin(*PAYLOAD_KEYS)
        )
    )


def defaulted_fields(decoded: DataFrame) -> DataFrame:
    """Count missing fields (forwarded as zero) and explicit zero values per sensor.

    ``decoded`` is the output of ``decode_readings``, before any defaults are filled.
    """
    return (
        decoded.filter("error IS NULL")
        .groupBy(expr("coalesce(sensor, '') AS name"))
        .agg(
            expr("count(*) AS readings"),
            expr("count_if(sensor IS NULL) AS missing_sensor"),
            expr("count_if(value IS NULL) AS missing_value"),
            expr("count_if(seconds IS NULL) AS missing_time"),
            expr("count_if(value = 0) AS true_zero"),
        )
        .withColumnRenamed("name", "sensor")
    )


def sample_rejected_payloads(
    rejected: DataFrame, samples_per_stratum: int = 20
) -> DataFrame:
    """Return a deterministic sample of rejected payloads, stratified by day and error.

    Weights sum to the total number of rejections. Messages are selected by the hash of their
    ``seq``. Spark also applies the rank limit map-side, so a large stratum is never fully shuffled.
    """
    stratum_keys = ["arrival_date", "error"]
    population = materialize(
        with_arrival_date(rejected).select("seq", *stratum_keys, "payload")
    )
    stratum_sizes = population.groupBy(stratum_keys).agg(
        expr("count(*) AS stratum_size")
    )
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        expr("sha2(string(seq), 256)")
    )
    return (
        population.withColumn("_draw", row_number().over(sample_window))
        .filter(f"_draw <= {samples_per_stratum}")
        .join(stratum_sizes, stratum_keys)
        .select(
            "seq",
            *stratum_keys,
            lower_hex("payload").alias("payload_hex"),
            "stratum_size",
            expr(
                f"stratum_size / least(stratum_size, {samples_per_stratum}) AS weight"
            ),
        )
    )
