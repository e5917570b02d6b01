"""Detection of readings that never reached a gateway, using a Bloom filter of received requests.

Spark's built-in Bloom filter is a single object that must fit in one process. This filter is a table
of 4 KiB shards built by an aggregation, so it scales with the cluster. All bits for a reading are in
the same shard, so each probe is a single lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    decode,
    explode,
    expr,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from gaugeway.functions.numbers import normalize_zero
from gaugeway.operators.skew import lookup_join
from gaugeway.sources.versioned import VersionedTable

# These settings give a false positive rate of about 0.3%.
BITS_PER_REQUEST = 12
NUM_HASHES = 8
_SHARD_BITS = 32_768


def bloom_filter_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "shard bigint, bits binary, shards bigint")


def build_bloom_filter(requests: DataFrame, expected_requests: int) -> DataFrame:
    """Build a Bloom filter sized for ``expected_requests`` and return its non-empty shards."""
    num_shards = expected_requests * BITS_PER_REQUEST // _SHARD_BITS + 1
    # Shuffle an 8-byte digest per request rather than a nearly empty shard bitmap per task.
    digests = _with_digest_and_shard(
        requests.filter("seconds IS NOT NULL"), num_shards
    ).select("shard", "digest")
    return (
        digests.distinct()
        .repartition("shard")
        .select("shard", explode(array(*_bit_positions())).alias("place"))
        .groupBy("shard")
        .agg(bitmap_construct_agg("place").alias("bits"))
        .withColumn("shards", lit(num_shards))
    )


def find_lost_readings(readings: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return readings that were definitely never received. False positives may hide a few others.

    For up to about 16 million requests, ``bloom_filter`` is broadcast and readings are not shuffled.
    """

    def get_bit(position: Column) -> Column:
        byte = substring("bits", shiftright(position, 3).cast("int") + 1, 1)
        return getbit(F.ascii(decode(byte, "ISO-8859-1")), (position % 8).cast("int"))

    first_shard = bloom_filter.first()
    hashed = _with_digest_and_shard(readings, first_shard.shards if first_shard else 1)
    joined = lookup_join(hashed, bloom_filter, ["shard"], "left")
    return joined.filter(~least(*map(get_bit, _bit_positions())).eqNullSafe(1)).select(
        readings.columns
    )


def _with_digest_and_shard(df: DataFrame, num_shards: int) -> DataFrame:
    digest = xxhash64("sensor", normalize_zero("value"), "seconds", "nanos")
    return df.withColumn("digest", digest).withColumn(
        "shard", pmod("digest", lit(num_shards))
    )


def _bit_positions() -> list[Column]:
    return [
        expr(f"pmod(xxhash64(digest, {hash_index}), {_SHARD_BITS})")
        for hash_index in range(NUM_HASHES)
    ]
