"""Stable sharding by jump consistent hashing, in built-in expressions only.

The hash is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). It
needs no table, and going from n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gaugeway.functions.binding import let
from gaugeway.llm.columns import unique_column_name
from gaugeway.llm.lookups import join_with_prefilter, anti_join_keys
from gaugeway.session import materialize, parallelism

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_BITS = (1 << 32) - 1
# A key jumps about ln(shards) times. The chance of this many jumps is below 1e-50.
_MAX_JUMPS = 128
_MAX_BLOCKS = 1 << 18
HOT_ID_ROWS = 10_000


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit integer ``key``."""
    if not 0 < shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit integer, got {shards}")

    def state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(seed.alias("seed"), shard.alias("shard"), target.alias("target"))

    def jump(now: Column, _: Column) -> Column:
        def land(seed: Column) -> Column:
            stride = float(1 << 31) / (shiftrightunsigned(seed, 33) + 1)
            return state(seed, now.target, floor((now.target + 1) * stride))

        return when(now.target < shards, let(_next_seed(now.seed), land)).otherwise(now)

    def finish(last: Column) -> Column:
        unfinished = raise_error("a key did not settle on a shard")
        return when(last.target < shards, unfinished).otherwise(last.shard.cast("int"))

    zero = lit(0).cast("long")
    jumps = array_repeat(zero, min(shards, _MAX_JUMPS))
    return aggregate(jumps, state(key.cast("long"), zero, zero), jump, finish)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of any ``key``. Its text is hashed, so widening its type moves no row."""
    return jump_hash(xxhash64(key.cast("string")), shards)


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, which only ``key`` and ``shards`` decide, and its ``slot`` there.

    Slots run from 0 without gaps, in the order of a hash of ``id_column``, which mixes a shard for
    training. They are counted in blocks of that hash, so neither a shard nor a hot key passes
    through one task. Before ``rows`` is read whole, those two columns are read twice.

    Null is a key and an id like any other. Repeated rows share a shard and take consecutive slots.
    Ids with over ``HOT_ID_ROWS`` rows take the last slots, in any order, counted by many tasks.
    """
    order, block, start = (
        unique_column_name(rows, stem) for stem in ("order", "block", "start")
    )
    # Were it nullable, the join below would hash a second time just to filter out nulls.
    shard = coalesce(shard_of(col(key), shards), lit(0))
    blocks_per_shard = min(16 * parallelism(rows.sparkSession), _MAX_BLOCKS) // shards
    block_bits = blocks_per_shard.bit_length()
    mixed = shiftrightunsigned(xxhash64(lit("slot"), col(id_column).cast("string")), 1)
    placed = rows.withColumns(
        {"shard": shard, order: mixed, block: shiftright(mixed, 63 - block_bits)}
    )
    in_block = Window.partitionBy("shard", block).orderBy(order, id_column)
    slot = row_number().over(in_block).cast("long") - 1
    if block_bits:
        placed = _salt_hot_ids(placed, order, block, 1 << block_bits)
        # There are at most 4 * _MAX_BLOCKS blocks, however many rows there are.
        running = F.sum("count").over(Window.partitionBy("shard").orderBy(block))
        sizes = placed.groupBy("shard", block).count()
        starts = sizes.select("shard", block, (running - col("count")).alias(start))
        placed = placed.join(broadcast(starts), ["shard", block])
        slot += col(start)
    return placed.withColumn("slot", slot).drop(order, block, start)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store the result of ``assign_shards`` as one folder per shard, each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _salt_hot_ids(placed: DataFrame, order: str, block: str, blocks: int) -> DataFrame:
    """Deal the rows of ids that very many share to as many further blocks as there are ``blocks``.

    No hash tells equal rows apart, so they are dealt by position, and stored to keep that fixed.
    """
    counts = placed.select(order).groupBy(order).count()
    hot = materialize(counts.filter(col("count") > HOT_ID_ROWS).select(order))
    if hot.isEmpty():
        return placed
    further = blocks + pmod(xxhash64(monotonically_increasing_id()), lit(blocks))
    dealt = materialize(
        join_with_prefilter(placed, hot, order).withColumn(block, further)
    )
    return anti_join_keys(placed, col(order), hot).unionByName(dealt)


def _next_seed(seed: Column) -> Column:
    """``seed * _MULTIPLIER + 1`` modulo 2**64, from 32-bit halves whose products never overflow."""
    # The multiplier's lower half is taken as a negative number, which makes it small enough.
    factor_high = (_MULTIPLIER >> 32) + 1
    factor_low = (_MULTIPLIER & _LOW_BITS) - (1 << 32)
    high = shiftrightunsigned(seed, 32)
    low = seed.bitwiseAND(_LOW_BITS)
    new_low = low * factor_low + 1
    new_high = (
        shiftright(new_low, 32)
        + low * factor_high
        + (high * factor_low).bitwiseAND(_LOW_BITS)
    )
    return shiftleft(new_high, 32).bitwiseOR(new_low.bitwiseAND(_LOW_BITS))
