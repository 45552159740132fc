"""Dealing rows into shards by jump consistent hashing (Lamping and Veach, 2014), with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.steps import store
from tallyhouse.operators.ordering import RunningTotal, add_running_totals

# The multiplier of the algorithm's linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
MAX_SHARDS = (1 << 31) - 1
# A key jumps about ln(shards) times. With the most shards allowed, the chance of more jumps than this is under 1e-50.
MAX_JUMPS = 128

_TWO_POW_32 = 1 << 32


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. With one more shard, a key either stays or moves to the new one."""
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")

    def state(random: Column, shard: Column, target: Column) -> Column:
        return struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(current: Column, _: Column) -> Column:
        random = _next_random(current.random)
        target = floor(
            (current.target + 1)
            * (lit(float(1 << 31)) / (shiftrightunsigned(random, 33) + 1))
        )
        return when(
            current.target < shards, state(random, current.target, target)
        ).otherwise(current)

    zero = lit(0).cast("bigint")
    jumps = sequence(lit(1), lit(min(shards, MAX_JUMPS)))
    return aggregate(jumps, state(key.cast("bigint"), zero, zero), jump).shard.cast(
        "int"
    )


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a stable key of any type. The key's text decides, so widening its type moves nothing."""
    return jump_hash(_hash_key(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard`, and its `slot` there: gapless from 0, in the shuffled order of the hashed keys.

    Slots are counted over ranges of that order, so no task holds a whole shard. Rows with the same key, and all
    with a null key, share a shard and take consecutive slots in an order that their content decides. Input columns
    called `shard` or `slot` are replaced, and an empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    keyed = rows.select(
        struct("*").alias("row"),
        shard_for_key(key, shards).alias("shard"),
        _hash_key(key).alias("hashed"),
    )
    stored = store(keyed.withColumn("content", xxhash64(to_json("row"))), "shards")
    numbered = add_running_totals(
        stored, ["shard", "hashed", "content"], {"place": RunningTotal(within=1)}
    )
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write rows as Parquet to a new folder, with one subfolder per shard. Large shards get several files."""
    rows.withColumn("shard", shard_for_key(key, shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def find_shard_moves(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change shard when the number of shards does, with their `shard` and `new_shard`."""
    placed = rows.withColumns(
        {
            "shard": shard_for_key(key, shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return placed.where("shard != new_shard")


def _hash_key(key: Column | str) -> Column:
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def _next_random(random: Column) -> Column:
    """`random * MULTIPLIER + 1` modulo 2^64, in halves, since an overflowing product is an error in ANSI mode."""
    high_factor = LCG_MULTIPLIER // _TWO_POW_32 + 1
    low_factor = LCG_MULTIPLIER % _TWO_POW_32 - _TWO_POW_32
    high = shiftrightunsigned(random, 32)
    low = _low_32_bits(random)
    low_product = low * low_factor + 1
    high_sum = (
        _low_32_bits(high * low_factor)
        + _low_32_bits(low * high_factor)
        + shiftright(low_product, 32)
    )
    return shiftleft(high_sum, 32).bitwiseOR(_low_32_bits(low_product))


def _low_32_bits(number: Column) -> Column:
    return number.bitwiseAND(_TWO_POW_32 - 1)
