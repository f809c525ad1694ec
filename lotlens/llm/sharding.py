"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

The shard depends only on the key and the shard count, so there is no hash ring table to store or
join. Scaling from n to n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.llm.frames import add_row_number, restore_columns, stash_columns

# Multiplier of the 64-bit linear congruential generator (LCG) used in the paper.
LCG_MULTIPLIER = 2862933555777941757

# Spark raises on integer overflow, so the LCG operates on 32-bit halves. Making the low half of
# the multiplier negative keeps every partial product within a signed 64-bit integer.
_LOW_32_BITS_MASK = 0xFFFFFFFF
_TIMES_HIGH = (LCG_MULTIPLIER >> 32) + 1
_TIMES_LOW = (LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)

# A key needs about ln(n) jumps. These short loops run first; a final loop of n steps guarantees completion.
_JUMP_STEP_LIMITS = (8, 32)


def _digest(key: Column) -> Column:
    return F.md5(F.coalesce(key.cast("string"), F.lit("")))


def _jump_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
    """Build the loop state from the next LCG value, the current ``shard`` and the next jump ``target``."""
    low_product = low * _TIMES_LOW + 1
    high_sum = (
        (high * _TIMES_LOW).bitwiseAND(_LOW_32_BITS_MASK)
        + low * _TIMES_HIGH
        + F.shiftright(low_product, 32)
    )
    fields = {
        "high": high_sum.bitwiseAND(_LOW_32_BITS_MASK),
        "low": low_product.bitwiseAND(_LOW_32_BITS_MASK),
        "shard": shard,
        "target": target,
    }
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def jump_consistent_hash(key: Column, n_shards: int) -> Column:
    """Return the shard for ``key``, from 0 to ``n_shards - 1``.

    The LCG is seeded with the first 64 bits of the MD5 of the key cast to a string, so other systems
    can reproduce the result. A null key is treated as an empty string.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        stride = F.lit(float(1 << 31)) / (F.shiftright(state["high"], 1) + 1)
        next_state = _jump_state(
            state["high"],
            state["low"],
            state["target"],
            F.floor((state["target"] + 1) * stride),
        )
        return F.when(state["target"] < n_shards, next_state).otherwise(state)

    def run_jumps(state: Column, max_steps: Column) -> Column:
        return F.when(
            state["target"] < n_shards,
            F.aggregate(F.sequence(F.lit(1), max_steps), state, jump),
        ).otherwise(state)

    high, low = (
        F.conv(F.substring(_digest(key), start, 8), 16, 10).cast("long")
        for start in (1, 9)
    )
    final_state = F.aggregate(
        F.lit([*_JUMP_STEP_LIMITS, n_shards]),
        _jump_state(high, low, F.lit(0), F.lit(0)),
        run_jumps,
    )
    return final_state["shard"].cast("int")


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (position within the shard) and ``grown_shard`` (the shard at ``n_shards + 1``).

    Slots are consecutive from 0 and ordered by key digest, so rows keep their relative order when
    shards are added. Rows with the same key, including null, get adjacent slots in the same shard,
    ordered by a hash of their values. Text content has no other effect on the assignment. Empty
    input returns an empty result.
    """
    hashable_cols = [
        F.col(quoted(name)) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    sharded_df = stash_columns(
        df, key=F.col(quoted(key)), content=F.xxhash64(*hashable_cols)
    ).withColumns(
        {
            "shard": jump_consistent_hash(F.col("key"), n_shards),
            "grown_shard": jump_consistent_hash(F.col("key"), n_shards + 1),
        }
    )
    numbered_df = add_row_number(
        sharded_df, ["shard"], [_digest(F.col("key")), "content"], "slot"
    )
    return restore_columns(numbered_df, df, "shard", "slot", "grown_shard")


def find_rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with their ``shard`` and ``new_shard``."""
    key_column = F.col(quoted(key))
    assignments_df = stash_columns(
        df,
        shard=jump_consistent_hash(key_column, n_shards),
        new_shard=jump_consistent_hash(key_column, new_n_shards),
    )
    return restore_columns(
        assignments_df.filter("shard != new_shard"), df, "shard", "new_shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output as sorted Parquet files partitioned by shard. ``path`` must not exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
