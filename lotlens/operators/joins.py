"""Join operators: skew-tolerant lookups, suffixed and multi-way left joins, and the as-of join."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.functions.times import HOUR, time_bucket
from lotlens.operators.columns import literal_array, rename, require_unique_names
from lotlens.operators.running import RunningAggregate, add_running_aggregates

# Maximum number of keys salted per join. Any key outside the top 100 has under 1% of the rows.
_MAX_HOT_KEYS = 100
_MIN_HOT_ROWS = 1_000
_SALTS_PER_TASK = 8

# Maximum Bloom filter size in 64-bit words (1 MiB).
_MAX_BLOOM_FILTER_WORDS = 1 << 17


def _parse_byte_size(size: str) -> float:
    """Convert a size from a Spark config or query plan, such as ``10MB``, ``-1`` or ``1.5 KiB``, to bytes."""
    number, unit = re.match(
        r"(-?[0-9.]+(?:e\+[0-9]+)?) ?([kmgtpe]?)", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** "bkmgtpe".index(unit or "b")


def estimate_size_bytes(table: DataFrame) -> float:
    """Return Spark's estimate of the table's size. For file-backed tables this is the total file size."""
    [plan], *_ = table.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {table}", table=table
    ).collect()
    size_match = re.search(r"Statistics\(sizeInBytes=([0-9][^,)]*)", plan)
    return _parse_byte_size(size_match[1]) if size_match else float("inf")


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= _parse_byte_size(
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_hot_hashes(
    df: DataFrame, n_rows: int, hash_counts: Iterable[tuple[int, int]]
) -> list[int]:
    """From ``(key_hash, count)`` pairs, select the hashes that would each fill over half an average shuffle partition."""
    threshold = max(n_rows / _get_shuffle_partitions(df) / 2, _MIN_HOT_ROWS)
    hot_counts = sorted(
        ((count, key_hash) for key_hash, count in hash_counts if count > threshold),
        reverse=True,
    )
    return sorted(key_hash for _, key_hash in hot_counts[:_MAX_HOT_KEYS])


def find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the hot join keys in ``df``, using an approximate top-k sketch."""
    top_k_sql = f"approx_top_k(xxhash64({', '.join(map(quoted, on))}), {_MAX_HOT_KEYS})"
    return select_hot_hashes(df, *df.selectExpr("count(*)", top_k_sql).first())


def salt_join_inputs(
    df: DataFrame, table: DataFrame, hot_hashes: Sequence[int], split_copies: bool
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides to spread rows whose ``_key_hash`` is in ``hot_hashes``. Other rows get salt 0."""
    is_hot = (
        f"_key_hash IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    n_salts = _SALTS_PER_TASK * _get_shuffle_partitions(df)
    # Unlike a random salt, a hash of the row's values and partition ID is stable across task retries.
    hash_inputs = ["spark_partition_id()"] if split_copies else []
    hash_inputs += [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    return (
        df.selectExpr(
            "*",
            f"if({is_hot}, pmod(hash({', '.join(hash_inputs)}), {n_salts}), 0) AS _salt",
        ),
        table.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _salt"
        ),
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salt: bool | Sequence[int] = True,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one row per key.

    Spark broadcasts the table if it is small enough. Otherwise, an extra scan of ``df`` detects hot
    keys; their rows are salted across all tasks, and the matching ``table`` row is replicated for
    each salt. If that scan would recompute expensive work, set ``salt`` to ``False`` or to the
    result of :func:`find_hot_key_hashes`.

    Adaptive query execution (AQE) handles any remaining skew. It skips this optimisation when an
    adjacent aggregate or join shares the join's partitioning, so the join uses temporary key columns
    that no other operator can share. The join is null-safe: null keys match, as in ``groupBy``.
    """
    key_list = ", ".join(map(quoted, on))
    key_exprs = [f"xxhash64({key_list}) AS _key_hash", f"struct({key_list}) AS _key"]
    key_casts = {
        name: F.col(quoted(name)).cast(df.schema[name].dataType) for name in on
    }
    df, table = df.selectExpr("*", *key_exprs), table.withColumns(key_casts).selectExpr(
        "*", *key_exprs
    ).drop(*on)
    join_keys = ["_key_hash", "_key"]

    if salt and not df.isStreaming and not _will_be_broadcast(table):
        if hot_hashes := find_hot_key_hashes(df, on) if salt is True else salt:
            df, table = salt_join_inputs(df, table, hot_hashes, split_copies=True)
            join_keys.append("_salt")
    return df.join(table, join_keys, how).drop(*join_keys)


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``. Duplicate keys have no effect and null keys never match."""
    key_columns = [quoted(name) for name in on]
    return lookup_join(
        df,
        keys_df.select(*key_columns).dropna(subset=key_columns).distinct(),
        on,
        "left_semi",
    )


def build_key_filter(keys_df: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter predicate from the single column of ``keys_df``.

    Use it to prefilter wide rows before a shuffle. It allows false positives, so an exact join must
    follow. The bit set has a bounded size, so the false positive rate climbs with millions of keys.
    """
    [key_column] = map(quoted, keys_df.columns)
    bits_df = keys_df.selectExpr(
        f"pmod(xxhash64({key_column}), {64 * _MAX_BLOOM_FILTER_WORDS}) AS bit"
    )
    sparse_words = (
        bits_df.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    words = np.zeros(1 << (sparse_words.num_rows // 2).bit_length(), np.int64)
    np.bitwise_or.at(
        words, sparse_words[0].to_numpy() % len(words), sparse_words[1].to_numpy()
    )
    bit_set = literal_array(words.tolist(), "bigint")

    def might_contain(key: Column) -> Column:
        bit = F.pmod(F.xxhash64(key), F.lit(64 * len(words))).cast("int")
        return F.bit_get(bit_set[F.shiftright(bit, 6)], bit % 64) == 1

    return might_contain


def left_join_suffixed(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str
) -> DataFrame:
    """Perform a one-to-many left join, appending ``suffix`` to colliding column names from ``right``.

    Spark cannot split a skewed key on the right side of a left join, so this runs an inner lookup
    join and unions it with the unmatched left rows.
    """
    colliding_columns = set(left.columns).intersection(right.columns).difference(on)
    key_columns = [quoted(name) for name in on]
    right = rename(right, {name: name + suffix for name in colliding_columns}).dropna(
        subset=key_columns
    )
    unmatched_df = lookup_join(
        left, right.select(*key_columns).distinct(), on, "left_anti", salt=False
    )
    return unmatched_df.unionByName(
        lookup_join(right, left, on, "inner"), allowMissingColumns=True
    )


def _left_join_all(
    df: DataFrame, tables: Sequence[DataFrame], key: str, salt: bool | Sequence[int]
) -> DataFrame:
    on = [key]
    if salt and not df.isStreaming and not all(map(_will_be_broadcast, tables)):
        if hot_hashes := find_hot_key_hashes(df, on) if salt is True else salt:
            key_hash = F.xxhash64(F.col(quoted(key)).cast(df.schema[key].dataType))
            hashed_df = df.withColumn("_key_hash", key_hash)
            salted_pairs = [
                salt_join_inputs(
                    hashed_df,
                    table.withColumn("_key_hash", key_hash),
                    hot_hashes,
                    split_copies=True,
                )
                for table in tables
            ]
            df, tables, on = (
                salted_pairs[0][0],
                [table.drop("_key_hash") for _, table in salted_pairs],
                [key, "_salt"],
            )
    return reduce(lambda left, right: left.join(right, on, "left"), tables, df)


def join_wide_tables(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    key: str,
    salt: bool | Sequence[int] = True,
) -> DataFrame:
    """Left-join wide tables with one row per ``key`` to ``df``. ``tables`` maps a column suffix to each table.

    The result has the key, the tables' columns and then those of ``df``. Each table is packed into one
    struct, which a join copies as a single value, and all joins share one partitioning, so each input
    is shuffled once. Hot keys are salted as in :func:`lookup_join`.
    """
    projections, packed_dfs = [], []
    for table_idx, (suffix, table) in enumerate(tables.items()):
        if value_columns := [name for name in table.columns if name != key]:
            projections += [
                (f"_table_{table_idx}.{quoted(name)}", name + suffix)
                for name in value_columns
            ]
            packed_dfs.append(
                table.selectExpr(
                    quoted(key),
                    f"struct({', '.join(map(quoted, value_columns))}) AS _table_{table_idx}",
                )
            )
    projections = [
        (quoted(key), key),
        *projections,
        *[(quoted(name), name) for name in df.columns if name != key],
    ]
    require_unique_names(name for _, name in projections)
    if len(packed_dfs) > 1:
        df = _left_join_all(df, packed_dfs, key, salt)
    elif packed_dfs:
        df = lookup_join(df, packed_dfs[0], [key], salt=salt)
    return df.selectExpr(
        *[f"{source} AS {quoted(name)}" for source, name in projections]
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    strict: bool = True,
    forward: bool = False,
    block: timedelta = HOUR,
) -> DataFrame:
    """Join each left row to the latest earlier right row with the same key, or the next later one if ``forward``.

    Equal timestamps match unless ``strict``. The right columns are added, and are null for unmatched
    rows. Ties between right rows are broken by taking the maximum of their remaining columns, in
    order. To avoid a range join, both sides are unioned and sorted per key and time ``block``, and the
    nearest right row is propagated with a running aggregate. Longer blocks are cheaper, and are safe
    when the left side has one row per key and timestamp.
    """
    value_columns = [name for name in right.columns if name not in (*on, right_time)]
    candidates_df = (
        right.dropna(subset=[*on, right_time])
        .groupBy(*on, F.col(right_time).alias("_time"))
        .agg(F.max(F.struct(right_time, *value_columns)).alias("_candidate"))
    )
    combined_df = left.withColumn("_time", F.col(left_time)).unionByName(
        candidates_df, allowMissingColumns=True
    )

    is_left = F.col("_candidate").isNull()
    block_no = time_bucket("_time", block)
    if forward:
        block_no = -block_no
        time_order = F.desc_nulls_first("_time")
        agg_func = F.min
    else:
        time_order = F.asc_nulls_first("_time")
        agg_func = F.max
    order_by = [time_order, ~is_left if strict else is_left]
    matched_df = add_running_aggregates(
        combined_df,
        on,
        block_no,
        order_by,
        _match=RunningAggregate(agg_func, F.col("_candidate")),
    )
    return matched_df.filter(is_left).select(*map(quoted, left.columns), "_match.*")
