"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These
operators instead count each distinct value and compute cumulative counts block by block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.operators.joins import lookup_join
from lotlens.operators.running import RunningAggregate, add_running_aggregates

# Blocks are log-scaled, with a relative width of 0.1% for magnitudes down to _MIN_SCALE. The full
# range of doubles maps to fewer than two million blocks.
_BLOCKS_PER_LOG_UNIT = 1_000
_MIN_SCALE = 1e-9


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value of ``value_col``, with its count in ``copies``."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )


def add_smaller_count(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``smaller``, the number of rows in the group with a lower value, to numeric :func:`value_counts` output."""
    block_no = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(value_col) / _MIN_SCALE)
        * _BLOCKS_PER_LOG_UNIT
    )
    cumulative_df = add_running_aggregates(
        counts_df,
        keys,
        block_no,
        [value_col],
        smaller=RunningAggregate(F.sum, F.col("copies")),
    )
    return cumulative_df.withColumn("smaller", F.col("smaller") - F.col("copies"))


def add_average_rank(
    df: DataFrame, keys: Sequence[str], rank_columns: Mapping[str, str]
) -> DataFrame:
    """Add within-group ranks, averaging ties. ``rank_columns`` maps each output column to the column to rank by."""
    ranked_df = df
    for rank_col, value_col in rank_columns.items():
        counts_df = add_smaller_count(
            value_counts(df, keys, value_col), keys, value_col
        )
        rank_lookup_df = counts_df.selectExpr(
            *keys, value_col, f"smaller + (copies + 1) / 2 AS {rank_col}"
        )
        ranked_df = lookup_join(
            ranked_df, rank_lookup_df, [*keys, value_col], salt=False
        )
    return ranked_df


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles from :func:`value_counts` output, with one row per group and one column per named quantile.

    Quantile ``p`` is the value at position ``p * (n - 1)`` in sorted order, with linear interpolation.
    """

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("smaller") <= index, F.col(value_col)))

    def quantile(p: float) -> Column:
        position = (F.col("_size") - 1) * float(p)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("copies").alias("_size"))
    cumulative_df = lookup_join(
        add_smaller_count(counts_df, keys, value_col), group_sizes_df, keys, salt=False
    )
    return cumulative_df.groupBy(*keys).agg(
        *[quantile(p).alias(name) for name, p in quantiles.items()]
    )
