"""Running aggregates over skewed groups that may be too large for one task.

``Window.partitionBy(key).orderBy(...)`` sorts a whole group in one task, and the monitor lot or
the busiest machine can account for a third of a table. This module splits each group into ordered
blocks, such as days. Each block is scanned independently, seeded with a carry-in row that holds the
aggregate of all preceding blocks. Only a group's block totals have to be processed in a single task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RunningAggregate(NamedTuple):
    """A cumulative aggregate that applies ``combine`` (``F.sum``, ``F.min`` or ``F.max``) to ``value``."""

    combine: Callable[[str], Column]
    value: Column
    include_current: bool = True


def position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within the group."""
    return RunningAggregate(F.sum, F.lit(1))


def previous_row(*columns: str) -> RunningAggregate:
    """Return an aggregate for the previous row as a struct of ``columns``, which must begin with the sort columns."""
    return RunningAggregate(F.max, F.struct(*columns), include_current=False)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``block`` must be non-decreasing in that order. ``df`` is read twice, so materialize it
    first if it is expensive to compute.
    """
    values_df = df.withColumns(
        {"_block": block, **{name: agg.value for name, agg in aggregates.items()}}
    )

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        values_df.groupBy(*keys, "_block")
        .agg(*[agg.combine(name).alias(name) for name, agg in aggregates.items()])
        .withColumns(
            {
                name: agg.combine(name).over(preceding_blocks)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_carried", F.lit(True))
    )

    block_window = Window.partitionBy("_block", *keys).orderBy(
        F.asc_nulls_last("_carried"), *order_by
    )
    running_cols = {
        name: agg.combine(name).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.include_current else -1
            )
        )
        for name, agg in aggregates.items()
    }
    return (
        values_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )
