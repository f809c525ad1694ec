"""Change point detection for level shifts in machine readings, such as after maintenance or a bath renewal."""

import sys
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.text import quoted, to_sql_literal
from lotlens.plans.runs import (
    deduplicate_runs,
    get_sensor_columns,
    union_logs,
    unit_label,
)
from lotlens.sources.tables import PlantTables

# Pickle this module by value so that executors can run the UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_KEYS = ("process", "eqp_id", "unit", "sensor")
MIN_DAYS = 3

# Differences below this are treated as rounding error.
_TOLERANCE = 1e-9


def daily_offsets(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the mean ``offset`` of readings from their series' per-recipe mean, per series and ``day``.

    Centring by recipe prevents a change in recipe mix from appearing as a level shift. Rows are
    deduplicated, and those without a machine, recipe or start time are dropped.
    """

    def aggregate_by_recipe_and_day(log: DataFrame) -> DataFrame:
        sensor_structs = ", ".join(
            f"struct({to_sql_literal(name)} AS sensor, count({quoted(name)}) AS n, avg({quoted(name)}) AS mean)"
            for name in get_sensor_columns(log)
        )
        return (
            deduplicate_runs(log.dropna(subset=["eqp_id", "recipe_code", "st_time"]))
            .groupBy(
                "eqp_id",
                unit_label(log).alias("unit"),
                "recipe_code",
                F.expr("date(st_time) AS day"),
            )
            .agg(F.expr(f"array({sensor_structs}) AS sensors"))
            .selectExpr("eqp_id", "unit", "recipe_code", "day", "inline_outer(sensors)")
        )

    daily_stats = union_logs(
        {name: log for name, log in logs.items() if get_sensor_columns(log)},
        aggregate_by_recipe_and_day,
    ).where("n > 0")
    # Window partitions have only one row per day after aggregation, even for the busiest machine.
    recipe_window = Window.partitionBy(*SERIES_KEYS, "recipe_code")
    recipe_mean = F.sum(F.col("n") * F.col("mean")).over(recipe_window) / F.sum(
        "n"
    ).over(recipe_window)
    offset = F.expr("sum(n * (mean - usual)) / sum(n) AS offset")
    return (
        daily_stats.withColumn("usual", recipe_mean)
        .groupBy(*SERIES_KEYS, "day")
        .agg(offset)
    )


def find_segment_starts(
    points: np.ndarray, min_length: int = MIN_DAYS, penalty: float = 1.0
) -> np.ndarray:
    """Return each point's segment start index in the optimal segmentation with segments of at least ``min_length``.

    A segment's cost is its sum of squared deviations from its mean. Each change point costs
    ``penalty * log(n)`` times the mean squared successive difference, where ``n`` is the number of
    points. The minimum is found exactly by dynamic programming.
    """
    n = len(points)
    starts = np.zeros(n, np.int32)
    if n < 2 * min_length or np.ptp(points) < _TOLERANCE:
        return starts
    scaled = (points - points.mean()) / np.ptp(points)
    split_cost = penalty * np.log(n) * np.mean(np.diff(scaled) ** 2)
    prefix_sums = np.concatenate([[0], scaled.cumsum()])

    # The total sum of squares is the same for every segmentation, so it is omitted from the costs.
    min_cost = np.concatenate([[0], np.full(n, np.inf)])
    last_start = np.zeros(n + 1, np.int32)
    for end in range(min_length, n + 1):
        candidate_starts = np.arange(end - min_length + 1)
        costs = (
            min_cost[candidate_starts]
            + split_cost
            - (prefix_sums[end] - prefix_sums[candidate_starts]) ** 2
            / (end - candidate_starts)
        )
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]]

    end = n
    while end:
        starts[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return starts


def segment_by_level(
    offsets: DataFrame, min_days: int = MIN_DAYS, penalty: float = 1.0
) -> DataFrame:
    """Split each :func:`daily_offsets` series into constant-level segments; a higher ``penalty`` gives fewer.

    Each series is collected into an array with one point per day, so its size is bounded by the date range.
    """
    if min_days < 1:
        raise ValueError("a segment needs at least one day")

    @F.pandas_udf("array<int>")
    def segment_starts_udf(series: pd.Series) -> pd.Series:
        return series.map(lambda points: find_segment_starts(points, min_days, penalty))

    return (
        offsets.groupBy(*SERIES_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(day, offset))) AS point"))
        .withColumn("start", segment_starts_udf("point.offset"))
        .selectExpr(*SERIES_KEYS, "inline_outer(arrays_zip(point, start))")
        .groupBy(*SERIES_KEYS, "start")
        .agg(
            F.min("point.day").alias("first_day"),
            F.max("point.day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.expr(
                f"if(abs(avg(point.offset)) <= {_TOLERANCE}, 0D, avg(point.offset)) AS mean_offset"
            ),
        )
        .drop("start")
    )


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each machine's daily readings and return the segments between them."""
    return segment_by_level(daily_offsets(PlantTables(spark, data_dir).logs()))
