"""Lot capability after removing gross outliers by iterative sigma clipping."""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.moments import capability, sample_stddev
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranks import value_counts
from lotlens.plans.capability import merge_summaries
from lotlens.plant import UPPER_LIMIT
from lotlens.sources.gauge_files import split_files, parse_distances
from lotlens.sources.tables import PlantTables
from lotlens.workspace import stage

# Lots with at most this many distinct distances are clipped to convergence within a single task.
MAX_VALUES_PER_TASK = 10_000

_TOLERANCE = 1e-9
_SUMMARY_COLUMNS = ["n", "mean", "m2", "low", "high"]


def _clip_in_partitions(counts: DataFrame, sigmas: float) -> DataFrame:
    """Clip each lot in a pandas UDF and summarise the remaining values; ``passes`` counts the passes that removed any."""

    def clip_lot(values: np.ndarray, weights: np.ndarray) -> tuple:
        for n_passes in count():
            n = weights.sum()
            mean = weights @ values / n
            m2 = weights @ (values - mean) ** 2
            is_outlier = (
                np.abs(values - mean)
                > sigmas * np.sqrt(m2 / max(n - 1, 1)) + _TOLERANCE
            )
            if not is_outlier.any():
                return n, mean, m2, values.min(), values.max(), n_passes
            values = values[~is_outlier]
            weights = weights[~is_outlier]

    @F.pandas_udf("n long, mean double, m2 double, low double, high double, passes int")
    def clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clip_lot, values, weights), columns=[*_SUMMARY_COLUMNS, "passes"]
        )

    histogram = F.expr("sort_array(collect_list(struct(distance, copies))) AS counted")
    lots = counts.groupBy("lot_id", "n_all").agg(histogram)
    return lots.withColumn(
        "kept", clip_udf("counted.distance", "counted.copies")
    ).select("lot_id", "n_all", "kept.*")


def clip_outliers(
    distances: DataFrame,
    sigmas: float = 3.0,
    limit: float = UPPER_LIMIT,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute lot capability after clipping until every ``distance`` is within ``sigmas`` standard deviations of the mean.

    Distances are first counted by value, which reduces a typical lot to a few hundred rows. Lots are
    clipped with distributed aggregations while they have more than ``max_values`` distinct values.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every distance"
        )
    counts = value_counts(distances, ["lot_id"], "distance").selectExpr(
        "*", "bigint(NULL) AS n_all"
    )
    max_deviation = sigmas * F.zeroifnull(sample_stddev()) + _TOLERANCE
    is_small = F.col("n_values") <= max_values
    is_converged = F.expr("greatest(high - mean, mean - low) <= reach")

    results = []
    for n_passes in count():
        counts = stage(counts)
        value_summaries = counts.selectExpr(
            "*",
            "copies AS n",
            "0 AS n_over",
            "distance AS mean",
            "0D AS m2",
            "distance AS low",
            "distance AS high",
        )
        size_aggs = F.expr("count(*) AS n_values"), F.expr(
            "coalesce(max(n_all), sum(n)) AS n_all"
        )
        lots = stage(
            merge_summaries(value_summaries, ["lot_id"], *size_aggs).withColumn(
                "reach", max_deviation
            )
        )
        unconverged = lookup_join(
            counts.drop("n_all"), lots.where(~is_converged), ["lot_id"], "inner"
        )

        results.append(
            lots.where(is_converged).select(
                "lot_id", "n_all", *_SUMMARY_COLUMNS, F.lit(n_passes).alias("passes")
            )
        )
        small_lots = _clip_in_partitions(unconverged.where(is_small), sigmas)
        results.append(small_lots.withColumn("passes", F.col("passes") + n_passes))
        if lots.where(~is_converged & ~is_small).isEmpty():
            break
        counts = unconverged.where(
            ~is_small & F.expr("abs(distance - mean) <= reach")
        ).select(*counts.columns)

    return reduce(DataFrame.union, results).select(
        "lot_id",
        "n_all",
        F.col("n").alias("n_kept"),
        F.col("passes").alias("n_rounds"),
        *capability(limit),
    )


def clipped_lot_capability(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Compute each lot's capability, excluding gross outliers."""
    parsed_files = parse_distances(
        split_files(PlantTables(spark, data_dir).gauge_files())
    )
    return clip_outliers(
        parsed_files.selectExpr("lot_id", "explode_outer(distances) AS distance"),
        limit=limit,
    )
