"""Compute mean shift, standard deviation and Cpk from gauge files, per file and per panel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.moments import (
    capability,
    exceeds_limit,
    pooled_summary_aggregates,
    round_half_even,
    sample_stddev,
    upper_cpk,
)
from lotlens.plant import UPPER_LIMIT
from lotlens.sources.gauge_files import rejected_files, split_files, parse_distances
from lotlens.sources.stages import quarantine
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize, new_temp_path

REPORTED_DIGITS = 2

_FIRST_MEASURED_SQL = "min(modified_at) FILTER (WHERE n > 0) AS measured_at"


class InvalidDistanceError(ValueError):
    """Raised when a gauge file contains a non-numeric distance."""


def summarise_files(files_df: DataFrame, limit: float = UPPER_LIMIT) -> DataFrame:
    """Return one row per file with its ``status``, ``n_bad`` and mergeable distance statistics.

    Each file is summarised in the task that reads it, so neither batch nor streaming queries shuffle.
    """
    return summarise_split_files(split_files(files_df), limit)


def summarise_split_files(split: DataFrame, limit: float = UPPER_LIMIT) -> DataFrame:
    """Summarise the output of :func:`split_files`, as described in :func:`summarise_files`."""
    return (
        parse_distances(split)
        .withColumn(
            "n_over",
            F.array_size(
                F.filter("distances", lambda distance: exceeds_limit(distance, limit))
            ).cast("long"),
        )
        .selectExpr(
            "*",
            "bigint(array_size(distances)) AS n",
            "try_divide(aggregate(distances, 0D, (total, x) -> total + x), array_size(distances)) AS mean",
            "array_min(distances) AS low",
            "array_max(distances) AS high",
        )
        .selectExpr(
            "*",
            "aggregate(distances, 0D, (total, x) -> total + (x - mean) * (x - mean)) AS m2",
        )
        .drop("distances")
    )


def file_capability(
    summaries_df: DataFrame, limit: float = UPPER_LIMIT, digits: int = REPORTED_DIGITS
) -> DataFrame:
    """Return rounded capability metrics for each valid file. Cpk is computed from unrounded values."""
    metrics = {
        "mean": F.col("mean"),
        "stddev": sample_stddev(),
        "cpk": upper_cpk(limit),
    }
    return summaries_df.filter("status = 'ok'").select(
        "file_path",
        "modified_at",
        "lot_id",
        "material_id",
        "n",
        "n_bad",
        *[
            round_half_even(value, digits).alias(name)
            for name, value in metrics.items()
        ],
    )


def score_files(
    files_df: DataFrame,
    rejects_path: str,
    limit: float = UPPER_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Compute :func:`file_capability` for ``files_df`` and quarantine invalid files to ``rejects_path``.

    Non-numeric distances are counted in ``n_bad``, or raise :class:`InvalidDistanceError` if ``strict`` is set.
    """
    summaries_df = materialize(summarise_files(files_df, limit))
    quarantine(rejected_files(summaries_df), rejects_path)
    if strict:
        n_bad_files, example_path = (
            summaries_df.filter("n_bad > 0")
            .selectExpr("count(*)", "min(file_path)")
            .first()
        )
        if n_bad_files:
            raise InvalidDistanceError(
                f"{n_bad_files} file(s) hold a distance that is not a number, such as {example_path}"
            )
    return file_capability(summaries_df, limit)


def get_usable_files(files_df: DataFrame) -> DataFrame:
    """Return the path, lot and panel of each valid file without parsing its distances."""
    return (
        split_files(files_df)
        .filter("status = 'ok'")
        .select("file_path", "lot_id", "material_id")
    )


def merge_summaries(
    summaries_df: DataFrame, keys: list[str | Column], *aggregates: Column
) -> DataFrame:
    """Merge summaries by ``keys`` and compute any additional ``aggregates``, dropping groups with no distances."""
    return (
        summaries_df.groupBy(*keys)
        .agg(*aggregates, *pooled_summary_aggregates())
        .filter("n > 0")
    )


def summarise_panels(files_df: DataFrame, limit: float = UPPER_LIMIT) -> DataFrame:
    """Return each panel's distance statistics, pooled across its files, and its first measurement time."""
    n_files = F.expr("count_if(n > 0) AS n_files")
    return merge_summaries(
        summarise_files(files_df, limit),
        ["material_id", "lot_id"],
        F.expr(_FIRST_MEASURED_SQL),
        n_files,
    )


def summarise_lots(files_df: DataFrame, limit: float = UPPER_LIMIT) -> DataFrame:
    """Return each lot's distance statistics, pooled across its files, and its first measurement time."""
    return merge_summaries(
        summarise_files(files_df, limit), ["lot_id"], F.expr(_FIRST_MEASURED_SQL)
    )


def compute_panel_capability(
    files_df: DataFrame, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Return unrounded capability metrics, pooled across files, for each panel with at least one distance."""
    return summarise_panels(files_df, limit).select(
        "material_id",
        "lot_id",
        "measured_at",
        "n_files",
        "n",
        "n_over",
        F.col("high").alias("max_distance"),
        *capability(limit),
    )


def capability_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = UPPER_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Compute the mean shift, standard deviation and upper-sided Cpk of each raw gauge file."""
    rejects_path = f"{output_dir or new_temp_path(spark, 'capability')}/rejected_files"
    return score_files(
        PlantTables(spark, data_dir).gauge_files(), rejects_path, limit, strict
    ).drop("modified_at")


def panel_quality(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Aggregate each panel's measurements into one row, so that repeated files do not cause join fan-out."""
    return compute_panel_capability(PlantTables(spark, data_dir).gauge_files(), limit)
