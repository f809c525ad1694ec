"""Multivariate anomaly detection on sensor readings, using Mahalanobis distance from a per-recipe baseline."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.times import start_of_day
from lotlens.operators.joins import lookup_join
from lotlens.plans.runs import deduplicate_runs, get_sensor_columns
from lotlens.plant import TEST_PERIOD_START
from lotlens.sources.stages import write_table
from lotlens.sources.tables import PlantTables
from lotlens.workspace import new_temp_path

MIN_TRAINING_RUNS = 30
# The 99.9% chi-squared quantile for five sensors: one normal run in a thousand scores higher.
ANOMALY_SCORE = 20.515

# Computes the negated inverse of ``covariance`` by applying the sweep operator to each sensor in turn. The
# result is null if the preceding sensors leave less than 1e-12 of any sensor's variance unexplained.
_SWEEP_INVERSE_SQL = """aggregate(sequence(0, array_size(covariance) - 1), covariance, (m, k) ->
    if(m[k][k] > 1e-12 * covariance[k][k], transform(m, (line, i) -> transform(line, (x, j) -> CASE
        WHEN i = k AND j = k THEN -1 / m[k][k]
        WHEN i = k OR j = k THEN x / m[k][k]
        ELSE x - m[i][k] * m[k][j] / m[k][k] END)), NULL))"""


def fit_baseline(
    runs: DataFrame, sensors: Sequence[str], min_runs: int = MIN_TRAINING_RUNS
) -> DataFrame:
    """Compute ``n_train`` and the ``means``, ``covariance`` and ``inverse`` covariance of ``sensors`` per recipe.

    The inverse is null with fewer than ``min_runs`` runs, or if a sensor is constant or collinear with the others.
    """
    covariance_rows = [
        ", ".join(f"covar_samp({min(a, b)}, {max(a, b)})" for b in sensors)
        for a in sensors
    ]
    moments_df = runs.groupBy("recipe_code").agg(
        F.expr("count(*) AS n_train"),
        F.expr(f"array({', '.join(f'avg({name})' for name in sensors)}) AS means"),
        F.expr(
            f"array({', '.join(f'array({row})' for row in covariance_rows)}) AS covariance"
        ),
        F.expr(
            f"{' AND '.join(f'min({name}) < max({name})' for name in sensors)} AS all_vary"
        ),
    )
    inverse_sql = f"transform({_SWEEP_INVERSE_SQL}, line -> transform(line, x -> -x))"
    return moments_df.selectExpr(
        "* EXCEPT (all_vary)",
        f"if(all_vary AND n_train >= {min_runs}, {inverse_sql}, NULL) AS inverse",
    )


def score_runs(
    runs: DataFrame,
    baseline: DataFrame,
    sensors: Sequence[str],
    limit: float = ANOMALY_SCORE,
) -> DataFrame:
    """Add ``n_train``, the squared Mahalanobis distance as ``score``, and ``is_anomaly``."""
    deviations = [f"({name} - means[{i}])" for i, name in enumerate(sensors)]
    terms = [
        f"{1 if i == j else 2} * inverse[{i}][{j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(sensors)), 2)
    ]
    scored_df = lookup_join(runs, baseline, ["recipe_code"]).selectExpr(
        *runs.columns, "zeroifnull(n_train) AS n_train", f"{' + '.join(terms)} AS score"
    )
    return scored_df.withColumn("is_anomaly", F.col("score") > limit)


def plating_run_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_PERIOD_START,
) -> DataFrame:
    """Fit a per-recipe baseline on the plating runs before ``test_from``, and score the later runs."""
    log = PlantTables(spark, data_dir).log("plating")
    sensors = get_sensor_columns(log)
    runs = deduplicate_runs(log).dropna(subset=["recipe_code", *sensors])
    is_train = F.col("st_time") < start_of_day(F.lit(test_from))
    path = f"{output_dir or new_temp_path(spark, 'models')}/plating_normal_runs"
    baseline = write_table(fit_baseline(runs.filter(is_train), sensors), path)
    return score_runs(runs.filter(~is_train), baseline, sensors).select(
        "material_id",
        "eqp_id",
        "recipe_code",
        "unit_name",
        "log_num",
        "st_time",
        "n_train",
        "score",
        "is_anomaly",
    )
