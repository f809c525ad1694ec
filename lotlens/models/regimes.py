"""Identify the operating regimes of the plating cells by k-means clustering of standardised sensor readings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators.columns import literal_table
from lotlens.operators.linear import NotConvergedError
from lotlens.plans.runs import nullify_non_finite_readings, get_sensor_columns
from lotlens.sources.stages import write_table
from lotlens.sources.tables import PlantTables
from lotlens.workspace import (
    cached,
    map_concurrently,
    materialize,
    new_temp_path,
    run_concurrently,
)

_NUM_RESTARTS = 8
_MAX_ITERATIONS = 300
# The fit has converged when every centroid moves less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3

_MODEL_SCHEMA = (
    "place int, sensor string, mean double, stddev double, centres array<double>"
)


@dataclass(frozen=True)
class Regimes:
    """A k-means model: per-sensor scaling parameters and one standardised centroid per regime in ``centres``."""

    sensors: Sequence[str]
    means: Sequence[float]
    stddevs: Sequence[float]
    centres: np.ndarray

    def standardised(self) -> list[str]:
        """Return a SQL expression for each sensor's z-score, which is 0 for a constant sensor."""
        scaling_params = zip(self.sensors, self.means, self.stddevs)
        return [
            f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for name, mean, stddev in scaling_params
        ]

    def assign(self, runs: DataFrame) -> DataFrame:
        """Add the nearest ``regime`` (1-based) and the distance to its centroid as ``centre_distance``."""
        squared_distances = [
            " + ".join(
                f"pow({z_score} - {coordinate!r}D, 2)"
                for z_score, coordinate in zip(self.standardised(), centroid)
            )
            for centroid in self.centres.tolist()
        ]
        return runs.selectExpr(
            "*", f"array({', '.join(squared_distances) or 'double(NULL)'}) AS _squares"
        ).selectExpr(
            *runs.columns,
            "int(array_position(_squares, array_min(_squares))) AS regime",
            "sqrt(array_min(_squares)) AS centre_distance",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per sensor."""
        rows = zip(
            range(len(self.sensors)),
            self.sensors,
            self.means,
            self.stddevs,
            self.centres.T.tolist(),
        )
        write_table(literal_table(spark, rows, _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Regimes":
        """Load a model written by :meth:`save`."""
        _, sensors, means, stddevs, centroids = zip(
            *sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        )
        return cls(sensors, means, stddevs, np.array(centroids).T)


def _init_centroids(features_df: DataFrame, k: int) -> np.ndarray:
    """Run k-means|| on the full dataset with several seeds and return the centroids with the lowest training cost."""
    with cached(features_df):
        models = map_concurrently(
            features_df.sparkSession,
            lambda seed: KMeans(k=k, seed=seed).fit(features_df),
            range(_NUM_RESTARTS),
        )
    centroids = min(
        models.values(), key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    return np.resize(centroids, (k, len(centroids[0])))


def fit_regimes(runs: DataFrame, sensors: Sequence[str], k: int = 3) -> Regimes:
    """Cluster runs into ``k`` regimes, ordered by the first sensor's mean. All ``sensors`` must be non-null.

    Scaling, initialisation and centroid updates use all runs, without sampling. Fewer than ``k``
    regimes are returned only if there are fewer than ``k`` distinct points.
    """
    scaling_exprs = [
        f"array(avg({name}), if(min({name}) < max({name}), stddev_samp({name}), 0D))"
        for name in sensors
    ]
    distinct_df = runs.select(*sensors).distinct()
    scaling_params, k = run_concurrently(
        runs.sparkSession,
        runs.selectExpr(*scaling_exprs).first,
        distinct_df.limit(k).count,
    )
    model = Regimes(sensors, *zip(*scaling_params), np.zeros((k, len(sensors))))
    if k < 2:
        return model

    z_scores = model.standardised()
    features_df = runs.select(
        array_to_vector(F.expr(f"array({', '.join(z_scores)})")).alias("features")
    )
    model = replace(model, centres=_init_centroids(features_df, k))
    cluster_mean = F.expr(
        f"array({', '.join(f'avg({z_score})' for z_score in z_scores)})"
    )
    for _ in range(_MAX_ITERATIONS):
        assigned_df = model.assign(runs)
        new_centroids = np.array(
            [
                centroid
                for _, centroid in sorted(
                    assigned_df.groupBy("regime").agg(cluster_mean).collect()
                )
            ]
        )
        if len(new_centroids) < len(model.centres):
            farthest_point = (
                assigned_df.orderBy(F.desc("centre_distance"), *sensors)
                .selectExpr(*z_scores)
                .first()
            )
            new_centroids = np.vstack(
                [
                    new_centroids,
                    [farthest_point] * (len(model.centres) - len(new_centroids)),
                ]
            )
        elif (
            np.linalg.norm(new_centroids - model.centres, axis=1).max()
            < _CONVERGENCE_TOLERANCE
        ):
            return replace(
                model, centres=model.centres[new_centroids[:, 0].argsort(kind="stable")]
            )
        model = replace(model, centres=new_centroids)
    raise NotConvergedError(
        f"the regimes did not settle within {_MAX_ITERATIONS} passes"
    )


def plating_regime_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster plating runs into three regimes by their sensor readings, for comparison with the recipes."""
    log_df = PlantTables(spark, data_dir).log("plating")
    sensors = sorted(get_sensor_columns(log_df), key=lambda name: name != "current_a")
    output_columns = (
        "material_id",
        "eqp_id",
        "recipe_code",
        "unit_name",
        "log_num",
        "st_time",
        *sensors,
    )
    runs = materialize(
        nullify_non_finite_readings(log_df)
        .dropna(subset=sensors)
        .select(*output_columns)
        .distinct()
    )
    model = fit_regimes(runs, sensors)
    model.save(spark, f"{output_dir or new_temp_path(spark, 'models')}/plating_regimes")
    return model.assign(runs)
