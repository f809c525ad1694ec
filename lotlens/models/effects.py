"""Ridge regressions that estimate each machine's and each sensor's effect on shift, controlling for the others."""

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.models.features import (
    describe_non_constant_columns,
    get_sensor_column_map,
    add_sensor_features,
)
from lotlens.operators.columns import literal_table
from lotlens.operators.linear import solve
from lotlens.plans.capability import summarise_panels
from lotlens.reports.traceability import get_visits_with_known_machine
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize

_WEIGHTS_SCHEMA = "process string, sensor string, n_panels bigint, feature_mean double, feature_stddev double, weight double"


def fit_machine_effects(
    visits: DataFrame, panels: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Estimate each machine's mean shift, both raw and adjusted for the other machines on its panels' routes.

    A panel's shift is modelled as the overall mean plus one effect per machine, with an L2 ``penalty``
    on the effects. One pass over the panels builds the normal equations, whose size
    depends only on the number of machines.
    """
    routes_df = visits.groupBy("material_id").agg(
        F.expr("collect_list(concat(process, '/', eqp_id)) AS machines")
    )
    panel_routes_df = materialize(
        panels.select("material_id", "mean")
        .join(routes_df, "material_id", "left")
        .drop("material_id")
    )
    overall_mean = F.lit(panel_routes_df.agg(F.avg("mean")).first()[0]).cast("double")

    # A route has at most one machine per process, so each panel contributes a bounded number of terms.
    cooccurrence_df = materialize(
        panel_routes_df.selectExpr("*", "explode(machines) AS equation")
        .selectExpr("mean", "equation", "explode(machines) AS unknown")
        .groupBy("equation", "unknown")
        .agg(F.count("*").alias("n_panels"), F.avg("mean").alias("raw_mean"))
    )
    is_diagonal = F.col("equation") == F.col("unknown")
    machines_df = cooccurrence_df.filter(is_diagonal)
    matrix_df = cooccurrence_df.withColumn(
        "coefficient", F.col("n_panels") + F.when(is_diagonal, penalty).otherwise(0.0)
    )
    targets_df = machines_df.select(
        "unknown",
        (F.col("n_panels") * (F.col("raw_mean") - overall_mean)).alias("effect"),
    )
    effects_df = solve(
        matrix_df.select("equation", "unknown", "coefficient"), targets_df
    )
    return machines_df.join(effects_df, "unknown").select(
        F.expr("substring_index(unknown, '/', 1) AS process"),
        F.expr("substring(unknown, instr(unknown, '/') + 1) AS eqp_id"),
        "n_panels",
        overall_mean.alias("overall_mean"),
        "raw_mean",
        (overall_mean + F.col("effect")).alias("adjusted_mean"),
    )


def fit_sensor_weights(
    logs: Mapping[str, DataFrame], panels: DataFrame, penalty: float = 0.1
) -> DataFrame:
    """Regress the panels' mean shift on all standardised sensors, and return each sensor's weight.

    The fit minimises the mean squared error plus ``penalty`` times the squared weights. Missing
    readings are imputed with the sensor's mean, and constant sensors are dropped.
    """
    sensor_map = get_sensor_column_map(logs)
    features_df = add_sensor_features(
        panels.selectExpr("material_id", "mean AS shift"), logs
    )
    features_df = materialize(features_df.selectExpr("shift", *map(quoted, sensor_map)))
    column_stats = describe_non_constant_columns(features_df, features_df.columns)
    shift_stats = column_stats.pop("shift", None)
    sensor_stats = list(column_stats.values())

    weights = [0.0] * len(sensor_stats)
    if sensor_stats and shift_stats:
        z_scores_sql = ", ".join(
            f"zeroifnull(({quoted(s.sensor)} - {s.mean!r}D) / {s.stddev!r}D)"
            for s in sensor_stats
        )
        train_df = features_df.select(
            "shift", array_to_vector(F.expr(f"array({z_scores_sql})")).alias("features")
        )
        # Spark divides the penalty by the label's population standard deviation.
        scaled_penalty = penalty * shift_stats.stddev * math.sqrt(1 - 1 / shift_stats.n)
        regression = LinearRegression(
            labelCol="shift",
            regParam=scaled_penalty,
            standardization=False,
            solver="normal",
        )
        weights = regression.fit(train_df).coefficients.toArray().tolist()
    weight_rows = [
        (*sensor_map[s.sensor], s.n, s.mean, s.stddev, weight)
        for s, weight in zip(sensor_stats, weights)
    ]
    return literal_table(features_df.sparkSession, weight_rows, _WEIGHTS_SCHEMA)


def machine_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's effect on shift, controlling for the other machines on its panels' routes."""
    plant = PlantTables(spark, data_dir)
    return fit_machine_effects(
        get_visits_with_known_machine(plant.logs()),
        summarise_panels(plant.gauge_files()),
    )


def shift_driver_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sensors of all processes jointly, to find which drive shift when controlling for the others."""
    plant = PlantTables(spark, data_dir)
    return fit_sensor_weights(plant.logs(), summarise_panels(plant.gauge_files()))
