"""Predict a panel's shift, its risk of low capability, and a lot's next wait time.

All three models are ridge regressions. Each is trained on the rows before a split date, saved, and
reloaded to score every row. Every category seen in training gets its own weight, and unseen
categories get none.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.functions.times import day_of
from lotlens.models.features import (
    CATEGORY_ATTRIBUTES,
    PanelFeatures,
    describe_non_constant_columns,
    normalise_attributes,
    build_panel_features,
)
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranks import add_smaller_count
from lotlens.plans.capability import compute_panel_capability
from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import CAPABLE_CPK, HISTORY_CUTOFF, LOT_ID_LENGTH, TEST_PERIOD_START
from lotlens.sources.stages import require_replaceable, write_table
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize, new_temp_path, run_concurrently

logger = logging.getLogger(__name__)

# Z-scores are clipped to this many standard deviations to limit the influence of sensor spikes.
_MAX_DEVIATIONS = 4
_MIN_PENALTY = 0.002
# Prior strength: the number of rows at which a feature gets half of its unpenalised weight. Panels
# in a lot share most features, so each carries less information than a wait does.
_PANEL_PRIOR_ROWS = 150
_WAIT_PRIOR_ROWS = 50


def train_test_label(timestamp: Column | str, test_from: date) -> Column:
    """Label rows ``train`` before the date ``test_from``, and ``test`` otherwise."""
    return F.when(day_of(timestamp) < test_from, "train").otherwise("test")


def fit_ridge(
    train_df: DataFrame,
    label: str,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
    prior_rows: float,
) -> PipelineModel | None:
    """Fit scaling, one-hot encoding and ridge regression on ``train_df`` only; return None if it is empty.

    ``label`` and the features are SQL expressions. The feature expressions are embedded in the model, so
    it accepts raw rows. Missing numeric values are imputed with the mean, and constant numeric features are dropped.
    """
    numeric_exprs = {f"number_{i}": expr for i, expr in enumerate(numeric_features)}
    numeric_df = train_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in numeric_exprs.items()]
    )
    n_rows, column_stats = run_concurrently(
        train_df.sparkSession,
        train_df.count,
        lambda: describe_non_constant_columns(numeric_df, list(numeric_exprs)),
    )
    if not n_rows:
        return None
    z_scores_sql = ", ".join(
        f"({numeric_exprs[name]} - {stats.mean!r}D) / {stats.stddev!r}D"
        for name, stats in column_stats.items()
    )
    # Clipping each feature with a separate expression would generate a method too large for the JVM to compile.
    clip_sql = (
        f"z -> least(greatest(zeroifnull(z), -{_MAX_DEVIATIONS}), {_MAX_DEVIATIONS})"
    )
    scaling_query = f"SELECT *, transform(CAST(array({z_scores_sql}) AS array<double>), {clip_sql}) AS scores FROM __THIS__"
    scaled_exprs = {name: f"scores[{i}]" for i, name in enumerate(column_stats)}
    # The encoder rejects nulls and empty strings, but both are valid categories here.
    category_exprs = {
        f"category_{i}": f"coalesce('=' || string({expr}), 'missing')"
        for i, expr in enumerate(categorical_features)
    }
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in category_exprs]
        for suffix in ("index", "indicators")
    )
    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in (scaled_exprs | category_exprs).items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM ({scaling_query})"),
        StringIndexer(
            inputCols=list(category_exprs),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*scaled_exprs, *one_hot_cols], outputCol="features"),
    ]
    preprocessor = Pipeline(stages=stages).fit(train_df)
    # Materialize because the regression scans its input three times: for scaling, fitting and the training summary.
    examples_df = materialize(
        preprocessor.transform(train_df).selectExpr(f"{label} AS label", "features")
    )
    regression = LinearRegression(
        regParam=max(prior_rows / n_rows, _MIN_PENALTY), solver="l-bfgs"
    )
    return PipelineModel([*preprocessor.stages, regression.fit(examples_df)])


def _save_and_score(
    model: PipelineModel | None, rows: DataFrame, folder: str
) -> DataFrame:
    """Save the model, reload it and score ``rows``. If ``model`` is None, ``prediction`` is null."""
    if model is None:
        return rows.selectExpr("*", "double(NULL) AS prediction")
    path = f"{folder}/model"
    require_replaceable(rows.sparkSession, path, own_files="{metadata,stages}")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(rows)


def _write_metrics(metrics_df: DataFrame, path: str) -> None:
    logger.info(
        "held-out figures, stored in %s: %s",
        path,
        write_table(metrics_df, path).first().asDict(),
    )


def compute_test_mae(
    scored_df: DataFrame, actual: Column, predicted: Column, baseline_agg: Column
) -> DataFrame:
    """Return one row with the test MAE of ``predicted`` and of a constant baseline aggregated from the training rows."""
    [baseline] = scored_df.filter("data_split = 'train'").agg(baseline_agg).first()
    return scored_df.filter("data_split = 'test'").agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(predicted - actual)).alias("model_error"),
        F.avg(F.abs(F.lit(baseline) - actual)).alias("baseline_error"),
    )


def area_under_curve(scored_df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one row with the ROC AUC of ``score`` for the boolean ``label``, counting ties as half."""
    counts_df = scored_df.groupBy(score).agg(
        F.count_if(~F.col(label)).alias("copies"), F.count_if(label).alias("hits")
    )
    return add_smaller_count(counts_df, [], score).selectExpr(
        "zeroifnull(sum(copies + hits)) AS n_test",
        "try_divide(sum(hits * (smaller + copies / 2)), double(sum(hits)) * sum(copies)) AS area_under_curve",
    )


def _fit_panel_model(
    features: PanelFeatures, label: str
) -> tuple[DataFrame, PipelineModel | None]:
    """Return the materialized panel features and a model of ``label`` fitted on the training split."""
    features_df = materialize(features.rows)
    numeric_features = [
        *features.sensors,
        *[f"ln({quoted(name)})" for name in features.waits],
    ]
    categorical_features = [*features.machines, *features.attributes]
    return features_df, fit_ridge(
        features_df.filter("data_split = 'train'"),
        label,
        numeric_features,
        categorical_features,
        _PANEL_PRIOR_ROWS,
    )


def predict_shift(features: PanelFeatures, folder: str) -> DataFrame:
    """Fit a model of ``actual_mean`` on the training panels and return ``predicted_mean`` for every panel."""
    features_df, model = _fit_panel_model(features, "actual_mean")
    scored_df = _save_and_score(model, features_df, folder)
    scored_df = materialize(
        scored_df.selectExpr(
            "material_id", "data_split", "actual_mean", "prediction AS predicted_mean"
        )
    )
    actual = F.col("actual_mean")
    _write_metrics(
        compute_test_mae(scored_df, actual, F.col("predicted_mean"), F.avg(actual)),
        f"{folder}/evaluation",
    )
    return scored_df


def predict_risk(
    features: PanelFeatures, folder: str, capable_cpk: float = CAPABLE_CPK
) -> DataFrame:
    """Predict each panel's ``risk`` of a ``cpk`` below ``capable_cpk``, or 0.5 if there is no training data.

    The model predicts the Cpk itself, which is more informative per panel than a binary label. The risk is
    the probability that the true Cpk is below the threshold, given the model's RMSE on the training panels.
    """
    features_df, model = _fit_panel_model(
        features, f"least(greatest(cpk, 0), {2 * capable_cpk}D)"
    )
    if model:
        # With this slope, the logistic curve stays within 0.01 of the normal CDF.
        slope = 1.702 / max(model.stages[-1].summary.rootMeanSquaredError, 1e-3)
        risk_sql = f"1 / (1 + exp({slope!r}D * (prediction - {capable_cpk}D)))"
        risk_transformer = SQLTransformer(
            statement=f"SELECT *, {risk_sql} AS risk FROM __THIS__"
        )
        scored_df = _save_and_score(
            PipelineModel([*model.stages, risk_transformer]), features_df, folder
        )
    else:
        scored_df = features_df.withColumn("risk", F.lit(0.5))
    is_low = (F.col("cpk") < capable_cpk).alias("is_low")
    scored_df = materialize(
        scored_df.select("material_id", "data_split", is_low, "risk")
    )
    _write_metrics(
        area_under_curve(scored_df.filter("data_split = 'test'"), "is_low", "risk"),
        f"{folder}/evaluation",
    )
    return scored_df


def predict_waits(
    waits: DataFrame,
    products: DataFrame,
    folder: str,
    test_from: date = TEST_PERIOD_START,
) -> DataFrame:
    """Predict wait times on a log scale from the operation, the product, and the weekday and time the wait began."""
    enriched_df = lookup_join(
        waits.filter("wait_seconds IS NOT NULL"),
        normalise_attributes(products),
        ["lot_id"],
        salt=False,
    )
    features_df = materialize(
        enriched_df.withColumn("data_split", train_test_label("start_time", test_from))
    )
    categorical_features = [
        "op_no",
        "weekday(date(comp_time))",
        "hour(comp_time) div 6",
        *CATEGORY_ATTRIBUTES,
    ]
    model = fit_ridge(
        features_df.filter("data_split = 'train'"),
        "ln(wait_seconds)",
        [],
        categorical_features,
        _WAIT_PRIOR_ROWS,
    )
    scored_df = _save_and_score(model, features_df, folder)
    actual = F.ln("wait_seconds")
    metrics_df = compute_test_mae(
        scored_df, actual, F.col("prediction"), F.percentile_approx(actual, 0.5)
    )
    _write_metrics(metrics_df, f"{folder}/evaluation")
    return scored_df.selectExpr(
        "lot_id",
        "op_no",
        "data_split",
        "wait_seconds",
        "exp(prediction) AS predicted_seconds",
    )


def predict_panel_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_PERIOD_START,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Predict a panel's mean shift from its readings, waits and product, so that fewer panels need measuring."""
    plant = PlantTables(spark, data_dir)
    panels = compute_panel_capability(plant.gauge_files()).select(
        "material_id",
        "lot_id",
        train_test_label("measured_at", test_from).alias("data_split"),
        F.col("mean").alias("actual_mean"),
    )
    features = build_panel_features(
        panels, plant.logs(), plant.history(), plant.products(), cutoff
    )
    return predict_shift(
        features, f"{output_dir or new_temp_path(spark, 'models')}/panel_shift"
    )


def predict_low_capability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_PERIOD_START,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Score each measured or requested panel's risk of a Cpk below 1.33, to prioritise inspection."""
    plant = PlantTables(spark, data_dir)
    requested_df = plant.requests().select("material_id").distinct()
    data_split = F.when(F.col("cpk").isNull(), "unlabelled").otherwise(
        train_test_label("measured_at", test_from)
    )
    panels = (
        compute_panel_capability(plant.gauge_files())
        .join(requested_df, "material_id", "full")
        .select("material_id", "cpk", data_split.alias("data_split"))
        .withColumn("lot_id", F.substring("material_id", 1, LOT_ID_LENGTH))
    )
    features = build_panel_features(
        panels, plant.logs(), plant.history(), plant.products(), cutoff
    )
    return predict_risk(
        features, f"{output_dir or new_temp_path(spark, 'models')}/low_capability"
    )


def predict_queue_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_PERIOD_START,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Predict how long a lot will wait for its next operation, as of the time it completes the previous one."""
    plant = PlantTables(spark, data_dir)
    folder = f"{output_dir or new_temp_path(spark, 'models')}/queue_time"
    return predict_waits(
        compute_operation_waits(plant.history(), cutoff),
        plant.products(),
        folder,
        test_from,
    )
