"""Test models that have no exact expected output by their accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lotlens.models import process_window
from lotlens.models.features import PanelFeatures, add_sensor_features
from lotlens.models.predictions import (
    predict_low_capability,
    predict_panel_shift,
    predict_queue_time,
    predict_risk,
    predict_shift,
)
from lotlens.models.process_window import (
    evaluate_rules,
    learn_rules,
    process_window_rules,
)
from lotlens.operators.columns import literal_table
from tests.builders import (
    at,
    make_input_df,
    gauge_file,
    gauge_text,
    run,
    write_plant_tables,
)
from tests.compare import run_reference_query, collect_sorted_rows


def read_evaluation(spark, model_dir):
    return spark.read.parquet(str(model_dir / "evaluation")).first()


def test_shift_predictions_beat_mean_baseline(spark, medium_dir, tmp_path):
    predictions = (
        predict_panel_shift(spark, medium_dir, str(tmp_path)).toArrow().to_pandas()
    )
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    estimates = (test.predicted_mean, train.actual_mean.mean())
    model_mae, baseline_mae = (
        (test.actual_mean - estimate).abs().mean() for estimate in estimates
    )
    assert sorted(predictions.material_id) == sorted(
        run_reference_query("panel_quality", medium_dir).material_id
    )
    assert np.isfinite(predictions.predicted_mean).all()
    assert model_mae < 0.75 * baseline_mae
    assert read_evaluation(spark, tmp_path / "panel_shift")[:] == pytest.approx(
        (len(test), model_mae, baseline_mae)
    )


def test_risk_ranks_low_capability_panels_first(spark, medium_dir, tmp_path):
    predictions = (
        predict_low_capability(spark, medium_dir, str(tmp_path)).toArrow().to_pandas()
    )
    test = predictions[predictions.data_split == "test"]
    positive_scores, negative_scores = (
        test.risk[test.is_low == label].to_numpy() for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert predictions.risk.between(0, 1).all()
    assert (predictions.is_low.isna() == (predictions.data_split == "unlabelled")).all()
    assert roc_auc > 0.7
    assert read_evaluation(spark, tmp_path / "low_capability")[:] == pytest.approx(
        (len(test), roc_auc)
    )


def test_queue_time_predictions_beat_median_baseline(spark, medium_dir):
    predictions = predict_queue_time(spark, medium_dir).toArrow().to_pandas()
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    estimates = (test.predicted_seconds, train.wait_seconds.median())
    model_error, baseline_error = (
        np.log(estimate / test.wait_seconds).abs().mean() for estimate in estimates
    )
    assert (
        len(predictions)
        == run_reference_query("queue_times", medium_dir).wait_seconds.count()
    )
    assert (predictions.predicted_seconds > 0).all()
    assert model_error < 0.8 * baseline_error


def make_synthetic_panels(spark, **overrides):
    """Build panels whose shift is linear in ``x`` and ``wait``, plus an all-null feature and one with a single non-null row."""
    base_df = spark.range(400).selectExpr(
        "string(id) AS material_id",
        "if(id < 300, 'train', 'test') AS data_split",
        "if(id % 50 = 0, NULL, id % 7 + 0D) AS x",
        "if(id = 3, 0.1D, NULL) AS once",
        "double(NULL) AS never",
        "CASE WHEN id > 390 THEN 'new' WHEN id % 2 = 0 THEN 'M1' END AS machine",
        "600 * (id % 7 + 1) AS wait",
        "id % 7 + 2D AS actual_mean",
        "3 - id % 7 / 3 AS cpk",
    )
    panels_df = base_df.withColumns(
        {name: F.expr(expr) for name, expr in overrides.items()}
    )
    return PanelFeatures(panels_df, ["x", "once", "never"], ["wait"], ["machine"], [])


def test_held_out_panels_do_not_leak_into_training(spark, tmp_path):
    original_df = predict_shift(make_synthetic_panels(spark), str(tmp_path / "plain"))
    overrides = {
        "actual_mean": "if(data_split = 'test', 99, actual_mean)",
        "x": "if(material_id = '399', 1e9, x)",
    }
    perturbed_df = predict_shift(
        make_synthetic_panels(spark, **overrides), str(tmp_path / "changed")
    )
    before, after = (
        dict(collect_sorted_rows(result, "material_id", "predicted_mean"))
        for result in (original_df, perturbed_df)
    )
    assert before.pop("399") < after.pop("399") < 20
    assert after == pytest.approx(before)
    assert before["6"] - before["7"] > 3


def test_saved_model_scores_raw_features(spark, tmp_path):
    panels = make_synthetic_panels(spark)
    expected = collect_sorted_rows(
        predict_shift(panels, str(tmp_path)), "material_id", "predicted_mean"
    )
    rescored = PipelineModel.load(str(tmp_path / "model")).transform(
        panels.rows.drop("actual_mean", "data_split")
    )
    assert collect_sorted_rows(rescored, "material_id", "prediction") == expected


def test_empty_training_set_gives_null_shift_and_neutral_risk(spark, tmp_path):
    panels = make_synthetic_panels(spark, data_split="'test'")
    assert set(
        collect_sorted_rows(predict_shift(panels, str(tmp_path)), "predicted_mean")
    ) == {(None,)}
    assert set(collect_sorted_rows(predict_risk(panels, str(tmp_path)), "risk")) == {
        (0.5,)
    }


def test_models_fit_on_single_training_panel(spark, tmp_path):
    panels = make_synthetic_panels(
        spark, data_split="if(material_id = '1', 'train', 'test')"
    )
    assert set(
        collect_sorted_rows(predict_shift(panels, str(tmp_path)), "predicted_mean")
    ) == {(3.0,)}
    assert all(
        0 <= risk < 0.01
        for risk, in collect_sorted_rows(predict_risk(panels, str(tmp_path)), "risk")
    )


def make_window_panels(spark, label_fn):
    rng = np.random.default_rng(10)
    rows = []
    for lot in range(300):
        wait = int(rng.integers(100, 9000))
        film = str(rng.choice(["a", "b", "c'"]))
        lot_noise = rng.random()
        for temp in rng.uniform(100, 200, 10):
            observed_temp = temp if rng.random() > 0.02 else None
            split = "train" if lot < 200 else "test"
            rows.append(
                (
                    str(lot),
                    split,
                    observed_temp,
                    wait,
                    film,
                    bool(label_fn(temp, film, lot_noise)),
                )
            )
    schema = "lot_id string, data_split string, temp double, wait long, film string, is_low boolean"
    return literal_table(spark, rows, schema).withColumn(
        "numbers", F.expr("map('temp', temp, 'wait', wait)")
    )


def test_injected_limits_are_learned_and_generalise_to_held_out_panels(spark):
    panels = make_window_panels(spark, lambda temp, film, _: temp > 180 or film == "c'")
    rules = learn_rules(panels.where("data_split = 'train'"), ["film"])
    assert sorted(rules) == [
        ("film", "!=", "c'"),
        ("temp", "<=", pytest.approx(180, abs=3)),
    ]
    shares = [
        share
        for _, share in collect_sorted_rows(
            evaluate_rules(panels, rules), "rule_no", "test_capable_share"
        )
    ]
    assert shares == sorted(shares) and shares[0] < 0.6 and shares[-1] > 0.95


def test_bins_are_aggregated_by_lot_across_arrow_batch_boundaries(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    panels = make_window_panels(
        spark, lambda temp, _, lot_noise: temp > 100 + 100 * lot_noise
    )
    bin_edges = {"temp": [120.0, 150.0, 180.0], "wait": [3000.0]}
    binned_df = process_window._bin_features(panels, bin_edges, [])
    for rule in (
        process_window.Rule("temp", ">", 120.0),
        process_window.Rule("temp", "<=", 150.0),
    ):
        filtered_pdf = panels.where(rule.holds()).drop("numbers").toPandas()
        expected = []
        for feature, edges in bin_edges.items():
            non_null_pdf = filtered_pdf.dropna(subset=feature)
            for bin_index, rows in non_null_pdf.groupby(
                np.searchsorted(edges, non_null_pdf[feature])
            ):
                n, n_low = (
                    rows.groupby("lot_id").is_low.agg(["size", "sum"]).to_numpy().T
                )
                expected.append(
                    (
                        feature,
                        bin_index,
                        None,
                        n.sum(),
                        n_low.sum(),
                        [n_low @ n_low, n_low @ n, n @ n],
                    )
                )
        assert (
            process_window._aggregate_numeric_bins(
                binned_df.where(process_window._rule_to_bin_sql(rule, bin_edges)),
                bin_edges,
            )
            == expected
        )


def test_random_lot_failures_produce_no_rules(spark):
    panels = make_window_panels(spark, lambda _, __, lot_noise: lot_noise < 0.2)
    assert learn_rules(panels, ["film"]) == []


def test_injected_limit_is_attributed_to_correct_unit(spark, tmp_path):
    rng = np.random.default_rng(11)
    log = []
    files = []
    for i, (zone1_temp, zone2_temp) in enumerate(
        rng.uniform([135, 145], [145, 155], (400, 2)).tolist()
    ):
        panel = f"L{i}0001"
        day = "2023-12-01" if i < 300 else "2024-01-10"
        log += [
            run(panel, "ZONE1", "08:00", temp_c=zone1_temp),
            run(panel, "ZONE2", "08:10", temp_c=zone2_temp),
        ]
        distances = [11, 12, 13] if zone2_temp > 153 else [4, 5, 6]
        files.append(
            gauge_file(f"L{i}/F_0001.csv", gauge_text(distances), at("12:00", day))
        )
    data_dir = write_plant_tables(tmp_path, log_precure=log, measurement_files=files)
    rules = sorted(process_window_rules(spark, data_dir).collect())
    assert [(rule.process, rule.unit, rule.sensor) for rule in rules[1:]] == [
        ("precure", "ZONE2", "temp_c")
    ]
    assert (rules[1].upper_limit, rules[1].set_point) == pytest.approx(
        (153, 149), abs=0.5
    )
    assert rules[0].test_capable_share < 0.9 < 0.95 < rules[1].test_capable_share


def test_process_window_improves_capable_share_on_held_out_panels(spark, large_dir):
    rules = sorted(process_window_rules(spark, large_dir).collect())
    assert rules[-1].test_capable_share > rules[0].test_capable_share + 0.05
    assert rules[-1].n_train >= 0.3 * rules[0].n_train


def test_sensor_features_use_first_runs_across_id_variants_of_hot_panel(spark):
    runs = [
        run("P1", unit, "09:00", temp_c=10.0, eqp_id="M2") for unit in "AB"
    ] * 1_000 + [
        run("P1  ", "A", "08:00", temp_c=30.0, eqp_id="M3"),
        run(" P1", "B", "10:00", temp_c=99.0, eqp_id="M1"),
        run("P2", "A", "08:00", temp_c=5.0, eqp_id="M4"),
        run(None, "A", "08:00", temp_c=7.0, eqp_id="M5"),
    ]
    panels = literal_table(spark, [("P1",), ("P2",), (None,)], "material_id string")
    features_df = add_sensor_features(
        panels, {"strip": make_input_df(spark, "log_strip", runs)}
    )
    actual = (
        features_df.select("material_id", "strip_temp_c", "strip_machine")
        .orderBy("material_id")
        .collect()
    )
    assert actual == [(None, None, None), ("P1", 20.0, "M2"), ("P2", 5.0, "M4")]
