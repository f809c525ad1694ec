"""Check model fits that have a unique solution against dense linear algebra references."""

import numpy as np
import pandas as pd
import pytest

from lotlens.models.anomalies import fit_baseline, plating_run_anomalies, score_runs
from lotlens.models.effects import (
    fit_machine_effects,
    machine_effects_fit,
    shift_driver_weights,
)
from lotlens.models.regimes import Regimes, fit_regimes, plating_regime_clusters
from lotlens.models.remaining_time import (
    estimate_remaining_time,
    remaining_time_to_finish,
)
from lotlens.operators.columns import literal_table
from tests.builders import LOG_SENSORS, at, entries, make_input_df
from tests.compare import run_reference_query, collect_sorted_rows

PLATING_SENSORS = LOG_SENSORS["plating"]


def test_machine_effects(spark, awkward_dir):
    shift = run_reference_query("panel_quality", awkward_dir).set_index("material_id")[
        "mean"
    ]
    visits = run_reference_query("panel_route_trace", awkward_dir).dropna(
        subset="eqp_id"
    )
    visits = visits[visits.material_id.isin(shift.index)]
    design_matrix = pd.crosstab(
        visits.material_id, [visits.process, visits.eqp_id]
    ).reindex(shift.index, fill_value=0)
    x = design_matrix.to_numpy()
    global_mean = shift.mean()
    effects = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (shift - global_mean)
    )
    assert {
        row[:2]: row[2:] for row in machine_effects_fit(spark, awkward_dir).collect()
    } == {
        machine: pytest.approx(
            (
                visit_counts.sum(),
                global_mean,
                shift[visit_counts > 0].mean(),
                global_mean + effect,
            )
        )
        for (machine, visit_counts), effect in zip(design_matrix.items(), effects)
    }


def test_machine_effects_with_over_1000_machines(spark):
    rng = np.random.default_rng(3)
    machine_ids = rng.integers(0, 400, (8_000, 3)) + [0, 400, 800]
    shifts = rng.normal(5, 1, 8_000)
    visits = [
        (str(panel), str(machine_id // 400), f"{machine_id:04d}")
        for (panel, _), machine_id in np.ndenumerate(machine_ids)
    ]
    effects_df = fit_machine_effects(
        literal_table(
            spark, visits, "material_id string, process string, eqp_id string"
        ),
        literal_table(
            spark,
            zip(map(str, range(len(shifts))), shifts),
            "material_id string, mean double",
        ),
    )
    x = np.zeros((len(shifts), 1_200))
    np.put_along_axis(x, machine_ids, 1, axis=1)
    effects = np.linalg.solve(
        x.T @ x + 10 * np.eye(1_200), x.T @ (shifts - shifts.mean())
    )
    adjusted_means = [
        mean for _, mean in collect_sorted_rows(effects_df, "eqp_id", "adjusted_mean")
    ]
    assert adjusted_means == pytest.approx(shifts.mean() + effects, abs=1e-9)


def test_sensor_weights(spark, awkward_dir):
    shift = run_reference_query("panel_quality", awkward_dir).set_index("material_id")[
        "mean"
    ]
    readings = run_reference_query("first_run_readings", awkward_dir)
    features = readings.pivot_table("reading", "material_id", ["process", "sensor"])
    features = features.reindex(shift.index).loc[
        :, lambda pdf: pdf.max() - pdf.min() > 1e-9
    ]
    x = ((features - features.mean()) / features.std()).fillna(0).to_numpy()
    weights = np.linalg.solve(
        x.T @ x / len(x) + 0.1 * np.eye(x.shape[1]),
        x.T @ (shift - shift.mean()) / len(x),
    )
    assert {
        row[:2]: row[2:] for row in shift_driver_weights(spark, awkward_dir).collect()
    } == {
        sensor: pytest.approx(
            (column.count(), column.mean(), column.std(), weight), abs=1e-9
        )
        for (sensor, column), weight in zip(features.items(), weights)
    }


def test_remaining_time_satisfies_markov_chain_equations(spark, awkward_dir):
    start_events = (
        run_reference_query("lot_events", awkward_dir)
        .query("kind == 'OPST'")
        .dropna(subset="op_no")
    )
    transitions = {}
    for _, lot_events in start_events.groupby("lot_id"):
        steps = sorted(set(zip(lot_events.event_time, lot_events.op_no)))
        end = next((index for index, (_, op_no) in enumerate(steps) if op_no == 200), 0)
        for (start_time, origin), (end_time, destination) in zip(
            steps[:end], steps[1:]
        ):
            transitions.setdefault(origin, []).append(
                ((end_time - start_time).total_seconds(), destination)
            )

    actual = {
        row.op_no: row for row in remaining_time_to_finish(spark, awkward_dir).collect()
    }
    assert actual.keys() == {200, *transitions}
    assert actual[200][1:] == (0, 0, 0)
    for origin, outgoing in transitions.items():
        seconds = np.mean(
            [
                duration + actual[next_op].remaining_seconds
                for duration, next_op in outgoing
            ]
        )
        steps = np.mean(
            [1 + actual[next_op].remaining_steps for _, next_op in outgoing]
        )
        assert actual[origin][1:] == pytest.approx((len(outgoing), seconds, steps))


def test_remaining_time_includes_rework_and_excludes_unfinished_lots(spark):
    route = [
        ("L1", "OPST", op_no, at(f"0{hour}:00"))
        for hour, op_no in enumerate([10, 10, 200, 10])
    ]
    history_df = make_input_df(
        spark, "operation_history", entries(*route, ("L2", "OPST", 20, at("00:00")))
    )
    assert collect_sorted_rows(estimate_remaining_time(history_df)) == [
        (10, 2, 7200, 2),
        (200, 0, 0, 0),
    ]


def test_anomaly_scores(spark, medium_dir):
    runs = run_reference_query("distinct_log_rows", medium_dir).query(
        "process == 'plating'"
    )
    expected = []
    for _, recipe_runs in runs.dropna(subset=["st_time", *PLATING_SENSORS]).groupby(
        "recipe_code"
    ):
        train, test = (
            recipe_runs.loc[
                (recipe_runs.st_time < "2024-01-01") == is_train, PLATING_SENSORS
            ]
            for is_train in (True, False)
        )
        deviations = (test - train.mean()).to_numpy()
        expected += sorted(
            (deviations @ np.linalg.inv(train.cov()) * deviations).sum(axis=1)
        )
    _, scores, flags = zip(
        *collect_sorted_rows(
            plating_run_anomalies(spark, medium_dir),
            "recipe_code",
            "score",
            "is_anomaly",
        )
    )
    assert list(scores) == pytest.approx(expected)
    assert list(flags) == [score > 20.515 for score in expected]


def test_recipes_with_too_few_samples_or_singular_covariance_are_not_scored(spark):
    points = np.random.default_rng(9).normal(200, 5, (30, 3)).tolist()
    recipes = {
        "good": points,
        "few": points[1:],
        "constant": [(a, 0.1, c) for a, _, c in points],
        "dependent": [(a, b, 0.3 * a - 7 * b) for a, b, _ in points],
    }
    schema = "recipe_code string, a double, b double, c double"
    sensors = ["a", "b", "c"]
    train_df = literal_table(
        spark, [(name, *point) for name in recipes for point in recipes[name]], schema
    )
    test_df = literal_table(
        spark, [(name, 200.0, 200.0, 200.0) for name in [*recipes, "unseen"]], schema
    )
    scored_df = score_runs(test_df, fit_baseline(train_df, sensors), sensors)
    assert collect_sorted_rows(scored_df, "recipe_code", "n_train", "is_anomaly") == [
        ("constant", 30, None),
        ("dependent", 30, None),
        ("few", 29, None),
        ("good", 30, False),
        ("unseen", 0, None),
    ]


def test_regime_clusters_are_compact_ordered_and_persisted(spark, medium_dir, tmp_path):
    result_df = plating_regime_clusters(spark, medium_dir, str(tmp_path))
    pdf = result_df.toArrow().to_pandas()
    points = (pdf[PLATING_SENSORS] - pdf[PLATING_SENSORS].mean()) / pdf[
        PLATING_SENSORS
    ].std()
    centroids = points.groupby(pdf.regime).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.sort_values("current_a").index) == [1, 2, 3]
    assert (distances.argmin(axis=1) + 1 == pdf.regime).mean() >= 0.99
    assert (
        np.abs(
            distances[np.arange(len(pdf)), pdf.regime - 1] - pdf.centre_distance
        ).max()
        < 0.01
    )
    assert (pdf.centre_distance**2).mean() <= 1.25

    loaded_model = Regimes.load(spark, str(tmp_path / "plating_regimes"))
    assert collect_sorted_rows(
        loaded_model.assign(result_df.drop("regime", "centre_distance"))
    ) == collect_sorted_rows(result_df)


def test_two_distinct_points_yield_two_regimes(spark):
    runs_df = literal_table(
        spark, [(9.0, 0.1), (9.0, 0.1), (1.0, 0.1)], "a double, constant double"
    )
    assigned_df = fit_regimes(runs_df, runs_df.columns).assign(runs_df)
    assert collect_sorted_rows(assigned_df, "a", "regime", "centre_distance") == [
        (1, 1, 0),
        (9, 2, 0),
        (9, 2, 0),
    ]
