"""Test panel ID recovery for unidentified runs and the repaired logs written with the recovered IDs."""

import random
from collections import Counter
from datetime import timedelta

from lotlens.definitions import build_sql_definition
from lotlens.plans.recovery import match_unidentified_runs, recover_unread_panel_ids
from lotlens.sources.tables import PlantTables
from tests.builders import at, make_input_df, run, write_plant_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def make_timed_run(panel, unit, start, end, **values):
    return run(panel, unit, start, end_time=end and at(end), **values)


def test_match_window_is_inclusive_and_only_unambiguous_matches_are_accepted(spark):
    cases = {
        "before": ([make_timed_run(" p1\t", "A", None, "07:59:30")], 1, "P1"),
        "after": ([make_timed_run("P2", "C", "08:05:30", None)], 1, "P2"),
        "too far": (
            [make_timed_run("P3", "A", "08:05:30.000001", "07:59:29.999999")],
            0,
            None,
        ),
        "overlapping": (
            [make_timed_run("P3", "C", "08:04:59.999999", "08:00:00.000001")],
            0,
            None,
        ),
        "has its run": (
            [
                make_timed_run("P4", "A", None, "08:00"),
                make_timed_run("P4", "B", None, None),
            ],
            0,
            None,
        ),
        "two panels": (
            [
                make_timed_run("P5", "A", None, "08:00"),
                make_timed_run("P6", "C", "08:05", None),
            ],
            2,
            None,
        ),
        "claimed here": ([make_timed_run("P7", "A", None, "08:00")], 1, None),
        "claimed there": ([make_timed_run("P7", "C", "08:05", None)], 1, None),
        None: ([make_timed_run("P8", "A", None, "08:00")], 0, None),
    }
    unidentified_runs = [
        make_timed_run(raw_id, "B", "08:00", "08:05")
        for raw_id in (None, " ", "NoRead ")
    ]
    rows = [
        row | {"eqp_id": machine}
        for machine, (identified_runs, *_) in cases.items()
        for row in identified_runs + unidentified_runs
    ]
    matches = match_unidentified_runs(
        {"strip": make_input_df(spark, "log_strip", rows)}
    ).collect()
    assert len(matches) == len(cases)
    assert {row.eqp_id: (row.n_candidates, row.material_id) for row in matches} == {
        k: v[1:] for k, v in cases.items()
    }


def test_recovery_matches_sql_definition_on_dense_machine_log(spark, tmp_path):
    rng = random.Random(0)

    def random_timestamp():
        return at("08:00") + timedelta(
            seconds=15 * rng.randrange(1_500), microseconds=rng.choice([0, 0, 1])
        )

    panels = [
        None if rng.random() < 0.2 else f"P{rng.randrange(400)}" for _ in range(900)
    ]
    rows = [
        run(panel, rng.choice("ABC"), random_timestamp(), end_time=random_timestamp())
        for panel in panels
    ]
    expected = run_sql(
        build_sql_definition("recover_unread_panel_ids"),
        write_plant_tables(tmp_path, log_strip=rows),
    )
    assert min(Counter(expected["status"].to_pylist()).values()) > 20
    assert_same_rows(
        match_unidentified_runs({"strip": make_input_df(spark, "log_strip", rows)}),
        expected,
    )


def test_repaired_logs_differ_only_in_the_recovered_ids(spark, tmp_path):
    unchanged_runs = [
        make_timed_run("p1 ", "A", "07:55", "08:00", temp_c=float("inf")),
        make_timed_run("NOREAD", "C", "08:05", "08:10"),
    ]
    unidentified_runs = [
        make_timed_run(raw_id, "B", "08:00", "08:05", alarm_text="")
        for raw_id in ("NOREAD", "NOREAD", None)
    ]
    data_dir = write_plant_tables(
        tmp_path / "data",
        log_strip=unchanged_runs + unidentified_runs,
        log_desmear=unidentified_runs,
    )
    matches = recover_unread_panel_ids(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        matches.filter("status = 'recovered'"), "process", "unit", "material_id"
    ) == [("strip", "B_1", "P1")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/repaired_logs/unread_runs")
    ) == collect_sorted_rows(matches)

    repaired = PlantTables(spark, data_dir, logs_folder=f"{tmp_path}/out/repaired_logs")
    expected = make_input_df(
        spark,
        "log_strip",
        unchanged_runs + [row | {"material_id": "P1"} for row in unidentified_runs],
    )
    assert collect_sorted_rows(repaired.log("strip")) == collect_sorted_rows(expected)
    assert collect_sorted_rows(repaired.log("desmear")) == collect_sorted_rows(
        make_input_df(spark, "log_desmear", unidentified_runs)
    )
    assert (
        repaired.fingerprint() != PlantTables(spark, data_dir).fingerprint()
        and repaired.products().isEmpty()
    )
