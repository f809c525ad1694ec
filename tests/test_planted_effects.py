"""Test reports against hand-calculated values on small datasets with known injected effects."""

from datetime import timedelta

import pytest

from lotlens.operators.columns import literal_table
from lotlens.reports.causes import compare_alarms, correlate_dwell_times
from lotlens.reports.flow import match_holds_to_end_events
from lotlens.reports.trends import compare_gauges
from tests.builders import at, entries, make_input_df, gauge_file, gauge_text, run
from tests.compare import collect_sorted_rows


def panels(spark, shifts):
    rows = [(f"P{i}", float(shift), 2.0) for i, shift in enumerate(shifts)]
    return literal_table(spark, rows, "material_id string, mean double, cpk double")


def test_dwell_time_correlation_is_robust_to_one_stuck_run(spark):
    minutes = [600, *range(1, 100)]
    runs = [
        run(f"P{n}", "ETCH", "08:00", end_time=at("08:00") + timedelta(minutes=m))
        for n, m in enumerate(minutes)
    ]
    [actual] = correlate_dwell_times(
        {"desmear": make_input_df(spark, "log_desmear", runs)},
        panels(spark, range(100)),
    ).collect()
    # Spearman correlation: one rank differs by 99 and the other 99 ranks each differ by 1.
    assert actual.rank_correlation == pytest.approx(
        1 - 6 * (99**2 + 99) / (100 * 9_999), abs=1e-6
    )
    assert (
        actual.median_seconds,
        actual.shift_short,
        actual.shift_long,
        actual.n_stuck,
    ) == (50.5 * 60, 25.5, 73.5, 1)


def test_bias_is_attributed_to_drifting_gauge_even_if_it_measures_most_files(spark):
    readings = [
        *[("L1", "busy", 6)] * 8,
        ("L1", "a", 5),
        ("L1", "b", 5),
        ("L2", "alone", 9),
        ("L3", "x", 1),
    ]
    readings += [("L4", "y", 7)]
    files = [
        gauge_file(f"{lot}/F_{number:04d}.csv", f"{gauge_text([value])}測定機\t{gauge}")
        for number, (lot, gauge, value) in enumerate(readings)
    ]
    products = make_input_df(
        spark,
        "lot_products",
        [{"lot_id": lot, "product_size": lot} for lot in ("L1", "L2")],
    )
    bias_by_gauge = dict(
        collect_sorted_rows(
            compare_gauges(make_input_df(spark, "measurement_files", files), products),
            "gauge",
            "bias",
        )
    )
    assert bias_by_gauge == pytest.approx(
        {"busy": 1, "a": 0, "b": 0, "alone": None, "x": None, "y": None}
    )


def test_hold_without_release_ends_when_work_resumes(spark):
    events = [
        ("HOLD", 90),
        ("OPST", 90),
        ("HOLD", 90),
        ("RLSE", 20),
        ("RLSE", 90),
        ("OPST", 100),
        ("HOLD", 110),
    ]
    history = entries(
        *[
            ("L1", kind, op_no, at(f"0{hour}:00"))
            for hour, (kind, op_no) in enumerate(events)
        ]
    )
    assert collect_sorted_rows(
        match_holds_to_end_events(make_input_df(spark, "operation_history", history)),
        "held_at",
        "ended_by",
        "hold_seconds",
    ) == [
        (at("00:00"), "restart", 3_600),
        (at("02:00"), "release", 7_200),
        (at("06:00"), None, None),
    ]


def test_compare_alarms_distinguishes_harmful_from_harmless_alarms(spark):
    alarms = ["E1 W2", "E1", "W2", None, None, "W2", "E3"]
    log = make_input_df(
        spark,
        "log_strip",
        [run(f"P{n}", "A", "08:00", alarm_text=text) for n, text in enumerate(alarms)],
    )
    result = compare_alarms({"strip": log}, panels(spark, [8, 10, 5, 3, 5, 5]))
    assert collect_sorted_rows(
        result, "alarm_code", "n_measured", "n_others", "difference", "t_value"
    ) == [
        ("E1", 2, 4, pytest.approx(4.5), pytest.approx(4.5 / (2 / 2 + 1 / 4) ** 0.5)),
        ("E3", 0, 6, None, None),
        ("W2", 3, 3, pytest.approx(0), pytest.approx(0)),
    ]
