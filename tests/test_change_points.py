"""Tests for sensor change-point detection, using injected level shifts and a brute-force search of segmentations."""

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotlens.definitions import build_sql_definition
from lotlens.reports.change_points import (
    daily_offsets,
    find_segment_starts,
    sensor_change_points,
)
from lotlens.sources.tables import PlantTables
from tests.builders import at, run, write_plant_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def enumerate_segmentations(n, start=0):
    yield []
    for change_point in range(start + 3, n - 2):
        yield from (
            [change_point, *rest] for rest in enumerate_segmentations(n, change_point)
        )


def cost(series, change_points):
    sse = sum(
        ((segment - segment.mean()) ** 2).sum()
        for segment in np.split(series, change_points)
    )
    return sse + len(change_points) * np.log(len(series)) * np.mean(
        np.diff(series) ** 2
    )


def make_run_on_day(day, temp_c, recipe="r1", **overrides):
    return (
        run(
            None,
            "A",
            at("23:30", "2023-09-28") + timedelta(day),
            temp_c=temp_c,
            recipe_code=recipe,
        )
        | overrides
    )


@given(
    st.lists(st.sampled_from([0, 0, 0, 0.25, -0.25, 7, -7]), min_size=2, max_size=16)
)
def test_segmentation_has_minimum_cost(steps):
    series = 1_000 + np.cumsum(steps, dtype=float)
    change_points = np.unique(find_segment_starts(series))[1:].tolist()
    assert change_points in list(enumerate_segmentations(len(series)))
    assert cost(series, change_points) == pytest.approx(
        min(
            cost(series, candidate)
            for candidate in enumerate_segmentations(len(series))
        )
    )


def test_detects_level_shift_and_ignores_recipe_change(spark, tmp_path):
    level_shift = [make_run_on_day(2 * day, 50 if day < 4 else 53) for day in range(12)]
    recipe_change = [
        make_run_on_day(day, *((40.1, "r1") if day < 6 else (60.7, "r2")), eqp_id="M2")
        for day in range(12)
    ]
    too_short = [
        make_run_on_day(day, 1 if day < 3 else 9, eqp_id="M3") for day in range(5)
    ]
    segments_df = sensor_change_points(
        spark,
        write_plant_tables(tmp_path, log_strip=level_shift + recipe_change + too_short),
    )
    segments_df = segments_df.selectExpr(
        "eqp_id", "string(first_day)", "string(last_day)", "n_days", "mean_offset"
    )
    assert collect_sorted_rows(segments_df) == [
        ("M1", "2023-09-28", "2023-10-04", 4, -2),
        ("M1", "2023-10-06", "2023-10-20", 8, 1),
        ("M2", "2023-09-28", "2023-10-09", 12, 0),
        ("M3", "2023-09-28", "2023-10-02", 5, 0),
    ]


def test_daily_offsets_match_sql_definition(spark, awkward_dir):
    expected = run_sql(build_sql_definition("daily_offsets"), awkward_dir)
    assert_same_rows(daily_offsets(PlantTables(spark, awkward_dir).logs()), expected)


def test_daily_offsets_weight_distinct_readings_equally(spark, tmp_path):
    included = [
        make_run_on_day(0, 1),
        make_run_on_day(0, 2),
        make_run_on_day(1, 6),
        make_run_on_day(0, 10, "r2"),
        make_run_on_day(1, 16, "r2"),
    ]
    excluded = [
        make_run_on_day(0, 1),
        make_run_on_day(2, float("nan")),
        make_run_on_day(0, 9, None),
        make_run_on_day(0, 9, eqp_id=None),
    ]
    logs = PlantTables(
        spark, write_plant_tables(tmp_path, log_strip=included + excluded)
    ).logs(["strip"])
    assert collect_sorted_rows(daily_offsets(logs), "unit", "sensor", "offset") == [
        ("A_1", "temp_c", -2),
        ("A_1", "temp_c", 3),
    ]
