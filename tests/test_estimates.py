"""Check that sketch-based reports stay within their error bounds and sigma clipping matches a reference implementation."""

import numpy as np
import pandas as pd
import pytest

from lotlens.operators.columns import literal_table
from lotlens.plant import SENSORS
from lotlens.reports.clipping import clip_outliers, clipped_lot_capability
from lotlens.reports.data_quality import approx_frequent_panel_ids, find_frequent_ids
from lotlens.reports.equipment import (
    approx_panel_throughput,
    daily_panel_sketches,
    estimate_throughput_from_sketches,
)
from lotlens.reports.quality import approx_percentile_capability
from lotlens.reports.sensors import approx_sensor_ranges
from tests.compare import run_reference_query, collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, rank_tolerance):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert (
        np.abs(ranks - quantile * len(values)).min() <= rank_tolerance * len(values) + 1
    )


def group_values(pdf, keys, value_col):
    grouped = pdf.groupby(keys, dropna=False)[value_col]
    return {
        tuple(None if pd.isna(part) else part for part in key): values.to_numpy()
        for key, values in grouped
    }


def test_percentile_capability(spark, data_dir):
    distances_by_size = group_values(
        run_reference_query("product_distances", data_dir), ["product_size"], "distance"
    )
    for row in approx_percentile_capability(spark, data_dir).collect():
        values = distances_by_size.pop(row[:1])
        assert row.n == len(values)
        for estimate, quantile in (
            (row.p50, 0.5),
            (row.p99, 0.99),
            (row.p99865, 0.99865),
        ):
            assert_near_quantile(estimate, values, quantile, 0.0002)
        assert row.percentile_cpk == pytest.approx(
            (13.5 - row.p50) / (row.p99865 - row.p50)
        )
    assert not distances_by_size


def test_sensor_ranges(spark, data_dir):
    keys = ["process", "recipe_code", "unit"]
    readings_pdf = (
        run_reference_query("log_rows", data_dir)
        .melt(keys, list(SENSORS), "sensor")
        .dropna(subset="value")
    )
    series = group_values(readings_pdf, [*keys, "sensor"], "value")
    for row in approx_sensor_ranges(spark, data_dir).collect():
        values = series.pop(row[:4])
        assert (row.n, row.min_reading, row.max_reading) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_near_quantile(estimate, values, quantile, 0.001)
    assert not series


def test_panel_throughput(spark, data_dir):
    logs_pdf = run_reference_query("log_rows", data_dir).dropna(
        subset=["panel", "eqp_id", "st_time"]
    )
    logs_pdf["month"] = logs_pdf.st_time.map(lambda time: time.date().replace(day=1))
    keys = ["process", "eqp_id", "month"]
    groups = {
        key: panels
        for depth in (1, 2, 3)
        for key, panels in group_values(logs_pdf, keys[:depth], "panel").items()
    }
    for row in approx_panel_throughput(spark, data_dir).collect():
        panels = groups.pop(tuple(filter(None, row[:3])))
        assert (row.n_rows, row.approx_panels) == (
            len(panels),
            pytest.approx(len(set(panels)), rel=0.03, abs=2),
        )
    assert not groups


def test_daily_sketches_have_bounded_size_and_count_distinct_panels(spark):
    log_df = spark.range(400_000).selectExpr(
        "string(id div 2) AS material_id",
        "'M1' AS eqp_id",
        "make_timestamp_ntz(2024, 1, 1 + id % 2, 0, 0, 0) AS st_time",
    )
    sketches_df = daily_panel_sketches({"strip": log_df})
    assert max(len(row.panels) for row in sketches_df.collect()) < 17_000
    assert (
        collect_sorted_rows(
            estimate_throughput_from_sketches(sketches_df), "approx_panels"
        )
        == [(pytest.approx(200_000, rel=0.03),)] * 3
    )


def test_frequent_ids(spark, data_dir):
    actual = {
        row[:2]: row for row in approx_frequent_panel_ids(spark, data_dir).collect()
    }
    for process, panels in (
        run_reference_query("log_rows", data_dir)
        .dropna(subset="panel")
        .groupby("process")
        .panel
    ):
        for panel, count in panels.value_counts().items():
            if row := actual.pop((process, panel), None):
                assert count >= 0.001 * len(panels)
                assert (row.total_rows, row.approx_rows) == (
                    len(panels),
                    pytest.approx(count, abs=0.001 * len(panels)),
                )
            else:
                assert count <= 0.002 * len(panels)
    assert not actual


def test_frequent_ids_when_cardinality_far_exceeds_sketch_capacity(spark):
    panel_id_expr = "if(id % 480 = 0, 'spread', if(id < 1300, 'early', if(id % 1100 = 1, 'rare', hex(id))))"
    frequent_df = find_frequent_ids(
        {"strip": spark.range(600_000).selectExpr(f"{panel_id_expr} AS material_id")}
    )
    assert dict(
        collect_sorted_rows(frequent_df, "material_id", "approx_rows")
    ) == pytest.approx({"early": 1297, "spread": 1250}, abs=600)


def reference_sigma_clip(values):
    inliers, n_passes = np.array(values), 0
    while (
        len(inliers) > 1
        and (
            is_outlier := np.abs(inliers - inliers.mean())
            > 3 * inliers.std(ddof=1) + 1e-9
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    stddev = (
        None
        if len(inliers) < 2
        else inliers.std(ddof=1) * (inliers.min() < inliers.max())
    )
    return (
        len(values),
        len(inliers),
        n_passes,
        inliers.mean(),
        stddev,
        (13.5 - inliers.mean()) / 3 / stddev if stddev else None,
    )


def test_clipped_lot_capability_matches_reference(spark, data_dir):
    lots = group_values(
        run_reference_query("distances", data_dir), ["lot_id"], "distance"
    )
    actual = {
        row[:1]: row[1:] for row in clipped_lot_capability(spark, data_dir).collect()
    }
    assert actual == {
        lot: pytest.approx(reference_sigma_clip(values)) for lot, values in lots.items()
    }


@pytest.mark.parametrize("max_values", [0, 5, 1000])
def test_single_task_and_distributed_clipping_match_reference(spark, max_values):
    lots = {
        "nested": [4.0, 5.0, 6.0] * 15 + [20.0, -300.0, 9000.0],
        "equal but one": [5.1] * 20 + [9.0],
        "clean": [4.0, 5.0, 6.0],
        "single": [7.0],
    }
    distances_df = literal_table(
        spark,
        [(lot, x) for lot in lots for x in lots[lot]],
        "lot_id string, distance double",
    )
    actual = {
        row.lot_id: row[1:]
        for row in clip_outliers(distances_df, max_values=max_values).collect()
    }
    assert actual["nested"][2] == 3
    assert actual == {
        lot: pytest.approx(reference_sigma_clip(values)) for lot, values in lots.items()
    }
