from datetime import timedelta

import pyarrow.parquet as pq

from lotlens.operators.columns import literal_table
from lotlens.reports.traceability import find_visits_near_failures, stacked_log_timeline
from tests.builders import at
from tests.compare import collect_sorted_rows


def test_timeline_is_written_sorted_by_start_time_with_nulls_last(
    spark, awkward_dir, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stacked_log_timeline(spark, awkward_dir, str(tmp_path))
    files = sorted((tmp_path / "timeline").glob("*.parquet"))
    start_times = [
        ts for file in files for ts in pq.read_table(file)["st_time"].to_pylist()
    ]
    assert len(files) > 1 and None in start_times
    assert start_times == sorted(filter(None, start_times)) + [
        None
    ] * start_times.count(None)


def test_visits_near_failures_match_across_hour_boundary_and_exclude_self_matches(
    spark,
):
    start_offsets = {"A": -300, "B": 0, "C": 300, "D": 300, "E": 601}
    visits_df = literal_table(
        spark,
        [
            (panel, "strip", "M1", at("09:00") + timedelta(seconds=offset))
            for panel, offset in start_offsets.items()
        ],
        "material_id string, process string, eqp_id string, first_start timestamp_ntz",
    )
    panels_df = literal_table(
        spark, [(panel, 0.5) for panel in "ACDE"], "material_id string, cpk double"
    )
    result_df = find_visits_near_failures(visits_df, panels_df)
    assert collect_sorted_rows(
        result_df, "material_id", "n_failing", "nearest_failing", "gap_seconds"
    ) == [
        ("B", 3, "A", 300),
        ("C", 1, "D", 0),
        ("D", 1, "C", 0),
    ]
