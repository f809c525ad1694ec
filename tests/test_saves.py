"""Test streaming of gauge files that are overwritten, truncated or deleted. All files are synthetic."""

import os

import pytest

from lotlens.cli import main
from lotlens.definitions import build_sql_definition
from lotlens.streaming.gauges import (
    track_file_pressings,
    score_incoming_files,
    track_lot_capability,
)
from lotlens.streaming.saves import (
    read_current_rejects,
    latest_changes,
    track_capability,
)
from tests.builders import (
    at,
    make_input_df,
    gauge_file,
    gauge_text,
    run,
    write_plant_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.streams import Inbox, crash_before_commit

PRESSINGS = [
    run("L10001", "PRESS", at("08:00", f"2024-01-0{day}"), press_mpa=day)
    for day in (1, 3)
]


def change(path, content, day):
    """Build a file change event from a list of distances, raw bytes, or None for a deletion."""
    content = gauge_text(content) if isinstance(content, list) else content
    return gauge_file(path, content, at("12:00", f"2024-01-0{day}"))


INITIAL_CHANGES = [
    change("L1/F_0001.csv", [20], 1),
    change("L1/again/F_0001.csv", [3, 4], 1),
    change("L1/F_0002.csv", b"\xff\xfe", 1),
    change("L1/F_0003.csv", [7], 2),
    change("L2/F_0001.csv", [5, 6], 2),
    change("L3/F_0001.csv", None, 5),
    change("L4/F_0001.csv", [9], 2),
    change("L4/notes.txt", b"", 2),
]
LATER_CHANGES = [
    change("L1/F_0001.csv", [1], 2),
    change("L1/F_0001.csv", [5, 6, 7], 3),
    change("L1/F_0002.csv", [8, 9], 1) | {"modified_at": at("13:00", "2024-01-01")},
    change("L1/F_0003.csv", b"no mark", 3),
    change("L2/F_0001.csv", None, 3),
    change("L3/F_0001.csv", [4], 4),
    change("L4/notes.txt", None, 3),
]


def expected_final_files(changes):
    latest = {
        row["file_path"]: row
        for row in sorted(changes, key=lambda row: row["modified_at"])
    }
    return [row for row in latest.values() if row["file_bytes"] is not None]


@pytest.mark.parametrize(
    "name",
    ["file_capability", "lot_capability", "run_quality_join", "capability_levels"],
)
def test_stream_matches_batch_result_on_current_files(spark, tmp_path, name):
    files_inbox, log_inbox = (
        Inbox(spark, tmp_path, table)
        for table in ("measurement_files", "log_lamination")
    )
    build_job, *other_inputs = {
        "file_capability": (score_incoming_files,),
        "lot_capability": (
            track_lot_capability,
            make_input_df(spark, "lot_products", []),
        ),
        "run_quality_join": (track_file_pressings, log_inbox.stream),
        "capability_levels": (track_capability,),
    }[name]
    job = build_job(files_inbox.stream, *other_inputs, str(tmp_path / "job"))
    delivered_changes = []
    log_inbox.deliver(PRESSINGS)
    for batch in (INITIAL_CHANGES, LATER_CHANGES, INITIAL_CHANGES):
        files_inbox.deliver(batch)
        job.catch_up()
        delivered_changes += batch
        data_dir = write_plant_tables(
            tmp_path / "now",
            measurement_files=expected_final_files(delivered_changes),
            log_lamination=PRESSINGS,
        )
        assert_same_rows(
            job.result(), run_sql(build_sql_definition(f"stream_{name}"), data_dir)
        )
        if batch is LATER_CHANGES and name == "capability_levels":
            crash_before_commit(job)
    if name in ("file_capability", "capability_levels"):
        assert collect_sorted_rows(read_current_rejects(spark, job.folder)) == [
            ("L1/F_0003.csv", "no_bom")
        ]


def test_latest_changes_breaks_timestamp_ties_deterministically(spark):
    rows = [change("L1/F_0001.csv", content, 1) for content in ([1], [2], [3])]
    rows += [change("L2/F_0001.csv", content, 1) for content in ([1], None)]
    results = [
        latest_changes(make_input_df(spark, "measurement_files", ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    ]
    assert collect_sorted_rows(results[0], "status", "mean") == collect_sorted_rows(
        results[1], "status", "mean"
    )
    assert collect_sorted_rows(results[0], "lot_id", "status") == [
        ("L1", "ok"),
        ("L2", "deleted"),
    ]


def save(path, distances, mtime_offset):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(gauge_text(distances), encoding="utf-16", newline="")
    os.utime(path, (1_700_000_000 + mtime_offset,) * 2)


def test_watch_command_tracks_added_and_deleted_files(spark, tmp_path):
    def run_watch():
        main(
            [
                "watch",
                f"{tmp_path}/gauges",
                f"{tmp_path}/out",
                f"--export={tmp_path}/now",
            ]
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/now").filter("level != 'file'"),
            "item_id",
            "max_distance",
        )

    save(tmp_path / "gauges" / "L1" / "F_0001.csv", [4], 0)
    save(tmp_path / "gauges" / "L1" / "F_0002.csv", [9], 0)
    assert run_watch() == [("L1", 9), ("L10001", 4), ("L10002", 9)]
    (tmp_path / "gauges" / "L1" / "F_0002.csv").unlink()
    assert run_watch() == [("L1", 4), ("L10001", 4)]
