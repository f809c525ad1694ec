"""Test streaming table contents after each micro-batch, including late data, duplicates and batch replays."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from lotlens.plans.waits import compute_operation_waits
from lotlens.sources.tables import PlantTables
from lotlens.streaming.entries import track_waits, track_stalls
from lotlens.streaming.gauges import track_file_pressings, track_lot_capability
from lotlens.streaming.jobs import StreamJob, foreach_batch_writer
from lotlens.streaming.logs import (
    clean_incoming_runs,
    track_first_runs,
    track_plating_hours,
    track_sessions,
)
from lotlens.workspace import stage, run_concurrently
from tests.builders import at, entries, make_input_df, gauge_file, gauge_text, run
from tests.compare import collect_sorted_rows
from tests.streams import Inbox, crash_before_commit


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: Inbox(spark, tmp_path, table)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_lot_capability_aggregates_files_and_is_idempotent_on_replay(
    spark, inbox, folder
):
    file_source = inbox("measurement_files")
    columns = ("product_size", "n_files", "n", "mean", "stddev")
    products_df = make_input_df(
        spark, "lot_products", [{"lot_id": "L1", "product_size": "8x43"}]
    )
    job = track_lot_capability(file_source.stream, products_df, folder)
    first_batch = [
        gauge_file("L1/F_0001.csv", gauge_text([4])),
        gauge_file("L2/F_0001.csv", gauge_text([])),
    ]
    assert file_source.feed(job, first_batch, *columns) == [("8x43", 1, 1, 4, None)]
    crash_before_commit(job)
    assert file_source.feed(
        job, [gauge_file("L1/F_0002.csv", gauge_text([5, 6]))], *columns
    ) == [("8x43", 2, 3, 5, 1)]


def test_deduplicates_rows_across_batches(spark, inbox, folder):
    log_source = inbox("log_plating")
    job = clean_incoming_runs(
        log_source.stream,
        make_input_df(spark, "requested_panels", [{"material_id": "P1"}] * 2),
        folder,
    )
    row = run("P1", "CELL", None, temp_c=0.0, end_time=at("08:00"))
    assert log_source.feed(
        job, [row, row, run("P2", "CELL", "08:00")], "material_id"
    ) == [("P1",)]
    crash_before_commit(job)
    duplicates = [row | {"volt_v": float("nan")}, row | {"temp_c": -0.0}]
    overrides = [
        {"material_id": "P1 "},
        {"end_time": at("08:00:00.000001")},
        {"temp_c": None, "volt_v": 0.0},
    ]
    assert (
        log_source.feed(
            job, duplicates + [row | override for override in overrides], "material_id"
        )
        == [("P1",)] * 4
    )


def test_most_duplicates_are_dropped_before_the_state_store(inbox, folder):
    log_source = inbox("log_plating")
    log_source.deliver([run("P1", "CELL", "08:00")] * 30_000)
    job = track_plating_hours(log_source.stream, folder)
    query = job.start(every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    operators = query.recentProgress[0].stateOperators
    assert (
        0
        < sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in operators
        )
        < 10
    )
    assert collect_sorted_rows(job.result(), "n_runs") == [(1,)]


def test_earlier_run_overwrites_all_columns_of_stored_run(inbox, folder):
    log_source = inbox("log_desmear")
    job = track_first_runs(log_source.stream, folder)
    columns = ("temp_c", "conc_gl")
    assert log_source.feed(
        job, [run("P1", "ETCH", "09:00", temp_c=1, conc_gl=1)], *columns
    ) == [(1, 1)]
    late_rows = [
        run("P1 ", "ETCH", "08:00", temp_c=2),
        run("P1", "ETCH", None, temp_c=3),
        run(" ", "ETCH", "07:00"),
    ]
    assert log_source.feed(job, late_rows, *columns) == [(2, None)]


def test_running_job_aggregates_late_row_into_its_event_time_hour(inbox, folder):
    log_source = inbox("log_plating")
    job = track_plating_hours(log_source.stream, folder)
    row = run("P1", "CELL", "08:59:59", current_a=10, eqp_id=None)
    log_source.deliver(
        [row, run("P1", "CELL", at("08:00", "2024-02-01"), alarm_text="")]
    )
    job.catch_up()
    log_source.deliver([row, row | {"current_a": 20, "alarm_text": "E1"}])
    query = job.start(every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(
        job.result(), "hour_start", "n_runs", "n_alarms", "mean_current_a"
    ) == [
        (at("08:00"), 2, 1, 15),
        (at("08:00", "2024-02-01"), 1, 0, None),
    ]


def test_late_row_merges_two_sessions(inbox, folder):
    log_source = inbox("log_circuit")
    job = track_sessions(log_source.stream, "scale_ppm", folder)
    columns = ("first_start", "n_runs", "mean_scale_ppm")
    rows = [
        run("P1", "A", start, scale_ppm=ppm)
        for start, ppm in [("08:00", 1), ("09:00", 5), ("09:30:01", None)]
    ]
    separate_session = (at("09:30:01"), 1, None)
    assert log_source.feed(job, rows, *columns) == [
        (at("08:00"), 1, 1),
        (at("09:00"), 1, 5),
        separate_session,
    ]
    assert log_source.feed(job, [rows[0], run("P2", "A", "08:30")], *columns) == [
        (at("08:00"), 3, 3),
        separate_session,
    ]
    crash_before_commit(job)
    assert log_source.feed(job, [run("P3", "A", "07:45")], *columns) == [
        (at("07:45"), 4, 3),
        separate_session,
    ]


def test_streaming_waits_match_batch_results_for_out_of_order_entries(
    spark, inbox, folder
):
    rng = random.Random(0)
    history_source = inbox("operation_history")
    event_types = ["OPST", "COMP", "COMP"]
    job = track_waits(history_source.stream, folder)
    timestamps = [at(f"0{hour}:00") for hour in range(9)]
    events = [
        (
            f"L{n % 40}",
            rng.choice(event_types),
            rng.randrange(4),
            rng.choice(timestamps),
        )
        for n in range(480)
    ]
    rows = entries(*rng.sample(events, len(events)))
    for end in (160, 320, 480):
        expected_df = compute_operation_waits(
            make_input_df(spark, "operation_history", rows[:end])
        )
        assert history_source.feed(job, rows[end - 160 : end]) == collect_sorted_rows(
            expected_df
        )


def test_stalled_lot_alerts_are_raised_then_updated_or_retracted(inbox, folder):
    history_source = inbox("operation_history")
    job = track_stalls(history_source.stream, folder)
    columns = ("lot_id", "resumed_at")
    deadline = at("08:00") + timedelta(hours=24)
    past_deadline = deadline + timedelta(seconds=1)
    completions = [
        (lot, "COMP", op_no, at("08:00"))
        for lot, op_no in [("L1", 10), ("L2", None), ("L3", 200)]
    ]
    assert (
        history_source.feed(job, entries(*completions, ("L4", "OPST", 10, deadline)))
        == []
    )
    assert history_source.feed(
        job, entries(("L4", "OPST", 10, past_deadline)), *columns
    ) == [("L1", None), ("L2", None)]
    crash_before_commit(job)
    late_starts = entries(
        ("L1", "OPST", 20, past_deadline), ("L2", "OPST", 20, deadline)
    )
    assert history_source.feed(job, late_starts, *columns) == [("L1", past_deadline)]


def test_pressing_joins_to_file_regardless_of_arrival_order(inbox, folder):
    file_source = inbox("measurement_files")
    log_source = inbox("log_lamination")
    job = track_file_pressings(file_source.stream, log_source.stream, folder)
    columns = ("material_id", "eqp_id", "press_mpa")
    window_start = at("12:00") - timedelta(days=30)
    before_window = window_start - timedelta(seconds=1)
    early_runs = [
        run("L10001", "PRESS", window_start, press_mpa=1),
        run("L10002", "PRESS", before_window, press_mpa=1),
    ]
    assert log_source.feed(job, early_runs) == []
    gauge_files = [
        gauge_file(f"L1/F_000{number}.csv", gauge_text([5])) for number in (1, 2)
    ]
    assert file_source.feed(job, gauge_files, *columns) == [
        ("L10001", "M1", 1),
        ("L10002", None, None),
    ]
    pressures = {"A": 2, None: 3, "C": 3, "B": 3}
    tied_runs = [
        run("L10002 ", "PRESS", "12:00", press_mpa=x, eqp_id=machine)
        for machine, x in pressures.items()
    ]
    assert log_source.feed(job, tied_runs, *columns) == [
        ("L10001", "M1", 1),
        ("L10002", "B", 3),
    ]


def test_staged_tables_are_cleaned_up_after_batches(spark, inbox, folder):
    log_source = inbox("log_circuit")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    job = track_sessions(log_source.stream, "scale_ppm", folder)
    initial_paths = set(checkpoint_dir.rglob("step-*"))
    for n_runs, start in enumerate(["08:00", "08:10", "08:20"], start=1):
        assert log_source.feed(job, [run("P1", "A", start)], "n_runs") == [(n_runs,)]
    assert set(checkpoint_dir.rglob("step-*")) == initial_paths


def test_staged_tables_do_not_accumulate_across_batches(spark, tmp_path, folder):
    input_dir = tmp_path / "lines"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_dir.mkdir()
    for number in range(50):
        (input_dir / f"{number}.txt").write_text("a line")
    initial_paths = set(checkpoint_dir.glob("*/step-*"))
    staged_counts = []

    def process_batch(batch_df, _):
        run_concurrently(spark, lambda: stage(batch_df))
        staged_counts.append(len(set(checkpoint_dir.glob("*/step-*")) - initial_paths))

    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).text(str(input_dir))
    StreamJob(
        foreach_batch_writer(stream_df, process_batch), folder, lambda: stream_df
    ).catch_up()
    assert (
        staged_counts == [1] * 50
        and set(checkpoint_dir.glob("*/step-*")) == initial_paths
    )


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path, folder):
    for start, temperature in [("09:00", 1), ("08:00", 2), ("10:00", 3)]:
        log_df = make_input_df(
            spark, "log_desmear", [run("P1", "ETCH", start, temp_c=temperature)]
        )
        log_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/log_desmear.parquet"
        )
    job = track_first_runs(
        PlantTables(spark, str(tmp_path), batch_bytes=1).arriving_log("desmear"), folder
    )
    job.catch_up()
    assert collect_sorted_rows(job.result(), "temp_c") == [(2,)]
    assert len(list(Path(folder, "checkpoint", "commits").glob("[0-9]*"))) == 3
