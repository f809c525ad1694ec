import pytest
from lotlens.plans.context import build_context, join_waits_by_position
from lotlens.plans.waits import compute_operation_waits, queue_times
from tests.builders import (
    at,
    entries,
    make_input_df,
    gauge_file,
    gauge_text,
    run,
    write_plant_tables,
)
from tests.compare import collect_sorted_rows

EVENTS = [
    ("L1", "OPST", 10, at("08:00")),
    ("L1", "COMP", 10, at("09:00")),
    ("L1", "OPST", 20, at("09:30")),
    ("L1", "COMP", 20, at("10:00")),
    ("L1", "OPST", 20, at("10:20")),
    ("L1", "COMP", 20, at("11:00")),
    ("L1", "OPST", 30, at("11:00")),
    ("L1", "HOLD", 30, at("12:00")),
    ("L1", "COMP", 35, at("22:00")),
    ("L1", "OPST", 40, at("23:00", "2024-01-25")),
    ("L1", "OPST", 40, at("01:00", "2024-01-26")),
    ("L2", "COMP", 10, at("07:00")),
]
FILES = [
    gauge_file(f"L1/F_00{number:02d}.csv", gauge_text([number, number + 2]))
    for number in range(1, 13)
]


@pytest.fixture
def history(spark):
    return make_input_df(spark, "operation_history", entries(*EVENTS))


@pytest.fixture
def products(spark):
    return make_input_df(
        spark, "lot_products", [{"lot_id": "L1", "product_size": "10x20"}]
    )


def test_wait_is_measured_from_last_prior_completion_to_latest_start(history):
    waits_df = compute_operation_waits(history.union(history))
    assert collect_sorted_rows(waits_df, "op_no", "wait_seconds") == [
        (10, None),
        (20, 1200),
        (30, 3600),
        (40, 90_000),
    ]
    assert collect_sorted_rows(
        compute_operation_waits(history, cutoff=None), "op_no", "wait_seconds"
    )[-1] == (40, 97_200)


def test_entries_with_invalid_timestamps_are_quarantined_unchanged(spark, tmp_path):
    valid_row, no_date_row, bad_time_row = entries(*EVENTS[:3])
    rows = [
        valid_row,
        no_date_row | {"entry_date": None},
        bad_time_row | {"entry_time": "24:00:00"},
    ]
    assert (
        queue_times(
            spark,
            write_plant_tables(tmp_path / "in", operation_history=rows),
            str(tmp_path),
        ).count()
        == 1
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_entries"))
    assert collect_sorted_rows(rejected_df, "entry_no", "entry_time", "status") == [
        (1, "09:00:00", "no_date"),
        (2, "24:00:00", "bad_time"),
    ]


def test_lot_join_adds_waits_to_all_panels_but_positional_join_only_to_leading_panels(
    spark, history, products
):
    files_df = make_input_df(spark, "measurement_files", FILES)
    context_df = build_context(files_df, history, products)
    assert (
        collect_sorted_rows(context_df, "product_size", "wait_10", "wait_20", "wait_40")
        == [("10x20", None, 1200, 90_000)] * 12
    )
    assert collect_sorted_rows(
        join_waits_by_position(files_df, history), "material_id"
    ) == [(f"L1000{number}",) for number in (1, 2, 3, 4)]
