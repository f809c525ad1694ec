"""Test that incremental updates match a full rebuild and process only changed data."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotlens.cli import main
from tests.builders import (
    at,
    entries,
    make_input_df,
    gauge_file,
    gauge_text,
    run,
    write_plant_tables,
)

PANELS = ["L10001", "L10002", "L20001", "L30001", "L40001", "L50001"]
FILES = [
    gauge_file(f"{panel[:2]}/F_{panel[2:]}.csv", gauge_text([4, 6])) for panel in PANELS
]


def inputs(spark, runs, requested_panels, files, history=()):
    return (
        {"circuit": make_input_df(spark, "log_circuit", runs)},
        make_input_df(
            spark,
            "requested_panels",
            [{"material_id": panel} for panel in requested_panels],
        ),
        make_input_df(spark, "measurement_files", files),
        make_input_df(spark, "operation_history", history),
        make_input_df(spark, "lot_products", [{"lot_id": "L1", "film_material": "a"}]),
    )


def corrupt_data_pages(path):
    """Zero out a Parquet file's data pages, preserving its magic bytes, footer, size and modification time."""
    content = path.read_bytes()
    original_stat = path.stat()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_update_command_exports_all_nine_tables(spark, tmp_path):
    plant_tables = {
        "log_strip": [run("L10001", "水洗", "08:00", temp_c=21)],
        "requested_panels": [{"material_id": "L10001"}],
    }
    data_dir = write_plant_tables(
        tmp_path / "data", measurement_files=FILES[:1], **plant_tables
    )
    main(["update", data_dir, f"{tmp_path}/out", f"--export={tmp_path}/now"])
    assert len(list((tmp_path / "now").rglob("_SUCCESS"))) == 9
    assert pq.read_table(tmp_path / "now" / "combined")[
        "temp_c_水洗_1_strip"
    ].to_pylist() == [21]
