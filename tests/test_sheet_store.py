"""Test that stored workbook entries reflect new, corrected and deleted exports. All workbooks are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lotlens.plans.waits import queue_times_from_workbooks
from lotlens.sources.tables import PlantTables
from lotlens.streaming.exports import stream_workbook_queue_times
from tests.builders import SCHEMAS, at, workbook
from tests.compare import assert_same_rows


def corrupt_file_bytes_column(path):
    """Corrupt a Parquet file by zeroing its ``file_bytes`` column, preserving the file size and timestamps."""
    content = bytearray(path.read_bytes())
    original_stat = path.stat()
    column = pq.read_metadata(path).row_group(0).column(2)
    start = column.dictionary_page_offset or column.data_page_offset
    content[start : start + column.total_compressed_size] = bytes(
        column.total_compressed_size
    )
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a Parquet file to the workbook table and returns a ``PlantTables``."""
    table_dir = tmp_path / "history_workbooks.parquet"
    table_dir.mkdir()

    def write(name, *files):
        pq.write_table(
            pa.Table.from_pylist(files, SCHEMAS["history_workbooks"]),
            table_dir / f"{name}.parquet",
        )
        return PlantTables(spark, str(tmp_path))

    return write


def test_stream_replay_matches_batch_job(spark, medium_dir):
    expected = queue_times_from_workbooks(spark, medium_dir).toArrow()
    assert expected.num_rows
    assert_same_rows(stream_workbook_queue_times(spark, medium_dir), expected)
