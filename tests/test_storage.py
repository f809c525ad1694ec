"""Test stage directories, CSV exports, versioned tables and the shared checkpoint directory."""

import random
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotlens.operators.columns import SchemaError, literal_table
from lotlens.sources.csv_files import read_csv, write_csv
from lotlens.sources.stages import (
    OccupiedPathError,
    UncommittedTableError,
    quarantine,
    read_tables,
    table_path,
    write_table,
    write_tables,
)
from lotlens.sources.tables import PlantTables
from lotlens.workspace import (
    materialize,
    new_temp_path,
    temporary_staging,
    get_shared_folder,
    stage,
    staging_scope,
    run_concurrently,
)
from tests.builders import at
from tests.compare import collect_sorted_rows


def make_key_value_df(spark, *rows):
    return literal_table(spark, rows, "key string, x int")


def test_stage_tables_keep_their_own_schemas_and_are_overwritten(spark, tmp_path):
    write_tables(
        spark,
        {"デスミア 1": make_key_value_df(spark, ("old", 0)), "b": spark.range(2)},
        str(tmp_path),
    )
    write_tables(
        spark, {"デスミア 1": make_key_value_df(spark, ("new", 1))}, str(tmp_path)
    )
    actual = {
        name: collect_sorted_rows(df)
        for name, df in read_tables(spark, str(tmp_path)).items()
    }
    assert actual == {"b": [(0,), (1,)], "デスミア 1": [("new", 1)]}


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_write_overwrites_only_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(1), str(tmp_path / "result"))
    notes = tmp_path / "result" / "notes.txt"
    notes.write_text("keep")
    for occupied_path in (notes, notes.parent, tmp_path):
        with pytest.raises(OccupiedPathError):
            write(spark.range(1), str(occupied_path))
    assert notes.read_text() == "keep"


def test_reading_uncommitted_stage_table_raises(spark, tmp_path):
    (tmp_path / "plating" / "_temporary").mkdir(parents=True)
    with pytest.raises(UncommittedTableError, match="plating"):
        read_tables(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_hidden", "a*"])
def test_table_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError, match="cannot name a table"):
        table_path("out", name)


@pytest.mark.parametrize("count", [0, 3])
def test_quarantine_returns_row_count(spark, tmp_path, count):
    assert (
        quarantine(spark.range(5).filter(F.col("id") < count), str(tmp_path)) == count
    )


def test_input_schema_validation_rejects_missing_columns_and_wrong_types(
    spark, tmp_path
):
    path = str(tmp_path / "requested_panels.parquet")
    plant = PlantTables(spark, str(tmp_path))
    spark.range(1).selectExpr("'P1' AS material_id").write.parquet(path)
    with pytest.raises(SchemaError, match="requested_panels lacks .* lot_id"):
        plant.requests()
    spark.range(1).selectExpr("'P1' AS material_id", "7 AS lot_id").write.parquet(
        path, mode="overwrite"
    )
    with pytest.raises(SchemaError, match="lot_id is int, not string"):
        plant.requests()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(8)
    characters = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "水",
        "\U0001f6a8",
        "null",
        "'",
    ]
    texts = [
        None,
        "",
        '""',
        *["".join(rng.choices(characters, k=rng.randrange(1, 6))) for _ in range(600)],
    ]
    numbers = [None, 0.1 + 0.2, -1e-300]
    times = [None, at("02:30:00.000001")]
    rows = [
        (text, i, rng.choice(numbers), rng.choice(times), text)
        for i, text in enumerate(texts)
    ]
    df = literal_table(
        spark, rows, "a string, id int, b double, c timestamp_ntz, d string"
    )
    df = df.toDF("平均値", "id", 'a,"b"', " c.d ", "e\nf")
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_temporary_staging_deletes_tables_on_exit(spark):
    with temporary_staging(spark) as stage_table:
        [file] = stage_table(spark.range(0, 3, 1, 1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert (
        not Path(file.removeprefix("file://")).exists()
        and Path(get_shared_folder(spark)).exists()
    )


def staged_file(spark):
    [file] = stage(spark.range(0, 3, 1, 1)).inputFiles()
    return Path(file.removeprefix("file://"))


def test_staging_scope_deletes_only_its_own_tables_even_on_failure(spark):
    existing_file = staged_file(spark)
    with pytest.raises(InterruptedError), staging_scope(
        spark
    ), ThreadPoolExecutor() as pool:
        scoped_files = [
            staged_file(spark),
            *run_concurrently(spark, lambda: staged_file(spark)),
        ]
        other_job_file = pool.submit(staged_file, spark).result()
        with staging_scope(spark):
            nested_scope_file = staged_file(spark)
        assert (
            all(file.exists() for file in scoped_files)
            and not nested_scope_file.exists()
        )
        raise InterruptedError
    assert (
        existing_file.exists()
        and other_job_file.exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_unscoped_tables_are_deleted_on_application_exit(tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    program = f"""if True:
        from lotlens.session import build_session
        from lotlens.workspace import stage
        print(stage(build_session("local[1]", {{"spark.checkpoint.dir": "{tmp_path}"}}).range(1)).inputFiles()[0])"""
    result = subprocess.run(
        [sys.executable, "-c", program],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
    )
    file = Path(result.stdout.split()[-1].removeprefix("file://"))
    deadline = time.monotonic() + 20
    while file.exists() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        file.is_relative_to(tmp_path)
        and not file.exists()
        and (tmp_path / "notes.txt").exists()
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_temp_path(spark, "test").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
