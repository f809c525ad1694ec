"""Helpers for comparing a job's result with its SQL definition, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lotlens.definitions import build_sql_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the SQL definition ``name`` and return its rows as input for a brute-force calculation."""
    return run_sql(build_sql_definition(name), data_dir).to_pandas()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        name
        for name in non_float_columns
        if not pa.types.is_nested(table.schema.field(name).type)
    ]
    sort_keys += [name for name in table.column_names if name not in non_float_columns]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, comparing floating-point values within ``tolerance``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            rows_match = all(
                _values_match(*pair, tolerance)
                for pair in zip(actual_row, expected_row)
            )
            assert rows_match, f"\nfound    {actual_row}\nexpected {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given ``columns``, as sorted tuples with nulls last."""
    rows = [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
