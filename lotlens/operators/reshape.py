"""Reshaping operators: first row per group, pivot value collection and unpivoting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lotlens.functions.text import quoted, to_sql_literal
from lotlens.operators.columns import SchemaError

_CELL_VALUE_TYPES = {
    "num_value": "double",
    "time_value": "timestamp_ntz",
    "text_value": "string",
}


def sort_key_sql(order_by: Sequence[str]) -> str:
    """Return SQL for a struct that holds the ``order_by`` columns and sorts by them, nulls last."""
    fields = (
        f"{name} IS NULL AS _missing_{index}, {name}"
        for index, name in enumerate(map(quoted, order_by))
    )
    return f"struct({', '.join(fields)})"


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's first row, sorting nulls last.

    Skewed groups are reduced to one row per task before the shuffle. Additional ``aggregates``
    are computed in the same pass, and ``df`` may be a streaming DataFrame.
    """
    first_row_sql = f"min({sort_key_sql(order_by)}) AS _first"
    keys, order_by = list(map(quoted, keys)), list(map(quoted, order_by))
    # IDs share a common prefix, so sorting on a hash first resolves far more comparisons early.
    hashed_df = df.withColumn("_group_hash", F.xxhash64(*keys))
    if not aggregates and not df.isStreaming:
        # Spark pushes this window limit into each task, which is cheaper than the aggregation below.
        window = Window.partitionBy("_group_hash", *keys).orderBy(
            *map(F.asc_nulls_last, order_by)
        )
        return (
            hashed_df.withColumn("_place", F.row_number().over(window))
            .filter("_place = 1")
            .selectExpr(*keys, *order_by)
        )

    grouped_df = hashed_df.groupBy("_group_hash", *keys).agg(
        F.expr(first_row_sql), *aggregates
    )
    return grouped_df.selectExpr("*", *[f"_first.{name}" for name in order_by]).drop(
        "_group_hash", "_first"
    )


def collect_pivot_values(values_df: DataFrame, label: str) -> list[Row]:
    """Collect the sorted pivot values, raising ``SchemaError`` if they exceed ``spark.sql.pivotMaxValues``."""
    max_values = int(values_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = values_df.orderBy(values_df.columns[0]).limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise SchemaError(
            f"more than {max_values} {label} would become columns; see spark.sql.pivotMaxValues"
        )
    return rows


def _cell_type(column_type: DataType) -> str:
    if isinstance(column_type, NumericType):
        return "double"
    return (
        "timestamp_ntz"
        if isinstance(column_type, (TimestampNTZType, TimestampType, DateType))
        else "string"
    )


def unpivot_table(
    df: DataFrame, keys: Sequence[str], keep_empty_rows: bool = False
) -> DataFrame:
    """Unpivot to one row per non-null, non-key cell, so that tables of any width share one schema.

    Each row holds the source ``column_name`` and its value in ``num_value``, ``time_value`` or
    ``text_value``. With ``keep_empty_rows``, a row whose values are all null appears once with a null name.
    """
    column_names = []
    array_exprs = []
    value_exprs = []
    for value_col, sql_type in _CELL_VALUE_TYPES.items():
        source_cols = [
            field.name
            for field in df.schema
            if field.name not in keys and _cell_type(field.dataType) == sql_type
        ]
        array_exprs.append(
            f"CAST(array({', '.join(map(quoted, source_cols))}) AS array<{sql_type}>) AS {value_col}"
        )
        value_exprs.append(
            f"get({value_col}, _place - {len(column_names)}) AS {value_col}"
        )
        column_names += source_cols

    is_empty = " AND ".join(
        f"forall({value_col}, x -> x IS NULL)" for value_col in _CELL_VALUE_TYPES
    )
    has_value = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in _CELL_VALUE_TYPES
    )
    name_literals = ", ".join([*map(to_sql_literal, column_names), "string(NULL)"])
    # Packing each row into three arrays keeps the plan narrow enough for whole-stage code generation.
    return (
        df.selectExpr(*map(quoted, keys), *array_exprs)
        .selectExpr("*", f"{is_empty if keep_empty_rows else 'false'} AS _empty")
        .selectExpr("*", f"posexplode(array({name_literals})) AS (_place, column_name)")
        .selectExpr(*map(quoted, keys), "_empty", "column_name", *value_exprs)
        .filter(f"{has_value} OR (_empty AND column_name IS NULL)")
        .drop("_empty")
    )
