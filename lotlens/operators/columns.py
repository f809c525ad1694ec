"""Schema helpers for validating, renaming, counting and selecting columns, and for unioning tables.

Tables here have hundreds of columns with data-derived names. Projections are written as SQL
strings, which take one JVM call instead of several per column.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlens.functions.text import quoted, to_sql_literal


class SchemaError(ValueError):
    """Raised when a table lacks required columns or cannot be given the required schema."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`SchemaError` with the table name and all missing columns, if there are any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}"
        )


def require_unique_names(names: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if generated column names collide."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"several columns would be named {', '.join(duplicates)}")


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single pass, so that renames never chain."""
    names = [new_names.get(name, name) for name in df.columns]
    require_unique_names(names)
    return df.toDF(*names)


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front, preserving the order of the others."""
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*map(quoted, [*columns, *other_columns]))


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    not_null_flags = ", ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return F.expr(
        f"bigint(array_size(filter(array({not_null_flags}), filled -> filled)))"
        if not_null_flags
        else "0L"
    )


def union_tables(
    tables: Mapping[str, DataFrame], label_col: str = "process"
) -> DataFrame:
    """Union tables by column name, filling missing columns with null and adding each table's name as ``label_col``."""
    labelled_dfs = [
        table.selectExpr(f"{to_sql_literal(name)} AS {label_col}", "*")
        for name, table in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the columns of ``column_types`` in order, adding typed nulls for those missing from ``df``."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                quoted(name)
                if name in existing_columns
                else f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            )
            for name, dtype in column_types.items()
        ]
    )


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single string to avoid one call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
