"""Shared DataFrame helpers for the corpus operators: reading tables, preserving input columns and numbering rows."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.operators.joins import lookup_join
from lotlens.workspace import stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_order_index(df: DataFrame) -> Column:
    """Return an index that increases in the write order of a Parquet table and is consecutive within each file.

    Spark orders files by size on read, so the write order is recovered from file names and row indexes.
    If ``df`` has no Parquet metadata, rows are numbered in partition order instead.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return F.monotonically_increasing_id()
    task_index, file_index = (
        F.zeroifnull(
            F.regexp_extract(metadata["file_name"], pattern, 1).try_cast("bigint")
        )
        for pattern in (r"^part-(\d+)", r"-c(\d+)\.")
    )
    return (
        F.shiftleft(task_index, 40)
        + F.shiftleft(file_index, 30)
        + metadata["row_index"]
    )


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Rename the columns of ``df`` to ``_input_<index>`` to avoid name collisions, and add ``working_cols``."""
    stashed_cols = [
        F.col(quoted(name)).alias(f"_input_{index}")
        for index, name in enumerate(df.columns)
    ]
    return df.select(
        *stashed_cols, *[column.alias(name) for name, column in working_cols.items()]
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the stashed columns of ``original_df`` and append ``result_cols``, replacing any with the same name."""
    replaced_names = {name.lower() for name in result_cols}
    restored_cols = [
        F.col(f"_input_{index}").alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return df.select(*restored_cols, *result_cols)


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each group, ordered by ``order_by``.

    A window function would sort an entire group in one task. Instead, rows are range-partitioned evenly regardless
    of group boundaries, numbered within each partition, and offset by the group's row count in earlier partitions.
    """
    # Break ties on the input partition id so that even duplicate rows can be split across range partitions.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*group_cols, *order_by, "_origin")
    numbered_df = stage(
        partitioned_df.sortWithinPartitions(*group_cols, *order_by)
        .drop("_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        numbered_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.min(output_col).alias("_first"))
        .select(
            *group_cols,
            "_range",
            (
                F.zeroifnull(F.sum("_rows").over(preceding_window)) - F.col("_first")
            ).alias("_shift"),
        )
    )
    joined_df = lookup_join(
        numbered_df, stage(offsets_df), [*group_cols, "_range"], "inner", salt=False
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
