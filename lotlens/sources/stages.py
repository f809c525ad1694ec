"""Read and write stage folders, which hold one named Parquet table per subfolder, each with its own schema."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.operators.joins import lookup_join
from lotlens.sources import filesystem
from lotlens.workspace import map_concurrently, stage

logger = logging.getLogger(__name__)

# Spark ignores folders that start with "_" or ".", and treats the other excluded characters as path or glob syntax.
_TABLE_NAME_PATTERN = re.compile(r"(?![_.])[^/\\:*?\[\]{}]+")

# Entries that a table write can leave in its folder: data files, markers, checksums and uncommitted output.
_TABLE_FILES_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"


class OccupiedPathError(RuntimeError):
    """Raised when an output path contains anything other than previous job output."""


class UncommittedTableError(RuntimeError):
    """Raised when a table's folder exists but its write was never committed."""


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, rejecting names that could resolve to another location."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot name a table")
    return f"{folder}/{name}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` was committed, based on its ``_SUCCESS`` marker."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def require_replaceable(
    spark: SparkSession, path: str, own_files: str = _TABLE_FILES_GLOB
) -> None:
    """Raise if ``path`` has entries outside the glob ``own_files``, so that a mistyped path cannot cause data loss."""
    if not filesystem.contains_only(spark, path, own_files):
        raise OccupiedPathError(
            f"{path} holds files that are not an earlier result; choose another output folder"
        )


def overwrite(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite previous output at ``path`` with ``frame``, writing the marker that :func:`is_committed` checks."""
    own_files = ",".join(
        [_TABLE_FILES_GLOB.strip("{}"), *[f"{column}=*" for column in partition_by]]
    )
    require_replaceable(frame.sparkSession, path, f"{{{own_files}}}")
    writer = (
        frame.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
    )
    # Timestamps have high cardinality, so dictionary encoding is expensive and saves no space.
    timestamp_cols = [name for name, dtype in frame.dtypes if dtype == "timestamp_ntz"]
    writer = writer.options(
        **{f"parquet.enable.dictionary#{name}": False for name in timestamp_cols}
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path`` with :func:`overwrite`, and return the table read back from storage."""
    overwrite(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each table to its named subfolder of ``folder``, and return the tables read back from storage."""
    paths = {name: table_path(folder, name) for name in tables}
    return map_concurrently(
        spark, lambda name: write_table(tables[name], paths[name]), tables
    )


def append_new_rows(frame: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` are not yet in the table at ``path``.

    Existing rows are never updated. Logs a warning with the number of rows that match an existing key
    but differ in a non-binary column.
    """
    spark = frame.sparkSession
    require_replaceable(spark, path)
    if not filesystem.contains_only(spark, path, "{_*,.*}"):
        stored_df = spark.read.parquet(path)
        incoming_df = stage(frame)

        def anti_join_stored(join_keys: Sequence[str]) -> DataFrame:
            return lookup_join(
                incoming_df,
                stored_df.select(*map(quoted, join_keys)).distinct(),
                join_keys,
                "left_anti",
                salt=False,
            )

        frame = anti_join_stored(keys)
        n_new = frame.count()
        if (
            n_changed := anti_join_stored(
                [name for name, dtype in frame.dtypes if dtype != "binary"]
            ).count()
            - n_new
        ):
            logger.warning(
                "%d row(s) differ from those stored in %s, which are kept",
                n_changed,
                path,
            )
        if not n_new:
            return
    frame.write.parquet(path, mode="append")


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all tables in ``folder``, sorted by name. Raise if any table is uncommitted."""

    def read_table(name: str) -> DataFrame:
        path = table_path(folder, name)
        if not is_committed(spark, path):
            raise UncommittedTableError(f"{path} was not written to the end")
        return spark.read.parquet(path)

    return map_concurrently(
        spark, read_table, filesystem.list_subfolders(spark, folder)
    )


def quarantine(rejected_df: DataFrame, path: str) -> int:
    """Write rejected rows to ``path`` and return their count, logging a warning if there are any."""
    observation = Observation()
    overwrite(rejected_df.observe(observation, F.count("*").alias("rows")), path)
    n_rejected = observation.get["rows"]
    if n_rejected:
        logger.warning("set aside %d unusable row(s) in %s", n_rejected, path)
    return n_rejected
