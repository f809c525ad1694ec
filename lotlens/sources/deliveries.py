"""Incremental ingestion of gauge file and workbook deliveries into the plant's input tables.

The tables are append-only. Each row is one file version, and ``replaces`` identifies the superseded
version that readers filter out. A partially written delivery is therefore valid on its own, and
rerunning it appends only the missing rows. Deliveries must not be applied concurrently.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.operators.columns import conform_to_schema, require_columns, union_tables
from lotlens.sources import filesystem
from lotlens.sources.folders import read_folder
from lotlens.sources.stages import is_committed, require_replaceable, write_table
from lotlens.sources.tables import (
    FILE_COLUMNS,
    VERSIONS_MARKER,
    VERSION_COLUMNS,
    latest_versions,
    read_versions,
)
from lotlens.workspace import map_concurrently, stage, staging_scope

# Target input table for each source.
SOURCE_TABLES = {"gauge": "measurement_files", "workbook": "history_workbooks"}


def read_delivery_folder(
    spark: SparkSession, root: str, lot: str | None = None
) -> DataFrame:
    """Read all files under ``root``, including hidden and empty ones. ``root`` may be a single ``lot`` folder."""
    return stage(read_folder(spark, root, "*", lot, hidden_and_empty=True))


def classify_incoming_files(
    incoming_df: DataFrame, versions_df: DataFrame, load_no: int
) -> DataFrame:
    """Return the latest incoming file per path with its ``outcome`` and an ``is_due`` flag if it must be written.

    Only paths and timestamps are compared. Files written by an earlier attempt at ``load_no`` keep their outcome.
    """
    latest_version = F.max(
        F.struct("modified_at", "first_load", "last_load", "replaces")
    ).alias("stored")
    stored_df = (
        versions_df.join(incoming_df, "file_path", "left_semi")
        .groupBy("file_path")
        .agg(latest_version)
    )
    outcome_sql = f"""CASE
        WHEN stored IS NULL THEN 'added'
        WHEN offered_at > stored.modified_at THEN 'replaced'
        WHEN offered_at = stored.modified_at AND stored.last_load = {load_no}
            THEN if(stored.replaces IS NULL, 'added', 'replaced')
        ELSE 'ignored' END"""
    latest_incoming_df = incoming_df.groupBy("file_path").agg(
        F.max("modified_at").alias("offered_at")
    )
    return latest_incoming_df.join(stored_df, "file_path", "left").selectExpr(
        "file_path",
        "offered_at",
        f"{outcome_sql} AS outcome",
        "stored IS NULL OR offered_at > stored.modified_at AS is_due",
        f"if(stored IS NULL, {load_no}, stored.first_load) AS first_load",
        f"{load_no} AS last_load",
        "stored.modified_at AS replaces",
    )


def build_new_versions(files_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Build the version rows to append for ``pending_df``. Ties on path and timestamp go to the lowest SHA-256."""
    # Joining on the path alone gives the partitioning the window needs, so file contents are shuffled only once.
    candidates_df = (
        files_df.select(*FILE_COLUMNS)
        .join(pending_df, "file_path")
        .filter("modified_at >= offered_at")
    )
    hashed_df = candidates_df.selectExpr(
        "*",
        "bigint(length(file_bytes)) n_bytes",
        "sha2(file_bytes, 256) content_sha256",
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_path").orderBy("content_sha256")
    )
    return (
        hashed_df.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select(*VERSION_COLUMNS)
    )


@dataclass(frozen=True)
class FileStore:
    """Manages the file tables in the input folder ``data_dir``, which all jobs read through ``PlantTables``.

    Files are keyed by source and case-sensitive path. Deliveries are upserts: new files are added, stored
    files are replaced only if ``modified_at`` is later, and files missing from a delivery are retained.
    """

    spark: SparkSession
    data_dir: str

    def deliver(
        self, delivery: Mapping[str, DataFrame], load_no: int | None = None
    ) -> DataFrame:
        """Upsert the files in ``delivery``, keyed by source, and report each as added, replaced or ignored.

        The report is written to ``<data_dir>/deliveries``. ``load_no`` defaults to the number after the last
        committed delivery, so an interrupted delivery resumes under its original number.
        """
        if not delivery or delivery.keys() - SOURCE_TABLES.keys():
            raise ValueError(
                f"a delivery holds files of the sources {', '.join(SOURCE_TABLES)}"
            )
        for source, files_df in delivery.items():
            require_columns(files_df, FILE_COLUMNS, f"the {source} delivery")
            require_replaceable(self.spark, self._table(source))
        load_no = self._next_load() if load_no is None else load_no
        with staging_scope(self.spark):
            reports = map_concurrently(
                self.spark,
                lambda source: self._apply(source, delivery[source], load_no),
                delivery,
            )
            return write_table(
                union_tables(reports, "source"), f"{self.data_dir}/deliveries/{load_no}"
            )

    def inventory(self) -> DataFrame:
        """Return each stored file's timestamp, size, hash, and first and last load, without reading its contents."""
        metadata_by_source = {
            source: latest_versions(self._versions(source).drop("file_bytes"))
            for source in SOURCE_TABLES
        }
        return union_tables(metadata_by_source, "source").drop("replaces")

    def _apply(self, source: str, files_df: DataFrame, load_no: int) -> DataFrame:
        incoming_df = stage(files_df.select("file_path", "modified_at"))
        classified_df = stage(
            classify_incoming_files(incoming_df, self._versions(source), load_no)
        )
        conditions = (
            "file_path IS NULL OR offered_at IS NULL",
            "is_due",
            "outcome = 'replaced'",
        )
        n_invalid, n_pending, n_replaced = classified_df.selectExpr(
            *[f"count_if({cond})" for cond in conditions]
        ).first()
        if n_invalid:
            raise ValueError(
                f"the {source} delivery has files without a path or a time"
            )
        if n_replaced and n_pending:
            filesystem.touch(self.spark, f"{self._table(source)}/{VERSIONS_MARKER}")
        if n_pending or not self._is_stored(source):
            build_new_versions(files_df, classified_df.filter("is_due")).write.parquet(
                self._table(source), mode="append"
            )
        return classified_df.selectExpr(
            "last_load AS load_no", "file_path", "offered_at AS modified_at", "outcome"
        )

    def _table(self, source: str) -> str:
        return f"{self.data_dir}/{SOURCE_TABLES[source]}.parquet"

    def _is_stored(self, source: str) -> bool:
        return not filesystem.contains_only(self.spark, self._table(source), "{_*,.*}")

    def _versions(self, source: str) -> DataFrame:
        if self._is_stored(source):
            return read_versions(self.spark, self._table(source))
        return conform_to_schema(self.spark.range(0), VERSION_COLUMNS)

    def _next_load(self) -> int:
        folder = f"{self.data_dir}/deliveries"
        load_nos = sorted(
            map(
                int,
                filter(str.isdecimal, filesystem.list_subfolders(self.spark, folder)),
            ),
            reverse=True,
        )
        return 1 + next(
            (
                load_no
                for load_no in load_nos
                if is_committed(self.spark, f"{folder}/{load_no}")
            ),
            0,
        )
