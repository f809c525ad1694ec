"""Persistent cache of tracking workbook entries, so that each workbook is parsed only once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.operators.joins import lookup_join
from lotlens.sources.tables import (
    FILE_COLUMNS,
    PlantTables,
    prune_files,
    repartition_files,
    with_source_file,
)
from lotlens.sources.versioned import VersionedTable
from lotlens.sources.workbooks import (
    HISTORY_HEADERS,
    read_sheets,
    skipped_sheets,
    typed_rows,
)
from lotlens.workspace import stage, staging_scope

_WORKBOOK_SCHEMA = "file_path string, modified_at timestamp_ntz, data_stamp bigint, parsed_in bigint, lots array<string>"
_ROW_SCHEMA = (
    "file_path string, sheet_name string, sheet_row int, lot_id string, entry_date date, entry_time string,"
    " kind string, op_no int, process_name string, problem string, parsed_in bigint"
)
_FILE_VERSION_KEYS = ["file_path", "modified_at", "data_stamp"]
_PARSE_KEYS = ["file_path", "parsed_in"]


class SheetStore:
    """Stores the current version of every workbook as typed history entries in ``path``, clustered by lot.

    Rows are append-only and tagged with the store version that parsed them. A second table records the
    active version of each workbook and is written last, as the commit. Replacing or deleting a workbook
    therefore invalidates all its entries with one row, and interrupted writes are never visible.

    Update a store either from full snapshots with :meth:`mirror` or from incremental changes with
    :meth:`accept`. Updates must not run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.row = StructType.fromDDL(_ROW_SCHEMA)
        self.workbook = StructType.fromDDL(_WORKBOOK_SCHEMA)
        self.rows = VersionedTable(spark, f"{path}/rows", cluster_by="lot_id")
        self.workbooks = VersionedTable(
            spark, f"{path}/workbooks", ["file_path"], cluster_by="file_path"
        )

    def mirror(self, workbooks_df: DataFrame) -> int:
        """Sync the store to ``workbooks_df`` and return the number of workbooks added, replaced or deleted.

        Contents are read only from data files that contain a new or changed workbook. Nothing is written
        if there are no changes.
        """
        files_df = with_source_file(workbooks_df.select(*FILE_COLUMNS))
        stored_df = self.workbooks.read(self.workbook)
        with staging_scope(self.spark):
            metadata_df = stage(files_df.drop("file_bytes"))
            pending_df = stage(
                lookup_join(
                    metadata_df,
                    stored_df.select(_FILE_VERSION_KEYS),
                    _FILE_VERSION_KEYS,
                    "left_anti",
                    salt=False,
                )
            )
            deleted_df = stored_df.join(metadata_df, "file_path", "left_anti")
            if (
                n_changed := pending_df.select("file_path")
                .union(deleted_df.select("file_path"))
                .count()
            ):
                self._store(
                    (self.workbooks.last_version() or 0) + 1,
                    prune_files(files_df, pending_df),
                    pending_df,
                    deleted_df,
                )
        return n_changed

    def accept(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Apply a batch of file changes as ``version``, and return the lots whose entries may have changed.

        The latest change to each workbook wins regardless of arrival order, and null bytes mark a deletion.
        On a timestamp tie the stored version is kept; within a batch, the lowest SHA-256 wins.
        Replaying the last batch is safe.
        """
        stored_df = stage(
            self.workbooks.read_for(changes_df, self.workbook, before=version)
        )
        latest_first = Window.partitionBy("file_path").orderBy(
            F.desc("modified_at"), F.sha2("file_bytes", 256)
        )
        latest_df = changes_df.select(
            *FILE_COLUMNS, F.row_number().over(latest_first).alias("age")
        ).filter("age = 1")
        joined_df = latest_df.join(
            stored_df.selectExpr("file_path", "modified_at AS stored_at"),
            "file_path",
            "left",
        )
        newer_df = joined_df.filter("stored_at IS NULL OR modified_at > stored_at")
        pending_df = stage(
            newer_df.selectExpr(*FILE_COLUMNS, "bigint(NULL) AS data_stamp")
        )
        self._store(
            version,
            repartition_files(pending_df.dropna(subset="file_bytes")),
            pending_df,
        )
        affected_df = stored_df.join(pending_df, "file_path", "left_semi").union(
            self.workbooks.changes(version, self.workbook)
        )
        return affected_df.selectExpr("explode(lots) AS lot_id").distinct()

    def entries(self, lots_df: DataFrame | None = None) -> DataFrame:
        """Return the entries of all lot sheets, or only of ``lots_df``. Matches reparsing the current workbooks."""
        return self._current_rows(lots_df).filter("problem IS NULL").drop("problem")

    def rejects(self) -> DataFrame:
        """Return the currently rejected files and sheets, each with its ``reason``."""
        return skipped_sheets(self._current_rows(None))

    def _store(
        self,
        version: int,
        files_df: DataFrame,
        pending_df: DataFrame,
        deleted_df: DataFrame | None = None,
    ) -> None:
        """Parse ``files_df`` and supersede the stored rows of the workbooks in ``pending_df``."""
        pending_df = pending_df.select(
            *_FILE_VERSION_KEYS, F.lit(version).cast("bigint").alias("parsed_in")
        )
        rows_df = typed_rows(read_sheets(files_df, HISTORY_HEADERS))
        self.rows.write(
            version,
            lookup_join(
                rows_df,
                pending_df.select(_PARSE_KEYS),
                ["file_path"],
                "inner",
                salt=False,
            ),
        )
        entries_df = self.rows.changes(version, self.row).filter("problem IS NULL")
        lots_by_file_df = entries_df.groupBy("file_path").agg(
            F.collect_set("lot_id").alias("lots")
        )
        self.workbooks.write(
            version,
            pending_df.join(lots_by_file_df, "file_path", "left"),
            removed=deleted_df,
        )

    def _current_rows(self, lots_df: DataFrame | None) -> DataFrame:
        if lots_df is None:
            rows_df = self.rows.read(self.row)
            workbooks_df = self.workbooks.read(self.workbook)
        else:
            rows_df = self.rows.read_for(lots_df, self.row)
            workbooks_df = self.workbooks.read_for(rows_df, self.workbook)
        return lookup_join(
            rows_df,
            workbooks_df.select(_PARSE_KEYS),
            _PARSE_KEYS,
            "left_semi",
            salt=False,
        ).drop("parsed_in")


def read_full_history(plant: PlantTables, store_path: str) -> DataFrame:
    """Return the union of the plant's history table and its workbook entries, cached in a :class:`SheetStore`."""
    (history_df, workbooks_df), store = plant.history_and_workbooks(), SheetStore(
        plant.spark, store_path
    )
    store.mirror(workbooks_df)
    return history_df.unionByName(store.entries(), allowMissingColumns=True)
