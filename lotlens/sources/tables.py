"""Readers for the plant's input tables, each stored as ``<folder>/<name>.parquet``."""

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import is_one_of
from lotlens.functions.times import timestamp_literal
from lotlens.operators.columns import SchemaError, conform_to_schema, require_columns
from lotlens.operators.joins import build_key_filter
from lotlens.plant import PROCESSES, PRODUCT_ATTRIBUTES
from lotlens.sources import filesystem
from lotlens.workspace import map_concurrently, stage

logger = logging.getLogger(__name__)

# Required columns for each table. Logs also have process-specific columns.
LOG_COLUMNS = {
    "material_id": "string",
    "unit_name": "string",
    "measured_dt": "timestamp_ntz",
    "st_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "eqp_id": "string",
}
FILE_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}
HISTORY_COLUMNS = {
    "entry_no": "bigint",
    "lot_id": "string",
    "entry_date": "date",
    "entry_time": "string",
    "kind": "string",
    "op_no": "int",
    "process_name": "string",
    "remark": "string",
}
PRODUCT_COLUMNS = {
    "lot_id": "string",
    "product_size": "string",
    "sheet_size": "string",
    "pieces_per_panel": "bigint",
    "parts_per_piece": "bigint",
    "mounting": "string",
    "film_material": "string",
    "precure_recipe": "string",
    "desmear_recipe": "string",
    "seed_etch_recipe": "string",
}
REQUEST_COLUMNS = {"material_id": "string", "lot_id": "string"}

# Columns stored for each ingested file version. ``replaces`` is the previous version's ``modified_at``.
VERSION_COLUMNS = {
    **FILE_COLUMNS,
    "n_bytes": "bigint",
    "content_sha256": "string",
    "first_load": "int",
    "last_load": "int",
    "replaces": "timestamp_ntz",
}
_VERSION_SCHEMA = ", ".join(map(" ".join, VERSION_COLUMNS.items()))
_REVISION_SCHEMA = ", ".join([*map(" ".join, PRODUCT_COLUMNS.items()), "revision int"])

# Marker file present in a table's directory once any file or product row has been superseded.
VERSIONS_MARKER = "_HAS_VERSIONS"


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read all versions in a file table. Rows written outside of ingestion only populate ``FILE_COLUMNS``."""
    return spark.read.schema(_VERSION_SCHEMA).parquet(path)


def latest_versions(versions_df: DataFrame) -> DataFrame:
    """Drop superseded file versions. No shuffle is needed as long as the superseded keys can be broadcast."""
    superseded_df = stage(
        versions_df.filter("replaces IS NOT NULL").selectExpr(
            "file_path AS path", "replaces AS time"
        )
    )
    # Joining on column names would hide the file metadata that :func:`with_source_file` needs.
    return versions_df.join(
        superseded_df, F.expr("file_path = path AND modified_at = time"), "left_anti"
    )


def with_source_file(files_df: DataFrame) -> DataFrame:
    """Add each row's source ``data_file`` and a ``data_stamp`` fingerprint that changes if that file is rewritten.

    Rows without file metadata could change at any time, so they get an empty path and a new stamp on every call.
    """
    try:
        metadata = files_df.metadataColumn("_metadata")
    except AnalysisException:
        return files_df.withColumns(
            {"data_file": F.lit(""), "data_stamp": F.xxhash64(F.lit(uuid.uuid4().hex))}
        )
    fingerprint = F.xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["file_modification_time"]
    )
    return files_df.withColumns(
        {"data_file": metadata["file_path"], "data_stamp": fingerprint}
    )


def prune_files(files_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter the output of :func:`with_source_file` by the paths, times and data files in ``keys_df``.

    This keeps file contents out of joins. Spark opens only the data files that contain a requested row
    (it has already listed their names) and skips row groups that are entirely older. The result may
    contain false positives, so it must be followed by an exact join.
    """
    data_files = (
        keys_df.groupBy("data_file")
        .agg(F.min("modified_at").alias("earliest"))
        .collect()
    )
    min_modified_at = timestamp_literal(
        min(filter(None, (row.earliest for row in data_files)), default=None)
    )
    return (
        files_df.filter(is_one_of("data_file", [row.data_file for row in data_files]))
        .filter((F.col("modified_at") >= min_modified_at) | F.isnull("modified_at"))
        .filter(build_key_filter(keys_df.select("file_path"))(F.col("file_path")))
    )


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read all revisions of each lot in a product table. Rows written outside of ingestion default to revision 0."""
    return spark.read.schema(_REVISION_SCHEMA).parquet(path).fillna({"revision": 0})


def latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return each lot's attributes from its highest revision. Nulls are not filled from earlier revisions."""
    latest_attributes = F.max_by(F.struct(*PRODUCT_ATTRIBUTES), "revision").alias(
        "attributes"
    )
    return (
        revisions_df.groupBy("lot_id")
        .agg(latest_attributes)
        .select("lot_id", "attributes.*")
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores if the table has too few partitions to keep the cores busy.

    Files compress well and are expensive to parse. A table with enough partitions is not shuffled.
    """
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(n_cores, "file_path")
        if files_df.rdd.getNumPartitions() * 2 <= n_cores
        else files_df
    )


@dataclass(frozen=True)
class PlantTables:
    """Reads the input tables under one folder and validates their schemas.

    Streams process a backlog in micro-batches of about ``batch_bytes``, so a failure loses at most one batch of work.
    If ``logs_folder`` is set, equipment logs are read from there instead, for example after a repair.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 8 << 30
    logs_folder: str | None = None

    def log(self, process: str) -> DataFrame:
        """Read a process's equipment log, with one row per run of a panel through a machine unit."""
        return self._open(f"log_{process}", LOG_COLUMNS)

    def logs(self, processes: Iterable[str] = PROCESSES) -> dict[str, DataFrame]:
        """Read the equipment logs, keyed by process. Each log has its own schema."""
        return map_concurrently(self.spark, self.log, processes)

    def gauge_files(self) -> DataFrame:
        """Read the files under the gauges' root folder, one row per file with its binary content."""
        return self._files("measurement_files")

    def workbooks(self) -> DataFrame:
        """Read the exported tracking workbooks, one row per workbook with its binary content."""
        return self._files("history_workbooks")

    def history(self) -> DataFrame:
        """Read the operation history, with one row per entry in the lots' tracking sheets."""
        return self._open("operation_history", HISTORY_COLUMNS)

    def history_and_workbooks(self) -> tuple[DataFrame, DataFrame]:
        """Read both history sources. If the plant has only one of them, the other is an empty DataFrame."""
        if not filesystem.exists(self.spark, self._path("history_workbooks")):
            logger.warning(
                "%s has no history_workbooks; using operation_history alone",
                self.folder,
            )
            return self.history(), conform_to_schema(self.spark.range(0), FILE_COLUMNS)
        if not filesystem.exists(self.spark, self._path("operation_history")):
            logger.warning(
                "%s has no operation_history; using history_workbooks alone",
                self.folder,
            )
            return (
                conform_to_schema(self.spark.range(0), HISTORY_COLUMNS),
                self.workbooks(),
            )
        return self.history(), self.workbooks()

    def products(self) -> DataFrame:
        """Read the current product attributes, one row per lot."""
        if self._has_versions("lot_products"):
            return latest_revisions(
                read_revisions(self.spark, self._path("lot_products"))
            )
        return self._open("lot_products", PRODUCT_COLUMNS).drop("revision")

    def requests(self) -> DataFrame:
        """Read the panels requested for log extraction, with their lot IDs."""
        return self._open("requested_panels", REQUEST_COLUMNS)

    def arriving_log(self, process: str) -> DataFrame:
        """Read :meth:`log` as a stream of the existing and newly added files in its folder."""
        return self._follow(f"log_{process}", LOG_COLUMNS)

    def arriving_gauge_files(self) -> DataFrame:
        """Read :meth:`gauge_files` as a stream that emits a new row whenever a file is replaced."""
        return self._follow("measurement_files", FILE_COLUMNS).select(*FILE_COLUMNS)

    def arriving_workbooks(self) -> DataFrame:
        """Read :meth:`workbooks` as a stream that emits a new row whenever a workbook is replaced."""
        return self._follow("history_workbooks", FILE_COLUMNS).select(*FILE_COLUMNS)

    def arriving_history(self) -> DataFrame:
        """Read :meth:`history` as a stream."""
        return self._follow("operation_history", HISTORY_COLUMNS)

    def fingerprint(self) -> list[tuple]:
        """Return a value that changes whenever an input table is overwritten or appended to."""
        folders = filter(None, (self.folder, self.logs_folder))
        return [
            entry
            for folder in folders
            for entry in filesystem.list_entry_stats(self.spark, folder, ".parquet")
        ]

    def _path(self, name: str) -> str:
        folder = (
            self.logs_folder
            if self.logs_folder and name.startswith("log_")
            else self.folder
        )
        return f"{folder}/{name}.parquet"

    def _has_versions(self, name: str) -> bool:
        path = self._path(name)
        return filesystem.is_folder(self.spark, path) and filesystem.exists(
            self.spark, f"{path}/{VERSIONS_MARKER}"
        )

    def _files(self, name: str) -> DataFrame:
        files_df = self._open(name, FILE_COLUMNS)
        if self._has_versions(name):
            return latest_versions(
                repartition_files(read_versions(self.spark, self._path(name)))
            ).select(*FILE_COLUMNS)
        return repartition_files(files_df.select(*FILE_COLUMNS))

    def _follow(self, name: str, required_columns: Mapping[str, str]) -> DataFrame:
        if not filesystem.is_folder(self.spark, self._path(name)):
            raise NotADirectoryError(
                f"to be followed, {self._path(name)} must be a folder that files are added to"
            )
        reader = self.spark.readStream.schema(self._open(name, required_columns).schema)
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self._path(name)
        )

    def _open(self, name: str, required_columns: Mapping[str, str]) -> DataFrame:
        df = self.spark.read.parquet(self._path(name))
        require_columns(df, required_columns, name)
        type_mismatches = [
            f"{column} is {actual_type}, not {required_columns[column]}"
            for column, actual_type in df.dtypes
            if actual_type != required_columns.get(column, actual_type)
        ]
        if type_mismatches:
            raise SchemaError(f"in {name}, {'; '.join(type_mismatches)}")
        return df
