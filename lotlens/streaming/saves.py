"""Maintain capability metrics as gauge files are updated or deleted.

The input is a stream of change events: a ``file_path``, a ``modified_at`` timestamp, and the saved
``file_bytes``, or null for a deletion. Only the latest change per path applies, regardless of arrival order.

A minimum or maximum cannot be retracted from an aggregate, so aggregates are recomputed from the level below:
lots and panels from panel-day summaries, and each panel-day from its file summaries. A batch therefore parses
only its own file contents and, of the monitor boards' many files, reads only the summaries for the affected days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.functions.moments import capability
from lotlens.functions.times import day_of
from lotlens.operators.columns import union_tables
from lotlens.plans.capability import merge_summaries, summarise_files
from lotlens.plant import UPPER_LIMIT
from lotlens.sources.gauge_files import rejected_files
from lotlens.sources.versioned import VersionedTable
from lotlens.streaming.jobs import StreamJob, foreach_batch_writer
from lotlens.workspace import stage, run_concurrently

DELETED = "deleted"

# Maps each aggregation level to its key column.
LEVEL_KEY_COLUMNS = {"file": "file_path", "panel": "material_id", "lot": "lot_id"}

_PANEL_DAY_KEYS = ["lot_id", "material_id", "day"]
_SUMMARY_SCHEMA = (
    "lot_id string, material_id string, day int, measured_at timestamp_ntz, last_modified_at timestamp_ntz, "
    "n_files bigint, n bigint, n_over bigint, mean double, m2 double, low double, high double"
)


def summarise_changes(changes: DataFrame, limit: float = UPPER_LIMIT) -> DataFrame:
    """Apply ``summarise_files``, flag deletions in ``status``, and add a ``precedence`` column for ordering.

    A path's changes are ordered by timestamp. On a tie a deletion wins, and saves are ordered by content hash.
    """
    precedence = F.expr(
        "struct(modified_at, file_bytes IS NULL AS deletes, xxhash64(file_bytes) AS digest)"
    )
    summaries = summarise_files(changes.withColumn("precedence", precedence), limit)
    return summaries.withColumn(
        "status", F.expr(f"if(precedence.deletes, '{DELETED}', status)")
    )


def _day() -> Column:
    return F.zeroifnull(F.unix_date(day_of("modified_at")))


def latest_changes(changes: DataFrame, limit: float = UPPER_LIMIT) -> DataFrame:
    """Return the latest summary per path, with a ``has_versions`` flag and the ``days`` of all its changes.

    When streaming in update mode, each micro-batch emits, and reads state for, only the paths it contains.
    """
    summaries = summarise_changes(changes, limit)
    keys = list(LEVEL_KEY_COLUMNS.values())
    value_columns = [
        name for name in summaries.columns if name not in (*keys, "precedence")
    ]
    latest = F.max(F.struct("precedence", *value_columns)).alias("latest")
    grouped = summaries.groupBy(keys).agg(
        latest,
        F.expr("count(*) > 1 AS has_versions"),
        F.collect_set(_day()).alias("days"),
    )
    return grouped.select(*keys, "latest.*", "has_versions", "days")


def _to_file_summaries(latest_df: DataFrame) -> DataFrame:
    """Keep files with at least one distance measurement and add the columns that :func:`pool_items` aggregates."""
    time_columns = dict.fromkeys(
        ["measured_at", "last_modified_at"], F.col("modified_at")
    )
    return latest_df.filter("n > 0").withColumns(
        {"day": _day(), "n_files": F.lit(1).cast("bigint"), **time_columns}
    )


def pool_items(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate file or day summaries by ``keys``, including ``n_files`` and the earliest and latest timestamps."""
    agg_exprs = (
        "min(measured_at) measured_at",
        "max(last_modified_at) last_modified_at",
        "sum(n_files) n_files",
    )
    return merge_summaries(summaries, [*keys], *map(F.expr, agg_exprs))


class PanelDayStore:
    """Stores summaries of all current files with distance measurements, and their aggregates per panel and save date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = VersionedTable(
            spark,
            f"{folder}/file_summaries",
            [*_PANEL_DAY_KEYS, "file_path"],
            cluster_by="lot_id",
        )
        self.days = VersionedTable(
            spark, f"{folder}/panel_days", _PANEL_DAY_KEYS, cluster_by="lot_id"
        )
        self.day_schema, self.file_schema = map(
            StructType.fromDDL,
            (_SUMMARY_SCHEMA, f"file_path string, {_SUMMARY_SCHEMA}"),
        )

    def update(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch of :func:`latest_changes` and return all panel-day summaries for the affected lots."""
        affected_df = changes_df.withColumn("day", F.explode("days"))
        stale_df = affected_df.filter("has_versions")
        affected_days, _ = run_concurrently(
            changes_df.sparkSession,
            lambda: [day for day, in affected_df.select("day").distinct().collect()],
            lambda: self.files.write(
                batch_id,
                _to_file_summaries(changes_df).select(self.file_schema.names),
                removed=stale_df,
            ),
        )
        files_df = self.files.read_for(
            changes_df, self.file_schema, before=batch_id + 1
        ).filter(F.col("day").isin(affected_days))
        days_df = pool_items(files_df, _PANEL_DAY_KEYS).join(
            affected_df.select(_PANEL_DAY_KEYS).distinct(), _PANEL_DAY_KEYS, "left_semi"
        )
        self.days.write(
            batch_id, days_df, removed=stale_df.select(_PANEL_DAY_KEYS).distinct()
        )
        return self.days.read_for(changes_df, self.day_schema, before=batch_id + 1)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the schema that :meth:`update` returns."""
        return self.days.read(self.day_schema, before=0)


def _rejects_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/rejected_files", ["file_path"])


def update_rejects(changes_df: DataFrame, folder: str, batch_id: int) -> None:
    """Upsert the rejected files from a batch of :func:`latest_changes`, and remove those since fixed or deleted."""
    rejected_df = rejected_files(changes_df.filter(F.col("status") != DELETED))
    _rejects_table(changes_df.sparkSession, folder).write(
        batch_id, rejected_df, removed=changes_df.filter("has_versions")
    )


def read_current_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` and ``reason`` of each file currently rejected by the job in ``folder``."""
    return _rejects_table(spark, folder).read(
        StructType.fromDDL("file_path string, reason string")
    )


def _compute_level_metrics(
    files_df: DataFrame, days_df: DataFrame, limit: float
) -> DataFrame:
    summaries = {
        "file": files_df,
        "panel": pool_items(days_df, ["material_id"]),
        "lot": pool_items(days_df, ["lot_id"]),
    }
    metric_columns = [
        "measured_at",
        "n_files",
        "n",
        "n_over",
        F.col("high").alias("max_distance"),
        *capability(limit),
    ]
    metrics_by_level = {
        level: df.select(
            F.col(LEVEL_KEY_COLUMNS[level]).alias("item_id"), *metric_columns
        )
        for level, df in summaries.items()
    }
    return union_tables(metrics_by_level, "level")


def track_capability(
    changes: DataFrame, folder: str, limit: float = UPPER_LIMIT
) -> StreamJob:
    """Maintain unrounded capability metrics per file, panel and lot from a stream of saves and deletions.

    The table has one row per ``level`` and ``item_id``, aggregated over the item's current files. The row is
    deleted when no distance measurements remain. :func:`read_current_rejects` lists the rejected files.
    """
    spark = changes.sparkSession
    panel_day_store = PanelDayStore(changes.sparkSession, folder)
    metrics_table = VersionedTable(spark, f"{folder}/table", ["level", "item_id"])
    stack_args = ", ".join(
        f"'{level}', {key_column}" for level, key_column in LEVEL_KEY_COLUMNS.items()
    )

    def upsert_metrics(changes_df: DataFrame, batch_id: int) -> None:
        metrics_df = _compute_level_metrics(
            _to_file_summaries(changes_df),
            stage(panel_day_store.update(changes_df, batch_id)),
            limit,
        )
        stale_keys = changes_df.filter("has_versions").selectExpr(
            f"stack({len(LEVEL_KEY_COLUMNS)}, {stack_args}) AS (level, item_id)"
        )
        metrics_table.write(batch_id, metrics_df, removed=stale_keys.distinct())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = stage(batch_df)
        run_concurrently(
            spark,
            lambda: upsert_metrics(changes_df, batch_id),
            lambda: update_rejects(changes_df, folder, batch_id),
        )

    def read_result() -> DataFrame:
        empty_df = panel_day_store.empty()
        return metrics_table.read(
            _compute_level_metrics(
                empty_df.withColumn("file_path", F.lit("")), empty_df, limit
            ).schema
        )

    return StreamJob(
        foreach_batch_writer(latest_changes(changes, limit), process_batch, "update"),
        folder,
        read_result,
    )
