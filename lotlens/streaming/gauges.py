"""Streaming jobs over gauge files: per-file capability, running lot capability, and the join to press runs.

All three consume the change stream described in :mod:`lotlens.streaming.saves`, so when a file is
overwritten or deleted, its previous version is removed from the results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.moments import capability
from lotlens.functions.times import epoch_micros, timestamp_literal, interval_literal
from lotlens.operators.joins import asof_join
from lotlens.operators.reshape import first_row_per_group
from lotlens.plans.capability import file_capability
from lotlens.plans.context import add_product_size
from lotlens.plans.runs import nullify_non_finite_readings, get_panel_runs
from lotlens.plant import UPPER_LIMIT
from lotlens.sources.tables import PlantTables
from lotlens.sources.versioned import VersionedTable
from lotlens.streaming.jobs import StreamJob, foreach_batch_writer
from lotlens.streaming.replay import Feed, replay
from lotlens.streaming.saves import (
    PanelDayStore,
    latest_changes,
    pool_items,
    update_rejects,
    summarise_changes,
)
from lotlens.workspace import new_temp_path, stage, run_concurrently

PRESS_UNIT = "PRESS"
PRESSING_LOOKBACK = timedelta(days=30)

_PRESSING_COLUMNS = ("st_time", "eqp_id", "press_mpa")


def score_incoming_files(
    files: DataFrame, folder: str, limit: float = UPPER_LIMIT
) -> StreamJob:
    """Build a job that upserts each valid file's capability metrics and records rejected files with the reason."""
    spark = files.sparkSession
    latest_df = latest_changes(files, limit)
    scores_table = VersionedTable(spark, f"{folder}/table", ["file_path"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = stage(batch_df)
        retracted_df = changes_df.filter("has_versions AND status != 'ok'")
        run_concurrently(
            spark,
            lambda: scores_table.write(
                batch_id, file_capability(changes_df, limit), removed=retracted_df
            ),
            lambda: update_rejects(changes_df, folder, batch_id),
        )

    return StreamJob(
        foreach_batch_writer(latest_df, process_batch, "update"),
        folder,
        lambda: scores_table.read(file_capability(latest_df).schema),
    )


def track_lot_capability(
    files: DataFrame, products: DataFrame, folder: str, limit: float = UPPER_LIMIT
) -> StreamJob:
    """Build a job that maintains each lot's capability by merging stored summaries, so no file is read twice."""
    spark = files.sparkSession
    panel_day_store = PanelDayStore(files.sparkSession, folder)
    table = VersionedTable(spark, f"{folder}/table", ["lot_id"])

    def aggregate_by_lot(panel_days_df: DataFrame) -> DataFrame:
        return add_product_size(pool_items(panel_days_df, ["lot_id"]), products).select(
            "lot_id",
            "product_size",
            "n_files",
            "last_modified_at",
            "n",
            "n_over",
            *capability(limit),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = stage(batch_df)
        stale_lots_df = changes_df.filter("has_versions").select("lot_id").distinct()
        table.write(
            batch_id,
            aggregate_by_lot(panel_day_store.update(changes_df, batch_id)),
            removed=stale_lots_df,
        )

    writer = foreach_batch_writer(latest_changes(files, limit), process_batch, "update")
    return StreamJob(
        writer,
        folder,
        lambda: table.read(aggregate_by_lot(panel_day_store.empty()).schema),
    )


def join_latest_pressings(
    scores_df: DataFrame, pressings_df: DataFrame, reach: timedelta = PRESSING_LOOKBACK
) -> DataFrame:
    """As-of join each scored file to its panel's latest press run, looking back at most ``reach`` from ``modified_at``.

    Ties on start time are broken by highest pressure, then by lowest machine ID.
    """
    sortable_df = pressings_df.selectExpr("*", "-press_mpa AS weakness")
    deduplicated_df = first_row_per_group(
        sortable_df, ["material_id", "st_time"], ["weakness", "eqp_id", "press_mpa"]
    )
    joined_df = asof_join(
        scores_df,
        deduplicated_df.drop("weakness"),
        ["material_id"],
        "modified_at",
        "st_time",
        strict=False,
    )
    is_recent = F.col("modified_at") - F.col("st_time") <= interval_literal(reach)
    return joined_df.withColumns(
        {name: F.when(is_recent, F.col(name)) for name in _PRESSING_COLUMNS}
    )


def track_file_pressings(
    files: DataFrame,
    lamination: DataFrame,
    folder: str,
    limit: float = UPPER_LIMIT,
    n_buckets: int = 16,
) -> StreamJob:
    """Build a job that maintains :func:`join_latest_pressings` over two streams, rejoining panels updated in either.

    Input rows are bucketed by panel into a fixed ``n_buckets``, and a batch reads only the buckets of its own panels.
    """
    spark = files.sparkSession
    changes_df = summarise_changes(files, limit)
    pressings_df = get_panel_runs(
        nullify_non_finite_readings(lamination.filter(F.col("unit_name") == PRESS_UNIT))
    )
    pressings_df = pressings_df.dropna(subset=["st_time", "press_mpa"]).select(
        "material_id", *_PRESSING_COLUMNS
    )
    events_df = changes_df.unionByName(pressings_df, allowMissingColumns=True)
    events_table = VersionedTable(
        spark, f"{folder}/arrivals", bucket_by="material_id", n_buckets=n_buckets
    )
    joined_table = VersionedTable(spark, f"{folder}/table", ["file_path"])

    def join_files_to_pressings(df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy("file_path").orderBy(F.desc("precedence"))
        )
        latest_files_df = (
            df.filter("file_path IS NOT NULL")
            .withColumn("age", version_rank)
            .filter("age = 1")
        )
        scores_df = file_capability(latest_files_df, limit).select(
            "file_path", "material_id", "modified_at", "mean", "cpk"
        )
        return join_latest_pressings(
            scores_df, df.filter("file_path IS NULL").select(pressings_df.columns)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.write(batch_id, batch_df)
        new_events_df = events_table.changes(batch_id, events_df.schema)
        # Files modified before the batch's earliest row keep their match, so the scan can skip older data.
        since = timestamp_literal(
            new_events_df.selectExpr("min(coalesce(modified_at, st_time))").first()[0]
        )
        is_relevant = (F.col("modified_at") >= since) | (
            F.col("st_time") >= since - interval_literal(PRESSING_LOOKBACK)
        )
        joined_df = join_files_to_pressings(
            events_table.read_for(new_events_df, events_df.schema).filter(is_relevant)
        )
        joined_table.write(
            batch_id, joined_df, removed=new_events_df.filter("status != 'ok'")
        )

    schema = join_files_to_pressings(
        events_table.read(events_df.schema, before=0)
    ).schema
    return StreamJob(
        foreach_batch_writer(events_df, process_batch),
        folder,
        lambda: joined_table.read(schema),
    )


def _file_feed(plant: PlantTables) -> Feed:
    return Feed(plant.gauge_files(), epoch_micros("modified_at"))


def stream_file_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gauge files through the job that scores each file as it arrives."""
    feed = _file_feed(PlantTables(spark, data_dir))
    return replay(
        score_incoming_files(feed.stream(), new_temp_path(spark, "file-capability")),
        feed,
    )


def stream_lot_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gauge files through the job that maintains each lot's running capability."""
    plant = PlantTables(spark, data_dir)
    feed = _file_feed(plant)
    return replay(
        track_lot_capability(
            feed.stream(), plant.products(), new_temp_path(spark, "lot-capability")
        ),
        feed,
    )


def stream_run_quality_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay gauge files and lamination runs through the job that joins each file to its latest press run."""
    plant = PlantTables(spark, data_dir)
    file_feed, run_feed = run_concurrently(
        spark,
        lambda: _file_feed(plant),
        lambda: Feed(plant.log("lamination"), epoch_micros("measured_dt")),
    )
    return replay(
        track_file_pressings(
            file_feed.stream(), run_feed.stream(), new_temp_path(spark, "pressings")
        ),
        file_feed,
        run_feed,
    )
