"""Streaming job that maintains each lot's waits as tracking workbooks are exported, corrected and deleted.

The history table is append-only, but a new version of a workbook can retract entries. A wait can
therefore increase, decrease or disappear, so it cannot be updated from a per-lot snapshot. Each batch
recomputes the waits of the affected lots from their stored entries, without rereading old workbooks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import HISTORY_CUTOFF
from lotlens.sources.sheet_store import SheetStore
from lotlens.sources.tables import PlantTables
from lotlens.sources.versioned import VersionedTable
from lotlens.streaming.jobs import StreamJob, foreach_batch_writer
from lotlens.streaming.replay import Feed, replay
from lotlens.workspace import new_temp_path, stage


def track_workbook_waits(
    workbooks_df: DataFrame, folder: str, cutoff: date | None = None
) -> StreamJob:
    """Build a job that maintains each lot's waits from the latest version of each workbook.

    A version without content is a deletion. A lot's sheets form a single history, even across workbooks. Only
    changed waits are written. Parsed entries and skipped files and sheets are stored in ``<folder>/sheets``.
    """
    sheet_store = SheetStore(workbooks_df.sparkSession, f"{folder}/sheets")
    waits_table = VersionedTable(
        workbooks_df.sparkSession,
        f"{folder}/table",
        ["lot_id", "op_no"],
        cluster_by="lot_id",
    )
    wait_schema = compute_operation_waits(sheet_store.entries(), cutoff).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_lots_df = stage(sheet_store.accept(batch_id, batch_df))
        waits_df = stage(
            compute_operation_waits(sheet_store.entries(affected_lots_df), cutoff)
        )
        waits_table.write_difference(
            batch_id,
            waits_table.read_for(affected_lots_df, wait_schema, before=batch_id),
            waits_df,
        )

    return StreamJob(
        foreach_batch_writer(workbooks_df, process_batch),
        folder,
        lambda: waits_table.read(wait_schema),
    )


def stream_workbook_queue_times(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Replay the tracking workbooks through the job that updates each lot's waits on every export."""
    feed = Feed(
        PlantTables(spark, data_dir).workbooks(), F.unix_date(F.to_date("modified_at"))
    )
    return replay(
        track_workbook_waits(
            feed.stream(), new_temp_path(spark, "workbook-waits"), cutoff
        ),
        feed,
    )
