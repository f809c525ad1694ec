"""Shared building blocks for streaming jobs: checkpointing, output tables and triggers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotlens.sources.versioned import VersionedTable
from lotlens.workspace import staging_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables in ``folder``. ``result`` reads its main output table."""

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Resume from the checkpoint and run on a processing-time trigger until the query is stopped."""
        return self._checkpointed().trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, then stop."""
        self._checkpointed().trigger(availableNow=True).start().awaitTermination()

    def _checkpointed(self) -> DataStreamWriter:
        return self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")


def foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch, then cleans up any data it staged."""

    def process_in_staging_scope(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_in_staging_scope)


def build_upsert_job(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that applies ``transform`` to the changed groups of a streaming aggregation and upserts them."""
    table = VersionedTable(aggregated_df.sparkSession, f"{folder}/table", keys)
    writer = foreach_batch_writer(
        aggregated_df,
        lambda batch_df, batch_id: table.write(batch_id, transform(batch_df)),
        "update",
    )
    return StreamJob(
        writer, folder, lambda: table.read(transform(aggregated_df).schema)
    )
