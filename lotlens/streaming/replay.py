"""Replay stored tables through a streaming job to backfill its output or test recovery from a checkpoint."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.sources import filesystem
from lotlens.streaming.jobs import StreamJob
from lotlens.workspace import new_temp_path

DEFAULT_NUM_CHUNKS = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Feed:
    """A file stream source that replays a table's rows unchanged, in chunks split on the numeric ``arrival_col``.

    ``boundaries`` gives the inclusive upper bound of each chunk but the last. By default, chunks are about equal in size.
    """

    def __init__(
        self,
        table: DataFrame,
        arrival_col: Column,
        n_chunks: int = DEFAULT_NUM_CHUNKS,
        boundaries: Sequence[float] = (),
    ):
        self.spark = table.sparkSession
        self.schema = table.schema
        self.instalments = len(boundaries) + 1 if boundaries else n_chunks
        self.folder = new_temp_path(self.spark, "feed")
        self.n_splits = table.rdd.getNumPartitions()
        probabilities = [i / n_chunks for i in range(1, n_chunks)]
        boundaries = boundaries or table.select(
            arrival_col.alias("arrival")
        ).approxQuantile("arrival", probabilities, 0.01)
        chunk_index = sum(
            (
                F.when(arrival_col <= boundary, 0).otherwise(1)
                for boundary in boundaries
            ),
            F.lit(0),
        )
        table.withColumn("instalment", chunk_index).write.partitionBy(
            "instalment"
        ).parquet(f"{self.folder}/pending")
        filesystem.touch(self.spark, f"{self.folder}/inbox/_OPEN")

    def stream(self) -> DataFrame:
        """Return a stream of the delivered rows, with the source table's schema."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/inbox")

    def deliver(self, chunk_index: int) -> None:
        """Move all files of one chunk into the stream's input directory at once."""
        pending_path = f"{self.folder}/pending/instalment={chunk_index}"
        if filesystem.exists(self.spark, pending_path):
            filesystem.move(
                self.spark, pending_path, f"{self.folder}/inbox/{chunk_index}"
            )


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, min(int(original_value), most))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Run ``job`` over the feeds, restarting it from its checkpoint for each chunk, and return its output table."""
    spark = feeds[0].spark
    # Each state store partition writes files in every batch, and Spark cannot coalesce the empty ones.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, sum(feed.n_splits for feed in feeds)
    )
    with _limit_shuffle_partitions(spark, max_partitions):
        for chunk_index in range(max(feed.instalments for feed in feeds)):
            for feed in feeds:
                feed.deliver(chunk_index)
            job.catch_up()
    return job.result()
