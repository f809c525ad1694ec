"""Change data capture for a folder tree: exposes file creations, updates and deletions as a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.sources import filesystem
from lotlens.sources.folders import open_tree, saved_at
from lotlens.sources.stages import require_replaceable
from lotlens.sources.tables import FILE_COLUMNS
from lotlens.workspace import stage, staging_scope

# Each row also stores the file's size and modification time, which the next poll uses to detect changes.
_JOURNAL_SCHEMA = ", ".join(
    [*map(" ".join, FILE_COLUMNS.items()), "size bigint", "millis bigint"]
)


@dataclass(frozen=True)
class FolderJournal:
    """A change log table at ``path`` with one row per file write or deletion detected under ``root``.

    The table is append-only and also serves as the polling state. An interrupted poll therefore
    leaves valid rows, and the next poll appends the rest. Polls must not run concurrently.
    """

    spark: SparkSession
    root: str
    path: str
    batch_bytes: int = 8 << 30

    def poll(self) -> int:
        """Diff the folder tree against the journal, append the changes, and return their count.

        Only new files and files whose size or modification time changed are read. Deletions have null bytes.
        A change is timestamped with the file's modification time, but at least one microsecond after the path's
        previous change. This makes deletions, which have no timestamp, and restored older copies sort as latest.
        """
        with staging_scope(self.spark):
            tree = open_tree(self.spark, self.root, "*", hidden_and_empty=True)
            journal_df = self.spark.read.schema(_JOURNAL_SCHEMA).parquet(self._folder())
            latest_df = journal_df.groupBy("file_path").agg(
                F.max(F.struct("modified_at", "size", "millis")).alias("last")
            )
            change_time = F.greatest(
                saved_at(), F.expr("last.modified_at + INTERVAL 1 MICROSECOND")
            )
            changes_df = stage(
                tree.listing.join(latest_df, "file_path", "full")
                .filter("NOT (size <=> last.size AND millis <=> last.millis)")
                .select("file_path", change_time.alias("modified_at"), "size", "millis")
            )
            if n_changes := changes_df.count():
                upserts_df = tree.read(changes_df.filter("size IS NOT NULL"))
                deletes_df = changes_df.filter("size IS NULL")
                upserts_df.unionByName(
                    deletes_df, allowMissingColumns=True
                ).write.parquet(self.path, mode="append")
        return n_changes

    def changes(self) -> DataFrame:
        """Return a stream of past and future changes. A backlog is read in micro-batches of ``batch_bytes``."""
        reader = self.spark.readStream.schema(_JOURNAL_SCHEMA).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(self._folder()).select(*FILE_COLUMNS)

    def _folder(self) -> str:
        require_replaceable(self.spark, self.path)
        if not filesystem.exists(self.spark, self.path):
            filesystem.touch(self.spark, f"{self.path}/_OPEN")
        return self.path
