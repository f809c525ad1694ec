"""Helpers for running a streaming job one micro-batch at a time."""

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import SCHEMAS, schema_ddl
from tests.compare import collect_sorted_rows


class Inbox:
    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.schema = SCHEMAS[table]
        self.numbers = count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(schema_ddl(table)).parquet(
            str(self.folder)
        )

    def deliver(self, rows):
        pq.write_table(
            pa.Table.from_pylist(rows, self.schema),
            self.folder / f"{next(self.numbers)}.parquet",
        )

    def feed(self, job, rows, *columns):
        """Write ``rows`` to the source directory, run ``job`` on all available input and return its sorted output rows."""
        self.deliver(rows)
        job.catch_up()
        return collect_sorted_rows(job.result(), *columns)


def crash_before_commit(job):
    """Simulate a crash after the last batch was written by deleting its checkpoint commit, so the batch is replayed."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
