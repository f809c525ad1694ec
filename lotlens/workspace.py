"""Manage the storage and lifetime of intermediate results, and run independent Spark actions concurrently.

A staged table is deleted when the innermost enclosing :func:`staging_scope` exits, such as that of a
micro-batch or an incremental load. Tables staged outside any scope are deleted when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lotlens.sources import filesystem

Key = TypeVar("Key")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_application_folder_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    This is the session's ``spark.checkpoint.dir``. It may be unset only in local mode,
    in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    with _application_folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="lotlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that several plans can read it without recomputation."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    with _application_folder_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = filesystem.create_app_temp_folder(
                spark, cache_key[1]
            )
    return _application_folders[cache_key]


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged within the block, including by nested calls, on exit.

    Actions started with :func:`map_concurrently` inherit the scope; other threads do not. DataFrames that
    read a staged table are invalid after the block, so results must be written to a separate location.
    """
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table so that the optimizer has accurate size statistics.

    A checkpoint retains the optimizer's size estimate. That can prevent a small result from being
    broadcast, and in a loop the joins compound the estimate with each iteration.
    """
    return _materialize(
        frame, _scope_folder.get() or _get_application_folder(frame.sparkSession)
    )


def _materialize(frame: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/step-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_staging(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`stage` function whose tables are deleted on exit, for intermediates the final result does not read."""
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda frame: _materialize(frame, folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in settings}
    changed_keys = [
        name for name, value in settings.items() if previous_values[name] != value
    ]
    try:
        for name in changed_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, previous_values[name])


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Persist ``frame`` within the block and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` for each key concurrently, so that jobs on small tables do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return list(
        map_concurrently(
            spark, lambda index: actions[index](), range(len(actions))
        ).values()
    )
