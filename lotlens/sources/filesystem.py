"""Hadoop FileSystem helpers that work on any file system Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute and including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden direct subfolders, or an empty list if ``folder`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isDirectory()
    ]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def contains_only(spark: SparkSession, path: str, name_pattern: str) -> bool:
    """Return whether ``path`` does not exist or is a folder whose entries all match the glob ``name_pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(name_pattern)
    )
    return is_folder(spark, path) and len(matches) == len(fs.listStatus(hadoop_path))


def list_entry_stats(
    spark: SparkSession, folder: str, suffix: str
) -> list[tuple[str, int, int]]:
    """Return the path, modification time and total size of each entry in ``folder`` ending in ``suffix``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(
        (
            path.toString(),
            entry.getModificationTime(),
            fs.getContentSummary(path).getLength(),
        )
        for entry in fs.listStatus(hadoop_path)
        if (path := entry.getPath()).getName().endswith(suffix)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename the fully written file ``source`` to ``target``, overwriting any existing file."""
    fs, source_path = _get_fs_and_path(spark, source)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source_path, hadoop.Path(target), options)


def list_files_recursively(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the paths of all files under ``folder``, as listed by the file system."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        yield files.next().getPath().toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and delete it recursively when the context exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted recursively when the application's JVM exits."""
    folder = f"{parent}/staged-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
