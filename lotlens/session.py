"""Build a SparkSession with the settings the jobs are tuned for. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Unit names become column names, and may differ only in case or contain variable substitution syntax.
EXACT_NAME_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variable.substitute": "false",
}

DEFAULT_SETTINGS = {
    **EXACT_NAME_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Seven logs with different schemas overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods over 8000 bytes, which codegen can produce for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the data, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("lotlens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
