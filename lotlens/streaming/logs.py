"""Streaming jobs over equipment logs: cleaning, first runs, hourly metrics and sessionization."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.functions.text import quoted
from lotlens.functions.times import (
    epoch_micros,
    hour_start,
    interval_literal,
    time_bucket,
)
from lotlens.plans.extract import of_requested_panels, tidy
from lotlens.plans.runs import nullify_non_finite_readings, first_runs
from lotlens.sources.tables import PlantTables
from lotlens.sources.versioned import VersionedTable
from lotlens.streaming.jobs import StreamJob, foreach_batch_writer, build_upsert_job
from lotlens.streaming.replay import Feed, replay
from lotlens.workspace import cached, new_temp_path, stage

SESSION_GAP = timedelta(minutes=30)

_SESSION_SCHEMA = "eqp_id string, first_start timestamp_ntz, last_start timestamp_ntz, n_runs bigint, n_readings bigint, total double"


def deduplicate_readings(log_df: DataFrame) -> DataFrame:
    """Replace non-finite readings with null and drop duplicate rows, however late they arrive.

    The state store holds a 128-bit digest of each row rather than the full row with its alarm text. Unlike
    a batch ``distinct``, the streaming operator would shuffle every duplicate from a stuck logger to the
    same task, so rows are first deduplicated within each Arrow batch before the shuffle.
    """

    @F.pandas_udf("boolean")
    def is_first_in_chunk(digests: pd.DataFrame) -> pd.Series:
        return ~digests.duplicated()

    # xxhash64 skips nulls, so each value is preceded by a null indicator.
    hash_args = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, log_df.columns)
    )
    return (
        nullify_non_finite_readings(log_df)
        .withColumn(
            "_digest",
            F.expr(
                f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
            ),
        )
        .where(is_first_in_chunk.asNondeterministic()("_digest"))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def clean_incoming_runs(
    log_df: DataFrame, requests: DataFrame, folder: str
) -> StreamJob:
    """Build a job that appends each cleaned row of the requested panels to a table exactly once."""
    table = VersionedTable(log_df.sparkSession, f"{folder}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Join per micro-batch rather than on the stream, so that skewed panel keys can be salted.
        with cached(batch_df):
            table.write(batch_id, tidy(of_requested_panels(batch_df, requests)))

    return StreamJob(
        foreach_batch_writer(deduplicate_readings(log_df), append_batch),
        folder,
        lambda: table.read(tidy(log_df).schema),
    )


def track_first_runs(log_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each panel's earliest run per unit. A late, earlier run replaces the entire row."""
    return build_upsert_job(first_runs(log_df), ["material_id", "unit"], folder)


def track_plating_hours(plating: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates runs, alarms, current and temperature by machine and run start hour."""
    hourly_df = (
        deduplicate_readings(plating.where("st_time IS NOT NULL"))
        .groupBy("eqp_id", hour_start("st_time").alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count_if(alarm_text != '') AS n_alarms"),
            F.expr("avg(current_a) AS mean_current_a"),
            F.expr("min(current_a) AS min_current_a"),
            F.expr("max(current_a) AS max_current_a"),
            F.expr("avg(temp_c) AS mean_temp_c"),
        )
    )
    return build_upsert_job(hourly_df, ["eqp_id", "hour_start"], folder)


def track_sessions(
    log_df: DataFrame,
    sensor: str,
    folder: str,
    gap: timedelta = SESSION_GAP,
    n_buckets: int = 16,
) -> StreamJob:
    """Build a job that sessionizes each machine's runs, splitting where consecutive starts are more than ``gap`` apart.

    Runs in the same ``gap``-sized time slot always share a session, so each batch is pre-aggregated by slot.
    The slots are then merged with the stored sessions, of which a machine has at most one per slot
    regardless of how many runs it logs. Sessions are bucketed by machine into a fixed ``n_buckets``;
    a batch reads only the buckets of its own machines and writes only the sessions that changed.
    """
    keys = ["eqp_id", "first_start"]
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    table = VersionedTable(
        log_df.sparkSession,
        f"{folder}/table",
        keys,
        bucket_by="eqp_id",
        n_buckets=n_buckets,
    )
    agg_exprs = [
        F.expr("min(first_start) AS first_start"),
        F.expr("max(last_start) AS last_start"),
        *[
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_runs", "n_readings", "total")
        ],
        F.expr("bool_or(is_new) AS is_new"),
    ]
    time_slot = time_bucket("first_start", gap)
    machine_window = Window.partitionBy("eqp_id").orderBy("first_start", "is_new")
    max_previous_start = F.max("last_start").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_df = stage(
            batch_df.groupBy("eqp_id", time_slot.alias("slot"))
            .agg(*agg_exprs)
            .drop("slot")
        )
        stored_df = table.read_for(slots_df, schema, before=batch_id).selectExpr(
            "*", "false AS is_new"
        )
        changed_df = (
            stored_df.unionByName(slots_df)
            .withColumn(
                "opens",
                F.col("first_start") - max_previous_start > interval_literal(gap),
            )
            .withColumn("session_no", F.count_if("opens").over(machine_window))
            .withColumn(
                "changed",
                F.bool_or("is_new").over(Window.partitionBy("eqp_id", "session_no")),
            )
            .where("changed")
        )
        sessions_df = (
            changed_df.groupBy("eqp_id", "session_no")
            .agg(*agg_exprs)
            .select(schema.names)
        )
        table.write(batch_id, sessions_df, removed=changed_df.where("NOT is_new"))

    def read_sessions() -> DataFrame:
        sensor_mean = F.try_divide("total", "n_readings").alias(f"mean_{sensor}")
        return table.read(schema).select(
            "eqp_id", "first_start", "last_start", "n_runs", sensor_mean
        )

    runs_df = deduplicate_readings(
        log_df.dropna(subset=["eqp_id", "st_time"])
    ).selectExpr(
        "eqp_id",
        "st_time AS first_start",
        "st_time AS last_start",
        "1 AS n_runs",
        f"int({quoted(sensor)} IS NOT NULL) AS n_readings",
        f"{quoted(sensor)} AS total",
        "true AS is_new",
    )
    return StreamJob(
        foreach_batch_writer(runs_df, process_batch), folder, read_sessions
    )


def _log_feed(spark: SparkSession, data_dir: str, process: str) -> Feed:
    return Feed(PlantTables(spark, data_dir).log(process), epoch_micros("measured_dt"))


def stream_clean_plating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plating log through the job that deduplicates rows and filters to the requested panels."""
    feed = _log_feed(spark, data_dir, "plating")
    requests_df = PlantTables(spark, data_dir).requests()
    return replay(
        clean_incoming_runs(
            feed.stream(), requests_df, new_temp_path(spark, "clean-plating")
        ),
        feed,
    )


def stream_first_run_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the desmear log through the job that maintains each panel's earliest run per unit."""
    feed = _log_feed(spark, data_dir, "desmear")
    return replay(
        track_first_runs(feed.stream(), new_temp_path(spark, "first-runs")), feed
    )


def stream_plating_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plating log through the job that computes hourly dashboard metrics per machine."""
    feed = _log_feed(spark, data_dir, "plating")
    return replay(
        track_plating_hours(feed.stream(), new_temp_path(spark, "plating-hours")), feed
    )


def stream_machine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exposure log through the job that groups each machine's runs into production sessions."""
    feed = _log_feed(spark, data_dir, "circuit")
    return replay(
        track_sessions(feed.stream(), "scale_ppm", new_temp_path(spark, "sessions")),
        feed,
    )
