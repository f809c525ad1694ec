"""Streaming jobs over history entries: current wait times and stalled-lot alerts.

A late entry can change a result of any age, so all of a lot's events must be retained. They are stored
in a table rather than in per-lot state, where the monitor lot would grow too large for a single task.
Each micro-batch reruns the batch logic for the affected lots, using the new events plus earlier events
reconstructed from the stored results. Historical events are reread only for late-arriving entries.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.functions.times import DAY, timestamp_literal, interval_literal
from lotlens.operators.columns import literal_table
from lotlens.operators.joins import asof_join, semi_join
from lotlens.plans.history import (
    get_events,
    is_completion,
    is_start,
    get_untimed_entries,
)
from lotlens.plans.waits import compute_waits_from_events
from lotlens.plant import COMPLETION, LAST_OPERATION, START
from lotlens.sources.tables import PlantTables
from lotlens.sources.versioned import VersionedTable
from lotlens.streaming.jobs import StreamJob, foreach_batch_writer
from lotlens.streaming.replay import Feed, replay
from lotlens.workspace import new_temp_path, stage, run_concurrently

STALL_THRESHOLD = timedelta(hours=24)

_EVENT_SCHEMA = "lot_id string, kind string, op_no int, event_time timestamp_ntz"
_WAIT_SCHEMA = "lot_id string, op_no int, start_time timestamp_ntz, comp_time timestamp_ntz, wait_seconds bigint"
_WAIT_EVENTS_EXPR = (
    f"stack(2, '{START}', start_time, '{COMPLETION}', comp_time) AS (kind, event_time)"
)
_CLOCK_SCHEMA = "clock timestamp_ntz"
_ALERT_SCHEMA = (
    "lot_id string, op_no int, comp_time timestamp_ntz, resumed_at timestamp_ntz"
)


def _build_snapshot(events_df: DataFrame) -> DataFrame:
    """Return each lot's waits, plus one row per lot with a null ``op_no`` and its latest ``comp_time``."""
    latest_df = (
        events_df.filter(is_completion())
        .groupBy("lot_id")
        .agg(F.max("event_time").alias("comp_time"))
    )
    return compute_waits_from_events(events_df).unionByName(
        latest_df, allowMissingColumns=True
    )


def _find_late_starts(updated_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the updated waits with a new start at or before the lot's latest completion in the stored snapshot.

    Only these can follow a completion that the snapshot did not retain, between their ``comp_time`` and ``start_time``.
    """
    latest_df = stored_df.filter("op_no IS NULL").selectExpr(
        "lot_id", "comp_time AS latest"
    )
    new_starts_df = updated_df.join(
        stored_df, ["lot_id", "op_no", "start_time"], "left_anti"
    )
    return new_starts_df.join(latest_df, "lot_id").filter("start_time <= latest")


def track_waits(history_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each lot's waits and appends entries without a valid time to a rejects table.

    The job stores a snapshot of each lot's waits and latest completion, which is enough to process
    in-order entries and late completions. Only a late start requires rereading historical events,
    and only for that lot and the time range just before the start.
    """
    spark = history_df.sparkSession
    event_schema = StructType.fromDDL(_EVENT_SCHEMA)
    wait_schema = StructType.fromDDL(_WAIT_SCHEMA)
    completions_table = VersionedTable(
        spark, f"{folder}/completions", cluster_by="lot_id"
    )
    snapshot_table = VersionedTable(
        spark, f"{folder}/table", ["lot_id", "op_no"], cluster_by="lot_id"
    )
    rejects_table = VersionedTable(spark, f"{folder}/rejected_entries")

    def update_snapshot(new_events_df: DataFrame, batch_id: int) -> None:
        stored_df = stage(
            snapshot_table.read_for(new_events_df, wait_schema, before=batch_id)
        )
        events_df = new_events_df.unionByName(
            stored_df.selectExpr("lot_id", "op_no", _WAIT_EVENTS_EXPR).dropna(
                subset="event_time"
            )
        )
        updated_df = stage(_build_snapshot(events_df))
        late_df = _find_late_starts(updated_df, stored_df)
        bound_exprs = (
            "if(every(comp_time IS NOT NULL), min(comp_time), NULL)",
            "max(start_time)",
        )
        since, until = late_df.selectExpr(*bound_exprs).first()
        if until is not None:
            prior_df = completions_table.read_for(
                late_df, event_schema, before=batch_id
            ).filter(F.col("event_time") < timestamp_literal(until))
            prior_df = (
                prior_df
                if since is None
                else prior_df.filter(F.col("event_time") > timestamp_literal(since))
            )
            updated_df = _build_snapshot(events_df.union(prior_df))
        snapshot_table.write(batch_id, updated_df.subtract(stored_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = stage(get_events(batch_df).select(event_schema.names))
        run_concurrently(
            spark,
            lambda: update_snapshot(new_events_df, batch_id),
            lambda: completions_table.write(
                batch_id, new_events_df.filter(is_completion())
            ),
            lambda: rejects_table.write(batch_id, get_untimed_entries(batch_df)),
        )

    return StreamJob(
        foreach_batch_writer(history_df, process_batch),
        folder,
        lambda: snapshot_table.read(wait_schema).filter("op_no IS NOT NULL"),
    )


def stalls(
    events_df: DataFrame, as_of: datetime | None, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return the completions not followed by a start within ``threshold``, excluding the route's last operation."""
    is_overdue = timestamp_literal(as_of) - F.col("event_time") > interval_literal(
        threshold
    )
    overdue_df = events_df.filter(
        is_completion() & is_overdue & ~F.col("op_no").eqNullSafe(LAST_OPERATION)
    )
    completions_df = overdue_df.selectExpr(
        "lot_id", "op_no", "event_time AS comp_time"
    ).distinct()
    starts_df = events_df.filter(is_start()).selectExpr(
        "lot_id", "event_time AS resumed_at"
    )
    joined_df = asof_join(
        completions_df,
        starts_df,
        ["lot_id"],
        "comp_time",
        "resumed_at",
        strict=False,
        forward=True,
        block=DAY,
    )
    return joined_df.filter(
        F.col("resumed_at").isNull()
        | (F.expr("resumed_at - comp_time") > interval_literal(threshold))
    )


def track_stalls(
    history_df: DataFrame,
    folder: str,
    threshold: timedelta = STALL_THRESHOLD,
    n_buckets: int = 16,
) -> StreamJob:
    """Build a job that maintains a table of :func:`stalls`, using the latest event time across all lots as its clock.

    A batch affects the lots it contains, plus any idle lots that exceed ``threshold`` as the clock advances.
    The clock is persisted after each batch so that the next one can skip the files of older events.
    Alerts are bucketed by lot into a fixed ``n_buckets``, and a batch reads only the affected buckets.
    """
    spark = history_df.sparkSession
    event_schema = StructType.fromDDL(_EVENT_SCHEMA)
    alert_schema = StructType.fromDDL(_ALERT_SCHEMA)
    events_table = VersionedTable(spark, f"{folder}/events")
    clocks_table = VersionedTable(spark, f"{folder}/clocks")
    alert_keys = ["lot_id", "op_no", "comp_time"]
    alerts_table = VersionedTable(
        spark, f"{folder}/table", alert_keys, bucket_by="lot_id", n_buckets=n_buckets
    )
    alert_events_expr = f"stack(2, '{COMPLETION}', comp_time, '{START}', resumed_at) AS (kind, event_time)"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.write(batch_id, batch_df)
        events_df = events_table.read(event_schema)
        new_events_df = events_table.changes(batch_id, event_schema)
        (min_time, max_time), [previous_clock] = run_concurrently(
            spark,
            new_events_df.selectExpr("min(event_time)", "max(event_time)").first,
            clocks_table.read(StructType.fromDDL(_CLOCK_SCHEMA), before=batch_id)
            .selectExpr("max(clock)")
            .first,
        )
        if min_time is None:
            return
        previous_clock = previous_clock or min_time
        clock = max(max_time, previous_clock)
        event_time = F.col("event_time")
        previous_cutoff, cutoff = (
            timestamp_literal(as_of) - interval_literal(threshold)
            for as_of in (previous_clock, clock)
        )
        affected_lots_df = stage(
            new_events_df.union(
                events_df.filter(
                    is_completion() & event_time.between(previous_cutoff, cutoff)
                )
            ).select("lot_id")
        )

        # Earlier completions have already been evaluated, and their stored alerts hold all the state needed.
        recent_df = semi_join(
            events_df.filter(
                event_time >= F.least(timestamp_literal(min_time), previous_cutoff)
            ),
            affected_lots_df,
            ["lot_id"],
        )
        stored_df = alerts_table.read_for(
            affected_lots_df, alert_schema, before=batch_id
        )
        relevant_df = recent_df.unionByName(
            stored_df.selectExpr("lot_id", "op_no", alert_events_expr)
        )
        run_concurrently(
            spark,
            lambda: alerts_table.write(
                batch_id, stalls(relevant_df, clock, threshold), removed=stored_df
            ),
            lambda: clocks_table.write(
                batch_id, literal_table(spark, [(clock,)], _CLOCK_SCHEMA)
            ),
        )

    writer = foreach_batch_writer(
        get_events(history_df).select(event_schema.names), process_batch
    )
    return StreamJob(writer, folder, lambda: alerts_table.read(alert_schema))


def stream_queue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history through the job that updates each lot's waits for rework and late entries."""
    feed = Feed(PlantTables(spark, data_dir).history(), F.col("entry_no"))
    return replay(track_waits(feed.stream(), new_temp_path(spark, "waits")), feed)


def stream_stalled_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history through the job that raises an alert when a lot is idle for more than a day."""
    feed = Feed(PlantTables(spark, data_dir).history(), F.col("entry_no"))
    return replay(track_stalls(feed.stream(), new_temp_path(spark, "stalls")), feed)
