"""Queue times: how long a lot waited between its last completion and an operation's start."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.times import DAY, day_of, whole_seconds_between
from lotlens.operators.joins import asof_join, lookup_join
from lotlens.operators.running import RunningAggregate, add_running_aggregates
from lotlens.plans.history import (
    get_events,
    is_completion,
    is_start,
    get_untimed_entries,
)
from lotlens.plant import HISTORY_CUTOFF
from lotlens.sources.stages import quarantine
from lotlens.sources.tables import PlantTables
from lotlens.sources.workbooks import read_workbook_history
from lotlens.workspace import new_temp_path


def aggregate_before_latest_starts(
    lot_events: DataFrame, max_columns: Mapping[str, str]
) -> DataFrame:
    """Return each operation's latest ``start_time``, with maxima over the lot's completions strictly before it.

    ``max_columns`` maps output names to event columns. Each lot is first reduced to its latest start
    per operation and its distinct completion times, then a running maximum is taken over those rows.
    """
    reduced_events = (
        lot_events.filter(is_completion() | F.col("op_no").isNotNull())
        .groupBy(
            "lot_id",
            F.when(is_start(), F.col("op_no")).alias("started"),
            F.when(is_completion(), F.col("event_time")).alias("completed"),
        )
        .agg(
            *[
                F.max(F.when(is_completion(), F.col(column))).alias(name)
                for name, column in max_columns.items()
            ],
            F.max("event_time").alias("time"),
        )
    )
    running_aggs = {name: RunningAggregate(F.max, F.col(name)) for name in max_columns}
    # Nulls sort first, so a start is ordered before a completion in the same second.
    with_maxima = add_running_aggregates(
        reduced_events,
        ["lot_id"],
        day_of("time"),
        ["time", "completed"],
        **running_aggs,
    )
    return with_maxima.filter("completed IS NULL").selectExpr(
        "lot_id", "started AS op_no", "time AS start_time", *max_columns
    )


def compute_waits_from_events(lot_events: DataFrame) -> DataFrame:
    """Return the latest start, the preceding completion and the wait per lot and started operation."""
    matched = aggregate_before_latest_starts(lot_events, {"comp_time": "event_time"})
    return matched.withColumn(
        "wait_seconds", whole_seconds_between("comp_time", "start_time")
    )


def compute_operation_waits(
    history: DataFrame, cutoff: date | None = HISTORY_CUTOFF
) -> DataFrame:
    """Compute the wait before each operation's latest start from raw history entries up to ``cutoff``.

    The preceding completion may belong to any operation. Completions in the same second as the start
    are ignored, and the wait is null if there is no earlier completion.
    """
    return compute_waits_from_events(get_events(history, cutoff))


def compute_waits_for_all_starts(history: DataFrame) -> DataFrame:
    """Compute the wait for every start, including rework, since the lot's latest strictly earlier completion."""
    events = get_events(history)
    starts = events.filter(is_start()).selectExpr(
        "entry_no", "lot_id", "op_no", "event_time AS start_time"
    )
    completions = events.filter(is_completion()).selectExpr(
        "lot_id", "event_time AS comp_time", "entry_no", "op_no AS comp_op_no"
    )
    # Deduplicate start times so that heavily repeated entries do not skew the as-of join's sort.
    start_times = starts.select("lot_id", "start_time").distinct()
    previous_completions = asof_join(
        start_times, completions, ["lot_id"], "start_time", "comp_time", block=DAY
    ).drop("entry_no")
    matched = lookup_join(starts, previous_completions, ["lot_id", "start_time"])
    return matched.withColumn(
        "wait_seconds", whole_seconds_between("comp_time", "start_time")
    )


def queue_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Compute each lot's wait before each operation, quarantining entries without a timestamp."""
    history = PlantTables(spark, data_dir).history()
    quarantine(
        get_untimed_entries(history),
        f"{output_dir or new_temp_path(spark, 'queue-times')}/rejected_entries",
    )
    return compute_operation_waits(history, cutoff)


def queue_times_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Compute waits directly from the tracking workbooks, combining all of a lot's sheets into one history."""
    rejects_path = (
        f"{output_dir or new_temp_path(spark, 'queue-times')}/rejected_sheets"
    )
    return compute_operation_waits(
        read_workbook_history(PlantTables(spark, data_dir).workbooks(), rejects_path),
        cutoff,
    )


def start_previous_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every start, including rework, to the lot's latest completion strictly before it."""
    return compute_waits_for_all_starts(PlantTables(spark, data_dir).history())


def earlier_completion_maxima(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Flag operations that started after a later step of the route had already been completed."""
    max_columns = {
        "max_time": "event_time",
        "max_op_no": "op_no",
        "max_process_name": "process_name",
    }
    matched = aggregate_before_latest_starts(
        get_events(PlantTables(spark, data_dir).history(), cutoff), max_columns
    )
    return matched.withColumn(
        "out_of_order", F.expr("coalesce(max_op_no > op_no, false)")
    )
