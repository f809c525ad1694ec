"""Lot flow reports: bottlenecks, cycle times, rework, queues and holds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.times import day_of, start_of_day, whole_seconds_between
from lotlens.operators.joins import asof_join
from lotlens.operators.ranks import exact_quantiles
from lotlens.operators.running import previous_row, add_running_aggregates
from lotlens.plans.context import add_product_size
from lotlens.plans.history import (
    get_events,
    is_completion,
    is_start,
    get_operation_starts,
)
from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import HISTORY_CUTOFF, HOLD, LAST_OPERATION, RELEASE, START
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize

WAIT_QUANTILES = {"median_seconds": 0.5, "p95_seconds": 0.95}


def summarise_waits(waits: DataFrame) -> DataFrame:
    """Compute exact wait time statistics per operation, and rank the operations by total wait time."""
    wait_counts = materialize(
        waits.groupBy("op_no", "wait_seconds").agg(F.count("*").alias("copies"))
    )
    quantiles = exact_quantiles(
        wait_counts.filter("wait_seconds IS NOT NULL"),
        ["op_no"],
        "wait_seconds",
        WAIT_QUANTILES,
    )
    operation_stats = wait_counts.groupBy("op_no").agg(
        F.expr("sum(copies) AS n_lots"),
        F.expr("sum(if(wait_seconds IS NULL, 0, copies)) AS n_waits"),
        F.expr("sum(wait_seconds * copies) AS total_seconds"),
        F.expr("max(wait_seconds) AS max_seconds"),
    )
    # The window partitions stay small because there is only one row per operation of the route.
    route_window = Window.partitionBy(F.col("n_waits") > 0)
    total_wait = F.col("total_seconds")
    return operation_stats.join(quantiles, "op_no", "left").select(
        "op_no",
        "n_lots",
        "n_waits",
        "total_seconds",
        F.try_divide(total_wait, "n_waits").alias("mean_seconds"),
        *WAIT_QUANTILES,
        "max_seconds",
        F.try_divide(total_wait, F.sum(total_wait).over(route_window)).alias(
            "wait_share"
        ),
        F.when(
            total_wait.isNotNull(),
            F.rank().over(route_window.orderBy(total_wait.desc())),
        ).alias("bottleneck_rank"),
    )


def compute_cycle_times(
    history: DataFrame, last_operation: int = LAST_OPERATION
) -> DataFrame:
    """Split the time between each lot's first and last event into working and waiting time.

    An interval between consecutive events is working time if it follows a start event, and waiting time otherwise.
    """
    event_flags = (
        get_events(history)
        .groupBy("lot_id", "event_time")
        .agg(
            F.bool_or(is_start()).alias("starts"),
            F.bool_or(
                is_completion() & F.col("op_no").eqNullSafe(last_operation)
            ).alias("finishes"),
        )
    )
    intervals = add_running_aggregates(
        event_flags,
        ["lot_id"],
        day_of("event_time"),
        ["event_time"],
        before=previous_row("event_time", "starts"),
    )
    duration = F.zeroifnull(whole_seconds_between("before.event_time", "event_time"))
    working_seconds = F.sum(F.when(F.col("before.starts"), duration).otherwise(0))
    return intervals.groupBy("lot_id").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        working_seconds.alias("working_seconds"),
        (F.sum(duration) - working_seconds).alias("waiting_seconds"),
        F.try_divide(working_seconds, F.sum(duration)).alias("working_share"),
        F.bool_or("finishes").alias("finished"),
    )


def compute_rework_rates(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and operation, count the lots that started it more than once and sum the rework time."""
    rework_per_lot = (
        get_operation_starts(history)
        .groupBy("lot_id", "op_no")
        .agg(
            (F.count_distinct("event_time") - 1).alias("extra_starts"),
            whole_seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "seconds"
            ),
        )
    )
    return (
        add_product_size(rework_per_lot, products)
        .groupBy("product_size", "op_no")
        .agg(
            F.expr("count(*) AS n_lots"),
            F.expr("count_if(extra_starts > 0) AS n_reworked"),
            F.expr("sum(extra_starts) AS n_extra_starts"),
            F.expr("1 - count_if(extra_starts > 0) / count(*) AS first_pass_rate"),
            F.expr("sum(seconds) AS rework_seconds"),
        )
    )


def compute_midnight_queues(waits: DataFrame) -> DataFrame:
    """Compute each operation's queue length and the mean and maximum queue age at the start of each day."""
    queue_dates = F.sequence(day_of("comp_time"), day_of("start_time"))
    day_start = start_of_day("queue_date")
    age = whole_seconds_between("comp_time", day_start)
    return (
        waits.withColumn("queue_date", F.explode(queue_dates))
        .filter((F.col("comp_time") <= day_start) & (day_start < F.col("start_time")))
        .groupBy("op_no", "queue_date")
        .agg(
            F.count("*").alias("n_lots"),
            F.avg(age).alias("mean_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )


def match_holds_to_end_events(history: DataFrame) -> DataFrame:
    """Return each distinct hold with its ``ended_at`` time and ``ended_by`` reason (``release`` or ``restart``).

    A hold ends with the next release at its operation. If the lot starts work before that, the release
    was never recorded and the restart ends the hold. Both columns are null while a hold is open.
    """
    holds = (
        get_events(history, kinds=[HOLD])
        .selectExpr("lot_id", "op_no", "event_time AS held_at")
        .distinct()
    )
    releases = get_events(history, kinds=[RELEASE]).selectExpr(
        "lot_id", "op_no", "event_time AS released_at"
    )
    starts = get_events(history, kinds=[START]).selectExpr(
        "lot_id", "event_time AS restarted_at"
    )
    with_release = asof_join(
        holds,
        releases,
        ["lot_id", "op_no"],
        "held_at",
        "released_at",
        strict=False,
        forward=True,
    )
    with_restart = asof_join(
        materialize(with_release),
        starts,
        ["lot_id"],
        "held_at",
        "restarted_at",
        forward=True,
    )
    ended_at = F.least("released_at", "restarted_at")
    ended_by = F.when(F.col("released_at") == ended_at, "release").when(
        ended_at.isNotNull(), "restart"
    )
    end_cols = {
        "ended_at": ended_at,
        "ended_by": ended_by,
        "hold_seconds": whole_seconds_between("held_at", ended_at),
    }
    return with_restart.withColumns(end_cols).drop("released_at", "restarted_at")


def queue_time_summary(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Summarise the wait times before each operation and rank the route's bottlenecks."""
    return summarise_waits(
        compute_operation_waits(PlantTables(spark, data_dir).history(), cutoff)
    )


def lot_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lot's cycle time into working and waiting time."""
    return compute_cycle_times(PlantTables(spark, data_dir).history())


def operation_rework_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rework rate and rework time per product and operation."""
    plant = PlantTables(spark, data_dir)
    return compute_rework_rates(plant.history(), plant.products())


def daily_lots_waiting(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Count the lots queued before each operation at every midnight, and report how long they had waited."""
    return compute_midnight_queues(
        compute_operation_waits(PlantTables(spark, data_dir).history(), cutoff)
    )


def lot_hold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each lot was on hold and for how long, to distinguish deliberate stops from queueing."""
    return match_holds_to_end_events(PlantTables(spark, data_dir).history())
