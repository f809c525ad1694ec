"""Traceability reports: the plant-wide timeline, panel routes and containment of suspect panels."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.text import strip_whitespace
from lotlens.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    hour_start,
    seconds_between,
)
from lotlens.operators.columns import conform_to_schema
from lotlens.operators.joins import lookup_join
from lotlens.operators.reshape import first_row_per_group
from lotlens.operators.running import RunningAggregate, add_running_aggregates
from lotlens.plans.capability import compute_panel_capability
from lotlens.plans.runs import (
    SENSOR_COLUMNS,
    nullify_non_finite_readings,
    get_logged_panels,
    union_logs,
)
from lotlens.plant import FAILING_CPK
from lotlens.sources.stages import write_table
from lotlens.sources.tables import PlantTables
from lotlens.workspace import new_temp_path

NEIGHBOUR_WINDOW = timedelta(seconds=300)

_TIMELINE_COLUMNS = {
    **dict.fromkeys(
        ("process", "material_id", "eqp_id", "recipe_code", "unit_name"), "string"
    ),
    "log_num": "int",
    **dict.fromkeys(("st_time", "end_time"), "timestamp_ntz"),
    **SENSOR_COLUMNS,
}

# Time bucket width as a multiple of the neighbour window. With wider buckets, fewer failing
# panels fall near a boundary and have to be replicated into the adjacent bucket.
_WINDOWS_PER_BUCKET = 12


def timeline(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all logs, sort by start time with nulls last, and add a plant-wide ``time_rank``."""
    rows = conform_to_schema(
        union_logs(logs, nullify_non_finite_readings), _TIMELINE_COLUMNS
    )
    # Derive ranks from a running count over distinct start times, bucketed by hour, to avoid a window over all rows.
    timestamp_counts = rows.groupBy("st_time").agg(F.count("*").alias("copies"))
    hour_bucket = F.struct(F.col("st_time").isNull(), hour_start("st_time"))
    ranks = add_running_aggregates(
        timestamp_counts,
        [],
        hour_bucket,
        ["st_time"],
        so_far=RunningAggregate(F.sum, F.col("copies")),
    )
    ranks = ranks.selectExpr("st_time", "so_far - copies + 1 AS time_rank")

    # Use the input partition ID as a secondary sort key so rows with the same timestamp can span several output files.
    cleaned = rows.withColumns(
        {
            "material_id": strip_whitespace("material_id"),
            "split": F.spark_partition_id(),
        }
    )
    return (
        lookup_join(cleaned, ranks, ["st_time"])
        .orderBy("time_rank", "split")
        .select("time_rank", *_TIMELINE_COLUMNS)
    )


def get_process_visits(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per panel and process, with its first start time, last end time and first machine."""
    runs = get_logged_panels(logs, "eqp_id", "st_time", "end_time").filter(
        "st_time IS NOT NULL"
    )
    machine_visits = runs.groupBy("material_id", "process", "eqp_id").agg(
        F.min("st_time").alias("first_start"), F.max("end_time").alias("last_end")
    )
    return first_row_per_group(
        machine_visits,
        ["material_id", "process"],
        ["first_start", "eqp_id"],
        F.count("eqp_id").alias("n_machines"),
        F.max("last_end").alias("last_end"),
    )


def get_visits_with_known_machine(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the visits from :func:`get_process_visits` whose first machine is not null."""
    return (
        get_process_visits(logs)
        .filter("eqp_id IS NOT NULL")
        .select("material_id", "process", "eqp_id", "first_start")
    )


def trace_routes(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Number each panel's processes in time order, and add the time from the end of one to the start of the next."""
    # No skew in this window: even the monitor boards are already aggregated to one row per process.
    route_window = Window.partitionBy("material_id").orderBy("first_start", "process")
    return get_process_visits(logs).select(
        "material_id",
        "process",
        F.row_number().over(route_window).alias("step_no"),
        "eqp_id",
        "n_machines",
        "first_start",
        "last_end",
        F.lag("process").over(route_window).alias("previous_process"),
        seconds_between(F.lag("last_end").over(route_window), "first_start").alias(
            "transfer_seconds"
        ),
    )


def find_visits_near_failures(
    visits: DataFrame,
    panels: DataFrame,
    max_gap: timedelta = NEIGHBOUR_WINDOW,
    failing_cpk: float = FAILING_CPK,
) -> DataFrame:
    """Return the ``visits`` that started within ``max_gap`` of a different, failing panel on the same machine.

    To avoid a self-join, each machine's visits are partitioned into time buckets, and failing panels near a
    boundary are replicated into the adjacent bucket. Running counts and minima within each bucket then give
    the number of nearby failures and the nearest one.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)
    bucket_micros = max(max_gap_micros, 1) * _WINDOWS_PER_BUCKET
    flagged_visits = visits.join(
        panels.selectExpr("material_id", "cpk AS own_cpk"), "material_id", "left"
    ).withColumns(
        {
            "at": epoch_micros("first_start"),
            "fails": F.coalesce(F.col("own_cpk") < failing_cpk, F.lit(False)),
        }
    )
    overlap_sql = f"if(fails, {max_gap_micros}, 0)"
    bucket_ids = F.expr(
        f"sequence((at - {overlap_sql}) div {bucket_micros}, (at + {overlap_sql}) div {bucket_micros})"
    )
    bucketed = flagged_visits.withColumn("stretch", F.explode(bucket_ids))

    bucket_window = Window.partitionBy("stretch", "process", "eqp_id")
    time_window = bucket_window.orderBy("at")
    failure_count = F.count_if("fails")
    failures_to_range_end = failure_count.over(
        time_window.rangeBetween(Window.unboundedPreceding, max_gap_micros)
    )
    failures_before_range = failure_count.over(
        time_window.rangeBetween(Window.unboundedPreceding, -max_gap_micros - 1)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    with_neighbours = bucketed.withColumns(
        {
            "before": F.expr(
                "min(if(fails, struct(-at AS at, material_id), NULL))"
            ).over(
                bucket_window.orderBy("at", "material_id").rowsBetween(*preceding_frame)
            ),
            "n_failing": failures_to_range_end
            - failures_before_range
            - F.col("fails").cast("int"),
            "after": F.expr("min(if(fails, struct(at, material_id), NULL))").over(
                bucket_window.orderBy(F.desc("at"), F.desc("material_id")).rowsBetween(
                    *preceding_frame
                )
            ),
        }
    )
    nearest_failure = F.least(
        F.expr(
            "if(before IS NULL, NULL, struct(at + before.at AS gap, before.material_id))"
        ),
        F.expr(
            "if(after IS NULL, NULL, struct(after.at - at AS gap, after.material_id))"
        ),
    )
    return with_neighbours.filter(
        f"n_failing > 0 AND stretch = at div {bucket_micros}"
    ).select(
        "process",
        "material_id",
        "eqp_id",
        "n_failing",
        nearest_failure["material_id"].alias("nearest_failing"),
        (nearest_failure["gap"] / MICROS_PER_SECOND).alias("gap_seconds"),
        "own_cpk",
    )


def stacked_log_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven logs as one plant-wide timeline, sorted by start time with nulls last."""
    path = f"{output_dir or new_temp_path(spark, 'timeline')}/timeline"
    return write_table(timeline(PlantTables(spark, data_dir).logs()), path)


def panel_route_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every panel through the machines in time order, with its transfer time between processes."""
    return trace_routes(PlantTables(spark, data_dir).logs())


def suspect_panel_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List panels processed on the same machine close in time to a failing panel, to be held and inspected."""
    plant = PlantTables(spark, data_dir)
    return find_visits_near_failures(
        get_visits_with_known_machine(plant.logs()),
        compute_panel_capability(plant.gauge_files()),
    )
