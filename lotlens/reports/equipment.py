"""Equipment reports: daily machine utilisation and panel throughput."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.times import (
    HOUR,
    SECONDS_PER_DAY,
    day_of,
    interval_literal,
    start_of_day,
)
from lotlens.plans.runs import deduplicate_runs, get_logged_panels, union_logs
from lotlens.sources.stages import write_table
from lotlens.sources.tables import PlantTables
from lotlens.workspace import new_temp_path

# Each HyperLogLog (HLL) sketch takes at most 2**14 bytes and has a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def compute_daily_utilisation(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute busy time (covered by at least one run) and peak concurrent runs per machine and day.

    Uses a sweep line: runs are split at hour boundaries and reduced to the net change in concurrency
    at each timestamp. A running sum within each hour avoids a self-join of the runs, and spreads
    even the busiest machine's day over many tasks.
    """
    runs = union_logs(
        logs,
        lambda log: deduplicate_runs(log).selectExpr("eqp_id", "st_time", "end_time"),
    )
    hourly_segments = (
        runs.filter("eqp_id IS NOT NULL AND end_time > st_time")
        .withColumn("last_instant", F.expr("end_time - INTERVAL 1 MICROSECOND"))
        .withColumn(
            "work_date", F.expr("explode(sequence(date(st_time), date(last_instant)))")
        )
        .withColumn(
            "first_hour", F.expr("if(work_date = date(st_time), hour(st_time), 0)")
        )
        .withColumn(
            "last_hour",
            F.expr("if(work_date = date(last_instant), hour(last_instant), 23)"),
        )
        .withColumn("hour", F.expr("explode(sequence(first_hour, last_hour))"))
    )
    start_offset = F.greatest(
        F.col("st_time") - start_of_day("work_date"),
        interval_literal(HOUR) * F.col("hour"),
    )
    end_offset = F.least(
        F.col("end_time") - start_of_day("work_date"),
        interval_literal(HOUR) * (F.col("hour") + 1),
    )
    events_expr = "stack(2, begins, 1, hour = first_hour, ends, -1, false) AS (at, step, is_first)"

    machine_day_keys = ["process", "eqp_id", "work_date"]
    hour_window = Window.partitionBy(*reversed(machine_day_keys), "hour").orderBy("at")
    concurrency = (
        hourly_segments.withColumns({"begins": start_offset, "ends": end_offset})
        .selectExpr(*machine_day_keys, "hour", events_expr)
        .groupBy(*machine_day_keys, "hour", "at")
        .agg(F.expr("sum(step) AS change"), F.expr("count_if(is_first) AS n_starts"))
        .withColumn("running", F.sum("change").over(hour_window))
    )
    # Busy time is the sum of the busy intervals' end offsets minus the sum of their start offsets.
    busy_seconds = F.expr(
        "double(sum(CAST(CASE running WHEN 0 THEN at WHEN change THEN -at END AS decimal(12, 6))))"
    )
    return concurrency.groupBy(*machine_day_keys).agg(
        F.sum("n_starts").alias("n_runs"),
        busy_seconds.alias("busy_seconds"),
        (busy_seconds / SECONDS_PER_DAY).alias("utilisation"),
        F.max("running").alias("peak_runs"),
    )


def daily_panel_sketches(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of distinct panels per machine and day."""
    return (
        get_logged_panels(logs, "eqp_id", "st_time")
        .filter("eqp_id IS NOT NULL AND st_time IS NOT NULL")
        .groupBy("process", "eqp_id", day_of("st_time").alias("work_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("material_id", SKETCH_SIZE_LOG2).alias("panels"),
        )
    )


def estimate_throughput_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct panels per machine and month, per machine and per process."""
    keys = ["process", "eqp_id", "month_start"]
    return (
        daily_sketches.withColumn("month_start", F.trunc("work_date", "month"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("panels")).alias("approx_panels"),
        )
    )


def machine_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each machine was busy per day, counting overlapping runs once."""
    return compute_daily_utilisation(PlantTables(spark, data_dir).logs())


def approx_panel_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch of panels per machine and day, and estimate monthly and overall counts from them."""
    path = f"{output_dir or new_temp_path(spark, 'throughput')}/daily_panel_sketches"
    return estimate_throughput_from_sketches(
        write_table(daily_panel_sketches(PlantTables(spark, data_dir).logs()), path)
    )
