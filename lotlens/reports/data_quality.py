"""Data quality reports for equipment logs: empty columns, faulty loggers, missing panels and untracked runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.text import quoted, to_sql_literal, strip_whitespace
from lotlens.functions.times import day_of
from lotlens.plans.capability import get_usable_files
from lotlens.plans.history import get_events, is_start
from lotlens.plans.runs import (
    deduplicate_runs,
    nullify_non_finite_readings,
    get_logged_panels,
    get_sensor_columns,
    union_logs,
)
from lotlens.plant import (
    BOOKKEEPING_COLUMNS,
    LEADING_COLUMNS,
    LOT_ID_LENGTH,
    PROCESS_OPERATIONS,
)
from lotlens.sources.tables import PlantTables

# Ids above this fraction of a log's rows are always reported; ids below half this fraction never are.
FREQUENT_ID_THRESHOLD = 0.002


def _count_duplicate_runs(log: DataFrame) -> DataFrame:
    """Return the distinct rows of a log, with their occurrence counts in ``copies``."""
    return (
        nullify_non_finite_readings(log)
        .groupBy(*map(quoted, log.columns))
        .agg(F.expr("count(*) AS copies"))
    )


def profile_columns(logs: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Return each log column's non-null counts before and after extraction, and its position in the extract."""
    requested = requests.selectExpr("material_id AS panel", "true AS kept").distinct()

    def count_non_nulls(log: DataFrame) -> DataFrame:
        # Aggregate per panel before joining to the requests, so the join has no hot keys.
        quoted_columns = list(map(quoted, log.columns))
        logged_counts = ", ".join(
            f"sum(if({name} IS NULL, 0, copies))" for name in quoted_columns
        )
        deduplicated_counts = ", ".join(f"count({name})" for name in quoted_columns)
        panel_counts = (
            _count_duplicate_runs(log)
            .groupBy(strip_whitespace("material_id").alias("panel"))
            .agg(
                F.expr(f"array({logged_counts}) AS n_logged"),
                F.expr(f"array({deduplicated_counts}) AS n_distinct"),
            )
            .join(requested, "panel", "left")
        )
        count_structs = ", ".join(
            f"struct({to_sql_literal(name)} AS column_name, {index + 1} AS source_position,"
            f" zeroifnull(sum(n_logged[{index}])) AS n_filled,"
            f" zeroifnull(sum(n_distinct[{index}]) FILTER (WHERE kept)) AS n_filled_kept)"
            for index, name in enumerate(log.columns)
        )
        return panel_counts.selectExpr(f"array({count_structs}) AS counts").selectExpr(
            "inline_outer(counts)"
        )

    column_name = F.col("column_name")
    column_status = (
        F.when(column_name.isin(*LEADING_COLUMNS), "leading")
        .when(column_name.isin(*BOOKKEEPING_COLUMNS), "dropped")
        .when(F.col("n_filled_kept") == 0, "empty")
        .otherwise("kept")
    )
    running_kept_count = F.expr("count_if(fate = 'kept')").over(
        Window.partitionBy("process").orderBy("source_position")
    )
    output_position = F.when(
        F.col("fate") == "leading",
        F.array_position(F.lit(list(LEADING_COLUMNS)), column_name),
    ).when(F.col("fate") == "kept", len(LEADING_COLUMNS) + running_kept_count)
    profile = union_logs(logs, count_non_nulls).withColumn("fate", column_status)
    return profile.withColumn("output_position", output_position.cast("int"))


def count_defects(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each machine's duplicate rows, and its distinct rows that lack a panel id, valid timestamps or readings."""

    def select_checked_columns(log: DataFrame) -> DataFrame:
        all_readings_null = " AND ".join(
            ["true", *[f"{quoted(name)} IS NULL" for name in get_sensor_columns(log)]]
        )
        return _count_duplicate_runs(log).selectExpr(
            *LEADING_COLUMNS, "copies", f"{all_readings_null} AS no_reading"
        )

    return (
        union_logs(logs, select_checked_columns)
        .groupBy("process", "eqp_id")
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(copies - 1) AS n_repeats"),
            F.count_if(
                F.col("material_id").isNull() | (strip_whitespace("material_id") == "")
            ).alias("n_no_panel"),
            F.expr("count_if(st_time IS NULL OR end_time IS NULL) AS n_no_time"),
            F.expr("count_if(end_time < st_time) AS n_backwards"),
            F.expr("count_if(measured_dt - end_time > INTERVAL 1 HOUR) AS n_late"),
            F.expr("count_if(no_reading) AS n_no_reading"),
        )
    )


def find_coverage_gaps(
    logs: Mapping[str, DataFrame], requests: DataFrame, measured: DataFrame
) -> DataFrame:
    """Return the panel ids missing from the requests, the measurements or at least one log."""
    occurrences = (
        get_logged_panels(logs)
        .unionByName(
            requests.selectExpr("material_id", "true AS requested"),
            allowMissingColumns=True,
        )
        .unionByName(
            measured.selectExpr("material_id", "true AS measured"),
            allowMissingColumns=True,
        )
    )
    missing_process_exprs = [
        f"if(count_if(process = {name}) = 0, {name}, NULL)"
        for name in map(to_sql_literal, sorted(logs))
    ]
    panels = occurrences.groupBy("material_id").agg(
        F.expr("count(requested) > 0 AS requested"),
        F.expr("count(measured) > 0 AS measured"),
        F.expr(f"array_compact(array({', '.join(missing_process_exprs)})) AS missing"),
    )
    return panels.filter(
        "NOT requested OR NOT measured OR array_size(missing) > 0"
    ).selectExpr(
        "material_id",
        "requested",
        "measured",
        f"{len(logs)} - array_size(missing) AS n_processes",
        "array_join(missing, ',') AS missing_processes",
    )


def reconcile_runs(
    logs: Mapping[str, DataFrame],
    history: DataFrame,
    operations: Mapping[str, int] = PROCESS_OPERATIONS,
) -> DataFrame:
    """Count runs per process and lot by whether the history shows the operation as open when they started.

    Each lot is partitioned by day. Runs before a day's first event are counted separately, then
    classified using the closing state carried forward from previous days.
    """
    runs = get_logged_panels(
        {process: deduplicate_runs(log) for process, log in logs.items()},
        "st_time AS time",
    )
    runs = runs.filter("time IS NOT NULL").withColumn(
        "lot_id", F.substring("material_id", 1, LOT_ID_LENGTH)
    )
    process = F.map_from_arrays(
        F.lit(list(operations.values())), F.lit(list(operations))
    )[F.col("op_no")]
    state_changes = get_events(
        history.filter(F.col("op_no").isin(*operations.values()))
    ).select(
        process.alias("process"),
        "lot_id",
        F.col("event_time").alias("time"),
        is_start().alias("opens"),
    )

    lot_keys = ["process", "lot_id"]
    intraday_window = (
        Window.partitionBy("day", *lot_keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_days_window = (
        Window.partitionBy(*lot_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = (
        runs.unionByName(state_changes, allowMissingColumns=True)
        .groupBy(*lot_keys, "time")
        .agg(F.count("material_id").alias("n_runs"), F.bool_or("opens").alias("opens"))
        .withColumn("day", day_of("time"))
        .withColumn("is_open", F.last("opens", ignorenulls=True).over(intraday_window))
        .groupBy("day", *lot_keys)
        .agg(
            F.expr("sum(n_runs) AS n_runs"),
            F.expr("sum(if(is_open, n_runs, 0)) AS n_inside"),
            F.expr("sum(if(is_open IS NULL, n_runs, 0)) AS n_unsettled"),
            F.expr("max_by(is_open, time) AS closes_open"),
        )
        .withColumn(
            "begins_open",
            F.last("closes_open", ignorenulls=True).over(previous_days_window),
        )
    )
    lot_counts = daily_counts.groupBy(*lot_keys).agg(
        F.expr("sum(n_runs) AS n_runs"),
        F.expr("sum(n_inside + if(begins_open, n_unsettled, 0)) AS n_inside"),
        F.expr("count(closes_open) > 0 AS tracked"),
    )
    return lot_counts.filter("n_runs > 0").selectExpr(
        *lot_keys,
        "n_runs",
        "n_inside",
        "if(tracked, n_runs - n_inside, 0) AS n_outside",
        "if(tracked, 0, n_runs) AS n_untracked",
    )


def find_frequent_ids(
    logs: Mapping[str, DataFrame], threshold: float = FREQUENT_ID_THRESHOLD
) -> DataFrame:
    """Find ids whose fraction of a log's rows exceeds ``threshold``, using one frequent-items sketch per task.

    Only the sketches are shuffled. They are sized to keep the error below a fifth of ``threshold``,
    and ids are filtered at three quarters of it, so there are no false negatives.
    """
    top_k_expr = (
        f"approx_top_k(material_id, {int(2 / threshold)}, {int(20 / threshold)})"
    )
    top_ids = (
        get_logged_panels(logs)
        .groupBy("process")
        .agg(F.count("*").alias("total_rows"), F.expr(top_k_expr).alias("top"))
    )
    return (
        top_ids.selectExpr(
            "process", "total_rows", "inline_outer(top) AS (material_id, approx_rows)"
        )
        .filter(F.col("approx_rows") > 0.75 * threshold * F.col("total_rows"))
        .select("process", "material_id", "total_rows", "approx_rows")
    )


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log column's completeness and whether the extract keeps, drops or moves it."""
    plant = PlantTables(spark, data_dir)
    return profile_columns(plant.logs(), plant.requests())


def log_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, unidentified, mistimed and late rows per machine, to find faulty loggers."""
    return count_defects(PlantTables(spark, data_dir).logs())


def panel_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panels that are missing from the request list, the measurements or any equipment log."""
    plant = PlantTables(spark, data_dir)
    return find_coverage_gaps(
        plant.logs(), plant.requests(), get_usable_files(plant.gauge_files())
    )


def log_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile machine runs with the tracking history, checking that each started while its operation was open."""
    plant = PlantTables(spark, data_dir)
    return reconcile_runs(plant.logs(), plant.history())


def approx_frequent_panel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that account for a disproportionate share of a log, such as monitor boards and failed reads."""
    return find_frequent_ids(PlantTables(spark, data_dir).logs())
