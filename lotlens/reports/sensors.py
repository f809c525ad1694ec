"""Sensor reports: operating ranges, excursions, drift and offsets from monitor runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.moments import sample_stddev
from lotlens.functions.text import quoted, to_sql_literal
from lotlens.operators.columns import union_tables
from lotlens.operators.joins import asof_join, estimate_size_bytes
from lotlens.operators.series import (
    repartition_by_time_bucket,
    add_ewma,
    add_trailing_summary,
)
from lotlens.plans.runs import (
    deduplicate_runs,
    nullify_non_finite_readings,
    normalise_identifiers,
    get_panel_runs,
    get_sensor_columns,
    union_logs,
)
from lotlens.plant import MONITOR_PANEL
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize

RANGE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Prevents floating-point error in the z-score from flagging a reading exactly at the threshold.
_SCORE_TOLERANCE = 1e-6

# Exploded readings take dozens of times their on-disk size. A task can sort this much of a log without spilling.
_LOG_BYTES_PER_TASK = 8 << 20
_MAX_TASKS = 20_000


def estimate_sensor_ranges(
    logs: Mapping[str, DataFrame], accuracy: int = 4_000
) -> DataFrame:
    """Compute the exact minimum and maximum and approximate quantiles per process, recipe, unit and sensor.

    The quantiles have a rank error of at most ``n / accuracy``.
    """
    quantiles_sql = f"array({', '.join(map(str, RANGE_QUANTILES.values()))})"

    def build_stats_sql(sensor: str) -> str:
        column = quoted(sensor)
        percentile_sql = f"percentile_approx({column}, {quantiles_sql}, {accuracy})"
        quantile_fields = [
            f"{percentile_sql}[{i}] AS {name}" for i, name in enumerate(RANGE_QUANTILES)
        ]
        fields = [
            f"count({column}) AS n",
            f"min({column}) AS min_reading",
            *quantile_fields,
            f"max({column}) AS max_reading",
        ]
        return f"struct({to_sql_literal(sensor)} AS sensor, {', '.join(fields)})"

    # Aggregate before unpivoting the sensors, so there are few enough groups to avoid sort-based aggregation.
    def compute_ranges(log: DataFrame) -> DataFrame:
        sensor_stats = F.expr(
            f"array({', '.join(map(build_stats_sql, get_sensor_columns(log)))}) AS sensors"
        )
        unit_stats = (
            normalise_identifiers(nullify_non_finite_readings(log))
            .groupBy("recipe_code", "unit")
            .agg(sensor_stats)
        )
        return unit_stats.selectExpr("recipe_code", "unit", "inline_outer(sensors)")

    return union_logs(
        {process: log for process, log in logs.items() if get_sensor_columns(log)},
        compute_ranges,
    ).filter("n > 0")


def find_excursions(
    logs: Mapping[str, DataFrame],
    days: int = 28,
    sigmas: float = 3.0,
    min_baseline: int = 10,
) -> DataFrame:
    """Return readings more than ``sigmas`` standard deviations from their trailing baseline mean.

    The baseline covers the preceding ``days`` days on the same machine, recipe and unit. Runs are
    shuffled once in wide format, then deduplicated and exploded into one row per reading.
    """
    sensors_by_process = {
        process: get_sensor_columns(log) for process, log in logs.items()
    }
    reading_cols = [
        f"_reading_{i}" for i in range(max(map(len, sensors_by_process.values())))
    ]

    def prepare_runs(log_index: int, log: DataFrame) -> DataFrame:
        sensor_aliases = dict(zip(get_sensor_columns(log), reading_cols))
        other_cols = [
            quoted(name)
            for name in log.columns
            if name not in (*sensor_aliases, "eqp_id", "recipe_code", "st_time")
        ]
        # The remaining columns are only needed for deduplication.
        runs = nullify_non_finite_readings(
            log.dropna(subset=["eqp_id", "st_time"])
        ).withColumn("_others", F.struct(*other_cols))
        base_cols = [
            "eqp_id",
            "recipe_code",
            "unit",
            "material_id",
            "st_time",
            f"_others AS _others_{log_index}",
        ]
        return normalise_identifiers(runs).selectExpr(
            *base_cols,
            *[f"{quoted(name)} AS {alias}" for name, alias in sensor_aliases.items()],
        )

    runs = union_tables(
        {
            process: prepare_runs(log_index, log)
            for log_index, (process, log) in enumerate(logs.items())
        }
    )
    input_bytes = sum(
        estimate_size_bytes(log) for log in logs.values() if log.inputFiles()
    )
    partition_keys = ["process", "eqp_id", "recipe_code", "unit"]
    bucketed = repartition_by_time_bucket(
        runs,
        partition_keys,
        "st_time",
        days,
        int(min(input_bytes / _LOG_BYTES_PER_TASK, _MAX_TASKS)),
    ).distinct()
    explode_expr = f"posexplode(CAST(array({', '.join(reading_cols)}) AS array<double>)) AS (slot, reading)"
    readings = bucketed.selectExpr(
        "_lane", "_borrowed", *partition_keys, "material_id", "st_time", explode_expr
    ).dropna(subset="reading")

    sensor_map_args = ", ".join(
        f"{to_sql_literal(process)}, array({', '.join(map(to_sql_literal, sensors))})"
        for process, sensors in sensors_by_process.items()
    )
    series_cols = [
        *partition_keys,
        f"string(map({sensor_map_args})[process][slot]) AS sensor",
    ]
    return (
        add_trailing_summary(
            readings,
            ["slot", *partition_keys],
            "st_time",
            "reading",
            days,
            laned_by=partition_keys,
        )
        .withColumn(
            "z_score", F.try_divide(F.col("reading") - F.col("mean"), sample_stddev())
        )
        .filter(
            (F.col("n") >= min_baseline)
            & (F.abs("z_score") > sigmas + _SCORE_TOLERANCE)
        )
        .selectExpr(
            *series_cols,
            "material_id",
            "st_time",
            "reading",
            "n AS baseline_n",
            "mean AS baseline_mean",
            "z_score",
        )
    )


def compute_monitor_offsets(
    log: DataFrame, monitor_id: str = MONITOR_PANEL
) -> DataFrame:
    """Compute each production run's temperature offset from the preceding monitor run on its machine and unit."""
    runs = get_panel_runs(deduplicate_runs(log)).dropna(
        subset=["eqp_id", "st_time", "temp_c"]
    )
    runs = materialize(
        runs.select("material_id", "eqp_id", "unit", "st_time", "temp_c")
    )
    is_monitor = F.col("material_id") == monitor_id
    monitor_runs = runs.filter(is_monitor).selectExpr(
        "eqp_id", "unit", "st_time AS monitor_time", "temp_c AS monitor_temp_c"
    )
    matched = asof_join(
        runs.filter(~is_monitor),
        monitor_runs,
        ["eqp_id", "unit"],
        "st_time",
        "monitor_time",
    )
    return matched.withColumn("temp_offset", F.col("temp_c") - F.col("monitor_temp_c"))


def smooth_sensor(log: DataFrame, sensor: str, weight: float = 0.2) -> DataFrame:
    """Average a sensor per machine, unit and start time, then apply an EWMA over its full history."""
    runs = normalise_identifiers(deduplicate_runs(log)).dropna(
        subset=["eqp_id", "st_time", sensor]
    )
    points = runs.groupBy("eqp_id", "unit", "st_time").agg(
        F.count("*").alias("n_runs"), F.avg(sensor).alias(sensor)
    )
    smoothed = add_ewma(
        materialize(points),
        ["eqp_id", "unit"],
        "st_time",
        sensor,
        weight,
        f"smoothed_{sensor}",
    )
    return smoothed.select(
        "eqp_id", "unit", "st_time", "point_no", "n_runs", sensor, f"smoothed_{sensor}"
    )


def approx_sensor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal operating range of every sensor, per unit and recipe."""
    return estimate_sensor_ranges(PlantTables(spark, data_dir).logs())


def sensor_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings more than three standard deviations from their machine's trailing four-week mean."""
    return find_excursions(PlantTables(spark, data_dir).logs())


def monitor_run_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each desmear run's temperature with the latest monitor-board run on the same unit."""
    return compute_monitor_offsets(PlantTables(spark, data_dir).log("desmear"))


def bath_drift_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each copper bath's pH over its full history to show slow drift."""
    return smooth_sensor(PlantTables(spark, data_dir).log("electroless"), "ph")
