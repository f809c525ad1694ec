"""Univariate screening of sensor readings, dwell times, waits, machines and alarms against the measured shift."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.moments import (
    between_group_sum_of_squares,
    pooled_mean,
    upper_cpk,
)
from lotlens.functions.times import seconds_between
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranks import exact_quantiles, value_counts, add_average_rank
from lotlens.operators.reshape import first_row_per_group
from lotlens.plans.capability import compute_panel_capability, summarise_lots
from lotlens.plans.runs import (
    first_runs,
    get_logged_panels,
    get_panel_runs,
    unpivot_readings,
    get_sensor_columns,
    union_logs,
)
from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import CAPABLE_CPK, HISTORY_CUTOFF, UPPER_LIMIT
from lotlens.reports.traceability import get_visits_with_known_machine
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize

MIN_PAIRS = 3

# A run counts as stuck if its duration exceeds this multiple of its unit's median.
STUCK_RUN_FACTOR = 5

# Lower bounds of the wait bands, in hours.
WAIT_BANDS = (0, 1, 2, 4, 8, 12, 24, 48, 96)

# Matches an error or warning code. One alarm text can contain several.
ALARM_CODE = r"(?<![A-Za-z0-9_])([EW][0-9]+)"

_MIN_VALUE_RANGE = 1e-9
# After a subtraction, a sum of squares below this fraction of the original is treated as rounding error.
_CANCELLATION_TOLERANCE = 1e-12


def _safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate. Unlike ``corr``, it gives null instead of failing on constant input."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _can_correlate(x: str, y: str) -> Column:
    return (F.count("*") >= MIN_PAIRS) & (
        F.least(F.max(x) - F.min(x), F.max(y) - F.min(y)) >= _MIN_VALUE_RANGE
    )


def _shift_regression_aggs(x: str) -> list[Column]:
    """Return aggregates for the ``correlation`` and least-squares ``slope`` of ``shift`` against ``x``."""
    can_correlate = _can_correlate(x, "shift")
    return [
        F.when(can_correlate, _safe_corr(x, "shift")).alias("correlation"),
        F.when(
            can_correlate, F.try_divide(F.covar_pop(x, "shift"), F.var_pop(x))
        ).alias("slope"),
    ]


def correlate_sensors(logs: Mapping[str, DataFrame], panels: DataFrame) -> DataFrame:
    """Regress panel mean shift on first-run readings per process, unit and sensor."""
    runs = union_logs(logs, first_runs)
    sensors = get_sensor_columns(runs)
    runs_with_shift = runs.join(
        panels.selectExpr("material_id", "mean AS shift"), "material_id"
    )
    return (
        unpivot_readings(runs_with_shift, sensors, "process", "unit", "shift")
        .groupBy("process", "unit", "sensor")
        .agg(
            F.count("*").alias("n"),
            F.avg("reading").alias("sensor_mean"),
            *_shift_regression_aggs("reading"),
        )
    )


def _compute_rank_correlation(
    pairs: DataFrame, keys: Sequence[str], x: str, *aggregates: Column
) -> DataFrame:
    """Compute the Spearman correlation of ``x`` and ``shift`` per group.

    Also returns the mean shift on each side of the ``median`` of ``x``. Only the ranks of ``x``
    matter, so the result is robust to its outliers.
    """
    pairs = materialize(pairs.select(*keys, x, F.round("shift", 9).alias("shift")))
    medians = exact_quantiles(value_counts(pairs, keys, x), keys, x, {"median": 0.5})
    ranked = add_average_rank(pairs, keys, {"x_rank": x, "shift_rank": "shift"})
    spearman = F.when(
        _can_correlate("x_rank", "shift_rank"),
        F.round(_safe_corr("x_rank", "shift_rank"), 6),
    )
    return (
        lookup_join(ranked, medians, keys, salt=False)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            spearman.alias("rank_correlation"),
            F.expr("max(median) AS median"),
            F.expr(f"avg(shift) FILTER (WHERE {x} <= median) AS shift_short"),
            F.expr(f"avg(shift) FILTER (WHERE {x} > median) AS shift_long"),
            *aggregates,
        )
    )


def correlate_dwell_times(
    logs: Mapping[str, DataFrame], panels: DataFrame
) -> DataFrame:
    """Compute the Spearman correlation of first-run duration and panel mean shift per process and unit.

    ``n_stuck`` counts runs longer than ``STUCK_RUN_FACTOR`` times the median. First runs with a missing
    timestamp or a non-positive duration are excluded, with no fallback to a rerun.
    """

    def select_run_times(log: DataFrame) -> DataFrame:
        return get_panel_runs(log).select("material_id", "unit", "st_time", "end_time")

    pairs = (
        first_row_per_group(
            union_logs(logs, select_run_times),
            ["material_id", "process", "unit"],
            ["st_time", "end_time"],
        )
        .filter("end_time > st_time")
        .withColumn("seconds", seconds_between("st_time", "end_time"))
        .join(panels.selectExpr("material_id", "mean AS shift"), "material_id")
    )
    n_stuck = F.expr(f"count_if(seconds > {STUCK_RUN_FACTOR} * median) AS n_stuck")
    return _compute_rank_correlation(
        pairs, ["process", "unit"], "seconds", n_stuck
    ).withColumnRenamed("median", "median_seconds")


def correlate_waits(waits: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of wait and lot shift per operation.

    Also returns the mean shift on each side of the median wait.
    """
    pairs = waits.filter("wait_seconds IS NOT NULL").join(
        lots.selectExpr("lot_id", "mean AS shift"), "lot_id"
    )
    correlations = _compute_rank_correlation(pairs, ["op_no"], "wait_seconds")
    return correlations.withColumnsRenamed(
        {"n": "n_lots", "median": "median_wait_seconds"}
    )


def compare_wait_bands(
    waits: DataFrame,
    lots: DataFrame,
    bands: Sequence[int] = WAIT_BANDS,
    limit: float = UPPER_LIMIT,
    capable_cpk: float = CAPABLE_CPK,
) -> DataFrame:
    """Summarise lot outcomes per operation and wait band, weighting lots equally regardless of size.

    ``n_beyond`` and ``low_share_beyond`` are cumulative over this band and all longer ones. They
    describe the lots that a wait limit of ``from_hours`` would have flagged.
    """
    outcomes = lots.select(
        "lot_id", "mean", (upper_cpk(limit) < capable_cpk).alias("is_low")
    )
    reached_bounds = [
        F.when(F.col("wait_seconds") >= hours * 3600, hours) for hours in bands
    ]
    # The window runs after aggregation, so each partition has only one row per band.
    cumulative_window = Window.partitionBy("op_no").orderBy(F.desc("from_hours"))
    return (
        waits.filter("wait_seconds IS NOT NULL")
        .join(outcomes, "lot_id")
        .groupBy("op_no", F.greatest(F.lit(0), *reached_bounds).alias("from_hours"))
        .agg(
            F.count("*").alias("n_lots"),
            F.count_if("is_low").alias("n_low"),
            F.avg("mean").alias("mean_shift"),
        )
        .withColumn("n_beyond", F.sum("n_lots").over(cumulative_window))
        .withColumn(
            "low_share_beyond",
            F.sum("n_low").over(cumulative_window) / F.col("n_beyond"),
        )
    )


def _outcome_aggs(capable_cpk: float) -> list[Column]:
    """Return aggregates for the measured and low-Cpk panel counts, and the shift's mean and sum of squared deviations."""
    return [
        F.count("mean").alias("n"),
        F.count_if(F.col("cpk") < capable_cpk).alias("n_low"),
        F.avg("mean").alias("mean"),
        F.expr("var_pop(mean) * count(mean) AS m2"),
    ]


def _welch_test_vs_rest(group_stats: DataFrame, process_stats: DataFrame) -> DataFrame:
    """Compare each group's :func:`_outcome_aggs` with the other panels in its process using Welch's t-test.

    Statistics for the other panels are derived by subtracting the group from the process totals,
    which avoids a self-join of the groups.
    """
    others_m2 = F.expr(
        "all_m2 - m2 - pow(mean - others_shift, 2) * n * n_others / all_n"
    )
    standard_error = F.expr(
        "sqrt(try_divide(m2, n * (n - 1D)) + try_divide(others_m2, n_others * (n_others - 1D)))"
    )
    return (
        lookup_join(group_stats, process_stats, ["process"], salt=False)
        .withColumn("n_others", F.expr("zeroifnull(all_n) - n"))
        .withColumn(
            "others_shift",
            F.expr(
                "all_mean + try_divide(zeroifnull(n * (all_mean - mean)), n_others)"
            ),
        )
        .withColumn(
            "others_m2",
            F.when(
                others_m2 > _CANCELLATION_TOLERANCE * F.col("all_m2"), others_m2
            ).otherwise(0.0),
        )
        .withColumn("difference", F.expr("mean - others_shift"))
        .withColumn(
            "t_value",
            F.when(
                standard_error >= _MIN_VALUE_RANGE,
                F.try_divide("difference", standard_error),
            ),
        )
        .withColumnRenamed("mean", "mean_shift")
    )


def compare_machines(
    visits: DataFrame, panels: DataFrame, capable_cpk: float = CAPABLE_CPK
) -> DataFrame:
    """Compare each machine's panels with those of the other machines in its process using Welch's t-test."""
    machine_stats = materialize(
        visits.join(panels, "material_id")
        .groupBy("process", "eqp_id")
        .agg(*_outcome_aggs(capable_cpk))
    )
    process_stats = machine_stats.groupBy("process").agg(
        F.sum("n").alias("all_n"),
        pooled_mean().alias("all_mean"),
        (F.sum("m2") + between_group_sum_of_squares()).alias("all_m2"),
    )
    return _welch_test_vs_rest(machine_stats, process_stats).selectExpr(
        "process",
        "eqp_id",
        "n AS n_panels",
        "n_low",
        "mean_shift",
        "n_others",
        "others_shift",
        "t_value",
    )


def compare_alarms(
    logs: Mapping[str, DataFrame], panels: DataFrame, capable_cpk: float = CAPABLE_CPK
) -> DataFrame:
    """Compare measured panels with and without each alarm code, per process."""
    alarm_codes = F.array_append(
        F.regexp_extract_all(F.coalesce("alarm_text", F.lit("")), F.lit(ALARM_CODE)), ""
    )
    # Every panel gets the empty code as a sentinel, so that group holds the process totals.
    alarm_stats = materialize(
        get_logged_panels(logs, "alarm_text")
        .select("process", "material_id", F.explode(alarm_codes).alias("alarm_code"))
        .distinct()
        .join(panels, "material_id", "left")
        .groupBy("process", "alarm_code")
        .agg(F.count("*").alias("n_panels"), *_outcome_aggs(capable_cpk))
    )
    process_stats = alarm_stats.filter("alarm_code = ''").selectExpr(
        "process", "n all_n", "mean all_mean", "m2 all_m2"
    )
    alarm_columns = (
        "process",
        "alarm_code",
        "n_panels",
        "n AS n_measured",
        "n_low",
        "mean_shift",
    )
    compared = _welch_test_vs_rest(
        alarm_stats.filter("alarm_code != ''"), process_stats
    )
    return compared.selectExpr(
        *alarm_columns, "n_others", "others_shift", "difference", "t_value"
    )


def sensor_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every sensor of every unit with the measured shift."""
    plant = PlantTables(spark, data_dir)
    return correlate_sensors(
        plant.logs(), compute_panel_capability(plant.gauge_files())
    )


def dwell_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate panel dwell time at each unit with the measured shift."""
    plant = PlantTables(spark, data_dir)
    return correlate_dwell_times(
        plant.logs(), compute_panel_capability(plant.gauge_files())
    )


def wait_quality_correlation(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Correlate the wait before each operation with the lot's mean shift."""
    plant = PlantTables(spark, data_dir)
    return correlate_waits(
        compute_operation_waits(plant.history(), cutoff),
        summarise_lots(plant.gauge_files()),
    )


def capability_by_wait_band(
    spark: SparkSession,
    data_dir: str,
    limit: float = UPPER_LIMIT,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Report lot outcomes by operation and wait band, to help set queue time limits."""
    plant = PlantTables(spark, data_dir)
    lots = summarise_lots(plant.gauge_files(), limit)
    return compare_wait_bands(
        compute_operation_waits(plant.history(), cutoff), lots, limit=limit
    )


def machine_commonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine with the others in its process, to find machines common to low-quality panels."""
    plant = PlantTables(spark, data_dir)
    return compare_machines(
        get_visits_with_known_machine(plant.logs()),
        compute_panel_capability(plant.gauge_files()),
    )


def alarm_quality_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report panel quality per machine alarm, to distinguish harmful alarms from noise."""
    plant = PlantTables(spark, data_dir)
    return compare_alarms(plant.logs(), compute_panel_capability(plant.gauge_files()))
