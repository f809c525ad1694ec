"""Quality trend reports: remeasurements, lot control charts, weekly capability and gauge bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.moments import capability, pooled_mean, upper_cpk
from lotlens.functions.times import HOUR, seconds_between, time_bucket, week_start
from lotlens.operators.joins import lookup_join
from lotlens.operators.reshape import first_row_per_group
from lotlens.operators.running import (
    RunningAggregate,
    position,
    previous_row,
    add_running_aggregates,
)
from lotlens.plans.capability import (
    merge_summaries,
    summarise_files,
    summarise_lots,
    summarise_split_files,
)
from lotlens.plans.context import add_product_size
from lotlens.plant import GAUGE_FIELD, UPPER_LIMIT
from lotlens.sources.gauge_files import first_pair_value, split_files
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize

# Control chart constant d2: the expected range of two normally distributed values, in standard deviations.
MOVING_RANGE_D2 = 1.128

_TOLERANCE = 1e-9


def compare_remeasurements(files: DataFrame) -> DataFrame:
    """Compare each remeasurement of a panel with its previous measurement.

    Each panel's files are deduplicated by content hash, keeping the earliest.
    """
    summaries = summarise_files(files.withColumn("digest", F.sha2("file_bytes", 256)))
    file_means = materialize(
        summaries.select("material_id", "digest", "modified_at", "file_path", "mean")
    )
    deduplicated = first_row_per_group(
        file_means.filter("mean IS NOT NULL"),
        ["material_id", "digest"],
        ["modified_at", "file_path", "mean"],
    )
    numbered = add_running_aggregates(
        deduplicated,
        ["material_id"],
        time_bucket("modified_at", HOUR),
        ["modified_at", "file_path"],
        measurement_no=position(),
        before=previous_row("modified_at", "file_path", "mean"),
    )
    return numbered.filter("measurement_no > 1").select(
        "file_path",
        "material_id",
        "measurement_no",
        F.col("before.file_path").alias("previous_path"),
        seconds_between("before.modified_at", "modified_at").alias("gap_seconds"),
        "mean",
        F.col("before.mean").alias("previous_mean"),
        F.expr("round(mean - before.mean, 6) AS mean_change"),
    )


def build_control_chart(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Build an individuals chart of lot means per product, with control limits from the mean moving range."""
    product_keys = ["product_size"]
    order_cols = ["measured_at", "lot_id"]
    hour_bucket = time_bucket("measured_at", HOUR)
    lot_means = materialize(
        add_product_size(lots, products).selectExpr(
            "lot_id", *product_keys, "measured_at", "mean AS lot_mean"
        )
    )
    numbered = materialize(
        add_running_aggregates(
            lot_means,
            product_keys,
            hour_bucket,
            order_cols,
            lot_position=position(),
            before=previous_row(*order_cols, "lot_mean"),
        )
    )

    centre = F.avg("lot_mean")
    three_sigma = 3 * F.expr("avg(abs(lot_mean - before.lot_mean))") / MOVING_RANGE_D2
    control_limits = numbered.groupBy(*product_keys).agg(
        centre.alias("centre"),
        (centre - three_sigma).alias("lower_limit"),
        (centre + three_sigma).alias("upper_limit"),
    )

    is_above_centre = F.expr("lot_mean - centre") > _TOLERANCE
    chart_points = add_running_aggregates(
        lookup_join(numbered.drop("before"), control_limits, product_keys),
        product_keys,
        hour_bucket,
        order_cols,
        last_high=RunningAggregate(
            F.max, F.when(is_above_centre, F.col("lot_position")).otherwise(0)
        ),
        last_low=RunningAggregate(
            F.max, F.when(is_above_centre, 0).otherwise(F.col("lot_position"))
        ),
    )
    excess = F.expr("greatest(lower_limit - lot_mean, lot_mean - upper_limit, 0D)")
    return chart_points.select(
        "lot_id",
        "product_size",
        "measured_at",
        "lot_position",
        "lot_mean",
        "centre",
        "lower_limit",
        "upper_limit",
        (excess > _TOLERANCE).alias("beyond_limits"),
        F.expr("abs(last_high - last_low) AS run_length"),
    )


def compute_weekly_capability(
    files: DataFrame, products: DataFrame, weeks: int = 4, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Compute each product's capability per week (starting Monday) and over a rolling ``weeks`` calendar weeks."""
    lot_weeks = merge_summaries(
        summarise_files(files, limit),
        ["lot_id", week_start("modified_at").alias("measured_week")],
    )
    product_weeks = merge_summaries(
        add_product_size(lot_weeks, products), ["product_size", "measured_week"]
    )

    # Replicate each weekly summary into every rolling window that contains it.
    exploded_weeks = product_weeks.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    )
    current_week_stats = F.max(
        F.when(F.col("age") == 0, F.struct("n", *capability(limit)))
    ).alias("own")
    rolling_summaries = merge_summaries(
        exploded_weeks,
        ["product_size", F.expr("date_add(measured_week, 7 * age) AS week_start")],
        current_week_stats,
    )
    return rolling_summaries.filter("own IS NOT NULL").select(
        "product_size",
        "week_start",
        "own.*",
        F.col("n").alias(f"n_{weeks}w"),
        F.col("mean").alias(f"mean_{weeks}w"),
        upper_cpk(limit).alias(f"cpk_{weeks}w"),
    )


def compare_gauges(files: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each gauge's weekly ``bias``: its mean offset from the median gauge on the same products that week.

    The bias uses only the ``n_compared`` distances from known products that another identified gauge also
    measured, and is null if there are none. With only two gauges, half of their difference is attributed to each.
    """
    parsed_files = split_files(files).withColumns(
        {
            "gauge": first_pair_value(GAUGE_FIELD),
            "week_start": week_start("modified_at"),
        }
    )
    gauge_week_keys = ["week_start", "gauge"]
    product_week_keys = ["week_start", "product_size"]
    lots = merge_summaries(
        summarise_split_files(parsed_files),
        [*gauge_week_keys, "lot_id"],
        F.expr("count_if(n > 0) AS n_files"),
    )
    n_files = F.expr("sum(n_files) AS n_files")
    gauge_summaries = materialize(
        merge_summaries(
            add_product_size(lots, products),
            [*gauge_week_keys, "product_size"],
            n_files,
        )
    )
    peer_groups = gauge_summaries.dropna(subset=["gauge", "product_size"]).groupBy(
        *product_week_keys
    )
    expected_means = peer_groups.agg(
        F.expr("if(count(*) > 1, median(mean), NULL) AS expected")
    )
    return (
        lookup_join(gauge_summaries, expected_means, product_week_keys, salt=False)
        .withColumn("compared", F.expr("if(gauge IS NULL OR expected IS NULL, 0, n)"))
        .groupBy(*gauge_week_keys)
        .agg(
            n_files,
            F.expr("sum(n) AS n"),
            pooled_mean().alias("mean"),
            F.expr("sum(compared) AS n_compared"),
            F.expr(
                "try_divide(sum(compared * (mean - expected)), sum(compared)) AS bias"
            ),
        )
    )


def remeasure_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each remeasurement of a panel with its previous measurement, to monitor gauge repeatability."""
    return compare_remeasurements(PlantTables(spark, data_dir).gauge_files())


def lot_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart lot means per product, with out-of-control flags and run lengths on either side of the centre line."""
    plant = PlantTables(spark, data_dir)
    return build_control_chart(summarise_lots(plant.gauge_files()), plant.products())


def weekly_capability_trend(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Track each product's capability per week and over a rolling four-week window."""
    plant = PlantTables(spark, data_dir)
    return compute_weekly_capability(plant.gauge_files(), plant.products(), limit=limit)


def weekly_gauge_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gauges on the same products each week, to distinguish gauge drift from process drift."""
    plant = PlantTables(spark, data_dir)
    return compare_gauges(plant.gauge_files(), plant.products())
