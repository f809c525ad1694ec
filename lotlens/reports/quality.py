"""Quality reports: process capability by lot, product and recipe, and variance decomposition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.moments import (
    between_group_sum_of_squares,
    capability,
    exceeds_limit,
    pooled_summary_aggregates,
)
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranks import exact_quantiles, value_counts
from lotlens.plans.capability import (
    compute_panel_capability,
    merge_summaries,
    summarise_panels,
)
from lotlens.plans.context import add_product_size
from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import HISTORY_CUTOFF, RECIPE_FACTORS, UPPER_LIMIT
from lotlens.sources.gauge_files import explode_pairs, split_files, parse_distances
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize

# The median, the 99th percentile, and the percentile at +3 sigma of a normal distribution.
CAPABILITY_QUANTILES = {"p50": 0.5, "p99": 0.99, "p99865": 0.99865}

_MIN_SUM_OF_SQUARES = 1e-9


def _aggregate_by_lot(panels: DataFrame) -> DataFrame:
    return merge_summaries(panels, ["lot_id"], F.expr("count(*) AS n_panels"))


def roll_up_capability(
    panels: DataFrame, products: DataFrame, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Roll up panel summaries to lot, product and plant capability, with the grain given by ``level``."""
    rollup_levels = F.expr(
        "stack(3, 'lot', product_size, lot_id, 'product', product_size, NULL, 'all', NULL, NULL)"
        " AS (level, product, lot)"
    )
    lots = add_product_size(_aggregate_by_lot(panels), products).select(
        "*", rollup_levels
    )
    return merge_summaries(
        lots, ["level", "product", "lot"], F.expr("sum(n_panels) AS n_panels")
    ).select(
        "level",
        F.col("product").alias("product_size"),
        F.col("lot").alias("lot_id"),
        "n_panels",
        "n",
        "n_over",
        F.expr("1e6 * n_over / n AS over_ppm"),
        *capability(limit),
    )


def cube_capability_by_factors(
    panels: DataFrame,
    products: DataFrame,
    factors: Sequence[str] = RECIPE_FACTORS,
    limit: float = UPPER_LIMIT,
) -> DataFrame:
    """Compute capability from panel summaries for every subset of the product attributes in ``factors``.

    The output column ``factors`` is a bit string with 1 for each attribute the row is grouped by, and 0 otherwise.
    """
    lots = _aggregate_by_lot(panels).join(products.select("lot_id", *factors), "lot_id")
    grouping_mask = F.concat(
        *[(1 - F.grouping(name)).cast("string") for name in factors]
    ).alias("factors")
    cubed = lots.cube(*factors).agg(
        grouping_mask,
        F.expr("count(*) AS n_lots"),
        F.expr("sum(n_panels) AS n_panels"),
        *pooled_summary_aggregates(),
    )
    return cubed.select(
        "factors", *factors, "n_lots", "n_panels", "n", *capability(limit)
    )


def find_least_capable_panels(
    panels: DataFrame, products: DataFrame, waits: DataFrame, count: int = 10
) -> DataFrame:
    """Return each product's ``count`` panels with the lowest Cpk, joined to their lot's longest wait."""
    # Spark applies the rank limit in every task before the shuffle, so no task receives all of a product's panels.
    cpk_window = Window.partitionBy("product_size").orderBy(
        F.round("cpk", 9), "material_id"
    )
    worst_panels = (
        add_product_size(panels.filter("cpk IS NOT NULL"), products)
        .withColumn("place", F.row_number().over(cpk_window))
        .filter(F.col("place") <= count)
    )
    longest_waits = (
        waits.filter("wait_seconds IS NOT NULL")
        .groupBy("lot_id")
        .agg(
            F.expr("min_by(op_no, struct(-wait_seconds, op_no)) AS longest_wait_op"),
            F.expr("max(wait_seconds) AS longest_wait_seconds"),
        )
    )
    return worst_panels.join(longest_waits, "lot_id", "left").select(
        "product_size",
        "place",
        "material_id",
        "lot_id",
        "mean",
        "cpk",
        "longest_wait_op",
        "longest_wait_seconds",
    )


def get_points_with_product(files: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distance with its point, panel and product.

    Files are parsed first to keep their raw bytes out of the join.
    """
    pairs = explode_pairs(split_files(files)).filter("distance IS NOT NULL")
    return add_product_size(pairs, products).select(
        "product_size", "point_name", "material_id", "distance"
    )


def profile_points(
    files: DataFrame, products: DataFrame, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Compute distance statistics, including the exact median, per product and measuring point."""
    point_keys = ["product_size", "point_name"]
    measurements = materialize(get_points_with_product(files, products))
    panel_counts = measurements.groupBy(*point_keys).agg(
        F.count_distinct("material_id").alias("n_panels")
    )

    distance_counts = materialize(value_counts(measurements, point_keys, "distance"))
    mean = F.expr("sum(distance * copies) / sum(copies)")
    profile = distance_counts.groupBy(*point_keys).agg(
        F.sum("copies").alias("n"),
        F.sum(
            F.when(exceeds_limit(F.col("distance"), limit), F.col("copies")).otherwise(
                0
            )
        ).alias("n_over"),
        mean.alias("mean"),
        F.max("distance").alias("max_distance"),
    )
    medians = exact_quantiles(distance_counts, point_keys, "distance", {"median": 0.5})
    product_means = distance_counts.groupBy("product_size").agg(
        mean.alias("product_mean")
    )
    for stats, join_keys in (
        (panel_counts, point_keys),
        (medians, point_keys),
        (product_means, ["product_size"]),
    ):
        profile = lookup_join(profile, stats, join_keys, salt=False)
    relative_mean = F.try_divide("mean", "product_mean").alias("relative_mean")
    return profile.select(
        *point_keys,
        "n",
        "n_panels",
        "n_over",
        "mean",
        "median",
        "max_distance",
        relative_mean,
    )


def decompose_variance(panels: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's between-lot, between-panel and within-panel sums of squares from panel summaries."""
    lots = merge_summaries(
        panels,
        ["lot_id"],
        F.expr("count(*) AS n_panels"),
        between_group_sum_of_squares().alias("ss_panels"),
        F.expr("sum(m2) AS ss_within"),
    )
    product_totals = merge_summaries(
        add_product_size(lots, products),
        ["product_size"],
        F.expr("count(*) AS n_lots"),
        between_group_sum_of_squares().alias("ss_lots"),
        *[F.sum(name).alias(name) for name in ("n_panels", "ss_panels", "ss_within")],
    )
    components = [
        F.when(F.col(name) < _MIN_SUM_OF_SQUARES, 0.0)
        .otherwise(F.col(name))
        .alias(name)
        for name in ("ss_lots", "ss_panels", "ss_within")
    ]
    return (
        product_totals.select("product_size", "n_lots", "n_panels", "n", *components)
        .withColumn("ss_total", F.expr("ss_lots + ss_panels + ss_within"))
        .withColumn("lot_share", F.try_divide("ss_lots", "ss_total"))
    )


def estimate_percentile_capability(
    files: DataFrame,
    products: DataFrame,
    limit: float = UPPER_LIMIT,
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate each product's Cpk from approximate quantiles with a rank error of at most ``n / accuracy``."""
    file_distances = add_product_size(
        parse_distances(split_files(files)).select("lot_id", "distances"), products
    )
    quantiles = F.percentile_approx(
        "distance", list(CAPABILITY_QUANTILES.values()), accuracy
    )
    return (
        file_distances.selectExpr(
            "product_size", "explode_outer(distances) AS distance"
        )
        .filter("distance IS NOT NULL")
        .groupBy("product_size")
        .agg(
            F.count("*").alias("n"),
            *[quantiles[i].alias(name) for i, name in enumerate(CAPABILITY_QUANTILES)],
        )
        .withColumn(
            "percentile_cpk",
            F.try_divide(limit - F.col("p50"), F.col("p99865") - F.col("p50")),
        )
    )


def capability_rollup(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Report capability and the share of points over the limit per lot, per product and for the plant."""
    plant = PlantTables(spark, data_dir)
    return roll_up_capability(
        summarise_panels(plant.gauge_files(), limit), plant.products(), limit
    )


def capability_by_recipe(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Compare capability across film materials and recipes, individually and in every combination."""
    plant = PlantTables(spark, data_dir)
    return cube_capability_by_factors(
        summarise_panels(plant.gauge_files(), limit), plant.products(), limit=limit
    )


def worst_panels_per_product(
    spark: SparkSession,
    data_dir: str,
    limit: float = UPPER_LIMIT,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """List each product's ten least capable panels, with the longest wait of their lot."""
    plant = PlantTables(spark, data_dir)
    panels = compute_panel_capability(plant.gauge_files(), limit)
    return find_least_capable_panels(
        panels, plant.products(), compute_operation_waits(plant.history(), cutoff)
    )


def point_shift_profile(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Show which measuring points shift most, to distinguish edge effects from whole-panel misalignment."""
    plant = PlantTables(spark, data_dir)
    return profile_points(plant.gauge_files(), plant.products(), limit)


def shift_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's variance into between-lot, between-panel and within-panel components."""
    plant = PlantTables(spark, data_dir)
    return decompose_variance(summarise_panels(plant.gauge_files()), plant.products())


def approx_percentile_capability(
    spark: SparkSession, data_dir: str, limit: float = UPPER_LIMIT
) -> DataFrame:
    """Estimate each product's capability from percentiles, for shifts that are not normally distributed."""
    plant = PlantTables(spark, data_dir)
    return estimate_percentile_capability(plant.gauge_files(), plant.products(), limit)
