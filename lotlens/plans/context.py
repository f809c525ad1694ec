"""Build the panel context, which joins product attributes, lot wait times and quality metrics into one row."""

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.text import quoted
from lotlens.operators.columns import conform_to_schema, count_non_null
from lotlens.operators.joins import lookup_join
from lotlens.operators.reshape import collect_pivot_values
from lotlens.plans.capability import file_capability, summarise_files, get_usable_files
from lotlens.plans.history import number_operations_by_sheet_order
from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import (
    HISTORY_CUTOFF,
    PRODUCT_ATTRIBUTES,
    STANDARD_ROUTE,
    UPPER_LIMIT,
)
from lotlens.sources.stages import write_table
from lotlens.sources.tables import PRODUCT_COLUMNS, PlantTables
from lotlens.workspace import materialize, new_temp_path, stage, run_concurrently

FILE_KEYS = ("file_path", "material_id", "lot_id")
QUALITY_METRICS = ("mean", "stddev", "cpk")

# Fallback attributes for lots that are not yet in the products table.
DEFAULT_ATTRIBUTES = {
    "product_size": "10x20",
    "sheet_size": "100x200",
    "pieces_per_panel": 100,
    "parts_per_piece": 2,
    "mounting": "top",
    "film_material": "film-a",
    "precure_recipe": "r1",
    "desmear_recipe": "r2",
    "seed_etch_recipe": "r3",
}

# Legacy reports assumed ten panels per lot.
POSITIONAL_ROWS = 10


def wait_column_name(op_no: int) -> str:
    """Return the name of the column that holds the wait time before an operation."""
    return f"wait_{op_no}"


def filter_wait_columns(columns: Iterable[str]) -> list[str]:
    """Return the wait column names in ``columns``."""
    return [name for name in columns if re.fullmatch(r"wait_-?\d+", name)]


def pivot_waits_by_lot(
    waits: DataFrame, operations: Iterable[int] | None = None
) -> DataFrame:
    """Pivot to one row per lot with a wait column for each of ``operations`` (default: all in ``waits``)."""
    if operations is None:
        waits = stage(waits.select("lot_id", "op_no", "wait_seconds"))
        operations = [
            row.op_no
            for row in collect_pivot_values(
                waits.select("op_no").distinct(), "operations"
            )
        ]
    wait_cols = [
        F.expr(
            f"max(if(op_no = {op_no}, wait_seconds, NULL)) AS {quoted(wait_column_name(op_no))}"
        )
        for op_no in operations
    ]
    return (
        waits.groupBy("lot_id").agg(*wait_cols)
        if wait_cols
        else waits.select("lot_id").distinct()
    )


def add_product_size(summaries_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_size`` to parsed or aggregated rows. It is null for lots missing from ``products``."""
    return lookup_join(
        summaries_df, products.select("lot_id", "product_size"), ["lot_id"], salt=False
    )


def join_lot_context(
    scored_files_df: DataFrame, products: DataFrame, lot_waits_df: DataFrame
) -> DataFrame:
    """Join lot attributes and wait times to every scored file, regardless of the number of files per lot."""
    lots_df = products.select("lot_id", *PRODUCT_ATTRIBUTES).join(
        lot_waits_df, "lot_id", "full"
    )
    output_cols = [
        *FILE_KEYS,
        *PRODUCT_ATTRIBUTES,
        *filter_wait_columns(lot_waits_df.columns),
        *QUALITY_METRICS,
    ]
    return lookup_join(scored_files_df, lots_df, ["lot_id"]).selectExpr(
        *map(quoted, output_cols)
    )


def build_context(
    files_df: DataFrame,
    history_df: DataFrame,
    products: DataFrame,
    limit: float = UPPER_LIMIT,
    cutoff: date | None = HISTORY_CUTOFF,
) -> DataFrame:
    """Build one context row per valid gauge file from the raw inputs."""
    scored_files_df, lot_waits_df = run_concurrently(
        files_df.sparkSession,
        lambda: materialize(file_capability(summarise_files(files_df, limit), limit)),
        lambda: pivot_waits_by_lot(compute_operation_waits(history_df, cutoff)),
    )
    return join_lot_context(scored_files_df, products, lot_waits_df)


def conform_to_standard_route(context: DataFrame) -> DataFrame:
    """Conform ``context`` to a fixed schema with the standard route's wait columns and an ``other_waits`` count."""
    standard_wait_types = dict.fromkeys(map(wait_column_name, STANDARD_ROUTE), "bigint")
    wait_cols = filter_wait_columns(context.columns)
    leading_types = {
        **dict.fromkeys(FILE_KEYS, "string"),
        **PRODUCT_COLUMNS,
        **standard_wait_types,
        "other_waits": "bigint",
    }
    trailing_types = {
        name: dtype for name, dtype in context.dtypes if name not in wait_cols
    }
    counted_df = context.withColumn(
        "other_waits",
        count_non_null(name for name in wait_cols if name not in standard_wait_types),
    )
    return conform_to_schema(counted_df, {**leading_types, **trailing_types})


def add_attributes_with_defaults(
    panels_df: DataFrame,
    products: DataFrame,
    defaults: Mapping[str, object] = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Add lot attributes to each panel, falling back to ``defaults`` only if the lot is missing from ``products``."""
    joined_df = lookup_join(
        panels_df,
        products.select("lot_id", F.struct(*defaults).alias("stored")),
        ["lot_id"],
    )
    default_struct = F.struct(*map(F.lit, defaults.values())).cast(
        joined_df.schema["stored"].dataType
    )
    filled_df = joined_df.withColumn("attributes", F.coalesce("stored", default_struct))
    return filled_df.selectExpr(
        *panels_df.columns, "attributes.*", "stored IS NULL AS is_default"
    )


def join_waits_by_position(
    files_df: DataFrame,
    history_df: DataFrame,
    rows: int = POSITIONAL_ROWS,
    cutoff: date | None = HISTORY_CUTOFF,
) -> DataFrame:
    """Join each lot's first ``rows`` operations to its files by row number.

    This reproduces legacy reports, in which panels beyond the row limit or the operation count got no waits.
    """
    lot_window = Window.partitionBy("lot_id")
    sheet_order_df = number_operations_by_sheet_order(history_df, cutoff).select(
        "lot_id", "op_no", "first_entry_no"
    )
    operations_df = (
        compute_operation_waits(history_df, cutoff)
        .join(sheet_order_df, ["lot_id", "op_no"])
        .withColumns(
            {
                "row_no": F.row_number().over(lot_window.orderBy("first_entry_no")),
                "n_waits": F.count("wait_seconds").over(lot_window),
                "total_wait_seconds": F.sum("wait_seconds").over(lot_window),
            }
        )
        .filter(F.col("row_no") <= rows)
    )
    # Spark applies this window limit in each task before the shuffle, so a large lot does not cause skew.
    first_files_df = (
        get_usable_files(files_df)
        .withColumn("row_no", F.row_number().over(lot_window.orderBy("file_path")))
        .filter(F.col("row_no") <= rows)
    )
    return operations_df.join(first_files_df, ["lot_id", "row_no"], "left").select(
        "lot_id",
        "row_no",
        "op_no",
        "file_path",
        "material_id",
        "n_waits",
        "total_wait_seconds",
    )


def panel_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = UPPER_LIMIT,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Write each measurement's product attributes, waits and quality, and return them in the standard route schema."""
    plant = PlantTables(spark, data_dir)
    context = build_context(
        plant.gauge_files(), plant.history(), plant.products(), limit, cutoff
    )
    return conform_to_standard_route(
        write_table(context, f"{output_dir or new_temp_path(spark, 'context')}/context")
    )


def default_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot attributes of each requested panel, using defaults for lots with no product record."""
    plant = PlantTables(spark, data_dir)
    return add_attributes_with_defaults(
        plant.requests().select("material_id", "lot_id").distinct(), plant.products()
    )


def positional_panel_waits(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Assign waits to panels by row position, to reconcile legacy reports with the panel context."""
    plant = PlantTables(spark, data_dir)
    return join_waits_by_position(plant.gauge_files(), plant.history(), cutoff=cutoff)
