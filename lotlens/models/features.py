"""Panel features for the models: sensor readings, machines, and the lot's wait times and product attributes."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotlens.functions.text import folded, quoted
from lotlens.operators.columns import union_tables
from lotlens.operators.joins import lookup_join
from lotlens.plans.context import filter_wait_columns, pivot_waits_by_lot
from lotlens.plans.runs import (
    PANEL_KEY,
    first_runs,
    get_first_runs_by_panel,
    unpivot_readings,
    get_sensor_columns,
    add_panel_hash,
)
from lotlens.plans.waits import compute_operation_waits
from lotlens.plant import HISTORY_CUTOFF, RECIPE_FACTORS, RECIPE_PROCESSES
from lotlens.workspace import map_concurrently

CATEGORY_ATTRIBUTES = ("product_size", "sheet_size", *RECIPE_FACTORS)

_MIN_VALUE_RANGE = 1e-9


class PanelFeatures(NamedTuple):
    """A DataFrame with one row per panel, and its feature column names by type. All features are nullable."""

    rows: DataFrame
    sensors: list[str]
    waits: list[str]
    machines: list[str]
    attributes: list[str]


class ProcessSetting(NamedTuple):
    """An adjustable process parameter: a sensor on one unit, scoped to a recipe where set points vary by recipe."""

    process: str
    unit: str
    sensor: str
    recipe: str | None


def get_sensor_column_map(logs: Mapping[str, DataFrame]) -> dict[str, tuple[str, str]]:
    """Map each sensor column added by :func:`add_sensor_features` to its process and sensor."""
    return {
        f"{process}_{sensor}": (process, sensor)
        for process, log in logs.items()
        for sensor in get_sensor_columns(log)
    }


def add_sensor_features(panels: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Add each sensor's mean over the panel's first runs, and a machine per process. Expects one row per panel."""

    def aggregate_by_panel(process: str) -> DataFrame:
        mean_exprs = [
            f"avg({quoted(sensor)}) AS {quoted(f'{process}_{sensor}')}"
            for sensor in get_sensor_columns(logs[process])
        ]
        machine_expr = f"min(eqp_id) AS {quoted(f'{process}_machine')}"
        return (
            get_first_runs_by_panel(logs[process])
            .groupBy(*PANEL_KEY)
            .agg(*map(F.expr, [*mean_exprs, machine_expr]))
        )

    panels = add_panel_hash(panels)
    for summary_df in map_concurrently(
        panels.sparkSession, aggregate_by_panel, logs
    ).values():
        # Every side is already partitioned and sorted by panel, so the sort-merge join needs no extra shuffle.
        panels = panels.join(summary_df.hint("merge"), PANEL_KEY, "left")
    return panels.drop("_panel_hash")


def normalise_attributes(products: DataFrame) -> DataFrame:
    """Return each lot's categorical attributes, normalised so that manually entered variants of a value match."""
    return products.select(
        "lot_id", *[folded(name).alias(name) for name in CATEGORY_ATTRIBUTES]
    )


def add_settings_map(panels: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``settings`` map from JSON-encoded :class:`ProcessSetting` to first-run reading. Expects one row per panel."""

    def get_process_readings(process: str) -> DataFrame:
        log = logs[process]
        has_recipes = process in RECIPE_PROCESSES and "recipe_code" in log.columns
        runs = first_runs(
            log.withColumn(
                "recipe", F.expr("recipe_code" if has_recipes else "string(NULL)")
            )
        )
        runs = runs.filter("recipe IS NOT NULL") if has_recipes else runs
        return unpivot_readings(
            runs, get_sensor_columns(log), "material_id", "unit", "recipe"
        )

    map_entry = F.struct(F.to_json(F.array(*ProcessSetting._fields)), "reading")
    readings_df = union_tables(
        {process: get_process_readings(process) for process in logs}
    )
    settings_df = readings_df.groupBy("material_id").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("settings")
    )
    return panels.join(settings_df, "material_id", "left")


def add_lot_features(
    panels: DataFrame, history: DataFrame, products: DataFrame, cutoff: date | None
) -> DataFrame:
    """Add the lot's attributes and its wait time before each operation in ``history``."""
    lots_df = normalise_attributes(products).join(
        pivot_waits_by_lot(compute_operation_waits(history, cutoff)), "lot_id", "full"
    )
    return lookup_join(panels, lots_df, ["lot_id"], salt=False)


def build_panel_features(
    panels: DataFrame,
    logs: Mapping[str, DataFrame],
    history: DataFrame,
    products: DataFrame,
    cutoff: date | None = HISTORY_CUTOFF,
) -> PanelFeatures:
    """Join features to ``panels`` on ``material_id`` and ``lot_id``. Uses no fitted values or gauge measurements."""
    features_df = add_lot_features(
        add_sensor_features(panels, logs), history, products, cutoff
    )
    return PanelFeatures(
        rows=features_df,
        sensors=list(get_sensor_column_map(logs)),
        waits=filter_wait_columns(features_df.columns),
        machines=[f"{process}_machine" for process in logs],
        attributes=list(CATEGORY_ATTRIBUTES),
    )


def describe_non_constant_columns(
    df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, Row]:
    """Return the count ``n``, ``mean`` and sample ``stddev`` of ``numeric_cols``, skipping empty and constant ones."""
    if not numeric_cols:
        return {}
    stats_df = (
        unpivot_readings(df, numeric_cols)
        .groupBy("sensor")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(reading) AS mean"),
            F.expr("stddev_samp(reading) AS stddev"),
            F.expr("max(reading) - min(reading) AS span"),
        )
    )
    column_stats = {
        row.sensor: row for row in stats_df.collect() if row.span > _MIN_VALUE_RANGE
    }
    return {name: column_stats[name] for name in numeric_cols if name in column_stats}
