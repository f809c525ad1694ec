"""Shared equipment log transformations: clean readings, normalise identifiers and select first runs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.text import quoted, to_sql_literal, strip_whitespace
from lotlens.operators.columns import conform_to_schema, union_tables
from lotlens.operators.joins import find_hot_key_hashes, left_join_suffixed
from lotlens.operators.reshape import first_row_per_group
from lotlens.plant import BOOKKEEPING_COLUMNS, SENSORS
from lotlens.sources.tables import LOG_COLUMNS, PlantTables

SENSOR_COLUMNS = dict.fromkeys(SENSORS, "double")
RUN_HEADER = {
    name: LOG_COLUMNS[name] for name in ("measured_dt", "st_time", "end_time", "eqp_id")
}
RUN_ORDER = ("st_time", "end_time", "measured_dt", "eqp_id")
# Ids share a common prefix, so sorting by a hash first resolves far more comparisons early.
PANEL_KEY = ["_panel_hash", "material_id"]

_IDENTITY_COLUMNS = ("material_id", "unit", "unit_name", "log_num")


def get_sensor_columns(log: DataFrame) -> list[str]:
    """Return the names of the sensor columns, i.e. all columns of type double."""
    return [name for name, dtype in log.dtypes if dtype == "double"]


def get_value_columns(log: DataFrame) -> list[str]:
    """Return the names of all columns except the identity, run header and bookkeeping columns."""
    return [
        name
        for name in log.columns
        if name not in (*_IDENTITY_COLUMNS, *RUN_HEADER, *BOOKKEEPING_COLUMNS)
    ]


def nullify_non_finite_readings(log: DataFrame) -> DataFrame:
    """Replace NaN and infinite sensor values with null."""
    sensors = set(map(quoted, get_sensor_columns(log)))
    return log.selectExpr(
        *[
            (
                f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
                if name in sensors
                else name
            )
            for name in map(quoted, log.columns)
        ]
    )


def deduplicate_runs(log: DataFrame) -> DataFrame:
    """Replace non-finite readings with null, then drop duplicate rows resent by a logger."""
    return nullify_non_finite_readings(log).distinct()


def unit_label(log: DataFrame) -> Column:
    """Build a label such as ``ETCH_2`` from ``unit_name`` and, if present, ``log_num``; nulls become ``nan``."""
    parts = [
        f"coalesce(string({name}), 'nan')"
        for name in ("unit_name", "log_num")
        if name in log.columns
    ]
    return F.expr(f"concat_ws('_', {', '.join(parts)})")


def normalise_identifiers(log: DataFrame) -> DataFrame:
    """Add the ``unit`` column and trim ``material_id``, replacing blank ids with null."""
    return log.withColumns(
        {
            "material_id": F.nullif(strip_whitespace("material_id"), F.lit("")),
            "unit": unit_label(log),
        }
    )


def get_panel_runs(log: DataFrame) -> DataFrame:
    """Return the rows that have a panel id, with ``material_id`` trimmed and ``unit`` added."""
    labelled = log.withColumns(
        {"material_id": strip_whitespace("material_id"), "unit": unit_label(log)}
    )
    return labelled.filter("material_id != ''")


def first_runs(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the earliest run per panel and unit, plus ``aggregates`` over all runs in that group.

    Ties are broken by the other timestamps, the machine and then the recorded values, so the result
    is independent of row order. The whole row is selected; values from different runs are never mixed.
    """
    value_columns = get_value_columns(log)
    earliest = first_row_per_group(
        get_panel_runs(nullify_non_finite_readings(log)),
        ["material_id", "unit"],
        [*RUN_ORDER, *value_columns],
        *aggregates,
    )
    run_columns = ["material_id", "unit", *RUN_HEADER, *value_columns]
    return earliest.selectExpr(
        *map(
            quoted,
            run_columns
            + [name for name in earliest.columns if name not in run_columns],
        )
    )


def add_panel_hash(df: DataFrame) -> DataFrame:
    """Add the hash of ``material_id`` used as the first column of ``PANEL_KEY``."""
    return df.withColumn("_panel_hash", F.xxhash64("material_id"))


def get_first_runs_by_panel(log: DataFrame) -> DataFrame:
    """Return :func:`first_runs` partitioned and sorted by ``PANEL_KEY``.

    Grouping or joining on that key needs no further shuffle or sort. To avoid skew, an extra pass
    detects hot ids, which are reduced to their first runs before repartitioning.
    """
    sort_columns = list(map(quoted, [*RUN_ORDER, *get_value_columns(log)]))
    run_columns = ["material_id", "unit", *sort_columns]
    hot_hashes = find_hot_key_hashes(log, ["material_id"])
    is_hot = F.xxhash64("material_id").isin(hot_hashes)
    runs = get_panel_runs(nullify_non_finite_readings(log.filter(~is_hot))).selectExpr(
        *run_columns
    )
    if hot_hashes:
        runs = runs.union(first_runs(log.filter(is_hot)).selectExpr(*run_columns))
    row_number = F.row_number().over(
        Window.partitionBy(*PANEL_KEY, "unit").orderBy(
            *map(F.asc_nulls_last, sort_columns)
        )
    )
    return (
        add_panel_hash(runs)
        .repartition(*PANEL_KEY)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def unpivot_readings(
    runs: DataFrame, sensors: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``sensors`` into ``sensor`` and ``reading`` columns, keeping ``id_columns`` and dropping null readings."""
    stack_args = (
        ", ".join(f"{to_sql_literal(name)}, double({quoted(name)})" for name in sensors)
        or "string(NULL), double(NULL)"
    )
    stack_expr = f"stack({max(len(sensors), 1)}, {stack_args}) AS (sensor, reading)"
    return runs.selectExpr(*id_columns, stack_expr).filter("reading IS NOT NULL")


def union_logs(
    logs: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each log under its own schema, then union the results with a ``process`` column."""
    return union_tables({process: transform(log) for process, log in logs.items()})


def get_logged_panels(logs: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Return ``process``, the trimmed ``material_id`` and ``columns`` for all log rows that have a panel id."""
    combined = union_logs(logs, lambda log: log.selectExpr("material_id", *columns))
    return combined.withColumn("material_id", strip_whitespace("material_id")).filter(
        "material_id != ''"
    )


def first_run_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest run and the run count per process, panel and unit."""
    logs = PlantTables(spark, data_dir).logs()
    earliest = union_logs(
        logs,
        lambda log: first_runs(deduplicate_runs(log), F.expr("count(*) AS n_runs")),
    )
    key_schema = dict.fromkeys(("process", "material_id", "unit"), "string")
    return conform_to_schema(
        earliest,
        {
            **key_schema,
            **RUN_HEADER,
            **SENSOR_COLUMNS,
            "alarm_text": "string",
            "n_runs": "bigint",
        },
    )


def join_press_to_vacuum_runs(
    lamination: DataFrame, vacuum_unit: str = "VAC_1", press_unit: str = "PRESS_1"
) -> DataFrame:
    """Left join each panel's first run at ``vacuum_unit`` to all of its runs at ``press_unit``."""
    shared_columns = ("material_id", "eqp_id", "st_time", "temp_c")
    unit = unit_label(lamination)
    first_vacuum_runs = first_runs(lamination.filter(unit == vacuum_unit)).select(
        *shared_columns, "vacuum_hpa"
    )
    press_runs = get_panel_runs(
        deduplicate_runs(lamination.filter(unit == press_unit))
    ).select(*shared_columns, "press_mpa")
    return left_join_suffixed(
        first_vacuum_runs, press_runs, ["material_id"], f"_{press_unit.lower()}"
    )


def unit_suffixed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each panel's first vacuum run to its press runs, suffixing only colliding column names."""
    return join_press_to_vacuum_runs(PlantTables(spark, data_dir).log("lamination"))
