"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from lotlens.catalog import JOBS
from lotlens.models.features import add_sensor_features
from lotlens.operators.joins import join_wide_tables, lookup_join
from lotlens.plans.capability import summarise_files
from lotlens.reports.quality import (
    estimate_percentile_capability,
    get_points_with_product,
)
from lotlens.sources.tables import PlantTables


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_steps(monkeypatch):
    """Return a spy that records the DataFrames a module materialises, since the final plan omits their plans."""

    def spy_on(module, name="materialize"):
        captured_dfs = []
        original_fn = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df: captured_dfs.append(df.select("*")) or original_fn(df),
        )
        return captured_dfs

    return spy_on


@pytest.mark.parametrize(
    "name",
    [
        "queue_times",
        "log_history_reconcile",
        "sensor_excursions",
        "machine_daily_utilisation",
        "lot_cycle_times",
    ],
)
def test_time_ordered_jobs_avoid_cross_joins_single_partitions_broadcasts_and_udfs(
    spark, small_dir, plan_of, name
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Broadcast|Python",
        plan_of(JOBS[name](spark, small_dir)),
    )


def test_queue_times_pushes_down_filters_and_prunes_remark_column(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["queue_times"](spark, small_dir))
    assert (
        "In(kind, [COMP,OPST])" in plan
        and "LessThanOrEqual(entry_date,2024-01-25)" in plan
    )
    assert "remark" not in plan and "Join" not in plan


def test_files_are_split_and_parsed_once_without_a_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        summarise_files(
            spark.read.parquet(f"{small_dir}/measurement_files.parquet")
        ).filter("n > 1")
    )
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("RLIKE"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "report", [get_points_with_product, estimate_percentile_capability]
)
def test_file_bytes_are_parsed_before_any_shuffle(spark, small_dir, plan_of, report):
    files = spark.read.parquet(f"{small_dir}/measurement_files.parquet")
    plan = plan_of(report(files, PlantTables(spark, small_dir).products()))
    assert (
        "Join" in plan
        and "Exchange"
        not in plan.partition("ArrowEvalPython")[2].partition("FileScan")[0]
    )


@pytest.mark.parametrize(
    "threshold, is_salted",
    [("-1", True), ("100", True), ("64k", True), ("10485760b", False), ("1GB", False)],
)
def test_hot_key_is_salted_only_when_lookup_table_is_too_large_to_broadcast(
    spark, configure, plan_of, threshold, is_salted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    joined = lookup_join(
        spark.range(5_000).selectExpr("id div 4000 AS id"), spark.range(50_000), ["id"]
    )
    assert ("_salt" in plan_of(joined), "Broadcast" in plan_of(joined)) == (
        is_salted,
        not is_salted,
    )


def test_join_wide_tables_shuffles_each_table_once(spark, small_dir, plan_of):
    plant = PlantTables(spark, small_dir)
    plans = [
        plan_of(
            join_wide_tables(
                plant.requests(),
                {f"_{i}": plant.products() for i in range(n_tables)},
                "lot_id",
            )
        )
        for n_tables in (2, 7)
    ]
    assert plans[1].count("Exchange") - plans[0].count("Exchange") == 5


@pytest.mark.parametrize(
    "name, cut",
    [
        ("worst_panels_per_product", "WindowGroupLimit.*Partial"),
        ("positional_panel_waits", "WindowGroupLimit.*Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name, cut):
    assert re.search(cut, plan_of(JOBS[name](spark, small_dir)))


def test_readings_are_exploded_only_after_single_shuffle(spark, small_dir, plan_of):
    plan = plan_of(JOBS["sensor_excursions"](spark, small_dir))
    *after_shuffle, before_shuffle = plan.partition("FileScan")[0].split("Exchange")
    assert [part.count("Generate") for part in after_shuffle] == [
        2
    ] and "posexplode" not in before_shuffle


def test_sensor_features_shuffle_and_sort_log_once(spark, small_dir, plan_of):
    plant = PlantTables(spark, small_dir)
    plan = plan_of(add_sensor_features(plant.requests(), {"strip": plant.log("strip")}))
    # The second shuffle and sort come from the panels side of the join.
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)
