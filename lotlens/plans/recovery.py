"""Recover missing panel IDs for log runs where the ID read failed.

A panel moves from one unit of a machine to the next within seconds. An unidentified run therefore belongs
to a panel that left another unit of that machine just before, or entered one just after, and that has no
run of its own at this unit. The ID is backfilled only if the match between run and panel is one-to-one.
"""

from collections.abc import Mapping
from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import quoted, strip_whitespace
from lotlens.functions.times import interval_literal, time_bucket
from lotlens.operators.joins import build_key_filter, lookup_join
from lotlens.plans.runs import union_logs, unit_label
from lotlens.plant import FAILED_READ
from lotlens.sources import filesystem
from lotlens.sources.stages import write_table, write_tables
from lotlens.sources.tables import PlantTables
from lotlens.workspace import new_temp_path, stage, staging_scope

# Maximum transfer time of a panel between consecutive units of a machine.
HANDOVER_WINDOW = timedelta(seconds=30)

_RUN_KEYS = ["process", "eqp_id", "unit", "st_time", "end_time"]
_VISIT_KEYS = ["process", "unit", "material_id"]
_TIME_BLOCK_KEYS = ["process", "eqp_id", "edge", "block"]


def _normalised_panel_id() -> Column:
    """Return the trimmed panel ID with ASCII letters upper-cased, or null if it is blank or the read failed."""
    panel_id = F.translate(
        strip_whitespace("material_id"), ascii_lowercase, ascii_uppercase
    )
    return F.nullif(F.nullif(panel_id, F.lit("")), F.lit(FAILED_READ))


def _select_runs(log: DataFrame) -> DataFrame:
    return log.withColumns(
        {"material_id": _normalised_panel_id(), "unit": unit_label(log)}
    ).select("material_id", *_RUN_KEYS[1:])


def _prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter ``rows`` to those whose ``keys`` appear in ``wanted``, without a shuffle. False positives are possible."""
    return rows.filter(
        build_key_filter(wanted.select(F.xxhash64(*keys).alias("key")))(
            F.xxhash64(*keys)
        )
    )


def _find_candidate_panels(
    unidentified_df: DataFrame, identified_df: DataFrame, handover: timedelta
) -> DataFrame:
    """Pair each unidentified run with the panels that left a unit of its machine just before, or entered one just after.

    The range join uses time buckets of one window length, so each window spans two adjacent buckets. A panel's
    min and max timestamps per bucket are then enough to test for overlap, regardless of how many rows it has.
    """
    window_starts = F.stack(
        F.lit(2),
        F.lit("end"),
        F.col("st_time") - interval_literal(handover),
        F.lit("start"),
        "end_time",
    )
    bucket = time_bucket("time", handover)
    windows_df = unidentified_df.select(
        "*", window_starts.alias("edge", "time")
    ).dropna(subset=["eqp_id", "time"])
    windows_df = windows_df.withColumn("block", F.explode(F.array(bucket, bucket + 1)))

    events_df = identified_df.selectExpr(
        "*", "stack(2, 'end', end_time, 'start', st_time) AS (edge, time)"
    )
    panel_ranges_df = (
        _prefilter_by_keys(
            events_df.withColumn("block", bucket), windows_df, _TIME_BLOCK_KEYS
        )
        .groupBy(*_TIME_BLOCK_KEYS, "material_id")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    overlaps_window = (F.col("last") >= F.col("time")) & (
        F.col("first") <= F.col("time") + interval_literal(handover)
    )
    return (
        windows_df.join(panel_ranges_df, _TIME_BLOCK_KEYS)
        .filter(overlaps_window)
        .select(*_RUN_KEYS, "material_id")
        .distinct()
    )


def match_unidentified_runs(
    logs: Mapping[str, DataFrame], handover: timedelta = HANDOVER_WINDOW
) -> DataFrame:
    """Return one row per distinct unidentified run with ``n_candidates``, ``status`` and any recovered panel ID.

    A candidate panel has a row on the same machine that ends within ``handover`` (a whole number of seconds)
    before the run starts or starts within ``handover`` after it ends, and has no row for the run's unit in that
    process. ``status`` is ``none`` if there are no candidates, ``recovered`` if there is exactly one and it matches
    no other unidentified run of the unit, and ``ambiguous`` otherwise. Null machines and timestamps never match,
    and recovered IDs are not used to recover others.
    """
    runs_df = union_logs(logs, _select_runs)
    unidentified_df = stage(
        runs_df.filter("material_id IS NULL").select(_RUN_KEYS).distinct()
    )
    identified_df = runs_df.dropna(subset="material_id")
    nearby_panels_df = stage(
        _find_candidate_panels(unidentified_df, identified_df, handover)
    )
    visits_df = (
        _prefilter_by_keys(identified_df, nearby_panels_df, _VISIT_KEYS)
        .select(_VISIT_KEYS)
        .distinct()
    )
    candidates_df = stage(
        lookup_join(nearby_panels_df, visits_df, _VISIT_KEYS, "left_anti", salt=False)
    )

    match_counts_df = candidates_df.groupBy(_VISIT_KEYS).agg(
        F.count("*").alias("n_claims")
    )
    run_matches_df = (
        lookup_join(candidates_df, match_counts_df, _VISIT_KEYS, "inner", salt=False)
        .groupBy(_RUN_KEYS)
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("if(sum(n_claims) = 1, max(material_id), NULL) AS material_id"),
        )
    )
    status_sql = "CASE WHEN n_candidates IS NULL THEN 'none' WHEN material_id IS NULL THEN 'ambiguous' ELSE 'recovered' END"
    joined_df = lookup_join(unidentified_df, run_matches_df, _RUN_KEYS, salt=False)
    return joined_df.selectExpr(
        *_RUN_KEYS,
        "zeroifnull(n_candidates) AS n_candidates",
        f"{status_sql} AS status",
        "material_id",
    )


def apply_recovered_ids(log: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Backfill panel IDs in ``log`` from the matches for its process. Only unidentified rows are joined."""
    recovered_df = matches_df.filter("status = 'recovered'").selectExpr(
        *_RUN_KEYS[1:], "material_id AS recovered_id"
    )
    unidentified_df = log.filter(_normalised_panel_id().isNull()).withColumn(
        "unit", unit_label(log)
    )
    repaired_df = lookup_join(unidentified_df, recovered_df, _RUN_KEYS[1:]).withColumn(
        "material_id", F.coalesce("recovered_id", "material_id")
    )
    return log.filter(_normalised_panel_id().isNotNull()).union(
        repaired_df.selectExpr(*map(quoted, log.columns))
    )


def recover_unread_panel_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handover: timedelta = HANDOVER_WINDOW,
) -> DataFrame:
    """Recover the panel IDs of unidentified runs and write repaired logs for downstream analysis.

    The logs are written to ``<output_dir>/repaired_logs``, which other jobs accept as their ``logs_folder``. The
    returned matches are saved there as ``unread_runs``, an audit trail of which IDs were inferred rather than read.
    """
    logs = PlantTables(spark, data_dir).logs()
    repaired_dir = f"{output_dir or new_temp_path(spark, 'recovery')}/repaired_logs"
    if filesystem.qualify_path(spark, repaired_dir) == filesystem.qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            "the repaired logs cannot take the place of those that they are made from"
        )
    with staging_scope(spark):
        matches_df = write_table(
            match_unidentified_runs(logs, handover), f"{repaired_dir}/unread_runs"
        )
    repaired_logs = {
        process: apply_recovered_ids(
            log, matches_df.filter(F.col("process") == process)
        )
        for process, log in logs.items()
    }
    write_tables(
        spark,
        {f"log_{process}.parquet": log for process, log in repaired_logs.items()},
        repaired_dir,
    )
    return matches_df
