"""Validate lot tracking history entries and derive operation events from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.times import combine_date_and_time, is_time_of_day
from lotlens.operators.joins import lookup_join
from lotlens.operators.reshape import first_row_per_group
from lotlens.plant import COMPLETION, HISTORY_CUTOFF, START
from lotlens.sources.stages import quarantine
from lotlens.sources.tables import PlantTables
from lotlens.workspace import new_temp_path


def is_start() -> Column:
    """Return a predicate for entries that start an operation."""
    return F.col("kind") == START


def is_completion() -> Column:
    """Return a predicate for entries that complete an operation."""
    return F.col("kind") == COMPLETION


def get_events(
    history_df: DataFrame,
    cutoff: date | None = None,
    kinds: Sequence[str] = (START, COMPLETION),
) -> DataFrame:
    """Return entries of the given ``kinds`` with a valid ``event_time``, up to and including the ``cutoff`` date."""
    in_period = (
        F.col("entry_date").isNotNull()
        if cutoff is None
        else F.col("entry_date") <= cutoff
    )
    valid_df = history_df.filter(
        F.col("kind").isin(*kinds) & in_period & is_time_of_day("entry_time")
    )
    return valid_df.withColumn(
        "event_time", combine_date_and_time("entry_date", "entry_time")
    )


def get_operation_starts(
    history_df: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Return the start events that have a non-null ``op_no``."""
    return get_events(history_df, cutoff).filter(
        is_start() & F.col("op_no").isNotNull()
    )


def _timestamp_error() -> Column:
    has_valid_time = F.coalesce(is_time_of_day("entry_time"), F.lit(False))
    return F.when(F.col("entry_date").isNull(), "no_date").when(
        ~has_valid_time, "bad_time"
    )


def get_untimed_entries(history_df: DataFrame) -> DataFrame:
    """Return entries with a missing date or invalid time, adding only the rejection reason as ``status``."""
    return history_df.withColumn("status", _timestamp_error()).filter(
        "status IS NOT NULL"
    )


def validate_entries(history_df: DataFrame, cutoff: date = HISTORY_CUTOFF) -> DataFrame:
    """Return each entry's ``event_time`` and ``status``: ``ok``, or the first reason it is excluded from wait times."""
    event_keys = ["lot_id", "kind", "op_no", "event_time"]
    first_entries_df = (
        get_events(history_df, cutoff)
        .groupBy(*event_keys)
        .agg(F.min("entry_no").alias("first_entry_no"))
    )
    timestamped_df = history_df.withColumn(
        "event_time",
        F.when(
            is_time_of_day("entry_time"),
            combine_date_and_time("entry_date", "entry_time"),
        ),
    )
    status = (
        _timestamp_error()
        .when(
            F.col("kind").isNull() | ~F.col("kind").isin(START, COMPLETION),
            "other_kind",
        )
        .when(F.col("entry_date") > cutoff, "after_cutoff")
        .when(F.col("entry_no") > F.col("first_entry_no"), "repeat")
        .when(F.col("op_no").isNull(), "no_operation")
        .otherwise("ok")
    )
    return lookup_join(timestamped_df, first_entries_df, event_keys).select(
        "entry_no", "lot_id", "event_time", status.alias("status")
    )


def get_latest_starts(
    history_df: DataFrame, cutoff: date | None = HISTORY_CUTOFF
) -> DataFrame:
    """Return all start entries at each operation's latest start time, with a count of distinct earlier start times."""
    starts_df = get_operation_starts(history_df, cutoff).withColumnRenamed(
        "event_time", "start_time"
    )
    latest_df = starts_df.groupBy("lot_id", "op_no").agg(
        F.max("start_time").alias("start_time"),
        (F.count_distinct("start_time") - 1).alias("n_earlier_starts"),
    )
    return lookup_join(
        starts_df, latest_df, ["lot_id", "op_no", "start_time"], "inner"
    ).select(
        "entry_no",
        "lot_id",
        "op_no",
        "start_time",
        "process_name",
        "remark",
        "n_earlier_starts",
    )


def number_operations_by_sheet_order(
    history_df: DataFrame, cutoff: date | None = HISTORY_CUTOFF
) -> DataFrame:
    """Return one row per lot and operation, numbered by first appearance in the lot's history sheet."""
    events_df = get_events(history_df, cutoff).filter("op_no IS NOT NULL")
    first_entries_df = first_row_per_group(
        events_df,
        ["lot_id", "op_no"],
        ["entry_no", "process_name"],
        F.expr("count(*) AS n_entries"),
    )
    # Skew is not a concern for this window: even the monitor lot now has only one row per operation.
    return first_entries_df.select(
        "lot_id",
        "op_no",
        F.row_number()
        .over(Window.partitionBy("lot_id").orderBy("entry_no"))
        .alias("seen_position"),
        F.col("entry_no").alias("first_entry_no"),
        "process_name",
        "n_entries",
    )


def history_entry_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Validate each history entry for use in wait times, and quarantine those without a valid timestamp."""
    history_df = PlantTables(spark, data_dir).history()
    quarantine(
        get_untimed_entries(history_df),
        f"{output_dir or new_temp_path(spark, 'entry-check')}/rejected_entries",
    )
    return validate_entries(history_df, cutoff)


def latest_start_rows(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """List the history entries for each operation's latest start, including ties."""
    return get_latest_starts(PlantTables(spark, data_dir).history(), cutoff)


def operation_first_seen(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """List each lot's operations in order of first appearance in its history sheet."""
    return number_operations_by_sheet_order(
        PlantTables(spark, data_dir).history(), cutoff
    )
