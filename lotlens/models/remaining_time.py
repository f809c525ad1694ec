"""Estimate a lot's remaining cycle time by modelling the route as a Markov chain with rework loops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.times import day_of, whole_seconds_between
from lotlens.operators.joins import lookup_join
from lotlens.operators.linear import solve
from lotlens.operators.running import previous_row, add_running_aggregates
from lotlens.plans.history import get_operation_starts
from lotlens.plant import LAST_OPERATION
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize


def count_transitions(
    history_df: DataFrame, last_operation: int = LAST_OPERATION
) -> DataFrame:
    """Aggregate transitions between consecutive operation starts by ``origin`` and ``destination``.

    Only lots that reached ``last_operation`` are included. A lot's first start has a null origin.
    """
    starts_df = (
        get_operation_starts(history_df)
        .select("lot_id", "op_no", "event_time")
        .distinct()
    )
    end_times_df = (
        starts_df.filter(F.col("op_no") == last_operation)
        .groupBy("lot_id")
        .agg(F.min("event_time").alias("ended"))
    )
    route_starts_df = lookup_join(starts_df, end_times_df, ["lot_id"], "inner").filter(
        f"event_time < ended OR (event_time = ended AND op_no <= {last_operation})"
    )
    order_by = ["event_time", "op_no"]
    return (
        add_running_aggregates(
            route_starts_df,
            ["lot_id"],
            day_of("event_time"),
            order_by,
            before=previous_row(*order_by),
        )
        .groupBy(
            F.col("before.op_no").alias("origin"), F.col("op_no").alias("destination")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(whole_seconds_between("before.event_time", "event_time")).alias(
                "seconds"
            ),
        )
    )


def estimate_remaining_time(
    history_df: DataFrame, last_operation: int = LAST_OPERATION
) -> DataFrame:
    """Return the expected seconds and steps from the start of each operation to the start of ``last_operation``.

    Each value is the mean, over the operation's outgoing transitions, of the transition's cost plus
    the expected value at its destination. These equations are solved as one linear system.
    """
    transitions_df = materialize(count_transitions(history_df, last_operation))
    outgoing_df = transitions_df.selectExpr("origin", "n", "seconds").union(
        transitions_df.selectExpr("destination", "0", "0")
    )
    operations_df = materialize(
        outgoing_df.filter("origin IS NOT NULL")
        .groupBy("origin")
        .agg(F.sum("n").alias("n_moves"), F.sum("seconds").alias("total_seconds"))
        .selectExpr("*", "string(origin) AS unknown")
    )
    identity_df = operations_df.selectExpr(
        "unknown AS equation", "unknown", "1D AS coefficient"
    )
    transition_terms_df = transitions_df.join(operations_df, "origin").selectExpr(
        "unknown", "string(destination)", "-n / n_moves"
    )
    step_costs_df = operations_df.selectExpr(
        "unknown",
        "zeroifnull(try_divide(total_seconds, n_moves)) AS remaining_seconds",
        "if(n_moves > 0, 1D, 0D) AS remaining_steps",
    )
    solution_df = solve(identity_df.union(transition_terms_df), step_costs_df)
    return operations_df.join(solution_df, "unknown").selectExpr(
        "origin AS op_no", "n_moves", "remaining_seconds", "remaining_steps"
    )


def remaining_time_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a lot's remaining time and steps from each operation, accounting for rework loops."""
    return estimate_remaining_time(PlantTables(spark, data_dir).history())
