"""Shard routing and pruning for exact search over integer vectors.

Vectors are sharded by direction and norm, as in :mod:`lotlens.llm.pivot_cells`. A query searches its ``home``
shard first, and the matches there set a score threshold (``bar``). It then searches only the shards whose upper
bound reaches that threshold. Routing affects how much data is scanned, but never the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.pivot_cells import Router, partition_vectors
from lotlens.llm.vector_shards import MAX_SCORE, count_shards
from lotlens.workspace import stage

MAX_PIVOTS = 1_024

# A zero vector has no direction, so it is routed as [_EPSILON]. This value times any bigint is below 0.5.
_EPSILON = 2.0**-70


def _replace_zero_vectors(df: DataFrame) -> DataFrame:
    nonzero_embedding = F.when(
        F.exists("embedding", lambda x: x != 0),
        F.col("embedding").cast("array<double>"),
    )
    return df.withColumn(
        "embedding", nonzero_embedding.otherwise(F.array(F.lit(_EPSILON)))
    )


def _restore_integer_vectors(df: DataFrame) -> DataFrame:
    """Reverse :func:`_replace_zero_vectors`. The round trip is lossless because the components are floored doubles."""
    return df.withColumn("embedding", F.col("embedding").cast("array<bigint>"))


def shard_by_direction(
    df: DataFrame, shard_values: int, max_pivots: int = MAX_PIVOTS
) -> tuple[DataFrame, Router]:
    """Assign each integer vector a ``shard``, and return the vectors, one partition per shard, with their router.

    Shards are sized to hold ``shard_values`` components, based on the average vector length. Duplicates of a
    vector are spread across as many shards as they fill. Pivots are fitted on at most ``16 * max_pivots``
    rows, but the bounds cover all rows.
    """
    df = stage(df)
    n_rows, n_values = df.selectExpr("count(*)", "zeroifnull(sum(dimension))").first()
    rows_per_shard = max(
        -(-n_rows // count_shards(df.sparkSession, n_values, shard_values)), 1
    )
    sharded_df, router = partition_vectors(
        _replace_zero_vectors(df), rows_per_shard, max_pivots
    )
    return (
        _restore_integer_vectors(sharded_df.drop("band")).repartitionById(
            router.n_shards, "shard"
        ),
        router,
    )


def with_home_shard(queries: DataFrame, router: Router) -> DataFrame:
    """Add ``home``, a shard likely to contain good matches, to each row of ``vec_id`` and ``embedding``."""
    return _restore_integer_vectors(
        _replace_zero_vectors(queries).withColumn("home", router.home_shard())
    )


def with_candidate_shards(queries: DataFrame, router: Router) -> DataFrame:
    """Add ``shards``, the non-home shards where ``embedding`` may score at least ``bar`` (all, if ``bar`` is null)."""
    # Scores are clamped, so at the minimum score even lower products tie with the threshold and cannot be pruned.
    relaxed_threshold = F.when(F.col("bar") > -MAX_SCORE, F.col("bar") - 0.5).otherwise(
        float("-inf")
    )
    routed_df = _replace_zero_vectors(queries).withColumns(
        {"bar": relaxed_threshold, "exact_bar": F.col("bar")}
    )
    routed_df = routed_df.withColumn(
        "shards", F.array_remove(router.promising_shards(), F.col("home"))
    )
    return _restore_integer_vectors(
        routed_df.drop("bar").withColumnRenamed("exact_bar", "bar")
    )
