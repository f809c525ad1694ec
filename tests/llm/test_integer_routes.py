"""Tests that routing never prunes a shard with a row that meets the score threshold, and that shards stay balanced."""

from collections import Counter

from pyspark.sql import functions as F

from lotlens.llm.integer_routes import (
    shard_by_direction,
    with_candidate_shards,
    with_home_shard,
)
from lotlens.llm.vector_shards import to_integer_vectors
from lotlens.operators.columns import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.vectors import (
    INT64_MAX,
    embeddings,
    index_valid_vectors,
    make_edge_case_embeddings,
    brute_force_ranking,
)


def test_edge_case_vectors_route_to_every_shard_with_a_score_at_or_above_threshold(
    spark,
):
    vectors_df = to_integer_vectors(
        embeddings(spark, make_edge_case_embeddings()), 256, "label"
    )
    valid_vectors = index_valid_vectors(make_edge_case_embeddings())
    sharded_df, router = shard_by_direction(vectors_df, shard_values=200)
    shard_by_id = dict(collect_sorted_rows(sharded_df, "vec_id", "shard"))
    assert shard_by_id.keys() == valid_vectors.keys()

    rankings = {
        vec_id: brute_force_ranking(valid_vectors, vec_id)
        for vec_id in valid_vectors
        if vec_id % 10 == 0
    }
    thresholds = [
        (vec_id, ranking[rank][1])
        for vec_id, ranking in rankings.items()
        for rank in (0, 4, 300, -1)
    ]
    thresholds = literal_table(
        spark,
        thresholds + [(vec_id, 0) for vec_id in rankings],
        "vec_id bigint, bar bigint",
    )
    routed_df = with_candidate_shards(
        with_home_shard(vectors_df, router).join(thresholds, "vec_id"), router
    )
    for vec_id, threshold, home_shard, candidate_shards in routed_df.select(
        "vec_id", "bar", "home", "shards"
    ).collect():
        assert {
            shard_by_id[neighbour_id]
            for neighbour_id, score in rankings[vec_id]
            if score >= threshold
        } <= {home_shard, *candidate_shards}
        assert home_shard not in candidate_shards


def test_splits_duplicates_with_skewed_label_and_zero_vectors_across_shards(spark):
    vector = F.expr(
        "CASE id % 3 WHEN 0 THEN array(1D, 1D) WHEN 1 THEN array(0D, 0D) ELSE array(sin(id), cos(id)) END"
    )
    embeddings_df = spark.range(9_000).select(
        F.col("id").alias("vec_id"),
        F.expr("id % 3 AS label"),
        vector.alias("embedding"),
    )
    sharded_df, router = shard_by_direction(
        to_integer_vectors(embeddings_df, 256, "label"), shard_values=600
    )
    shard_sizes = Counter(collect_sorted_rows(sharded_df, "shard"))
    assert len(shard_sizes) == router.n_shards == 30 and max(shard_sizes.values()) < 400


def test_sharding_preserves_components_at_int64_limits(spark):
    vectors_df = to_integer_vectors(
        embeddings(spark, [(1, [1e300, -1e300, 3e13], 0)]), 256
    )
    sharded_df, _ = shard_by_direction(vectors_df, shard_values=10)
    assert collect_sorted_rows(sharded_df, "embedding") == [
        ([INT64_MAX, -INT64_MAX - 1, 256 * 3 * 10**13],)
    ]
