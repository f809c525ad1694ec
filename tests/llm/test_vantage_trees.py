"""Test vantage-point tree search against brute-force k-nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import vantage_trees, vector_shards
from lotlens.llm.frames import read_table
from lotlens.llm.queries import embedding_neighbours
from lotlens.llm.vantage_trees import VantageIndex, build_index, nearest_neighbours
from lotlens.operators.columns import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, k=20):
    neighbours = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(set(actual) & {(row[0], row[2]) for row in expected}) / len(expected)


def test_unrelaxed_search_is_exact_with_ties_varying_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(900, 4)) * rng.lognormal(size=(900, 1))).astype(
        np.float32
    )
    vectors[300:600] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [np.nan] * 4,
        [np.inf, 1.0, 1.0, 1.0],
        [9.0, 9.0],
    ]
    rows = [*enumerate(vectors.tolist()), (20, vectors[20].tolist()), (None, [9.0] * 4)]
    df = with_conflicting_columns(
        literal_table(
            spark,
            [*rows, *zip(range(1_000, 2_000, 20), invalid_vectors)],
            VECTOR_SCHEMA,
        )
    )
    index = build_index(df, shard_rows=400, leaf_rows=8)
    actual = nearest_neighbours(
        index, df.where("vec_id % 20 = 0"), relax=1, block_rows=30
    )
    assert collect_sorted_rows(actual) == brute_force_knn(vectors)


@pytest.mark.parametrize("n_rows", [200, 0])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, n_rows):
    vectors = np.random.default_rng(1).normal(size=(n_rows, 4)).astype(np.float32)
    df = literal_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    path = str(tmp_path / "index")
    build_index(df, shard_rows=60, leaf_rows=8).write(path)
    actual = nearest_neighbours(
        VantageIndex.read(spark, path), df.where("vec_id % 20 = 0"), relax=1
    )
    assert collect_sorted_rows(actual) == brute_force_knn(vectors)


def test_recall_on_sample_data(spark, large_dir):
    vectors = np.stack(
        read_table(spark, large_dir, "embeddings")
        .orderBy("vec_id")
        .toPandas()
        .embedding
    )
    assert (
        recall(
            collect_sorted_rows(
                embedding_neighbours(spark, large_dir), "query_id", "vec_id"
            ),
            brute_force_knn(vectors),
        )
        >= 0.95
    )


@pytest.mark.parametrize("stretches", [[2], [3], [3, 5, 10]])
def test_default_search_misses_no_neighbours_with_high_norm_outliers(
    spark, tmp_path, stretches
):
    vectors = np.random.default_rng(2).normal(size=(2_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for vec_id, scale in enumerate(stretches, 1):
        vectors[vec_id] *= scale
    literal_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(
        embedding_neighbours(spark, str(tmp_path))
    ) == brute_force_knn(vectors)


def test_queries_on_clustered_vectors_visit_few_shards_despite_high_norm_outlier(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    visit_counts = []
    visit_shards = vector_shards.visit_shards
    vectors = rng.normal(size=(50, 64))[rng.integers(50, size=6_000)] + rng.normal(
        0, 0.2, (6_000, 64)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors[1] *= 3
    df = literal_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    monkeypatch.setattr(
        vector_shards,
        "visit_shards",
        lambda *args: visit_counts.append(args[1].count()) or visit_shards(*args),
    )
    index = build_index(df, shard_rows=300)
    assert collect_sorted_rows(
        nearest_neighbours(index, df.where("vec_id % 20 = 0"))
    ) == brute_force_knn(vectors)
    assert index.router.n_shards == 20 and sum(visit_counts) < 300 * 20 / 8


def test_relaxation_trades_recall_for_fewer_leaf_scans(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(6_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": list(vectors),
            "bar": [-np.inf] * len(vectors),
        }
    )
    tree = vantage_trees._build_tree(rows, 32)
    scan = vantage_trees._TreeSearch._scan
    visit_counts = []
    metrics = {}
    monkeypatch.setattr(
        vantage_trees._TreeSearch,
        "_scan",
        lambda *args: visit_counts.append(len(args[2])) or scan(*args),
    )
    for relax in (1, 2):
        visit_counts.clear()
        actual = vantage_trees._search_tree(tree, rows[::20], 20, relax).to_pydict()
        metrics[relax] = (
            recall(zip(actual["query_id"], actual["vec_id"]), brute_force_knn(vectors)),
            sum(visit_counts) / 300 / 256,
        )
    assert metrics[1][0] == 1 and metrics[2][0] >= 0.9
    assert metrics[1][1] < 0.5 and metrics[2][1] < metrics[1][1] / 2


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(0, [1.0]), (1, [-2.0])], [(0, 1, 1, -2.0), (1, 1, 0, -2.0)]),
    ],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    df = literal_table(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(nearest_neighbours(build_index(df), df)) == expected
