"""Small embedding datasets and a pure-Python reference implementation of their integer similarity scores."""

import math
import random

from pyspark.sql.classic.dataframe import DataFrame

from lotlens.operators.columns import literal_table
from tests.llm.corpus import with_conflicting_columns

INT64_MAX = 2**63 - 1


def embeddings(spark, rows):
    """Build an embeddings DataFrame from (id, vector, label) rows."""
    return with_conflicting_columns(
        literal_table(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )


def make_edge_case_embeddings(n_rows=600):
    """Generate low-precision vectors with frequent score ties, a third of them same-label duplicates, plus edge cases."""
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-40, 40) / 700 for _ in range(5)], rng.randrange(6))
        for n in range(-50, n_rows)
    ]
    rows = [
        (n, rows[0][1], 1) if n % 3 == 0 else (n, vector, label)
        for n, vector, label in rows
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [math.nan] * 5,
        [-math.inf],
        [0.05],
        [0.01] * 3_000,
        [1e7] * 5,
    ]
    edge_cases += [[-3e15, 3e15], [-2e15, 2e15], [3e15, -3e15]]
    rows += [
        (1_000 + 10 * index, vector, index % 2)
        for index, vector in enumerate(edge_cases)
    ]
    return [
        *rows,
        rows[60],
        (10, [9.0] * 5, 2),
        (None, [9.0] * 5, 1),
        (2_000, [0.1] * 5, None),
        (2_010, [0.1] * 5, 77),
    ]


def make_clustered_embeddings(n_rows=2_000, n_clusters=40):
    """Generate tight clusters that each mix three labels, plus an outlier with 10x the norm and a zero vector."""
    rng = random.Random(1)
    centroids = [[rng.gauss(0, 0.2) for _ in range(24)] for _ in range(n_clusters)]

    def sample_near(centroid):
        scale = rng.uniform(0.85, 1.15)
        return [scale * (x + rng.gauss(0, 0.01)) for x in centroid]

    rows = [
        (n, sample_near(rng.choice(centroids)), rng.randrange(3)) for n in range(n_rows)
    ]
    return [*rows, (-1, [10 * x for x in centroids[0]], 0), (-2, [0.0] * 24, 1)]


def spy_on_search_passes(monkeypatch):
    """Return a list that records the ``visitor`` rows and shard count of each subsequent search pass."""
    passes = []
    original_repartition = DataFrame.repartitionById

    def repartition_spy(df, n_shards, shard_id):
        if "visitor" in df.columns:
            passes.append(
                (df.filter("visitor IS NOT NULL").select("visitor.*"), n_shards)
            )
        return original_repartition(df, n_shards, shard_id)

    monkeypatch.setattr(DataFrame, "repartitionById", repartition_spy)
    return passes


def index_valid_vectors(rows):
    """Map the id of each valid row to a tuple of its quantized vector and remaining fields."""
    valid_rows = [
        row
        for row in rows
        if None not in row and None not in row[1] and all(map(math.isfinite, row[1]))
    ]
    return {
        vec_id: ([math.floor(256 * x) for x in vector], *rest)
        for vec_id, vector, *rest in sorted(valid_rows, reverse=True)
    }


def brute_force_ranking(rows_by_id, query_id):
    """Return (id, dot product) for every row except the query, by descending score and then id."""
    query = rows_by_id[query_id][0]
    scores = {
        vec_id: sum(a * b for a, b in zip(query, row[0]))
        for vec_id, row in rows_by_id.items()
        if vec_id != query_id
    }
    clamped = [
        (vec_id, max(min(score, INT64_MAX), -INT64_MAX))
        for vec_id, score in scores.items()
    ]
    return sorted(clamped, key=lambda pair: (-pair[1], pair[0]))
