"""Maximum inner product search using one vantage-point tree per shard (Yianilos, 1993).

Inner product is not a metric, so each shard's vectors are scaled into the unit ball and mapped onto
the unit sphere with one extra coordinate (Bachrach et al., 2014). The largest inner product then
corresponds to the smallest distance, so subtrees can be pruned with the triangle inequality. Scores
are always computed from the original vectors.

Each shard holds vectors of similar direction and norm. A query searches its home shard first, then
only the shards whose cells could still match its kth-best score from the home shard.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import vector_shards as shards
from lotlens.llm.pivot_cells import Router, normalize_vectors, partition_vectors
from lotlens.llm.vector_shards import Page
from lotlens.operators.reshape import first_row_per_group
from lotlens.workspace import stage

# Rounding error bounds: absolute for distances on the unit sphere, relative to the norms for inner products.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-11

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VantageIndex(NamedTuple):
    """An index with one ``trees`` row per ``shard``, norm band and dimension, and a ``router`` for selecting shards."""

    trees: DataFrame
    router: Router

    def write(self, path: str) -> None:
        """Save the index to ``path``, which must not exist, so later searches need not rebuild the trees."""
        self.trees.write.parquet(f"{path}/trees")
        self.router.write(self.trees.sparkSession, f"{path}/router")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "VantageIndex":
        """Load an index saved to ``path`` by :meth:`write`."""
        return cls(
            spark.read.parquet(f"{path}/trees"), Router.read(spark, f"{path}/router")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding")
    deduplicated_df = first_row_per_group(
        df.filter(f"vec_id IS NOT NULL AND {is_valid}"), ["vec_id"], ["embedding"]
    )
    return deduplicated_df.withColumn("dimension", F.array_size("embedding"))


def _distances(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ vantage_point), 0))


def _build_tree(rows: pa.Table, leaf_rows: int) -> Page:
    """Build a balanced tree in heap layout: node k splits its rows into a near half (2k) and a far half (2k + 1)."""
    rows = rows.sort_by("vec_id")
    vectors = shards.as_matrix(rows["embedding"], len(rows["embedding"][0]))
    _, norms = normalize_vectors(rows["embedding"], vectors.shape[1])
    points = np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )

    n_leaves = 1 << ((len(rows) - 1) // leaf_rows).bit_length()
    order = np.arange(len(rows))
    row_ranges = np.tile([0, len(rows)], (2 * n_leaves, 1))
    vantage_points = np.zeros((n_leaves, points.shape[1]))
    distance_bounds = np.zeros((2 * n_leaves, 2))
    for node in range(1, n_leaves):
        start, end = row_ranges[node]
        node_points = points[order[start:end]]
        half = (end - start) // 2
        # Use the point farthest from the others as the vantage point to maximize the spread of distances.
        vantage_points[node] = node_points[
            (node_points @ node_points.mean(axis=0)).argmin()
        ]
        distances = _distances(node_points, vantage_points[node])
        order[start:end] = order[start:end][distances.argsort(kind="stable")]
        row_ranges[2 * node : 2 * node + 2] = [
            [start, start + half],
            [start + half, end],
        ]
        distance_bounds[2 * node : 2 * node + 2] = np.sort(distances)[
            [[0, half - 1], [half, -1]]
        ]

    vector_data = {
        "vec_ids": rows["vec_id"].to_numpy()[order],
        "vectors": vectors[order],
        "scale": norms.max(),
    }
    return vector_data | {
        "vantages": vantage_points,
        "shells": distance_bounds,
        "runs": row_ranges,
    }


class _TreeSearch:
    """Search state for one block of queries against one tree, tracking each query's current top ``k`` matches."""

    def __init__(self, tree: Page, queries: pa.RecordBatch, k: int):
        self.vec_ids = tree["vec_ids"]
        self.vectors = tree["vectors"].astype(float)
        self.vantages = tree["vantages"]
        self.shells = tree["shells"]
        self.runs = tree["runs"]
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = shards.as_matrix(
            queries["embedding"], self.vectors.shape[1]
        ).astype(float)
        points, norms = normalize_vectors(queries["embedding"], self.vectors.shape[1])
        self.points = np.column_stack([points, np.zeros(len(norms))])
        self.best_possible = norms * tree["scale"]
        # Unfilled top-k slots hold a sentinel score just below the query's threshold (``bar``).
        self.useless = np.nextafter(queries["bar"].to_numpy(), -np.inf)[:, None]
        self.scores = self.useless.repeat(k, axis=1)
        self.matches = np.zeros((len(norms), k), np.int64)

    def _scan(self, leaf: int, rows: np.ndarray) -> None:
        (start, end), k = self.runs[leaf], self.scores.shape[1]
        approx_scores = self.queries[rows] @ self.vectors[start:end].T
        approx_scores[self.query_ids[rows, None] == self.vec_ids[start:end]] = -np.inf
        thresholds = np.partition(
            np.hstack([approx_scores, self.scores[rows]]), -k, axis=1
        )[:, -k]
        hit_rows, hits = np.nonzero(
            approx_scores
            > (thresholds - _PRODUCT_TOLERANCE * self.best_possible[rows])[:, None]
        )
        hit_rows, hits = rows[hit_rows], hits + start
        # Matmul rounding depends on row position. Sum in a fixed order so identical vectors get identical scores.
        exact_scores = sum(
            query[hit_rows] * vector[hits]
            for query, vector in zip(self.queries.T, self.vectors.T)
        )

        updated_rows = np.unique(hit_rows)
        query_indices = np.concatenate([np.repeat(updated_rows, k), hit_rows])
        scores = np.concatenate([self.scores[updated_rows].ravel(), exact_scores])
        matches = np.concatenate(
            [self.matches[updated_rows].ravel(), self.vec_ids[hits]]
        )
        order = np.lexsort((matches, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.matches[updated_rows] = (
            scores[top_k],
            matches[top_k],
        )

    def visit(self, node: int, rows: np.ndarray, relax: float) -> None:
        """Search the child on each query's side first, then the other if it is within the search radius / ``relax``."""
        if not len(rows):
            return
        if node >= len(self.vantages):
            self._scan(node, rows)
            return
        near, far = 2 * node, 2 * node + 1
        distances = _distances(self.points[rows], self.vantages[node])
        is_near = distances <= self.shells[near, 1]

        def is_within_radius(child: int) -> np.ndarray:
            lower_bounds = np.maximum(
                self.shells[child, 0] - distances, distances - self.shells[child, 1]
            )
            radii = np.sqrt(
                np.maximum(2 - 2 * self.scores[rows, -1] / self.best_possible[rows], 0)
            )
            return lower_bounds <= radii / relax + _DISTANCE_TOLERANCE

        self.visit(near, rows[is_near & is_within_radius(near)], relax)
        self.visit(far, rows[is_within_radius(far)], relax)
        self.visit(near, rows[~is_near & is_within_radius(near)], relax)


def _search_tree(
    tree: Page, queries: pa.RecordBatch, k: int, relax: float
) -> pa.RecordBatch:
    search = _TreeSearch(tree, queries, k)
    search.visit(1, np.arange(len(queries)), relax)
    filled_slots = np.nonzero(search.scores > search.useless)
    return pa.record_batch(
        [
            search.query_ids[filled_slots[0]],
            search.matches[filled_slots],
            search.scores[filled_slots],
        ],
        schema=_MATCH_SCHEMA,
    )


def _searcher(k: int, relax: float, block_rows: int, tree: Page) -> shards.SearchFn:
    def search(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = queries.filter(
            pc.equal(queries["dimension"], tree["vectors"].shape[1])
        )
        for start in range(0, len(queries), block_rows):
            yield _search_tree(tree, queries.slice(start, block_rows), k, relax)

    return search


def build_index(
    vectors: DataFrame,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
    max_pivots: int = 1_024,
) -> VantageIndex:
    """Index the ``embedding`` of every ``vec_id``, in shards of about ``shard_rows`` similar vectors.

    The partitioning pivots are fitted on a sample of at most ``16 * max_pivots`` rows. They affect
    only how many shards a search visits, never its results.

    Rows are dropped if the id or vector is null, or the vector is empty, all zeros, or has a null or
    non-finite component. Duplicate ids are deduplicated by keeping the first vector in array sort order.
    """
    if leaf_rows < 2:
        raise ValueError("a leaf must hold two rows or more")

    def build_group_tree(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "tree": shards.packed(**_build_tree(rows, leaf_rows)),
            }
        )

    sharded_df, router = partition_vectors(
        stage(_filter_valid_vectors(vectors)), shard_rows, max_pivots
    )
    groups = sharded_df.repartitionById(router.n_shards, "shard").groupBy(
        "shard", "band", "dimension"
    )
    return VantageIndex(
        stage(groups.applyInArrow(build_group_tree, "shard int, tree binary")), router
    )


def nearest_neighbours(
    index: VantageIndex,
    queries_df: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The search is exact when ``relax`` is 1. Larger values prune more subtrees and may reduce recall,
    especially when the norms within a tree vary widely.

    Queries are processed in blocks of at most ``block_rows``. A query never matches its own ``vec_id``
    or vectors of a different dimension, and ties are broken by the smaller id. Queries are filtered and
    deduplicated as in :func:`build_index`. The result is empty if the index or the queries are empty.
    """
    if k < 1 or relax < 1:
        raise ValueError("k and relax must be at least 1")

    def search_shards(routed_queries_df: DataFrame) -> DataFrame:
        make_searcher = partial(_searcher, k, relax, block_rows)
        schema = "query_id bigint, vec_id bigint, score double"
        return shards.visit_shards(
            index.trees, routed_queries_df, index.router.n_shards, make_searcher, schema
        )

    queries_df = stage(
        _filter_valid_vectors(queries_df).withColumn("shard", index.router.home_shard())
    )
    home_matches_df = stage(
        shards.top_k_per_group(
            search_shards(queries_df.withColumn("bar", F.lit(-np.inf))), ["query_id"], k
        )
    )
    thresholds_df = home_matches_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bar"
    )
    fanout_queries_df = queries_df.join(thresholds_df, "vec_id", "left").fillna(
        {"bar": -np.inf}
    )
    other_shards = F.array_remove(index.router.promising_shards(), F.col("shard"))
    matches_df = home_matches_df.drop("rank").union(
        search_shards(fanout_queries_df.withColumn("shard", F.explode(other_shards)))
    )
    return shards.top_k_per_group(matches_df, ["query_id"], k)
