"""Exact top-k search by integer inner product, using vector-approximation files (Weber et al., 1998).

Each dimension of a shard is quantized into equal-frequency cells, and a vector is approximated by its
cell indices. The cell edges give a lower bound (*floor*) and an upper bound (*ceiling*) on its score.
With the negated score as the distance, the score's upper bound is the distance's lower bound.

1. Filter: scan only the approximations. A query's kth highest lower bound is a threshold that its top k
   must reach. Each query scans its home shard first, then the shards that could beat that threshold.
2. Refine: route each query only to shards whose upper bound reaches the threshold. Read exact vectors in
   descending order of upper bound, stopping when the next bound is strictly below the kth score.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm import vector_shards as shards
from lotlens.llm.integer_routes import (
    MAX_PIVOTS,
    shard_by_direction,
    with_candidate_shards,
    with_home_shard,
)
from lotlens.llm.pivot_cells import Router
from lotlens.llm.vector_shards import MAX_SCORE, SHARD_VALUES, TopK, Page
from lotlens.workspace import stage

# Bounds are summed in floating point, so widen each cell by this fraction of its edges to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-10
_BOUNDS_BATCH_SIZE = 1 << 20


class ApproximationFile(NamedTuple):
    """VA-file index. ``pages`` has one row per ``router`` shard and dimension, with ``cells`` and exact ``vectors``."""

    pages: DataFrame
    router: Router
    scale: float

    @property
    def n_shards(self) -> int:
        """Number of shards in the index."""
        return self.router.n_shards

    def write(self, path: str) -> None:
        """Save the index to a new ``path`` so that later searches can reuse it."""
        self.pages.withColumn("scale", F.lit(float(self.scale))).write.parquet(
            f"{path}/pages"
        )
        self.router.write(self.pages.sparkSession, f"{path}/router")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ApproximationFile":
        """Load an index saved to ``path`` by :meth:`write`."""
        pages = spark.read.parquet(f"{path}/pages")
        [scale] = pages.selectExpr("zeroifnull(max(scale))").first()
        return cls(pages.drop("scale"), Router.read(spark, f"{path}/router"), scale)


def quantize_vectors(vectors: np.ndarray, bits: int) -> Page:
    """Return each dimension's cell edges (``lows``, ``highs``) and the vectors' cell indices as bit ``planes``."""
    lows = np.sort(vectors, axis=0)[np.arange(1 << bits) * len(vectors) >> bits]
    cells = np.column_stack(
        [
            edges.searchsorted(values, "right") - 1
            for edges, values in zip(lows.T, vectors.T)
        ]
    )
    highs = lows.copy()
    np.maximum.at(highs, (cells, np.arange(vectors.shape[1])), vectors)
    planes = [np.packbits(cells >> bit & 1, axis=1) for bit in range(bits)]
    return {"lows": lows, "highs": highs, "planes": np.array(planes)}


def _build_page(rows: pa.Table, bits: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = shards.downcast_integers(
        shards.as_matrix(rows["embedding"], rows["dimension"][0].as_py())
    )
    shard = rows["shard"][0].as_py()
    cells = shards.packed(
        shard=shard,
        vec_ids=rows["vec_id"].to_numpy(),
        **quantize_vectors(vectors, bits),
    )
    return pa.table(
        {"shard": [shard], "cells": cells, "vectors": shards.packed(vectors=vectors)}
    )


class QuantizedCells:
    """Bounding boxes of the vectors in one page."""

    def __init__(self, page: Page):
        self.vec_ids = page["vec_ids"]
        self.dimension = page["lows"].shape[1]
        planes = np.unpackbits(page["planes"], axis=2, count=self.dimension)
        cells = sum(plane << bit for bit, plane in enumerate(planes))
        lows = page["lows"].astype(float)
        highs = page["highs"].astype(float)
        self.centres = np.take_along_axis((lows + highs) / 2, cells, axis=0)
        self.radii = np.take_along_axis(
            (highs - lows) / 2 + _ROUNDING_TOLERANCE * (abs(lows) + abs(highs)),
            cells,
            axis=0,
        )

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair. Self-matches get negative infinity."""
        weights = queries.astype(float)
        midpoints = weights @ self.centres.T
        margins = abs(weights) @ self.radii.T
        self_matches = np.nonzero(query_ids[:, None] == self.vec_ids)
        lower_bounds = midpoints - margins
        upper_bounds = midpoints + margins
        for bounds in (lower_bounds, upper_bounds):
            bounds.clip(-MAX_SCORE, MAX_SCORE, out=bounds)[self_matches] = -np.inf
        return lower_bounds, upper_bounds

    def scan(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield size-limited chunks of ``batch``, each with its query matrix and score :meth:`bounds`."""
        chunk_size = _BOUNDS_BATCH_SIZE // len(self.vec_ids) + 1
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            queries = shards.as_matrix(chunk["embedding"], self.dimension)
            yield chunk, queries, *self.bounds(chunk["query_id"].to_numpy(), queries)


def refine_candidates(
    vectors: np.ndarray,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    k: int,
) -> tuple[TopK, int]:
    """Return the top ``k`` ``vectors`` whose upper bound reaches ``threshold``, and the number of vectors read."""
    candidates = np.flatnonzero(upper_bounds >= threshold)
    candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
    top_k = TopK(k)
    n_read = 0
    while n_read < len(candidates) and not top_k.are_safe_from(
        upper_bounds[candidates[n_read]]
    ):
        # Grow the batch size so that thousands of duplicates with the same upper bound take only a few iterations.
        batch_rows = candidates[n_read : n_read + max(n_read // 2, k)]
        top_k.add(batch_rows, shards.inner_products(vectors[batch_rows], query))
        n_read += len(batch_rows)
    return top_k, n_read


def _make_bounds_scanner(k: int, page: Page) -> shards.SearchFn:
    cells = QuantizedCells(page)
    n_top = min(k, len(cells.vec_ids))

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk, _, lower_bounds, upper_bounds in cells.scan(batch):
            top_lower = np.partition(lower_bounds, -n_top, axis=1)[:, -n_top:]
            columns = {
                "shard": np.full(len(chunk), page["shard"]),
                "ceiling": upper_bounds.max(axis=1),
                "floors": [*top_lower],
            }
            meets_threshold = columns["ceiling"] >= chunk["bar"].to_numpy()
            yield pa.record_batch({"query_id": chunk["query_id"], **columns}).filter(
                meets_threshold
            )

    return search


def _make_candidate_refiner(k: int, page: Page) -> shards.SearchFn:
    cells = QuantizedCells(page)

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk, queries, _, upper_bounds in cells.scan(batch):
            query_args = zip(queries, upper_bounds, chunk["assured"].to_numpy())
            results = [
                refine_candidates(page["vectors"], *args, k)[0] for args in query_args
            ]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        chunk["query_id"].to_numpy(),
                        [len(top_k.rows) for top_k in results],
                    ),
                    "vec_id": cells.vec_ids[
                        np.concatenate([top_k.rows for top_k in results])
                    ],
                    "score": np.concatenate([top_k.scores for top_k in results]),
                }
            )

    return search


def build_approximation_file(
    vectors: DataFrame,
    scale: float = 256,
    bits: int = 6,
    shard_values: int = SHARD_VALUES,
    max_pivots: int = MAX_PIVOTS,
) -> ApproximationFile:
    """Index each ``vec_id``'s ``embedding`` as ``floor(scale * x)``, quantized to ``bits`` per component.

    Each shard holds about ``shard_values`` components, from vectors with a similar direction and norm. The
    pivots used for sharding are fitted on at most ``16 * max_pivots`` rows and never affect search results.

    Rows are skipped if the id or vector is null, or any component is null or non-finite. Zero and empty
    vectors are indexed. For duplicate ids, the first vector in array sort order is kept. Other columns are
    ignored. Empty input produces an index with no pages.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")
    sharded, router = shard_by_direction(
        shards.to_integer_vectors(vectors, scale), shard_values, max_pivots
    )
    groups = sharded.groupBy("shard", "dimension")
    pages = groups.applyInArrow(
        lambda page: _build_page(page, bits),
        "shard bigint, cells binary, vectors binary",
    )
    return ApproximationFile(stage(pages), router, scale)


def _with_score_threshold(
    df: DataFrame, shard_bounds: DataFrame, k: int, output_col: str
) -> DataFrame:
    """Add each query's kth highest lower bound as ``output_col``, or the minimum score if it has fewer than k."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc(output_col))
    )
    lower_bounds = shard_bounds.select(
        "query_id", F.explode("floors").alias(output_col)
    )
    thresholds = (
        lower_bounds.withColumn("place", rank).filter(F.col("place") == k).drop("place")
    )
    return df.join(thresholds, "query_id", "left").withColumn(
        output_col, F.greatest(output_col, F.lit(float(-MAX_SCORE)))
    )


def promising_shards(index: ApproximationFile, queries: DataFrame, k: int) -> DataFrame:
    """Scan the cells for each ``query_id``'s score threshold (``assured``) and every ``shard`` that may reach it."""

    def scan(routed_queries: DataFrame, shard: Column) -> DataFrame:
        routed_queries = routed_queries.select(
            "query_id", "embedding", "bar", shard.alias("shard")
        )
        schema = "query_id bigint, shard bigint, ceiling double, floors array<double>"
        cells = index.pages.drop("vectors")
        return stage(
            shards.visit_shards(
                cells,
                routed_queries,
                index.n_shards,
                partial(_make_bounds_scanner, k),
                schema,
            )
        )

    queries = stage(
        with_home_shard(queries.withColumn("vec_id", F.col("query_id")), index.router)
    )
    home_bounds = scan(
        queries.withColumn("bar", F.lit(float(-MAX_SCORE))), F.col("home")
    )
    fanout_queries = with_candidate_shards(
        _with_score_threshold(queries, home_bounds, k, "bar"), index.router
    )
    shard_bounds = home_bounds.union(scan(fanout_queries, F.explode("shards")))
    candidates = _with_score_threshold(shard_bounds, shard_bounds, k, "assured").filter(
        "ceiling >= assured"
    )
    return candidates.select("query_id", "shard", "assured").distinct()


def search_top_k(index: ApproximationFile, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The result is exact. Queries are scaled and filtered as in :func:`build_approximation_file`. Each query is
    compared with every row except the one with its own ``vec_id``, and all matches are returned if there are
    fewer than ``k``. Ties are broken by the smaller id. The shorter of two vectors is zero-padded, and scores
    are clamped to the bigint range. An empty index or query set returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stage(
        shards.to_integer_vectors(queries, index.scale).selectExpr(
            "vec_id AS query_id", "embedding"
        )
    )
    routed_queries = promising_shards(index, queries, k).join(queries, "query_id")
    schema = "query_id bigint, vec_id bigint, score bigint"
    matches = shards.visit_shards(
        index.pages,
        routed_queries,
        index.n_shards,
        partial(_make_candidate_refiner, k),
        schema,
    )
    return shards.top_k_per_group(matches, ["query_id"], k)
