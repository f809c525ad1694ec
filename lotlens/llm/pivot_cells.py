"""Partition vectors by direction and norm so that maximum inner product search can prune whole shards.

A *cell* holds the vectors that share a norm band and a nearest pivot. Its maximum angle from the pivot
and its norm range bound the inner product of any query with any of its vectors. Cells are ordered so that
similar ones are adjacent, then split into equal-sized shards: a large cell spans several shards, and small
cells share one. The router has one row per cell, at most 33 per pivot regardless of the number of vectors.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.batches import expand_struct, lengths_to_offsets
from lotlens.llm.vector_shards import as_matrix, packed
from lotlens.operators.columns import literal_array
from lotlens.workspace import stage

_SAMPLE_PER_PIVOT = 16
_KMEANS_ITERATIONS = 4
# Maximum number of dimensions used for pivots. The bounds remain valid for longer vectors.
_MAX_PIVOT_WIDTH = 1_024
# Number of bands on each side of the median-norm band. Each band spans a factor of sqrt(2) in norm.
_OUTER_BANDS = 16
# Upper bound on the rounding error of an angle, or of an inner product relative to its vectors' norms.
_ROUNDING_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 256


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize non-zero ``vectors`` and return their first ``width`` components and original norms."""
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    max_abs = np.maximum.reduceat(np.abs(values), starts)
    norms = max_abs * np.sqrt(
        np.add.reduceat((values / max_abs.repeat(lengths)) ** 2, starts)
    )
    return as_matrix(vectors, width) / norms[:, None], norms


def _batched_cosines(
    vectors: pa.Array, pivots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch of ``vectors``, yield their cosine similarities to all ``pivots`` and their norms."""
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        points, norms = normalize_vectors(
            vectors.slice(start, _ROW_BATCH_SIZE), pivots.shape[1]
        )
        yield (points @ pivots.T).clip(-1, 1), norms


def fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots by spherical k-means with farthest-first seeding, and return them in greedy nearest-neighbour order."""
    seeds, max_similarity = [0], points @ points[0]
    while len(seeds) < n_pivots:
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seeds[-1]])
    pivots = points[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        for batch in np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1):
            np.add.at(sums, (batch @ pivots.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.divide(
            sums, norms, out=np.zeros_like(sums), where=norms > _ROUNDING_TOLERANCE
        )

    order, similarity = [0], pivots @ pivots.T
    while len(order) < n_pivots:
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return pivots[order]


class Router(NamedTuple):
    """Shard routing table: the ``pivots``, and each cell's ``pivot``, maximum ``angle``, norm range and row ``offsets``."""

    pivots: np.ndarray
    pivot: np.ndarray
    angle: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    offsets: np.ndarray
    shard_rows: int

    @property
    def n_shards(self) -> int:
        """The number of shards that the cells are split into."""
        return max(math.ceil(self.offsets[-1] / self.shard_rows), 1)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the router to ``path``, which must not already exist."""
        spark.createDataFrame(
            pa.table({"arrays": packed(**self._asdict())})
        ).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Router":
        """Load a router saved to ``path`` by :meth:`write`."""
        return cls(**np.load(io.BytesIO(spark.read.parquet(path).first().arrays)))

    def shard_in(self, cell: Column) -> Column:
        """Return one of the shards of ``cell``, chosen by hashing ``vec_id``."""
        start, end = (
            F.get(literal_array(self.offsets.tolist(), "bigint"), cell + step)
            for step in range(2)
        )
        row_offset = F.zeroifnull(start + F.pmod(F.xxhash64("vec_id"), end - start))
        return F.call_function("div", row_offset, F.lit(int(self.shard_rows))).cast(
            "int"
        )

    def home_shard(self) -> Column:
        """Return a shard from the largest cell of the pivot nearest to ``embedding``."""
        if not len(self.pivot):
            return F.lit(0)
        cells_by_size = np.argsort(-np.diff(self.offsets), kind="stable")

        def find_home_cells(vectors: pa.Array) -> pa.Array:
            nearest = [
                cosines[:, self.pivot[cells_by_size]].argmax(axis=1)
                for cosines, _ in _batched_cosines(vectors, self.pivots)
            ]
            return pa.array(cells_by_size[np.concatenate(nearest)], pa.int32())

        return self.shard_in(F.arrow_udf(find_home_cells, "int")("embedding"))

    def bounds(self, cosines: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the inner product upper bound per query and cell, given the queries' pivot ``cosines`` and ``norms``."""
        max_cosine = (
            np.cos(
                (
                    np.arccos(cosines)[:, self.pivot] - self.angle - _ROUNDING_TOLERANCE
                ).clip(0)
            )
            + _ROUNDING_TOLERANCE
        )
        return (
            norms[:, None]
            * max_cosine
            * np.where(max_cosine > 0, self.longest, self.shortest)
        )

    def promising_shards(self) -> Column:
        """Return the shards with a cell whose inner product with ``embedding`` may reach the threshold in ``bar``."""
        first_shards = self.offsets[:-1] // self.shard_rows
        last_shards = (self.offsets[1:] - 1) // self.shard_rows

        def cells_to_shards(cell_mask: np.ndarray) -> np.ndarray:
            counts = last_shards[cell_mask] - first_shards[cell_mask] + 1
            return np.unique(
                np.repeat(
                    first_shards[cell_mask] - lengths_to_offsets(counts)[:-1], counts
                )
                + np.arange(counts.sum())
            )

        def route(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            bounds = (
                row
                for batch in _batched_cosines(vectors, self.pivots)
                for row in self.bounds(*batch)
            )
            shards = [
                cells_to_shards(row >= threshold).astype(np.int32)
                for row, threshold in zip(bounds, thresholds.to_numpy())
            ]
            return pa.array(shards, pa.list_(pa.int32()))

        return F.arrow_udf(route, "array<int>")("embedding", "bar")


def partition_vectors(
    df: DataFrame, shard_rows: int, max_pivots: int
) -> tuple[DataFrame, Router]:
    """Add a norm ``band`` and a ``shard`` to each vector, and return the result with its router.

    ``df`` must be materialized and have a ``vec_id`` and a non-zero ``embedding``.
    """
    n_rows = df.count()
    n_pivots, pivots, median_norm = (
        min(math.isqrt(n_rows) + 1, max_pivots),
        np.zeros((1, 1)),
        1.0,
    )
    if n_rows:
        prefixes_df = df.select(
            "vec_id", F.slice("embedding", 1, _MAX_PIVOT_WIDTH).alias("start")
        )
        prefixes_df = prefixes_df.filter("exists(start, x -> x != 0)").orderBy(
            F.xxhash64("vec_id")
        )
        if len(
            sample := prefixes_df.limit(_SAMPLE_PER_PIVOT * n_pivots).toArrow()["start"]
        ):
            points, norms = normalize_vectors(
                sample, int(np.median(pc.list_value_length(sample)))
            )
            pivots, median_norm = fit_pivots(points, n_pivots), np.median(norms)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        batches = [
            (cosines.argmax(axis=1), cosines.max(axis=1), norms)
            for cosines, norms in _batched_cosines(vectors, pivots)
        ]
        pivot, cosine, norm = map(np.concatenate, zip(*batches))
        band = (
            np.rint(2 * (np.log2(norm) - np.log2(median_norm))).clip(
                -_OUTER_BANDS, _OUTER_BANDS
            )
            + _OUTER_BANDS
        )
        fields = {
            "band": band.astype(np.int64),
            "pivot": pivot,
            "angle": np.arccos(cosine),
            "norm": norm,
        }
        return pa.record_batch(fields).to_struct_array()

    assignment = F.arrow_udf(
        assign_cells, "struct<band: bigint, pivot: bigint, angle: double, norm: double>"
    )("embedding")
    assigned_df = stage(df.select("*", expand_struct(assignment)))
    cells = (
        assigned_df.groupBy("band", "pivot")
        .agg(F.max("angle"), F.min("norm"), F.max("norm"), F.count("*"))
        .toArrow()
    )
    cells = cells.sort_by([("band", "ascending"), ("pivot", "ascending")])
    band, pivot, *extents, sizes = (column.to_numpy() for column in cells.columns)
    balanced_shard_rows = (
        math.ceil(n_rows / math.ceil(n_rows / shard_rows)) if n_rows else shard_rows
    )
    router = Router(
        pivots, pivot, *extents, lengths_to_offsets(sizes), balanced_shard_rows
    )

    cell_ids = np.zeros((2 * _OUTER_BANDS + 1, len(pivots)), int)
    cell_ids[band, pivot] = np.arange(len(sizes))
    cell = literal_array(cell_ids.ravel().tolist(), "int")[
        (F.col("band") * len(pivots) + F.col("pivot")).cast("int")
    ]
    return (
        assigned_df.select(*df.columns, "band", router.shard_in(cell).alias("shard")),
        router,
    )
