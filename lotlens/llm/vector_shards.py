"""Shared utilities for vector search: size-bounded shards and streaming of queries against them.

A shard is stored as *pages*: rows that hold its arrays as binary values. A search loads each shard once,
into a single task, and streams the queries routed to it in batches. Query-vector pairs are never materialized
as rows, and a task holds one shard and one batch regardless of the number of queries or duplicates.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.batches import lengths_to_offsets
from lotlens.operators.reshape import first_row_per_group

# Approximate number of vector components per shard: 65,536 vectors of dimension 64.
SHARD_VALUES = 1 << 22
MAX_SCORE = 2**63 - 1

# Below this many components, the overhead of an extra shard outweighs the added parallelism.
_MIN_SHARD_VALUES = 1 << 17

Page = dict[str, np.ndarray]
SearchFn = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def to_integer_vectors(
    vectors: DataFrame, scale: float, *integer_cols: str
) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)`` and add its ``dimension``, with one row per ``vec_id``.

    Rows are dropped if the id, the vector or any of ``integer_cols`` is null, or if a component is
    null or not finite. Duplicate ids are resolved by keeping the first row when ordered by value.
    """
    bigint_cols = ["vec_id", *integer_cols]
    non_null_df = vectors.selectExpr(
        *[f"bigint({name}) AS {name}" for name in bigint_cols], "embedding AS embedding"
    ).dropna()
    finite_df = non_null_df.filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return first_row_per_group(
        finite_df, ["vec_id"], ["embedding", *integer_cols]
    ).select(
        *bigint_cols,
        F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * float(scale))
        ).alias("embedding"),
        F.greatest(F.array_size("embedding"), F.lit(1)).alias("dimension"),
    )


def count_shards(spark: SparkSession, n_values: int, shard_values: int) -> int:
    """Return the number of shards for ``n_values`` components, using every core if shards stay large enough."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, n_values // _MIN_SHARD_VALUES
    )
    return max(-(-n_values // shard_values), useful_parallelism, 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert ``vectors`` to a matrix with ``width`` columns, truncating or zero-padding each as needed."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    col_indices = np.arange(len(values)) - lengths_to_offsets(lengths)[row_indices]
    matrix = np.zeros((len(lengths), width), values.dtype)
    in_bounds = col_indices < width
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to the smallest signed integer type that holds them all."""
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -1 - int(values.max())))
    )


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer ``vectors`` with ``query``, saturating on bigint overflow."""
    if np.abs(query.astype(float)).sum() * 2.0 ** (8 * vectors.itemsize) < MAX_SCORE:
        return np.einsum("ij,j->i", vectors, query, dtype=np.int64)
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


class TopK:
    """Track the ``k`` ``rows`` with the highest ``scores``, in descending order. Ties go to the lower row index."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate ``rows`` and their ``scores`` into the current top k."""
        if len(self.rows) == self.k:
            is_candidate = scores >= self.scores[-1]
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        rows = np.concatenate([self.rows, rows])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((rows, -scores))[: self.k]
        self.rows, self.scores = rows[top_indices], scores[top_indices]

    def are_safe_from(self, upper_bound: float) -> bool:
        """Return whether rows scoring at most ``upper_bound`` cannot enter the top k, even on a tie."""
        return len(self.rows) == self.k and upper_bound < self.scores[-1]


def packed(**arrays: np.ndarray) -> pa.Array:
    """Serialize named ``arrays`` into a single-value binary column for a page."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return pa.array([buffer.getvalue()], pa.binary())


def _deserialize_page(page: dict[str, bytes]) -> Page:
    return {
        name: array
        for content in page.values()
        for name, array in np.load(io.BytesIO(content)).items()
    }


def visit_shards(
    pages: DataFrame,
    visitors: DataFrame,
    n_shards: int,
    open_page: Callable[[Page], SearchFn],
    schema: str,
) -> DataFrame:
    """Search the ``pages`` of each ``shard`` with batches of the queries (``visitors``) routed to that shard."""

    def wrap_in_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.col("shard").cast("int"), F.struct(*df.drop("shard").columns).alias(name)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pages, search_fns = [], []
        for batch in batches:
            pending_pages += batch["page"].drop_null().to_pylist()
            if len(queries := batch["visitor"].drop_null()):
                pending_pages, search_fns = [], search_fns + [
                    open_page(_deserialize_page(page)) for page in pending_pages
                ]
                for search_fn in search_fns:
                    yield from search_fn(pa.RecordBatch.from_struct_array(queries))

    combined_df = wrap_in_struct(pages, "page").unionByName(
        wrap_in_struct(visitors, "visitor"), allowMissingColumns=True
    )
    return (
        combined_df.repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.isnull("page"))
        .mapInArrow(search_partition, schema)
    )


def top_k_per_group(matches: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows per group by ``score``, with their ``rank``. Ties go to the smallest ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(*keys, rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
