"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.joins import lookup_join
from lotlens.workspace import stage


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, component, 0) AS (id, points)")
    violation_flags = endpoints.groupBy("id").agg(
        F.expr("sum(points) > min(points) AS tangled")
    )
    return violation_flags.filter("tangled").count() == 0


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("component").alias("smallest")
    )


def connected_components(
    id_pairs: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest id reachable from it.

    The smallest id of each component is omitted from the output. Each iteration is saved with ``materialize``.
    To limit skew, the neighbours of a high-degree node only go through partial aggregations and splittable joins.
    """
    src_col, dst_col = id_pairs.columns
    edges = id_pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("component"),
    )
    while True:
        edges = materialize(edges.filter("node != component").distinct())
        if _is_star_forest(edges):
            return edges
        large_star = lookup_join(
            edges, _min_neighbours(edges, "component"), ["component"], salt=False
        )
        large_star = large_star.selectExpr(
            "node", "coalesce(smallest, component) AS component"
        )
        small_star = lookup_join(
            large_star,
            _min_neighbours(large_star, "node"),
            ["node"],
            "inner",
            salt=False,
        )
        edges = small_star.selectExpr(
            "explode(array(node, component)) AS node", "smallest AS component"
        )
