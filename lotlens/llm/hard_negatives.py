"""Hard negative mining for contrastive training, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard keeps one list of its rows per dimension, sorted by that component. The search for an anchor scans
all lists in lockstep: descending where the anchor's component is positive, and ascending where it is negative.
Each row encountered is scored in full. The components at the current depth give a *threshold*, an upper bound
on the score of any unseen row. The scan stops once it is strictly below the kth score of every score window.

Shards hold vectors of similar direction and norm. An anchor's home shard is searched first, and the kth score
found there becomes the lower bound of each window. Other shards are pruned unless their upper bound reaches
one of the narrowed windows. Positives are found this way first, in the shards that contain the anchor's
label. The negatives for all of those positives are then found in a single scan per shard.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from lotlens.operators.joins import lookup_join
from lotlens.workspace import stage

_INITIAL_DEPTH = 8
_ANCHOR_BATCH_SIZE = 256

_MATCH_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"


def build_sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """Return, for each dimension, the row indices in ascending order of that component."""
    return np.argsort(vectors.T, axis=1, kind="stable")


def _build_page(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = shards.downcast_integers(
        shards.as_matrix(rows["embedding"], rows["dimension"][0].as_py())
    )
    arrays = shards.packed(
        vec_ids=rows["vec_id"].to_numpy(),
        labels=rows["label"].to_numpy(),
        vectors=vectors,
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "labels": [np.unique(rows["label"].to_numpy())],
            "arrays": arrays,
        }
    )


def threshold_search(
    vectors: np.ndarray,
    sorted_lists: np.ndarray,
    anchor: np.ndarray,
    eligible: np.ndarray,
    windows: Sequence[tuple[int, int]],
    k: int,
) -> tuple[list[TopK], int]:
    """Return the top ``k`` ``eligible`` rows in each inclusive score window, and the scan depth reached."""
    descending = anchor > 0
    dimensions = np.arange(len(anchor))
    results = [TopK(k) for _ in windows]
    unseen = eligible.copy()
    depth = 0
    active_windows = [
        (low, high, top_k)
        for (low, high), top_k in zip(windows, results)
        if low <= high
    ]
    while active_windows and unseen.any():
        scan_range = slice(
            depth, depth := min(2 * depth + _INITIAL_DEPTH, len(vectors))
        )
        was_unseen = unseen.copy()
        unseen[sorted_lists[:, ::-1][descending, scan_range]] = unseen[
            sorted_lists[~descending, scan_range]
        ] = False
        new_rows = np.flatnonzero(was_unseen != unseen)
        scores = shards.inner_products(vectors[new_rows], anchor)
        for low, high, top_k in active_windows:
            in_window = (scores >= low) & (scores <= high)
            top_k.add(new_rows[in_window], scores[in_window])

        last_rows = sorted_lists[dimensions, np.where(descending, -depth, depth - 1)]
        [threshold] = shards.inner_products(
            vectors[None, last_rows, dimensions], anchor
        )
        active_windows = [
            window
            for window in active_windows
            if threshold >= window[0] and not window[2].are_safe_from(threshold)
        ]
    return results, depth


def _searcher(same_label: bool, k: int, page: Page) -> shards.SearchFn:
    vec_ids = page["vec_ids"]
    labels = page["labels"]
    vectors = page["vectors"]
    sorted_lists = build_sorted_lists(vectors)

    def iter_matches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        anchor_vectors = shards.as_matrix(batch["embedding"], vectors.shape[1])
        for anchor, anchor_vector in zip(
            batch.drop_columns("embedding").to_pylist(), anchor_vectors
        ):
            eligible = ((labels == anchor["label"]) == same_label) & (
                vec_ids != anchor["anchor_id"]
            )
            windows = [(window["low"], window["high"]) for window in anchor["windows"]]
            results, _ = threshold_search(
                vectors, sorted_lists, anchor_vector, eligible, windows, k
            )
            for window, top_k in zip(anchor["windows"], results):
                for match in zip(vec_ids[top_k.rows].tolist(), top_k.scores.tolist()):
                    yield anchor["anchor_id"], window["name"], *match

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), _ANCHOR_BATCH_SIZE):
            columns = (
                np.array(
                    list(iter_matches(batch.slice(start, _ANCHOR_BATCH_SIZE))), np.int64
                )
                .reshape(-1, 4)
                .T
            )
            yield pa.record_batch(
                [*columns], ["anchor_id", "window", "vec_id", "score"]
            )

    return search


def _score_window(name: str, low: str, high: str) -> Column:
    return F.expr(
        f"named_struct('name', bigint({name}), 'low', bigint({low}), 'high', bigint({high}))"
    )


def _narrow_windows(anchors: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Raise each window's lower bound to its kth score in ``matches``, and add the smallest lower bound as ``bar``."""
    kth_by_window = F.expr(
        "map_from_entries(collect_list(struct(window, score))) AS kth"
    )
    kth_scores = (
        matches.filter(F.col("rank") == k).groupBy("anchor_id").agg(kth_by_window)
    )

    def raise_lower_bound(window: Column) -> Column:
        return window.withField(
            "low", F.greatest(window["low"], F.try_element_at("kth", window["name"]))
        )

    narrowed = anchors.join(kth_scores, "anchor_id", "left").withColumn(
        "windows", F.transform("windows", raise_lower_bound)
    )
    return narrowed.withColumn("bar", F.array_min("windows.low")).drop("kth")


def _top_k_per_window(
    pages: DataFrame, router: Router, anchors: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """Return the top ``k`` rows per anchor and window, from the anchor's label if ``same_label``, else from the rest."""

    def search_shards(queries: DataFrame, shard: Column) -> DataFrame:
        queries = queries.select(
            "anchor_id", "label", "embedding", "windows", shard.alias("shard")
        )
        make_searcher = partial(_searcher, same_label, k)
        return shards.visit_shards(
            pages.drop("labels"), queries, router.n_shards, make_searcher, _MATCH_SCHEMA
        )

    home_matches = stage(
        shards.top_k_per_group(
            search_shards(anchors, F.col("home")), ["anchor_id", "window"], k
        )
    )
    narrowed_anchors = _narrow_windows(anchors, home_matches, k)
    candidate_shards = F.col("shards")
    if same_label:
        label_shard_pairs = pages.selectExpr("explode(labels) AS label", "shard")
        shards_by_label = label_shard_pairs.groupBy("label").agg(
            F.collect_set("shard").alias("holders")
        )
        narrowed_anchors = lookup_join(narrowed_anchors, shards_by_label, ["label"])
        candidate_shards = F.array_intersect(candidate_shards, "holders")
    matches = home_matches.drop("rank").union(
        search_shards(
            with_candidate_shards(narrowed_anchors, router), F.explode(candidate_shards)
        )
    )
    return shards.top_k_per_group(matches, ["anchor_id", "window"], k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    shard_values: int = SHARD_VALUES,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """For each anchor-positive pair, find the rows with a different label that score just below the positive.

    Both inputs need ``vec_id``, an integer ``label`` and ``embedding``. The score is the exact inner product of
    the vectors quantized as ``floor(scale * x)``. Rows are ranked by descending score, then ascending id. An
    anchor's positives are the top ``n_positives`` other rows with the same label. A positive's negatives are the
    top ``n_negatives`` rows scoring within ``percent_range`` (inclusive) of its score, so a positive scoring below
    0 has none. The result has ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows are dropped if the id, label or vector is null, or if any component is null or non-finite. Rows are
    deduplicated by id, keeping the first when ordered by vector and label. Shorter vectors are zero-padded,
    and scores are clamped to the bigint range. Other columns are ignored. Empty input returns an empty
    result.

    Each shard holds about ``shard_values`` components. The pivots used for sharding are fitted on at most
    ``16 * max_pivots`` rows and never affect the result.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "the counts must be at least 1, and the percents must ascend within 0 to 100"
        )
    sharded_df, router = shard_by_direction(
        shards.to_integer_vectors(vectors, scale, "label"), shard_values, max_pivots
    )
    shard_groups = sharded_df.groupBy("shard", "dimension")
    pages = stage(
        shard_groups.applyInArrow(
            _build_page, "shard int, labels array<bigint>, arrays binary"
        )
    )
    anchors = with_home_shard(
        shards.to_integer_vectors(anchors, scale, "label"), router
    )
    anchors = stage(
        anchors.selectExpr("vec_id AS anchor_id", "label", "embedding", "home")
    )

    unbounded_windows = F.array(_score_window("0", f"{-MAX_SCORE}", f"{MAX_SCORE}"))
    positives = _top_k_per_window(
        pages,
        router,
        anchors.withColumn("windows", unbounded_windows),
        True,
        n_positives,
    )
    positives = stage(
        positives.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    low, high = (
        f"CAST(positive_score AS decimal(19)) * {percent} / 100"
        for percent in percent_range
    )
    score_ranges = positives.select(
        "anchor_id",
        _score_window("positive_id", f"ceil({low})", f"floor({high})").alias("scores"),
    )
    windows = (
        score_ranges.filter("scores.low <= scores.high")
        .groupBy("anchor_id")
        .agg(F.expr("collect_list(scores) windows"))
    )
    negatives = _top_k_per_window(
        pages, router, anchors.join(windows, "anchor_id"), False, n_negatives
    )
    return (
        negatives.withColumnsRenamed(
            {
                "window": "positive_id",
                "vec_id": "negative_id",
                "score": "negative_score",
            }
        )
        .join(positives, ["anchor_id", "positive_id"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )
