"""An exact Jaccard similarity join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, as its upper-level bitmaps would be saturated. Instead:

1. Identical texts are deduplicated. A text with too many shingles that occur in no other text cannot
   match anything, and checking a third of the hash range is enough to filter out most such texts.
2. The remaining texts sort their shingles by ascending document frequency. Two similar texts share one
   of their first few shingles (the prefix filter), so texts are grouped by each prefix shingle's *hub*,
   the smallest node id that contains it.
3. Each group is indexed by a signature tree. Spark traverses the levels above its bounded-size blocks,
   and tasks traverse those below. Two different blocks are first compared by bitmaps only. Candidates
   that the trees cannot prune are then joined to their shingles and verified exactly.

For clustering, a cheap first pass merges the obvious near-duplicates. The exhaustive pass then skips
node pairs within the same component, so duplicates are never expanded into all pairs. Shingles are compared
by 64-bit hashes and whole texts by 128-bit ones; nothing else is approximate, and nothing is capped.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm import signature_trees as trees
from lotlens.llm.batches import SMALL_BATCH_CONF, chunk_bounds, sanitize_text
from lotlens.llm.components import connected_components
from lotlens.llm.frames import restore_columns, stash_columns
from lotlens.llm.shingles import shingle_hashes
from lotlens.operators.joins import lookup_join
from lotlens.operators.running import RunningAggregate, add_running_aggregates
from lotlens.workspace import temporary_staging, session_settings, stage

Store = Callable[[DataFrame], DataFrame]

# Approximate shingles per block. Each text counts as 256 extra, which also bounds the texts per block.
BLOCK_SHINGLES = 1 << 19
_TEXT_WEIGHT = 256
_FAN_OUT = 16
# The prefilter samples this multiple of the largest fraction of unshared shingles a matching text can have.
_PREFILTER_MARGIN = 1.45
# Every step is materialised, so its shuffle files can be cleaned up as soon as it finishes.
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_TASK_SCHEMA = "task bigint, side int, node bigint, component bigint, reach bigint"
_BLOCK_SCHEMA = "hub bigint, id bigint, bitmap binary, smallest bigint, largest bigint, reach bigint, slack bigint"


def _digest() -> dict[str, Column]:
    return {
        name: F.xxhash64(
            F.lit(name), F.coalesce(F.col("text").cast("string"), F.lit(""))
        )
        for name in _DIGEST_COLUMNS
    }


def _deduplicate_by_text(rows: DataFrame, *ties: Column) -> DataFrame:
    """Keep the first row per text, by ``doc_id`` and then ``ties``. Each task deduplicates locally before the shuffle."""
    window = Window.partitionBy(*_DIGEST_COLUMNS).orderBy(
        F.asc_nulls_last("doc_id"), *ties
    )
    return (
        rows.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def _count_unshared_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Count each text's shingles that occur in no other text, sampling only the low end of the hash range."""
    max_hash = (
        min(int(2**64 * _PREFILTER_MARGIN * (100 - percent) / 100), 2**64 - 1) - 2**63
    )

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"]):
                row_indices, hashes = shingle_hashes(batch["text"][start:end], width)
                is_sampled = hashes <= max_hash
                digests = batch.select(_DIGEST_COLUMNS).take(
                    start + row_indices[is_sampled]
                )
                yield digests.append_column("shingle", pa.array(hashes[is_sampled]))

    postings = texts.drop("doc_id").mapInArrow(
        sample_shingles, "digest_1 bigint, digest_2 bigint, shingle bigint"
    )
    min_digests = [F.min(name).alias(name) for name in _DIGEST_COLUMNS]
    digest_ranges = postings.groupBy("shingle").agg(
        *min_digests, F.max("digest_1").alias("last")
    )
    return (
        digest_ranges.filter("digest_1 = last")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.count("*").alias("n_private"))
    )


def _build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one ``node`` per distinct text, with its smallest ``doc_id``, ``size`` and ``shingles`` (null if pruned)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"]):
                rows = batch[start:end]
                row_indices, hashes = shingle_hashes(rows["text"], width)
                sets = np.split(
                    hashes, np.searchsorted(row_indices, np.arange(1, len(rows)))
                )
                sets = [
                    ordered[np.diff(ordered, prepend=ordered[:1] - 1) != 0]
                    for ordered in map(np.sort, sets)
                ]
                sizes = np.array([len(shingles) for shingles in sets])
                is_candidate = (sizes > 0) & (
                    100 * (sizes - rows["n_private"].to_numpy()) >= percent * sizes
                )
                candidate_sets = pa.array(
                    [s if keep else None for s, keep in zip(sets, is_candidate)],
                    pa.list_(pa.int64()),
                )
                rows = rows.select([*_DIGEST_COLUMNS, "doc_id"])
                yield rows.append_column("size", pa.array(sizes)).append_column(
                    "shingles", candidate_sets
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    ).withColumns(_digest())
    texts = texts.select("doc_id", *_DIGEST_COLUMNS, sanitize_text().alias("text"))
    with_counts = _deduplicate_by_text(texts).join(
        _count_unshared_shingles(texts, width, percent), _DIGEST_COLUMNS, "left"
    )
    schema = "digest_1 bigint, digest_2 bigint, doc_id bigint, size bigint, shingles array<bigint>"
    sets = with_counts.fillna({"n_private": 0}).mapInArrow(add_shingle_sets, schema)
    return sets.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return the texts that share enough ``shingles`` to match, with their prefix ``groups`` and ``main_hub``.

    ``main_hub`` is the median hub of a text's shared shingles, so it is the majority hub if there is one.
    A pair is compared in the group of its rarest common shingle. A text's ``reach`` in a group is
    therefore the length of the suffix starting at its first shingle with that hub.
    """
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_texts"), F.min("node").alias("hub")
    )
    # Materialise the counts so the join shares no shuffle with them and AQE can split a skewed shingle.
    by_frequency = (
        postings.join(store(shingle_stats.filter("n_texts > 1")), "shingle")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_texts", "shingle", "hub"))).alias(
                "shared"
            )
        )
        .selectExpr("node", "size", "shared.shingle AS shingles", "shared.hub AS hubs")
        .withColumn("n_shared", F.array_size("shingles"))
        .filter(f"100L * n_shared >= {percent} * size")
    )
    group_expr = (
        "named_struct('hub', hub, 'reach', n_shared - array_position(hubs, hub) + 1)"
    )
    prefix_expr = f"slice(hubs, 1, int(n_shared - ({percent} * size + 99) div 100 + 1))"
    return by_frequency.selectExpr(
        "node",
        "size",
        "shingles",
        "bigint(n_shared) AS n_shared",
        f"transform(array_distinct({prefix_expr}), hub -> {group_expr}) AS groups",
        "get(sort_array(hubs), int(n_shared div 2)) AS main_hub",
    )


def _build_main_hub_tasks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash texts with the same main hub into blocks. Each text goes to up to two, so components can span blocks."""
    members = candidates.selectExpr(
        "main_hub AS hub", "node", "node AS component", "n_shared AS reach"
    )
    groups = members.groupBy("hub").agg(
        F.expr(f"ceil(sum(reach + {_TEXT_WEIGHT}) / {block_shingles}) AS n_blocks")
    )
    task_ids = [
        F.xxhash64("hub", F.pmod(F.xxhash64("node", F.lit(seed)), "n_blocks"))
        for seed in range(2)
    ]
    return lookup_join(members, groups, ["hub"], "inner", salt=False).select(
        F.explode(F.array_distinct(F.array(*task_ids))).alias("task"),
        F.lit(0).alias("side"),
        "node",
        "component",
        "reach",
    )


def _assign_blocks(
    candidates: DataFrame, block_shingles: int, store: Store
) -> DataFrame:
    """Split groups that span several components into blocks, ordering members by large component and then by size."""
    members = store(
        candidates.selectExpr(
            "node",
            "component",
            "size",
            f"n_shared + {_TEXT_WEIGHT} AS weight",
            "inline(groups)",
        )
    )
    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("part_weight")
    )
    groups = component_weights.groupBy("hub").agg(
        F.count("*").alias("n_parts"), F.sum("part_weight").alias("group_weight")
    )
    sort_keys = lookup_join(
        component_weights, groups.filter("n_parts > 1"), ["hub"], "inner", salt=False
    ).selectExpr(
        "hub",
        "component",
        "group_weight",
        f"if(2 * part_weight >= {block_shingles}, component, -1) AS family",
    )
    with_running_weight = add_running_aggregates(
        store(
            lookup_join(members, sort_keys, ["hub", "component"], "inner", salt=False)
        ),
        ["hub"],
        F.struct("family", "size", F.shiftright("node", 33)),
        ["node"],
        so_far=RunningAggregate(F.sum, F.col("weight")),
    )
    block_id = f"(so_far - weight) div {block_shingles} AS id"
    is_split = f"group_weight > {block_shingles} AS is_split"
    return with_running_weight.selectExpr(
        "hub", block_id, is_split, "node", "component", "reach"
    )


def _block_signature(members: pa.Table) -> pa.Table:
    [rows] = members.combine_chunks().to_batches()
    root = trees.leaf_signatures(rows).parents(np.array([0]))
    components = rows["component"].to_numpy()
    fields = root._replace(bitmap=[root.bitmap.tobytes()])._asdict()
    component_range = {"low": [components.min()], "high": [components.max()]}
    return pa.table(
        {"hub": rows["hub"][:1], "id": rows["id"][:1], **fields, **component_range}
    )


def _find_block_pairs(
    members: DataFrame, max_block_id: int, percent: int, store: Store
) -> DataFrame:
    """Traverse each group's tree to find the ``left`` and ``right`` block pairs that may contain a new match."""

    def may_be_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def to_signatures(nodes: pa.Array) -> trees.Signatures:
            bitmaps = np.frombuffer(
                b"".join(nodes.field("bitmap").to_pylist()), np.uint64
            ).reshape(len(nodes), -1)
            return trees.Signatures(
                bitmaps,
                *(
                    nodes.field(name).to_numpy()
                    for name in trees.Signatures._fields[1:]
                ),
            )

        return pa.array(
            trees.may_be_similar(to_signatures(left), to_signatures(right), percent)
        )

    levels = [
        store(
            members.groupBy("hub", "id").applyInArrow(
                _block_signature, f"{_BLOCK_SCHEMA}, low bigint, high bigint"
            )
        )
    ]
    while max_block_id >= _FAN_OUT ** len(levels):
        by_parent = levels[-1].groupBy("hub", F.expr(f"id div {_FAN_OUT} AS id"))
        min_aggs = [F.min(name).alias(name) for name in ("smallest", "low")]
        max_aggs = [
            F.max(name).alias(name) for name in ("largest", "reach", "slack", "high")
        ]
        levels.append(
            store(
                by_parent.agg(
                    F.bitmap_or_agg("bitmap").alias("bitmap"), *min_aggs, *max_aggs
                )
            )
        )

    pairs = levels[-1].selectExpr("hub", "0L AS left", "0L AS right").distinct()
    for level in reversed(levels):
        for side in ("left", "right"):
            children = level.selectExpr(
                "hub", f"id div {_FAN_OUT} AS {side}", f"struct(*) AS {side}_node"
            )
            pairs = pairs.join(children, ["hub", side])
        pairs = store(
            pairs.filter("left_node.id <= right_node.id")
            .filter(
                "least(left_node.low, right_node.low) < greatest(left_node.high, right_node.high)"
            )
            .select(
                "*",
                F.explode(
                    F.array(
                        F.arrow_udf(may_be_similar, "boolean")(
                            "left_node", "right_node"
                        )
                    )
                ).alias("open"),
            )
            .filter("open")
            .selectExpr("hub", "left_node.id AS left", "right_node.id AS right")
        )
    return pairs.filter("left < right")


def _build_exhaustive_tasks(
    candidates: DataFrame, percent: int, block_shingles: int, store: Store
) -> DataFrame:
    """Build tasks that together cover every similar pair between different components of ``candidates``."""
    members = store(_assign_blocks(candidates, block_shingles, store))
    tasks = members.selectExpr(
        "xxhash64(hub, id, id) AS task", "0 AS side", "node", "component", "reach"
    )
    if max_block_id := members.agg(F.max("id")).first()[0]:
        split_members = members.filter("is_split")
        texts = candidates.join(split_members, "node", "left_semi").select(
            "node", "size", "n_shared", "shingles"
        )
        texts = store(
            texts.withColumn(
                "bitmap", F.arrow_udf(trees.build_compact_bitmaps, "binary")("shingles")
            )
        )
        with_shingles = split_members.join(
            texts.select("node", "size", "shingles"), "node"
        )
        sides = _find_block_pairs(
            with_shingles, max_block_id, percent, store
        ).selectExpr(
            "hub",
            "xxhash64(hub, left, right) AS task",
            "stack(2, 1, left, 2, right) AS (side, id)",
        )
        pair_tasks = sides.join(split_members, ["hub", "id"]).select(*tasks.columns)
        tasks = tasks.union(
            _run_tasks(
                pair_tasks,
                texts,
                trees.filter_members_with_candidates,
                percent,
                _TASK_SCHEMA,
                "bitmap",
            )
        )
    return tasks


def _run_tasks(
    tasks: DataFrame,
    texts: DataFrame,
    work: Callable,
    percent: int,
    schema: str,
    content: str = "shingles",
) -> DataFrame:
    payload_columns = ["size", "n_shared", content]
    members = tasks.join(texts.select("node", *payload_columns), "node").select(
        *tasks.columns, *payload_columns
    )
    ordered = members.repartition("task").sortWithinPartitions(
        "task", "side", "size", "component", "node"
    )
    return ordered.mapInArrow(
        lambda batches: (
            work(rows, percent) for rows in trees.rebatch_by_task(batches)
        ),
        schema,
    )


def _relabel_components(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    label_mapping = merges.selectExpr("node AS component", "component AS merged_into")
    joined = lookup_join(nodes, label_mapping, ["component"], salt=False)
    return joined.withColumn("component", F.coalesce("merged_into", "component")).drop(
        "merged_into"
    )


def _cluster_texts(
    docs: DataFrame, width: int, percent: int, block_shingles: int
) -> DataFrame:
    """Return each distinct text's ``n_shingles`` and ``component_id``; ``leads`` flags a component's representative."""
    with temporary_staging(docs.sparkSession) as store, session_settings(
        docs.sparkSession, _SPARK_CONF
    ):
        sets = store(_build_shingle_sets(docs, width, percent))
        candidates = store(_find_candidates(sets, percent, store)).withColumn(
            "component", F.col("node")
        )

        def find_merges(tasks: DataFrame) -> DataFrame:
            edges = _run_tasks(
                tasks,
                candidates,
                trees.merge_components,
                percent,
                "component bigint, reaches bigint",
            )
            return connected_components(edges, store)

        first_pass = find_merges(_build_main_hub_tasks(candidates, block_shingles))
        second_pass = find_merges(
            _build_exhaustive_tasks(
                _relabel_components(candidates, first_pass),
                percent,
                block_shingles,
                store,
            )
        )

        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", *_DIGEST_COLUMNS
        )
        texts = sets.select(
            sort_key.alias("claim"), "size", F.col("node").alias("component")
        )
        texts = store(
            _relabel_components(_relabel_components(texts, first_pass), second_pass)
        )
        representatives = texts.groupBy("component").agg(F.min("claim").alias("leader"))
        return stage(
            lookup_join(
                texts, representatives, ["component"], "inner", salt=False
            ).selectExpr(
                *[f"claim.{name}" for name in _DIGEST_COLUMNS],
                "size AS n_shingles",
                "leader.doc_id AS component_id",
                "claim = leader AS leads",
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add each row's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    A text's shingles are its distinct n-grams of ``width`` words, with A to Z lowercased. A shorter
    text forms a single shingle. Two texts match if their Jaccard similarity is at least ``percent``
    percent. A null text or one without words matches nothing, not even an identical one. All rows are
    preserved, including those with a duplicate ``doc_id``, which by itself does not connect them. A
    component whose ``doc_id`` values are all null has a null id. Empty input gives an empty result.
    """
    rows = stash_columns(docs, doc_id=F.col("doc_id").cast("bigint"), **_digest())
    clustered = lookup_join(
        rows,
        _cluster_texts(docs, width, percent, block_shingles),
        _DIGEST_COLUMNS,
        "inner",
    )
    clustered = clustered.withColumn(
        "component_id", F.expr("if(n_shingles = 0, doc_id, component_id)")
    )
    return restore_columns(clustered, docs, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each :func:`cluster_near_duplicates` cluster.

    Ties are broken by a hash of the row's values. Rows without words are singleton clusters and are all kept.
    """
    representatives = _cluster_texts(docs, width, percent, block_shingles).filter(
        "leads AND n_shingles > 0"
    )
    rows = stash_columns(docs, doc_id=F.col("doc_id").cast("bigint"), **_digest())
    row_hash = F.xxhash64(*[name for name, dtype in rows.dtypes if "map<" not in dtype])
    deduplicated = restore_columns(
        _deduplicate_by_text(rows, row_hash).join(
            representatives, _DIGEST_COLUMNS, "left_semi"
        ),
        docs,
    )
    return deduplicated.union(docs.filter(~sanitize_text().rlike(r"\S")))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return every similar pair of distinct texts as ``doc_id``, ``other_id`` and ``jaccard``.

    Identical texts are represented by their smallest ``doc_id``. A cluster of n near-duplicates has up to
    n(n - 1)/2 pairs, so prefer :func:`cluster_near_duplicates` (same matching rules) when components are enough.
    """
    with temporary_staging(docs.sparkSession) as store, session_settings(
        docs.sparkSession, _SPARK_CONF
    ):
        sets = store(_build_shingle_sets(docs, width, percent))
        candidates = store(_find_candidates(sets, percent, store)).withColumn(
            "component", F.col("node")
        )
        tasks = _build_exhaustive_tasks(candidates, percent, block_shingles, store)
        pairs = _run_tasks(
            tasks,
            candidates,
            trees.list_similar_pairs,
            percent,
            "one bigint, other bigint, jaccard double",
        )
        pairs = pairs.distinct()
        for side in ("one", "other"):
            pairs = pairs.join(
                sets.selectExpr(f"node AS {side}", f"doc_id AS {side}_doc"), side
            )
        sorted_ids = F.array_sort(F.array("one_doc", "other_doc"))
        return stage(
            pairs.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "jaccard",
            )
        )
