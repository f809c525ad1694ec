"""Test the signature-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotlens.definitions import build_sql_definition
from lotlens.llm import jaccard_join, signature_trees
from lotlens.llm.components import connected_components
from lotlens.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from lotlens.llm.queries import duplicate_components
from lotlens.operators.columns import literal_table
from lotlens.workspace import stage
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_similar_pairs(sets):
    overlaps = {
        (i, j): (len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in overlaps.items()
        if 100 * intersection >= 80 * union
    }


def connected_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicate clusters around the threshold, a chain, templated pages, exact ties and very short texts."""
    numbered_words = [f"w{n}" for n in range(200)]
    return [
        *[
            replace_random_words(generate_text("family", 150), n, n % 5) + f" end{n}"
            for n in range(90)
        ],
        *[
            replace_random_words(
                generate_text(n // 3, 40 + 10 * (n // 3)), n, 2 * (n % 3)
            )
            for n in range(60)
        ],
        *[" ".join(numbered_words[start : start + 80]) for start in range(0, 120, 6)],
        *[
            f"{generate_text('template', 100)} {generate_text(-n, 5 + n % 20)}"
            for n in range(1, 40)
        ],
        *[" ".join(f"t{n}" for n in range(length)) for length in (14, 12, 10)],
        *["One two", "one\tTWO", "one two three", "É", "é"],
    ]


def test_hot_shingle_is_split_by_skew_join(spark, configure, capsys):
    skew_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "2",
    }
    configure(
        {
            f"spark.sql.adaptive.{name}": value
            for name, value in (
                skew_conf | {"advisoryPartitionSizeInBytes": "1k"}
            ).items()
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sets = spark.range(5_000).selectExpr(
        "id AS node", "1L AS size", "array(7L) AS shingles"
    )
    candidates = jaccard_join._find_candidates(stage(sets), 80, stage)
    assert len(candidates.collect()) == 5_000
    candidates.explain()
    assert "skew=true" in capsys.readouterr().out


def test_templated_pages_shuffle_bitmaps_and_few_shingles_across_blocks(
    spark, monkeypatch
):
    shuffled_rows = Counter()
    run_tasks = jaccard_join._run_tasks

    def run_tasks_spy(tasks, texts, task_fn, percent, schema, content="shingles"):
        shuffled_rows[content] += tasks.filter("side > 0").count()
        return run_tasks(tasks, texts, task_fn, percent, schema, content)

    monkeypatch.setattr(jaccard_join, "_run_tasks", run_tasks_spy)
    pages = [
        f"{generate_text(n % 12, 40)} {generate_text('template', 130)} {generate_text(100 + n // 12, 40)}"
        for n in range(144)
    ]
    assert find_similar_pairs(
        documents(spark, enumerate(pages)), block_shingles=1_500
    ).isEmpty()
    assert (
        shuffled_rows["bitmap"] > 144
        and shuffled_rows["shingles"] < shuffled_rows["bitmap"] / 20
    )


def test_finds_all_similar_pairs_across_blocks(spark, texts):
    actual = find_similar_pairs(
        documents(spark, enumerate(texts)), block_shingles=1_500
    )
    assert {
        (left, right): jaccard for left, right, jaccard in actual.collect()
    } == brute_force_similar_pairs(list(map(shingles, texts)))


def test_components_span_blocks_and_preserve_edge_case_rows(spark, texts):
    sets = list(map(shingles, texts + texts[:5]))
    labels = connected_component_labels(len(sets), brute_force_similar_pairs(sets))
    expected = [(100 + n, len(sets[n]), 100 + label) for n, label in enumerate(labels)]
    expected += [
        (doc_id, len(shingles(text)), doc_id)
        for doc_id, text, _ in make_edge_case_documents()
    ] + [(None, len(sets[0]), 100)]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(texts + texts[:5], 100),
                *make_edge_case_documents(),
                (None, texts[0]),
            ],
        )
    )
    actual = cluster_near_duplicates(docs, block_shingles=1_500)
    assert Counter(
        collect_sorted_rows(
            actual.filter("node = 'mine'"), "doc_id", "n_shingles", "component_id"
        )
    ) == Counter(expected)


def test_components_match_sql_definition(spark, medium_dir):
    expected = run_sql(build_sql_definition("duplicate_components"), medium_dir)
    assert_same_rows(duplicate_components(spark, medium_dir), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    duplicates = [
        (21, generate_text(0)),
        (20, generate_text(0).upper().replace("É", "é")),
        (None, generate_text(0)),
        (22, replace_random_words(generate_text(0), 0, 1)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), *duplicates])
    )
    deduplicated = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        -6,
        1,
        2,
        3,
        4,
        5,
        5,
        7,
        20,
        None,
        None,
    ]
    assert deduplicated.columns == docs.columns


def make_task_batch(sets):
    sizes = [len(shingles) for shingles in sets]
    zeros = [0] * len(sets)
    columns = {
        "task": zeros,
        "side": zeros,
        "component": range(len(sets)),
        "size": sizes,
        "reach": sizes,
    }
    return pa.record_batch({**columns, "shingles": list(map(sorted, sets))})


def test_near_duplicate_cluster_needs_one_comparison_per_member(monkeypatch):
    comparisons, intersect = [], np.intersect1d
    monkeypatch.setattr(
        np,
        "intersect1d",
        lambda *args, **kwargs: comparisons.append(1) or intersect(*args, **kwargs),
    )
    merged = signature_trees.merge_components(
        make_task_batch([{*range(100), 1_000 + n} for n in range(1_000)]), 80
    )
    assert merged["reaches"].to_pylist() == [0] * 999 and len(comparisons) == 999


def test_trees_prune_dissimilar_sets_and_miss_no_pairs_on_bit_collisions():
    rng = random.Random(0)
    dissimilar = make_task_batch(
        [set(rng.sample(range(10**9), 100)) for _ in range(200)]
    )
    assert (
        sum(
            map(
                len,
                signature_trees.generate_candidate_pairs(
                    dissimilar, 80, np.arange(200)
                ),
            )
        )
        == 0
    )

    colliding = [
        {(n << 20) + n % 3 for n in rng.sample(range(30), 26)} for _ in range(70)
    ]
    actual = signature_trees.list_similar_pairs(
        make_task_batch(colliding), 80
    ).to_pylist()
    assert {
        (pair["one"], pair["other"]): pair["jaccard"] for pair in actual
    } == brute_force_similar_pairs(list(colliding))


def test_bitmap_filter_has_no_false_negatives_across_widths():
    rng = random.Random(0)
    pools = [rng.sample(range(10**9), size) for size in range(8, 200, 3)]
    sets = sorted(
        (
            set(pool[: len(pool) * percent // 100])
            for pool in pools
            for percent in (100, 82, 40)
        ),
        key=len,
    )
    task = make_task_batch(sets)
    bitmaps = task.drop_columns("shingles").append_column("n_shared", task["size"])
    candidates = signature_trees.filter_members_with_candidates(
        bitmaps.append_column(
            "bitmap", signature_trees.build_compact_bitmaps(task[-1])
        ),
        80,
    )
    assert {row for pair in brute_force_similar_pairs(sets) for row in pair} <= set(
        candidates["component"].to_pylist()
    )
    assert len(candidates) < 0.75 * len(sets)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [*zip(path, path[1:]), *[(59, leaf) for leaf in range(20, 60)]]
    actual = connected_components(
        literal_table(spark, edges, "one bigint, other bigint")
    )
    assert collect_sorted_rows(actual) == [
        (node, 0 if node < 20 else 20) for node in range(60) if node not in (0, 20)
    ]
