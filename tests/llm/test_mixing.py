"""Test that the mixing exponent meets its targets and each source meets its token budget."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.llm.mixing import (
    document_random_key,
    find_exponent,
    plan_mix,
    apply_mix_plan,
)
from lotlens.llm.queries import source_mix
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    write_tables,
)

SIZES = np.array([100.0, 1_000.0, 50_000.0])
ONCE = np.ones(3)


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def entropy(exponent):
    return -(weights(exponent) * np.log(weights(exponent))).sum()


@pytest.mark.parametrize("target", [0, 0.3, 0.75, 1])
def test_exponent_meets_target_entropy(target):
    exponent = find_exponent(SIZES, ONCE, 51_100, target, max_epochs=None)
    assert entropy(exponent) == pytest.approx(
        entropy(1) + target * (np.log(3) - entropy(1))
    )


def test_max_epochs_overrides_target_and_infeasible_budget_raises():
    assert (
        51_100 * weights(find_exponent(SIZES, ONCE, 51_100, 1, max_epochs=4)) / SIZES
    ).max() == pytest.approx(4)
    with pytest.raises(ValueError, match="do not fill"):
        find_exponent(SIZES, ONCE, 1_000_000, 0.5, max_epochs=4)


def test_sources_fill_budgets_in_permuted_blocks(spark):
    counts = {"large": 3_000, "middle": 600, None: 200}
    rows = [
        (1_000 * size + n, "x" * (1 + n % 20), source)
        for source, size in counts.items()
        for n in range(size)
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (1, "", "hollow")]))
    plan = plan_mix(docs, F.col("n_chars"), document_random_key(), block_tokens=100)
    mixed = apply_mix_plan(docs, document_random_key(), plan)
    sort_columns = ("position", "doc_id", "epoch")
    assert collect_sorted_rows(mixed, *sort_columns) == collect_sorted_rows(
        apply_mix_plan(docs.repartition(7), document_random_key(), plan), *sort_columns
    )

    samples = mixed.toPandas().fillna({"source": "null"})
    sources = plan.sources.collect()
    assert {row.source for row in sources} == set(counts) and set(samples["draw"]) == {
        "mine"
    }
    for row in sources:
        source_samples = samples[samples.source == (row.source or "null")]
        assert row.weight == pytest.approx(
            row.tokens**plan.exponent / sum(s.tokens**plan.exponent for s in sources)
        )
        assert abs(source_samples.n_chars.sum() - row.weight * 39_900) <= 10.5
        assert set(source_samples.doc_id.value_counts()) <= {
            row.full_epochs,
            row.full_epochs + 1,
        }
        assert source_samples.groupby(["epoch", "block"]).position.nunique().max() == 1
        assert source_samples.position.between(0, 1).all() and (
            source_samples.position < 0.5
        ).mean() == pytest.approx(0.5, abs=0.15)

    block_orders = (
        samples[samples.source == "null"]
        .sort_values("position")
        .groupby("epoch")
        .block.unique()
    )
    assert sorted(block_orders[0]) == sorted(block_orders[1]) and list(
        block_orders[0]
    ) != list(block_orders[1])


def test_mix_matches_sequential_sampling_up_to_budget(spark):
    docs = documents(
        spark,
        [(n, "x" * (1 + n % 17), "rare" if n % 8 == 0 else "web") for n in range(400)],
    )
    plan = plan_mix(docs, F.col("n_chars"), document_random_key(), block_tokens=40)
    # The reference uses Spark only for randomness: each document's random key and its block's rank in each epoch.
    keyed_docs = docs.join(
        plan.sources.select("source", "n_blocks"), "source"
    ).withColumn("draw", document_random_key())
    epochs = keyed_docs.selectExpr("*", "explode(sequence(0L, 4L)) AS epoch")
    ranked = epochs.withColumn(
        "rank", F.xxhash64("source", "epoch", F.pmod("draw", "n_blocks"))
    )

    totals = docs.toPandas().groupby("source").n_chars.sum()
    remaining_budget = (
        totals.sum() * totals**plan.exponent / (totals**plan.exponent).sum()
    ).round()
    expected = []
    for epoch, _, _, doc_id, source, n_chars in collect_sorted_rows(
        ranked, "epoch", "rank", "draw", "doc_id", "source", "n_chars"
    ):
        if n_chars / 2 < remaining_budget[source]:
            expected.append((doc_id, epoch))
        remaining_budget[source] -= n_chars
    assert collect_sorted_rows(
        apply_mix_plan(docs, document_random_key(), plan), "doc_id", "epoch"
    ) == sorted(expected)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_small_sources_are_upsampled_to_max_epochs(spark, tmp_path, rows):
    samples = source_mix(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert {row.source for row in samples} == {source for *_, source in rows}
    assert {
        row.epoch for row in samples if row.source != "books" and row.n_tokens
    } == set(range(4) if rows else ())
