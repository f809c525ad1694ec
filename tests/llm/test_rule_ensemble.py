"""Test the rule ensemble's lasso fit and its accuracy on held-out labels."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotlens.llm.frames import read_table
from lotlens.llm.logistic import fit_logistic, sigmoid
from lotlens.llm.queries import is_held_out, quality_scores
from lotlens.llm.rule_ensemble import (
    FEATURES,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from lotlens.llm.text_statistics import compute_text_statistics
from lotlens.operators.columns import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (3_000, 12))
    targets = rng.random(3_000) < sigmoid(2.0 * features[:, 0] - 3.0 * features[:, 1])
    intercept, weights = fit_logistic(features, targets, np.ones(3_000), lasso=0.01)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - targets) / 3_000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.01, 0.01], abs=1e-4)
        and np.abs(gradient[2:]).max() < 0.01
    )


def test_compiled_score_matches_rule_by_rule_evaluation(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    model = fit_rule_ensemble(docs, read_table(spark, medium_dir, "labels"))
    scored = score_quality(docs, model).toPandas()
    statistics = duckdb.from_arrow(
        pa.Table.from_struct_array(
            compute_text_statistics(pa.array(scored.text.fillna("")))
        )
    )
    features = statistics.project(
        ", ".join(f"{formula} AS {name}" for name, formula in FEATURES.items())
    ).df()
    logits = np.full(len(scored), model.intercept)
    for rule, weight in model.rules:
        logits += weight * np.all(
            [(features[name] > threshold) == above for name, above, threshold in rule],
            axis=0,
        )
    assert len(model.rules) > 1 and scored.score.to_numpy() == pytest.approx(
        sigmoid(logits)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores = quality_scores(spark, medium_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85

    flipped_labels = labels.withColumn(
        "quality", F.when(is_held_out(), 1 - labels.quality).otherwise(labels.quality)
    )
    altered_dir = write_tables(
        tmp_path,
        documents=docs.withColumn("source", F.lit("other")),
        labels=flipped_labels,
    )
    assert collect_sorted_rows(
        quality_scores(spark, altered_dir)
    ) == collect_sorted_rows(scores)


def test_learns_conjunction_with_few_rules_and_scores_edge_case_rows(spark):
    # Only texts that are both short and uppercase are labelled low quality.
    texts = [generate_text(n, 20 if n % 2 else 200) for n in range(400)]
    rows = [
        (100 + n, text.upper() if n % 3 == 0 else text) for n, text in enumerate(texts)
    ]
    true_labels = [(100 + n, int(n % 6 != 3)) for n in range(400)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *make_edge_case_documents()])
    )
    model = fit_rule_ensemble(
        docs,
        literal_table(
            spark,
            [*true_labels[:300], (None, 1), (5, None), (7, 0), (7, 1)],
            LABEL_SCHEMA,
        ),
    )
    assert len(model.rules) < 15 and RuleEnsemble.from_json(model.to_json()) == model

    scored = score_quality(docs, model).collect()
    assert [(row.doc_id, row.predicted) for row in scored[:400]] == true_labels
    assert len(scored) == docs.count() and all(
        0 <= row.score <= 1 and row.words == "mine" for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(2, 1), (4, 1)], 0.75)],
    ids=["none", "one class"],
)
def test_insufficient_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, make_edge_case_documents())
    model = fit_rule_ensemble(docs, literal_table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * len(make_edge_case_documents())
    )
    assert score_quality(documents(spark, []), model).collect() == []
