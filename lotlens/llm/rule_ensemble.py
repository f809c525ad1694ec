"""An interpretable rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees are trained on text statistics, and every root-to-node path becomes a conjunctive
rule. Lasso logistic regression selects a small subset. The selected rules compile into one column
expression, so scoring a corpus takes a single scan with no shuffle.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.frames import restore_columns, stash_columns
from lotlens.llm.logistic import fit_logistic, sigmoid
from lotlens.llm.text_statistics import text_statistics

# Features available to rules, as SQL expressions over the text statistics. A ratio with a zero denominator is 0.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "top_word_share": "top_word_count / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "commas_per_word": "n_commas / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}

_BINS = 128
_LEARNING_RATE = 0.3
# Fraction of features sampled per tree, so that the rules do not all depend on the same feature.
_FEATURE_FRACTION = 0.6
_LEAF_PENALTY = 1.0
_MIN_GAIN = 2.0


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        """Return the condition as a Spark SQL predicate."""
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are the ``intercept`` plus the weights of the matching rules."""

    intercept: float
    rules: Sequence[tuple[Rule, float]] = ()

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the :data:`FEATURES` columns."""
        terms = [
            f"if({' AND '.join(map(Condition.sql, rule))}, {weight!r}D, 0D)"
            for rule, weight in self.rules
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )

    def to_json(self) -> str:
        """Serialize the model for :meth:`from_json`."""
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model written by :meth:`to_json`."""
        payload = json.loads(text)
        rules = tuple(
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], rules)


def _extend_rule(path: Rule, condition: Condition) -> Rule:
    """Add ``condition`` to ``path``, replacing any earlier (looser) condition with the same feature and direction."""
    return tuple(
        sorted(
            [
                condition,
                *(existing for existing in path if existing[:2] != condition[:2]),
            ]
        )
    )


def _best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the highest second-order split gain and the last bin on the left side of that split."""
    cum_residual = np.bincount(bins, residuals).cumsum()
    cum_hessian = np.bincount(bins, hessians).cumsum()
    left_scores = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
    gains = (
        left_scores
        + (cum_residual[-1] - cum_residual) ** 2
        / (cum_hessian[-1] - cum_hessian + _LEAF_PENALTY)
        - left_scores[-1]
    )
    return gains.max(), gains.argmax()


def generate_tree_paths(
    features: dict[str, np.ndarray], labels: np.ndarray, n_trees: int, depth: int
) -> Iterator[Rule]:
    """Train gradient-boosted trees and yield the decision path to every non-root node."""
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
    bins = {
        name: np.searchsorted(np.unique(np.quantile(values, quantiles)), values)
        for name, values in features.items()
    }
    logits = np.full(len(labels), _prior_logit(labels))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.choice(
            list(features), round(_FEATURE_FRACTION * len(features)), replace=False
        ).tolist()
        nodes = [((), np.arange(len(labels)), 0)]
        while nodes:
            path, rows, level = nodes.pop()
            split_features = sampled_features if level < depth else ()
            splits = [
                (*_best_split(bins[name][rows], residuals[rows], hessians[rows]), name)
                for name in split_features
            ]
            gain, split_bin, name = max(splits, default=(0, None, None))
            if gain < _MIN_GAIN:
                logits[rows] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (hessians[rows].sum() + _LEAF_PENALTY)
                )
                continue
            left_rows = rows[bins[name][rows] <= split_bin]
            right_rows = rows[bins[name][rows] > split_bin]
            threshold = (
                float(
                    features[name][left_rows].max() + features[name][right_rows].min()
                )
                / 2
            )
            for above, child_rows in ((False, left_rows), (True, right_rows)):
                nodes.append(
                    (
                        _extend_rule(path, Condition(name, above, threshold)),
                        child_rows,
                        level + 1,
                    )
                )
                yield nodes[-1][0]


def _prior_logit(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))


def _fit_rule_weights(
    rules: Sequence[Rule],
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    lasso: float,
) -> RuleEnsemble:
    # Deduplicate rules that match the same rows, keeping the shortest.
    rule_by_mask = {}
    for rule in sorted(set(rules), key=lambda rule: (len(rule), rule)):
        mask = np.all(
            [(features[name] > threshold) == above for name, above, threshold in rule],
            axis=0,
        )
        rule_by_mask.setdefault(mask.tobytes(), rule)
    if not rule_by_mask:
        return RuleEnsemble(_prior_logit(labels))

    packed_masks = np.packbits(
        np.column_stack([np.frombuffer(mask, bool) for mask in rule_by_mask]), axis=1
    )
    patterns, pattern_ids, counts = np.unique(
        packed_masks, axis=0, return_inverse=True, return_counts=True
    )
    positive_rates = np.bincount(pattern_ids.ravel(), labels) / counts
    intercept, weights = fit_logistic(
        np.unpackbits(patterns, axis=1, count=len(rule_by_mask)),
        positive_rates,
        counts,
        lasso,
    )
    return RuleEnsemble(
        intercept,
        tuple(pair for pair in zip(rule_by_mask.values(), weights.tolist()) if pair[1]),
    )


def _with_features(df: DataFrame) -> DataFrame:
    stats_df = df.select("*", text_statistics())
    return stats_df.withColumns(
        {name: F.expr(f"double({formula})") for name, formula in FEATURES.items()}
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    n_trees: int = 24,
    depth: int = 3,
    lasso: float = 1e-3,
) -> RuleEnsemble:
    """Fit a model that predicts ``quality`` (0 or 1) from ``text``, joining ``labels`` to ``docs`` on ``doc_id``.

    Training uses at most ``max_rows`` labelled documents, sampled by id hash, and only features of their
    text. Null ids and labels are ignored, multiple labels for an id are averaged, and repeated documents
    are deduplicated. With no labels, the model scores every text 0.5.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = _with_features(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels_df), "doc_id")
    )
    sample = labelled_df.select("doc_id", "label", *FEATURES).distinct()
    sample = sample.orderBy(F.xxhash64(*sample.columns)).limit(max_rows).toArrow()

    features = {name: sample[name].to_numpy() for name in FEATURES}
    targets = sample["label"].to_numpy()
    rules = (
        list(generate_tree_paths(features, targets, n_trees, depth))
        if len(targets)
        else []
    )
    return _fit_rule_weights(rules, features, targets, lasso)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add a quality ``score`` for each full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null text is scored as an empty string, whose statistics are all 0. All rows are preserved, and
    identical texts get identical scores. Empty input gives an empty result.
    """
    scored_df = _with_features(stash_columns(docs, text=F.col("text"))).withColumn(
        "score", model.score()
    )
    scored_df = scored_df.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
    return restore_columns(scored_df, docs, "score", "predicted")
