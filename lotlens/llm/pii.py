"""PII detection and masking with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span. Spark counts the evidence
patterns across the corpus. From those counts, expectation-maximisation (EM) estimates each
labeler's reliability per span kind, separately for PII and non-PII spans. The resulting soft labels
train the logistic classifier that scores each span. Neither pass shuffles any text.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.batches import SMALL_BATCH_CONF, apply_text_udf
from lotlens.llm.frames import restore_columns, stash_columns
from lotlens.llm.logistic import fit_logistic, sigmoid
from lotlens.llm.pii_labelers import LABELERS, Evidence, gather_evidence
from lotlens.llm.pii_spans import KINDS, Span, find_candidate_spans
from lotlens.workspace import session_settings

# Prior vote probabilities per labeler as [negative, abstain, positive], first for non-PII spans and then
# for PII spans. A real number almost never fails its checksum, but one in ten other numbers passes by chance.
_PRIOR_VOTES = {
    "form": [[0.6, 0.2, 0.2], [0.02, 0.2, 0.78]],
    "checksum": [[0.45, 0.5, 0.05], [0.0005, 0.5, 0.4995]],
    "gazetteer": [[0.33, 0.6, 0.07], [0.01, 0.6, 0.39]],
    "cue": [[0.36, 0.6, 0.04], [0.02, 0.6, 0.38]],
    "setting": [[0.12, 0.8, 0.08], [0.02, 0.8, 0.18]],
}
_PRIOR_RATES = np.array([_PRIOR_VOTES[name] for name in LABELERS])
_CLASS_PRIOR = 0.35
# Prior strength, as a pseudo-count of spans. The checksum prior follows from arithmetic, so it is stronger.
_PRIOR_SPANS = 20
_PRIOR_PSEUDO_COUNTS = _PRIOR_RATES * [
    [[300 if name == "checksum" else _PRIOR_SPANS]] for name in LABELERS
]
# Clip the estimated PII fraction to this range so that a span's kind alone never determines its label.
_CLASS_PRIOR_BOUNDS = (0.2, 0.8)
_EM_ROUNDS = 200
_RIDGE = 1e-3

_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "votes": pa.list_(pa.int32()),
            "traits": pa.list_(pa.string()),
        }
    )
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression classifier for PII spans.

    ``reliabilities`` holds the estimated vote accuracy on non-PII and PII spans, by kind and labeler.
    ``weights`` holds each kind's intercept and the coefficients of its vote and trait features.
    """

    reliabilities: Mapping[str, Mapping[str, Sequence[float]]]
    weights: Mapping[str, float]

    def score(self, evidence: Evidence) -> float:
        """Return the probability that a span with ``evidence`` is PII, or 0 if all labelers abstain."""
        if not any(evidence.votes):
            return 0.0
        return float(
            sigmoid(
                sum(
                    self.weights.get(name, 0.0)
                    for name in (evidence.kind, *_extract_features(evidence))
                )
            )
        )

    def accept(self, text: str, threshold: float) -> dict[Span, float]:
        """Return the base spans of ``text`` and the candidates scoring at least ``threshold``, with their scores."""
        candidates = sorted(
            find_candidate_spans(text),
            key=lambda span: (KINDS.index(span.kind), span.start, span.end),
        )
        scores = {span: self.score(gather_evidence(text, span)) for span in candidates}
        return {
            span: score
            for span, score in scores.items()
            if span.base or score >= threshold
        }

    def to_json(self) -> str:
        """Serialize the model for :meth:`from_json`. The output contains no training text."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "SpanClassifier":
        """Deserialize a model written by :meth:`to_json`."""
        return cls(**json.loads(text))


def _extract_features(evidence: Evidence) -> list[str]:
    vote_features = [
        f"{evidence.kind}: {labeler} {vote:+}"
        for labeler, vote in zip(LABELERS, evidence.votes)
        if vote
    ]
    return [*vote_features, *evidence.traits]


def _posterior(votes: np.ndarray, rates: np.ndarray, class_prior: float) -> np.ndarray:
    """Return the posterior PII probability of each vote pattern, or 0 where all labelers abstain."""
    neg_likelihood, pos_likelihood = (
        rates[np.arange(len(rates)), :, votes + 1].prod(axis=1).T
    )
    return (
        votes.any(axis=1)
        * class_prior
        * pos_likelihood
        / (class_prior * pos_likelihood + (1 - class_prior) * neg_likelihood)
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's per-class reliability and each vote pattern's PII probability for one span kind.

    The classes are estimated separately, so a negative vote can be decisive even if a positive vote is weak.
    Labelers are assumed to be better than chance: when all non-abstaining labelers agree, abstentions
    cannot make the prediction less confident than it is under the prior.
    """
    rates = _PRIOR_RATES
    class_prior = _CLASS_PRIOR
    one_hot_votes = np.eye(3)[votes + 1]
    for _ in range(_EM_ROUNDS):
        pii_probs = _posterior(votes, rates, class_prior)
        vote_counts = (
            np.einsum("cp,plv->lcv", counts * [1 - pii_probs, pii_probs], one_hot_votes)
            + _PRIOR_PSEUDO_COUNTS
        )
        rates = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        class_prior = (
            (counts @ pii_probs + _PRIOR_SPANS * _CLASS_PRIOR)
            / (counts.sum() + _PRIOR_SPANS)
        ).clip(*_CLASS_PRIOR_BOUNDS)
    correct_rates = np.column_stack([rates[:, 0, 0], rates[:, 1, 2]])
    prior_probs = _posterior(votes, _PRIOR_RATES, _CLASS_PRIOR)
    lower = np.where((votes >= 0).all(axis=1), prior_probs, 0)
    upper = np.where((votes <= 0).all(axis=1), prior_probs, 1)
    return correct_rates / (rates[:, :, 0] + rates[:, :, 2]), pii_probs.clip(
        lower, upper
    )


def _fit_kind(
    kind: str, patterns: Sequence[Evidence], counts: np.ndarray
) -> tuple[dict, dict]:
    """Fit the labeler reliabilities and logistic weights for one span kind."""
    votes = np.array([pattern.votes for pattern in patterns], int).reshape(
        -1, len(LABELERS)
    )
    reliabilities, pii_probs = estimate_reliabilities(votes, counts)
    # Add synthetic vote/trait combinations labelled by the prior, so a labeler that always abstained still gets a weight.
    # Weight observed patterns by log count, or the frequent ones would dominate the fit.
    all_traits = sorted({(), *(pattern.traits for pattern in patterns)})
    all_votes = filter(any, product((-1, 0, 1), repeat=len(LABELERS)))
    synthetic = [
        Evidence(kind, *evidence) for evidence in product(all_votes, all_traits)
    ]
    prior_probs = _posterior(
        np.array([pattern.votes for pattern in synthetic]), _PRIOR_RATES, _CLASS_PRIOR
    )
    rows = [_extract_features(pattern) for pattern in (*patterns, *synthetic)]
    targets = np.concatenate([pii_probs, prior_probs])
    prior_weights = np.full(len(synthetic), np.log1p(_PRIOR_SPANS) / len(synthetic))
    names = sorted(set().union(*rows))
    sample_weights = np.concatenate(
        [np.log1p(counts) * votes.any(axis=1), prior_weights]
    )
    features = np.array([[name in row for name in names] for row in rows])
    intercept, coefficients = fit_logistic(
        features, targets, sample_weights, ridge=_RIDGE / sample_weights.sum()
    )
    return dict(zip(LABELERS, reliabilities.tolist())), {
        kind: intercept,
        **dict(zip(names, coefficients.tolist())),
    }


def train_classifier(counts: Mapping[Evidence, int]) -> SpanClassifier:
    """Train a span classifier from the ``counts`` of a corpus's evidence patterns."""
    reliabilities, weights = {}, {}
    for kind in KINDS:
        patterns = sorted(pattern for pattern in counts if pattern.kind == kind)
        reliabilities[kind], kind_weights = _fit_kind(
            kind, patterns, np.array([counts[pattern] for pattern in patterns], float)
        )
        weights |= kind_weights
    return SpanClassifier(reliabilities, weights)


def extract_evidence_patterns(text: str) -> set[Evidence]:
    """Return the distinct evidence patterns of the candidate spans in ``text``."""
    return {gather_evidence(text, span) for span in find_candidate_spans(text)}


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabelled ``text`` of ``docs``. Empty input falls back to the priors.

    Each evidence pattern is counted once per document. Only the pattern counts are collected to the
    driver, and the labelers can produce fewer than 50,000 distinct patterns.
    """

    def extract_batch_patterns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(extract_evidence_patterns(text)) for text in texts.to_pylist()],
            _EVIDENCE_TYPE,
        )

    evidence = apply_text_udf(
        extract_batch_patterns,
        "array<struct<kind: string, votes: array<int>, traits: array<string>>>",
    )
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        pattern_counts = (
            docs.select(F.inline(evidence)).groupBy(*Evidence._fields).count().collect()
        )
    return train_classifier(
        {
            Evidence(kind, tuple(votes), tuple(traits)): n
            for kind, votes, traits, n in pattern_counts
        }
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Add the PII ``spans`` of each full ``text``, with fields ``kind``, ``start``, ``end``, ``base`` and ``score``.

    Offsets are zero-based code points, with ``end`` exclusive. Base spans are always included; other
    candidates must score at least ``threshold``. Spans are sorted by kind in ``KINDS`` order, then by
    offset, and spans of different kinds may overlap. Null or empty text has no spans. All rows are
    preserved, including duplicates, and empty input gives an empty result.
    """

    def detect_spans(text: str) -> list[tuple]:
        return [
            (*span, score) for span, score in classifier.accept(text, threshold).items()
        ]

    spans = apply_text_udf(
        lambda texts: pa.array(list(map(detect_spans, texts.to_pylist())), _SPANS_TYPE),
        "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>",
    )
    # Wrap the UDF in explode so it is evaluated once, however many downstream expressions reference its result.
    return restore_columns(
        stash_columns(docs, spans=F.explode(F.array(spans))), docs, "spans"
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` with placeholders like ``[EMAIL]`` and add a ``masked`` flag.

    Overlapping spans merge into one placeholder, named after the first span's kind. Text without spans,
    including null, is unchanged and has ``masked`` set to false. Only modified texts are sent back from Python.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, classifier.accept(text, threshold))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    masked_text = apply_text_udf(mask_batch, "string")
    masked_df = stash_columns(
        docs, text=F.coalesce(masked_text, "text"), masked=masked_text.isNotNull()
    )
    return restore_columns(masked_df, docs, "text", "masked")
