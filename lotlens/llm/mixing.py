"""Temperature mixing: how much of each source to train on, and which documents in which order.

A source's weight is its share of tokens raised to an exponent, normalised. An exponent of 1 keeps the
natural proportions and 0 weights all sources equally. Bisection finds the exponent that meets a target.

Each source's token budget is then sampled in epochs. Its documents are hashed into blocks, and every
epoch is a new permutation of these blocks. All epochs but the last are complete; the last is cut off at
the document that comes closest to the budget. A document's uses can be computed from its source's row
of the plan alone, so no text is shuffled and no source is sorted in a single task.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.batches import SMALL_BATCH_CONF
from lotlens.llm.frames import restore_columns, stash_columns
from lotlens.operators.joins import lookup_join
from lotlens.operators.running import RunningAggregate, add_running_aggregates
from lotlens.workspace import session_settings, stage

_BISECTION_STEPS = 60
# The last epoch's running total is computed in parallel over 2**16 range buckets of its permutation.
_STRETCH_SHIFT = 48


class MixPlan(NamedTuple):
    """The chosen ``exponent``, and in ``sources`` one row per source with its ``tokens``, ``weight`` and ``budget``."""

    exponent: float
    sources: DataFrame


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies ``predicate``, which must be monotonic from ``safe`` to it."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def find_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    target_entropy: float,
    max_epochs: float | None,
) -> float:
    """Find the mixing exponent for a histogram in which ``counts[i]`` sources have ``sizes[i]`` tokens.

    Start from the largest exponent whose weights reach ``target_entropy``, on a scale from the entropy
    of the natural proportions (0) to that of uniform weights (1). Then increase it until no source is
    repeated for more than ``max_epochs``.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    def meets_target_entropy(exponent: float) -> bool:
        return entropy(exponent) >= entropy(1) + target_entropy * (
            entropy(0) - entropy(1)
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() <= max_epochs

    if not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must lie between 0 and 1")
    if max_epochs is not None and budget > max_epochs * (counts @ sizes):
        raise ValueError(
            f"{max_epochs} epochs of all sources do not fill a budget of {budget} tokens"
        )
    exponent = _bisect(meets_target_entropy, safe=0.0, wanted=1.0)
    return (
        exponent
        if max_epochs is None
        else _bisect(is_within_max_epochs, safe=1.0, wanted=exponent)
    )


def document_random_key(seed: int = 0) -> Column:
    """Return a deterministic random key. Rows with the same ``doc_id`` and ``text`` share it and are sampled together."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _block_rank(epoch_col: str) -> Column:
    """Return the sort key of a document's block in an epoch's permutation, spanning the full bigint range."""
    return F.xxhash64("source", epoch_col, F.pmod("draw", "n_blocks"))


def _partial_epoch_cutoffs(token_counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Return, per source, the ``last`` rank and random key included in its partial epoch."""
    ranked = lookup_join(token_counts, sources, ["source"], "inner").withColumn(
        "rank", _block_rank("full_epochs")
    )
    tokens_per_key = ranked.groupBy("source", "remainder", "rank", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    bucket = F.shiftright("rank", _STRETCH_SHIFT)
    running_total = RunningAggregate(F.sum, F.col("n_tokens"))
    return (
        add_running_aggregates(
            tokens_per_key, ["source"], bucket, ["rank", "draw"], so_far=running_total
        )
        .filter("so_far - n_tokens / 2 < remainder")
        .groupBy("source")
        .agg(F.max(F.struct("rank", "draw")).alias("last"))
    )


def plan_mix(
    docs: DataFrame,
    n_tokens: Column,
    random_key: Column,
    budget: int | None = None,
    target_entropy: float = 0.75,
    max_epochs: float | None = 4.0,
    block_tokens: int = 1 << 14,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens (by default the total in ``docs``) across the values of ``source``.

    ``random_key`` comes from :func:`document_random_key`. A null source is treated like any other. A
    null or negative token count is treated as 0, and a source without tokens gets no weight.
    ``max_epochs`` takes precedence over ``target_entropy``, and a budget that cannot be met within it
    raises an error. Empty input gives a plan without sources.
    """
    n_tokens = F.greatest(n_tokens.cast("bigint"), F.lit(0))
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        token_counts = stage(
            docs.select("source", random_key.alias("draw"), n_tokens.alias("n_tokens"))
        )
    totals = stage(
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )

    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct sizes, however many sources there are.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = int(counts @ sizes) if budget is None else budget
    exponent = (
        find_exponent(sizes, counts, budget, target_entropy, max_epochs)
        if len(sizes)
        else 1.0
    )

    weight = F.pow("tokens", exponent) / float(counts @ sizes**exponent)
    sources = totals.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("bigint")}
    ).selectExpr(
        "*",
        "budget div tokens AS full_epochs",
        "budget % tokens AS remainder",
        f"ceil(tokens / {block_tokens}) AS n_blocks",
    )
    return MixPlan(
        exponent,
        stage(
            lookup_join(
                sources,
                _partial_epoch_cutoffs(token_counts, sources),
                ["source"],
                salt=False,
            )
        ),
    )


def apply_mix_plan(docs: DataFrame, random_key: Column, plan: MixPlan) -> DataFrame:
    """Return one row per use of a document, with its source's ``weight`` and its ``epoch``, ``block`` and ``position``.

    ``docs`` and ``random_key`` must be those used to build the plan. Positions range from 0 to 1 within
    every source, so ordering by them interleaves the sources' blocks evenly; documents in a block share
    a position. A source deviates from its budget by at most half a document, counting duplicate rows as
    one document. Within a source, the number of uses per document differs by at most one.
    """
    rows = lookup_join(
        stash_columns(docs, source=F.col("source"), draw=random_key),
        plan.sources,
        ["source"],
        "inner",
    )
    sampled = (
        rows.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), "full_epochs"))
        )
        .withColumns(
            {"rank": _block_rank("epoch"), "block": F.pmod("draw", "n_blocks")}
        )
        .filter("epoch < full_epochs OR struct(rank, draw) <= last")
    )

    def fractional_epoch(epoch_col: str, rank_col: str) -> Column:
        return F.col(epoch_col) + F.zeroifnull(F.col(rank_col) / 2.0**64 + 0.5)

    position = F.zeroifnull(
        F.try_divide(
            fractional_epoch("epoch", "rank"),
            fractional_epoch("full_epochs", "last.rank"),
        )
    )
    return restore_columns(
        sampled.withColumn("position", position),
        docs,
        "weight",
        "epoch",
        "block",
        "position",
    )
