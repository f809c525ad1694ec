"""Host-level quality filtering, which rejects an entire site if it mostly publishes low-quality documents.

The raw failure rate is unreliable for a host with few documents. An empirical beta prior is therefore
fitted across all hosts, and each host is scored by its failure rate after shrinkage towards that prior.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.text import as_column
from lotlens.llm.frames import restore_columns, stash_columns
from lotlens.llm.text_statistics import STATISTICS, text_statistics
from lotlens.operators.joins import lookup_join
from lotlens.workspace import stage

# Each rule's failure condition, as a SQL predicate over the document's text statistics.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 30 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Minimum and maximum effective sample size of the prior, in documents. Without the upper bound, hosts
# with near-identical failure rates would produce a prior strong enough to outweigh any evidence.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1_000.0)


class BetaPrior(NamedTuple):
    """Pseudo-counts of failures and passes added to each host's observed counts."""

    failures: float
    passes: float


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase hostname without a ``www.`` or ``m.`` prefix, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^(www|m)\.|\.$", ""
    )


def check_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add statistics for each ``text`` and the names of its ``failed_rules``. Null text counts as zero words."""
    failed_rules = F.array_compact(
        F.array(*[F.when(F.expr(predicate), name) for name, predicate in rules.items()])
    )
    stats_df = stash_columns(docs, text=F.col("text")).select("*", text_statistics())
    return restore_columns(
        stats_df.withColumn("failed_rules", failed_rules),
        docs,
        *STATISTICS,
        "failed_rules",
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a prior to per-host ``n_docs`` and ``n_failed`` by the beta-binomial method of moments (Kleinman, 1973).

    Hosts are weighted equally so that a host with most of the corpus does not dominate the prior.
    """
    rates_df = host_counts.selectExpr(
        "n_failed / n_docs AS rate", "1 / n_docs AS noise"
    )
    mean, variance, noise = rates_df.selectExpr(
        "avg(rate)", "var_samp(rate)", "avg(noise)"
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if mean is None:
        return BetaPrior(min_strength / 2, min_strength / 2)
    strength = max_strength
    if variance and noise < 1:
        # Intraclass correlation: the between-host share of the variance after removing sampling noise.
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def score_hosts(
    checked_df: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Aggregate the output of :func:`check_rules` to one row per ``host``, with its counts and verdict.

    ``host_failure_rate`` is the posterior mean fraction of documents that fail any rule. ``host_rejected``
    is true if that rate is strictly greater than ``max_failure_rate``. Rows with a null host are excluded.
    """
    host_counts = stage(
        checked_df.select(
            as_column(host).alias("host"),
            (F.array_size("failed_rules") > 0).alias("failed"),
        )
        .filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    prior = fit_prior(host_counts)
    failure_rate = (F.col("n_failed") + prior.failures) / (
        F.col("n_docs") + prior.failures + prior.passes
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_rejected": failure_rate > max_failure_rate,
        }
    )


def apply_host_verdicts(
    checked_df: DataFrame, verdicts_df: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to each document.

    ``kept`` is true if the document passes every rule and its host is not rejected. If the host is null or has
    no verdict, only the document's own rule results apply. All rows are preserved, including duplicates.
    Empty input returns an empty result.
    """
    stashed_df = stash_columns(
        checked_df, host=as_column(host), passed=F.array_size("failed_rules") == 0
    )
    joined_df = lookup_join(
        stashed_df,
        verdicts_df.select("host", "host_failure_rate", "host_rejected"),
        ["host"],
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    joined_df = joined_df.withColumns(
        {"host_rejected": is_rejected, "kept": F.col("passed") & ~is_rejected}
    )
    return restore_columns(
        joined_df, checked_df, "host_failure_rate", "host_rejected", "kept"
    )
