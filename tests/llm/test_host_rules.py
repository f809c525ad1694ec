"""Tests for text statistics and host-level quality filtering, checked against reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.definitions import build_sql_definition
from lotlens.llm.host_rules import (
    apply_host_verdicts,
    check_rules,
    extract_domain,
    fit_prior,
    score_hosts,
)
from lotlens.llm.queries import host_rule_verdicts
from lotlens.llm.text_statistics import compute_text_statistics
from lotlens.operators.columns import literal_table
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)


@given(
    st.lists(
        st.text("aaab   \n\n\r\x0b\x1c\u00a0é😀#|A", max_size=60),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_text_statistics_match_python_reference(texts):
    for text, actual in zip(
        texts, compute_text_statistics(pa.array(texts)).to_pylist(), strict=True
    ):
        words, lines = text.encode().split(), [
            line for line in text.encode().split(b"\n") if line.split()
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeat_starts = [
            index
            for index, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": sum(len(word.decode()) for word in words),
            "n_symbols": text.count("#") + text.count("|"),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {start + offset for start in repeat_starts for offset in range(3)}
            ),
            "top_word_count": max(Counter(words).values(), default=0),
        }
        assert {name: actual[name] for name in expected} == expected


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_verdicts_match_sql_definition(spark, small_dir, tmp_path, corpus):
    synthetic_corpora = {"odd": make_edge_case_documents(), "empty": []}
    folder = (
        write_tables(tmp_path, documents=documents(spark, synthetic_corpora[corpus]))
        if corpus in synthetic_corpora
        else small_dir
    )
    assert_same_rows(
        host_rule_verdicts(spark, folder),
        run_sql(build_sql_definition("host_rule_verdicts"), folder),
    )


def test_rejects_entire_junk_host_but_not_hosts_with_few_failed_pages(spark):
    page_counts = {f"site{n}.example": (20, n % 3) for n in range(30)} | {
        "junk.example": (40, 36),
        "small.example": (3, 2),
    }
    rows = [
        (
            0,
            "too short" if page < n_bad else generate_text(page),
            f"https://WWW.{host}/{page}",
        )
        for host, (n_pages, n_bad) in page_counts.items()
        for page in range(n_pages)
    ]
    checked_df = check_rules(
        with_conflicting_columns(
            documents(spark, [*rows, (1, generate_text(0), "no url")])
        )
    )
    verdicts_df = score_hosts(checked_df, extract_domain("source"))
    assert collect_sorted_rows(verdicts_df.filter("host_rejected"), "host") == [
        ("junk.example",)
    ]

    actual = apply_host_verdicts(
        checked_df, verdicts_df, extract_domain("source")
    ).collect()
    assert all(
        row.kept == (row.text != "too short" and "junk" not in row.source)
        for row in actual
    )
    assert len(actual) == len(rows) + 1 and {row.host for row in actual} == {"mine"}


def test_verdicts_with_junk_source_match_numpy_reference(spark, tmp_path):
    page_counts = {f"site{n}": (10 + n, n % 3) for n in range(12)} | {
        "junk": (30, 26),
        "small": (3, 2),
    }
    n_docs, n_failed = np.array([*page_counts.values()]).T
    mean = np.mean(n_failed / n_docs)
    sampling_noise = np.mean(1 / n_docs)
    prior_strength = max(
        (1 - sampling_noise)
        / (np.var(n_failed / n_docs, ddof=1) / (mean * (1 - mean)) - sampling_noise)
        - 1,
        2,
    )
    failure_rates = dict(
        zip(page_counts, (n_failed + mean * prior_strength) / (n_docs + prior_strength))
    )
    assert failure_rates["junk"] > 0.5 > failure_rates["small"]

    pages = [
        (page < n_bad, source)
        for source, (n_pages, n_bad) in page_counts.items()
        for page in range(n_pages)
    ]
    rows = [
        (n, "too short" if is_bad else generate_text(n), source)
        for n, (is_bad, source) in enumerate(pages)
    ]
    actual_df = host_rule_verdicts(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    )
    expected = [
        (n, not is_bad and failure_rates[s] <= 0.5, pytest.approx(failure_rates[s]))
        for n, (is_bad, s) in enumerate(pages)
    ]
    assert (
        collect_sorted_rows(actual_df, "doc_id", "kept", "host_failure_rate")
        == expected
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 4_000)
    counts = zip(
        n_docs.tolist(), rng.binomial(n_docs, rng.beta(2, 8, len(n_docs))).tolist()
    )
    assert fit_prior(
        literal_table(spark, counts, "n_docs bigint, n_failed bigint")
    ) == pytest.approx((2, 8), rel=0.1)
