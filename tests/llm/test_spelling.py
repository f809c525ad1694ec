"""Test the permuterm scan against a brute-force all-pairs comparison. All test words are synthetic."""

import random
import re
from collections import Counter

import pytest

from lotlens.llm.spelling import (
    count_words,
    group_variants,
    rotation_entries,
    word_occurrences,
)
from lotlens.operators.columns import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def are_one_edit_apart(left, right):
    if left[:1] != right[:1] and left[-1:] != right[-1:]:
        return max(len(left), len(right)) == 1
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (
            index
            for index, pair in enumerate(zip(shorter, longer))
            if pair[0] != pair[1]
        ),
        len(shorter),
    )
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_variant_groups(counts):
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w in sorted(counts)
    ]


def run_group_variants(spark, rows):
    return collect_sorted_rows(
        group_variants(
            with_conflicting_columns(
                literal_table(spark, rows, "word string, n bigint")
            )
        )
    )


def test_matches_brute_force_on_dense_vocabulary_with_repeated_characters_and_ties(
    spark,
):
    rng = random.Random(0)
    stems = ["".join(rng.choices("aab$é😀", k=rng.randint(0, 5))) for _ in range(500)]
    words = stems + [
        template.format(stem)
        for stem in stems[:90]
        for template in ("a" * 22 + "{}", "{}" + "b" * 22)
    ]
    counts = {word: 2 ** rng.randrange(6) for word in words}
    assert run_group_variants(spark, counts.items()) == brute_force_variant_groups(
        counts
    )


def test_variant_chain_resolves_to_root(spark):
    actual = run_group_variants(
        spark, [("x" * length, 2**length) for length in range(1, 63)]
    )
    assert {root for _, _, root, *_ in actual} == {"x" * 62}
    assert [form for _, form, *_ in actual] == [
        *("x" * length for length in range(2, 63)),
        None,
    ]


def test_preferred_form_requires_double_count_and_duplicate_rows_are_summed(spark):
    rows = [
        ("colour", 2),
        ("colour", 1),
        ("color", 6),
        ("theatre", 3),
        ("theatres", 5),
        ("theater", 50),
    ]
    assert run_group_variants(
        spark, [*rows, (None, 9), ("colors", None), ("colon", 0)]
    ) == [
        ("color", None, "color", 6, 1, None),
        ("colour", "color", "color", 3, 1, 6),
        ("theater", None, "theater", 50, 0, None),
        ("theatre", None, "theatre", 3, 1, None),
        ("theatres", None, "theatres", 5, 1, None),
    ]


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "ab" * 20_000
    rows = [
        *make_edge_case_documents(),
        (8, f"{long_word} " * 6 + f"{long_word[:777]}{long_word[778:]}-" * 3, None),
    ]
    rows += [
        (
            9,
            "ÉCOLE école, École'ÉCOLE9école_école ab×cd ab×cd AB×CD āaaaaa āaaaaa āaaaaa",
            None,
        )
    ]
    tokens = [
        token for _, text, _ in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    counts = Counter(token.encode().lower().decode() for token in tokens)
    expected = brute_force_variant_groups(
        {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    )
    actual = collect_sorted_rows(
        group_variants(
            count_words(
                word_occurrences(with_conflicting_columns(documents(spark, rows)))
            )
        )
    )
    assert actual == expected and ("École", None, "École", 3, 1, None) in actual
    assert [len(word) for word, form, *_ in actual if form == long_word] == [
        len(long_word) - 1
    ]


def test_index_size_is_linear_in_word_length():
    assert [prefix for prefix, *_ in rotation_entries("on")] == [
        b"on\xff",
        b"n\xffo",
        b"\xffon",
        b"n\xff",
        b"\xffo",
    ]
    assert max(len(prefix) for prefix, *_ in rotation_entries("é" * 5_000)) < 100


def test_empty_input_returns_no_words(spark):
    assert (
        group_variants(count_words(word_occurrences(documents(spark, [])))).collect()
        == []
    )
    with pytest.raises(ValueError, match="circle"):
        group_variants(spark.range(0), min_ratio=1)
