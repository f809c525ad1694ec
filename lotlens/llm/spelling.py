"""Group spelling variants using a permuterm index (Garfield, 1976).

Each word gets a terminator and is indexed under all of its rotations: ``form$``, ``orm$f``, ``rm$fo``
and so on. Every character is last in one rotation, and the rest of that rotation is a prefix that
omits it. In the sorted index, the range for prefix ``rm$f`` contains the words that substitute that
character (``rm$fa``, ``rm$fi``) and the word that deletes it (``rm$f`` itself).

All words in a prefix range are neighbours (edit distance 1). The range's size and its two most frequent
words are therefore enough to get each word's neighbour count and best neighbour in that range. No pairs
are materialized, and a range holds at most one word per letter of the alphabet, plus one.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.batches import sanitize_text
from lotlens.operators.joins import lookup_join
from lotlens.workspace import temporary_staging, stage

# Matches runs of ASCII letters and Latin-1 characters from "À" onwards.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Neither byte occurs in valid UTF-8.
_TERMINATOR = b"\xff"
_DIGEST_MARKER = b"\xfe"
# Longer prefixes are hashed, because literal rotations take space quadratic in the word length.
_MAX_LITERAL_PREFIX_LENGTH = 24
_ENTRY_BATCH_SIZE = 1 << 16

_ENTRY_SCHEMA = pa.schema(
    {
        "prefix": pa.binary(),
        "rank": pa.int64(),
        "is_whole": pa.bool_(),
        "opens_run": pa.bool_(),
    }
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(
    docs_df: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full ``text``, lowercasing ASCII letters.

    Null or empty texts produce no rows, and duplicate rows are not removed. Other columns are not read.
    """
    lowercase_text = F.translate(
        sanitize_text(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(pattern), 0)
    return docs_df.select(
        F.col("doc_id").alias("doc_id"), F.explode(words).alias("word")
    )


def count_words(
    occurrences_df: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts_df = (
        occurrences_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.filter(F.col("n") >= min_count)


def _prefix_keys(word: str) -> list[bytes]:
    """Return a key for every prefix of ``word``, including the empty one: literal if short, else a 128-bit digest."""
    keys = [
        word[:length].encode()
        for length in range(min(len(word), _MAX_LITERAL_PREFIX_LENGTH) + 1)
    ]
    hasher = xxhash.xxh3_128(keys[-1])
    for character in word[_MAX_LITERAL_PREFIX_LENGTH:]:
        hasher.update(character.encode())
        keys.append(_DIGEST_MARKER + hasher.hexdigest().encode())
    return keys


def rotation_entries(word: str) -> Iterator[tuple[bytes, bool, bool]]:
    """Yield ``(prefix, is_whole, opens_run)`` for each prefix range that contains ``word``.

    ``is_whole`` marks a full rotation, and ``opens_run`` a prefix that omits the first character of a
    run of identical ones. Deleting any character in a run produces the same word, so that neighbour
    is counted only in the ``opens_run`` range.
    """
    prefixes = _prefix_keys(word)
    suffixes = [suffix[::-1] for suffix in reversed(_prefix_keys(word[::-1]))]
    for prefix, suffix in zip(prefixes, suffixes):
        yield suffix + _TERMINATOR + prefix, True, False
    for i, character in enumerate(word):
        yield suffixes[i + 1] + _TERMINATOR + prefixes[
            i
        ], False, not i or character != word[i - 1]


def _generate_rotation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ranked_words = (
        pair
        for batch in batches
        for pair in zip(batch["rank"].to_pylist(), batch["word"].to_pylist())
    )
    entries = (
        (prefix, rank, *flags)
        for rank, word in ranked_words
        for prefix, *flags in rotation_entries(word)
    )
    while chunk := list(islice(entries, _ENTRY_BATCH_SIZE)):
        yield pa.record_batch([*zip(*chunk)], _ENTRY_SCHEMA)


def _find_neighbours(ranked_df: DataFrame) -> DataFrame:
    """Return ``rank``, neighbour count ``n_near`` and ``best`` neighbour rank for each word that has neighbours."""
    repartitioned_df = ranked_df.select("rank", "word").repartition(
        ranked_df.sparkSession.sparkContext.defaultParallelism, "rank"
    )
    entries_df = repartitioned_df.mapInArrow(
        _generate_rotation_batches,
        "prefix binary, rank bigint, is_whole boolean, opens_run boolean",
    )
    prefix_window = Window.partitionBy("prefix").orderBy("rank")
    prefix_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "n_whole": F.count_if("is_whole"),
        "n_longer": F.count_if(~F.col("is_whole")),
        "n_opening": F.count_if("opens_run"),
        "first": F.min("rank"),
        "second": F.nth_value("rank", 2),
    }
    prefix_stats_df = entries_df.withColumns(
        {name: agg.over(prefix_window) for name, agg in aggregates.items()}
    )
    return (
        prefix_stats_df.filter("second IS NOT NULL")
        .groupBy("rank")
        .agg(
            F.expr(
                "sum(if(is_whole, n_opening, n_longer - 1 + if(opens_run, n_whole, 0))) AS n_near"
            ),
            F.expr("min(if(rank = first, second, first)) AS best"),
        )
    )


def _resolve_roots(
    edges_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, which doubles the hops covered per iteration."""
    while True:
        next_hop_df = edges_df.selectExpr("word AS root", "root AS beyond")
        joined_df = materialize(
            lookup_join(edges_df, next_hop_df, ["root"], salt=False)
        )
        edges_df = joined_df.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined_df.filter("beyond IS NOT NULL").isEmpty():
            return edges_df


def group_variants(vocabulary_df: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Map each ``word``, with count ``n``, to the more frequent spelling it is a variant of.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbour count. ``form`` is its most frequent neighbour, with ties broken by
    code-point order, provided that the neighbour's count ``form_n`` is at least ``min_ratio`` times ``n``.
    Otherwise both are null. ``root`` is the end of the chain of forms, which may be the word itself.

    Rows with a null word or without a positive count are dropped, and counts for duplicate words are
    summed. Cost is linear in word length: the substrings on either side of an edit are compared by
    128-bit digest when longer than 24 code points. Other columns are not read. Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    cleaned_df = vocabulary_df.select(
        F.make_valid_utf8("word").alias("word"), F.col("n").cast("bigint").alias("n")
    )
    counts_df = (
        cleaned_df.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with temporary_staging(vocabulary_df.sparkSession) as materialize:
        # The rank is the word's surrogate key in the index; the neighbour with the lowest rank is the best form.
        ranked_df = materialize(
            counts_df.orderBy(F.desc("n"), "word").withColumn(
                "rank", F.monotonically_increasing_id()
            )
        )
        forms_df = ranked_df.selectExpr("rank AS best", "word AS form", "n AS form_n")
        neighbours_df = lookup_join(
            _find_neighbours(ranked_df), forms_df, ["best"], "inner", salt=False
        )
        is_variant = F.col("form_n") >= F.col("n") * float(min_ratio)
        words_df = materialize(
            ranked_df.join(neighbours_df, "rank", "left")
            .withColumns(
                {name: F.when(is_variant, F.col(name)) for name in ("form", "form_n")}
            )
            .select(
                "word", "form", "n", F.zeroifnull("n_near").alias("n_near"), "form_n"
            )
        )
        roots_df = _resolve_roots(
            words_df.filter("form IS NOT NULL").selectExpr("word", "form AS root"),
            materialize,
        )
        grouped_df = words_df.join(roots_df, "word", "left")
        return stage(
            grouped_df.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )
