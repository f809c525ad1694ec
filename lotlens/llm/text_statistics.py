"""Word, line and character counts used by text quality rules and models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lotlens.llm.batches import (
    expand_struct,
    apply_text_udf,
    get_bytes_and_offsets,
    split_words,
)

# Maps each statistic to the ASCII characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".",
    "n_commas": ",;:",
    "n_exclamations": "!?",
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *CHARACTER_CLASSES,
)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, words = split_words(texts)
    # Each code identifies a (text, word) pair, so trigrams from different texts never match.
    codes = _factorize(text_indices * len(words.dictionary) + words.indices.to_numpy())
    counts = np.bincount(codes)
    text_index_by_code = np.empty(len(counts), np.int64)
    text_index_by_code[codes] = text_indices
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_index_by_code, counts)

    is_repeated = counts[codes] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_indices[:-2] == text_indices[2:])
    )
    trigrams = _factorize(
        _factorize(codes[starts] * len(counts) + codes[starts + 1]) * len(counts)
        + codes[starts + 2]
    )
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[
        starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "n_distinct_words": np.bincount(text_index_by_code, minlength=len(texts)),
        "top_word_count": max_counts,
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=len(texts)
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    n_codes = max(len(lines.dictionary), 1)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[codes]
    n_lines = np.bincount(text_indices[has_word], minlength=len(texts))
    n_distinct = np.bincount(
        np.unique((text_indices * n_codes + codes)[has_word]) // n_codes,
        minlength=len(texts),
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    other_class = len(CHARACTER_CLASSES)
    ignored_class = len(CHARACTER_CLASSES) + 1
    class_by_byte = np.full(256, other_class, np.uint8)
    # Ignore whitespace, which is not part of any word, and UTF-8 continuation bytes (0x80 to 0xBF).
    class_by_byte[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = ignored_class
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        class_by_byte[list(characters.encode())] = class_id

    (data, offsets), n_classes = get_bytes_and_offsets(texts), ignored_class + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_indices += class_by_byte.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return {
        "word_chars": counts[:, :ignored_class].sum(axis=1),
        **dict(zip(CHARACTER_CLASSES, counts.T)),
    }


def compute_text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the :data:`STATISTICS` for each text and return them as a struct array."""
    counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def text_statistics() -> Column:
    """Return the :data:`STATISTICS` of the full ``text`` as columns. All are 0 for a null or empty text.

    Words are case-sensitive and delimited by ASCII whitespace. ``word_chars`` counts their code
    points. ``n_repeat_words`` counts the words covered by trigrams that occur at least twice.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    return expand_struct(
        apply_text_udf(
            compute_text_statistics,
            f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>",
        )
    )
