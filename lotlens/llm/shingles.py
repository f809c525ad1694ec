"""Word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotlens.llm.batches import lengths_to_offsets, split_words


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every ``width``-word shingle, including duplicates.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces a single hash
    of all its words, and a text with no words produces none.
    """
    text_indices, words = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad with zeros between texts so that no window spans two of them.
    positions = np.arange(len(text_indices)) + text_indices * width
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", seed=shift) | 1
        )

    n_words = np.bincount(text_indices, minlength=len(texts))
    last_starts = lengths_to_offsets(n_words)[:-1] + np.maximum(n_words - width, 0)
    is_start = np.arange(len(text_indices)) <= last_starts[text_indices]
    return text_indices[is_start], hashes[positions[is_start]].view(np.int64)
