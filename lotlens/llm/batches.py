"""Vectorised helpers for processing text batches in tasks without creating a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate amount of text a task processes at a time, to limit memory use. A longer text is never split.
CHUNK_BYTES = 2 << 20
# Spark's default Arrow batches of text use tens of megabytes off-heap, and as much again in the Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000k"}


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield the start and end indices that split ``texts`` into chunks of about ``CHUNK_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    yield from pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1).tolist(),
            len(texts),
        ]
    )
    # Python workers are reused across tasks and would otherwise hold on to their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. ``func`` receives chunks with no nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in chunk_bounds(texts)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(sanitize_text())


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. The generator ensures it is evaluated once, even if later filters use it."""
    return F.inline(F.array(struct))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split ``texts`` on ASCII whitespace and return each word's text index and the dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    return text_indices[is_word], words.filter(is_word)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
