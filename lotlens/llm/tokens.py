"""Encode text to token ids using a ``tokenizers`` file, with a per-worker cache of encoded words."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from lotlens.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    get_bytes_and_offsets,
)
from lotlens.llm.ranked_merges import build_tiktoken_encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# When its word cache exceeds this size, a worker evicts the newer half, which holds the rarer words.
_CACHE_BYTES = 10 << 20
_WORDS_PER_CALL = 256
# UTF-8 lead bytes from here on are outside the Latin blocks, where libraries may disagree on what is a letter.
_FIRST_NON_LATIN_LEAD_BYTE = 0xC9


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of the tokenizer file at ``path``, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    It travels with the tasks, so executors need no copy of the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}").read_text(
        encoding="utf-8"
    )


def _word_starts(definition: dict) -> np.ndarray | None:
    """Return a mask of the bytes before which a space always starts a new token, or None if there is no guarantee.

    A byte-level pre-tokenizer starts a new piece at every space followed by a non-whitespace
    character, and merges never cross piece boundaries.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    consumes_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or consumes_spaces
        or definition.get("normalizer")
        or definition["model"].get("end_of_word_suffix")
    ):
        return None
    is_word_start = np.arange(256) > ord(" ")
    # Exclude the UTF-8 lead bytes of all non-ASCII whitespace.
    is_word_start[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_word_start[[token["content"].encode()[0] for token in added_tokens]] = False
    return is_word_start


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._word_starts = _word_starts(config)
        tiktoken_encoder = (
            None
            if self._word_starts is None
            else build_tiktoken_encoder(config, self._tokenizer)
        )
        self._plain_ids = tiktoken_encoder or self._ids
        self._is_delicate = np.arange(256) >= _FIRST_NON_LATIN_LEAD_BYTE
        self._is_delicate[
            [token["content"].encode()[0] for token in config.get("added_tokens") or []]
        ] = True
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode ``words`` in concatenated chunks, then split the ids back into words by byte offset.

        Words that have non-Latin characters or may contain an added token fall back to the original tokenizer.
        """
        data, offsets = get_bytes_and_offsets(words)
        needs_fallback = np.zeros(len(offsets), bool)
        needs_fallback[
            np.searchsorted(offsets, np.flatnonzero(self._is_delicate[data]), "right")
            - 1
        ] = True
        continues_chunk = np.isin(offsets, self._cuts(data)) & (
            np.diff(offsets, append=len(data)) > 1
        )
        continues_chunk[1:] &= needs_fallback[1:] == needs_fallback[:-1]
        continues_chunk[::_WORDS_PER_CALL] = False
        chunks = zip(
            _to_string_array(data, offsets[~continues_chunk]).to_pylist(),
            needs_fallback[~continues_chunk],
        )
        ids = np.concatenate(
            [
                self._ids(chunk) if use_fallback else self._plain_ids(chunk)
                for chunk, use_fallback in chunks
            ]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids.astype(self._id_type)
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        return space_offsets[self._word_starts[data[space_offsets + 1]]]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, encoding and caching any cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        if len(uncached_words):
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_words(uncached_words)]
            )
            self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets that delimit each text."""
        if self._word_starts is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(
                [np.empty(0, np.uint32), *encoded]
            ), lengths_to_offsets([len(ids) for ids in encoded])
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's :class:`Encoder`.

    Only the tokenizer JSON is broadcast. The encoder is built lazily and cached for the lifetime of the broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def token_count(spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """Return the number of tokens in the full ``text``, or 0 if it is null or empty."""
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    return apply_text_udf(
        lambda texts: pa.array(np.diff(get_encoder().encode(texts)[1])), "bigint"
    )
