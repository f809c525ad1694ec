"""A ``tiktoken`` fast path for byte-level BPE encoding, used only when it is guaranteed to give the same token ids.

``tiktoken`` tracks no alignments and merges any adjacent pair whose bytes form a token, lowest id
first. ``tokenizers`` merges only the pairs in the merge list, in list order. The two agree on every text
if ids increase along the merge list and every token's string encodes to that token. Two adjacent tokens
are built by the same merges as in isolation, so if together they form a token, they are its listed pair.
"""

from collections.abc import Callable
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

# The pre-tokenization regex that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Non-printable bytes, which a byte-level vocabulary maps to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_OF_CHARACTER = dict(enumerate(_UNPRINTABLE, start=0x100))


def build_tiktoken_encoder(
    definition: dict, tokenizer: Tokenizer
) -> Callable[[str], np.ndarray] | None:
    """Build an encoder that matches the byte-level ``tokenizer`` on texts without added tokens.

    Return None if equivalence is not guaranteed or the optional ``tiktoken`` dependency is not installed.
    """
    if find_spec("tiktoken") is None:
        return None
    tiktoken = import_module("tiktoken")
    model = definition["model"]
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or model.get("continuing_subword_prefix")
    ):
        return None
    vocabulary = model["vocab"]
    byte_tokens = [
        chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
        for byte in range(256)
    ]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids_follow_merge_order = all(
        vocabulary[earlier] < vocabulary[later]
        for earlier, later in pairwise(merged_tokens)
    )
    if not ids_follow_merge_order or not vocabulary.keys() >= set(byte_tokens):
        return None
    if any(len(tokenizer.model.tokenize(token)) != 1 for token in merged_tokens):
        return None
    ranks = {
        token.translate(_BYTE_OF_CHARACTER).encode("latin-1"): vocabulary[token]
        for token in byte_tokens + merged_tokens
    }
    encoding = tiktoken.Encoding(
        "ranked", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return partial(encoding.encode_to_numpy, disallowed_special=())
