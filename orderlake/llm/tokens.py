"""Token ids of a byte-level BPE vocabulary, as a Python worker computes them.

The vocabulary comes as a folder holding `byte_bpe_50k.json` and `byte_bpe_50k.tiktoken`.  The second gives
the same ids several times faster, but its pattern overflows the stack on very long runs of blanks, so
texts with such a run take the first.  A special token's string inside a text becomes that token.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}

_LONG_BLANK = re.compile(r"\s{20000}")


@functools.cache
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in `folder`, loaded once per process."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.cache
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER))


def token_ids(folder: str, text: str) -> list[int]:
    """The ids of a whole text; none are added."""
    if _LONG_BLANK.search(text):
        return _tokenizer(folder).encode(text, add_special_tokens=False).ids
    return encoding(folder).encode(text, allowed_special="all")
