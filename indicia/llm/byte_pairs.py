"""Byte-level byte-pair encoding from a file of ranks (one base64 token and its id a line)."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import tiktoken

#: How the encoding splits a text before it merges bytes.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Runs of white space that the pattern would need too much stack for.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
END_OF_TEXT = "<|endoftext|>"


@lru_cache(2)
def load(ranks: bytes) -> tiktoken.Encoding:
    """The encoding, with the end-of-text string as one token behind the ranked ones."""
    ids = {base64.b64decode(token): int(n) for token, n in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={END_OF_TEXT: len(ids)})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The text's ids, the end-of-text string read as its token.

    The pattern ends a run of white space before its last character, so a
    text can be cut there, and a very long run is encoded by itself.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        for end in (run.start(), run.end() - 1):
            ids += encoding.encode(text[at:end], allowed_special="all")
            at = end
    return ids + encoding.encode(text[at:], allowed_special="all")
