"""Token ids of whole texts under a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# A boundary between tokens always lies before a space that a visible
# character follows, so the units between such spaces can be encoded alone.
UNIT_START = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?:\s|$)")


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Units(dict):
    """Token ids, as little-endian 32-bit integers, of units that follow a
    space; common ones are remembered."""

    MOST, LONGEST = 300_000, 40

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = self.ids(" " + unit)
        if len(unit) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[unit] = ids
        return ids


@lru_cache(maxsize=2)
def _units(vocabulary: str) -> _Units:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return _Units(tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special))


def encode(text: str, vocabulary: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers."""
    units = _units(vocabulary)
    parts = UNIT_START.split(text) if OTHER_SPACE.search(text) else text.split(" ")
    return units.ids(parts[0]) + b"".join(map(units.__getitem__, parts[1:]))
