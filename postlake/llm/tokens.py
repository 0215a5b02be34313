"""Token ids of whole texts under a byte-level BPE vocabulary.

The vocabulary never joins characters across the start of a space followed by another character,
so most texts can be cut there and each distinct piece encoded once per process. Texts with other
runs of white space are encoded whole.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 250_000
_UNSAFE_SPACE = re.compile(r"\s (?:\s|\Z)")


class _Pieces(dict):
    """Ids of pieces with their leading space, as bytes of 32-bit integers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode(" " + piece)).tobytes()
        if len(self) < CACHED_PIECES and len(piece) < 64:
            self[piece] = ids
        return ids


class Encoder:
    """Ids as the tokenizer file gives them without added special tokens.

    `folder` holds the vocabulary `name` as ranks (`name`.tiktoken) and, where texts may contain
    the special tokens of the vocabulary, also as a tokenizer file (`name`.json), which then decides.
    """

    def __init__(self, folder: str, name: str):
        with open(f"{folder}/{name}.tiktoken", "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self._bytes = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self._pieces = _Pieces(self._bytes.encode_ordinary)
        self._path = f"{folder}/{name}.json"
        self._whole = None

    def __call__(self, text: str) -> np.ndarray:
        if "<|" in text and "<|endoftext|>" in text:
            self._whole = self._whole or Tokenizer.from_file(self._path)
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if not text or _UNSAFE_SPACE.search(text):
            return np.array(self._bytes.encode_ordinary(text), dtype=np.uint32)
        first, *rest = text.split(" ")
        ids = array("I", self._bytes.encode_ordinary(first)).tobytes() + b"".join(map(self._pieces.__getitem__, rest))
        return np.frombuffer(ids, dtype=np.uint32)


@lru_cache(maxsize=4)
def encoder(folder: str, name: str) -> Encoder:
    """One encoder per process, kept between tasks."""
    return Encoder(folder, name)
