"""Words and word shingles of whole Arrow batches of texts, as numpy arrays.

A word is a maximal run of characters other than space, tab, newline, vertical tab, form
feed and carriage return, or on request a run of letters and digits, where every character
beyond ASCII counts as a letter. ASCII bytes never occur inside another character of UTF-8, so
words are found on the bytes of a batch at once, without a Python object per word. Hashes
have 64 bits; equal words have equal hashes, and different words share one with a chance of
about one in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_IS_MARK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_RANDOM = np.random.default_rng(20240229)
_EXACT_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _EXACT_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _EXACT_CODES[ord("a"):ord("z") + 1]
_WINDOW_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 2 * PIECE_BYTES:
            _powers[base] = table
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts. Text i has the words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offset of each text in them; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, split_marks: bool = False) -> Words:
    """Words of the texts in `data`; `fold_case` gives A-Z the hashes of a-z, `split_marks` keeps letters and digits."""
    size = len(data)
    inside = ~(_IS_MARK if split_marks else _IS_SPACE)[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    after_gap = edge[:-1].copy()
    after_gap[1:] |= ~inside[:-1]
    before_gap = edge[1:].copy()
    before_gap[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & after_gap)
    ends = np.flatnonzero(inside & before_gap) + 1
    codes = (_FOLDED_CODES if fold_case else _EXACT_CODES)[data]
    codes *= _power_table(_BASE, size)[:size]
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, size + 1)[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def words_in_pieces(texts: pa.Array, fold_case: bool = True, split_marks: bool = False) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) for runs of whole texts of about PIECE_BYTES, to bound memory."""
    data, offsets = text_bytes(texts)
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), count)
        part = data[offsets[first]:offsets[last]]
        yield first, find_words(part, offsets[first:last + 1] - offsets[first], fold_case, split_marks)
        first = last


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` hashes from each position on, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _WINDOW_FACTORS[k]
    return mixed(total)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its `width`-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    hashes = windows(words.hashes, width)
    bounds = words.bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= width:
            yield np.unique(hashes[start:end - width + 1])
        else:
            yield windows(words.hashes[start:end], end - start) if end > start else hashes[:0]
