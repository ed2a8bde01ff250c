"""Words and word windows of whole Arrow batches as arrays of 64-bit hashes.

Texts stay in their Arrow buffer: word borders come from one table look-up per byte, and hashes
from running sums of a polynomial over the bytes, so no Python object is made per word. Equal
words (or windows) always get equal hashes; two given different ones agree with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_SPACE_OR_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BYTE_VALUE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
#: Capitals of the Latin alphabet, accented ones included, count as small letters. The last bytes of
#: some other characters fall together, too.
_LETTER_VALUE = _BYTE_VALUE[[c + 32 if 65 <= c <= 90 or 128 <= c <= 158 else c for c in range(256)]]
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text whose words are looked for at once; the arrays for that take many times as much memory.
_BYTES_AT_ONCE = 1 << 19
_WORDS_AT_ONCE = 1 << 16
_powers = np.ones((2, 1), np.uint64)


@dataclass(frozen=True)
class Words:
    """``hashes`` of all words in order; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> np.ndarray:
        """The hashes of one text's words."""
        return self.hashes[self.first[text] : self.first[text + 1]]

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _base_powers(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, up to ``n`` at least."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, 1 << 20)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _running(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _base_powers(len(values))[0, : len(values)], out=sums[1:])
    return sums


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a partition."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and the borders of its texts in them."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, borders, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    borders = np.frombuffer(borders, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def whole_texts(borders: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that have up to ``most_bytes`` together; a longer text has a range of its own."""
    at = 0
    while at < len(borders) - 1:
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + most_bytes, "right")) - 1)
        yield at, to
        at = to


def word_borders(data: np.ndarray, borders: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[borders] = True
    starts = np.flatnonzero(inside[1:] & (new_text | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (new_text | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, borders)


def words_of(column: pa.Array | pa.ChunkedArray, plain: bool = False) -> Words:
    """Hash every word of a string column; ``plain`` ignores the case of Latin letters and ASCII punctuation."""
    data, borders = text_bytes(column)
    hashes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for at, to in whole_texts(borders, _BYTES_AT_ONCE):
        part = _hashed(data[borders[at] : borders[to]], borders[at : to + 1] - borders[at], plain)
        hashes.append(part.hashes)
        first.append(first[-1][-1] + part.first[1:])
    return Words(np.concatenate(hashes), np.concatenate(first))


def _hashed(data: np.ndarray, borders: np.ndarray, plain: bool) -> Words:
    starts, ends, first = word_borders(data, borders, _IS_SPACE_OR_MARK if plain else _IS_SPACE)
    values = _LETTER_VALUE if plain else _BYTE_VALUE
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        part = slice(at, at + _WORDS_AT_ONCE)
        low = starts[at]
        sums = _running(values[data[low : ends[part][-1]]])
        hashes[part] = (sums[ends[part] - low] - sums[starts[part] - low]) * _powers[1, starts[part] - low]
    return Words(mix(hashes), first)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``size`` consecutive words of one text, and the index of its first word."""
    if len(words.hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = _running(words.hashes)
    text = words.text_of()
    starts = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :])
    return mix((sums[starts + size] - sums[starts]) * _powers[1, starts]), starts
