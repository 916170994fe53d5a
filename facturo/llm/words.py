"""Vectorised word and shingle hashes over Arrow string columns.

A word is a run of bytes other than space and the five ASCII control spaces
(tab to carriage return); A-Z count as a-z unless stated otherwise.  Words and shingles are held as 64-bit
hashes, so two different words are taken for the same one with a chance of about
2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Documents are hashed together until a slice holds this many bytes; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 21

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STOPS, _LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_STOPS[[44, 46]], _LETTERS[65:91], _LETTERS[97:123] = True, True, True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[_SPACES] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets of its rows, bytes) of consecutive slices of a string column; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray, cased: bool = False, stops: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start byte of every word of a slice, and the number of words before each of its rows (and in all).

    With ``stops``, a full stop or comma that ends a word after an ASCII letter is a word of its own.
    """
    in_word = ~_SPACES[data]
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = in_word[edges]
    if stops:
        last = np.append(~in_word[1:], True)
        last[offsets[1:][offsets[1:] > 0] - 1] = True
        starts[1:] |= last[1:] & _STOPS[data[1:]] & _LETTERS[data[:-1]]
    at = np.flatnonzero(starts)
    before = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), at, before
    place = np.arange(len(data)) - np.repeat(np.append(0, at), np.diff(np.concatenate(([0], at, [len(data)]))))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _STEP, np.uint64))
    return mix64(np.add.reduceat((_BYTE_CODES if cased else _FOLDED_CODES)[data] * powers[place], at)), at, before


def shingle_hashes(words: np.ndarray, before: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``width`` words; of all its words if they are fewer."""
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * _STEP + words[k:k + len(joined)]
    joined = mix64(joined)
    for start, end in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(joined[start:end - width + 1])
        elif end > start:
            whole = np.uint64(end - start)
            for w in words[start:end]:
                whole = mix64(np.atleast_1d(whole * _STEP + w))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every row of a string column, in row order."""
    with np.errstate(over="ignore"):
        for _, offsets, data in text_slices(column):
            words, _, before = word_hashes(offsets, data)
            yield from shingle_hashes(words, before, width)
