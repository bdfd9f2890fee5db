"""Words and word sequences of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than space and the controls 9 to 13. Texts are
taken from Arrow's buffers in slices of a few megabytes, so memory does not
depend on the size of a batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
# Letters, digits and all bytes of characters beyond ASCII: words without punctuation.
_IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_DIGITS = _LOWER.copy()
_NO_DIGITS[48:58] = 48


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 (the finaliser of splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, kept as they are needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTES, WORD_POWERS = Powers(0x100000001B3), Powers(0x9E3779B97F4A7C55)
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def runs(values: np.ndarray, powers: Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that does not depend on where the run lies."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Words:
    """The words of some texts: ``hashes`` one after another, text ``i`` having those from ``first[i]`` to ``first[i + 1]``.

    ``data`` holds the bytes of the texts, text ``i`` from ``bounds[i]`` on; a word
    lies from its ``starts`` to its ``ends``. ``rows`` says which texts these are."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def sequences(self, size: int, seed: int = 0, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words of one text, and the word each starts at.

        With ``short``, a text of fewer words counts as one sequence."""
        text = self.text_of_word()
        at = np.arange(len(self.hashes))
        room = self.first[1:][text] - at
        whole = room >= size
        if short:
            whole |= (at == self.first[:-1][text]) & (room < size)
        at = at[whole]
        ends = at + np.minimum(room[whole], size)
        return mix(runs(mix(self.hashes, seed), WORD_POWERS, at, ends), seed), at


def texts(column: pa.Array) -> pa.Array:
    """``column`` with 64-bit offsets and empty texts in place of nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def read_words(
    column: pa.Array, lower: bool = False, letters: bool = False, digits: bool = True, slice_bytes: int = SLICE_BYTES
) -> Iterator[Words]:
    """The words of all texts of an Arrow column, some texts at a time.

    ``lower`` folds A to Z; with ``letters``, punctuation ends a word too; without
    ``digits``, case is folded and all digits count as 0."""
    column = texts(column)
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    buffer = column.buffers()[2]
    everything = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + slice_bytes, "right")) - 1
        end = min(max(end, begin + 1), len(column))
        data = everything[offsets[begin] : offsets[end]]
        bounds = offsets[begin : end + 1] - offsets[begin]
        if lower or not digits:
            data = (_LOWER if digits else _NO_DIGITS)[data]
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = (_IS_LETTER if letters else _IS_WORD)[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        hashes = mix(runs(_BYTE_VALUES[data], _BYTES, starts, ends))
        yield Words(slice(begin, end), hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)
        begin = end
