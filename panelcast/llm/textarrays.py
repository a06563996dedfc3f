"""Words, lines and n-grams of many texts at once, as NumPy arrays over their UTF-8 bytes.

An Arrow string column is one run of bytes with offsets, so words can be found
and hashed for a whole batch without making a Python string per word. A word is
a longest run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text handled at once, unless one text alone is longer.
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64, endpoint=False) | np.uint64(1)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """The bytes of consecutive texts and the place of each of their words."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans ``starts`` to ``ends``."""
        n = len(self.data)
        up, down = _byte_powers.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside one text, and the index of each run's first word."""
        hashes = runs(words, size)
        inside = np.ones(len(words), bool)
        for back in range(1, size):
            tail = self.bounds[1:] - back
            inside[tail[tail >= self.bounds[:-1]]] = False
        first = np.flatnonzero(inside[: len(hashes)])
        return hashes[first], first

    def word_bytes(self, index: np.ndarray) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.starts[index].tolist(), self.ends[index].tolist())]


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive values of one array."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _word_powers.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[: n - size + 1])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Find the words of texts that lie back to back in ``data``."""
    n, space = len(data), _IS_SPACE[data]
    after_space, before_space = np.ones(n, bool), np.ones(n, bool)
    after_space[1:], before_space[:-1] = space[:-1], space[1:]
    after_space[offsets[:-1][offsets[:-1] < n]] = True
    before_space[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & after_space)
    ends = np.flatnonzero(~space & before_space) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sliced(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Split a text column into runs of rows of bounded size; null counts as empty.

    A text longer than ``limit`` bytes comes alone and whole.
    """
    if not len(column):
        return
    data, offsets = _bytes_of(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        part = offsets[row : stop + 1]
        yield slice(row, stop), split_words(data[part[0] : part[-1]], part - part[0])
        row = stop


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each text i, 0 where it is empty."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark values that their owner has twice or more, and those that it had earlier."""
    keys = mixed(hashes + mixed(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = often[order[:-1][same]] = True
    return often, later


def covered(n: int, first: np.ndarray, size: int) -> np.ndarray:
    """Mark the words that windows of ``size`` words starting at ``first`` cover."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + size, -1)
    return np.cumsum(steps[:-1]) > 0
