"""Words, lines and their hashes for a whole batch of texts at once.

Text jobs here look at every word of the corpus. Doing that with Python
strings costs microseconds a word; on the UTF-8 bytes of an Arrow column it is
a few numpy passes over the batch. ``slices`` cuts a column into pieces of
about a megabyte, so the temporary arrays stay small whatever the batch size.

Hashes are polynomial sums over a random value per byte, modulo 2^64, read off
one running total: the hash of any span costs two lookups. Equal spans have
equal hashes everywhere (any task, any run); different spans collide with a
chance near 2^-63 for each pair compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _fold() -> np.ndarray:
    """For each byte its normal form: small letters, 0 for digits, a blank for ASCII marks and white space."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


FOLD = _fold()
BLANK = FOLD == 0x20
BLANK[0x20] = True


def byte_set(characters: str) -> np.ndarray:
    """Lookup table over bytes that is true for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(16, (n - 1).bit_length()), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Running total with a leading zero, so a span's sum is ``t[end] - t[start]``."""
    total = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=total[1:])
    return total


@dataclass
class Texts:
    """The bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a per-byte array."""
        return np.diff(running(flags)[self.offsets])

    def hash_totals(self) -> np.ndarray:
        return running(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)), np.uint64)

    def hashes(self, start: np.ndarray, end: np.ndarray, totals: np.ndarray | None = None) -> np.ndarray:
        """Hash of each span of bytes."""
        totals = self.hash_totals() if totals is None else totals
        return mix((totals[end] - totals[start]) * powers(_INVERSE, len(self.data) + 1)[start])

    def spans(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes not in ``outside``; no run crosses two texts."""
        inside = ~outside[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        at, to = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[at], last[to] = inside[at], inside[to]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines, split at line feeds; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        end = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return start, end

    def line_counts(self) -> np.ndarray:
        return self.sums(self.data == 0x0A) + 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The values of a string or binary column in order, in pieces of about ``limit`` bytes; null reads as empty.

    A text longer than the limit is a piece of its own: no text is cut.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes; the caller drops those that cross two texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = words[: len(words) - n + 1] * _WORD_BASES[0]
    for i in range(1, n):
        total += words[i : len(words) - n + 1 + i] * _WORD_BASES[i]
    return mix(total)
