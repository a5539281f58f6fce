"""Whole texts as numpy arrays: their words, word hashes and hashes of word sequences.

The text operators read Arrow batches inside Spark tasks. These helpers view a
batch's strings as one byte array and find and hash all words at once, so the
cost per word is a few array operations. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and rows of text handled at once; a longer text is handled alone, and whole.
BLOCK_BYTES, BLOCK_ROWS = 1 << 19, 2048

#: Base of the Rabin-Karp hashes modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
#: A prime, 2**31 - 1, and the base of the hashes modulo it.
PRIME, _PRIME_BASE = (1 << 31) - 1, 1_283_470_951
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry mask of the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = byte_table(b" \t\n\x0b\x0c\r")
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each text starts, and the last ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into rows of about ``size`` bytes of text: rows, bytes and text offsets."""
    for batch in batches:
        data, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            end = min(end, row + BLOCK_ROWS)
            yield (
                batch.slice(row, end - row),
                data[offsets[row] : offsets[end]],
                offsets[row : end + 1] - offsets[row],
            )
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _fold(x: np.ndarray) -> np.ndarray:
    """Bring values below 2**62 under 2**32 in place, equal modulo the prime."""
    high = x >> np.uint64(31)
    x &= np.uint64(PRIME)
    x += high
    return x


def _power(base: int, n: int, prime: bool = False) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64 or the prime, kept for later calls."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        following = known * np.uint64(pow(base, len(known), PRIME if prime else 1 << 64))
        known = np.concatenate((known, following % np.uint64(PRIME) if prime else following))
    _powers[base] = known
    return known[:n]


class Rolling:
    """Rabin-Karp hashes of any sections of ``values``, 64-bit numbers.

    The sum of ``value * base ** place`` over a section is divided by the base's
    power at its start. That is done modulo 2**64, where long sequences of two
    symbols exist that no base tells apart, and modulo a prime, where they differ.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums, self.prime_sums = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power(_BASE, n), out=self.sums[1:])
        # Other bits than the lowest: modulo 2**64, those of a sum depend on nothing else.
        terms = values >> np.uint64(33)
        terms *= _power(_PRIME_BASE, n, prime=True)
        np.cumsum(_fold(terms), out=self.prime_sums[1:])

    def proof(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The part of each section's hash that is taken modulo the prime."""
        part = _fold(_fold(self.prime_sums[stop] - self.prime_sums[start]))
        part *= _power(pow(_PRIME_BASE, -1, PRIME), len(self.sums), prime=True)[start]
        return part % np.uint64(PRIME)

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of each section from ``start`` up to ``stop``."""
        part = self.sums[stop] - self.sums[start]
        part *= _power(pow(_BASE, -1, 1 << 64), len(self.sums))[start]
        part += self.proof(start, stop) * np.uint64(_BASE)
        return mix(part)


def spans(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every span, in one array."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Words:
    """The words of several texts: byte spans, and the number of each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE):
        inside = ~separators[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        begins = offsets[offsets < len(data)]
        opens[begins] = inside[begins]
        ends = offsets[offsets > 0] - 1
        closes[ends] = inside[ends]
        self.data = data
        self.start = np.flatnonzero(opens)
        self.stop = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.counts = np.diff(self.first)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``length`` bytes."""
        stop = self.stop if length is None else np.minimum(self.stop, self.start + length)
        return Rolling(_CODES[self.data]).hash(self.start, stop)

    def starts(self, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every ``length`` consecutive words of one text, and their number in each text.

        With ``short``, a text of fewer words has one window of all its words.
        """
        counts = np.maximum(self.counts - length + 1, (self.counts > 0) if short else 0)
        return spans(self.first[:-1], counts), counts

    def windows(self, hashes: np.ndarray, length: int, short: bool = False) -> tuple[np.ndarray, ...]:
        """Rabin-Karp hashes of every ``length`` consecutive words of one text, see ``starts``.

        Returns the number of each window's first word, the hash, and the number
        of windows of each text.
        """
        at, counts = self.starts(length, short)
        stop = np.minimum(at + length, np.repeat(self.first[1:], counts))
        return at, Rolling(hashes).hash(at, stop), counts

    def joined(self, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each text's words, or those to keep, with one space after each: bytes and text offsets."""
        start, length = self.start, self.stop - self.start + 1
        if keep is not None:
            length = length * keep
        at = spans(start, length)
        ends = np.concatenate(([0], np.cumsum(length)))
        out = self.data[np.minimum(at, len(self.data) - 1)] if len(at) else np.zeros(0, np.uint8)
        out[ends[1:][length > 0] - 1] = 32
        return out, ends[self.first]
