"""Words of many texts at once, and a compressed full-text index over them.

The index is an FM-index: the Burrows-Wheeler transform of a sequence of word
numbers, kept in a wavelet matrix. Every word sequence that occurs in the text
is an interval of it. Searches work on arrays of intervals, so one step
advances thousands of them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most entries of one index. Two ranks and a place then fit into 63 bits.
MOST = 1 << 21
#: Bytes that are hashed at once.
HASHED = 1 << 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.Generator(np.random.PCG64(17)).integers(0, 2**64, 256, dtype=np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * _MIX
    return codes ^ codes >> np.uint64(29)


def sequence_hashes(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """64-bit hash of the values from each ``low`` up to before its ``high``: a
    polynomial whose coefficients they are."""
    powers = np.full(len(values) + 1, _MIX)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    # Dividing by the power of the first place makes the hash free of it.
    inverse = np.uint64(pow(int(_MIX), -len(values), 1 << 64))
    return mixed((sums[high] - sums[low]) * powers[len(values) - low] * inverse + (high - low).astype(np.uint64))


def _hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, from a random number for each byte."""
    found, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED, "right")))
        base = starts[at]
        found[at:to] = sequence_hashes(_RANDOM[raw[base:ends[to - 1]]], starts[at:to] - base, ends[at:to] - base)
        at = to
    return found


@dataclass
class Words:
    """Words of a batch of texts: where each lies in ``raw``, its hash, and
    for each text the number of words before it (one more at the end)."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        """The text from word ``first`` up to before word ``last``."""
        return self.raw[self.starts[first]:self.ends[last - 1]].tobytes() if last > first else b""


def split_words(texts: pa.Array, spaces: bytes = b" \t\n\v\f\r", lower: bool = False) -> Words:
    """The words of ``texts``, which end at the bytes ``spaces`` and at the
    end of a text. A-Z become a-z if ``lower`` is set. Null texts have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        raw = table[raw]
    is_word = np.ones(256, dtype=bool)
    is_word[list(spaces)] = False
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = is_word[raw]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    full = offsets[:-1] < offsets[1:]
    opens[offsets[:-1][full]] = inside[1:-1][offsets[:-1][full]]
    closes[offsets[1:][full] - 1] = inside[1:-1][offsets[1:][full] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(raw, starts, ends, _hashes(raw, starts, ends), np.searchsorted(starts, offsets))


def _suffix_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``ids`` by the ``depth`` or more numbers that start there;
    the sequence is a ring."""
    place, rank, known = np.arange(len(ids), dtype=np.int64), ids.astype(np.int64), 1
    if rank.max(initial=0) >= MOST:
        rank = np.unique(rank, return_inverse=True)[1]
    if depth == 1:
        return np.argsort(rank, kind="stable")
    while True:
        keys = np.sort(rank << 42 | np.roll(rank, -known) << 21 | place)
        order, known = keys & MOST - 1, 2 * known
        if known >= depth:
            return order
        keys >>= 21
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))


class WordIndex:
    """Index over a sequence of at most ``MOST`` word numbers. Finds sequences
    of up to ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int):
        size = int(ids.max(initial=0)) + 1
        row = self.row = (ids[_suffix_order(ids, depth) - 1] if len(ids) else ids).astype(np.int32)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(ids, minlength=size))))
        self.bits = max(1, (size - 1).bit_length())
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.starts = np.zeros(size, dtype=np.int64)
        symbols = np.arange(size)
        for shift in range(self.bits - 1, -1, -1):
            ones = row >> shift & 1 == 1
            packed = np.zeros((len(row) >> 6) + 1, dtype=np.uint64)
            packed.view(np.uint8)[:(len(row) + 7) >> 3] = np.packbits(ones, bitorder="little")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            level = packed, before, len(row) - int(np.count_nonzero(ones))
            self.levels.append(level)
            row = row[np.concatenate((np.flatnonzero(~ones), np.flatnonzero(ones)))]
            self.starts = self._below(level, self.starts, symbols >> shift & 1 == 1)

    @staticmethod
    def _ones(level: tuple[np.ndarray, np.ndarray, int], at: np.ndarray) -> np.ndarray:
        """Set bits before each place of a level."""
        packed, before, _ = level
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[block] + np.bitwise_count(packed[block] & mask)

    def _below(self, level: tuple[np.ndarray, np.ndarray, int], at: np.ndarray, bit: np.ndarray) -> np.ndarray:
        ones = self._ones(level, at)
        return np.where(bit, level[2] + ones, at - ones)

    def before(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the sequences that have ``word`` before those of the
        intervals (``low``, ``high``). One that occurs nowhere is empty."""
        for i, level in enumerate(self.levels):
            bit = word >> self.bits - 1 - i & 1 == 1
            low, high = self._below(level, low, bit), self._below(level, high, bit)
        shift = self.first[word] - self.starts[word]
        return low + shift, high + shift

    @cached_property
    def _longer(self) -> np.ndarray:
        """For each place, that of the sequence longer by the word before."""
        longer = np.empty(len(self.row), dtype=np.int64)
        longer[np.sort(self.row.astype(np.int64) << 21 | np.arange(len(self.row))) & MOST - 1] = np.arange(len(self.row))
        return longer

    def all_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every word that stands before a sequence of the given intervals:
        the number of the interval, the word, the longer sequence's interval,
        and how many of the given one have a smaller word before them."""
        # A sequence that occurs once has one word before it.
        once = np.flatnonzero(high - low == 1)
        place = self._longer[low[once]]
        alone = once, self.row[low[once]].astype(np.int64), place, place + 1, np.zeros(len(once), dtype=np.int64)
        often = np.flatnonzero(high - low != 1)
        parent, *found = self._all_before(low[often], high[often])
        return tuple(map(np.concatenate, zip((often[parent], *found), alone)))

    def _all_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        parent, word, smaller = np.arange(len(low)), np.zeros(len(low), dtype=np.int64), np.zeros(len(low), dtype=np.int64)
        for level in self.levels:
            low_ones, high_ones = self._ones(level, low), self._ones(level, high)
            ones = high_ones - low_ones
            zeros = high - low - ones
            left, right = zeros > 0, ones > 0
            smaller = np.concatenate((smaller[left], (smaller + zeros)[right]))
            low, high = (np.concatenate(((x - o)[left], (level[2] + o)[right])) for x, o in ((low, low_ones), (high, high_ones)))
            parent = np.concatenate((parent[left], parent[right]))
            word = np.concatenate((word[left] << 1, word[right] << 1 | 1))
        shift = self.first[word] - self.starts[word]
        return parent, word, low + shift, high + shift, smaller


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks with up to ``most`` bytes in the text
    ``column``. Only a single longer text makes a larger block."""
    held: list[pa.RecordBatch] = []
    room = most
    for batch in batches:
        sums = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(sums):
            done = int(sums[at - 1]) if at else 0
            to = int(np.searchsorted(sums, done + room, "right"))
            if to == at and not held:
                to += 1
            if to > at:
                held.append(batch.slice(at, to - at))
                room -= int(sums[to - 1]) - done
            if to < len(sums):
                yield _joined(held)
                held, room = [], most
            at = to
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
