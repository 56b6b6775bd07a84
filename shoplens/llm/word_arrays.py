"""Words of whole Arrow text columns as arrays of 64-bit hashes.

A column's texts lie behind each other in one buffer, so numpy finds and
hashes all words of thousands of texts at once, without a Python object for
each.  ASCII capitals count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
CHUNK = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
JOIN = np.uint64(0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one shuffle of 64-bit numbers in which every bit depends on all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@cache
def letter_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@cache
def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """For each byte: 0 inside a word, 1 between words, 2 between pieces that no phrase crosses."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)] = 1
    kinds[list(breaks)] = 2
    return kinds


@dataclass
class Words:
    """Words of some whole texts, in order: hash, number of the text and of the piece, place."""

    data: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words within one piece of one text."""
        last = len(self.hashes) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        same = self.pieces[:last] == self.pieces[length - 1:]
        return np.flatnonzero(same & (self.texts[:last] == self.texts[length - 1:]))

    def run_hashes(self, first: np.ndarray, length: int) -> np.ndarray:
        """One hash for each run of ``length`` words that begins at ``first``."""
        total = self.hashes[first]
        for i in range(1, length):
            total = total * JOIN + self.hashes[first + i]
        return mixed(total + np.uint64(length))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of a column, about ``CHUNK`` bytes at a time: first text, bytes, offsets.

    Null texts count as empty; a longer text forms a chunk of its own.
    """
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _blocks(data: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of about ``BLOCK`` bytes that end between words."""
    start = 0
    while start < len(data):
        end = start + BLOCK
        while end < len(data):
            gaps = np.flatnonzero(kinds[data[end:end + BLOCK]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += BLOCK
        yield start, data[start:end]
        start = min(end, len(data))


def words_of(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Words:
    """Find and hash the words of the texts between ``offsets`` in ``data``.

    Two different words share a hash with probability of about 2**-64.
    """
    found, breaks = [], 0
    edges = offsets[1:-1]
    for begin, part in _blocks(data, kinds):
        kind = kinds[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = kind == 0
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = turns[::2], turns[1::2]
        # A text also ends words that touch the next text.
        cuts = edges[np.searchsorted(edges, begin, "right"):np.searchsorted(edges, begin + len(part))]
        cuts = np.unique(cuts - begin)
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        size = 1 << max(20, (len(part) - 1).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letter_values()[part] * powers(int(BASE), size)[:len(part)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * powers(int(BASE_INVERSE), size)[starts]
        gone = np.cumsum(kind == 2) + breaks
        found.append((mixed(hashes + (ends - starts).astype(np.uint64)), gone[starts],
                      starts + begin, ends + begin))
        breaks = int(gone[-1])
    if not found:
        found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    hashes, pieces, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(data, hashes, np.searchsorted(offsets, starts, "right") - 1, pieces, starts, ends)
