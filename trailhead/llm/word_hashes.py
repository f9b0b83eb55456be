"""Hashes of words and word n-grams of many texts at once.

Words are the runs of characters other than ASCII white space. A polynomial in the bytes, summed
once over a whole block of texts, gives the hash of any word as a difference of two sums; the same
over word hashes gives any n-gram, whatever the white space between its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of texts ``first_text`` and on: word ``w`` of text ``t`` is at ``first[t] + w``."""

    first_text: int
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def last(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.first[1:], np.diff(self.first))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, up to 2**bits of them."""

    def run(factor: int) -> np.ndarray:
        found = np.ones(1, np.uint64)
        for _ in range(bits):
            found = np.concatenate([found, found * np.uint64(pow(factor, len(found), 2**64))])
        return found

    return run(base), run(pow(base, -1, 2**64))


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span."""
    up, down = _powers(base, max(16, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the bytes ``data``."""
    return _span_hashes(BYTE_CODES[data], starts, ends, BYTE_BASE)


def hashed_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Iterator[Words]:
    """Words of ``texts`` in blocks; a null text has none.

    ``lower`` reads A-Z as a-z. ``between`` marks the bytes that part words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    everything = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK_BYTES, "right")) - 1)
        edges = offsets[begin : stop + 1] - offsets[begin]
        data = everything[offsets[begin] : offsets[stop]]
        if lower:
            data = LOWER[data]
        space = np.ones(len(data) + 1, bool)
        space[1:] = between[data]
        inner = edges[:-1][edges[:-1] < len(data)]
        opens = ~space[1:] & space[:-1]
        opens[inner] = ~space[1:][inner]
        closes = np.ones(len(data), bool)
        closes[:-1] = space[2:]
        closes[inner[inner > 0] - 1] = True
        closes &= ~space[1:]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes = byte_hashes(data, starts, ends)
        yield Words(begin, np.searchsorted(starts, edges), hashes, starts, ends, data)
        begin = stop


def gram_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and the index of each run's first word."""
    at = np.flatnonzero(np.arange(len(words.hashes)) + length <= words.last())
    return _span_hashes(words.hashes, at, at + length, WORD_BASE), at
