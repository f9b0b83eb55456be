"""Sets of word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailhead.llm.word_hashes import gram_hashes, hashed_words, mixed

SHINGLE_WORDS = 5
#: A shingle is a hash of this many bits; the text's place in its block stands above it.
SHINGLE_BITS = 47
SHINGLE_MASK = np.uint64((1 << SHINGLE_BITS) - 1)
TEXT_SHIFT = np.uint64(48)


class ShingleSets(NamedTuple):
    """Distinct shingles of neighbouring texts, ascending within each; ``first`` has one more entry than texts."""

    first_text: int
    first: np.ndarray
    shingles: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def names(self) -> np.ndarray:
        """A hash of each set: equal sets, and they alone, share it."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.shingles + np.uint64(1)))])
        return mixed(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes().astype(np.uint64)).view(np.int64)


def shingle_sets(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> Iterator[ShingleSets]:
    """Shingle sets of ``texts``, A-Z read as a-z. A text with fewer words is one shingle; one without words has none."""
    for words in hashed_words(texts, lower=True):
        sizes = np.diff(words.first)
        hashes, at = gram_hashes(words, words_each)
        for length in range(1, words_each):
            short = words.first[:-1][sizes == length]
            if len(short):
                grams, places = gram_hashes(words, length)
                hashes = np.concatenate([hashes, grams[np.isin(places, short)]])
                at = np.concatenate([at, short])
        text = np.searchsorted(words.first, at, "right") - 1
        found = np.sort((text.astype(np.uint64) << TEXT_SHIFT) | (hashes >> np.uint64(64 - SHINGLE_BITS)))
        if len(found):
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        first = np.searchsorted(found, np.arange(len(sizes) + 1, dtype=np.uint64) << TEXT_SHIFT)
        yield ShingleSets(words.first_text, first, found & SHINGLE_MASK)
