"""Words and word shingles as 64-bit hashes, for numpy work inside tasks.

A word is a maximal run of bytes other than space, tab and the four line
controls, with A-Z lower-cased. A shingle is ``width`` words in a row; a text
with fewer words has its whole sequence as its one shingle, and a text without
words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_WEIGHTS = np.random.default_rng(20240607).integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; empty for NULL."""
    if not text:
        return np.empty(0, np.uint64)
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, offsets) -> np.ndarray:
    """A hash per window start: the words at ``offsets`` from the start, each
    weighted by its place so that order matters."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for place, offset in enumerate(offsets):
        total += words[offset:offset + n] * _WEIGHTS[place]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a whole text."""
    words = word_hashes(text)
    if len(words) == 0:
        return words
    return np.unique(windows(words, range(min(width, len(words)))))
