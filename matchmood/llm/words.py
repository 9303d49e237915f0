"""Words of whole texts as arrays of 64-bit hashes, and hashes of runs of words.

Texts are handled as UTF-8 bytes: ``bytes.split`` cuts at ASCII white space only, and ``bytes.lower`` changes
A-Z only, which is what the operators define as words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

from matchmood.llm.memory import remembered

#: A process forgets the hashes of words it has seen when it holds this many.
KEPT_WORDS = 400_000


class WordHashes(dict):
    """Hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(remembered("word hashes", WordHashes).__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number that the seed names, and those of its inverse, modulo 2 ** 64."""
    base = int(mix(np.array([seed + 1], np.uint64))[0]) | 1
    make = lambda x: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)])
    return make(base), make(pow(base, -1, 2**64))


def hash_runs(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none for shorter input."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = powers(seed, 1 << len(hashes).bit_length())
    total = np.r_[np.uint64(0), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)]
    return mix((total[length:] - total[:-length]) * down[:n] + np.uint64(length))


def lowest_near(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values; none for shorter input."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])
