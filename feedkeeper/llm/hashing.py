"""Word splitting and 64-bit naming shared by the text operators.

Names are hashes of content, so every task gives equal content the same name
without a shared dictionary.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Keeps digits and letters, lower-cases A-Z, blanks every other ASCII byte.
_ALNUM = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def space_words(text: bytes) -> list[bytes]:
    """The maximal runs of bytes other than blank, tab, LF, VT, FF and CR."""
    return text.split()


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


class WordNames(dict):
    """Remembers the hashes of words; forgets all of them once ``limit`` are held."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        name = self[word] = xxhash.xxh64_intdigest(word)
        return name

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(names: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for each run of ``n`` consecutive names."""
    if len(names) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(names) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + names[i:len(names) - n + 1 + i]
    return mix(out)
