"""Words of a text, as fast byte operations.

Two notions of a word are used. *Plain* words are runs of ASCII letters and
digits and of any non-ASCII characters; *spaced* words are runs of anything but
ASCII white space. Both lower-case A-Z only. Words are UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_SPACED = bytes.maketrans(_UPPER, _LOWER)
_PLAIN = bytes(c if chr(c).isalnum() and c < 0x80 or c >= 0x80 else 0x20 for c in _SPACED)

# Entries a word table may hold before it is emptied, so that a long-lived
# Python worker stays small.
MAX_REMEMBERED = 250_000


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_PLAIN).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of characters other than ASCII white space."""
    return text.encode().translate(_SPACED).split() if text else []


class WordHashes(dict):
    """Remembers the 64-bit hash of each word it has met."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
