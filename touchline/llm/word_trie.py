"""Tries of three-word n-grams: how they are counted, dealt to files, and searched.

A word's symbol is the upper half of its 64-bit hash. An n-gram is held as its first
two symbols in one number, the *pair*, and its third symbol. The hash of the pair
names the file, so a common word, with all that follows it, is spread over all files,
while a pair and its successors stay together.
"""

from __future__ import annotations

import numpy as np

from touchline.llm.text import mixed
from touchline.llm.trie import pack_level

# How many occurrences the shorter context counts for, after one word and after two.
SHORTER = {2: 8.0, 3: 2.0}
_HALF = np.uint64(32)


def file_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which of 2 ** bits files holds each hash."""
    return hashes >> np.uint64(1) >> np.uint64(63 - bits)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Each word and the next one, from the words' hashes."""
    return words[:-1] >> _HALF << _HALF | words[1:] >> _HALF


def triples(words: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, third symbols) of all n-grams that lie within one text.

    ``words`` are the words' hashes, text after text, and ``place`` is each one's
    place in its text.
    """
    inside = place[2:] >= 2
    return pairs_of(words[:-1])[inside], (words[2:] >> _HALF).astype(np.uint32)[inside]


def summed(pairs: np.ndarray, thirds: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in order, with the sums of their counts."""
    order = np.lexsort((thirds, pairs))
    pairs, thirds = pairs[order], thirds[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (thirds[1:] != thirds[:-1])))
    return pairs[first], thirds[first], np.add.reduceat(n[order], first)


def dealt(pairs: np.ndarray, thirds: np.ndarray, bits: int) -> list[tuple[int, bytes]]:
    """Count n-grams; (file, packed counts) of each of the 2 ** bits files that gets any."""
    pairs, thirds, n = summed(pairs, thirds, np.ones(len(pairs), np.uint32))
    file = file_of(mixed(pairs), bits).astype(np.uint32)
    order = file.argsort(kind="stable")
    numbers, starts = np.unique(file[order], return_index=True)
    return [(int(f), _packed(pairs[part], thirds[part], n[part]))
            for f, part in zip(numbers, np.split(order, starts[1:]))]


def _packed(pairs: np.ndarray, thirds: np.ndarray, n: np.ndarray) -> bytes:
    """Steps between sorted pairs, third symbols and counts, by bytes of the same rank, which compress well."""
    columns = (np.diff(pairs, prepend=np.uint64(0)), thirds, n.astype(np.uint32))
    return b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def merged(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in order and their summed counts, from packed parts."""
    columns = [], [], []
    for part in parts:
        planes = np.frombuffer(part, np.uint8).reshape(16, -1)
        for column, rows, kind in zip(columns, (planes[:8], planes[8:12], planes[12:]), (np.uint64, np.uint32, np.uint32)):
            column.append(np.ascontiguousarray(rows.T).view(kind).ravel())
        columns[0][-1] = np.cumsum(columns[0][-1])
    pairs, thirds, n = map(np.concatenate, columns)
    return summed(pairs, thirds, n.astype(np.int64))


def build_words(pairs: np.ndarray, thirds: np.ndarray, n: np.ndarray, count_of) -> dict[str, np.ndarray]:
    """Arrays of a trie whose levels are first, second and third words.

    ``count_of`` gives the occurrences of first symbols in all texts. A node holds the
    share of its own n-gram in the smoothed probability of its last word, and how much
    of that probability after the node's own words comes from the shorter context.
    """
    second = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    n2, pairs = np.add.reduceat(n, second), pairs[second]
    words = (pairs >> _HALF).astype(np.uint32)
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    n1 = np.repeat(count_of(words[first]), np.diff(first, append=len(words)))
    before = np.repeat(n2, np.diff(second, append=len(n)))
    return (pack_level(0, words[first], starts=np.append(first, len(words)))
            | pack_level(1, (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.log(n2 / (n1 + SHORTER[2])),
                         np.log(SHORTER[3] / (n2 + SHORTER[3])), np.append(second, len(n)))
            | pack_level(2, thirds, np.log(n / (before + SHORTER[3]))))
