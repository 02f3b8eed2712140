"""A compact n-gram trie: Elias-Fano pointers and quantised probabilities.

Level k holds the k-grams in order. A node keeps its last symbol, the quantised
log probability of that symbol after the symbols before it, and the quantised
weight with which shorter contexts count after the node's own symbols. The children of a node are a stretch of the next level; the stretches' starts
only grow, so they are stored as an Elias-Fano sequence.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
CODES = 256
# Where the i-th set bit of each byte stands, from its highest bit.
_ONE_AT = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), axis=1, kind="stable")


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode integers that never fall: low bits as they are, high bits in unary."""
    n, most = len(values), int(values[-1])
    bits = max(0, int(np.log2(max(1, most / n))))
    low = (values & ((1 << bits) - 1)).astype(np.min_scalar_type((1 << bits) - 1)) if bits else np.zeros(0, np.uint8)
    high = np.zeros(-(-(n + (most >> bits) + 1) // 64) * 64, np.uint8)
    high[(values >> bits) + np.arange(n)] = 1
    ones = np.concatenate(([0], np.cumsum(high.reshape(-1, 64).sum(axis=1, dtype=np.int64))))
    return {"low": low, "high": np.packbits(high), "ones": ones.astype(np.uint32), "bits": np.array([bits])}


def value_at(seq: dict[str, np.ndarray], i: np.ndarray) -> np.ndarray:
    """The i-th values of an Elias-Fano sequence."""
    bits, ones = int(seq["bits"][0]), seq["ones"]
    word = np.searchsorted(ones, i, "right") - 1
    block, rows, rank = seq["high"].reshape(-1, 8)[word], np.arange(len(i)), i - ones[word]
    upto = np.cumsum(np.bitwise_count(block), axis=1, dtype=np.uint8)
    byte = (upto > rank[:, None]).argmax(axis=1)
    hit = block[rows, byte]
    high = word * 64 + byte * 8 + _ONE_AT[hit, rank - upto[rows, byte] + np.bitwise_count(hit)] - i
    return high << bits | seq["low"][i] if bits else high


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of each value, value of each code): the values themselves if they are few, else as many near each code."""
    book = np.unique(values.astype(np.float32))
    if len(book) > CODES:
        book = np.unique(np.quantile(values, np.linspace(0, 1, CODES)).astype(np.float32))
    return np.searchsorted((book[1:] + book[:-1]) / 2, values).astype(np.uint8), book


def pack_level(k: int, symbols: np.ndarray, log_p: np.ndarray | None = None, log_weight: np.ndarray | None = None,
               starts: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Arrays of level ``k``; ``starts`` says where each node's successors begin, and last where they end."""
    out = {f"{k}.symbol": symbols}
    for name, values in (("p", log_p), ("w", log_weight)):
        if values is not None:
            out[f"{k}.{name}"], out[f"{k}.{name}_book"] = quantised(values)
    if starts is not None:
        out |= {f"{k}.start.{name}": a for name, a in elias_fano(starts).items()}
    return out


def build(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Arrays of a trie from each level's (keys in order, log probabilities, log back-off weights).

    A key holds the n-gram's bytes, the first one highest.
    """
    out = {}
    for k, (keys, log_p, log_weight) in enumerate(levels):
        inner = k + 1 < len(levels)
        starts = np.searchsorted(levels[k + 1][0] >> 8, np.append(keys, keys[-1] + 1)) if inner else None
        out |= pack_level(k, (keys & 255).astype(np.uint8), log_p, log_weight if inner else None, starts)
    return out


class Trie:
    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.depth = sum(name.endswith(".symbol") for name in arrays)
        self.starts = [{name: arrays[f"{k}.start.{name}"] for name in ("low", "high", "ones", "bits")}
                       for k in range(self.depth - 1)]

    def child(self, k: int, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Node of ``symbol`` among the successors of nodes of level ``k``; -1 if it is none."""
        symbols = self.arrays[f"{k + 1}.symbol"]
        low, end = value_at(self.starts[k], node), value_at(self.starts[k], node + 1)
        high = end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = symbols[middle] < symbol[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        at = np.minimum(low, len(symbols) - 1)
        return np.where((low < end) & (symbols[at] == symbol), at, -1)

    def path(self, grams: np.ndarray) -> list[np.ndarray]:
        """Nodes of the first symbol, the first two and so on of n-grams (rows of symbols); -1 if unknown."""
        roots = self.arrays["0.symbol"]
        at = np.minimum(np.searchsorted(roots, grams[:, 0]), len(roots) - 1)
        nodes = [np.where(roots[at] == grams[:, 0], at, -1)]
        for level in range(grams.shape[1] - 1):
            known = np.flatnonzero(nodes[-1] >= 0)
            node = np.full(len(grams), -1)
            if len(known):
                node[known] = self.child(level, nodes[-1][known], grams[known, level + 1])
            nodes.append(node)
        return nodes

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes of n-grams and of the same without their last symbol; -1 if unknown."""
        nodes = self.path(grams)
        return nodes[-1], nodes[-2] if len(nodes) > 1 else np.full(len(grams), -1)

    def log_p(self, k: int, node: np.ndarray) -> np.ndarray:
        return self.arrays[f"{k}.p_book"][self.arrays[f"{k}.p"][node]]

    def log_weight(self, k: int, node: np.ndarray) -> np.ndarray:
        return self.arrays[f"{k}.w_book"][self.arrays[f"{k}.w"][node]]
