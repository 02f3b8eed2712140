"""Spelling variants: words one edit apart, by composing finite-state machines.

The vocabulary is an acceptor, one edit is a transducer, and the pairs that
vocabulary, edit and vocabulary accept in a row are the variants. Two words one edit
apart agree in a half that the edit leaves alone. That half names the initial state,
so the machines are composed state by state in separate groups: each holds the words
that share one half, read over the letters of the other half. Groups are minimised,
so words that end alike are compared once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import mixed
from touchline.session import materialize, run_dir

# Shortest word and fewest occurrences that count, and how many times more
# frequent a word's form must be.
LEAST_LETTERS, LEAST_COUNT, CLEARLY = 7, 2, 10
# Words that one task composes at once.
BUCKET = 200_000
# Distinct words a task counts before it hands them on.
COUNTED = 200_000

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Bits of a Unicode code point.
_LETTER = 21


class _Nodes(NamedTuple):
    """Prefixes of one length: first word below each, its prefix number, its state."""

    start: np.ndarray
    prefix: np.ndarray
    state: np.ndarray


class _Level(NamedTuple):
    """States that read the same number of letters: sizes, and transitions sorted by ``key``."""

    size: np.ndarray
    first: np.ndarray
    key: np.ndarray
    child: np.ndarray
    skip: np.ndarray


def _starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts[i]`` copies of i: i, and the number of the copy."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _prefixes(groups: list[np.ndarray], letters: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Per word list and length: the number of each word's prefix, alike in both lists."""
    cut, now, out = len(groups[0]), np.concatenate(groups), [[groups[0]], [groups[1]]]
    for d in range(letters[0].shape[1]):
        _, now = np.unique(now << _LETTER | np.concatenate([x[:, d] for x in letters]), return_inverse=True)
        out[0].append(now[:cut])
        out[1].append(now[cut:])
    out[1].append(np.arange(len(groups[1])))
    return out


def _minimised(prefixes: list[list[np.ndarray]], letters: list[np.ndarray]) -> tuple[list[list[_Nodes]], list[_Level]]:
    """The trie nodes of both lists by length, and their shared states by letters left."""
    width = letters[0].shape[1]
    nodes: list[list[_Nodes]] = [[], []]
    one = np.zeros(1, np.int64)
    levels = [_Level(one + 1, np.array([0, 0]), one[:0], one[:0], one[:0])]
    for side in (0, 1):
        start = np.arange(len(letters[side]))
        nodes[side].append(_Nodes(start, prefixes[side][-1], np.zeros(len(start), np.int64)))
    for left in range(1, width + 2):
        sides = [side for side in (0, 1) if left <= width + side]
        made, offset = [], 0
        for side in sides:
            depth, below = width + side - left, nodes[side][-1]
            prefix = prefixes[side][depth]
            start = _starts(prefix)
            child = np.searchsorted(below.start, start)
            label = letters[side][below.start, depth]
            counts = np.diff(np.append(child, len(below.start)))
            parent = np.repeat(np.arange(len(start)), counts)
            sign = mixed(label.astype(np.uint64) << np.uint64(40) ^ below.state.astype(np.uint64))
            sums = np.add.reduceat(sign, child) if len(child) else sign
            size = np.diff(np.append(start, len(prefix)))
            made.append((sums, size, counts, label, below.state, below.start - start[parent], start, prefix[start]))
        signs, size, counts, label, child, skip = (np.concatenate([m[i] for m in made]) for i in range(6))
        _, chosen, state = np.unique(signs, return_index=True, return_inverse=True)
        owner, copy = _spread(counts[chosen])
        pick = (np.cumsum(counts) - counts)[chosen][owner] + copy
        levels.append(_Level(size[chosen], np.append(0, np.cumsum(counts[chosen])),
                             owner << _LETTER | label[pick], child[pick], skip[pick]))
        for side, m in zip(sides, made):
            nodes[side].append(_Nodes(m[6], m[7], state[offset:offset + len(m[6])]))
            offset += len(m[6])
    # By length of the prefix.
    return [n[::-1] for n in nodes], levels


def compose(groups: list[np.ndarray], letters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of words of one group that are one edit apart.

    ``letters`` holds two sorted lists of words, the second one letter longer. Returns
    word numbers (a, b) of the first list with one letter replaced, and (c, d) of
    both lists with one letter inserted.
    """
    width = letters[0].shape[1]
    prefixes = _prefixes(groups, letters)
    (short, long), levels = _minimised(prefixes, letters)
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    ahead = [[np.zeros(0, np.int64)] * 4] * 2
    for depth in range(width + 1):
        level = levels[width - depth]
        new: list[list[np.ndarray]] = []
        # Replace: two different letters after the same prefix.
        if depth:
            node, parent = short[depth], prefixes[0][depth - 1][short[depth].start]
            first = np.append(_starts(parent), len(parent))
            end = np.repeat(first[1:], np.diff(first))
            a, copy = _spread(end - np.arange(len(parent)) - 1)
            b = a + 1 + copy
            new.append([node.state[a], node.state[b], node.start[a], node.start[b]])
        else:
            new.append(ahead[0])
        # Insert: the longer word reads one letter that the other lacks.
        node, after = short[depth], long[depth + 1]
        parent = prefixes[1][depth][after.start]
        at = np.minimum(np.searchsorted(node.prefix, parent), max(len(node.prefix) - 1, 0))
        on = np.flatnonzero(node.prefix[at] == parent) if len(node.prefix) else at[:0]
        new.append([node.state[at[on]], after.state[on], node.start[at[on]], after.start[on]])
        for kind in (0, 1):
            x, y, i, j = (np.concatenate(c) for c in zip(ahead[kind], new[kind]))
            # Equal states accept the same endings in the same order.
            same = x == y
            owner, copy = _spread(level.size[x[same]])
            found[kind].append((i[same][owner] + copy, j[same][owner] + copy))
            x, y, i, j = x[~same], y[~same], i[~same], j[~same]
            owner, copy = _spread(level.first[x + 1] - level.first[x])
            step = level.first[x][owner] + copy
            wanted = y[owner] << _LETTER | level.key[step] & (1 << _LETTER) - 1
            other = np.minimum(np.searchsorted(level.key, wanted), max(len(level.key) - 1, 0))
            on = np.flatnonzero(level.key[other] == wanted) if len(level.key) else other[:0]
            step, other, owner = step[on], other[on], owner[on]
            ahead[kind] = [level.child[step], level.child[other], i[owner] + level.skip[step], j[owner] + level.skip[other]]
    a, b = (np.concatenate(c) for c in zip(*found[0]))
    c, d = (np.concatenate(c) for c in zip(*found[1]))
    # A letter beside its like can be inserted at several places.
    pairs = np.unique(c * max(len(letters[1]), 1) + d)
    return a, b, pairs // max(len(letters[1]), 1), pairs % max(len(letters[1]), 1)


def _variants(rows: pd.DataFrame, length: int, front: bool) -> pd.DataFrame:
    """Per word of the groups: near words, and the most frequent of them."""
    half = (length + 1) // 2
    words, counts, groups, letters = [], [], [], []
    for size in (length, length + 1):
        part = rows[rows["size"] == size]
        whole = part["word"].to_numpy(dtype=f"U{size}")
        split = np.ascontiguousarray(whole).view(np.uint32).reshape(len(whole), size).astype(np.int64)
        # The shared half is the first ``half`` letters, or what follows the edited ones.
        edge = half if front else half + size - length
        group, rest = (split[:, :edge], split[:, edge:]) if front else (split[:, edge:], split[:, :edge])
        words.append(whole)
        counts.append(part["n"].to_numpy())
        groups.append(group)
        letters.append(rest)
    _, numbers = np.unique(np.concatenate(groups), axis=0, return_inverse=True)
    numbers = np.split(numbers.ravel(), [len(words[0])])
    for side in (0, 1):
        order = np.lexsort((*letters[side].T[::-1], numbers[side]))
        words[side], counts[side] = words[side][order], counts[side][order]
        numbers[side], letters[side] = numbers[side][order], letters[side][order]
    a, b, c, d = compose(numbers, letters)
    if not front:
        # Words that also share their first half have met there.
        new = (letters[0][c] != letters[1][d][:, :half]).any(axis=1)
        c, d = c[new], d[new]
    cut = len(words[0])
    word, n = np.concatenate([words[0].astype(f"U{length + 1}"), words[1]]), np.concatenate(counts)
    left, right = np.concatenate([a, b, c, d + cut]), np.concatenate([b, a, d + cut, c])
    rank = np.empty(len(word), np.int64)
    rank[np.argsort(word)] = np.arange(len(word))
    order = np.lexsort((rank[right], -n[right], left))
    left, right = left[order], right[order]
    first = _starts(left)
    return pd.DataFrame({"word": word[left[first]], "n_near": np.diff(np.append(first, len(left))),
                         "form": word[right[first]], "form_n": n[right[first]]})


def _near_words(vocabulary: DataFrame, n_words: int) -> DataFrame:
    """(word, n_near, form_n, form): near words of each word that has any."""
    buckets = max(1, 4 * n_words // BUCKET)
    size = F.length("word")
    # Each word meets words as long as itself, one letter longer and one shorter.
    roles = vocabulary.withColumn("size", size).withColumn(
        "length", F.explode(F.array(F.col("size"), F.col("size") - 1))).withColumn(
        "front", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.floor((F.col("length") + 1) / 2).cast("int")
    kept = F.col("length") - half
    shared = F.when(F.col("front"), F.substr("word", F.lit(1), half)).otherwise(
        F.substr("word", F.col("size") - kept + 1, kept))
    dealt = roles.withColumn("bucket", F.pmod(F.xxhash64("front", "length", shared), F.lit(buckets)))

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_variants(part, int(length), bool(front)) for (length, front), part in rows.groupby(["length", "front"])]
        return pd.concat(parts)

    found = dealt.groupBy("bucket").applyInPandas(near, "word string, n_near bigint, form string, form_n bigint")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z lower-cased, and their occurrences."""
    runs = re.compile(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(runs.findall(text.translate(_LOWER)))
                if len(counts) >= COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        if counts:
            yield pd.DataFrame(counts.items(), columns=["word", "n"])

    texts = docs.where("text is not null").select("text")
    return texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual form of each word of at least 7 letters found at least twice.

    Near words differ by one inserted, deleted or replaced letter. A word's form is
    its most frequent near word (ties: first in code-point order), if that is at least
    ten times as frequent. Returns word, form, root (the end of the chain of forms, or
    the word itself), n, n_near (number of near words) and form_n.

    ``docs`` needs text; other columns are ignored. Null and empty texts have no
    words, repeated rows count each time; without words the result is empty.
    """
    out = run_dir(docs.sparkSession, "spelling")
    vocabulary = materialize(count_words(docs).where(F.col("n") >= LEAST_COUNT), f"{out}/words")
    near = _near_words(vocabulary, vocabulary.count())
    clear = F.col("form_n") >= CLEARLY * F.col("n")
    forms = materialize(vocabulary.join(near, "word", "left").select(
        "word", F.when(clear, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("form_n")).alias("form_n")), f"{out}/forms")

    # Counts grow tenfold with each step, so chains are short; each pass doubles the steps taken.
    chains, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        chains = materialize(chains, f"{out}/roots-{step}")
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if chains.join(ahead, "root", "left_semi").isEmpty():
            break
        chains = chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        step += 1
    return forms.join(chains, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
