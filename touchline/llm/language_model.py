"""Language model scores of whole texts.

Spark counts the words of the training texts and their n-grams of up to
three words. Two models come from these counts:

* word frequencies with add-one smoothing, the base score;
* an n-gram model of words: the probability of each word after the two words before
  it, interpolated with shorter contexts and held in tries. Below the single words lies an n-gram
  model of their characters (bytes), which gives unseen words a probability.

All counts are written as files to the shared folder, in ranges of bounded size,
and mapped into memory by the tasks that score. No model passes the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.mapped import map_arrays, write_arrays
from touchline.llm.text import MAX_REMEMBERED, WordHashes, mixed, spaced_words
from touchline.llm.trie import ORDER, Trie, build
from touchline.llm.word_trie import SHORTER, build_words, dealt, file_of, merged, pairs_of, triples
from touchline.session import materialize, run_dir

# Words in one file of the frequency table, about.
WORDS_PER_FILE = 2_000_000
# Characters of text scored at once.
CHUNK = 1 << 22
SYMBOLS = 256
# Words of text whose n-grams one file holds, about.
TEXT_PER_FILE = 2_000_000
# Words hashed at once in a task, and n-grams counted at once.
WORDS_AT_ONCE = 1 << 18
GRAMS_AT_ONCE = 1 << 19


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, hash, n) of all texts; every text also ends with one empty word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(spaced_words(text))
                seen[b""] += 1
                if len(seen) > MAX_REMEMBERED:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    return texts.select("text").mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words between blanks; word and place in it of each symbol."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    symbols = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
    owner = np.repeat(np.arange(len(words)), sizes)
    return symbols, owner, np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _keys(symbols: np.ndarray, k: int) -> np.ndarray:
    """The n-gram of ``k`` symbols that ends at each place, from place k - 1 on."""
    key = np.zeros(len(symbols) - k + 1, np.int64)
    for j in range(k):
        key = key << 8 | symbols[j:len(symbols) - k + 1 + j]
    return key


def _places(sizes: list[int]) -> np.ndarray:
    """Each word's place in its text, for texts of these sizes one after another."""
    sizes = np.array(sizes, np.int64)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _word_gram_counts(texts: DataFrame, bits: int) -> DataFrame:
    """(file, grams): packed counts of the n-grams of three words, many in a row.

    A text begins with the empty word and ends with two, so that these n-grams also
    hold every pair of words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for words in hashed(batches):
            waiting.append(triples(np.concatenate(words), _places([len(t) for t in words])))
            size += len(waiting[-1][0])
            if size > GRAMS_AT_ONCE:
                yield counted(waiting)
                waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
        remembered, waiting, size = WordHashes(), [], 0
        for text in chain.from_iterable(batch["text"] for batch in batches):
            waiting.append(remembered.of([b"", *spaced_words(text), b"", b""]))
            size += len(waiting[-1])
            if size > WORDS_AT_ONCE:
                yield waiting
                waiting, size = [], 0
        if waiting:
            yield waiting

    def counted(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        return pd.DataFrame(dealt(*map(np.concatenate, zip(*found)), bits), columns=["file", "grams"])

    return texts.select("text").mapInPandas(count, "file int, grams binary")


def _gram_counts(words: DataFrame) -> DataFrame:
    """(k, gram, n) of the n-grams inside words, weighted by the words' counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            symbols, owner, place = _spelled(batch["word"].tolist())
            n = batch["n"].to_numpy()[owner]
            for k in range(1, ORDER + 1):
                ends = np.flatnonzero(place[k - 1:] >= max(1, k - 1))
                grams, which = np.unique(_keys(symbols, k)[ends], return_inverse=True)
                yield pd.DataFrame({"k": k, "gram": grams,
                                    "n": np.bincount(which, n[k - 1:][ends], len(grams)).astype(np.int64)})

    return words.select("word", "n").mapInPandas(count, "k int, gram bigint, n bigint").groupBy("k", "gram").agg(
        F.sum("n").alias("n"))


def _smoothed(grams: DataFrame) -> DataFrame:
    """(k, gram, p, weight): the probability of each n-gram's last symbol after the others, and the share
    of shorter contexts after the whole n-gram."""
    spark, levels = grams.sparkSession, []
    for k in range(1, ORDER + 1):
        level = grams.where(F.col("k") == k).withColumn("context", F.shiftright("gram", 8))
        after = level.groupBy("context").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"))
        level = level.join(after, "context")
        if k == 1:
            level = level.withColumn("shorter", F.lit(1 / SYMBOLS))
        else:
            shorter = levels[-1].select(F.col("gram").alias("tail"), F.col("p").alias("shorter"))
            level = level.withColumn("tail", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)).join(shorter, "tail")
        level = level.select("k", "gram", ((F.col("n") + F.col("kinds") * F.col("shorter"))
                                           / (F.col("all") + F.col("kinds"))).alias("p"))
        if k < ORDER:
            follow = (grams.where(F.col("k") == k + 1).groupBy(F.shiftright("gram", 8).alias("gram"))
                      .agg((F.count(F.lit(1)) / (F.count(F.lit(1)) + F.sum("n"))).alias("weight")))
            level = level.join(follow, "gram", "full").select(
                F.lit(k).alias("k"), "gram", F.coalesce("p", F.lit(1 / SYMBOLS)).alias("p"),
                F.coalesce("weight", F.lit(1.0)).alias("weight"))
        else:
            level = level.withColumn("weight", F.lit(1.0))
        levels.append(materialize(level, run_dir(spark, f"grams{k}")))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


@dataclass
class LanguageModel:
    """Where the model's files lie, and the sums that scoring needs."""

    folder: str
    tokens: int
    kinds: int
    word_bits: int
    first_symbols: list[int]
    new_symbol: float  # probability of each symbol that no training text holds
    gram_bits: int
    gram_files: set[int]
    open_files: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"open_files": {}}

    def _arrays(self, name: str):
        if name not in self.open_files:
            arrays = map_arrays(f"{self.folder}/{name}")
            self.open_files[name] = Trie(arrays) if name.startswith(("trie", "grams")) else arrays
        return self.open_files[name]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """How often each word stands in the training texts."""
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        out, file = np.zeros(len(words), np.int64), file_of(h, self.word_bits)
        for f in np.unique(file) if self.kinds else []:
            part, mine = self._arrays(f"words-{f}"), np.flatnonzero(file == f)
            known = part["hash"]
            if len(known):
                at = np.minimum(np.searchsorted(known, h[mine]), len(known) - 1)
                out[mine] = np.where(known[at] == h[mine], part["n"][at], 0)
        return out

    def in_context(self, pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
        """What the tries hold of n-grams, as natural logarithms: for each, a row of the share of the
        pair in the probability of its second word, the weight of the shorter context after
        the pair, and the share of the whole n-gram in the probability of its third word."""
        order = pairs.argsort()
        file = file_of(mixed(pairs[order]), self.gram_bits).astype(np.min_scalar_type((1 << self.gram_bits) - 1))
        by_file = file.argsort(kind="stable")  # and by pair within a file, so that nodes are met in order
        order, file = order[by_file], file[by_file]
        own = pairs[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])  # of each distinct pair
        ends = np.append(first[1:], len(own))
        out = np.tile([-np.inf, 0.0, -np.inf], (len(pairs), 1))
        numbers, starts = np.unique(file[first], return_index=True)
        for f, start, end in zip(numbers.tolist(), starts, np.append(starts[1:], len(first))):
            if f not in self.gram_files:
                continue
            trie, asked = self._arrays(f"grams-{f}"), own[first[start:end]]
            node = trie.path(np.stack((asked >> np.uint64(32), asked & np.uint64(0xFFFFFFFF)), axis=1).astype(np.uint32))[1]
            node, mine = np.repeat(node, ends[start:end] - first[start:end]), order[first[start]:ends[end - 1]]
            node, mine = node[node >= 0], mine[node >= 0]
            if len(node):
                out[mine, 0], out[mine, 1] = trie.log_p(1, node), trie.log_weight(1, node)
                whole = trie.child(1, node, thirds[mine].astype(np.uint32))
                out[mine[whole >= 0], 2] = trie.log_p(2, whole[whole >= 0])
        return out

    def log_p_in_text(self, words: list[bytes], n: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
        """log10 probability of each word of the texts after the words before it.

        ``words`` are the distinct words and ``n`` their counts; ``ids`` are the
        texts' words as indexes of these, and ``place`` is each one's place in its
        text. Every context c is interpolated with the one shorter by a word:
        p(w | c) = (n(c w) + m p(w | shorter c)) / (n(c) + m), where m is the
        number in SHORTER for n-grams of that length.
        """
        spelled = self.log_p(words) * np.log(10)
        if not self.tokens:
            return spelled[ids] / np.log(10)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[ids]
        with np.errstate(divide="ignore"):  # the logarithm of no occurrence is -inf
            log_p = (np.logaddexp(np.log(n), np.log(self.kinds) + spelled) - np.log(self.tokens + self.kinds))[ids]
        second = np.flatnonzero(place >= 1)
        held = self.in_context(pairs_of(hashes)[second - 1], np.append(hashes[1:], np.uint64(0))[second] >> np.uint64(32))
        shorter = np.log(SHORTER[2] / (n[ids[second - 1]] + SHORTER[2]))
        log_p[second] = np.logaddexp(held[:, 0], shorter + log_p[second])
        follow = np.flatnonzero(place[second] < np.append(place[1:], 0)[second])  # a third word stands in the same text
        third = second[follow] + 1
        log_p[third] = np.logaddexp(held[follow, 2], held[follow, 1] + log_p[third])
        return log_p / np.log(10)

    def log_p(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's spelling under the n-gram model of characters."""
        symbols, owner, place = _spelled(words)
        padded = np.concatenate((np.zeros(ORDER - 1, np.uint8), symbols))
        reach = np.minimum(place, ORDER - 1)  # symbols before it in the same word
        keys = _keys(padded, ORDER) & ((np.int64(1) << (8 * (reach + 1))) - 1) | (reach.astype(np.int64) << 56)
        grams, which = np.unique(keys, return_inverse=True)
        score = self._gram_log_p(grams & ((1 << 56) - 1), (grams >> 56) + 1)
        return np.bincount(owner, np.where(place > 0, score[which], 0.0), len(words))

    def _gram_log_p(self, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Take the longest known n-gram, times the back-off weights of the longer contexts."""
        total, done = np.zeros(len(grams)), np.zeros(len(grams), bool)
        for k in range(ORDER, 0, -1):
            open_ = np.flatnonzero(~done & (sizes >= k))
            if not len(open_):
                continue
            rows = (grams[open_, None] >> (8 * np.arange(k - 1, -1, -1)) & 255).astype(np.uint8)
            for first in np.unique(rows[:, 0]):
                if int(first) not in self.first_symbols:
                    continue
                mine = np.flatnonzero(rows[:, 0] == first)
                trie = self._arrays(f"trie-{first}")
                if trie.depth < k:
                    continue  # none of these contexts has successors
                node, before = trie.find(rows[mine])
                hit = node >= 0
                total[open_[mine[hit]]] += trie.log_p(k - 1, node[hit])
                done[open_[mine[hit]]] = True
                context = ~hit & (before >= 0)
                if context.any():
                    total[open_[mine[context]]] += trie.log_weight(k - 2, before[context])
        return np.where(done, total, total + np.log10(self.new_symbol))


def train_language_model(texts: DataFrame) -> LanguageModel:
    """Learn from every row of ``text``; a null text is an empty one."""
    spark = texts.sparkSession
    folder = run_dir(spark, "language-model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    words = materialize(_word_counts(texts), run_dir(spark, "words"))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    bits = max(0, (kinds // WORDS_PER_FILE).bit_length())

    def write_words(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        h = part["hash"].to_numpy().view(np.uint64)
        order = h.argsort()
        write_arrays(f"{folder}/words-{key[0]}", {"hash": h[order], "n": part["n"].to_numpy()[order]})
        return pd.DataFrame({"file": [key[0]]})

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            h = np.fromiter(map(xxhash.xxh3_64_intdigest, b["word"]), np.uint64, len(b))
            yield pd.DataFrame({"file": file_of(h, bits).astype(np.int64), "hash": h.view(np.int64), "n": b["n"]})

    def write_trie(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        levels = []
        for _, level in part.groupby("k"):
            level = level.sort_values("gram")
            levels.append((level["gram"].to_numpy(), np.log10(level["p"].to_numpy()), np.log10(level["weight"].to_numpy())))
        write_arrays(f"{folder}/trie-{key[0]}", build(levels))
        return pd.DataFrame({"file": [key[0]]})

    gram_bits = (tokens // TEXT_PER_FILE).bit_length()

    def write_grams(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        def count_of(symbols: np.ndarray) -> np.ndarray:
            first, out = symbols.astype(np.uint64) << np.uint64(32), np.zeros(len(symbols), np.int64)
            numbers, starts = np.unique(file_of(first, bits), return_index=True)
            for f, mine in zip(numbers.tolist(), np.split(np.arange(len(first)), starts[1:])):
                known = map_arrays(f"{folder}/words-{f}")
                out[mine] = known["n"][np.searchsorted(known["hash"], first[mine])]
            return out

        write_arrays(f"{folder}/grams-{key[0]}", build_words(*merged(part["grams"].tolist()), count_of))
        return pd.DataFrame({"file": [key[0]]})

    (words.mapInPandas(hashed, "file bigint, hash bigint, n bigint")
     .groupBy("file").applyInPandas(write_words, "file bigint").count())
    gram_files = (_word_gram_counts(texts, gram_bits).groupBy("file").applyInPandas(write_grams, "file int").collect())
    counted = materialize(_gram_counts(words), run_dir(spark, "grams"))
    symbols, total = counted.where("k = 1").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    grams = _smoothed(counted)
    first = F.expr("shiftright(gram, 8 * (k - 1))").alias("first")
    written = (grams.select("*", first).groupBy("first").applyInPandas(write_trie, "file bigint").collect())
    new_symbol = max(1, symbols) / (total + max(1, symbols)) / SYMBOLS
    return LanguageModel(folder, int(tokens), int(kinds), bits, sorted(r[0] for r in written), new_symbol,
                         gram_bits, {r.file for r in gram_files})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every row.

    Tokens are the text's words and one end. base_score sums the log10 of the
    tokens' add-one frequencies, score is the log10 probability of the text: of
    each token after the ones before it. A null text is empty: only its end is scored. Input
    columns of these names are replaced.
    """

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, waiting, size = [], [], 0
            for text in texts:
                waiting.append([b"", *spaced_words(text), b""])
                size += len(text or "")
                if size > CHUNK:
                    rows += scored(waiting)
                    waiting, size = [], 0
            rows += scored(waiting)
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])

    def scored(texts: list[list[bytes]]) -> Iterator[tuple]:
        if not texts:
            return
        number = {w: i for i, w in enumerate(set().union(*texts))}
        words, sizes = list(number), [len(t) for t in texts]
        n = model.counts(words)
        base = np.log10((n + 1) / (model.tokens + model.kinds + 1))
        ids, place = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes)), _places(sizes)
        log_p = model.log_p_in_text(words, n, ids, place)
        starts = np.cumsum([1, *sizes[:-1]])  # the empty word before a text is no token of it
        for start, size in zip(starts.tolist(), sizes):
            own = slice(start, start + size - 1)
            yield size - 1, int((n[ids[own]] > 0).sum()), float(base[ids[own]].sum()), float(log_p[own].sum())

    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return (docs.drop(*names).select(F.struct("*").alias("row"), score("text").alias("s"))
            .select("row.*", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                    "s.base_score", "s.score"))
