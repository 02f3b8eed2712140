"""Subword encoding: unigram Viterbi over a double-array trie of pieces.

Texts are cut where no piece can cross (before white space that follows other
characters, and around line breaks). Each distinct unit between two cuts is
segmented once per task, many units at a time: position by position, the trie
is walked for all units together and the best-scoring piece that ends at each
position is remembered. Characters without a piece become byte pieces, so that
every text decodes to itself.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import MAX_REMEMBERED

SPACE_MARK = "▁"
UNITS = re.compile(f"[\n\t{SPACE_MARK}]| *[^ \n\t{SPACE_MARK}]+| +")
# Added to the lowest piece score for a character that no piece holds.
UNKNOWN_PENALTY = 10.0
# Characters times units that are segmented in one go.
GRID = 1 << 19


@dataclass
class Pieces:
    """Pieces with log scores; white space is a plain blank here, not its marker."""

    text: list[str | None]  # None: byte, control or unused piece
    score: np.ndarray
    as_bytes: list[bytes]
    byte_ids: np.ndarray  # piece of each byte value


def load_pieces(path: str, rank_scores: bool) -> Pieces:
    """Read a sentencepiece model file.

    A merge-based vocabulary stores ranks, not probabilities; with
    ``rank_scores`` the log scores follow from the ranks by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    text, as_bytes, byte_ids, normal = [], [], np.zeros(256, np.int32), 0
    score = np.zeros(n, np.float64)
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            text.append(None)
            as_bytes.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            text.append(None)
            as_bytes.append(b"")
        else:
            normal += 1
            text.append(piece.replace(SPACE_MARK, " "))
            as_bytes.append(text[-1].encode())
            score[i] = -math.log(normal) if rank_scores else model.get_score(i)
    if rank_scores:
        score -= math.log(sum(1 / r for r in range(1, normal + 1)))
    return Pieces(text, score, as_bytes, byte_ids)


class DoubleArrayTrie:
    """State s moves by character code c to base[s] + c if check there is s."""

    def __init__(self, pieces: list[str | None]):
        self.alphabet = np.array(sorted({ord(c) for p in pieces if p for c in p}), np.uint32)
        code = {chr(c): i + 1 for i, c in enumerate(self.alphabet.tolist())}
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i, piece in enumerate(pieces):
            if piece:
                node = 0
                for c in piece:
                    nxt = children[node].get(code[c])
                    if nxt is None:
                        nxt = children[node][code[c]] = len(children)
                        children.append({})
                    node = nxt
                ends[node] = i
        size = len(children) * 2 + len(code) + 2
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.piece = np.full(size, -1, np.int32)
        state, free_from, last = {0: 0}, 1, 0
        cells = bytearray(size)
        taken = np.frombuffer(cells, np.uint8)
        taken[0] = 1
        order = [0]
        for node in order:
            codes = np.fromiter(children[node], np.int64, len(children[node]))
            if len(codes):
                if last + len(code) + 2 > len(taken):  # behind the last taken cell, any node must fit
                    cells = cells + bytes(len(cells))
                    taken = np.frombuffer(cells, np.uint8)
                    self._resize(len(cells))
                if len(codes) == 1:
                    base = cells.index(0, max(free_from, int(codes[0]))) - int(codes[0])
                else:
                    base = self._place(taken, codes, free_from)
                s = state[node]
                self.base[s] = base
                taken[base + codes] = 1
                last = max(last, base + int(codes.max()))
                self.check[base + codes] = s
                for c, child in children[node].items():
                    state[child] = base + c
                    self.piece[base + c] = ends.get(child, -1)
                    order.append(child)
                while taken[free_from]:
                    free_from += 1
        self._resize(max(len(cells), last + len(code) + 2))  # every move from a state stays inside
        self.longest = max((len(p) for p in pieces if p), default=0)

    def _resize(self, size: int) -> None:
        more = size - len(self.base)
        self.base = np.pad(self.base, (0, more))
        self.check, self.piece = (np.pad(a, (0, more), constant_values=-1) for a in (self.check, self.piece))

    def _place(self, taken: np.ndarray, codes: np.ndarray, free_from: int) -> int:
        """The first base at which all codes fall on free cells."""
        low = codes.min()
        at = free_from
        while True:
            free = at + np.flatnonzero(taken[at:at + 4096] == 0)
            bases = free - low
            bases = bases[(bases >= 0) & (bases + codes.max() < len(taken))]
            if len(bases):
                fits = bases[~taken[bases[:, None] + codes].any(axis=1)]
                if len(fits):
                    return int(fits[0])
            at += 4096

    def codes(self, text: str) -> np.ndarray:
        """Code of each character, 0 for characters of no piece."""
        c = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, c), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == c, at + 1, 0)


class Encoder:
    """Segments texts into the piece sequence of the highest total score."""

    def __init__(self, pieces: Pieces, trie: DoubleArrayTrie):
        self.pieces, self.trie = pieces, trie
        self.known: dict[str, bytes] = {}
        self.unknown = min((s for s, t in zip(pieces.score, pieces.text) if t), default=0.0) - UNKNOWN_PENALTY

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """Piece ids of each text; a text gets a leading blank, as in training."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(UNITS.findall(" " + text) if text else text)
            size += len(text or "")
            if size > GRID:
                yield from self._known_units(waiting)
                waiting, size = [], 0
        yield from self._known_units(waiting)

    def _known_units(self, waiting: list[list[str] | str | None]) -> Iterator[np.ndarray | None]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        self.learn({u for units in waiting if units for u in units if u not in self.known})
        for units in waiting:
            yield None if units is None else np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32)

    def learn(self, units: set[str]) -> None:
        by_length = defaultdict(list)
        for u in units:
            by_length[len(u)].append(u)
        for length, group in by_length.items():
            step = max(1, GRID // length)
            for at in range(0, len(group), step):
                self._segment(group[at:at + step], length)

    def _segment(self, units: list[str], length: int) -> None:
        """Viterbi over units of one length, all at once."""
        t, n = self.trie, len(units)
        codes = t.codes("".join(units)).reshape(n, length).T
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        came, piece = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), -1, np.int32)
        for i in range(length):
            rows, state = np.arange(n), np.zeros(n, np.int64)
            single = np.zeros(n, bool)
            for j in range(i, min(length, i + t.longest)):
                c = codes[j][rows]
                target = t.base[state] + c
                on = (c > 0) & (t.check[target] == state)
                rows, state = rows[on], target[on]
                if not len(rows):
                    break
                found = t.piece[state]
                ends = found >= 0
                at, found = rows[ends], found[ends]
                total = best[i][at] + self.pieces.score[found]
                better = total > best[j + 1][at]
                at = at[better]
                best[j + 1][at], came[j + 1][at], piece[j + 1][at] = total[better], i, found[better]
                if j == i:
                    single[rows[ends]] = True
            total = best[i] + self.unknown
            worse = ~single & (total > best[i + 1])
            best[i + 1][worse], came[i + 1][worse], piece[i + 1][worse] = total[worse], i, -1
        came, piece, byte_ids = came.T.tolist(), piece.T.tolist(), self.pieces.byte_ids
        for unit, back, chosen in zip(units, came, piece):
            ids, at = [], length
            while at:
                if chosen[at] >= 0:
                    ids.append(chosen[at])
                else:
                    ids += byte_ids[list(unit[at - 1].encode())][::-1].tolist()
                at = back[at]
            self.known[unit] = np.array(ids[::-1], np.int32).tobytes()


def decode(ids: np.ndarray, as_bytes: list[bytes]) -> str:
    """The text of piece ids, without the leading blank."""
    return b"".join(map(as_bytes.__getitem__, ids.tolist())).decode()[1:]


def encode_texts(docs: DataFrame, model_path: str, rank_scores: bool = True) -> DataFrame:
    """Add ``pieces``, the ids of each text's pieces, to every row.

    An empty text has no pieces and a null text has null. The blank marker
    character itself is encoded as bytes, so that it survives decoding. An input
    column ``pieces`` is replaced.
    """
    pieces = load_pieces(model_path, rank_scores)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, DoubleArrayTrie(pieces.text)))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(*shared.value)
        for texts in batches:
            yield pd.Series(list(encoder.encode(texts)), texts.index, object)

    return docs.withColumn("pieces", encode("text"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``pieces``; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path, rank_scores=False).as_bytes)

    @F.pandas_udf("string")
    def back(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode(ids, shared.value) for ids in rows], rows.index, object)

    return encoded.withColumn("decoded", back("pieces"))


def round_trips(docs: DataFrame, model_path: str, rank_scores: bool = True) -> DataFrame:
    """Encode each text, decode it again and compare, in one pass.

    Adds ``pieces`` (as ``encode_texts``), ``decoded_sha256`` (of the decoded text)
    and ``exact`` (whether that is the text itself). A null text has null pieces,
    no digest, and is exact. Input columns of these names are replaced.
    """
    pieces = load_pieces(model_path, rank_scores)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, DoubleArrayTrie(pieces.text)))

    @F.pandas_udf("pieces array<int>, decoded_sha256 string, exact boolean")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*shared.value)
        for texts in batches:
            rows = []
            for text, ids in zip(texts, encoder.encode(texts)):
                decoded = None if ids is None else decode(ids, encoder.pieces.as_bytes)
                digest = None if decoded is None else hashlib.sha256(decoded.encode()).hexdigest()
                rows.append((ids, digest, decoded == text))
            yield pd.DataFrame(rows, columns=["pieces", "decoded_sha256", "exact"])

    names = ["pieces", "decoded_sha256", "exact"]
    return (docs.drop(*names).select(F.struct("*").alias("row"), compare("text").alias("trip"))
            .select("row.*", *[f"trip.{n}" for n in names]))
