"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside each task and sums the counts in
Spark; what reaches the driver is one number per language and bucket. The matrix
of log probabilities is broadcast, and batches of texts are scored by looking up
and summing the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
SMOOTHING = 0.5
# Characters handled at once; longer texts are read in pieces.
PIECE = 1 << 19


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all 2- and 3-grams of the lower-cased text, in pieces."""
    text = f" {text.lower()} "
    for at in range(0, max(1, len(text) - 2), PIECE):
        c = np.frombuffer(text[at:at + PIECE + 2].encode("utf-32-le"), np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
        h = np.concatenate((two, three))
        h = (h ^ (h >> np.uint32(13))) * np.uint32(0x165667B1)
        yield h >> np.uint32(32 - BUCKET_BITS)


class LanguageModel:
    """Languages and the log probability of each n-gram bucket under each."""

    def __init__(self, languages: list[str], prior: np.ndarray, log_prob: np.ndarray):
        self.languages, self.prior, self.log_prob = languages, prior, log_prob

    def scores(self, texts: list[str]) -> np.ndarray:
        """Posterior probability of each language for each text."""
        total = np.tile(self.prior, (len(texts), 1))
        owners, buckets, size = [], [], 0
        for i, text in enumerate(texts):
            for b in ngram_buckets(text):
                owners.append(i)
                buckets.append(b)
                size += len(b)
                if size > 2 * PIECE:
                    self._add(total, owners, buckets)
                    owners, buckets, size = [], [], 0
        if owners:
            self._add(total, owners, buckets)
        total -= total.max(axis=1, keepdims=True)
        p = np.exp(total)
        return p / p.sum(axis=1, keepdims=True)

    def _add(self, total: np.ndarray, owners: list[int], buckets: list[np.ndarray]) -> None:
        starts = np.cumsum([0, *map(len, buckets[:-1])])
        np.add.at(total, owners, np.add.reduceat(self.log_prob[np.concatenate(buckets)], starts, axis=0))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang); rows where either is null teach nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                row = seen.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                row[-1] += 1
                for b in ngram_buckets(text):
                    row[:-1] += np.bincount(b, minlength=1 << BUCKET_BITS)
        for lang, row in seen.items():
            at = row.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": row[at]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = (rows.mapInPandas(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object))] = counts["n"]
    grams = table[:-1] + SMOOTHING
    return LanguageModel(languages, np.log(table[-1] / max(1, table[-1].sum())), np.log(grams / grams.sum(axis=0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability) to each row.

    A null text, a text without letters, and any text under a model that has
    seen no language get ``und`` with score 0. Only ``text`` is looked at;
    input columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": "und", "score": np.zeros(len(texts))})
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if shared.value.languages else []
        if known:
            p = shared.value.scores([texts.iloc[i] for i in known])
            out.loc[known, "lang_pred"] = np.array(shared.value.languages, object)[p.argmax(axis=1)]
            out.loc[known, "score"] = p.max(axis=1)
        return out

    return (docs.drop("lang_pred", "score").select(F.struct("*").alias("row"), predict("text").alias("language"))
            .select("row.*", "language.*"))
