"""Collocations against a plain count of every phrase. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.llm.phrases import collocations


def plain_collocations(rows, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, count = Counter(), {}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            n[lang] += len(words)
            for k in range(1, 5):
                count.setdefault(lang, Counter()).update(words[i:i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, found in count.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["The", "new", "york", "TIMES", "of", "été", "Été", "a\x1cb", "x", " y", "日本"]
    texts = [rng.choice(" \t\n.,").join(rng.choices(words, [9, 6, 6, 3, 5, 2, 1, 1, 1, 1, 1], k=rng.randrange(60)))
             for _ in range(150)]
    texts += ["new york times. " * 40, "in spite of the " * 3000, None, "", " .,\n", "new york times. " * 40]
    return [(rng.choice(["en", "fr", None, "und"]), t) for t in texts]


@pytest.mark.parametrize(("least", "top"), [(30, 2000), (5, 7)])
def test_collocations_equal_a_plain_count(spark, rows, least, top):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5) \
        .withColumns({"n": F.lit("x"), "phrase": F.lit(1), "length": F.lit(2)})
    got = sorted(map(tuple, collocations(docs, least, top).collect()))
    assert got == plain_collocations(rows, least, top)
    assert got


def test_nothing_frequent(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert collocations(docs.where("false")).count() == 0
    assert collocations(docs.limit(1), 10**6).count() == 0
