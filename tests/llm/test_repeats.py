"""Repeated passages against a plain search. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from touchline.llm.repeats import without_repeats


def plain_removal(rows, k):
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - k + 1):
            if i is not None:
                w = tuple(words[a:a + k])
                first[w] = min(first.get(w, i), i)
    out = []
    for i, words in split:
        gone = set()
        for a in range(len(words) - k + 1):
            if i is not None and first[tuple(words[a:a + k])] < i:
                gone.update(range(a, a + k))
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=str)


def compare(spark, rows, k):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6) \
        .withColumns({"key": F.lit("x"), "spans": F.lit(1), "kept": F.lit(2), "n_words": F.lit(3)})
    got = sorted(map(tuple, without_repeats(docs, k).collect()), key=str)
    assert got == plain_removal(rows, k)


def test_shared_passages(spark):
    rng = random.Random(5)
    passages = [[f"{c}{i}" for i in range(n)] for c, n in zip("abcdef", (13, 14, 40, 12, 200, 27))]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            words += p if rng.random() < 0.5 else p[a:a + rng.randrange(60)]
            words += [f"own{i}-{j}" for j in range(rng.randrange(3))]
        rows.append((i * 7 - 50, rng.choice([" ", "\n", "\t "]).join(words)))
    long = " ".join(f"long{i % 9973}" for i in range(40_000))
    rows += [(900 + i, " ".join(passages[2])) for i in range(50)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (None, " ".join(passages[4])), (None, None), (2003, long),
             (2004, long + " end"), (2005, "Ünï code " * 20), (2006, "Ünï code " * 30),
             (5, " ".join(passages[4])), (5, " ".join(passages[4])), (5, "another text")]
    compare(spark, rows, 13)


def test_branching_paths(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(30)))) for i in range(80)]
    compare(spark, rows, 4)


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
