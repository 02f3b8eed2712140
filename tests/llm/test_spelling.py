"""Spelling variants against comparing all words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from touchline.llm.spelling import spelling_variants


def one_edit(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1:] == x for i in range(len(y)))


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in count.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(11)
    words = {"".join(rng.choices("abé", k=rng.randrange(6, 10))) for _ in range(300)}
    words |= {"government", "goverment", "govermment", "Governments", "govrment", "aaaaaaaa", "aaaaaaa", "aaaaaaaaa",
              "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500, "ÀÀÀÀÀÀÀ", "ààààààà"}
    texts = [" ".join([w] * rng.choice([1, 2, 3, 20, 30, 200, 2000])) if len(w) < 99 else f"{w} {w}" for w in sorted(words)]
    texts += ["parliaments " * 2000, "parlaments " * 200, "parlamens " * 20, None, "", "12 ab", texts[0], texts[0]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5) \
        .withColumns({"word": F.lit(1), "n": F.lit("x"), "form": F.lit("y")})
    got = sorted(map(tuple, spelling_variants(docs).collect()))
    want = plain_variants(texts)
    assert got == want
    assert ("parlamens", "parlaments", "parliaments", 20, 1, 200) in got


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
