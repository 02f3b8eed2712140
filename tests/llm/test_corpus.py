"""Every corpus operator against a plain version, on small rows with odd ones among them.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from touchline.llm.components import connected_components
from touchline.llm.decontamination import contamination
from touchline.llm.fingerprints import WeightedSampler, fingerprint_edits, likeness
from touchline.llm.language import identify_language, train_language_model as train_languages
from touchline.llm.language_model import score_texts, train_language_model
from touchline.llm.licenses import PHRASES, scan_licenses
from touchline.llm.near_duplicates import first_of_each_group, near_duplicates
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.subwords import DoubleArrayTrie, decode_pieces, encode_texts, round_trips
from touchline.llm.text import plain_words, spaced_words
from touchline.llm.token_counts import count_tokens
from touchline.llm.url_filters import judge_urls
from touchline.llm.word_trie import SHORTER

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BASE = " ".join(f"word{i}" for i in range(60))
LONG = " ".join(f"long{i % 977}" for i in range(30_000))
TEXTS = [None, "", "   \n\t", "One", BASE, BASE, BASE + " more", BASE.replace("word30 ", ""), LONG,
         "The MIT License, and the GNU General\nPublic License! cc by", "Ünïcode ▁ 日本 <|endoftext|> x\r\n", "12 34 !!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", None) for i, t in enumerate(TEXTS)]
    rows += [(5, BASE, "en", None, None), (None, BASE, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "n": F.lit(1)}).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_licenses(docs, nothing):
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    r = rows[9]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (11, 3, 1, 9, "cc-by,gpl,mit")
    assert all(rows[i].n_words == len(plain_words(t)) for i, t in enumerate(TEXTS))
    assert rows[0].n_base == 0 and rows[0].first_word is None and rows[0].labels == ""
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(nothing).isEmpty()


def test_license_notices_may_lack_or_gain_words_but_not_change_their_version(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the Apache Software License, Version 2.0": "apache-2.0",
        "Licensed under the GNU General Public License, version 4": "gpl",
        "GNU General Public License as published by the Free Software Foundation; either version 3 of it": "gpl,gpl-3.0",
        "public license public license": "", "GNU Affero General Public License": "agpl", "licensed under CC BY ND": "cc-by",
        "redistribution and use in source or binary forms with or without modification are permitted": "bsd"}
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(texts.values()))
    assert {r.doc_id: r.score for r in got}[4] == 0.5


def test_license_phrases_as_by_comparing_every_place(spark):
    draw = random.Random(7)
    words = "gnu general public license apache cc by mit x".split()
    texts = [" ".join(draw.choices(words, k=draw.randrange(300))) for _ in range(60)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, text in enumerate(texts):
        w = text.split()
        places = [(at, label) for label, phrase in PHRASES for at in range(len(w))
                  if w[at:at + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, got[i].n_base) == (len(w), len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))


def test_likeness_is_near_the_generalised_jaccard_similarity():
    """Also of long texts, and of more words than are remembered."""
    sampler = WeightedSampler()
    text = lambda start, end, times=1: " ".join(f"w{i}" for i in range(start, end) for _ in range(times))
    pairs = [(text(0, 10_000), text(10_000, 20_000)), (text(0, 40_000), text(10_000, 40_000)), (text(0, 900), text(0, 900, 2)),
             (text(0, 300, 3) + " " + text(300, 600), text(0, 600))]
    for a, b in pairs:
        x, y = Counter(a.split()), Counter(b.split())
        assert abs(likeness(sampler.fingerprint(a), sampler.fingerprint(b)) - (x & y).total() / (x | y).total()) < 0.2
        assert (sampler.fingerprint(a) == WeightedSampler().fingerprint(a)).all()
    assert likeness(*map(sampler.fingerprint, pairs[0])) < 0.02


def test_fingerprints(docs, nothing):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprint_edits(unique).collect()}
    for i, text in enumerate(TEXTS):
        own, following = text or "", TEXTS[i - 1] or ""
        cut = len(own) // 3
        edited = own[:len(own) - cut] + following[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[5].near_next == 1
    assert rows[6].near_next > 0.8 > 0.3 > rows[9].near_next
    assert fingerprint_edits(docs).count() == docs.count() and fingerprint_edits(nothing).isEmpty()


def test_languages(spark, docs, nothing):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr")],
                                  "text string, lang string")
    model = train_languages(known)
    asked = spark.createDataFrame([(t, "kept") for t in ("the dog", "die Katze", "12 !", None, "½ ² 12", "Ⅷ", "_")],
                                  "text string, _language string")
    got = identify_language(asked, model).collect()
    assert [r.lang_pred for r in got] == ["en", "de"] + ["und"] * 5 and {r._language for r in got} == {"kept"}
    assert identify_language(docs, model).count() == docs.count()
    assert {r.lang_pred for r in identify_language(docs, train_languages(nothing)).collect()} == {"und"}


def test_unlabelled_documents_pass_the_language_stage(spark, docs, nothing):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, unlabelled, "")
    with_letters = [i for i, t in enumerate(TEXTS) if t and any(c.isalpha() for c in t)]
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect() if r.doc_id is not None}) == with_letters
    assert keep_known_languages(spark, nothing, "").isEmpty()


def test_quality(spark, nothing):
    good = [(i, f"plain words of number {i} stand in this text", "en", "a", None) for i in range(0, 300, 2)]
    bad = [(i, f"### BUY %%% {i} &&& NOW", None, "b", None) for i in range(1, 300, 2)]
    docs = spark.createDataFrame([*good, *bad, (None, None, None, None, None)], SCHEMA)
    judged = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("good"))
    scored = score_quality(docs, train_quality_model(docs, judged)).where("doc_id >= 200").collect()
    assert all(r.accepted == (r.doc_id % 2 == 0) for r in scored)
    assert train_quality_model(docs, judged.where("good = 1")) is None
    assert score_quality(docs, None).where("accepted").count() == docs.count()
    assert train_quality_model(nothing, judged) is None


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates(docs, nothing, k):
    rows = near_duplicates(docs, k).collect()
    sets = {}
    for i, t in enumerate(TEXTS):
        w = spaced_words(t)
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    for r in rows:
        if r.doc_id is not None:
            near = [j for j, s in sets.items() if s and 100 * len(s & sets[r.doc_id]) >= 80 * len(s | sets[r.doc_id])]
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), min(near, default=r.doc_id))
            assert r.kept == (r.doc_id == r.component_id)
    kept = first_of_each_group(docs, k)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 8, 9, 10, 11]
    assert near_duplicates(nothing, k).isEmpty()


def test_shared_passages_do_not_hide_links(spark):
    """Many texts quote one passage; two of them are near copies all the same."""
    quote = " ".join(f"q{i}" for i in range(60))
    texts = [quote + " " + " ".join(f"t{n}x{i}" for i in range(20)) for n in range(30)]
    texts.append(texts[17] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs, 2).collect()}
    assert groups == {i: i for i in range(30)} | {30: 17}


def test_edited_copies_are_grouped_as_by_comparing_all_pairs(spark):
    """Many copies of one text, some just too different from most others."""
    draw = random.Random(5)
    sets, texts = [], []
    for _ in range(150):
        words = [f"w{i}" for i in range(100)]
        for _ in range(draw.choice([1, 3, 6, 9, 12])):
            words[draw.randrange(100)] = f"new{draw.randrange(12)}"
        texts.append(" ".join(words))
        sets.append(set(zip(words, words[1:])))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(sets)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 2).collect()} == dict(enumerate(group))


def test_language_model(docs, nothing):
    train = docs.where("doc_id % 2 = 0")
    model = train_language_model(train)
    counts = Counter()
    for r in train.collect():
        counts.update([*spaced_words(r.text), b""])
    total, kinds = sum(counts.values()), len(counts)
    for r in score_texts(docs, model).collect():
        words = [*spaced_words(r.text), b""]
        want = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score <= 0
    assert score_texts(docs, train_language_model(nothing)).where("score > 0").isEmpty()


def test_language_model_reads_words_in_context(spark):
    """Scores follow from the counts of one to three words, so the order of words matters."""
    texts = ["the cat sat on the mat", "the cat sat on the hat", "a dog sat", "", None] + ["so it goes"] * 300
    model = train_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = ["the cat sat on the mat", "mat the on sat cat the", "a cat unheard", "so it goes", "", "x" * 5000]
    grams = [Counter() for _ in range(4)]
    for t in texts:
        words = [b"", *spaced_words(t), b""]
        for k in (1, 2, 3):
            grams[k].update(tuple(words[i - k + 1:i + 1]) for i in range(max(1, k - 1), len(words)))
    got = {r.text: r.score for r in score_texts(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()}
    for t in asked[:-1]:
        words, want = [b"", *spaced_words(t), b""], 0.0
        for i in range(1, len(words)):
            p, total = 10 ** model.log_p([words[i]])[0], grams[1].total()
            p = (grams[1][(words[i],)] + len(grams[1]) * p) / (total + len(grams[1]))
            for k in range(2, min(3, i + 1) + 1):
                m, context = SHORTER[k], tuple(words[i - k + 1:i])
                p = (grams[k][(*context, words[i])] + m * p) / (grams[k - 1][context] + m)
            want += math.log10(p)
        assert math.isclose(got[t], want, rel_tol=1e-6)
    assert got[asked[0]] > got[asked[1]] + 1 and math.isfinite(got[asked[-1]])


def test_urls(spark):
    urls = {"https://A.example.NET/en/1?x=/de/": ("example.net/en/", "allow"), "http://x.net/fr": ("net/", "block"),
            "http://x.net": (None, "allow"), "http://example.com/de/#a": ("example.com/de/", "block"),
            "http://notexample.com/de/": (None, "allow"), "ftp://z.org/fr/a": ("org/fr/", "allow"),
            "http://my-casino.example.com/": (None, "block"), "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages.union(pages)).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.union(pages)).count() == 2 * len(urls) and judge_urls(pages.where("false")).isEmpty()


def test_token_counts(docs, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path, cache = _vocabulary("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = tokenizers.Tokenizer.from_file(path)
    for _ in range(2):  # the second run finds every count in the cache
        rows = count_tokens(docs, path, cache).where("doc_id is not null").collect()
        for r in rows:
            text = TEXTS[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_subwords(docs):
    path = _vocabulary("piece_bpe_32k.model")
    rows = decode_pieces(encode_texts(docs, path), path).collect()
    assert len(rows) == docs.count() and all(r.decoded == r.text for r in rows)
    trips = round_trips(docs, path).collect()
    assert all(r.exact for r in trips) and [r.pieces for r in trips] == [r.pieces for r in rows]
    assert {r.decoded_sha256 for r in trips} == {None if r.text is None else hashlib.sha256(r.text.encode()).hexdigest()
                                                 for r in rows}
    assert round_trips(docs.where("false"), path).isEmpty()


def test_the_trie_finds_every_piece_however_they_are_spread():
    """Successors far apart in a large alphabet leave few fitting places."""
    draw = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    pieces = letters + [a + b for a in draw.sample(letters, 60) for b in draw.sample(letters, 40)]
    trie = DoubleArrayTrie([None, *pieces])
    for number, piece in enumerate(pieces, 1):
        state = 0
        for c in trie.codes(piece):
            target = trie.base[state] + c
            assert trie.check[target] == state
            state = target
        assert trie.piece[state] == number


def test_contamination(spark, docs, nothing):
    passage = [f"word{i}" for i in range(10, 30)]
    items = spark.createDataFrame([("b", " ".join(passage)), ("a", "mit  LICENSE"), ("c", None), ("d", "")],
                                  "item_id string, text string")
    rows = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (rows[4].n_hit, rows[4].n_items, rows[4].contaminated) == (20, 1, True)
    assert rows[4].items_sha256 == hashlib.sha256(b"b").hexdigest()
    assert (rows[9].n_hit, rows[9].contaminated) == (2, True) and not rows[0].contaminated
    assert rows[8].n_words == 30_000 and rows[8].n_hit == 0
    assert contamination(docs, items.where("false")).agg(F.sum("n_hit"), F.max("n_words")).first() == (0, 30_000)
    assert contamination(nothing, items).isEmpty()


def test_checksum_matches_python(spark):
    row = spark.range(1).select(F.crc32(F.lit("12"))).first()
    assert row[0] == zlib.crc32(b"12")
