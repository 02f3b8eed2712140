"""License scans: word k-grams of documents meet template positions on diagonals.

Every rolling word pair of a document is joined to the positions at which it
stands in the license templates. Hits of one continuous match share the
difference of the two positions, their diagonal. Hits are gathered by diagonal,
neighbouring diagonals are merged (words were inserted or left out), and spans
that hold enough different positions of a template, its last among them, give
its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license wherever their words stand consecutively.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Notices that tell versions and variants. Their last two words do so, where variants differ.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction"),
    ("mpl", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A notice may lack one in so many of its word pairs; an inserted or changed word costs one or two.
PAIRS_PER_MISS = 6
# Most word pairs of a template: their positions are bits of one number.
MOST_PAIRS = 63
# Words that may be inserted or left out between two pieces of one span.
LARGEST_GAP = 2


def _template_pairs(spark: SparkSession, phrases, notices) -> DataFrame:
    """One row per template and position: the pair of words there. Row 0 is the empty pair."""
    rows = [("", "", -1, False, "", 1, 0)]
    templates = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
    for number, (label, text, is_phrase) in enumerate(templates):
        words = text.split()
        if not 1 < len(words) <= MOST_PAIRS + 1:
            raise ValueError(f"a template needs 2 to {MOST_PAIRS + 1} words: {text!r}")
        rows += [(a, b, number, is_phrase, label, len(words) - 1, at) for at, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "ta string, tb string, template int, is_phrase boolean, label string, "
                                       "pairs int, at int").withColumn("gram", F.xxhash64("ta", "tb"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """License phrases and notices in each text, one result row per input row.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (their least and greatest first word, counted from 0; null without
    any), base_labels and labels (distinct, sorted, comma-joined; the latter with
    the notices') and score (best share of a template found). A null or wordless
    text has no words and no labels. Rows may repeat.

    The templates are the given lists, so they are broadcast; documents are read
    once and only hits are shuffled. Each document also carries one empty pair,
    which meets the empty template row, so documents without hits stay.
    """
    # The Kelvin sign is the only other character whose lower case is ASCII.
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("K"), F.lit("ĸ")))
    words = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                        F.monotonically_increasing_id().alias("row"))
    n = F.size("words")
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), F.slice("words", F.lit(1), F.greatest(n - 1, F.lit(0)))).alias("a"),
                         F.concat(F.array(F.lit("")), F.slice("words", F.lit(2), F.greatest(n - 1, F.lit(0)))).alias("b"))
    grams = (words.select("row", "doc_id", n.cast("bigint").alias("n_words"), F.posexplode(pairs).alias("pos", "pair"))
             .select("row", "doc_id", "n_words", (F.col("pos") - 1).alias("pos"), F.col("pair.a").alias("a"),
                     F.col("pair.b").alias("b"), F.xxhash64("pair.a", "pair.b").alias("gram")))
    hits = (grams.join(F.broadcast(_template_pairs(docs.sparkSession, phrases, notices)), "gram")
            .where("a = ta and b = tb"))  # the words themselves, not only their hash

    document = ["row", "doc_id", "n_words"]
    template = ["template", "is_phrase", "label", "pairs"]
    diagonals = (hits.groupBy(*document, *template, (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, greatest(at, 0))")).alias("found"), F.min("pos").alias("start"), F.max("pos").alias("end")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = ((F.col("diagonal") - F.lag("diagonal").over(order) > LARGEST_GAP)
             | (F.col("start") - F.lag("end").over(order) > LARGEST_GAP + 1))
    spans = (diagonals.withColumn("whole", F.bit_count("found") == F.col("pairs"))
             .withColumn("span", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(order))
             .groupBy(*document, *template, "span")
             .agg(F.bit_or("found").alias("found"),
                  F.count_if("whole").alias("places"),
                  F.min(F.when(F.col("whole"), F.col("diagonal"))).alias("first"),
                  F.max(F.when(F.col("whole"), F.col("diagonal"))).alias("last")))

    based = F.col("is_phrase") & (F.col("places") > 0)
    n_found = F.bit_count("found")
    noticed = ((n_found >= F.col("pairs") - F.floor(F.col("pairs") / PAIRS_PER_MISS))
               & (F.expr("shiftright(found, pairs - 1)") == 1))
    labelled = based | (~F.col("is_phrase") & (F.col("template") >= 0) & noticed)
    joined = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    return spans.groupBy(*document).agg(
        F.coalesce(F.sum(F.when(based, F.col("places"))), F.lit(0)).alias("n_base"),
        F.min(F.when(based, F.col("first"))).cast("bigint").alias("first_word"),
        F.max(F.when(based, F.col("last"))).cast("bigint").alias("last_word"),
        joined(based).alias("base_labels"), joined(labelled).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template") >= 0, n_found / F.col("pairs"))), F.lit(0.0)).alias("score")).drop("row")
