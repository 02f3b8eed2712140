"""Near-duplicate documents by one-permutation MinHash and confirmed links.

1. One hash of each word shingle fills all bins of a document's signature: the
   top bits choose the bin, the least value stays. An empty bin borrows from the
   first filled bin of an order that is fixed for it, which keeps every bin an
   unbiased MinHash sample.
2. Documents with equal shingle sets are one node from here on.
3. Bands of bins are bucket keys. Each bucket links its members to one hub, the
   member that meets most others, so pairs grow with the number of bucket
   entries and not with its square. Pairs are confirmed on full shingle sets.
4. A bucket whose members are in one component is done. In the others, members
   of different components are compared if they share a rare edit against the
   hub. Similar sets always do, so the star shape loses no link, while a group of
   near copies is not compared with every text that almost belongs to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.text import WordHashes, mixed, spaced_words
from touchline.session import materialize, run_dir

# A pair of similarity 0.8 shares no bucket with a probability of 1e-7.
BANDS, ROWS = 40, 5
BINS = BANDS * ROWS


def shingle_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``k`` words; of the whole text if shorter."""
    n = len(hashes)
    if n == 0:
        return hashes
    k = min(k, n)
    h = np.full(n - k + 1, k, np.uint64)
    for j in range(k):
        h = mixed(h ^ hashes[j:n - k + 1 + j])
    return np.unique(h)


def _lenders(bins: int) -> np.ndarray:
    """For each bin the order in which it asks the others when it is empty."""
    draw = np.random.default_rng(7)
    return np.stack([draw.permutation(bins) for _ in range(bins)])


def signature(shingles: np.ndarray, lenders: np.ndarray) -> np.ndarray:
    """One value per bin from sorted distinct shingle hashes (at least one)."""
    bins = len(lenders)
    at = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(at, return_index=True)
    values, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    values[filled], full[filled] = shingles[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = lenders[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    h = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        h = mixed(h ^ column)
    return h.view(np.int64)


def _sketches(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_a, set_b, keys) of every row; equal sets have equal set_a and set_b."""

    @F.pandas_udf("n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        known, lenders, rows = WordHashes(), _lenders(BINS), []
        for text in texts:
            s = shingle_hashes(known.of(spaced_words(text)), k)
            if len(s):
                a, b = s.sum(dtype=np.uint64), mixed(s ^ np.uint64(1)).sum(dtype=np.uint64)
                rows.append((len(s), a.astype(np.int64), b.astype(np.int64), band_keys(signature(s, lenders))))
            else:
                rows.append((0, 0, 0, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "keys"])

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def _shingle_sets(docs: DataFrame, k: int) -> DataFrame:
    """(node, shingles) with the full distinct shingle hashes."""

    @F.pandas_udf("array<bigint>")
    def full(texts: pd.Series) -> pd.Series:
        known = WordHashes()
        return pd.Series([shingle_hashes(known.of(spaced_words(t)), k).view(np.int64) for t in texts], dtype=object)

    return docs.select(F.col("doc_id").alias("node"), full("text").alias("shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    both = (pairs.join(sets.withColumnsRenamed({"node": "b", "shingles": "_sb"}), "b")
            .join(sets.withColumnsRenamed({"node": "a", "shingles": "_sa"}), "a"))
    common = F.size(F.array_intersect("_sa", "_sb"))
    return both.where(100 * common >= percent * (F.size("_sa") + F.size("_sb") - common)).select("a", "b")


def _buckets(entries: DataFrame) -> DataFrame:
    """Entries (key, node, n) of buckets with several members, with the node's ``weight``: how many it meets."""
    spark = entries.sparkSession
    several = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(entries.join(several, "key"), run_dir(spark, "buckets"))
    weights = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    return materialize(shared.drop("members").join(weights, "node"), run_dir(spark, "buckets"))


def _stars(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's weightiest member and its other members."""
    hubs = buckets.groupBy("key").agg(F.max(F.struct("weight", "node", "n")).alias("hub"))
    return (buckets.join(hubs, "key").where("node <> hub.node").where(_sizes_fit("n", "hub.n", percent))
            .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())


def _sizes_fit(n: str, m: str, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _links_past_hubs(buckets: DataFrame, components: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components, from buckets that hold several, that may be similar.

    Each member is seen as its edits: the shingles that only it or only its
    bucket's hub has. Two members differ by their edits less twice the common
    ones. One of a pair is not linked to the hub, so its edits are many, and the
    pair is similar only if it has about half of the other's edits in common. So
    one of the rarest edits of either must be common, which independently edited
    copies of one text do not have.
    """
    spark = buckets.sparkSession
    placed = buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    divided = (placed.groupBy("key").agg(F.max(F.struct("weight", "node", "n", "component")).alias("top"),
                                         F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high")
               .select("key", F.col("top.node").alias("hub"), F.col("top.n").alias("hub_n"), F.col("top.component").alias("main")))
    met = (placed.join(divided, "key").where("node <> hub")
           .select("node", "n", "component", "hub", "hub_n", (F.col("component") != F.col("main")).alias("outside")).distinct())
    edits = F.concat(F.array_except("shingles", "_hub"), F.array_except("_hub", "shingles"))
    edited = materialize(met.join(shingles, "node").join(shingles.select(F.col("node").alias("hub"), F.col("shingles").alias("_hub")), "hub")
                         .withColumn("edits", edits).drop("shingles", "_hub"), run_dir(spark, "edits"))

    # Similar sets differ by at most ``part`` of their summed sizes.
    part = f"{100 - percent} / {100 + percent}"
    size = F.size("edits")
    in_common = F.floor((size + F.expr(f"(hub_n - n) * {part}")) / 2) + 1
    in_common_outside = F.greatest(F.lit(1), F.ceil((size - F.expr(f"(hub_n + n) * {part}") - 1e-6) / 2))
    each = edited.select("node", "n", "component", "hub", "outside", size.alias("size"), (size - in_common + 1).alias("few"),
                         (size - in_common_outside + 1).alias("many"), F.explode("edits").alias("s"))
    counts = edited.select("hub", F.explode("edits").alias("s")).groupBy("hub", "s").count().where("count > 1")
    by_rarity = Window.partitionBy("hub", "node").orderBy("count", "s")
    rare = (each.join(counts, ["hub", "s"], "left").withColumn("count", F.coalesce("count", F.lit(1)))
            .withColumn("place", F.row_number().over(by_rarity))
            .where("count > 1 and (place <= few or outside and place <= many)"))
    rare = materialize(rare.drop("many", "count"), run_dir(spark, "rare"))
    outside = rare.where("outside").select("hub", "s", *[F.col(c).alias(f"m_{c}") for c in ("node", "n", "component", "size", "place")])
    # From a pair's first common edit on, enough edits must be left on both sides.
    left = 1 + F.least(F.expr("size - place"), F.expr("m_size - m_place"))
    needed = (F.expr("size + m_size") - F.expr(f"(n + m_n) * {part}") - 1e-6) / 2
    return (rare.where("place <= few").join(outside, ["hub", "s"])
            .where("component <> m_component").where(_sizes_fit("n", "m_n", percent)).where(left >= needed)
            .select(F.least("node", "m_node").alias("a"), F.greatest("node", "m_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles overlap by ``percent`` or more.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id
    that links reach) and kept (the row is its group's first) for every row.
    A text shorter than ``k`` words is one shingle. A text without words has an
    empty set and no links, so its row is kept. Rows without a doc_id are never
    linked and are kept. Rows that repeat a doc_id are expected to repeat its
    text; they share the component.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sketches = materialize(_sketches(docs, k), run_dir(spark, "sketches"))
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = materialize(linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), run_dir(spark, "sets"))

    entries = (linkable.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.explode("keys").alias("key")))
    buckets = _buckets(entries)
    texts = docs.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    shingles = materialize(_shingle_sets(texts, k), run_dir(spark, "shingles"))

    links = materialize(_confirmed(_stars(buckets, percent), shingles, percent), run_dir(spark, "links"))
    groups = connected_components(links)
    more = _confirmed(_links_past_hubs(buckets, groups, shingles, percent), shingles, percent)
    more = materialize(more, run_dir(spark, "links"))
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    component = sets.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("_c"))
    own = F.when(F.col("n_shingles") > 0, F.col("_c"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(component, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def first_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The input rows without near copies: one row of each group stays.

    Of rows that repeat a doc_id, one stays as well; rows without a doc_id all stay.
    """
    kept = near_duplicates(docs, k, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
