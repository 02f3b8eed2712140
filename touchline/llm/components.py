"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize, run_dir


def _hang(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang neighbours of each node on its smallest neighbour.

    With ``keep_larger`` the neighbours above the node move (both directions of
    an edge count); otherwise those below it do, and the node itself.
    """
    if keep_larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
    joined = edges.join(least, "a")
    if keep_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b).

    ``component`` is the smallest node that can be reached. Edges are rewritten
    until every node hangs on its component's smallest node; they never grow in
    number, and a node with many neighbours is aggregated before it is shuffled.
    Null ends and loops are ignored; repeated edges count once.
    """
    spark = edges.sparkSession
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = materialize(links, run_dir(spark, "components"))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _hang(_hang(links, keep_larger=True), keep_larger=False)
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
