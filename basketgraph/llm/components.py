"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.session import cut_lineage_counted


def _lowest(links: DataFrame) -> DataFrame:
    """For each vertex on either side, the smallest vertex among itself and its neighbours."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("vertex", "near")
    return both.groupBy("vertex").agg(F.least("vertex", F.min("near")).alias("root"))


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every vertex that has a link with the smallest vertex it can reach.

    ``links`` has two columns of comparable ids; direction, repeats and links of
    a vertex with itself do not matter. Returns ``vertex`` and ``component``; a
    vertex without a link to another one is absent.

    Alternates two steps until nothing changes: every vertex hands its larger
    neighbours, then its smaller ones, to the smallest vertex it knows. The
    table never outgrows the links, and a chain halves with every round.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    state = {
        "n": F.count(F.lit(1)),
        "sum": F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
    }
    edges, now = cut_lineage_counted(_tidy(edges), **state)
    before = None
    while now != before and now["n"]:
        before = now
        roots = _lowest(edges)
        large = edges.join(roots, edges.low == roots.vertex).select("high", F.col("root").alias("low"))
        large = _tidy(large.union(roots.select("vertex", "root")))
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges, now = cut_lineage_counted(_tidy(small.union(least.select("high", "root"))), **state)
    members = edges.select(F.col("high").alias("vertex"), F.col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())
