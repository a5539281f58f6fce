"""Groups and backbones of a weighted graph: label propagation and the strongest spanning links.

Both work in rounds of joins and aggregates over the edges. What a round needs of
the one before is checkpointed, and only "is there anything left" reaches Spark's
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.operators.graph import Neighbours
from basketgraph.session import cut_lineage, cut_lineage_counted


def label_groups(weighted: DataFrame, rounds: int = 10) -> DataFrame:
    """Weighted label propagation: ``id, group`` after the given number of rounds.

    ``weighted`` holds ``src, dst, weight`` with every edge in both directions and
    no self-loops. Each vertex begins in a group of its own name. In every round
    all vertices move at once to the group that their edges weigh most to, by the
    groups of the round before; ties go to the smallest name.

    Weights are summed per vertex and group where the edges lie, so a vertex with
    very many neighbours sends few rows.
    """
    edges = Neighbours(weighted)
    groups = edges.edges.select(F.col("src").alias("id")).distinct().withColumn("group", F.col("id"))
    for _ in range(rounds):
        pulls = edges.of(groups.withColumnRenamed("id", "src")).groupBy(F.col("dst").alias("id"), "group")
        pulls = pulls.agg(F.sum("weight").alias("pull"))
        best = F.min(F.struct((-F.col("pull")).alias("_order"), "group"))
        groups = cut_lineage(pulls.groupBy("id").agg(best.alias("_best")).select("id", "_best.group"))
    return groups


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` up to the root of each ``id``; roots are their own parents.

    Every round doubles how far a vertex sees, so a chain of n takes log n rounds.
    """
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("_next"))
        further = parents.join(above, "parent").select(
            "id", F.col("_next").alias("parent"), (F.col("_next") != F.col("parent")).alias("_moved")
        )
        further, seen = cut_lineage_counted(further, moved=F.count_if("_moved"))
        parents = further.select("id", "parent")
        if not seen["moved"]:
            return parents


def strongest_links(links: DataFrame) -> DataFrame:
    """The links without a cycle that connect all that ``links`` connect, with the greatest sum of weights.

    ``links`` holds ``src, dst, weight``, each pair once and no self-loops. Of equal
    weights, the link with the smaller ``src``, then ``dst``, is the stronger.

    In each round every part of the graph takes its strongest link to another
    part, and the parts so joined become one. At least half of the parts vanish,
    and of parallel links between two parts only the strongest goes on.
    """
    link = F.struct((-F.col("weight")).alias("order"), "src", "dst")
    left, seen = cut_lineage_counted(
        links.select(F.col("src").alias("a"), F.col("dst").alias("b"), link.alias("link")), n=F.count(F.lit(1))
    )
    taken = left.select("link").limit(0)
    while seen["n"]:
        ends = left.select("link", F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")),
                                                    F.struct(F.col("b").alias("id"), F.col("a").alias("to")))))
        picks = cut_lineage(ends.groupBy("id").agg(F.min(F.struct("link", "to")).alias("pick")).select("id", "pick.*"))
        taken = taken.union(picks.select("link").distinct())
        # Two parts that take the same link point at each other: the smaller is the root.
        back = picks.select(F.col("id").alias("to"), F.col("to").alias("_back"))
        is_root = (F.col("_back") == F.col("id")) & (F.col("id") < F.col("to"))
        parents = picks.join(back, "to").select("id", F.when(is_root, F.col("id")).otherwise(F.col("to")).alias("parent"))
        roots = _roots(parents)
        for end in ("a", "b"):
            left = left.join(roots.toDF(end, "_root"), end).drop(end).withColumnRenamed("_root", end)
        apart = left.where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        left, seen = cut_lineage_counted(apart.agg(F.min("link").alias("link")), n=F.count(F.lit(1)))
    return taken.select("link.src", "link.dst", (-F.col("link.order")).alias("weight"))
