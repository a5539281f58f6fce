"""What the survey's baskets tell: common stacks, what to learn next, and names that may be one item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.functions.tokens import canonical
from basketgraph.operators import baskets as B
from basketgraph.operators.item_sets import frequent_sets
from basketgraph.operators.recommend import recommendations
from basketgraph.operators.spellings import alike_spellings
from basketgraph.plans import survey
from basketgraph.session import saved
from basketgraph.sources.waves import SURVEY_YEARS, read_harmonized


def frequent_item_sets(spark: SparkSession, folder: str, least_share: float | str = "0.01") -> DataFrame:
    """Common stacks: every set of two or more items that at least ``least_share`` of the answer sheets name."""
    found = frequent_sets(survey.respondent_baskets(spark, folder), least_share)
    return found.where(F.size("items") > 1).select(
        F.array_join("items", ";").alias("items"), F.size("items").alias("size"), F.col("baskets").alias("sheets")
    )


def respondent_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """What to learn next: the ``k`` items that a sheet does not name and that are closest to all it names."""
    baskets = saved(survey.respondent_baskets(spark, folder), "respondent-baskets")
    return recommendations(baskets, survey.basket_closeness(baskets, SURVEY_YEARS), k)


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of one field that may be one item under two names, for the keepers of the alias dictionary.

    ``known`` tells that the dictionary has them under one name already, and
    ``shared_years`` in how many survey years both were named: an item that was
    renamed between surveys has none.
    """
    raw = B.raw_tokens(read_harmonized(spark, folder), keys=["year"])
    counted = raw.groupBy("type", "raw").agg(F.count(F.lit(1)).alias("mentions"), F.collect_set("year").alias("years"))
    spellings = saved(counted, "spelling-counts")
    sides = [spellings.select("type", *[F.col(c).alias(f"{c}_{s}") for c in ("raw", "mentions", "years")]) for s in "ab"]
    pairs = alike_spellings(spellings).toDF("type", "raw_a", "raw_b")
    for side, name in zip(sides, "ab"):
        pairs = pairs.join(side, ["type", f"raw_{name}"])
    return pairs.select(
        "type",
        F.col("raw_a").alias("spelling_a"),
        F.col("raw_b").alias("spelling_b"),
        "mentions_a",
        "mentions_b",
        F.size(F.array_intersect("years_a", "years_b")).alias("shared_years"),
        (canonical(F.col("raw_a")) == canonical(F.col("raw_b"))).alias("known"),
    )
