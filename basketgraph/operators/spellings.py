"""Find spellings that may stand for one item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.session import saved

#: What parts the words of a spelling: white space and ASCII punctuation, but not the signs in "C#" and "C++".
BETWEEN_WORDS = r"[\s\p{Punct}&&[^#+]]+"


def alike_spellings(spellings: DataFrame) -> DataFrame:
    """Pairs of different spellings of one type with the same words: ``type, a, b``, where ``a < b``.

    ``spellings`` has ``type, raw``, each once. Two match if their lower-case words
    joined together are the same text, or if all words of one occur in the other.
    Spellings without words match nothing.

    A spelling is looked up among those that hold its rarest word, so a word that
    very many share causes comparisons only for spellings with no rarer one.
    """
    words = F.filter(F.split(F.lower("raw"), BETWEEN_WORDS), lambda w: w != "")
    worded = spellings.select("type", "raw", words.alias("words")).where(F.size("words") > 0)
    worded = saved(worded.withColumn("joined", F.array_join("words", "")), "spellings")
    holders = worded.select("type", F.explode(F.array_distinct("words")).alias("word"), F.col("raw").alias("b"), F.col("words").alias("_in"))
    counts = holders.groupBy("type", "word").agg(F.count(F.lit(1)).alias("n"))
    rarest = holders.join(counts, ["type", "word"]).groupBy("type", F.col("b").alias("a"), F.col("_in").alias("_all"))
    rarest = rarest.agg(F.min(F.struct("n", "word")).alias("_least")).select("type", "a", "_all", "_least.word")
    within = rarest.join(holders, ["type", "word"]).where(F.size(F.array_except("_all", "_in")) == 0)
    same = worded.select("type", "joined", F.col("raw").alias("a")).join(
        worded.select("type", "joined", F.col("raw").alias("b")), ["type", "joined"]
    )
    found = within.select("type", "a", "b").union(same.select("type", "a", "b")).where("a != b")
    return found.select("type", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
