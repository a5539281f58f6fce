"""Merges of a batch into stored edges: what is compared, and what is left in place."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from basketgraph.operators.membership import may_have_key
from basketgraph.operators.store import merge_edges, relationship_columns


def test_no_row_with_a_key_is_missed_and_few_others_pass(spark):
    rows = spark.range(200_000).select((F.col("id") % 1000).alias("a"), F.col("id").cast("string").alias("b"))
    rows = rows.union(spark.createDataFrame([(None, "x"), (None, None), (5, None)], "a long, b string"))
    keys = rows.where("a = 7 or a is null or b is null")
    found = may_have_key(rows, keys, ["a", "b"], keys.count())
    assert keys.exceptAll(found).isEmpty()
    assert found.count() < 0.1 * 200_000
    assert may_have_key(rows, keys.limit(0), ["a", "b"], 0).isEmpty()


def stored_edges(spark, n):
    columns = relationship_columns()
    edge = spark.range(n).select(F.concat(F.lit("s"), F.col("id") % 97).alias("src"), F.col("id").cast("string").alias("dst"))
    return edge.select("*", *[F.lit(3).cast("long" if c.startswith("year") else "double").alias(c) for c in columns[2:]])


def test_untouched_edges_are_not_shuffled_and_a_repeated_load_adds_nothing(spark, tmp_path):
    stored_edges(spark, 50_000).write.parquet(str(tmp_path / "edges"))
    stored = spark.read.parquet(str(tmp_path / "edges"))
    same = stored.where("dst < '2'")
    changed = stored.where("dst = '77'").withColumn("year2018", F.lit(4).cast("long"))
    null = changed.withColumn("closeness", F.lit(None).cast("double"))
    merged = merge_edges(stored, same.union(changed).union(changed).union(null))
    assert merged.exceptAll(stored).count() == 2 and stored.exceptAll(merged).isEmpty()
    merged.write.parquet(str(tmp_path / "merged"))
    again = merge_edges(spark.read.parquet(str(tmp_path / "merged")), same.union(changed).union(null))
    assert again.count() == 50_002

    # The first child of the union is the stored table, scanned and passed on.
    plan = merged._jdf.queryExecution().executedPlan().toString()
    first = plan[plan.index("Union") :].split("\n+- ")[0]
    first = re.split(r"\n\s*\+- ", first)[0]
    assert "FileScan" in first and "Exchange" not in first
