"""Keep the published item graph up to date as new survey exports are delivered.

The graph's state is one table of counts: how often each field names an item, how
many sheets name each item, and how many name each pair. New sheets are counted
alone and added to it, so old sheets are never read again. Each state is a snapshot
together with the names of the files that it covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.functions.counts import period_total
from basketgraph.operators import baskets as B
from basketgraph.operators import counting as C
from basketgraph.plans.survey import YEAR_COLS, score_pairs
from basketgraph.sources import files, snapshots
from basketgraph.sources.waves import SURVEY_WAVES, SURVEY_YEARS, harmonize, read_exports, read_harmonized


def sheet_counts(responses: DataFrame) -> DataFrame:
    """``kind, a, b, y<year>...``: mentions (``kind`` 0) of item ``b`` in field ``a``, and sheets (1).

    The sheets are those that name the pair ``a, b`` or, where ``b`` is null, the item ``a``.
    """
    return C.spread_by_period(B.tokens_and_pairs(responses, with_items=True), ["kind", "a", "b"], SURVEY_YEARS)


def delivered_sheets(spark: SparkSession, exports: Mapping[str, str]) -> DataFrame:
    """The answer sheets of CSV exports, given as names that begin with the year, and paths."""
    specs = {str(spec.year): spec for spec in SURVEY_WAVES}
    by_year: dict[str, list[str]] = {}
    for name, path in exports.items():
        if name[:4] not in specs:
            raise ValueError(f"no survey year is known for the export {name!r}")
        by_year.setdefault(name[:4], []).append(path)
    return harmonize({int(year): read_exports(spark, paths, specs[year]) for year, paths in by_year.items()})


def add_exports(spark: SparkSession, folder: str, exports: Mapping[str, str], store_root: str) -> snapshots.Snapshot:
    """Count the sheets of exports that the store does not cover yet, and publish the new state.

    A store without a state begins with the waves of ``folder``. An export is known
    by its name: delivering it again changes nothing.
    """
    current = snapshots.latest_snapshot(spark, store_root)
    added = {r["name"] for r in current.table(spark, "files").collect()} if current else set()
    new = {name: path for name, path in exports.items() if name not in added}
    if current and not new:
        return current
    parts = [current.table(spark, "counts") if current else sheet_counts(read_harmonized(spark, folder))]
    if new:
        parts.append(sheet_counts(delivered_sheets(spark, new)))
    both = reduce(DataFrame.unionByName, parts)
    snap = snapshots.new_snapshot_path(store_root)
    snapshots.write_table(both.groupBy("kind", "a", "b").agg(*[F.sum(c).alias(c) for c in YEAR_COLS]), snap, "counts")
    names = [(name,) for name in sorted(added | set(new))]
    snapshots.write_table(spark.createDataFrame(names, "name string").coalesce(1), snap, "files")
    snapshots.publish(spark, store_root, snap)
    return snap


def update_graph(
    spark: SparkSession, folder: str, exports: Mapping[str, str], store_root: str, output: str
) -> DataFrame:
    """Add newly delivered exports to the item graph and publish its tables; returns the scored pairs.

    The tables ``vertices`` and ``edges`` under ``output`` are overwritten as header
    CSV folders. They are made from the published state alone, so a run that stopped
    before them is made good by the next, even if nothing new was delivered.
    """
    counts = add_exports(spark, folder, exports, store_root).table(spark, "counts")
    vertices = counts.where("kind = 0").select(F.col("b").alias("name"), F.col("a").alias("type"), *YEAR_COLS)
    sheets = counts.where("kind = 1").withColumn("total", period_total(YEAR_COLS))
    pairs = sheets.where("b is not null").select(F.col("a").alias("src"), F.col("b").alias("dst"), *YEAR_COLS, "total")
    files.write_csv(vertices, f"{output}/vertices")
    files.write_csv(pairs.drop("total"), f"{output}/edges")
    return score_pairs(pairs, sheets.where("b is null"), "a")
