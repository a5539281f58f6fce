"""Counting operators: items and pairs per period, long form or spread by period.

Every count is one ``groupBy`` with partial (map-side) aggregation, so a hot
item or pair is combined inside each task before the shuffle. Periods are
declared by the caller, and spreading them into columns is a conditional count
in the same aggregate, so no extra job discovers pivot values and a declared
period without rows is a column of zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketgraph.functions.counts import period_total


def period_column(period) -> str:
    """Name of the count column of a period, such as ``y2019``."""
    return f"y{period}"


def period_counts(period_col: str, periods: Sequence, weight: str | None = None) -> list[Column]:
    """Aggregate expressions: one count (or weighted sum) per declared period, 0 when absent."""
    out = []
    for p in periods:
        hit = F.col(period_col) == F.lit(p)
        if weight is None:
            expr = F.count_if(hit)
        else:
            expr = F.coalesce(F.sum(F.when(hit, F.col(weight))), F.lit(0)).cast("long")
        out.append(expr.alias(period_column(p)))
    return out


def spread_by_period(
    df: DataFrame,
    keys: Sequence[str],
    periods: Sequence,
    period_col: str = "year",
    weight: str | None = None,
    with_total: bool = False,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``keys`` with one count column per period, ``y<period>``, and ``more`` aggregates after them."""
    out = df.groupBy(*keys).agg(*period_counts(period_col, periods, weight), *more)
    if with_total:
        out = out.withColumn("total", period_total([period_column(p) for p in periods]))
    return out


def count_long(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Long-form count of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def item_mentions_by_period(tokens: DataFrame) -> DataFrame:
    """``name, type, year, mentions`` from token occurrences."""
    return count_long(tokens, ["name", "type", "year"], "mentions")


def vertex_counts(tokens: DataFrame, periods: Sequence) -> DataFrame:
    """``name, type, y<period>...``: token mentions per item and field."""
    return spread_by_period(tokens, ["name", "type"], periods)


def pair_counts_by_period(pair_rows: DataFrame, period_col: str = "year") -> DataFrame:
    """``src, dst, <period>, sheets``: rows holding each pair, per period."""
    return count_long(pair_rows, ["src", "dst", period_col], "sheets")


def edge_counts(pair_rows: DataFrame, periods: Sequence, period_col: str = "year",
                with_total: bool = False) -> DataFrame:
    """``src, dst, y<period>...``: rows holding each pair, spread by period."""
    return spread_by_period(pair_rows, ["src", "dst"], periods, period_col, with_total=with_total)


def explode_items(baskets_df: DataFrame, keys: Sequence[str], items: str = "items",
                  name: str = "name") -> DataFrame:
    """``<keys>, <name>`` once per basket item.

    ``explode_outer`` plus a null check on the output keeps the optimizer from
    pushing a "basket not empty" filter down to the scan, which would tokenize
    each sheet twice; baskets never hold a null item.
    """
    exploded = baskets_df.select(*keys, F.explode_outer(items).alias(name))
    return exploded.where(F.col(name).isNotNull())


def basket_item_counts(baskets_df: DataFrame, periods: Sequence, period_col: str = "year",
                       items: str = "items", name: str = "name") -> DataFrame:
    """``<name>, y<period>..., total``: baskets holding each item, per period."""
    exploded = explode_items(baskets_df, [period_col], items, name)
    return spread_by_period(exploded, [name], periods, period_col, with_total=True)
