"""Co-occurrence graphs of orders: which part attributes, or which parts, are bought together.

An order dated in the chosen years that has line items plays the part of a
survey respondent, and the order year is its period. Two graphs are built:

* the attribute graph: items are the ``p_brand``, ``p_type`` and ``p_name``
  values of the order's parts;
* the part graph: items are the order's ``l_partkey`` values.

An order's basket is held as distinct ``(order, year, item)`` rows, never
collected into one array: pairs come from a self-join on the order key, and
every count is a ``groupBy`` with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.operators import counting as C
from basketgraph.operators import graph as G
from basketgraph.operators.ordering import top_k
from basketgraph.plans.survey import score_pairs
from basketgraph.session import cut_lineage, saved, shuffled_into
from basketgraph.sources.tables import read_table

# Order years that form the periods of the order graphs.
ORDER_YEARS: tuple[int, ...] = (1995, 1996, 1997)

# Attributes of a part that become items of the attribute graph.
PART_ATTRIBUTES: tuple[str, ...] = ("p_brand", "p_type", "p_name")

# Line items for each task of the joins, so that more lines make more tasks, not larger ones.
LINES_PER_TASK = 250_000

# Items for each task of the join that pairs the items of an order.
ITEMS_PER_TASK = 500_000

# Pairs for each task of the joins that score or search them.
PAIRS_PER_TASK = 1_000_000


def _year_cols(years: Sequence[int]) -> list[str]:
    return [f"y{y}" for y in years]


def dated_orders(spark: SparkSession, folder: str, years: Sequence[int] = ORDER_YEARS) -> DataFrame:
    """``order, year`` for orders dated within the years.

    The date range is a plain comparison on ``o_orderdate``, so it reaches the
    Parquet scan as a pushed filter. Its bounds are local times, which the
    session's time zone does not move.
    """
    lo, hi = f"{min(years)}-01-01 00:00:00", f"{max(years) + 1}-01-01 00:00:00"
    orders = read_table(spark, folder, "orders")
    return orders.where(
        (F.col("o_orderdate") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("o_orderdate") < F.lit(hi).cast("timestamp_ntz"))
    ).select(
        F.col("o_orderkey").alias("order"), F.year("o_orderdate").cast("int").alias("year")
    ).where(F.col("year").isin(list(years)))


def tasks_for(lines: DataFrame) -> int:
    """How many tasks share the joins of these line items."""
    return lines.count() // LINES_PER_TASK + 1


def order_lines(spark: SparkSession, folder: str, years: Sequence[int] = ORDER_YEARS) -> DataFrame:
    """``order, year, part`` for every line item of a dated order."""
    lines = read_table(spark, folder, "lineitem").select(
        F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")
    )
    tasks = tasks_for(lines)
    return dated_orders(spark, folder, years).repartition(tasks, "order").join(lines.repartition(tasks, "order"), "order")


def attribute_items(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = ORDER_YEARS,
    attributes: Sequence[str] = PART_ATTRIBUTES,
) -> DataFrame:
    """Distinct ``order, year, item`` rows: attribute values of each order's parts."""
    parts = read_table(spark, folder, "part").select(
        F.col("p_partkey").alias("part"), *attributes
    )
    values = F.explode(F.array(*[F.col(a).cast("string") for a in attributes]))
    tasks = tasks_for(read_table(spark, folder, "lineitem"))
    return (
        order_lines(spark, folder, years)
        .repartition(tasks, "part")
        .join(parts.repartition(tasks, "part"), "part")
        .repartition(tasks, "order")
        .select("order", "year", values.alias("item"))
        .where(F.col("item").isNotNull())
        .dropDuplicates(["order", "year", "item"])
    )


def part_items(spark: SparkSession, folder: str, years: Sequence[int] = ORDER_YEARS) -> DataFrame:
    """Distinct ``order, year, item`` rows with the order's part keys as items."""
    return (
        order_lines(spark, folder, years)
        .select("order", "year", F.col("part").alias("item"))
        .where(F.col("item").isNotNull())
        .dropDuplicates(["order", "year", "item"])
    )


def basket_pairs(items: DataFrame) -> DataFrame:
    """``order, year, src, dst`` for every pair of distinct items of one order, ``src < dst``.

    The distinct items are written once and joined with themselves. Both sides
    read one exchange that stands directly under the join, so adaptive execution
    can split the partition of an order that holds a large share of all rows.
    """
    items = cut_lineage(items).select("order", "year", "item")
    left, right = items.withColumnRenamed("item", "src"), items.withColumnRenamed("item", "dst")
    return left.join(right, ["order", "year"]).where(F.col("src") < F.col("dst"))


def pair_table(items: DataFrame, years: Sequence[int] = ORDER_YEARS) -> DataFrame:
    """``src, dst, y<year>..., total``: orders per year holding both items.

    The counts are written at once, by a join whose tasks grow in number with the
    items, not in size.
    """
    items = cut_lineage(items)
    with shuffled_into(items.sparkSession, join_tasks(items, ITEMS_PER_TASK)):
        return saved(C.edge_counts(basket_pairs(items), years, with_total=True), "pairs")


def join_tasks(rows: DataFrame, rows_per_task: int) -> int:
    """How many tasks share a join of these rows: more rows make more tasks, and no core is idle."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // rows_per_task + 1)


def item_table(items: DataFrame, years: Sequence[int] = ORDER_YEARS, name: str = "id") -> DataFrame:
    """``<name>, y<year>..., total``: orders per year holding each item."""
    return C.spread_by_period(
        items.withColumnRenamed("item", name), [name], years, with_total=True
    )


def order_attribute_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute pairs bought in the same orders: yearly counts, total and overlap coefficient."""
    items = cut_lineage(attribute_items(spark, folder))
    pairs, totals = pair_table(items), saved(item_table(items).select("id", "total"), "item-totals")
    # A brand is in pairs with most names. Spark can split its pairs, as both tables are exchanged right under the join.
    with shuffled_into(spark, join_tasks(pairs, PAIRS_PER_TASK), split_above="16m"):
        return saved(score_pairs(pairs, totals, "id"), "scored-pairs")


def order_attribute_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per year holding each attribute value, and their total."""
    return item_table(attribute_items(spark, folder))


def order_attribute_top_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` closest attribute pairs (ties: larger total, then names)."""
    g = order_attribute_graph(spark, folder)
    order = [F.desc("closeness"), F.desc("total"), "src", "dst"]
    return top_k(g, order, k).select("rank", "src", "dst", "total", "closeness")


def order_attribute_bfs(
    spark: SparkSession, folder: str, start: str = "Brand#1", target: str = "Brand#2"
) -> DataFrame:
    """Fewest-hop paths between two attribute values, without their direct pair."""
    pairs = pair_table(attribute_items(spark, folder)).select("src", "dst")
    lo, hi = sorted([start, target])
    usable = pairs.where((F.col("src") != F.lit(lo)) | (F.col("dst") != F.lit(hi)))
    adj = G.adjacency(usable, directed=False)
    starts = spark.createDataFrame([(start,)], "id string")
    targets = spark.createDataFrame([(target,)], "id string")
    with shuffled_into(spark, join_tasks(pairs, PAIRS_PER_TASK)):
        return saved(G.fewest_hop_paths(adj, starts, targets, undirected=True), "paths")


def part_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Part pairs bought in the same order, orders per year and their total."""
    return pair_table(part_items(spark, folder))


def part_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``order, year, item`` rows of the part graph, written once.

    The searches read them several times (default end points, vertices and
    the adjacency), so they are materialized instead of re-joining orders and
    line items for each use.
    """
    return cut_lineage(part_items(spark, folder))


def part_adjacency(items: DataFrame) -> DataFrame:
    """Both directions of every part pair bought in one order."""
    return G.adjacency(pair_table(items), directed=False)


def part_vertices(items: DataFrame) -> DataFrame:
    """Distinct part keys of the dated orders, single-part orders included."""
    return items.select(F.col("item").alias("id")).distinct()


def _smallest_parts(items: DataFrame, n: int) -> list[int]:
    rows = part_vertices(items).orderBy("id").limit(n).collect()
    return [r["id"] for r in rows]


def part_graph_bfs_levels(spark: SparkSession, folder: str, start: int | None = None) -> DataFrame:
    """New parts per breadth-first level from part 0 (or the smallest part key)."""
    items = part_graph(spark, folder)
    verts = part_vertices(items)
    if start is None:
        start = 0 if not verts.where(F.col("id") == 0).isEmpty() else next(iter(_smallest_parts(items, 1)), None)
    levels = G.bfs_levels(part_adjacency(items), verts.where(F.col("id") == F.lit(start)), undirected=True)
    if not levels:
        return spark.createDataFrame([], "level int, new_vertices bigint")
    return G.level_sizes(levels)


def _default_ends(items: DataFrame, source, target) -> tuple:
    """Fill a missing source or target with the two smallest part keys; without parts they stay None."""
    if source is None or target is None:
        smallest = _smallest_parts(items, 2) or [None]
        source = smallest[0] if source is None else source
        target = smallest[-1] if target is None else target
    return source, target


def part_shortest_paths(
    spark: SparkSession, folder: str, source: int | None = None, target: int | None = None
) -> DataFrame:
    """Every fewest-hop path between two parts, keys joined by ','."""
    items = part_graph(spark, folder)
    source, target = _default_ends(items, source, target)
    starts = spark.createDataFrame([(source,)], "id bigint")
    targets = spark.createDataFrame([(target,)], "id bigint")
    return G.fewest_hop_paths(
        part_adjacency(items), starts, targets, max_hops=None, separator=",", undirected=True
    )


def part_path_steps(
    spark: SparkSession, folder: str, source: int | None = None, target: int | None = None
) -> DataFrame:
    """One unweighted shortest path between two parts as ``step, place, cost`` rows."""
    items = part_graph(spark, folder)
    source, target = _default_ends(items, source, target)
    if source is None:
        return spark.createDataFrame([], "step int, place bigint, cost double")
    return G.shortest_path_steps(part_adjacency(items), source, target, undirected=True)
