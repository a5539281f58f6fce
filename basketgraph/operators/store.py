"""Keyed merges of vertex and edge batches into a stored graph, and edge scoring.

A stored graph is two tables: nodes keyed by ``label`` and relationships
``src -> dst`` carrying yearly counts and overlap scores. Loading a batch is
expressed with joins and aggregates instead of a graph database:

* vertices upsert by label: one batch row per label wins, stored rows with other
  labels stay (:func:`upsert_vertices`);
* edges need both endpoints; refused rows are listed with a reason
  (:func:`edge_quarantine`);
* accepted edges are scored against the new nodes (:func:`score_edges`) and
  merged either as a set, so identical edges are not added twice
  (:func:`merge_edges`), or by their endpoints (:func:`merge_edges_by_key`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.functions.counts import parse_count, period_total
from basketgraph.functions.scores import ZERO_COUNT_DIVISOR, closeness_by_period, closeness_overall
from basketgraph.operators.membership import may_have_key
from basketgraph.session import cut_lineage_counted

# Survey years carried by vertex and edge files.
YEARS: tuple[int, ...] = (2017, 2018, 2019)


def _file_cols(periods: Sequence[int]) -> list[str]:
    return [f"y{p}" for p in periods]


def _store_cols(periods: Sequence[int]) -> list[str]:
    return [f"year{p}" for p in periods]


def parse_counts(df: DataFrame, keys: Sequence[str], periods: Sequence[int] = YEARS) -> DataFrame:
    """Parse the ``y<period>`` text columns of a vertex or edge file into longs."""
    return df.select(*keys, *[parse_count(c).alias(c) for c in _file_cols(periods)])


def parsed_edges(edge_file: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """Edge file rows with parsed counts; rows equal in every parsed value collapse."""
    return parse_counts(edge_file, ["src", "dst"], periods).dropDuplicates()


def vertex_properties(node_file: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """``label, kind, year<period>..., total`` for each vertex file row."""
    years = [parse_count(c).alias(s) for c, s in zip(_file_cols(periods), _store_cols(periods))]
    typed = node_file.select(F.col("name").alias("label"), F.col("type").alias("kind"), *years)
    return typed.withColumn("total", period_total(_store_cols(periods)))


def latest_per_label(props: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """One row per label: the greatest kind, then the greatest yearly counts (null lowest)."""
    fields = ["kind", *_store_cols(periods), "total"]
    return (
        props.groupBy("label")
        .agg(F.max(F.struct(*fields)).alias("_best"))
        .select("label", *[F.col(f"_best.{f}").alias(f) for f in fields])
    )


def upsert_vertices(
    batch_props: DataFrame, stored: DataFrame, periods: Sequence[int] = YEARS
) -> DataFrame:
    """Stored nodes with the batch merged in by label, with ``origin`` batch or stored.

    The batch is reduced to one row per label first (partial aggregation
    absorbs repeated labels), then stored rows whose label the batch has are
    removed by an anti join on the same key.
    """
    fields = ["label", "kind", *_store_cols(periods), "total"]
    batch = latest_per_label(batch_props, periods).withColumn("origin", F.lit("batch"))
    kept = stored.select(*fields).join(batch.select("label"), "label", "left_anti")
    return kept.withColumn("origin", F.lit("stored")).unionByName(batch.select(*fields, "origin"))


def duplicate_keys(df: DataFrame, key: str = "name", count_col: str = "rows") -> DataFrame:
    """Keys that occur on two or more rows, with how many."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if ``key`` is not unique in ``df``; only a yes/no reaches the driver."""
    if not duplicate_keys(df, key).limit(1).isEmpty():
        raise ValueError(f"refusing to store: {key} is not unique")


def edge_endpoints(
    edges: DataFrame, nodes: DataFrame, periods: Sequence[int] = YEARS
) -> DataFrame:
    """Edges whose two endpoints are node labels, with each endpoint's kind and total."""
    src = nodes.select(
        F.col("label").alias("src"), F.col("kind").alias("src_kind"), F.col("total").alias("src_total")
    )
    dst = nodes.select(
        F.col("label").alias("dst"), F.col("kind").alias("dst_kind"), F.col("total").alias("dst_total")
    )
    renamed = edges.select(
        "src", "dst", *[F.col(c).alias(s) for c, s in zip(_file_cols(periods), _store_cols(periods))]
    )
    return renamed.join(src, "src").join(dst, "dst").select(
        "src", "dst", *_store_cols(periods), "src_kind", "src_total", "dst_kind", "dst_total"
    )


def edge_quarantine(
    edge_file: DataFrame, nodes: DataFrame, periods: Sequence[int] = YEARS
) -> DataFrame:
    """Raw edge rows a load refuses, with ``reason`` missing_endpoint or null_count."""
    labels = nodes.select("label").distinct()
    src_ok = labels.select(F.col("label").alias("src"), F.lit(True).alias("_src_ok"))
    dst_ok = labels.select(F.col("label").alias("dst"), F.lit(True).alias("_dst_ok"))
    raw = edge_file.select("src", "dst", *_file_cols(periods))
    any_null = F.lit(False)
    for c in _file_cols(periods):
        any_null = any_null | parse_count(c).isNull()
    reason = (
        F.when(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull(), F.lit("missing_endpoint"))
        .when(any_null, F.lit("null_count"))
    )
    return (
        raw.join(src_ok, "src", "left")
        .join(dst_ok, "dst", "left")
        .select("src", "dst", *_file_cols(periods), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted_edges(
    edges: DataFrame, nodes: DataFrame, periods: Sequence[int] = YEARS
) -> DataFrame:
    """Parsed edges with both endpoints among the nodes and no null count."""
    labels = nodes.select("label").distinct()
    complete = edges
    for c in _file_cols(periods):
        complete = complete.where(F.col(c).isNotNull())
    return (
        complete.join(labels.withColumnRenamed("label", "src"), "src", "left_semi")
        .join(labels.withColumnRenamed("label", "dst"), "dst", "left_semi")
    )


def score_edges(
    edges: DataFrame,
    nodes: DataFrame,
    periods: Sequence[int] = YEARS,
    eps: float = ZERO_COUNT_DIVISOR,
    how: str = "inner",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Attach endpoint counts and compute yearly and overall overlap scores.

    Other columns of the edges named in ``keep`` follow the scores.

    ``edges`` has ``src, dst, y<period>...``; ``nodes`` has one row per
    ``label`` with ``year<period>...`` and ``total``. An edge whose endpoint is
    not a node is dropped by the inner joins.

    ``how="left"`` is for edges whose endpoints are all nodes (both counted
    from the same sheets): the rows are the same, but no not-null filter is
    inferred on the edge side, so edges and nodes that are selections of one
    aggregate keep identical plans and the aggregate runs once.
    """
    store = _store_cols(periods)
    left = nodes.select(
        F.col("label").alias("src"),
        *[F.col(s).alias(f"_l{p}") for s, p in zip(store, periods)],
        F.col("total").alias("_L"),
    )
    right = nodes.select(
        F.col("label").alias("dst"),
        *[F.col(s).alias(f"_r{p}") for s, p in zip(store, periods)],
        F.col("total").alias("_R"),
    )
    weight = period_total(_file_cols(periods))
    joined = edges.join(left, "src", how).join(right, "dst", how)
    return joined.select(
        "src",
        "dst",
        *[F.col(f"y{p}").alias(f"year{p}") for p in periods],
        *[
            closeness_by_period(f"y{p}", f"_l{p}", f"_r{p}", eps).alias(f"closeness{p}")
            for p in periods
        ],
        closeness_overall(weight, "_L", "_R").alias("closeness"),
        *keep,
    )


def relationship_columns(periods: Sequence[int] = YEARS) -> list[str]:
    """Columns of a stored relationship: endpoints, yearly counts and scores."""
    return ["src", "dst", *_store_cols(periods), *[f"closeness{p}" for p in periods], "closeness"]


def merge_edges(stored: DataFrame, scored: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """Add scored edges unless an identical edge (endpoints and all properties) exists.

    Changed counts therefore give a parallel edge; repeating a load adds nothing.
    Stored edges all stay as they are and are not shuffled. Only those whose
    endpoints may be in the batch are compared with it.
    """
    cols = relationship_columns(periods)
    batch, seen = cut_lineage_counted(scored.select(*cols), n=F.count(F.lit(1)))
    alike = may_have_key(stored.select(*cols), batch, ["src", "dst"], seen["n"])
    return stored.select(*cols).unionByName(batch.subtract(alike))


def merge_edges_by_key(
    stored: DataFrame, scored: DataFrame, periods: Sequence[int] = YEARS
) -> DataFrame:
    """Replace all stored edges of each scored (src, dst) pair by one scored edge.

    The kept scored edge has the greatest yearly counts; pairs the batch does
    not touch keep their stored edges, parallel ones included.
    """
    cols = relationship_columns(periods)
    props = cols[2:]
    best = (
        scored.groupBy("src", "dst")
        .agg(F.max(F.struct(*props)).alias("_best"))
        .select("src", "dst", *[F.col(f"_best.{c}").alias(c) for c in props])
    )
    kept = stored.select(*cols).join(best.select("src", "dst"), ["src", "dst"], "left_anti")
    return kept.unionByName(best.select(*cols))


def parallel_edges(stored: DataFrame) -> DataFrame:
    """Directed pairs holding two or more stored relationships, with their score range."""
    return (
        stored.groupBy("src", "dst")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.min("closeness").alias("min_closeness"),
            F.max("closeness").alias("max_closeness"),
        )
        .where(F.col("edges") > 1)
    )


def split_by_endpoints(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges whose two endpoints are node labels, and all others."""
    labels = nodes.select("label").distinct()
    flagged = edges
    for end in ("src", "dst"):
        flagged = flagged.join(labels.select(F.col("label").alias(end), F.lit(True).alias(f"_{end}")), end, "left")
    known = F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    return tuple(flagged.where(rows).select(*edges.columns) for rows in (known, ~known))


def merge_parallel_edges(edges: DataFrame, nodes: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """One scored edge per directed pair, with how many it had as ``merged``.

    The greatest yearly counts, compared in turn, stay; scores are computed anew.
    """
    years = [F.col(s).alias(f) for s, f in zip(_store_cols(periods), _file_cols(periods))]
    best = edges.groupBy("src", "dst").agg(F.max(F.struct(*years)).alias("_best"), F.count(F.lit(1)).alias("merged"))
    return score_edges(best.select("src", "dst", "_best.*", "merged"), nodes, periods, keep=["merged"])
