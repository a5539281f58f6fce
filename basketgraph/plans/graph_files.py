"""Jobs over vertex and edge files: typed reads, rankings, searches and store loads.

The vertex file (``node_batch``: name, type, y2017..y2019 as text) and the edge
file (``edge_batch``: src, dst, y2017..y2019 as text) are what an ingestion run
exports. These jobs parse them, rank them, search the item graph they form,
score edges with overlap coefficients and load them into a stored graph
(``stored_nodes``, ``stored_edges``) kept as Parquet snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.functions.counts import period_total
from basketgraph.functions.scores import DISTANCE_SCALE
from basketgraph.operators import graph as G
from basketgraph.operators import store as S
from basketgraph.operators.groups import label_groups, strongest_links
from basketgraph.operators.ordering import top_k
from basketgraph.plans import survey
from basketgraph.session import scratch_folder
from basketgraph.sources import files, snapshots
from basketgraph.sources.tables import read_table

YEAR_COLS = [f"y{y}" for y in S.YEARS]

NODE_SCHEMA = "name string, type string, y2017 string, y2018 string, y2019 string"
EDGE_SCHEMA = "src string, dst string, y2017 string, y2018 string, y2019 string"

# The search the exploration job answers: how Scala reaches the IDE Sublime
# Text without their direct edge.
EXPLORE_FROM = "id = 'Scala'"
EXPLORE_TO = "id = 'Sublime Text' and type = 'ide'"
EXPLORE_EDGES = "src != 'Scala' or dst != 'Sublime Text'"
# The same without the direct pair in either direction.
EXPLORE_INDIRECT = f"({EXPLORE_EDGES}) and (src != 'Sublime Text' or dst != 'Scala')"


def node_file(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex file ``node_batch`` of a folder under its declared columns, counts as text."""
    return spark.read.schema(NODE_SCHEMA).parquet(f"{folder.rstrip('/')}/node_batch.parquet")


def edge_file(spark: SparkSession, folder: str) -> DataFrame:
    """The edge file ``edge_batch`` of a folder under its declared columns, counts as text."""
    return spark.read.schema(EDGE_SCHEMA).parquet(f"{folder.rstrip('/')}/edge_batch.parquet")


def cast_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex file with its text counts parsed to longs (unreadable text gives null)."""
    return S.parse_counts(node_file(spark, folder), ["name", "type"])


def vertex_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Stored-node properties of each vertex file row."""
    return S.vertex_properties(node_file(spark, folder))


def graph_vertices(nodes: DataFrame) -> DataFrame:
    """Vertex rows ``id, type, y..., total``; rows equal in every column collapse."""
    parsed = S.parse_counts(nodes, ["name", "type"]).withColumnRenamed("name", "id")
    return parsed.withColumn("total", period_total(YEAR_COLS)).dropDuplicates()


def graph_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge-file pair, counts summed per pair."""
    return G.symmetrize(S.parsed_edges(edges), YEAR_COLS)


def symmetrize_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge file made traversable both ways, one row per direction."""
    return graph_edges(edge_file(spark, folder))


def filter_vertices(
    spark: SparkSession, folder: str, predicate: str = "type = 'ide' and total >= 1000"
) -> DataFrame:
    """Vertex rows for which a SQL predicate is true (null counts as false)."""
    return graph_vertices(node_file(spark, folder)).where(F.expr(predicate))


def filter_edges(spark: SparkSession, folder: str, predicate: str = EXPLORE_EDGES) -> DataFrame:
    """Symmetrized edges for which a SQL predicate is true; direction matters."""
    return symmetrize_edges(spark, folder).where(F.expr(predicate))


def top_vertices(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` vertex rows with the largest total, ties broken by id, type and counts."""
    v = graph_vertices(node_file(spark, folder))
    order = [F.desc_nulls_last("total"), "id", "type", *[F.asc_nulls_last(c) for c in YEAR_COLS]]
    return top_k(v, order, k).select("rank", "id", "type", *YEAR_COLS, "total")


def bottom_edges(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` edge rows (before symmetrizing) with the smallest total."""
    e = S.parsed_edges(edge_file(spark, folder)).withColumn("total", period_total(YEAR_COLS))
    order = [F.asc_nulls_last("total"), "src", "dst", *[F.asc_nulls_last(c) for c in YEAR_COLS]]
    return top_k(e, order, k).select("rank", "src", "dst", *YEAR_COLS, "total")


def bfs_reach_levels(spark: SparkSession, folder: str, start: str = "Scala") -> DataFrame:
    """New vertices per breadth-first level from ``start`` over the symmetrized item graph."""
    adj = G.adjacency(symmetrize_edges(spark, folder))
    starts = G.endpoints(adj).where(F.col("id") == F.lit(start))
    levels = G.bfs_levels(adj, starts, undirected=True)
    if not levels:
        return spark.createDataFrame([], "level int, new_vertices bigint")
    return G.level_sizes(levels)


def _vertex_ids(vertices: DataFrame) -> DataFrame:
    return vertices.select("id").distinct()


def bfs_places(
    vertices: DataFrame,
    edges: DataFrame,
    from_expr: str,
    to_expr: str,
    edge_filter: str | None = None,
    max_hops: int = G.MAX_HOPS,
    undirected: bool = False,
) -> DataFrame:
    """Fewest-hop paths, as arrays of ids, between vertex rows matching two predicates.

    Edges are followed from ``src`` to ``dst`` and both endpoints must be
    vertices. Predicates test vertex rows; the walk is over distinct ids.
    Pass ``undirected=True`` only when the filtered edges hold every reverse.
    """
    ids = _vertex_ids(vertices)
    usable = edges.where(F.expr(edge_filter)) if edge_filter else edges
    adj = (
        G.adjacency(usable)
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    starts = vertices.where(F.expr(from_expr)).select("id").distinct()
    targets = vertices.where(F.expr(to_expr)).select("id").distinct()
    return G.fewest_hop_places(adj, starts, targets, max_hops, undirected)


def bfs_paths(vertices: DataFrame, edges: DataFrame, *search, **options) -> DataFrame:
    """The paths of :func:`bfs_places` as ``hops, path``, each path one text."""
    found = bfs_places(vertices, edges, *search, **options)
    return found.select("hops", G.path_text("places").alias("path")).distinct()


def path_details(places: DataFrame, vertices: DataFrame, edges: DataFrame, to_expr: str) -> DataFrame:
    """What lies on each path: the vertex rows of every place and the edge that leads to it.

    A place with several vertex rows gives a row for each; the last place takes
    only rows that match ``to_expr``. The first place has no edge.
    """
    steps = places.select(
        G.path_text("places").alias("path"), F.col("hops"), "places", F.posexplode("places").alias("step", "id")
    ).withColumn("src", F.when(F.col("step") > 0, F.get("places", F.col("step") - 1)))
    counts = edges.select("src", F.col("dst").alias("id"), *[F.col(c).alias(f"edge{c[1:]}") for c in YEAR_COLS])
    return (
        steps.join(vertices, "id")
        .where((F.col("step") < F.col("hops")) | F.expr(to_expr))
        .join(counts, ["src", "id"], "left")
        .select("path", "step", F.col("id").alias("name"), "type", *YEAR_COLS, *counts.columns[2:])
    )


def graph_exploration(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How Scala reaches the IDE Sublime Text without their direct edge, as fewest-hop paths.

    The paths and both rankings are written under ``output``, see :func:`explore`.
    """
    return explore(spark, folder, output or scratch_folder(spark, "exploration")).paths


@dataclass(frozen=True)
class Exploration:
    paths: DataFrame
    top_vertices: DataFrame
    bottom_edges: DataFrame


def explore(spark: SparkSession, folder: str, output: str) -> Exploration:
    """The exploration job: paths of the search and the vertex and edge rankings, written as Parquet.

    Each goes to the folder of its name under ``output``, which must not exist yet.
    """
    vertices = graph_vertices(node_file(spark, folder))
    edges = graph_edges(edge_file(spark, folder))
    reports = {
        "paths": bfs_paths(vertices, edges, EXPLORE_FROM, EXPLORE_TO, EXPLORE_INDIRECT, undirected=True),
        "top_vertices": top_vertices(spark, folder),
        "bottom_edges": bottom_edges(spark, folder),
    }
    for name, report in reports.items():
        report.write.parquet(f"{output}/{name}")
    return Exploration(**{n: spark.read.schema(r.schema).parquet(f"{output}/{n}") for n, r in reports.items()})


def graph_path_details(spark: SparkSession, folder: str) -> DataFrame:
    """Types and counts of the vertices and edges on each path that the exploration finds."""
    vertices = graph_vertices(node_file(spark, folder))
    edges = graph_edges(edge_file(spark, folder))
    places = bfs_places(vertices, edges, EXPLORE_FROM, EXPLORE_TO, EXPLORE_INDIRECT, undirected=True)
    return path_details(places, vertices, edges, EXPLORE_TO)


def weighted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Both directions of every pair of the edge file with its total co-occurrence, if positive, as ``weight``."""
    edges = symmetrize_edges(spark, folder).select("src", "dst", period_total(YEAR_COLS).alias("weight"))
    return edges.where("weight > 0")


def item_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """The most central items: PageRank of the item graph, weighted by total co-occurrence."""
    return G.pagerank(weighted_edges(spark, folder)).withColumnRenamed("id", "name")


def item_groups(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Items that mostly occur together: each item's group by weighted label propagation, and the group's size."""
    groups = label_groups(weighted_edges(spark, folder).where("src != dst"), rounds)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "group").select(F.col("id").alias("name"), F.col("group").alias("group_name"), "members")


def graph_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest links that still connect all items that the edge file connects, for drawing."""
    links = weighted_edges(spark, folder).where("src < dst")
    return strongest_links(links).withColumnRenamed("weight", "total")


def directed_bfs_paths(spark: SparkSession, folder: str) -> DataFrame:
    """As the exploration search, but hops follow each edge-file row's stored direction only."""
    vertices = graph_vertices(node_file(spark, folder))
    edges = S.parsed_edges(edge_file(spark, folder))
    return bfs_paths(vertices, edges, EXPLORE_FROM, EXPLORE_TO, EXPLORE_EDGES)


def shortest_path(
    spark: SparkSession, folder: str, source: str = "Scala", destination: str = "Sublime Text"
) -> DataFrame:
    """One unweighted shortest path, direction ignored, as ``step, place, cost`` rows."""
    adj = G.adjacency(S.parsed_edges(edge_file(spark, folder)), directed=False)
    return G.shortest_path_steps(adj, source, destination, undirected=True)


def weighted_shortest_path(
    spark: SparkSession,
    folder: str,
    source: str = "Scala",
    destination: str = "Sublime Text",
    scale: float = DISTANCE_SCALE,
) -> DataFrame:
    """Least-distance route; a hop costs ``scale`` over the pair's total co-occurrence."""
    wadj = G.total_weight(symmetrize_edges(spark, folder), YEAR_COLS, scale)
    if source == destination:
        return spark.createDataFrame([(0, source, 0.0)], "step int, place string, cost double")
    return G.weighted_shortest_path(wadj, source, destination)


def scored_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Batch edges scored against batch vertices (one per name, greatest type wins)."""
    nodes = S.latest_per_label(S.vertex_properties(node_file(spark, folder)))
    edges = S.accepted_edges(S.parsed_edges(edge_file(spark, folder)), nodes)
    return S.score_edges(edges, nodes)


def upserted_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored nodes of a folder with its vertex batch upserted by label."""
    batch = S.vertex_properties(node_file(spark, folder))
    return S.upsert_vertices(batch, read_table(spark, folder, "stored_nodes"))


def upsert_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored nodes with the vertex batch merged in by label."""
    return upserted_nodes(spark, folder)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Names that occur on more than one vertex-file row."""
    return S.duplicate_keys(node_file(spark, folder), "name", "rows")


def edge_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Batch edges whose endpoints are both nodes, with the endpoints' kind and total."""
    nodes = upserted_nodes(spark, folder)
    return S.edge_endpoints(S.parsed_edges(edge_file(spark, folder)), nodes)


def edge_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batch edge rows a store load refuses, with the reason."""
    return S.edge_quarantine(edge_file(spark, folder), upserted_nodes(spark, folder))


@dataclass(frozen=True)
class StoreLoad:
    snapshot: snapshots.Snapshot
    quarantine: DataFrame


@dataclass(frozen=True)
class LoadResult:
    nodes: DataFrame
    edges: DataFrame
    quarantine: DataFrame


def load_batch(
    node_batch: DataFrame,
    edge_batch: DataFrame,
    stored_nodes: DataFrame,
    stored_edges: DataFrame,
    by_key: bool = False,
) -> LoadResult:
    """The new graph after loading a vertex and edge batch into a stored graph.

    Vertices upsert by label; batch edges are scored against the new nodes and
    merged as a set (identical edges are not added twice), or by their
    endpoints with ``by_key=True``. Refused edge rows come back with a reason.
    """
    nodes = S.upsert_vertices(S.vertex_properties(node_batch), stored_nodes)
    return LoadResult(nodes, *load_edges(edge_batch, nodes, stored_edges, by_key))


def load_edges(
    edge_batch: DataFrame, nodes: DataFrame, stored_edges: DataFrame, by_key: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The stored edges with a batch merged in, and the batch rows refused, with the reason."""
    scored = S.score_edges(S.accepted_edges(S.parsed_edges(edge_batch), nodes), nodes)
    merge = S.merge_edges_by_key if by_key else S.merge_edges
    return merge(stored_edges, scored), S.edge_quarantine(edge_batch, nodes)


def store_load(
    spark: SparkSession, folder: str, store_root: str, by_key: bool = False
) -> StoreLoad:
    """Load a folder's vertex and edge files into the store; see :func:`load_into_store`.

    A store without a snapshot begins as the folder's ``stored_nodes`` and ``stored_edges``.
    """
    current = snapshots.latest_snapshot(spark, store_root)
    return load_into_store(
        spark,
        store_root,
        node_file(spark, folder),
        edge_file(spark, folder),
        current.nodes(spark) if current else read_table(spark, folder, "stored_nodes"),
        current.edges(spark) if current else read_table(spark, folder, "stored_edges"),
        by_key,
    )


def load_into_store(
    spark: SparkSession,
    store_root: str,
    node_batch: DataFrame,
    edge_batch: DataFrame,
    stored_nodes: DataFrame,
    stored_edges: DataFrame,
    by_key: bool = False,
) -> StoreLoad:
    """Upsert a batch into the stored graph and publish a new snapshot.

    Refuses the load if the upserted labels are not unique. Refused edge rows
    are written next to the snapshot with their reason. Nodes are written first
    and read back for everything that follows. The snapshot becomes visible only
    after all is written, so a stopped load leaves the previous one current.
    """
    snap = snapshots.new_snapshot_path(store_root)
    snapshots.write_table(S.upsert_vertices(S.vertex_properties(node_batch), stored_nodes), snap, "nodes")
    nodes = snap.nodes(spark)
    S.require_unique(nodes, "label")
    edges, refused = load_edges(edge_batch, nodes, stored_edges, by_key)
    snapshots.write_table(edges, snap, "edges")
    snapshots.write_table(refused, snap, "quarantine")
    snapshots.publish(spark, store_root, snap)
    return StoreLoad(snap, snap_quarantine(spark, snap))


def snap_quarantine(spark: SparkSession, snap: snapshots.Snapshot) -> DataFrame:
    """Edge rows a snapshot's load refused, with their reason."""
    return spark.read.parquet(f"{snap.path}/quarantine")


def graph_store_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Whole store job; returns the edges of the newly published snapshot."""
    root = store_root or scratch_folder(spark, "graph-store")
    return store_load(spark, folder, root).snapshot.edges(spark)


def repeated_store_loads(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the batch files, then the survey's own graph, into one store; returns its edges."""
    root = store_root or scratch_folder(spark, "graph-store-repeated")
    first = store_load(spark, folder, root).snapshot
    text = [F.col(c).cast("string").alias(c) for c in YEAR_COLS]
    return load_into_store(
        spark,
        root,
        survey.vertex_table(spark, folder).select("name", "type", *text),
        survey.edge_table(spark, folder).select("src", "dst", *text),
        first.nodes(spark),
        first.edges(spark),
    ).snapshot.edges(spark)


def merge_edges_by_key(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Store load that replaces relationships by their endpoints; returns the new edges."""
    root = store_root or scratch_folder(spark, "graph-store-by-key")
    return store_load(spark, folder, root, by_key=True).snapshot.edges(spark)


def parallel_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs holding several relationships, with their closeness range."""
    return S.parallel_edges(read_table(spark, folder, "stored_edges"))


def stored_graph_cleanup(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Clean the stored graph of a folder and publish it as a new snapshot; returns its edges.

    See :func:`clean_store`.
    """
    nodes, edges = (read_table(spark, folder, f"stored_{name}") for name in ("nodes", "edges"))
    return clean_store(spark, store_root or scratch_folder(spark, "graph-store-clean"), nodes, edges).edges(spark)


def clean_store(spark: SparkSession, store_root: str, nodes: DataFrame, edges: DataFrame) -> snapshots.Snapshot:
    """Merge parallel edges, remove edges without nodes and score the rest by the nodes' current counts.

    The snapshot's edges have one more column, ``merged``: how many stored edges
    each stands for. The edges removed for a missing node are written next to
    them as ``removed``. All is written before the snapshot becomes visible.
    """
    snap = snapshots.new_snapshot_path(store_root)
    snapshots.write_table(nodes, snap, "nodes")
    written = snap.nodes(spark)
    valid, removed = S.split_by_endpoints(edges, written)
    snapshots.write_table(removed, snap, "removed")
    snapshots.write_table(S.merge_parallel_edges(valid, written), snap, "edges")
    snapshots.publish(spark, store_root, snap)
    return snap


def graph_csv_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the vertex and edge files as header CSV folders and read the edges back by name.

    The vertex folder is read back by position under the declared schema
    (``id, type`` and three counts) and must hold as many rows as were written.
    """
    out = output or scratch_folder(spark, "graph-csv")
    nodes = node_file(spark, folder)
    files.write_csv(nodes, f"{out}/vertices")
    files.write_csv(edge_file(spark, folder), f"{out}/edges")
    written, read_back = nodes.count(), read_vertex_csv(spark, f"{out}/vertices").count()
    if written != read_back:
        raise RuntimeError(f"vertex CSV round trip lost rows: wrote {written}, read {read_back}")
    return files.read_csv_columns(spark, f"{out}/edges", ["src", "dst", *YEAR_COLS])


def read_vertex_csv(spark: SparkSession, path: str) -> DataFrame:
    """A vertex CSV folder read by position under the declared schema (bad counts give null)."""
    typed = files.read_csv(spark, path, "id string, type string, y2017 string, y2018 string, y2019 string")
    return S.parse_counts(typed, ["id", "type"])
