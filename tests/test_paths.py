"""Graph searches against hand-made graphs and a plain Python search."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from basketgraph.plans import graph_files, orders

EDGES = [("A", "B"), ("A", "C"), ("A", "D"), ("B", "D"), ("C", "D"), ("D", "E"), ("E", "E")]


def paths(df):
    return sorted(r.path for r in df.collect())


def python_all_shortest(adj, start, targets, max_hops=None):
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    reached = [t for t in targets if t in dist]
    if not reached:
        return []
    depth = min(dist[t] for t in reached)
    if max_hops is not None and depth > max_hops:
        return []
    out = []

    def walk(path):
        u = path[-1]
        if len(path) - 1 == depth:
            if u in targets:
                out.append(" -> ".join(path))
            return
        for v in adj[u]:
            if dist.get(v) == len(path):
                walk(path + [v])

    walk([start])
    return sorted(set(out))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_paths_agree_with_python_search(spark, seed):
    rnd = random.Random(seed)
    names = [f"v{i:02d}" for i in range(25)]
    pairs = {(rnd.choice(names), rnd.choice(names)) for _ in range(45)}
    adj = defaultdict(set)
    for s, d in pairs:
        adj[s].add(d)
    vertices = spark.createDataFrame([(n, "t") for n in names], "id string, type string")
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string")
    targets = set(rnd.sample(names, 2))
    want = python_all_shortest(adj, "v00", targets)
    got = graph_files.bfs_paths(vertices, edges, "id = 'v00'", f"id in {tuple(sorted(targets))}")
    assert paths(got) == want


def test_reach_levels_sum_to_component(spark, sf_dir):
    levels = graph_files.bfs_reach_levels(spark, sf_dir).orderBy("level").collect()
    assert levels[0].level == 0 and levels[0].new_vertices == 1
    sym = graph_files.symmetrize_edges(spark, sf_dir).select("src", "dst").collect()
    adj = defaultdict(set)
    for r in sym:
        adj[r.src].add(r.dst)
    seen, q = {"Scala"}, deque(["Scala"])
    while q:
        for v in adj[q.popleft()]:
            if v not in seen:
                seen.add(v)
                q.append(v)
    assert sum(r.new_vertices for r in levels) == len(seen)


def test_exploration_matches_python_search(spark, sf_dir):
    vertices = graph_files.graph_vertices(graph_files.node_file(spark, sf_dir)).collect()
    ids = {r.id for r in vertices}
    targets = {r.id for r in vertices if r.id == "Sublime Text" and r.type == "ide"}
    adj = defaultdict(set)
    for r in graph_files.symmetrize_edges(spark, sf_dir).collect():
        if r.src in ids and r.dst in ids and {r.src, r.dst} != {"Scala", "Sublime Text"}:
            adj[r.src].add(r.dst)
    want = python_all_shortest(adj, "Scala", targets, 10)
    assert paths(graph_files.graph_exploration(spark, sf_dir)) == want
    assert want


def test_directed_paths_match_python_search(spark, sf_dir):
    vertices = graph_files.graph_vertices(graph_files.node_file(spark, sf_dir)).collect()
    ids = {r.id for r in vertices}
    adj = defaultdict(set)
    for r in graph_files.edge_file(spark, sf_dir).collect():
        if r.src in ids and r.dst in ids and (r.src, r.dst) != ("Scala", "Sublime Text"):
            adj[r.src].add(r.dst)
    want = python_all_shortest(adj, "Scala", {"Sublime Text"}, 10)
    assert paths(graph_files.directed_bfs_paths(spark, sf_dir)) == want


def test_weighted_path_is_least_cost(spark, sf_dir):
    sym = graph_files.symmetrize_edges(spark, sf_dir).collect()
    adj = defaultdict(list)
    for r in sym:
        if None not in (r.y2017, r.y2018, r.y2019) and r.y2017 + r.y2018 + r.y2019 > 0:
            adj[r.src].append((r.dst, 100000.0 / (r.y2017 + r.y2018 + r.y2019)))
    best = {"Scala": 0.0}
    heap = [(0.0, "Scala")]
    while heap:
        c, u = heapq.heappop(heap)
        if c > best.get(u, float("inf")):
            continue
        for v, w in adj[u]:
            if c + w < best.get(v, float("inf")):
                best[v] = c + w
                heapq.heappush(heap, (c + w, v))
    got = graph_files.weighted_shortest_path(spark, sf_dir).orderBy("step").collect()
    assert got[0].place == "Scala" and got[0].cost == 0.0
    assert got[-1].place == "Sublime Text"
    assert got[-1].cost == pytest.approx(best["Sublime Text"], rel=1e-9)
    weights = {(s, d): w for s in adj for d, w in adj[s]}
    for a, b in zip(got, got[1:]):
        assert b.cost == pytest.approx(a.cost + weights[(a.place, b.place)], rel=1e-9)


def test_part_graph_paths_match_python_search(spark, small_dir):
    items = orders.part_items(spark, small_dir)
    adj_rows = orders.part_adjacency(items).collect()
    adj = defaultdict(set)
    for r in adj_rows:
        adj[r.src].add(r.dst)
    verts = sorted({r.id for r in orders.part_vertices(items).collect()})
    src, dst = verts[0], verts[1]
    want = [p.replace(" -> ", ",") for p in python_all_shortest(
        {k: {str(x) for x in v} for k, v in ((str(k), v) for k, v in adj.items())}, str(src), {str(dst)}
    )]
    got = sorted(r.path for r in orders.part_shortest_paths(spark, small_dir).collect())
    assert got == sorted(want)
    steps = orders.part_path_steps(spark, small_dir).orderBy("step").collect()
    if want:
        assert steps[0].place == src and steps[-1].place == dst
        assert len(steps) - 1 == len(want[0].split(",")) - 1
        for a, b in zip(steps, steps[1:]):
            assert b.place in adj[a.place]


def test_part_levels_sum_to_component(spark, small_dir):
    levels = orders.part_graph_bfs_levels(spark, small_dir).collect()
    items = orders.part_items(spark, small_dir)
    adj = defaultdict(set)
    for r in orders.part_adjacency(items).collect():
        adj[r.src].add(r.dst)
    verts = {r.id for r in orders.part_vertices(items).collect()}
    start = 0 if 0 in verts else min(verts)
    seen, q = {start}, deque([start])
    while q:
        for v in adj[q.popleft()]:
            if v not in seen:
                seen.add(v)
                q.append(v)
    assert sum(r.new_vertices for r in levels) == len(seen)


def test_attribute_paths_avoid_the_direct_pair(spark, small_dir):
    got = orders.order_attribute_bfs(spark, small_dir).collect()
    assert got and all(r.hops >= 2 for r in got)
    assert all(r.path.startswith("Brand#1 -> ") and r.path.endswith(" -> Brand#2") for r in got)
    assert len({r.path for r in got}) == len(got)


def _weighted(spark, rows):
    both = rows + [(d, s, w) for s, d, w in rows]
    return spark.createDataFrame(both, "src string, dst string, weight double")


def python_best_simple_path(adj, source, target):
    """Least (cost, hops, names) over every simple path, by enumeration."""
    best = None

    def walk(path, cost):
        nonlocal best
        u = path[-1]
        if u == target:
            key = (cost, len(path), path)
            if best is None or key < best:
                best = key
            return
        for v, w in adj[u]:
            if v not in path:
                walk(path + [v], cost + w)

    walk([source], 0.0)
    return best


def test_order_pairs_join_one_exchange_that_can_be_split(spark):
    rows = [(1, 1995, i) for i in range(40)] + [(2, 1996, 3), (2, 1996, 7), (3, 1997, 5)]
    items = spark.createDataFrame(rows, "order long, year int, item long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = orders.basket_pairs(items)
        got = sorted(tuple(r) for r in pairs.collect())
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == sorted([(1, 1995, a, b) for a in range(40) for b in range(a + 1, 40)] + [(2, 1996, 3, 7)])
    final = plan.split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("ENSURE_REQUIREMENTS") >= 1


def test_more_items_make_more_pair_tasks_and_a_large_order_is_split(spark, monkeypatch):
    monkeypatch.setattr(orders, "ITEMS_PER_TASK", 50, raising=False)
    rows = [(1, 1995, i) for i in range(400)] + [(o, 1996, i) for o in range(2, 402) for i in (3, 7)]
    items = spark.createDataFrame(rows, "order long, year int, item long").repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    context, partitions = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")

    def most_tasks(group, held):
        for key, value in held.items():
            spark.conf.set(key, value)
        context.setJobGroup(group, "")
        try:
            got = {tuple(r) for r in orders.pair_table(items).collect()}
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
            for key in held:
                spark.conf.unset(key)
        assert got == {(a, b, 1, 400 * ((a, b) == (3, 7)), 0, 1 + 400 * ((a, b) == (3, 7))) for a in range(400) for b in range(a + 1, 400)}
        tracker = context.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    whole = {**settings, "spark.sql.adaptive.skewJoin.enabled": "false"}
    assert most_tasks("pairs, whole orders", whole) == 25
    assert most_tasks("pairs, split orders", settings) > 25
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_more_line_items_make_more_tasks(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 4, raising=False)
    tables = {
        "orders": "select id o_orderkey, timestamp_ntz'1996-05-01 00:00:00' o_orderdate from range(20)",
        "lineitem": "select id div 2 l_orderkey, id % 3 l_partkey from range(40)",
        "part": "select id p_partkey, 'b' p_brand, 't' p_type, concat('n', id) p_name from range(3)",
    }
    for name, rows in tables.items():
        spark.sql(rows).write.parquet(f"{tmp_folder}/{name}.parquet")
    assert orders.attribute_items(spark, tmp_folder).rdd.getNumPartitions() == 11
    got = {tuple(r) for r in orders.order_attribute_vertices(spark, tmp_folder).collect()}
    holding = [len({i // 2 for i in range(40) if i % 3 == part}) for part in range(3)]
    assert got == {(v, 0, n, 0, n) for v, n in [("b", 20), ("t", 20), *((f"n{p}", n) for p, n in enumerate(holding))]}


def stages_by_tasks(spark, group, job):
    """What ``job`` returns, and how many of the stages it ran had each number of tasks."""
    context = spark.sparkContext
    context.setJobGroup(group, "")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = job()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    return got, Counter(info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks)


def test_more_pairs_make_more_tasks_that_score_them(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(orders, "PAIRS_PER_TASK", 40, raising=False)
    tables = {
        "orders": "select id o_orderkey, timestamp_ntz'1996-05-01 00:00:00' o_orderdate from range(300)",
        "lineitem": "select id l_orderkey, id l_partkey from range(300)",
        "part": "select id p_partkey, 'b' p_brand, 't' p_type, concat('n', id) p_name from range(300)",
    }
    for name, rows in tables.items():
        spark.sql(rows).write.parquet(f"{tmp_folder}/{name}.parquet")
    got, stages = stages_by_tasks(spark, "scores", lambda: orders.order_attribute_graph(spark, tmp_folder).collect())
    names = [f"n{i}" for i in range(300)]
    assert {tuple(r) for r in got} == {("b", "t", 0, 300, 0, 300, 1.0)} | {
        (*sorted([v, n]), 0, 1, 0, 1, 1.0) for v in ("b", "t") for n in names
    }
    assert stages[601 // 40 + 1] >= 2, stages


def test_more_pairs_make_more_tasks_that_search_them(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(orders, "PAIRS_PER_TASK", 40, raising=False)
    tables = {
        "orders": "select id o_orderkey, timestamp_ntz'1996-05-01 00:00:00' o_orderdate from range(300)",
        "lineitem": "select id l_orderkey, id l_partkey from range(300)",
        "part": "select id p_partkey, concat('Brand#', 1 + id % 2) p_brand, 't' p_type, concat('n', id) p_name from range(300)",
    }
    for name, rows in tables.items():
        spark.sql(rows).write.parquet(f"{tmp_folder}/{name}.parquet")
    got, stages = stages_by_tasks(spark, "search", lambda: orders.order_attribute_bfs(spark, tmp_folder).collect())
    assert list(map(tuple, got)) == [(2, "Brand#1 -> t -> Brand#2")]
    assert stages[602 // 40 + 1] >= 2, stages


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_order_years_do_not_depend_on_the_time_zone(spark, tmp_folder, zone):
    rows = "select stack(4, 1L, '1994-12-31 23:59:59', 2L, '1995-01-01 00:00:00', 3L, '1997-12-31 23:59:59', 4L, '1998-01-01 00:00:00')"
    table = spark.sql(rows).toDF("o_orderkey", "at").selectExpr("o_orderkey", "cast(at as timestamp_ntz) o_orderdate")
    table.write.parquet(f"{tmp_folder}/orders.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert sorted(map(tuple, orders.dated_orders(spark, tmp_folder).collect())) == [(2, 1995), (3, 1997)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_searches_of_an_empty_part_graph_give_no_rows(spark, small_dir, tmp_folder):
    for name in ("orders", "lineitem"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").where("false").write.parquet(f"{tmp_folder}/{name}.parquet")
    for search in (orders.part_graph_bfs_levels, orders.part_shortest_paths, orders.part_path_steps):
        assert search(spark, tmp_folder).collect() == []


def solved_pagerank(edges):
    """The exact scores, by solving the linear equations."""
    names = sorted({s for s, _, _ in edges})
    at = {v: i for i, v in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for s, d, w in edges:
        weight[at[d], at[s]] = w
    flow = weight / weight.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))
