"""Item groups, backbones and store cleaning against plain versions on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from basketgraph.operators import groups as groups_module
from basketgraph.operators.groups import label_groups, strongest_links
from basketgraph.plans import graph_files, graph_sql
from basketgraph.sources import snapshots
from tests.compare import assert_same_rows


def random_links(seed: int, n: int, m: int, top: int) -> list[tuple[str, str, int]]:
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(n), 2))) for _ in range(m)}
    return [(f"v{a:02}", f"v{b:02}", rng.randint(1, top)) for a, b in sorted(pairs)]


def plain_groups(links, rounds):
    near = defaultdict(list)
    for a, b, w in links:
        near[a].append((b, w))
        near[b].append((a, w))
    group = {v: v for v in near}
    for _ in range(rounds):
        following = {}
        for v, edges in near.items():
            pull = defaultdict(int)
            for u, w in edges:
                pull[group[u]] += w
            following[v] = min(pull, key=lambda g: (-pull[g], g))
        group = following
    return group


def plain_backbone(links):
    root = {v: v for a, b, _ in links for v in (a, b)}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    kept = []
    for a, b, w in sorted(links, key=lambda link: (-link[2], link[0], link[1])):
        if find(a) != find(b):
            root[find(a)] = find(b)
            kept.append((a, b, w))
    return kept


@pytest.mark.parametrize("seed,n,m,top", [(1, 40, 35, 3), (2, 40, 200, 2), (3, 60, 300, 1000)])
def test_backbone_matches_plain_version(spark, seed, n, m, top):
    links = random_links(seed, n, m, top)
    got = strongest_links(spark.createDataFrame(links, "src string, dst string, weight long"))
    assert_same_rows(got.collect(), plain_backbone(links))


def test_backbone_of_a_chain(spark):
    links = [(f"v{i:02}", f"v{i + 1:02}", i + 1) for i in range(40)]
    got = strongest_links(spark.createDataFrame(links, "src string, dst string, weight long"))
    assert_same_rows(got.collect(), links)


def test_no_edges(spark):
    none = spark.createDataFrame([], "src string, dst string, weight long")
    assert strongest_links(none).collect() == []
    assert groups_module.label_groups(none, 2).collect() == []


def test_jobs_match_plain_versions(spark, sf_dir, duck):
    rows = duck.execute(f"SELECT src, dst, y2017 + y2018 + y2019 FROM ({graph_sql.SYMMETRIZE_EDGES_SQL})").fetchall()
    links = [(a, b, w) for a, b, w in rows if a < b and w is not None and w > 0]
    assert_same_rows(graph_files.graph_backbone(spark, sf_dir).collect(), plain_backbone(links))
    groups = plain_groups(links, 10)
    sizes = defaultdict(int)
    for group in groups.values():
        sizes[group] += 1
    want = [(v, g, sizes[g]) for v, g in groups.items()]
    assert_same_rows(graph_files.item_groups(spark, sf_dir).collect(), want)


def test_cleanup_matches_sql_and_repeats(spark, sf_dir, duck, tmp_folder):
    first = graph_files.stored_graph_cleanup(spark, sf_dir, tmp_folder)
    rows = first.collect()
    assert_same_rows(rows, duck.execute(graph_sql.STORED_GRAPH_CLEANUP_SQL).fetchall())
    snap = snapshots.latest_snapshot(spark, tmp_folder)
    stored = duck.execute("SELECT count(*) FROM stored_edges").fetchall()[0][0]
    assert spark.read.parquet(f"{snap.path}/removed").count() + sum(r["merged"] for r in rows) == stored
    again = graph_files.clean_store(spark, tmp_folder, snap.nodes(spark), snap.edges(spark)).edges(spark)
    assert_same_rows(again.collect(), [(*r[:-1], 1) for r in rows])


def test_cleanup_of_small_store(spark, tmp_folder):
    nodes = spark.createDataFrame(
        [("a", "ide", 1, 2, 0, None), ("b", "ide", 4, 4, 4, 8)],
        "label string, kind string, year2017 long, year2018 long, year2019 long, total long",
    )
    counts = "src string, dst string, year2017 long, year2018 long, year2019 long"
    scores = "closeness2017 double, closeness2018 double, closeness2019 double, closeness double"
    edges = [
        ("a", "b", 1, 0, 2), ("a", "b", 1, 1, 0), ("b", "a", 2, 0, 0), ("b", "b", 1, 1, 1), ("a", "c", 9, 9, 9), ("A", "b", 9, 9, 9)
    ]
    stored = spark.createDataFrame([(*e, 0.0, 0.0, 0.0, 0.0) for e in edges], f"{counts}, {scores}")
    got = graph_files.clean_store(spark, tmp_folder, nodes, stored).edges(spark)
    want = [
        ("a", "b", 1, 1, 0, 1.0, 0.5, 0.0, 0.25, 2),
        # The total of "a" is not known, so it cannot be the divisor.
        ("b", "a", 2, 0, 0, 2.0, 0.0, 0.0, None, 1),
        ("b", "b", 1, 1, 1, 0.25, 0.25, 0.25, 0.375, 1),
    ]
    assert_same_rows(got.collect(), want)
