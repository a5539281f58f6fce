"""How the threshold search ends, and queries that share an id."""

from __future__ import annotations

import numpy as np

from basketgraph.llm import parts
from basketgraph.llm.topk import SortedLists, top_inner_products
from basketgraph.llm.vectors import Best


def everything() -> tuple[np.ndarray, np.ndarray]:
    return np.array([-np.inf]), np.array([np.inf])


def test_the_bound_ends_searches_among_vectors_with_few_large_components():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.pareto(1.5, (5000, 20)) * 10) * (rng.random((5000, 20)) < 0.2)
    lists = SortedLists(np.arange(5000), vectors)
    ended = 0
    for own in range(0, 5000, 50):
        best = Best(*everything(), 5)
        scored = lists.search(vectors[own], own, best)
        ended += scored < 2500
        scores = vectors @ vectors[own]
        scores[own] = -1
        expected = np.lexsort((np.arange(5000), -scores))[:5]
        assert best.ids[0].tolist() == expected.tolist() and best.scores[0].tolist() == scores[expected].tolist()
    assert ended > 80


def test_a_search_reads_on_while_the_bound_equals_the_last_score():
    # All score alike, so the smallest ids win, and they stand at the far end of the lists.
    lists = SortedLists(np.arange(100)[::-1].copy(), np.ones((100, 3)))
    for query in ([1.0, 1.0, 1.0], [-1.0, 2.0, 0.0], [0.0, 0.0, 0.0]):
        best = Best(*everything(), 3)
        lists.search(np.array(query), 1, best)
        assert best.ids[0].tolist() == [0, 2, 3]


def test_queries_are_ranked_apart_also_if_they_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 150)
    table = spark.createDataFrame([(i, [i, 1]) for i in range(1, 7)], "vec_id int, v array<int>")
    asked = spark.createDataFrame([(1, [1, 0]), (1, [-1, 0]), (1, [1, 0]), (9, [0, 2])], "id int, v array<int>")
    got = sorted(tuple(r) for r in top_inner_products(asked, table, 2).collect())
    assert got == [(1, 1, 2, -2), (1, 1, 6, 6), (1, 2, 3, -3), (1, 2, 5, 5), (9, 1, 1, 2), (9, 2, 2, 2)]
