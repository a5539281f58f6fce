"""Hard negatives against a plain search, and how much of a tree a search reads."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketgraph.llm import hard_negatives as module
from basketgraph.llm import parts
from basketgraph.llm.hard_negatives import PackedTree, hard_negatives, search
from basketgraph.llm.vectors import Best


def plain(anchors, rows, positives=5, negatives=3, least=50, most=95):
    """Every anchor against every row."""

    def usable(table):
        return [
            (i, label, v)
            for i, label, v in table
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
        ]

    rows, found = usable(rows), []
    for own, label, vector in {(i, label, tuple(v)) for i, label, v in usable(anchors)}:
        scored = [
            (-int(sum(a * b for a, b in zip(vector, v))), i, other)
            for i, other, v in rows
            if i != own and len(v) == len(vector)
        ]
        for match, name, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            fit = [s for s in scored if s[2] != label and -least * match <= -100 * s[0] <= -most * match]
            for rank, (score, i, _) in enumerate(sorted(fit)[:negatives], 1):
                found.append((own, name, rank, i, -match, -score))
    return sorted(found)


def made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    middles = [[rng.randrange(-90, 200) for _ in range(6)] for _ in range(7)]
    rows = []
    for i in range(n):
        kind = rng.randrange(7)
        rows.append((i, kind // 2, [float(m + rng.randrange(-40, 40)) for m in middles[kind]]))
    rows += [(n + i, i % 2, rows[0][2]) for i in range(n // 3)]  # copies of one vector, so scores tie
    odd = [(None, 1, [1.0] * 6), (-1, None, [1.0] * 6), (-2, 1, None), (-3, 1, []), (-4, 1, [None] * 6)]
    odd += [(-5, 1, [math.nan] * 6), (-6, 1, [math.inf] * 6), (-7, 1, [90.0] * 3), (-8, 2, [80.0] * 3), (-9, 1, [99.0] * 3)]
    return rows + odd + rows[:1] * 2


@pytest.mark.parametrize("n", [0, 9, 600])
def test_same_as_a_plain_search(spark, monkeypatch, n):
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    rows = made_up(n) if n else []
    table = spark.createDataFrame(rows, "vec int, kind int, v array<double>").withColumn("label", F.lit("x"))
    asked = [r for r in rows if r[0] is not None and r[0] % 11 in (0, 2)]
    anchors = spark.createDataFrame(asked, "vec int, kind int, v array<double>")
    got = sorted(tuple(r) for r in hard_negatives(anchors, table).collect())
    assert got == plain(asked, rows)
    assert bool(got) == (n > 0)


def test_boxes_spare_most_leaves_of_rows_that_lie_in_groups():
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 100, (40, 8))
    vectors = np.floor(middles[rng.integers(0, 40, 4000)] + rng.normal(0, 5, (4000, 8)))
    tree = PackedTree(np.arange(4000), np.zeros(4000, int), vectors)
    assert sorted(tree.ids) == list(range(4000)) and tree.size.max() <= module.LEAF
    read = 0
    for anchor in vectors[:50]:
        scores = tree.vectors @ anchor
        top = np.sort(scores)[-1]
        least, most = np.array([0.5 * top, 0.2 * top]), np.array([0.9 * top, 0.21 * top])
        best = Best(least, most, 3)
        low, high = tree.bounds(anchor[None])
        read += search(tree, anchor, low[0], high[0], np.ones(4000, bool), best)
        for i in range(2):
            fit = np.flatnonzero((scores >= least[i]) & (scores <= most[i]))
            expected = fit[np.lexsort((tree.ids[fit], -scores[fit]))][:3]
            assert best.ids[i].tolist() == tree.ids[expected].tolist()
    assert read < 0.5 * 50 * len(tree.start)
