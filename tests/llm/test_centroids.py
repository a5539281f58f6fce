"""Clusters of vectors against plain Python, in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from basketgraph.llm import centroids
from basketgraph.llm.centroids import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, ids int"


def lloyd(rows: list[list[int]], starts: list[list[int]], rounds: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    def nearest() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(row, c)), k) for k, c in enumerate(centers)) for row in rows]

    centers = [list(c) for c in starts]
    for _ in range(rounds):
        own: list[list[list[int]]] = [[] for _ in centers]
        for row, (_, k) in zip(rows, nearest()):
            own[k].append(row)
        centers = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centers)]
    return nearest(), centers


def made_up(n: int, dims: int = 64) -> list[tuple]:
    rng = random.Random(n)
    middles = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.6) for m in rng.choice(middles)], "x", 1) for i in range(n)]
    rows += [(n + i, rows[i % 3][1], None, None) for i in range(n // 3)]  # copies of a few vectors
    odd = [None, [], [1.0] * (dims - 1), [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    return rows + [(10_000 + i, v, "x", 0) for i, v in enumerate(odd)]


@pytest.mark.parametrize("n", [0, 3, 400])
def test_embeddings_match_a_plain_version(spark, tmp_path, monkeypatch, n):
    monkeypatch.setattr(centroids, "ROWS", 50)
    table = spark.createDataFrame(made_up(n), SCHEMA)
    table.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = {
        r.vec_id: [math.floor(x * 1024) for x in r.embedding]
        for r in table.collect()
        if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    expected, centers = lloyd(list(kept.values()), [kept[i] for i in order[:8]], 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    total = [sum(d for d, j in expected if j == k) for k in range(8)]
    rows = {(i, k, d, total[k], sum(total), digests[k]) for i, (d, k) in zip(kept, expected)}
    got = [tuple(r) for r in embedding_clusters(spark, str(tmp_path)).collect()]
    assert len(got) == len(kept) and set(got) == rows


def test_clusters_without_vectors_stay_and_ties_go_to_the_smaller_number(spark):
    rows = [(1, [0, 0]), (1, [0, 0]), (None, [10, 0]), (3, [-3, 1]), (4, [1 << 40, 0])]
    starts = [(0, [0, 0]), (1, [0, 0]), (2, [9, 9])]
    vectors = spark.createDataFrame(rows, "name long, v array<long>").withColumn("piece", F.lit("x"))
    found, centers = cluster_vectors(vectors, spark.createDataFrame(starts, "c int, v array<long>"), rounds=1)
    largest = centroids.LARGEST
    expected, middle = lloyd([r[1] for r in rows[:4]] + [[largest, 0]], [c for _, c in starts], 1)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((r[0], k, d) for r, (d, k) in zip(rows, expected)), key=str
    )
    assert [r.value for r in centers.orderBy("cluster", "dim").collect()] == sum(middle, [])
