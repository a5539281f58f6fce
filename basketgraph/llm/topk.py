"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

For every dimension the candidates stand in a sorted list. A query walks down all
lists at once, from the end where its component makes the products high, and
scores each candidate when it first meets it. No candidate further down can score
more than the sum of the products at the current depth; when the k-th best score
is above that, the search stops.

Candidates are dealt into blocks of bounded size, whose lists are sorted once and
stored. Queries are sent to the blocks in parts of bounded size, and the best of
all blocks then compete. How soon a search stops depends on the vectors: early
where few components are large, late where all of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.llm.parts import for_each_part
from basketgraph.llm.tables import saved
from basketgraph.llm.vectors import Best, finite, matrix, whole

#: Rows of a block of candidates at most.
CANDIDATES = 8192
#: Depth of the first step down the lists; every further step goes WIDER times as deep.
FIRST_DEPTH, WIDER = 8, 4


class SortedLists:
    """Vectors with, for each dimension, their row numbers by rising component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray | None = None):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32) if lists is None else lists

    def search(self, query: np.ndarray, own: int, best: Best) -> int:
        """Offer ``best`` all rows that may belong there, but those with the id ``own``; count the rows scored."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        if not len(up) + len(down):
            up = np.arange(1)  # All products are zero, and any one list leads to every row.
        seen = self.ids == own
        depth, step, scored = 0, FIRST_DEPTH, 0
        while depth < n:
            after = min(n, depth + step)
            found = seen.copy()
            found[self.lists[up, n - after : n - depth]] = True
            found[self.lists[down, depth:after]] = True
            new = np.flatnonzero(found & ~seen)
            best.offer(self.ids[new], self.vectors[new] @ query)
            seen, depth, step, scored = found, after, step * WIDER, scored + len(new)
            if depth < n:
                high = self.vectors[self.lists[up, n - depth], up] @ query[up]
                if high + self.vectors[self.lists[down, depth - 1], down] @ query[down] < best.least[0]:
                    break
        return scored


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal ``id``, ``length`` and ``vector`` into blocks, each with the sorted list of every dimension."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(1).to_numpy()
            edges = np.flatnonzero(np.diff(length)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                for at in range(start, end, CANDIDATES):
                    part = batch.slice(at, min(CANDIDATES, end - at))
                    block = SortedLists(part.column(0).to_numpy(), matrix(part.column(2)))
                    stored = [a.tobytes() for a in (block.ids, block.vectors, block.lists)]
                    yield pa.RecordBatch.from_pydict(
                        {"length": pa.array([length[start]], pa.int32())}
                        | {c: pa.array([a], pa.binary()) for c, a in zip(("ids", "vectors", "lists"), stored)}
                    )

    rows = saved(rows, "candidates")
    deals = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deals = max(1, min(deals, -(-rows.count() // CANDIDATES)))
    dealt = rows.repartition(deals, F.xxhash64("id", "vector")).sortWithinPartitions("length")
    return saved(dealt.mapInArrow(sort, "length int, ids binary, vectors binary, lists binary"), "sorted-lists")


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both tables have an integer id and an array of numbers as their first two
    columns. A candidate with the query's own id is no match; ties go to the
    smaller id. Vectors that are null or empty, or hold null or non-finite
    components, take no part, and only vectors of equal length meet. Products are
    exact as long as their sums stay below 2**53; they are returned as integers,
    rounded down. Queries that repeat are asked once, different ones that share an
    id are ranked apart, and candidates that repeat are found repeatedly. Rows
    with a null id take no part.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """

    def taken(table: DataFrame) -> DataFrame:
        name, vector = (F.col(f"`{c}`") for c in table.columns[:2])
        vector = vector.cast("array<double>")
        rows = table.select(name.cast("long").alias("id"), F.size(vector).alias("length"), vector.alias("vector"))
        return rows.where(F.col("id").isNotNull() & finite(F.col("vector")))

    blocks = _blocks(taken(candidates))
    asked = saved(taken(queries).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    width = asked.agg(F.max("length")).first()[0] or 0

    def answer(sent: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = sent.value
            name, own, length = (asked.column(c).to_numpy() for c in ("query", "id", "length"))
            vectors = {n: matrix(asked.filter(pa.array(length == n)).column("vector")) for n in np.unique(length)}
            best = [Best(np.array([-np.inf]), np.array([np.inf]), k) for _ in name]
            for batch in batches:
                for n, *stored in zip(*(column.to_pylist() for column in batch.columns)):
                    ids, given, lists = map(np.frombuffer, stored, (np.int64, np.float64, np.int32))
                    block = SortedLists(ids, given.reshape(-1, n), lists.reshape(n, -1))
                    for i, query in zip(np.flatnonzero(length == n), vectors.get(n, ())):
                        block.search(query, own[i], best[i])
            for query, own_id, found in zip(name, own, best):
                ids, scores = found.ids[0], np.floor(found.scores[0]).astype(np.int64)
                columns = np.full(len(ids), query), np.full(len(ids), own_id), ids, scores
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "query_id", "vec_id", "score"])

        return blocks.mapInArrow(search, "query long, query_id long, vec_id long, score long")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = for_each_part(asked, 8 * width + 100, answer)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five best matches among ``embeddings`` for each vector whose id is divisible by ``every``.

    Components are reduced to whole 256ths first, which makes the scores exact.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vectors.select("vec_id", whole(F.col("embedding"), 256).alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % every == 0), vectors)
