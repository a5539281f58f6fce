"""Cluster vectors around centroids by Lloyd's algorithm, with the dimensions dealt into shards.

The vectors are cut into pieces of rows and blocks of columns, and each shard, one
block of one piece, is written once and stays where it is. A round has two steps:

1. Every shard computes the squared distances of its columns to its slice of the
   centroids. The distances of a piece's blocks are added by key, and each vector
   takes the centroid with the smallest sum.
2. That choice goes back to the shards. Each adds up its columns per cluster, and
   the sums give the next slices.

Only distances and choices travel between tasks, never the vectors, and no task
needs whole centroids. All numbers are integers, so the result does not depend on
how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.llm.tables import saved
from basketgraph.llm.vectors import finite, matrix
from basketgraph.session import cut_lineage_counted, saved_in_buckets

#: Columns of a block.
WIDTH = 32
#: Distances that a piece of rows has at once, and rows that it has at most.
DISTANCES, ROWS = 1 << 18, 4096
#: Components beyond this count as this: squared distances over 500 dimensions then fit a long.
LARGEST = 1 << 26
#: Bytes of centroids that every task may be sent at once; larger ones are joined by block.
SENT = 64 << 20


def _shards(rows: DataFrame, size: int) -> DataFrame:
    """Cut ``id``, ``vector`` into pieces of ``size`` rows and blocks of columns, bucketed by both.

    The first block of a piece also has the ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        piece = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids, values = part.column(0), matrix(part.column(1)).astype(np.int32)
                blocks = [values[:, i : i + WIDTH].ravel() for i in range(0, values.shape[1], WIDTH)]
                owners = [ids.to_pylist()] + [None] * (len(blocks) - 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "piece": pa.array([piece] * len(blocks), pa.int64()),
                        "block": pa.array(range(len(blocks)), pa.int32()),
                        "ids": pa.array(owners, pa.list_(pa.int64())),
                        "part": pa.array(blocks, pa.list_(pa.int32())),
                    }
                )
                piece += 1

    cells = rows.mapInArrow(cut, "piece long, block int, ids array<long>, part array<int>")
    # Written first: the numbers of the pieces must not change if a task is run again.
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved_in_buckets(saved(cells, "vector-pieces"), "vector-shards", buckets, "piece", "block")


def _slices(centroids: DataFrame) -> DataFrame:
    """One row for each block of columns: the clusters, and their values one after the other."""
    value = F.struct("cluster", "dim", "value")
    packed = centroids.groupBy(F.expr(f"dim div {WIDTH}").cast("int").alias("block")).agg(
        F.array_sort(F.collect_list(value)).alias("values")
    )
    return packed.select(
        "block",
        F.array_sort(F.array_distinct("values.cluster")).alias("clusters"),
        F.col("values.value").alias("centers"),
    )


def _nearest(shards: DataFrame, slices: DataFrame) -> DataFrame:
    """For each piece, the cluster and squared distance of each of its rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, clusters, centers in zip(*(batch.column(i) for i in (1, 2, 3))):
                slices = centers.values.to_numpy().reshape(len(clusters), -1)
                rows = part.values.to_numpy().reshape(-1, slices.shape[1]).astype(np.int64)
                found.append(np.concatenate([np.square(rows - center).sum(axis=1) for center in slices]))
            columns = [batch.column(0), pa.array(found, pa.list_(pa.int64())), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "distances", "clusters"])

    def add(blocks: pa.Table) -> pa.Table:
        clusters = blocks.column("clusters")[0].values.to_numpy()
        distances = matrix(blocks.column("distances")).sum(axis=0).reshape(len(clusters), -1)
        best = distances.argmin(axis=0)
        nearest = [clusters[best]], [distances[best, np.arange(len(best))]]
        return pa.table({"piece": blocks.column("piece")[:1], "cluster": nearest[0], "distance": nearest[1]})

    joined = shards.join(slices, "block").select("piece", "part", "clusters", "centers")
    distances = joined.mapInArrow(partial, "piece long, distances array<long>, clusters array<int>")
    return distances.groupBy("piece").applyInArrow(add, "piece long, cluster array<int>, distance array<long>")


def _means(shards: DataFrame, nearest: DataFrame, blocks: int) -> DataFrame:
    """The mean of each dimension over each cluster that has rows, rounded down."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One total for each block, cluster and column, however many shards the task reads.
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, part, choice in zip(*(batch.column(i) for i in range(3))):
                choice = choice.values.to_numpy()
                rows = part.values.to_numpy().reshape(len(choice), -1)
                for cluster in np.unique(choice):
                    own = rows[choice == cluster]
                    total = np.append(own.sum(axis=0, dtype=np.int64), len(own))
                    key = block.as_py(), int(cluster)
                    totals[key] = totals[key] + total if key in totals else total
        for (block, cluster), total in totals.items():
            width = len(total) - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "cluster": pa.array([cluster] * width, pa.int32()),
                    "dim": pa.array(range(block * WIDTH, block * WIDTH + width), pa.int32()),
                    "total": total[:-1],
                    "n": [int(total[-1])] * width,
                }
            )

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    chosen = nearest.select("piece", every, "cluster")
    joined = shards.join(chosen, ["piece", "block"]).select("block", "part", "cluster")
    added = joined.mapInArrow(sums, "cluster int, dim int, total long, n long").groupBy("cluster", "dim")
    floor = F.expr("(total - pmod(total, n)) div n").alias("mean")
    return added.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).select("cluster", "dim", floor)


def cluster_vectors(vectors: DataFrame, starts: DataFrame, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Assign integer vectors to clusters by ``rounds`` rounds of Lloyd's algorithm from given ``starts``.

    ``vectors`` has an integer id and a vector as its first two columns, and
    ``starts`` a cluster number and a vector. All vectors have the same number of
    components, whole numbers and none null; components beyond 2**26 count as
    that. A round gives every vector to its nearest centroid by squared Euclidean
    distance, ties to the smaller number, and moves each centroid that has vectors
    to their mean, rounded down. Centroids without vectors stay. Rounds that would
    change nothing are left out. Rows are clustered one by one, also if they or
    their ids repeat or are null.

    Returns ``id``, ``cluster`` and ``distance`` for each row, as assigned after
    the last round, and the centroids as ``cluster``, ``dim`` and ``value``.
    """

    def dealt(table: DataFrame, key: str, kind: str) -> DataFrame:
        held = F.transform(F.col(f"`{table.columns[1]}`"), lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)))
        return table.select(F.col(f"`{table.columns[0]}`").cast(kind).alias(key), held.cast("array<long>").alias("vector"))

    first = dealt(starts, "cluster", "int").select("cluster", F.posexplode("vector").alias("dim", "value"))
    size = {"clusters": F.count_distinct("cluster"), "dims": F.max("dim") + 1}
    centroids = saved(first, "centroids")
    clusters, dims = centroids.agg(*[c.alias(k) for k, c in size.items()]).first()
    if not clusters:
        return saved(vectors.limit(0).selectExpr("0L id", "0 cluster", "0L distance"), "clusters"), centroids
    shards = _shards(dealt(vectors, "id", "long"), max(1, min(ROWS, DISTANCES // clusters)))

    def nearest() -> DataFrame:
        slices = _slices(centroids)
        return _nearest(shards, F.broadcast(slices) if 8 * clusters * dims <= SENT else slices)

    for _ in range(rounds):
        moved = centroids.join(_means(shards, nearest(), -(-dims // WIDTH)), ["cluster", "dim"], "left")
        value = F.coalesce("mean", "value")
        moved = moved.select("cluster", "dim", value.alias("value"), (value != F.col("value")).alias("new"))
        moved, now = cut_lineage_counted(moved, new=F.count_if("new"))
        centroids = moved.drop("new")
        if not now["new"]:
            break
    found = shards.where("block = 0").select("piece", "ids").join(nearest(), "piece")
    rows = found.select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("row"))
    return saved(rows.select(F.col("row.ids").alias("id"), "row.cluster", "row.distance"), "clusters"), centroids


def embedding_clusters(
    spark: SparkSession, folder: str, clusters: int = 8, dims: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster ``embeddings`` with ``dims`` finite components, in whole parts of 1 / ``scale``.

    The first centroids are the vectors whose ids have the smallest hashes, so the
    same table always gives the same clusters. The cluster, its spread and a digest
    of its centroid stand beside every vector.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    vector = F.col("embedding").cast("array<double>")
    held = F.transform(vector, lambda x: F.greatest(F.lit(-2.0**44), F.least(F.lit(2.0**44), x)))
    table = table.where((F.size(vector) == dims) & finite(vector)).select(
        "vec_id", F.transform(held, lambda x: F.floor(x * scale)).alias("vector")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = table.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).select("vector", order.alias("hash"))
    starts = starts.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("hash", F.lit("~")), "vector"))).alias("rows"))
    starts = starts.select(F.posexplode("rows").alias("cluster", "row")).select("cluster", "row.vector")

    rows, centroids = cluster_vectors(table, starts)
    spread = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("dim", "value"))), lambda x: x.value.cast("string"))
    digests = centroids.groupBy("cluster").agg(F.sha2(F.concat_ws(",", listed), 256).alias("centroid_sha256"))
    # One row for each cluster.
    about = spread.join(digests, "cluster").withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    )
    return rows.withColumnRenamed("id", "vec_id").join(about, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
