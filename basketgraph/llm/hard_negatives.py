"""Mine hard negatives: rows of another label that score almost as high as a true match.

The rows are packed into R-trees by sort-tile-recursive: they are ordered by label
and dealt into slabs by one component, each slab is sorted by another, and cut into
cells. Inside a cell, further components tile the rows down to leaves. The
smallest and largest component of a leaf in every dimension bound its inner
products with an anchor from both sides.

An anchor takes the leaves of a tree from the highest upper bound down. A leaf is
passed over if its bounds miss every score window that is still open, and the
search ends when no leaf left can reach the worst score that still counts. It is
used twice: for the best rows of the anchor's own label, then for the rows of
other labels in the window below each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketgraph.llm.parts import for_each_part
from basketgraph.llm.tables import saved
from basketgraph.llm.vectors import Best, finite, matrix, whole

#: Rows of a tree, and of a leaf at most.
CELL, LEAF = 4096, 32
#: A tree takes in the next label only while it has fewer rows than this.
FEW = 512


class PackedTree:
    """Rows of one tree in the order of their leaves, with the bounding box of each leaf."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        n, dims = vectors.shape
        levels = max(0, int(np.ceil(np.log2(n / LEAF))))
        widest = np.argsort(-vectors.var(axis=0), kind="stable")
        order, tile = np.arange(n), np.zeros(n, np.int64)
        for level in range(levels):
            # Sort every tile by the next dimension and halve it.
            order = order[np.lexsort((vectors[order, widest[level % dims]], tile))]
            tile = np.arange(n) * (2 << level) // n
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.start = np.flatnonzero(np.diff(tile, prepend=-1))
        self.size = np.diff(self.start, append=n)
        self.low = np.minimum.reduceat(self.vectors, self.start)
        self.high = np.maximum.reduceat(self.vectors, self.start)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest inner product that each anchor can have in each leaf."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def search(tree: PackedTree, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, fits: np.ndarray, best: Best) -> int:
    """Offer ``best`` all rows of a tree that ``fits`` marks and that may belong there; count the leaves read.

    ``low`` and ``high`` are the anchor's bounds for the leaves. The queue is read
    in steps of growing width.
    """
    queue = np.argsort(-high, kind="stable")
    at, step, read = 0, 1, 0
    while at < len(queue) and high[queue[at]] >= best.least.min(initial=np.inf):
        leaves = queue[at : at + step]
        at, step = at + step, step * 2
        open_ = (high[leaves, None] >= best.least) & (low[leaves, None] <= best.most)
        leaves = leaves[open_.any(axis=1)]
        read += len(leaves)
        size = tree.size[leaves]
        rows = np.repeat(tree.start[leaves] - np.cumsum(size) + size, size) + np.arange(size.sum())
        rows = rows[fits[rows]]
        best.offer(tree.ids[rows], tree.vectors[rows] @ anchor)
    return read


def _cells(table: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut sorted rows into those of one tree: ids, labels and vectors of one length."""
    length, label = (table.column(i).to_numpy() for i in (2, 1))
    changes = np.flatnonzero((np.diff(length) != 0) | (np.diff(label) != 0)) + 1
    start = 0
    for end in [*changes.tolist(), len(table)]:
        if end < len(table) and end - start < FEW and length[end] == length[start]:
            continue
        for at in range(start, end, CELL):
            part = table.slice(at, min(CELL, end - at))
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(3))
        start = end


def _searched(rows: DataFrame, sent: Broadcast, same: bool, k: int) -> DataFrame:
    """Search every tree of ``rows`` for the anchors in ``sent``, in the rows of their own label or of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        name, own, label, length = (asked.column(c).to_numpy() for c in ("anchor", "id", "label", "length"))
        windows = [[np.array(w.as_py(), float) for w in asked.column(c)] for c in ("least", "most")]
        best = [Best(least, most, k) for least, most in zip(*windows)]
        vectors = {n: matrix(asked.filter(pa.array(length == n)).column("vector")) for n in np.unique(length)}
        for batch in batches:
            for ids, labels, cell in _cells(batch):
                anchors = np.flatnonzero(length == cell.shape[1])
                if not len(anchors):
                    continue
                if same:
                    here = np.isin(label[anchors], labels)
                else:
                    here = (label[anchors] != labels.min()) | (label[anchors] != labels.max())
                asking, anchors = vectors[cell.shape[1]][here], anchors[here]
                tree = PackedTree(ids, labels, cell)
                low, high = tree.bounds(asking)
                for i, a in enumerate(anchors):
                    fits = ((tree.labels == label[a]) == same) & (tree.ids != own[a])
                    search(tree, asking[i], low[i], high[i], fits, best[a])
        for a, found in zip(name, best):
            for window, (ids, scores) in enumerate(zip(found.ids, found.scores)):
                if len(ids):
                    columns = np.full(len(ids), a), np.full(len(ids), window), ids, scores.astype(np.int64)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "window", "id", "score"])

    found = rows.mapInArrow(run, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def packed_rows(rows: DataFrame) -> DataFrame:
    """Order ``id``, ``label``, ``length`` and ``vector`` for the trees: the only time that the rows are shuffled."""
    rows = saved(rows, "labelled-vectors")
    slabs = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slabs = max(1, min(slabs, -(-rows.count() // CELL)))
    first, second = (F.get("vector", F.lit(i)) for i in (0, 1))
    # The id spreads copies of one vector over several slabs.
    dealt = rows.repartitionByRange(slabs, "length", "label", first, F.xxhash64("id"))
    return saved(dealt.sortWithinPartitions("length", "label", second), "packed-vectors")


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its best matches, the highest scores of other labels just below it.

    Both tables have an id, a label and a vector as their first three columns: two
    integers, and whole numbers. The score of a row is its inner product with the
    anchor; higher ones come first, then smaller ids. The positives of an anchor
    are its first rows of the same label, without rows of its own id. A row of
    another label is a negative of that positive if its score lies between
    ``least`` and ``most`` percent of the positive's. Fewer are returned where
    there are no more; a positive without any is left out.

    Rows take part if nothing in these columns is null and all components are
    finite; only vectors of equal length meet. Anchors that repeat are asked once,
    other rows that repeat are found repeatedly. Scores are exact below 2**53 / 100.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """

    def taken(table: DataFrame) -> DataFrame:
        name, label, vector = (F.col(f"`{c}`") for c in table.columns[:3])
        vector = vector.cast("array<double>")
        columns = [name.cast("long").alias("id"), label.cast("long").alias("label"), F.size(vector).alias("length")]
        table = table.select(*columns, vector.alias("vector"))
        return table.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))

    packed = packed_rows(taken(rows))
    asked = saved(taken(anchors).distinct().withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    width = asked.agg(F.max("length")).first()[0] or 0

    def ask(asked: DataFrame, same: bool, k: int) -> DataFrame:
        return for_each_part(asked, 8 * width + 100, lambda sent: _searched(packed, sent, same, k))

    every = F.array(F.lit(float("-inf"))).alias("least"), F.array(F.lit(float("inf"))).alias("most")
    matches = ask(asked.select("*", *every), True, positives)
    in_order = F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("matches")
    windows = matches.groupBy("anchor").agg(in_order).withColumns(
        {
            # Rounded inwards to whole scores.
            "least": F.transform("matches.score", lambda s: -F.floor(-s * least / 100).cast("double")),
            "most": F.transform("matches.score", lambda s: F.floor(s * most / 100).cast("double")),
        }
    )
    windows = saved(windows, "score-windows")
    found = ask(asked.join(windows.drop("matches"), "anchor"), False, negatives)
    named = asked.select("anchor", F.col("id").alias("anchor_id")).join(windows.select("anchor", "matches"), "anchor")
    positive = F.get("matches", F.col("window").cast("int"))
    return found.join(named, "anchor").select(
        "anchor_id",
        positive.id.alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive.score.alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(table: DataFrame, every: int = 50, scale: int = 256) -> DataFrame:
    """Hard negatives among rows of ``vec_id``, ``label`` and ``embedding``, for ids divisible by ``every``.

    Components are reduced to whole parts of 1 / ``scale``, which makes scores exact.
    """
    rows = table.select("vec_id", "label", whole(F.col("embedding"), scale).alias("vector"))
    return hard_negatives(rows.where(F.col("vec_id") % every == 0), rows)
