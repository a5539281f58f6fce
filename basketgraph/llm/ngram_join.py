"""Join texts whose sets of word n-grams have a high Jaccard similarity.

Each text becomes a set of n-gram hashes. The hashes are dealt into groups, and
the number of hashes in each group makes the text a point. Two sets can share no
more than the sum of the smaller coordinate of each group, so an R-tree over the
points finds the pairs that may be similar, and their sets decide.

The R-tree is never built over the whole corpus. Two similar sets differ in few
n-grams; when a set is cut into more groups than that, one group is the same in
both. Texts therefore meet by the content of their first groups, an equi-join
that loses no pair. The most typical member of each such meeting, its hub, is
compared with the others first. That already links ordinary groups of copies, in
work that grows with their size. Only members which are still apart go into an
R-tree, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.components import components
from basketgraph.llm.tables import for_each_row, saved
from basketgraph.llm.words import LOWER, Words, mix, text_blocks
from basketgraph.operators.membership import may_have_key

#: Coordinates of a point: groups of n-gram hashes. The R-tree's own points add up FOLD of them in each.
GROUPS, FOLD = 512, 8
#: Members that one R-tree cell takes from each side.
CELL = 2048
#: Entries of an R-tree leaf.
LEAF = 32


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text in ascending order, and where each text's begin.

    A text of fewer words has one n-gram, all its words. A-Z count as a-z.
    """
    found = Words(LOWER[data], offsets)
    _, grams, counts = found.windows(found.hashes(), words, short=True)
    ends = np.concatenate(([0], np.cumsum(counts)))
    for a, b in zip(ends[:-1], ends[1:]):
        grams[a:b].sort()
    text = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _level_starts(percent: int) -> list[tuple[int, int, float]]:
    """Group counts by set size: bits of a group's number, smallest size, first larger size.

    A small set has a group for each n-gram. Others have 1.5 to 3 groups for
    every n-gram in which a similar set can differ.
    """
    levels, start, bits = [(16, 1, 72)], 72, 4
    while bits < 32:
        end = start
        while 1.5 * (end * (100 - percent) // percent + 1) <= 1 << bits:
            end += max(1, end // 1000)
        if end > start:
            levels.append((bits, start, end))
        start, bits = end, bits + 1
    return levels


def _segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return sums[first[1:]] - sums[first[:-1]]


def _keys(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, hashes of the content of its first groups; with the text's number.

    A set of n grams differs from a similar one in at most t = n (1 - s) / s
    grams, so of its first t + 1 groups that hold anything one is equal in both.
    A set takes the group counts of every smaller size that can be similar.
    """
    sizes = np.diff(first)
    differ = sizes * (100 - percent) // percent
    text = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [], []
    for bits, low, high in _level_starts(percent):
        own = (sizes >= low) & (-(-sizes * percent // 100) < high)
        if not own.any():
            continue
        part = own[text]
        held, by = grams[part], text[part]
        group = held >> np.uint64(64 - bits)
        new = np.ones(len(held), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (by[1:] != by[:-1])
        at = np.flatnonzero(new)
        content = _segment_sums(mix(held), np.append(at, len(held)))
        owner = by[at]
        place = np.arange(len(at)) - np.searchsorted(owner, owner)
        take = place <= differ[owner]
        keys.append(mix(content[take] + np.uint64(bits)))
        owners.append(owner[take])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, identity and keys of each text's set."""
    for rows, data, offsets in text_blocks(batches):
        grams, first = ngram_sets(data, offsets, words)
        keys, owners = _keys(grams, first, percent)
        lists = np.searchsorted(owners, np.arange(len(rows) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0),
                pa.array(np.diff(first)),
                _signed(_segment_sums(mix(grams), first)),
                _signed(_segment_sums(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)),
                pa.ListArray.from_arrays(pa.array(lists), _signed(keys)),
            ],
            names=["id", "n", "sum_a", "sum_b", "keys"],
        )


def _blobs(values: np.ndarray, first: np.ndarray, width: int) -> pa.Array:
    """One binary value for each text, of its part of ``values``."""
    offsets = pa.array((first * width).astype(np.int32)).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer(values)])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The set as bytes, and the point, of each text."""
    for rows, data, offsets in text_blocks(batches):
        grams, first = ngram_sets(data, offsets, words)
        text = np.repeat(np.arange(len(rows)), np.diff(first))
        cell = text * GROUPS + (grams % np.uint64(GROUPS)).astype(np.int64)
        points = np.bincount(cell, minlength=len(rows) * GROUPS).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0),
                pa.array(np.diff(first)),
                _blobs(points, np.arange(len(rows) + 1) * GROUPS, 4),
                _blobs(grams, first, 8),
            ],
            names=["id", "n", "point", "grams"],
        )


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets reach the similarity."""
    for batch in batches:
        keep = np.zeros(len(batch), dtype=bool)
        for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
            both = np.concatenate([np.frombuffer(grams.as_buffer(), np.uint64) for grams in (x, y)])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep[i] = 100 * shared >= percent * (len(both) - shared)
        yield batch.select([0, 1]).filter(pa.array(keep))


def _needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of two similar sets of these sizes."""
    return -(-percent * (a + b) // (100 + percent))


class RTree:
    """Points packed into leaves with the largest coordinates and smallest size in each leaf."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        spread = np.argsort(-points.var(axis=0))[:3] if len(points) else []
        self.order = np.lexsort([*(points[:, g] for g in spread), sizes])
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.leaf_top = np.maximum.reduceat(self.points, starts) if len(points) else self.points
        self.leaf_low = self.sizes[starts]

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Numbers of the points whose summed coordinate minima allow the similarity."""
        bound = np.minimum(self.leaf_top, point).sum(axis=1)
        leaves = np.flatnonzero(bound >= _needed(self.leaf_low, size, percent))
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(self.sizes)]
        bound = np.minimum(self.points[at], point).sum(axis=1)
        return self.order[at[bound >= _needed(self.sizes[at], size, percent)]]


def _cell_pairs(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of one cell which may be similar and are not connected yet."""
    ids, part, comp, n = (table.column(c).to_numpy() for c in ("id", "part", "component", "n"))
    points = _points(table.column("point"))
    folded = points.reshape(len(points), FOLD, -1).sum(axis=1, dtype=np.int32)
    left = np.flatnonzero(part == part.min())
    right = np.flatnonzero(part == part.max())
    tree = RTree(folded[right], n[right])
    pairs: list[np.ndarray] = []
    for i in left:
        near = right[tree.search(folded[i], n[i], percent)]
        near = near[(comp[near] != comp[i]) & ((ids[near] > ids[i]) | (part[near] != part[i]))]
        near = near[np.minimum(points[near], points[i]).sum(axis=1) >= _needed(n[near], n[i], percent)]
        pairs.append(np.stack((np.full(len(near), ids[i]), ids[near])))
    a, b = np.concatenate(pairs, axis=1)
    return pa.table({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, GROUPS)


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose points allow the similarity."""
    for batch in batches:
        shared = np.minimum(_points(batch.column(2)), _points(batch.column(3))).sum(axis=1)
        sizes = _points(batch.column(2)).sum(axis=1), _points(batch.column(3)).sum(axis=1)
        yield batch.select([0, 1]).filter(pa.array(shared >= _needed(*sizes, percent)))


def _compared(pairs: DataFrame, sets: DataFrame, column: str, keep: Callable, percent: int) -> DataFrame:
    """The pairs (a, b) that ``keep`` lets pass, given the ``column`` of both. Only sets with a pair move."""
    pairs = saved(pairs, "ngram-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = may_have_key(sets.select("id", column), ids, ["id"], 2 * pairs.count())
    x, y = sets.toDF("a", "x"), sets.toDF("b", "y")
    both = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
    return both.mapInArrow(partial(keep, percent=percent), "a long, b long")


def _still_apart(members: DataFrame, sets: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs among members of one hub that the links so far leave in different components."""
    known = linked.withColumnRenamed("vertex", "id")
    members = members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hubs = (
        members.groupBy("hub")
        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("m"))
        .where("lo < hi")
        .select("hub", F.ceil(F.col("m") / CELL).cast("int").alias("parts"))
    )
    # Written before the join, which can then split a hub with very many members.
    hubs = saved(hubs, "ngram-hubs")
    rows = (
        members.join(hubs, "hub")
        .join(sets.select("id", "n", "point"), "id")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )

    def search(cell: pa.Table) -> pa.Table:
        return _cell_pairs(cell, percent)

    return rows.groupBy("hub", "low", "high").applyInArrow(search, "a long, b long").distinct()


def ngram_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar sets of word n-grams.

    Two texts are linked when their sets' Jaccard similarity is at least
    ``percent`` / 100, in exact integer arithmetic. Words are runs of anything
    but ASCII white space, with A-Z lower-cased.

    Returns one row for each row of ``docs``: the id, ``n_shingles`` (size of
    its set) and ``component_id`` (the smallest id it can reach, itself
    included). Null, empty and blank texts have an empty set and stay alone.
    Ids are integers, unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(
        texts.mapInArrow(
            partial(_describe, words=words, percent=percent),
            "id long, n long, sum_a long, sum_b long, keys array<long>",
        ),
        "ngram-keys",
    )
    same = ["n", "sum_a", "sum_b"]
    classes = described.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))

    firsts = described.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    keys = firsts.select("id", F.explode("keys").alias("key"))
    repeated = keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    shared = saved(keys.join(repeated, "key"), "ngram-shared")

    typical = shared.groupBy("id").agg(F.sum("times").alias("weight"))
    hubs = shared.join(typical, "id").groupBy("key").agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
    members = shared.join(hubs, "key").select("id", (-F.col("top.col2")).alias("hub")).distinct()
    members = saved(members, "ngram-members")

    # The texts stay where they are, and a bitmap of the ids goes to them. The few sets it lets pass
    # without need meet no pair.
    needed = may_have_key(texts, members, ["id"], members.count())
    sets = needed.mapInArrow(partial(_sets, words=words), "id long, n long, point binary, grams binary")
    sets = saved(sets, "ngram-sets")
    to_hub = members.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    to_hub = _compared(to_hub.distinct(), sets, "point", _possible, percent)
    linked = components(_compared(to_hub, sets, "grams", _similar, percent))
    rest = _compared(_still_apart(members, sets, linked, percent), sets, "grams", _similar, percent)
    joined = components(linked.union(rest))

    reached = classes.join(joined.withColumnRenamed("vertex", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component")
    )
    return described.join(reached, same, "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` whose three-word shingle sets are at least 90 % similar.

    Rows with a null or repeated id are documents of their own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return for_each_row(partial(ngram_components, words=3, percent=90), docs, "component_id")
