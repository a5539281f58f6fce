"""Recommend items that a basket lacks by how close they are to those it holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketgraph.operators.blocks import dealt, holders
from basketgraph.session import saved

#: Scores that agree in so many decimals count as equal.
DECIMALS = 9

#: Baskets that meet the closeness table together, and scores that are held at once.
BLOCK, SCORES = 50_000, 200_000


def recommendations(baskets: DataFrame, closeness: DataFrame, k: int = 5, items: str = "items") -> DataFrame:
    """The ``k`` best items outside each basket: the columns of ``baskets`` but ``items``, and ``rank, name, score``.

    ``closeness`` holds each pair once as ``src, dst, closeness``. An item's score is
    the sum of its closeness to all items of the basket; ties go to the smaller name.

    ``baskets`` are read more than once, so they should be a written table.
    Baskets are dealt into blocks, and each block gets the closeness table, one row
    for each item. A basket's scores are summed and ranked there, so that only the
    ``k`` best become rows.
    """
    blocks, every = dealt(baskets, BLOCK)
    pairs = closeness.select("src", "dst", "closeness")
    both = pairs.union(pairs.select("dst", "src", "closeness")).toDF("item", "name", "closeness")
    near = both.groupBy("item").agg(F.collect_list(F.struct("name", "closeness")).alias("near"))
    kept = [c for c in baskets.columns if c != items]
    schema = StructType([baskets.schema[c] for c in kept]).add("rank", "integer").add("name", "string").add("score", "double")

    def best(block: pa.Table, near: pa.Table) -> pa.Table:
        found = [(np.array([], int), np.array([], int), np.array([], object), np.array([], float))]
        found += _best(block[items], near, k)
        rows, ranks, names, scores = map(np.concatenate, zip(*found))
        out = block.select(kept).take(pa.array(rows))
        out = out.append_column("rank", pa.array(ranks, pa.int32())).append_column("name", pa.array(names, pa.string()))
        return out.append_column("score", pa.array(scores))

    everywhere = every.crossJoin(saved(near, "closeness")).groupBy("_block")
    return blocks.groupBy("_block").cogroup(everywhere).applyInArrow(best, schema)


def _best(baskets: pa.ChunkedArray, near: pa.Table, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Position of the basket, rank, name and score of the ``k`` best items outside each basket."""
    names = sorted(near["item"].to_pylist())
    if not names:
        return
    place = {name: i for i, name in enumerate(names)}
    partners = {}
    for item, others in zip(near["item"].to_pylist(), near["near"]):
        others = others.values
        partners[item] = np.array([place[name] for name in others.field("name").to_pylist()]), others.field("closeness").to_numpy()
    names = np.array(names, object)
    step = max(1, SCORES // len(names))
    for start in range(0, len(baskets), step):
        held = holders(baskets.slice(start, step))
        scores = np.zeros((min(step, len(baskets) - start), len(names)))
        known = sorted(held.keys() & place.keys())
        for item in known:
            others, close = partners[item]
            row = np.zeros(len(names))
            row[others] = close
            scores[held[item]] += row
        for item in known:
            scores[held[item], place[item]] = 0
        rounded = np.where(scores > 0, np.floor(scores * 10**DECIMALS + 0.5), -1)
        order = _largest(rounded, k)
        top = np.take_along_axis(scores, order, axis=1)
        rows, ranks = np.nonzero(top > 0)
        yield rows + start, ranks + 1, names[order[rows, ranks]], top[rows, ranks]


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores of each row, best first; of equal scores the first counts.

    ``scores`` are overwritten. Each rank is one search for the largest score left,
    which for a few ranks costs far less than putting all scores in order.
    """
    rows = np.arange(len(scores))
    order = np.empty((len(scores), min(k, scores.shape[1])), int)
    for rank in range(order.shape[1]):
        order[:, rank] = scores.argmax(axis=1)
        scores[rows, order[:, rank]] = -np.inf
    return order
