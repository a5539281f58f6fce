"""Sets of items that many baskets hold together."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.operators.blocks import dealt, holders
from basketgraph.session import saved

#: Baskets that are searched together, and how many of them should hold a frequent set.
BLOCK, LEAST_IN_BLOCK = 100_000, 200


def frequent_sets(baskets: DataFrame, least_share: float | str = "0.01", items: str = "items") -> DataFrame:
    """Every set of items that at least ``least_share`` of the baskets hold: ``items, baskets``.

    ``items`` is sorted; sets of one item are included. The limit is exact and
    inclusive. No basket may hold an item twice; none should be empty, as empty
    ones count too.

    A set that is frequent among all baskets is so in at least one block of them.
    So each block is searched on its own first, and the sets found in any are then
    counted in all. Low shares take larger blocks, up to ten times the usual size;
    below that, more sets are counted in vain.
    """
    baskets = saved(baskets.select(F.col(items).alias("items")), "baskets")
    n = baskets.count()
    least = max(1, int((Decimal(str(least_share)) * n).to_integral_value(ROUND_CEILING)))
    blocks, every = dealt(baskets, min(10 * BLOCK, max(BLOCK, LEAST_IN_BLOCK * n // least)))

    def search(block: pa.Table) -> pa.Table:
        return pa.table({"items": pa.array(_sets(block["items"], -(-least * len(block) // n)), pa.list_(pa.string()))})

    def count(block: pa.Table, sets: pa.Table) -> pa.Table:
        return pa.table({"items": sets["items"], "baskets": pa.array(_counts(block["items"], sets["items"]), pa.int64())})

    sets = blocks.groupBy("_block").applyInArrow(search, "items array<string>").distinct()
    everywhere = every.crossJoin(sets).groupBy("_block")
    counted = blocks.groupBy("_block").cogroup(everywhere).applyInArrow(count, "items array<string>, baskets long")
    return counted.groupBy("items").agg(F.sum("baskets").alias("baskets")).where(F.col("baskets") >= least)


def _bits(rows: np.ndarray, n: int) -> np.ndarray:
    """One bit per basket, set for those in ``rows``."""
    held = np.zeros(-(-n // 64) * 64, bool)
    held[rows] = True
    return np.packbits(held).view(np.uint64)


def _sets(baskets: pa.ChunkedArray, least: int) -> list[list[str]]:
    """Every set of items that at least ``least`` of the baskets hold."""
    often = {name: rows for name, rows in sorted(holders(baskets).items(), key=lambda held: held[0]) if len(rows) >= least}
    found = []

    def grow(items: list[str], more: np.ndarray, bits: np.ndarray) -> None:
        for i, name in enumerate(more):
            found.append([*items, name])
            both = bits[i + 1 :] & bits[i]
            kept = np.bitwise_count(both).sum(axis=1) >= least
            grow(found[-1], more[i + 1 :][kept], both[kept])

    if often:
        grow([], np.array(list(often), object), np.stack([_bits(rows, len(baskets)) for rows in often.values()]))
    return found


def _counts(baskets: pa.ChunkedArray, sets: pa.ChunkedArray) -> list[int]:
    """How many of the baskets hold each set.

    With a set come all its beginnings, so in sorted order each set adds one item to one just met.
    """
    sets = sets.to_pylist()
    order = sorted(range(len(sets)), key=sets.__getitem__)
    single = {items[0] for items in sets if len(items) == 1}
    held = {name: _bits(rows, len(baskets)) for name, rows in holders(baskets).items() if name in single}
    none = _bits(np.array([], int), len(baskets))
    counts, met = [0] * len(sets), [~none]
    for i in order:
        items = sets[i]
        del met[len(items) :]
        met.append(met[-1] & held.get(items[-1], none))
        counts[i] = int(np.bitwise_count(met[-1]).sum())
    return counts
