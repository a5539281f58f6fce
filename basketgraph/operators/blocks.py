"""Baskets dealt into blocks of even size, each small enough for one task to work on as a whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a column ``_block`` that deals them at random, about ``size`` to each, and a table of all blocks.

    ``rows`` are read several times, so they should be a written table.
    """
    blocks = -(-rows.count() // size) or 1
    every = rows.sparkSession.range(blocks).select(F.col("id").alias("_block"))
    return rows.withColumn("_block", F.floor(F.rand(0) * blocks)), every


def holders(baskets: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """The positions of the baskets that hold each item."""
    lists = pa.concat_arrays(baskets.chunks) if baskets.num_chunks else pa.array([], baskets.type)
    names = lists.flatten().dictionary_encode()
    codes = names.indices.to_numpy()
    rows = pc.list_parent_indices(lists).to_numpy()[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes, minlength=len(names.dictionary)))
    return dict(zip(names.dictionary.to_pylist(), np.split(rows, ends[:-1])))
