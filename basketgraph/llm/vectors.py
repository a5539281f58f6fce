"""Columns of vectors: which can be compared, their components as whole numbers, and the best found for a query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as a double.

    Null and non-finite components stay as they are. Those of 2**44 and more have
    no fraction to drop, and may not fit the integers of ``floor``.
    """
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.isnan(x) | (F.abs(x) >= 2.0**44), x * scale).otherwise(F.floor(x * scale).cast("double")),
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of equal length, with one row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


class Best:
    """The best ``k`` rows found so far in each score window of one query."""

    def __init__(self, least: np.ndarray, most: np.ndarray, k: int):
        # No score can reach a window that is empty.
        self.least, self.most, self.k = np.where(least > most, np.inf, least), most, k
        self.ids = [np.zeros(0, np.int64) for _ in least]
        self.scores = [np.zeros(0) for _ in least]

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for i in range(len(self.ids)):
            fit = (scores >= self.least[i]) & (scores <= self.most[i])
            if fit.any():
                all_ids = np.concatenate((self.ids[i], ids[fit]))
                all_scores = np.concatenate((self.scores[i], scores[fit]))
                best = np.lexsort((all_ids, -all_scores))[: self.k]
                self.ids[i], self.scores[i] = all_ids[best], all_scores[best]
                if len(best) == self.k:
                    # From now on only rows as good as the last one count.
                    self.least[i] = self.scores[i][-1]
