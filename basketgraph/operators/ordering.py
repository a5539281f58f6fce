"""Sorted positions and top-k rankings without funnelling rows through one task.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row into a single
partition. Instead, :func:`with_positions` range-partitions the rows, numbers
them inside each sorted partition, and adds each partition's offset from a
table with one row per partition, which is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketgraph.session import cut_lineage


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos``: the 1-based position of each row in the given order, without gaps.

    Rows are range-partitioned on the order keys and sorted within each
    partition; ``monotonically_increasing_id`` then counts rows inside a
    partition. The numbered rows are checkpointed so that a recomputation after
    a lost executor cannot renumber ties differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33),
        )
    )
    numbered = cut_lineage(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a size bound that does not grow with the data.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + 1).cast("long").alias(pos_col), *cols
    )


def top_k(
    df: DataFrame, order: Sequence[str | Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` rows in the given order, with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k (no full sort), and
    the rank is numbered over the k surviving rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns
    )
