"""Session helpers: shared folders for checkpoints and job outputs.

Iterative jobs (graph searches, path enumeration) cut their lineage with
``DataFrame.checkpoint()``, which writes to the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so
it is read from the session and never invented. Only a ``local[...]`` session
without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Held while the session's settings differ, so that two threads cannot restore each other's.
_SETTINGS = threading.RLock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up for local runs only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketgraph-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative graph jobs need a shared checkpoint folder"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for a job's written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a DataFrame that reads it.

    The table cuts the lineage: a lost executor costs its running tasks, not the
    steps before. Each call writes a new folder.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint survives executor loss, unlike a local checkpoint.
    """
    if getattr(df, "_basketgraph_checkpointed", False):
        return df
    checkpoint_root(df.sparkSession)
    out = df.checkpoint(eager=True)
    out._basketgraph_checkpointed = True
    return out


def cut_lineage_counted(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """``cut_lineage`` that also returns the named aggregates of ``df``.

    The aggregates are observed while the checkpoint is written, so control
    values such as "how many rows" come back with no second job over the
    written data. They are gathered in the final stage, where Spark merges each
    partition's values once even when tasks are retried.
    """
    obs = Observation()
    out = cut_lineage(df.observe(obs, *[c.alias(k) for k, c in aggregates.items()]))
    return out, obs.get


def saved_in_buckets(df: DataFrame, purpose: str, buckets: int, *keys: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, dealt into ``buckets`` by ``keys``, and read it back.

    The rows are exchanged once, now. Later joins and aggregates on exactly these
    keys read them where they lie, and move only the other side. The table's name
    serves to read its layout and is dropped at once; the files stay.
    """
    spark = df.sparkSession
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).option("path", scratch_folder(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


@contextmanager
def shuffled_into(spark: SparkSession, tasks: int, split_above: str | None = None) -> Iterator[None]:
    """Jobs run inside the block shuffle into ``tasks`` partitions; the session's settings return after it.

    Unlike those of ``repartition(tasks, ...)``, adaptive execution can split the
    partitions of a join when one key holds a large share of the rows. It does not
    merge them, as a merged partition would again grow with the input. ``split_above``
    is the size, such as ``16m``, above which a partition is split into parts of about that size.
    """
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if split_above:
        wanted["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = "1"
        wanted["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = split_above
        wanted["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = split_above
    with _SETTINGS:
        before = {key: spark.conf.get(key, None) for key in wanted}
        try:
            for key, value in wanted.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in before.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
