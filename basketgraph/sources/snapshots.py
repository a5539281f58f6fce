"""Graph snapshots on plain files: write a new folder, then publish it in a manifest.

Parquet folders cannot be merged in place, so every load writes the complete
node and edge tables to a fresh snapshot folder and only then appends one row
to the store's manifest (itself a Parquet folder). A reader opens the newest
snapshot named in the manifest, so a load that stops half way (nodes written,
edges not) is never visible, and the previous snapshot stays readable.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


@dataclass(frozen=True)
class Snapshot:
    snapshot_id: str
    path: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")

    def nodes(self, spark: SparkSession) -> DataFrame:
        return self.table(spark, "nodes")

    def edges(self, spark: SparkSession) -> DataFrame:
        return self.table(spark, "edges")


def new_snapshot_path(root: str) -> Snapshot:
    """A fresh, never used snapshot folder under ``root``; ids sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    sid = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return Snapshot(sid, f"{root.rstrip('/')}/snapshot-{sid}")


def write_table(df: DataFrame, snap: Snapshot, table: str) -> None:
    """Write one table of a snapshot (not yet visible to readers)."""
    df.write.mode("overwrite").parquet(f"{snap.path}/{table}")


def publish(spark: SparkSession, root: str, snap: Snapshot) -> None:
    """Make a fully written snapshot visible by appending it to the manifest."""
    row = spark.createDataFrame([(snap.snapshot_id, snap.path)], "snapshot_id string, path string")
    row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{MANIFEST}"
    )


def write_snapshot(spark: SparkSession, root: str, nodes: DataFrame, edges: DataFrame) -> Snapshot:
    """Write nodes, then edges, then publish; returns the new snapshot."""
    snap = new_snapshot_path(root)
    write_table(nodes, snap, "nodes")
    write_table(edges, snap, "edges")
    publish(spark, root, snap)
    return snap


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """The newest published snapshot of a store, or None if nothing was published."""
    try:
        manifest = spark.read.parquet(f"{root.rstrip('/')}/{MANIFEST}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    newest = manifest.orderBy(F.desc("snapshot_id")).limit(1).collect()
    if not newest:
        return None
    return Snapshot(newest[0]["snapshot_id"], newest[0]["path"])
