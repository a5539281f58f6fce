"""Streaming count jobs over the wave tables of a folder.

Each run uses a fresh output and checkpoint folder under the session's shared
checkpoint folder; pass your own folders to :mod:`basketgraph.streaming.counts`
to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketgraph.session import scratch_folder
from basketgraph.sources.waves import SURVEY_WAVES, wave_table_name
from basketgraph.streaming import counts


def wave_sources(folder: str) -> dict[int, str]:
    """Streaming source path of each wave table of a folder."""
    # A glob of exactly this name, so a wave stored as one file or as a folder of part files streams alike.
    return {s.year: f"{folder.rstrip('/')}/{wave_table_name(s.year)}.parque[t]" for s in SURVEY_WAVES}


def streaming_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Item mention counts per field and year, maintained by a streaming aggregation."""
    root = scratch_folder(spark, "stream-items")
    return counts.streaming_item_counts(spark, wave_sources(folder), f"{root}/out", f"{root}/ckpt")


def streaming_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair sheet counts per year, maintained by a streaming aggregation."""
    root = scratch_folder(spark, "stream-pairs")
    return counts.streaming_pair_counts(spark, wave_sources(folder), f"{root}/out", f"{root}/ckpt")
