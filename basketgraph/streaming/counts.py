"""Item and pair counts kept current while answer sheets arrive as a stream.

Each wave folder is read with Structured Streaming, harmonized by column name
and tokenized with the same column expressions as the batch jobs, then counted
by a streaming aggregation whose state lives in the checkpoint folder. A sheet
always counts in its wave's year, however late it arrives, so no watermark
drops anything; the state is the count table itself, one row per key.

After every micro-batch the complete table is written to a fresh folder named
by the batch id and then recorded in a manifest. Restarting with the same
checkpoint resumes from the last committed batch: a batch that is replayed
rewrites the same folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.operators import baskets as B
from basketgraph.sources.waves import FIELDS, SURVEY_WAVES, WaveSpec, harmonize_wave

MANIFEST = "_manifest"


def stream_waves(
    spark: SparkSession,
    sources: Mapping[int, str],
    specs: Sequence[WaveSpec] = SURVEY_WAVES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Harmonized sheets of every wave, as one streaming DataFrame.

    ``sources`` maps a wave year to a Parquet path (a folder that new files
    are added to, or a glob). Each wave keeps its own schema until harmonized.
    A batch takes all files that have arrived, or at most ``files_per_batch``;
    every batch publishes the whole count table, so few large ones cost least.
    """
    parts = []
    for spec in specs:
        if spec.year not in sources:
            continue
        path = sources[spec.year]
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        parts.append(harmonize_wave(reader.parquet(path), spec, FIELDS))
    if not parts:
        raise ValueError("no wave source given")
    return reduce(DataFrame.unionByName, parts)


def _publisher(output: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        target = f"{output}/batch-{batch_id:012d}"
        batch.write.mode("overwrite").parquet(target)
        spark = batch.sparkSession
        spark.createDataFrame([(batch_id, target)], "batch_id long, path string").coalesce(1).write.mode(
            "append"
        ).parquet(f"{output}/{MANIFEST}")

    return publish


def run_counts(counts: DataFrame, output: str, checkpoint: str) -> None:
    """Run a streaming count until the sources are drained, publishing after each batch."""
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publisher(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def published(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published counts table."""
    manifest = spark.read.parquet(f"{output}/{MANIFEST}")
    latest = manifest.orderBy(F.desc("batch_id")).limit(1).collect()
    return spark.read.parquet(latest[0]["path"])


def item_mention_counts(sheets: DataFrame) -> DataFrame:
    """Streaming ``name, type, year, mentions``."""
    tokens = B.item_tokens(sheets)
    return tokens.groupBy("name", "type", "year").agg(F.count(F.lit(1)).alias("mentions"))


def pair_sheet_counts(sheets: DataFrame) -> DataFrame:
    """Streaming ``src, dst, year, sheets``."""
    pairs = B.pairs(B.baskets(sheets, drop_empty=False))
    return pairs.groupBy("src", "dst", "year").agg(F.count(F.lit(1)).alias("sheets"))


def streaming_item_counts(
    spark: SparkSession, sources: Mapping[int, str], output: str, checkpoint: str
) -> DataFrame:
    """Drain the wave streams into item mention counts and return the published table."""
    run_counts(item_mention_counts(stream_waves(spark, sources)), output, checkpoint)
    return published(spark, output).select("name", "type", "year", "mentions")


def streaming_pair_counts(
    spark: SparkSession, sources: Mapping[int, str], output: str, checkpoint: str
) -> DataFrame:
    """Drain the wave streams into pair sheet counts and return the published table."""
    run_counts(pair_sheet_counts(stream_waves(spark, sources)), output, checkpoint)
    return published(spark, output).select("src", "dst", "year", "sheets")
