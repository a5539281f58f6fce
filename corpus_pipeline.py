"""Prepare a corpus for training: drop bad and repeated texts, balance the sources, encode.

Each stage takes the documents that the one before it kept. Its result is written
to the shared checkpoint folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.mixing import mix_sources
from basketgraph.llm.ngram_join import ngram_components
from basketgraph.llm.quality import fit_quality, score_quality
from basketgraph.llm.radix_dedup import identical_texts
from basketgraph.llm.sentencepiece import default_model, encode_and_decode, load_vocabulary
from basketgraph.llm.tables import saved, with_row_ids

#: A number for each row while a stage compares rows.
ROW = "_row_number"


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is more likely good than bad; empty and null texts go."""
    scored = score_quality(docs, fit_quality(docs), into="_quality")
    return scored.where("_quality >= 0.5").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, that with the largest id."""
    rows = with_row_ids(docs, "doc_id", "text", ROW, nulls_last=False)
    kept = identical_texts(rows, ROW).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (80 % of five-word shingles), that with the smallest id."""
    rows = with_row_ids(docs, "doc_id", "text", ROW)
    kept = ngram_components(rows, ROW).where(F.col("component_id") == F.col(ROW)).select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to half again."""
    return mix_sources(docs, into="_draw").select(*docs.columns)


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its ``token_ids``, and whether they decode to its text (``restored``)."""
    vocabulary, pieces = load_vocabulary(default_model())
    docs = docs.drop("token_ids", "decoded", "restored")
    decoded = encode_and_decode(docs, vocabulary, pieces)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select(*docs.columns, "token_ids", restored.alias("restored"))


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", dissimilar_texts),
    ("mixing sources to target weights", balanced_sources),
    ("SentencePiece encoding and decoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
