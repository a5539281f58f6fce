"""Find identical texts by sorting them apart, most significant bytes first.

A text is read as the number of its bytes followed by the bytes themselves. Each
round splits every group by its next bytes. A group of one text is finished, and
so is a group whose texts have ended: its members agree in every byte, so no
digest is needed to call them equal. Almost all texts leave after the first
round, which moves only a few bytes of each; only the texts that are left move whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.tables import for_each_row, saved
from basketgraph.operators.membership import may_have_key
from basketgraph.session import cut_lineage_counted

#: Bytes compared in the first round; every further round compares WIDER times as many.
FIRST_BYTES = 64
WIDER = 16


def _split(members: DataFrame) -> DataFrame:
    """Split groups by ``digit`` and keep those that still have several members.

    Groups are counted before they meet their members again, so that a group of
    any size costs each task one row. The counts are written first: the join can
    then split a group that holds many of the texts.
    """
    digits = ["part", "n_bytes", "digit"]
    counts = members.groupBy(*digits).agg(F.max("id").alias("next"), F.count("*").alias("size"))
    joined = members.join(saved(counts.where("size > 1"), "radix-groups"), digits)
    return joined.select("id", "n_bytes", F.col("next").alias("part"), "size")


def identical_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the rows of ``docs`` whose texts are the same bytes; null counts as an empty text.

    Returns one row for each row of ``docs``: its id, ``keep_id`` (the largest id
    of its group, the row to keep), ``group_size`` and ``kept``. Ids are integers,
    unique and not null; other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"),
    )
    heads = texts.select(
        "id",
        F.lit(0).cast("long").alias("part"),
        F.octet_length("bytes").alias("n_bytes"),
        F.substring("bytes", 1, FIRST_BYTES).alias("digit"),
    )
    going = {"going": F.count_if(F.col("n_bytes") > FIRST_BYTES)}
    groups, left = cut_lineage_counted(_split(heads), **going)
    done = groups.where(F.col("n_bytes") <= FIRST_BYTES)
    if left["going"]:
        groups = groups.where(F.col("n_bytes") > FIRST_BYTES)
        ids = groups.select("id")
        rest = saved(may_have_key(texts, ids, ["id"], left["going"]).join(ids, "id"), "radix-texts")
    seen, width = FIRST_BYTES, FIRST_BYTES
    while left["going"]:
        width *= WIDER
        digit = rest.select("id", F.substring("bytes", seen + 1, width).alias("digit"))
        seen += width
        going = {"going": F.count_if(F.col("n_bytes") > seen)}
        groups, left = cut_lineage_counted(_split(groups.drop("size").join(digit, "id")), **going)
        done = done.union(groups.where(F.col("n_bytes") <= seen))
        groups = groups.where(F.col("n_bytes") > seen)
    same = done.select("id", F.col("part").alias("keep_id"), F.col("size").alias("group_size"))
    return (
        texts.select("id")
        .join(same, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("keep_id", "id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.expr("keep_id = id"), F.lit(True)).alias("kept"),
        )
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts in ``documents``, with each text's SHA-256 digest for later lookups.

    Rows with a null or repeated id are documents of their own; a null id is the smallest.
    """

    def digested(docs: DataFrame) -> DataFrame:
        digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
        return identical_texts(docs).join(digests, "doc_id")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return for_each_row(digested, docs, "keep_id", nulls_last=False)
