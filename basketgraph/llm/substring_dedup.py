"""Remove passages that repeat an earlier passage of the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark finds
the windows whose hash occurs again. The repeated windows of a text merge into
maximal intervals, which are cut out.

Most windows occur once, and need not leave their task. Each window is known by
an anchor, the smallest hash of the short word sequences inside it. Equal
windows have equal anchors, so only windows whose anchor repeats are compared.
Neighbouring windows share anchors, which keeps their number small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.llm.tables import for_each_row, saved
from basketgraph.llm.words import Rolling, Words, mix, text_blocks

#: Words of the sequences among which a window's anchor is chosen.
ANCHOR_WORDS = 6


class Repeats(NamedTuple):
    """What was found: one row for each text, and one for each text that loses a part of its words."""

    #: ``id``, ``n_words``, ``words_sha256`` (of all words joined by a space), ``copy`` (boolean:
    #: its words are those of a text with a smaller id)
    texts: DataFrame
    #: ``id``, ``spans`` (array of ``start`` and ``stop`` word numbers), ``n_removed``, ``kept_text``
    changed: DataFrame


def _anchors(found: Words, rolling: Rolling, length: int) -> tuple[np.ndarray, ...]:
    """First word of each window, position of its anchor, and the anchor."""
    short = min(ANCHOR_WORDS, length)
    at, _ = found.starts(short)
    values = np.zeros(len(found.start), np.uint64)
    values[at] = rolling.hash(at, at + short)
    at, _ = found.starts(length)
    best, place = values[at], at.copy()
    for step in range(1, length - short + 1):
        other = values[at + step]
        less = other < best
        best = np.where(less, other, best)
        place[less] = at[less] + step
    return at, place, best


def _outline(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Word count, digest and distinct anchors of each text."""
    for rows, data, offsets in text_blocks(batches):
        found = Words(data, offsets)
        text, ends = found.joined()
        whole = [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
        _, place, best = _anchors(found, Rolling(found.hashes()), length)
        new = np.ones(len(place), dtype=bool)
        new[1:] = place[1:] != place[:-1]
        lists = np.searchsorted(place[new], found.first).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0),
                pa.array(found.counts),
                pa.array(whole),
                pa.ListArray.from_arrays(pa.array(lists), pa.array(best[new].view(np.int64))),
            ],
            names=["id", "n_words", "words_sha256", "anchors"],
        )


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows with a repeated anchor: one row for the first with each hash, spans for the others.

    The first ones have no ``stop``. Their hash comes with the proof that is a part
    of it, so that windows only count as equal if 95 bits agree.

    A window that repeats within one block of texts is known to repeat, so each
    hash leaves a block once, however common it is.
    """
    for rows, data, offsets in text_blocks(batches, size=4 << 20):
        found = Words(data, offsets)
        rolling = Rolling(found.hashes())
        at, _, best = _anchors(found, rolling, length)
        text = np.searchsorted(found.first, at, "right") - 1
        lists = rows.column(2)
        wanted = lists.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        shared = np.isin(mix(best + mix(text.astype(np.uint64))), mix(wanted + mix(owner.astype(np.uint64))))
        at, text = at[shared], text[shared]
        window, proof = rolling.hash(at, at + length), rolling.proof(at, at + length)
        ids = rows.column(0).to_numpy()
        order = np.lexsort((at, ids[text], proof, window))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (window[order][1:] != window[order][:-1]) | (proof[order][1:] != proof[order][:-1])
        open_, known = np.sort(order[first]), np.sort(order[~first])
        begins = np.ones(len(known), dtype=bool)
        begins[1:] = (at[known][1:] != at[known][:-1] + 1) | (text[known][1:] != text[known][:-1])
        a = np.flatnonzero(begins)
        b = np.append(a[1:], len(known)) - 1 if len(a) else a
        low = np.concatenate((at[open_], at[known[a]]))
        high = np.concatenate((at[open_], at[known[b]])) + length
        by = np.concatenate((text[open_], text[known[a]]))
        is_known = np.arange(len(by)) >= len(open_)
        none = np.zeros(len(a), np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[by]),
                pa.array(low - found.first[by]),
                pa.array(high - found.first[by], mask=~is_known),
                pa.array(np.concatenate((window[open_], none)).view(np.int64), mask=is_known),
                pa.array(np.concatenate((proof[open_], none)).astype(np.int32), mask=is_known),
            ],
            names=["id", "start", "stop", "window", "proof"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated windows and leave out their words."""
    for rows, data, offsets in text_blocks(batches):
        found = Words(data, offsets)
        spans_of = rows.column(2)
        packed = spans_of.flatten().to_numpy()
        base = np.repeat(found.first[:-1], spans_of.value_lengths().to_numpy())
        change = np.zeros(len(found.start) + 1, np.int64)
        np.add.at(change, base + (packed >> 32), 1)
        np.add.at(change, base + (packed & 0xFFFFFFFF), -1)
        gone = np.cumsum(change)[:-1] > 0
        text, ends = found.joined(~gone)
        kept = [text[a : max(a, b - 1)].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        removed, spans = [], []
        for a, b in zip(found.first[:-1], found.first[1:]):
            edge = np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)
            pairs = zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())
            spans.append([{"start": x, "stop": y} for x, y in pairs])
            removed.append(int(gone[a:b].sum()))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(spans, kind), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["id", "spans", "n_removed", "kept_text"],
        )


def find_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20
) -> Repeats:
    """Find every run of ``length`` words that also starts earlier in the corpus.

    Earlier means in a text with a smaller id, or sooner in the same text. Words
    are runs of anything but ASCII white space, unchanged. Windows are judged on
    the input, not on what is left after removal. A text shorter than ``length``
    words, or null, loses nothing. Ids are integers, unique and not null; other
    columns are ignored.

    A text with the words of an earlier one is only marked as a copy: if it has
    a window at all, nothing of it stays.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    outline = saved(
        texts.mapInArrow(
            partial(_outline, length=length),
            "id long, n_words long, words_sha256 string, anchors array<long>",
        ),
        "repeat-anchors",
    )
    firsts = outline.groupBy("words_sha256").agg(F.min("id").alias("first"))

    anchors = outline.select("id", F.explode("anchors").alias("anchor"))
    # Written before the join, which can then split an anchor that very many texts share.
    repeated = saved(anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "repeated-anchors")
    lists = anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    lists = lists.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    shared = saved(texts.join(lists, "id").select("id", "text", "anchors"), "repeat-texts")

    windows = shared.mapInArrow(
        partial(_windows, length=length), "id long, start long, stop long, window long, proof int"
    )
    windows = saved(windows, "repeat-windows")
    before = F.lag("id").over(Window.partitionBy("window", "proof").orderBy("id", "start"))
    again = windows.where("window is not null").withColumn("before", before).where("before is not null")
    spans = (
        windows.where("window is null")
        .select("id", "start", "stop")
        .union(again.select("id", "start", F.col("start") + length))
        .groupBy("id")
        .agg(F.collect_list(F.shiftleft("start", 32) + F.col("stop")).alias("windows"))
    )
    changed = shared.select("id", "text").join(spans, "id").select("id", "text", "windows")
    changed = changed.mapInArrow(
        _cut, "id long, spans array<struct<start: long, stop: long>>, n_removed long, kept_text string"
    )
    marked = outline.drop("anchors").join(firsts, "words_sha256")
    return Repeats(marked.withColumn("copy", F.expr("id != first")).drop("first"), changed)


def repeated_passages_removed(spark: SparkSession, folder: str, length: int = 20) -> DataFrame:
    """What is left of each text of ``documents`` without passages that occur earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest
    of the kept words joined by a space. Rows with a null or repeated id are
    documents of their own; null ids come last.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return for_each_row(partial(_digests_of_rest, length=length), docs)


def _digests_of_rest(docs: DataFrame, length: int) -> DataFrame:
    found = find_repeats(docs, length=length)
    changed = found.changed.select("id", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    gone = F.col("copy") & (F.col("n_words") >= length)
    return found.texts.join(changed, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.sha2(F.lit(""), 256))
        .otherwise(F.coalesce("kept_sha256", "words_sha256"))
        .alias("kept_sha256"),
    )
