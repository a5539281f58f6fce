"""Find toxic passages with a linear-chain conditional random field.

Documents are labelled as a whole, so words get their labels first: in a toxic
text, a word is toxic if it occurs in several toxic texts, or its beginning in many,
and it is all but absent from others. A chain of two states over hashed word features learns
from these. Its forward-backward marginals give each word's probability, which
adds up to the score of a text and the places that cause it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.llm.words import LOWER, Words, text_blocks

#: Bytes of a word's beginning that are features, besides the whole word.
BEGINNINGS = (4, 5, 6, None)
FEATURE_BITS = 21
#: Toxic texts, and different words after it, that a rare word needs to be labelled.
SUPPORT = 8
#: Steps of the chain that are taken for many stretches of text at once.
STRETCH = 32
#: Words whose states a step of the fit holds in memory at once.
FIT_WORDS = 1 << 18
#: Separators: all ASCII characters but letters.
NOT_LETTERS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


class Model(NamedTuple):
    """Feature weights, log potentials of the state changes, and how scores follow from marginals."""

    weights: np.ndarray
    changes: np.ndarray
    slope: float
    offset: float


def features(found: Words) -> np.ndarray:
    """Slots of each word's features, one row for each kind."""
    shift = np.uint64(64 - FEATURE_BITS)
    kinds = [found.hashes(n) ^ np.uint64(0x5851F42D4C957F2D * (n or 1) % (1 << 64)) for n in BEGINNINGS]
    return np.stack([(k >> shift).astype(np.int32) for k in kinds])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices (stored as 4 rows), scaled to keep their size."""
    out = np.stack((a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3], a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3]))
    return out / out.max(axis=0)


def _forward(steps: np.ndarray, start: tuple[float, float]) -> np.ndarray:
    """State vectors after each step of a chain; ``steps`` holds a matrix in each column.

    A long chain is cut into stretches. Their products give the state at which
    each stretch begins, by the same function, and then all advance together.
    """
    n = steps.shape[1]
    if n <= STRETCH:
        state, out = start, np.empty((2, n))
        for t in range(n):
            a, b, c, d = steps[:, t]
            state = (state[0] * a + state[1] * c, state[0] * b + state[1] * d)
            total = state[0] + state[1]
            state = (state[0] / total, state[1] / total)
            out[:, t] = state
        return out
    count = -(-n // STRETCH)
    padded = np.concatenate((steps, np.tile([[1.0], [0.0], [0.0], [1.0]], count * STRETCH - n)), axis=1)
    parts = np.ascontiguousarray(padded.reshape(4, count, STRETCH).transpose(2, 0, 1))
    whole = parts[0]
    for part in parts[1:]:
        whole = _product(whole, part)
    ends = _forward(whole, start)
    state = np.concatenate((np.array(start, float)[:, None], ends[:, :-1]), axis=1)
    out = np.empty((STRETCH, 2, count))
    for t, (a, b, c, d) in enumerate(parts):
        state = np.stack((state[0] * a + state[1] * c, state[0] * b + state[1] * d))
        state /= state.sum(axis=0)
        out[t] = state
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def _chain(emission: np.ndarray, first: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Step matrices, forward and backward states of all texts' words in one chain.

    Where a text begins, its first word's matrix forgets the state before.
    """
    toxic = np.exp(np.clip(emission, -30, 30))
    a, b, c, d = np.exp(changes)
    steps = np.stack((np.full(len(toxic), a), b * toxic, np.full(len(toxic), c), d * toxic))
    begins = first[:-1][np.diff(first) > 0]
    steps[2:, begins] = steps[:2, begins]
    ahead = _forward(steps, (1.0, 0.0))
    # Backwards: the same chain with its matrices turned over.
    turned = np.concatenate((steps[[0, 2, 1, 3], 1:][:, ::-1], np.zeros((4, 0))), axis=1)
    behind = np.concatenate((_forward(turned, (1.0, 1.0))[:, ::-1], np.full((2, 1), 0.5)), axis=1)
    return steps, ahead, behind


def marginals(emission: np.ndarray, first: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic."""
    if not len(emission):
        return np.zeros(0)
    _, ahead, behind = _chain(emission, first, changes)
    both = ahead * behind
    return both[1] / both.sum(axis=0)


def _evidence(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How much toxic there is in each text, as a logarithm.

    Squares keep the many small probabilities of a long text from adding up.
    """
    sums = np.concatenate(([0.0], np.cumsum(toxic**2)))
    return np.log(np.maximum(sums[first[1:]] - sums[first[:-1]], 0) + 1e-3)


def _token_labels(slots: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the words of toxic texts by how much more often their features occur there.

    A feature counts once for each word that follows it, so that copies of one
    text don't add up. Clean words share their beginnings with each other by
    chance, so a beginning must be frequent; a whole word only needs SUPPORT.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    by = toxic[text]
    label = np.zeros(len(by), dtype=bool)
    size = 1 << FEATURE_BITS
    follows = np.append(slots[-1][1:], 0)
    for length, kind in zip(BEGINNINGS, slots):
        seen = np.unique((kind.astype(np.int64) * size + follows) * 2 + by)
        count = np.bincount(seen[seen % 2 == 1] // 2 // size, minlength=size)
        good = (np.bincount(seen[seen % 2 == 0] // 2 // size, minlength=size) + 0.5) / (~toxic).sum()
        enough = count >= max(4, 0.02 * toxic.sum())
        if length is None:
            texts = np.unique(kind[by].astype(np.int64) * len(toxic) + text[by]) // len(toxic)
            enough |= np.minimum(count, np.bincount(texts, minlength=size)) >= SUPPORT
        label |= (enough & (count / toxic.sum() > 25 * good))[kind]
    return label & by


def _blocks(first: np.ndarray) -> list[tuple[slice, np.ndarray]]:
    """Cut the texts into blocks of about FIT_WORDS words: the block's words, and where its texts begin."""
    cuts = np.unique(np.searchsorted(first, np.arange(0, first[-1], FIT_WORDS), "right") - 1)
    ends = np.append(cuts[1:], len(first) - 1)
    return [(slice(first[a], first[b]), first[a : b + 1] - first[a]) for a, b in zip(cuts, ends)]


def fit(slots: np.ndarray, first: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> Model:
    """Fit the chain to labelled texts by gradient steps on its likelihood."""
    size = 1 << FEATURE_BITS
    weights, changes = np.zeros(size), np.array([0.0, -3.0, 0.0, -3.0])
    if not toxic.any() or toxic.all() or not slots.shape[1]:
        return Model(weights.astype(np.float32), changes, 1.0, -1.0 if not toxic.any() else 1.0)
    label = _token_labels(slots, first, toxic).astype(float)
    begins = np.zeros(len(label), dtype=bool)
    begins[first[:-1][np.diff(first) > 0]] = True
    before = np.concatenate(([0.0], label[:-1])) * ~begins
    seen = np.array([((1 - before) * (1 - label)).sum(), ((1 - before) * label).sum(), (before * (1 - label)).sum(), (before * label).sum()])
    blocks = _blocks(first)
    used = np.unique(slots)
    square, square_changes = np.zeros(size), np.zeros(4)
    for _ in range(rounds):
        slope, slope_changes = -0.02 * weights, seen - 0.1 * changes
        for words, starts in blocks:
            own = slots[:, words]
            steps, ahead, behind = _chain(weights[own].sum(axis=0), starts, changes)
            both = ahead * behind
            gap = label[words] - both[1] / both.sum(axis=0)
            for kind in own:
                slope += np.bincount(kind, gap, size)
            previous = np.concatenate(([[1.0], [0.0]], ahead[:, :-1]), axis=1)
            previous[:, begins[words]] = [[1.0], [0.0]]
            pair = np.stack([previous[i] * steps[2 * i + j] * behind[j] for i in (0, 1) for j in (0, 1)])
            slope_changes = slope_changes - (pair / pair.sum(axis=0)).sum(axis=1)
        square[used] += slope[used] ** 2
        square_changes += slope_changes**2
        weights[used] += slope[used] / np.sqrt(square[used] + 1e-6)
        changes += 0.3 * slope_changes / np.sqrt(square_changes + 1e-6)
    likely = [marginals(weights[slots[:, words]].sum(axis=0), starts, changes) for words, starts in blocks]
    x = _evidence(np.concatenate(likely), first)
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        slope = np.array([((toxic - p) * x).sum() - 0.1 * a, (toxic - p).sum() - 0.1 * b])
        bend = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return Model(weights.astype(np.float32), changes, float(a), float(b))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        found = Words(LOWER[data], offsets, NOT_LETTERS)
        slots = np.ascontiguousarray(features(found).T)
        parts = [slots[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(1), pa.array(parts, pa.binary())], names=["order", "toxic", "slots"]
        )


def _score(batches: Iterator[pa.RecordBatch], model: Model, likely: float) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        found = Words(LOWER[data], offsets, NOT_LETTERS)
        emission = sum(model.weights[kind].astype(float) for kind in features(found))
        toxic = marginals(emission, found.first, model.changes)
        score = 1 / (1 + np.exp(-np.clip(model.slope * _evidence(toxic, found.first) + model.offset, -30, 30)))
        at = np.flatnonzero(toxic >= likely)
        text = np.searchsorted(found.first, at, "right") - 1
        places = np.stack((found.start[at] - offsets[text], found.stop[at] - offsets[text]), axis=1)
        lists = pa.array(np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32))
        spans = pa.StructArray.from_arrays([pa.array(places[:, 0]), pa.array(places[:, 1])], names=["start", "stop"])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(score), pa.ListArray.from_arrays(lists, spans)], names=["id", "score", "spans"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 3000,
    sample_bytes: int = 60_000_000,
) -> Model:
    """Fit a model to at most ``sample`` texts of each label, those with the smallest hashes of their text.

    ``labels`` names the documents by ``id_col``. Texts take part whole, whatever
    their length. Only if those picked for a label have more than ``sample_bytes``
    together, the longest of them are left out, as the fit holds all in memory.
    Texts without a label and empty ones are left out too. Without texts of both
    labels, every score is alike.

    The texts are picked by hash and id alone; only those picked leave their place.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.where("octet_length(text) > 0").withColumn("order", F.xxhash64("text"))
    marks = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where("toxic is not null")
    known = texts.select("id", "order", F.octet_length("text").alias("size")).join(marks, "id")
    known = known.groupBy("order", "toxic").agg(F.min("id").alias("id"), F.max("size").alias("size"))
    picked = [known.where(F.col("toxic") == which).orderBy("order").limit(sample) for which in (True, False)]
    # At most two samples of short rows.
    shorter = Window.partitionBy("toxic").orderBy("size", "order").rowsBetween(Window.unboundedPreceding, 0)
    fitting = picked[0].union(picked[1]).withColumn("total", F.sum("size").over(shorter)).where(F.col("total") <= sample_bytes)
    chosen = texts.join(F.broadcast(fitting.select("id", "order", "toxic")), ["id", "order"]).dropDuplicates(["order", "toxic"])
    read = chosen.select("order", "toxic", "text").mapInArrow(_read, "order long, toxic boolean, slots binary")
    found = read.toArrow().sort_by([("toxic", "descending"), ("order", "ascending")])
    parts = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, len(BEGINNINGS)) for x in found.column("slots")]
    first = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
    slots = np.concatenate(parts).T if parts else np.zeros((len(BEGINNINGS), 0), np.int32)
    return fit(np.ascontiguousarray(slots), first, found.column("toxic").to_numpy().astype(bool))


def score_toxicity(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", likely: float = 0.5
) -> DataFrame:
    """Score every text: the id, ``score`` (0 to 1) and ``spans``, byte ranges of words at least ``likely`` toxic.

    One row for each row of ``docs``; a null text is scored like an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, score double, spans array<struct<start: long, stop: long>>"
    return texts.mapInArrow(partial(_score, model=model, likely=likely), schema).withColumnRenamed("id", id_col)


def toxic_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels`` of three quarters of the ids.

    Rows whose CRC-32 of the id has remainder 2 modulo 4 are held out of learning.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
        "spans",
    )
