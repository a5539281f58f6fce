"""Learn text quality from heuristics that disagree, without labels.

Several simple checks vote on every text. Expectation-maximisation estimates how
often each check is right, from how often each combination of votes occurs in
the corpus; the combinations are few, however many texts there are. The
probabilities that follow train a linear scorer over hashed word features, which
judges texts that no check covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.tables import saved
from basketgraph.llm.words import Words, byte_table, mix, text_blocks

#: Slots of the scorer's word features.
SLOTS = 1024
#: Words that a text needs for its shares to mean anything.
ENOUGH_WORDS = 5
_LETTER = np.array([chr(c).isalpha() or c >= 128 for c in range(256)])
_SIGN = ~(_LETTER | byte_table(b"0123456789"))
_CAPITAL = np.array([65 <= c <= 90 for c in range(256)])
_USUAL = _LETTER | byte_table(b"0123456789 .,;:'\"()-?!\n\t\r")
_LINE_END = byte_table(b"\n")

#: Each check: what is measured, and the share from which it votes against a text.
CHECKS = (
    ("unusual characters", 0.05),
    ("capitals among letters", 0.3),
    ("words with an odd ending", 0.2),
    ("words without letters or digits", 0.1),
    ("words equal to the one before", 0.15),
    ("three-word sequences seen before", 0.5),
    ("lines seen before", 0.4),
)


class Scorer(NamedTuple):
    """Weights of the word features and of the checks' measures, and a constant."""

    weights: np.ndarray
    offset: float


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=float)))
    return total[first[1:]] - total[first[:-1]]


def _seen_before(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Share of each text's hashes that repeat another one of the text."""
    hashes, ends = hashes.copy(), np.concatenate(([0], np.cumsum(counts)))
    for a, b in zip(ends[:-1], ends[1:]):
        hashes[a:b].sort()
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[ends[:-1][counts > 0]] = False
    return _sums(again, ends) / np.maximum(counts, 1)


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word counts, the checks' measures (a row for each text) and shares of hashed word shapes."""
    found = Words(data, offsets)
    lines = Words(data, offsets, _LINE_END)
    hashes, first, n = found.hashes(), found.first, np.maximum(found.counts, 1)
    last = data[found.stop - 1]
    letters = _sums(_LETTER[data], offsets)
    within = np.concatenate(([0], np.cumsum(~_SIGN[data])))
    plain = within[found.stop] == within[found.start]
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][found.counts > 0]] = False
    _, triples, counts = found.windows(hashes, 3)
    measures = np.stack(
        [
            _sums(~_USUAL[data], offsets) / np.maximum(np.diff(offsets), 1),
            _sums(_CAPITAL[data], offsets) / np.maximum(letters, 1),
            _sums(_SIGN[last] & (last != 46) & (last != 44), first) / n,
            _sums(plain, first) / n,
            _sums(same, first) / n,
            _seen_before(triples, counts),
            _seen_before(lines.hashes(), lines.counts),
        ],
        axis=1,
    )
    # A word's shape: the kinds of its first two characters, its last character, its length.
    second = data[np.minimum(found.start + 1, found.stop - 1)]
    kind = _LETTER.astype(np.uint64) + _CAPITAL
    end = np.where(_LETTER[last], 0, last).astype(np.uint64)
    size = np.minimum(found.stop - found.start, 24).astype(np.uint64) // np.uint64(3)
    shape = ((kind[data[found.start]] * np.uint64(3) + kind[second]) * np.uint64(256) + end) * np.uint64(16) + size
    slot = (mix(shape + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64)
    text = np.repeat(np.arange(len(n)), found.counts)
    shapes = np.bincount(text * SLOTS + slot, minlength=len(n) * SLOTS).reshape(-1, SLOTS)
    return found.counts, measures, np.sqrt(shapes / n[:, None])


def votes(counts: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """1 against a text, 0 for it, -1 for no vote on a text of few words."""
    against = (measures > [limit for _, limit in CHECKS]).astype(int)
    return np.where(counts[:, None] >= ENOUGH_WORDS, against, -1)


def estimate(patterns: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that texts with each pattern of votes are bad.

    Expectation-maximisation over two kinds of text, with votes independent within
    a kind. Weak priors say that checks seldom reject good texts and that most
    texts are good, which settles which kind is which.
    """
    given, against = patterns >= 0, patterns == 1
    bad = np.where(against.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        w_bad, w_good = bad * times, (1 - bad) * times
        share = (w_bad.sum() + 1) / (times.sum() + 10)
        hit = (w_bad @ against + 2) / (w_bad @ given + 4)
        false = (w_good @ against + 0.02) / (w_good @ given + 2)
        ratio = np.where(against, np.log(hit / false), np.log((1 - hit) / (1 - false)))
        odds = np.log(share / (1 - share)) + (ratio * given).sum(axis=1)
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad


def _inputs(measures: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return np.concatenate((shapes, np.minimum(measures / [limit for _, limit in CHECKS], 3)), axis=1)


def fit_scorer(inputs: np.ndarray, bad: np.ndarray, rounds: int = 12) -> Scorer:
    """Logistic regression on probabilities instead of labels, by Newton steps."""
    x = np.concatenate((inputs, np.ones((len(inputs), 1))), axis=1)
    w, keep = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    keep[-1] = 1e-3
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(keep)
        w += np.linalg.solve(bend, x.T @ (bad - p) - keep * w)
    return Scorer(w[:-1], float(w[-1]))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        counts, measures, _ = measure(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(["".join("n01"[v + 1] for v in row) for row in votes(counts, measures)])],
            names=["order", "votes"],
        )


def _sample_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        _, measures, shapes = measure(data, offsets)
        blobs = [row.tobytes() for row in _inputs(measures, shapes).astype(np.float32)]
        yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(blobs, pa.binary())], names=["votes", "inputs"])


def _judge(batches: Iterator[pa.RecordBatch], scorer: Scorer, column: str, into: str) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, column):
        counts, measures, shapes = measure(data, offsets)
        odds = _inputs(measures, shapes) @ scorer.weights + scorer.offset
        score = np.where(counts > 0, 1 / (1 + np.exp(np.clip(odds, -30, 30))), 0.0)
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], names=[*rows.schema.names, into])


def fit_quality(docs: DataFrame, text_col: str = "text", sample: int = 4000) -> Scorer:
    """Learn from the texts of ``docs`` how to score them.

    The checks vote on every text, and all votes count. The scorer is fitted to
    at most ``sample`` texts, half of them rejected by some check: those with the
    smallest hashes of their text.
    """
    texts = docs.select(F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text"))
    voted = saved(texts.mapInArrow(_vote, "order long, votes string"), "quality-votes")
    counts = voted.groupBy("votes").count().toPandas()
    patterns = np.array([["n01".index(v) - 1 for v in row] for row in counts["votes"]]).reshape(-1, len(CHECKS))
    bad = dict(zip(counts["votes"], estimate(patterns, counts["count"].to_numpy(float))))

    distinct = voted.where("votes not like 'n%'").distinct()
    sides = [distinct.where(side).orderBy("order").limit(sample // 2) for side in ("votes like '%1%'", "votes not like '%1%'")]
    picked = F.broadcast(sides[0].union(sides[1]))
    chosen = texts.join(picked, "order").dropDuplicates(["order"]).select("text", "votes")
    rows = chosen.mapInArrow(_sample_inputs, "votes string, inputs binary").toArrow()
    inputs = np.frombuffer(b"".join(rows.column("inputs").to_pylist()), np.float32).reshape(-1, SLOTS + len(CHECKS))
    return fit_scorer(inputs, np.array([bad[v] for v in rows.column("votes").to_pylist()]))


def score_quality(docs: DataFrame, scorer: Scorer, text_col: str = "text", into: str = "quality") -> DataFrame:
    """Add the column ``into`` (0 bad to 1 good) to every row; a text without words has 0.

    The columns of ``docs`` stay as they are; one that is called ``into`` is replaced.
    """
    docs = docs.drop(into)
    schema = docs.withColumn(into, F.lit(None).cast("double")).schema
    return docs.mapInArrow(partial(_judge, scorer=scorer, column=text_col, into=into), schema)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every text of ``documents``, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs)).select(
        "doc_id", "quality", (F.col("quality") >= threshold).alias("kept")
    )
