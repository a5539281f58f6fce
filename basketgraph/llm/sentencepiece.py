"""Encode texts into the ids of a SentencePiece model, and decode them, in numpy batches.

A text falls into words: a run of spaces with what follows it, or one character
that no piece has. Distinct words of equal length advance together, character by
character. At each position, hashes of the substrings that end there probe the
sorted keys of the pieces, and the best of those found leaves a backpointer.

In a unigram model the best path has the highest sum of scores. A byte-pair model
merges the pair with the best score first, which no sum expresses. There, two
pieces may follow each other only if the merges would leave them apart; exactly
one path is then left, and it is the model's own segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.words import Rolling, mix, spans, text_blocks

MARK = "▁"
#: Slots of the tables that remember which pieces may follow each other.
SLOTS_BITS = 20
#: Distinct words whose ids a task remembers.
REMEMBERED = 1 << 19
#: Blocks of text whose new words are encoded together: the more words of a length, the less each costs.
TOGETHER = 16


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _text_key(text: str) -> int:
    points = _code_points(text)
    return int(Rolling(mix(points + np.uint64(1))).hash(np.array([0]), np.array([len(points)]))[0])


def _merge(text: str, ranks: dict[str, int]) -> tuple[str, ...]:
    """The last two parts from which byte-pair merges build ``text``, or what they leave of it."""
    parts = list(text)
    while len(parts) > 2:
        found = [(ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        rank, i = min(found)
        if rank == len(ranks) or len(parts[i] + parts[i + 1]) == len(text):
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts)


class Vocabulary:
    """The pieces of a model as arrays; made once by the Spark driver and sent to the tasks."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], unigram: bool, first: int = 0):
        """``pieces``: text and score of the ordinary pieces, with ids from ``first`` on."""
        self.unigram, self.byte_ids = unigram, np.array(byte_ids, np.int32)
        texts = [p for p, _ in pieces]
        self.longest = max(map(len, texts))
        ids = np.arange(first, first + len(texts), dtype=np.int32)
        keys = np.array([_text_key(p) for p in texts], np.uint64)
        size = first + len(texts)
        self.score = np.zeros(size)
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        pairs: dict[int, int] = {}
        usable = np.ones(len(texts), dtype=bool)
        if unigram:
            self.score[first:] = [s for _, s in pieces]
        else:
            order = sorted((i for i, p in enumerate(texts) if len(p) > 1), key=lambda i: -pieces[i][1])
            ranks = {texts[i]: r for r, i in enumerate(order)}
            number = {p: first + i for i, p in enumerate(texts)}
            for text, rank in ranks.items():
                own = number[text]
                self.rank[own] = rank
                for cut in range(1, len(text)):
                    a, b = number.get(text[:cut]), number.get(text[cut:])
                    if a is not None and b is not None:
                        pairs[a * size + b] = rank
                parts = _merge(text, ranks)
                if len(parts) == 2 and parts[0] in number and parts[1] in number:
                    self.left[own], self.right[own] = number[parts[0]], number[parts[1]]
                else:
                    usable[own - first] = False
        by_key = np.argsort(keys[usable])
        self.keys, self.ids = keys[usable][by_key], ids[usable][by_key]
        codes = np.array(sorted(pairs), np.int64)
        self.pairs, self.pair_ranks = codes, np.array([pairs[c] for c in codes.tolist()], np.int64)
        self.characters = np.unique(np.array([ord(p) for p in texts if len(p) == 1], np.uint64))


class Encoder:
    """A vocabulary with what a task has learned from it so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.maybe = np.zeros(1 << SLOTS_BITS, dtype=bool)
        self.maybe[vocabulary.keys >> np.uint64(64 - SLOTS_BITS)] = True
        self.known = np.zeros(0x110000, dtype=bool)
        self.known[vocabulary.characters.astype(np.int64)] = True
        self.pair_code = np.full(1 << SLOTS_BITS, -1, np.int64)
        self.pair_fits = np.zeros(1 << SLOTS_BITS, dtype=bool)
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.word_at, self.word_n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.word_ids = np.zeros(0, np.int32)
        self.unseen: list[tuple[np.ndarray, ...]] = []

    def _pieces(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        out = np.full(len(keys), -1, np.int32)
        likely = np.flatnonzero(self.maybe[keys >> np.uint64(64 - SLOTS_BITS)])
        at = np.minimum(np.searchsorted(self.v.keys, keys[likely]), len(self.v.keys) - 1)
        hit = self.v.keys[at] == keys[likely]
        out[likely[hit]] = self.v.ids[at[hit]]
        return out

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merges leave pieces a and b apart when one follows the other.

        Walks back through the merges that built both, latest first. At each step
        the two parts at the border must not have had a better merge than the one
        that came next.
        """
        v, size = self.v, len(self.v.rank)
        fits = np.ones(len(a), dtype=bool)
        on, limit = np.arange(len(a)), np.full(len(a), len(v.rank), np.int64)
        while len(on):
            code = a.astype(np.int64) * size + b
            at = np.minimum(np.searchsorted(v.pairs, code), len(v.pairs) - 1)
            merged = (v.pairs[at] == code) & (v.pair_ranks[at] < limit)
            fits[on[merged]] = False
            ra, rb = v.rank[a], v.rank[b]
            go = ~merged & ((ra >= 0) | (rb >= 0))
            on, a, b, ra, rb = on[go], a[go], b[go], ra[go], rb[go]
            left = ra > rb
            limit = np.where(left, ra, rb + 1)
            a, b = np.where(left, v.right[a], a), np.where(left, b, v.left[b])
        return fits

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        code = a.astype(np.int64) * len(self.v.rank) + b
        slot = mix(code.view(np.uint64)) >> np.uint64(64 - SLOTS_BITS)
        new = np.flatnonzero(self.pair_code[slot] != code)
        out = self.pair_fits[slot]
        if len(new):
            out[new] = self._apart(a[new], b[new])
            self.pair_fits[slot[new]], self.pair_code[slot[new]] = out[new], code[new]
            # Two new pairs can share a slot; only the last one written may stay.
            lost = new[self.pair_code[slot[new]] == code[new]]
            self.pair_fits[slot[lost]] = out[lost]
        return out

    def _viterbi(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of equal length, one word in each row of ``points``: counts and ids in order."""
        n, length = points.shape
        text, begin = Rolling(mix(points + np.uint64(1)).ravel()), np.arange(n) * length
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        last = np.full((length + 1, n), -1, np.int32)
        back = np.zeros((length + 1, n), np.int32)
        for end in range(1, length + 1):
            for size in range(1, min(end, self.v.longest) + 1):
                start = end - size
                piece = self._pieces(text.hash(begin + start, begin + end))
                at = np.flatnonzero(piece >= 0)
                at = at[best[start, at] > -np.inf]
                if start and not self.v.unigram:
                    at = at[self._may_follow(last[start, at], piece[at])]
                total = best[start, at] + self.v.score[piece[at]]
                better = total > best[end, at]
                at = at[better]
                best[end, at], last[end, at], back[end, at] = total[better], piece[at], size
        counts, at, steps = np.zeros(n, np.int64), np.full(n, length), []
        while at.any():
            on = np.flatnonzero(at)
            steps.append((on, last[at[on], on]))
            counts[on] += 1
            at[on] -= back[at[on], on]
        ids = np.zeros(counts.sum(), np.int32)
        ends = np.cumsum(counts)
        for i, (on, piece) in enumerate(steps):
            ids[ends[on] - 1 - i] = piece
        return counts, ids

    def _encode_words(self, points: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each word's ids begin, how many there are, and the ids."""
        at, n, parts, total = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), [], 0
        length = stop - start
        unknown = ~self.known[points[start].astype(np.int64)]
        order = np.argsort(length, kind="stable")
        order = order[~unknown[order]]
        cuts = np.flatnonzero(np.diff(length[order])) + 1
        for same in np.split(order, cuts) if len(order) else []:
            size = int(length[same[0]])
            for some in np.array_split(same, -(-len(same) * size // (1 << 19))):
                counts, ids = self._viterbi(points[start[some][:, None] + np.arange(size)])
                at[some], n[some] = total + np.cumsum(counts) - counts, counts
                parts.append(ids)
                total += len(ids)
        for i in np.flatnonzero(unknown):
            codes = np.frombuffer(chr(int(points[start[i]])).encode(), np.uint8)
            at[i], n[i] = total, len(codes)
            parts.append(self.v.byte_ids[codes])
            total += len(codes)
        return at, n, np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the words of UTF-8 texts, and where each text's begin; notes the words not seen before."""
        heads = np.cumsum((data & 0xC0) != 0x80)
        ends = np.concatenate(([0], heads))[offsets]
        plain = _code_points(data.tobytes().decode())
        # Every text that isn't empty begins with one more mark.
        full = np.diff(ends) > 0
        points = np.insert(plain, ends[:-1][full], ord(MARK))
        first = ends + np.concatenate(([0], np.cumsum(full)))
        points[points == 32] = ord(MARK)
        mark = points == ord(MARK)
        known = self.known[points.astype(np.int64)]
        opens = ~known
        opens[1:] |= (mark[1:] & ~mark[:-1]) | ~known[:-1]
        opens[first[:-1][full]] = True
        start = np.flatnonzero(opens)
        stop = np.append(start[1:], len(points))
        keys = Rolling(mix(points + np.uint64(1))).hash(start, stop)
        words, where = np.unique(keys, return_index=True)
        new = ~self._find(words)[1]
        low, size = start[where[new]], (stop - start)[where[new]]
        self.unseen.append((words[new], size, points[spans(low, size)]))
        return keys, np.searchsorted(start, first)

    def _find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.words, words)
        found = np.zeros(len(words), dtype=bool)
        inside = place < len(self.words)
        found[inside] = self.words[place[inside]] == words[inside]
        return place, found

    def learn(self) -> None:
        """Find the ids of the words noted since the last call."""
        words, size, points = (np.concatenate(x) for x in zip(*self.unseen))
        self.unseen = []
        words, where = np.unique(words, return_index=True)
        stop = np.cumsum(size)
        at, n, ids = self._encode_words(points, (stop - size)[where], stop[where])
        place = np.searchsorted(self.words, words)
        self.word_at = np.insert(self.word_at, place, at + len(self.word_ids))
        self.word_n = np.insert(self.word_n, place, n)
        self.words = np.insert(self.words, place, words)
        self.word_ids = np.concatenate((self.word_ids, ids))

    def ids(self, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that were learned, and where each text's begin."""
        place = np.searchsorted(self.words, keys)
        counts = self.word_n[place]
        total = np.concatenate(([0], np.cumsum(counts)))
        return self.word_ids[spans(self.word_at[place], counts)], total[first]


def default_model() -> str:
    """The file ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str) -> tuple[Vocabulary, list[bytes]]:
    """Read a byte-pair ``.model`` file with byte fallback: its vocabulary, and the bytes of every id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i)} | set(byte_ids)
    first = max(special) + 1
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids[first:]]
    texts = [b""] * first + [p.replace(MARK, " ").encode() for p, _ in pieces]
    for byte, i in enumerate(byte_ids):
        texts[i] = bytes([byte])
    return Vocabulary(pieces, byte_ids, unigram=False, first=first), texts


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, column: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for some in batched(text_blocks(batches, column), TOGETHER):
        if len(encoder.words) > REMEMBERED:
            encoder.forget()
        blocks = [(rows, *encoder.read(data, offsets)) for rows, data, offsets in some]
        encoder.learn()
        for rows, keys, first in blocks:
            ids, ends = encoder.ids(keys, first)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], texts: list[bytes], column: str) -> Iterator[pa.RecordBatch]:
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    flat = np.frombuffer(b"".join(texts), np.uint8)
    for batch in batches:
        for low in range(0, len(batch), 512):
            rows = batch.slice(low, 512)
            lists = rows.column(rows.schema.get_field_index(column)).fill_null([])
            ids = lists.flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            data = flat[spans(begin[ids], size[ids])].tobytes()
            cuts = np.concatenate(([0], np.cumsum(size[ids])))[ends].tolist()
            out = [data[a + (data[a : a + 1] == b" ") : b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(out, pa.string())], names=[*rows.schema.names, "decoded"]
            )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each text; null and empty texts have none.

    The columns of ``docs`` stay as they are; one called ``token_ids`` is replaced.
    Spaces count as the mark U+2581, so a mark in a text comes back as a space.
    """
    docs = docs.drop("token_ids")
    schema = docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(partial(_encode, vocabulary=vocabulary, column=text_col), schema)


def decode_ids(encoded: DataFrame, texts: list[bytes], ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; bytes that aren't UTF-8 become U+FFFD, null is empty."""
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit(None).cast("string")).schema
    return encoded.mapInArrow(partial(_decode, texts=texts, column=ids_col), schema)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, texts: list[bytes], text_col: str = "text"
) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass: each task runs one Python worker instead of two."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(_encode(batches, vocabulary, text_col), texts, "token_ids")

    docs = docs.drop("token_ids", "decoded")
    schema = docs.withColumns({"token_ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")})
    return docs.mapInArrow(both, schema.schema)


def tokenized_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every text of ``documents``, and whether they decode to the same text.

    ``model`` is the path of a SentencePiece file, by default that of ``default_model``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary, texts = load_vocabulary(model or default_model())
    decoded = encode_and_decode(docs, vocabulary, texts)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("restored"))
