"""Texts that hashes modulo a power of two take for equal: different, of two symbols, in a doubling order."""

from __future__ import annotations

from basketgraph.llm import ngram_join, sentencepiece, substring_dedup
from basketgraph.llm.tables import saved


def doubling(a: str, b: str, rounds: int) -> tuple[list[str], list[str]]:
    one, other = [a], [b]
    for _ in range(rounds):
        one, other = one + other, other + one
    return one, other


def test_long_sequences_of_two_symbols_stay_apart(spark, tmp_path):
    letters = ["".join(x) for x in doubling("a", "b", 10)]
    words = [" ".join(x) for x in doubling("left", "right", 10)]
    texts = [letters[0], letters[1], " ".join(["x"] * 19 + letters[:1]), " ".join(["x"] * 19 + letters[1:]), *words]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    linked = ngram_join.near_duplicate_components(spark, str(tmp_path)).collect()
    assert all(r.component_id == r.doc_id for r in linked if r.doc_id < 4)
    cut = {r.doc_id: r.n_removed for r in substring_dedup.repeated_passages_removed(spark, str(tmp_path)).collect()}
    assert [cut[i] for i in range(4)] == [0, 0, 0, 0]
    encoded = sentencepiece.tokenized_documents(spark, str(tmp_path))
    assert all(r.restored for r in saved(encoded, "tokens").collect())
