"""Text operators against plain Python over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketgraph.llm import licenses, mixing, ngram_join, quality, radix_dedup, sentencepiece
from basketgraph.llm import substring_dedup, topk, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Copies, near copies, texts that share a passage, one very long text, blanks and nulls."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    out: list[str | None] = [None, None, "", " \n", "one", "One", "two words", "\u00e9t\u00e9 \u2028 x\x00y"]
    for _ in range(12):
        own = rng.choices(words, k=rng.choice([5, 30, 90, 300]))
        out.append(" ".join(own))
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = "Changed"
            out.append("  ".join(own))
        out.append(" ".join(own[:20]) + " " + passage + "\n" + " ".join(own[20:]))
    return [*out, " ".join(rng.choices(words, k=30000)), out[-1], out[-1]]


def documents(spark, rows):
    full = [(i, t, None, f"s{(i or 0) % 3}" if i != 4 else None, len(t or "")) for i, t in rows]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(full, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "row", "n", "quality", "block")})


@pytest.fixture(scope="module", params=["unique ids", "null and repeated ids", "no rows"])
def case(request, spark, tmp_path_factory):
    rows = list(enumerate(made_up_texts()))
    if request.param == "null and repeated ids":
        rows = [*rows[:40], rows[9], rows[9], (9, "another text"), (None, rows[9][1]), (None, None)]
    rows = rows if request.param != "no rows" else []
    folder = str(tmp_path_factory.mktemp("docs"))
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def python_components(rows, n: int, percent: int) -> Counter:
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    smallest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return Counter((rows[i][0], len(sets[i]), smallest[root[i]]) for i in range(len(rows)))


def test_near_duplicates(spark, case):
    folder, rows = case
    assert Counter(map(tuple, ngram_join.near_duplicate_components(spark, folder).collect())) == python_components(rows, 3, 90)


def test_near_duplicates_at_the_usual_similarity(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts())]
    got = ngram_join.ngram_components(documents(spark, rows)).collect()
    assert Counter(map(tuple, got)) == python_components(rows, 5, 80)


def test_identical_texts(spark, case):
    folder, rows = case
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    got = radix_dedup.exact_duplicates(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_repeated_passages(spark, case):
    folder, rows = case
    seen, want = set(), Counter()
    for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, (r[1] or "").encode())):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, substring_dedup.repeated_passages_removed(spark, folder).collect())) == want


def test_tokens_are_those_of_the_library_and_decode_to_the_text(spark, case):
    from sentencepiece import SentencePieceProcessor

    folder, rows = case
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = sentencepiece.tokenized_documents(spark, folder).collect()
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in got) == Counter((i, tuple(model.encode(t or ""))) for i, t in rows)
    assert all(r.restored for r in got)


def test_mixing_keeps_every_row_and_meets_the_weights(spark, case):
    folder, rows = case
    got = mixing.mixed_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in got if r.block == 0) == Counter(i for i, _ in rows)
    assert all(1 <= r.passes <= 1.5 + 1e-6 and 0 <= r.position <= 1 for r in got)


def test_a_hot_source_is_mixed_to_the_target_entropy(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    plan = mixing.mixing_plan(sizes, entropy=0.8).collect()
    weights = np.array([r.weight for r in plan])
    assert abs(weights.sum() - 1) < 1e-9 and abs(-(weights * np.log(weights)).sum() - 0.8) < 1e-6


def test_every_row_gets_a_quality_and_licenses(spark, case):
    folder, rows = case
    assert Counter(r.doc_id for r in quality.document_quality(spark, folder).collect()) == Counter(i for i, _ in rows)
    assert Counter(r.doc_id for r in licenses.document_licenses(spark, folder).collect()) == Counter(i for i, _ in rows)


def test_license_places(spark, tmp_path):
    texts = [
        "Released under the MIT License. Again: under the mit-license!",
        "GNU Lesser General Public License v2.1",
        "cc by nc by nc, CC-BY-NC 4.0",
        "permit licensed",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 6, "mit")
    assert (got[1].base_labels, got[1].labels) == ("", "lgpl-2.1")
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (2, 0, 5)
    assert (got[3].labels, got[3].score) == ("", 0.0)


def spellings(pattern: str) -> set[str]:
    """Every text that a pattern of groups, choices and optional parts matches; ``\\w+`` stands for one word."""
    done, left = set(), {pattern.replace(r"\w+", "x")}
    while left:
        p = left.pop()
        part = re.search(r"\[([^]]+)\](\??)|([^()|\]])\?|\(\?:([^()?[]*)\)(\??)", p)
        if not part:
            done.add(p)
            continue
        chars, may_lack, char, choices, may_miss = part.groups()
        ways = chars.replace("0-9", "07") if chars else [char] if char else choices.split("|")
        left |= {p[: part.start()] + w + p[part.end() :] for w in [*ways, *([""] if char or may_lack or may_miss else [])]}
    return done


def test_no_license_is_missed_for_want_of_a_keyword():
    rules = licenses.license_rules()
    for rule in rules:
        for text in spellings("(?:" + rule.pattern.pattern.decode()[6:-5] + ")"):
            words = licenses.only_words(text.encode())
            assert rule.pattern.search(words), text
            assert licenses.detections(words, [rule]), (rule.label, text)
    for text, label in (
        ("Expat License", "mit"),
        ("X11 License", "mit"),
        ("FreeBSD license", "bsd-2"),
        ("SPDX-License-Identifier: 0BSD", "bsd-0"),
        ("CreativeML Open RAIL-M license", "openrail"),
        ("uses the Unlicense", "unlicense"),
        ("Mulan PSL v2", "mulan-2"),
        ("GNU Library General Public License version 2", "lgpl-2"),
    ):
        assert {d[0] for d in licenses.detections(licenses.only_words(text.encode()), rules)} == {label}


def test_toxic_words_are_found_in_texts_held_out(spark):
    rng = random.Random(3)
    plain, bad = [f"plain{chr(97 + i)}" for i in range(26)], ["vilex", "nastyq", "grimz"]  # made-up insults
    rows = []
    for i in range(300):
        words = rng.choices(plain, k=40)
        if i % 3 == 0:
            words[10:13] = rng.choices(bad, k=3)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (300, None, None), (301, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 200"), docs)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == 302 and got[300].score == got[301].score < 0.3
    for i, text, label in rows[200:]:
        assert (got[i].score >= 0.3) == bool(label)
        assert {text[s.start : s.stop] for s in got[i].spans} <= set(bad)
    nothing = toxicity.fit_toxicity(docs.where("false"), docs)
    assert toxicity.score_toxicity(docs, nothing).count() == 302


def test_toxic_words_are_learned_from_long_texts(spark):
    rng = random.Random(6)
    plain, bad = [f"{chr(97 + i)}plain" for i in range(26)], ["vilex", "nastyq", "grimz"]  # made-up insults
    rows = []
    for i in range(120):
        words = rng.choices(plain, k=4000)
        if i % 2:
            words[::40] = rng.choices(bad, k=100)
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 80"), docs)
    for r in toxicity.score_toxicity(docs.where("doc_id >= 80"), model).collect():
        assert (r.score >= 0.3) == bool(r.doc_id % 2)
    none_fit = toxicity.fit_toxicity(docs, docs, sample_bytes=20000)
    assert not none_fit.weights.any()


def test_rare_toxic_words_are_learned(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    made_up = ["".join(rng.choices(letters, k=9)) for _ in range(560)]
    plain, bad = made_up[:500], made_up[500:]  # made-up insults, each in about 9 of 550 toxic texts
    rows = []
    for i in range(2400):
        words = rng.choices(plain, k=40)
        if i % 4 == 0 or i >= 2280:
            words[20] = bad[i // 4 % 60 if i < 2280 else i % 60]
        rows.append((i, " ".join(words), int(words[20] in bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 2200"), docs)
    for r in toxicity.score_toxicity(docs.where("doc_id >= 2200"), model).collect():
        assert (r.score >= 0.3) == bool(rows[r.doc_id][2])


def test_best_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 6)).astype(float)
    odd = [(300, None), (301, []), (302, [1.0, None]), (303, [float("nan")] * 6), (None, [1.0] * 6)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_inner_products(table.where("vec_id % 7 = 0"), table).collect()
    want = set()
    for q in range(0, 300, 7):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        want |= {(q, n + 1, int(j), int(scores[j])) for n, j in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert topk.top_inner_products(table.where("false"), table).collect() == []


def test_large_components_are_scaled_like_others(spark, tmp_path):
    rows = [(0, [1 / 256, 0.0]), (1, [2.0**44, 0.0]), (2, [2.0**43, 0.0]), (3, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = topk.nearest_embeddings(spark, str(tmp_path)).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2**52), (2, 2**51)]


def test_url_rules(spark):
    urls = [
        ("http://A.Example.org/es/x?q", "a.example.org", "/es/x", "example.org/es/", "block"),
        ("x://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://m.com/de/#a", "m.com", "/de/", "com/de/", "block"),
        ("http://m.com", "m.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, host string")
    rules = spark.createDataFrame(list(url_filter.RULES), "rule string, verdict string")
    got = sorted(map(tuple, url_filter.judge_urls(pages, rules).collect()))
    assert got == [(i, *u[1:]) for i, u in enumerate([*urls, urls[0]])]


def test_pipeline_keeps_one_of_each_group(spark, case):
    folder, rows = case
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.dissimilar_texts):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        if stage is corpus_pipeline.distinct_texts:
            assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "" for _, t in rows})
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "token_ids", "restored"} <= set(out.columns) and out.where("not restored").isEmpty()


def test_short_notices():
    rules = licenses.license_rules()
    for text, label in (
        ("License: MIT", "mit"),
        ("GPL-3.0-or-later", "gpl-3"),
        ("BSD-3-Clause", "bsd-3"),
        ("CC BY-SA 4.0", "cc-by-sa"),
        ("under the terms of the GNU GPL v3", "gpl-3"),
        ("submit license", None),
        ("please cc by mail", None),
    ):
        assert {d[0] for d in licenses.detections(licenses.only_words(text.encode()), rules)} == ({label} - {None}), text


def test_word_numbers_of_many_notices():
    text = licenses.only_words(b"Under the MIT license. License: MIT, " * 500)
    assert [p[1] for p in licenses.phrase_places(text)] == list(range(0, 3000, 6))
    assert all(text.split()[start:stop][-1] in (b"license", b"mit") for _, start, stop, _ in
               licenses.detections(text, licenses.license_rules()))
