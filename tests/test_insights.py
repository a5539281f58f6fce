"""Item sets, recommendations and alias suggestions against plain versions over the same sheets."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketgraph.functions.tokens import ALIASES
from basketgraph.operators.item_sets import frequent_sets
from basketgraph.operators.recommend import recommendations
from basketgraph.operators.spellings import alike_spellings
from basketgraph.plans import insights, survey_sql
from basketgraph.sources.waves import SURVEY_WAVES
from tests.compare import assert_same_rows


def plain_sets(baskets, least):
    """Grow sets item by item; a set can only be frequent if its smaller ones are."""
    holders = defaultdict(set)
    for i, basket in enumerate(baskets):
        for item in basket:
            holders[item].add(i)
    singles = {(item,): rows for item, rows in sorted(holders.items()) if len(rows) >= least}
    found, level = {}, singles
    while level:
        found |= level
        level = {
            (*items, more): both
            for items, rows in level.items()
            for (more,), others in singles.items()
            if more > items[-1] and len(both := rows & others) >= least
        }
    return {items: len(rows) for items, rows in found.items()}


def plain_recommendations(baskets, closeness, k):
    near = defaultdict(dict)
    for a, b, score in closeness:
        near[a][b] = near[b][a] = score
    rows = []
    for *keys, basket in baskets:
        scores = defaultdict(float)
        for item in basket:
            for other, score in near[item].items():
                if other not in basket:
                    scores[other] += score
        best = sorted(scores, key=lambda name: (-round(scores[name], 9), name))[:k]
        rows += [(*keys, i + 1, name, scores[name]) for i, name in enumerate(best)]
    return rows


def spelling_words(text):
    marks = re.escape("".join(set(string.punctuation) - set("#+")))
    return [w for w in re.split(rf"[\s{marks}]+", text.lower()) if w]


def plain_alike(spellings):
    words = {s: spelling_words(s) for s in spellings if spelling_words(s)}
    for a, b in combinations(sorted(words), 2):
        one, two = words[a], words[b]
        if "".join(one) == "".join(two) or set(one) <= set(two) or set(two) <= set(one):
            yield a, b


def test_item_sets_match_plain_version(spark, small_dir, duck_small):
    baskets = [r[2] for r in duck_small.execute(survey_sql.RESPONDENT_BASKETS_SQL).fetchall()]
    least = -(-len(baskets) // 100)
    want = [(";".join(s), len(s), n) for s, n in plain_sets(baskets, least).items() if len(s) > 1]
    assert_same_rows(insights.frequent_item_sets(spark, small_dir).collect(), want)


@pytest.mark.parametrize("n", [7, 700, 1100])
def test_limit_of_item_sets_is_exact(spark, n):
    least = -(-n // 100)
    rows = [(["a", "b"],)] * least + [(["a", "c"],)] * (least - 1) + [(["d"],)] * (n - 2 * least + 1)
    got = {tuple(r["items"]): r["baskets"] for r in frequent_sets(spark.createDataFrame(rows, "items array<string>")).collect()}
    assert got[("a", "b")] == least
    assert ("a", "c") not in got


def some_baskets(n):
    """Baskets made up for the test: items of low numbers are common, and most baskets differ."""
    return [sorted({f"i{i * j % 17 % (2 + j):02}" for j in range(1, 13)}) for i in range(n)]


def test_item_sets_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("basketgraph.operators.item_sets.BLOCK", 50)
    baskets = some_baskets(600)
    got = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), "0.3").collect()
    want = plain_sets(baskets, 180)
    assert max(map(len, want)) > 2
    assert_same_rows([(";".join(r["items"]), r["baskets"]) for r in got], [(";".join(s), n) for s, n in want.items()])


def test_recommendations_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("basketgraph.operators.recommend.BLOCK", 50)
    monkeypatch.setattr("basketgraph.operators.recommend.SCORES", 100)
    baskets = list(enumerate(some_baskets(300)))
    pairs = [(f"i{a:02}", f"i{b:02}", (a * b % 7 + 1) / 8) for a in range(20) for b in range(a + 1, 20)]
    got = recommendations(
        spark.createDataFrame(baskets, "id long, items array<string>"),
        spark.createDataFrame(pairs, "src string, dst string, closeness double"),
        3,
    )
    assert_same_rows(got.collect(), plain_recommendations(baskets, pairs, 3))


def test_no_baskets(spark):
    none = spark.createDataFrame([], "id long, items array<string>")
    assert frequent_sets(none).collect() == []
    assert recommendations(none, spark.createDataFrame([], "src string, dst string, closeness double")).collect() == []


def test_recommendations_match_plain_version(spark, small_dir, duck_small):
    baskets = duck_small.execute(survey_sql.RESPONDENT_BASKETS_SQL).fetchall()
    pairs = duck_small.execute(f"SELECT src, dst, closeness FROM ({survey_sql.SURVEY_PAIR_CLOSENESS_SQL})").fetchall()
    got = insights.respondent_recommendations(spark, small_dir)
    assert got.columns == ["Respondent", "year", "rank", "name", "score"]
    assert_same_rows(got.collect(), plain_recommendations(baskets, pairs, 5))


def test_recommendations_of_repeated_sheets_and_ties(spark):
    baskets = [(1, ["a"]), (1, ["a"]), (2, ["a", "b"]), (3, ["z"])]
    pairs = [("a", "c", 0.5), ("a", "b", 0.5), ("b", "d", 0.25), ("a", "d", 0.25)]
    got = recommendations(
        spark.createDataFrame(baskets, "id long, items array<string>"),
        spark.createDataFrame(pairs, "src string, dst string, closeness double"),
        2,
    )
    want = [(1, 1, "b", 0.5), (1, 2, "c", 0.5)] * 2 + [(2, 1, "c", 0.5), (2, 2, "d", 0.5)]
    assert_same_rows(got.collect(), want)


def test_recommendations_of_fewer_items_than_asked_for(spark):
    baskets = [(None, ["a"]), (1, ["a", "b", "c", "d"]), (2, []), (3, ["a", "b"])]
    pairs = [("a", "b", 0.5), ("a", "c", 0.25), ("b", "c", 0.5)]
    got = recommendations(
        spark.createDataFrame(baskets, "id long, items array<string>"),
        spark.createDataFrame(pairs, "src string, dst string, closeness double"),
        9,
    )
    assert_same_rows(got.collect(), [(None, 1, "b", 0.5), (None, 2, "c", 0.25), (3, 1, "c", 0.75)])


def test_alike_spellings(spark):
    names = ["Node.js", "nodejs", "NodeJS", "C", "C#", "C++", "Visual Studio", "Visual Studio Code", "Code", "--", "IBM DB2", "DB2 / IBM", "a a b", "a b"]
    spellings = spark.createDataFrame([(t, n) for t in ("x", "y") for n in names], "type string, raw string")
    want = [(t, a, b) for t in ("x", "y") for a, b in plain_alike(names)]
    assert ("x", "C", "C#") not in want and ("x", "Node.js", "nodejs") in want
    assert_same_rows(alike_spellings(spellings).collect(), want)


def test_alias_suggestions_match_plain_version(spark, sf_dir, duck):
    rows = duck.execute(survey_sql.NORMALIZE_ALIASES_SQL).fetchall()
    mentions = {(field, raw): n for raw, field, _, n in rows}
    fields = defaultdict(set)
    for field, raw in mentions:
        fields[field].add(raw)
    got = insights.alias_suggestions(spark, sf_dir).collect()
    want = [
        (f, a, b, mentions[f, a], mentions[f, b], ALIASES.get(a, a) == ALIASES.get(b, b))
        for f, names in fields.items()
        for a, b in plain_alike(names)
    ]
    assert_same_rows([(*r[:5], r["known"]) for r in got], want)
    assert all(0 <= r["shared_years"] <= 3 for r in got)
    known = Counter((r["type"], frozenset(r[1:3])) for r in got if r["known"])
    both = [(f, frozenset(pair)) for f, names in fields.items() for pair in ALIASES.items() if set(pair) <= names]
    assert both and all(known[pair] == 1 for pair in both)


def test_shared_years(spark, tmp_folder):
    columns = {2017: "HaveWorkedLanguage", 2018: "LanguageWorkedWith", 2019: "LanguageWorkedWith"}
    cells = {2017: "C Sharp;Go", 2018: "C-Sharp;C Sharp", 2019: "C-Sharp"}
    for spec in SURVEY_WAVES:
        row = {name: None for name in spec.raw_columns()} | {spec.respondent: 1, columns[spec.year]: cells[spec.year]}
        schema = ", ".join(f"{c} {'long' if c == spec.respondent else 'string'}" for c in row)
        spark.createDataFrame([tuple(row.values())], schema).write.parquet(f"{tmp_folder}/wave_{spec.year}.parquet")
    got = insights.alias_suggestions(spark, tmp_folder).collect()
    assert [tuple(r) for r in got] == [("language", "C Sharp", "C-Sharp", 2, 2, 1, False)]
