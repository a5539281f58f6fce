"""Sketch estimates against exact counts, and streaming counts that resume."""

from __future__ import annotations

import os
import shutil


from basketgraph.plans import survey, survey_sql
from basketgraph.sources.waves import SURVEY_WAVES
from basketgraph.streaming import counts
from tests.compare import assert_same_rows

EXACT_RESPONDENTS = survey_sql.SURVEY_TOKENS_CTE + """
SELECT name, CAST(year AS INTEGER) AS year, count(DISTINCT Respondent) AS n FROM basket GROUP BY name, year
"""

EXACT_PAIRS = survey_sql.SURVEY_TOKENS_CTE + """
SELECT CAST(year AS INTEGER), count(*) FROM (SELECT DISTINCT year, src, dst FROM pairs) GROUP BY year
"""


def test_item_respondents_within_two_percent(spark, sf_dir, duck):
    exact = {(r[0], r[1]): r[2] for r in duck.execute(EXACT_RESPONDENTS).fetchall()}
    got = {(r.name, r.year): r.respondents for r in survey.approx_item_respondents(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.02 * n, key


def test_distinct_pairs_within_two_percent(spark, sf_dir, duck):
    exact = dict(duck.execute(EXACT_PAIRS).fetchall())
    got = {r.year: r.pairs for r in survey.approx_distinct_pairs(spark, sf_dir).collect()}
    assert set(got) == {2017, 2018, 2019}
    for year, est in got.items():
        n = exact.get(year, 0)
        assert abs(est - n) <= 0.02 * n


def test_quantiles_within_one_percent_rank(spark, sf_dir):
    values = {}
    for r in survey.pair_counts_by_year(spark, sf_dir).collect():
        values.setdefault(r.year, []).append(r.sheets)
    got = survey.approx_pair_count_quantiles(spark, sf_dir).collect()
    assert {r.year for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.year])
        n = len(ordered)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], [r.q25, r.q50, r.q75, r.q90]):
            lo = sum(1 for x in ordered if x < v) / n
            hi = sum(1 for x in ordered if x <= v) / n
            assert lo - 0.01 <= q <= hi + 0.01
        assert r.q25 <= r.q50 <= r.q75 <= r.q90


def _copy_wave(src_dir, year, dest, part):
    os.makedirs(dest, exist_ok=True)
    shutil.copy(f"{src_dir}/wave_{year}.parquet", f"{dest}/part-{part}.parquet")


def test_streaming_counts_resume_without_loss(spark, small_dir, tmp_folder):
    sources = {s.year: f"{tmp_folder}/in/{s.year}" for s in SURVEY_WAVES}
    for year, path in sources.items():
        _copy_wave(small_dir, year, path, 0)
    out, ckpt = f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    first = counts.streaming_item_counts(spark, sources, out, ckpt)
    assert_same_rows(first.collect(), survey.item_counts_by_year(spark, small_dir).collect())
    # A second file per wave arrives after the stop: the rows of the first file again.
    for year, path in sources.items():
        _copy_wave(small_dir, year, path, 1)
    second = counts.streaming_item_counts(spark, sources, out, ckpt).collect()
    doubled = [(r.name, r.type, r.year, 2 * r.mentions) for r in first.collect()]
    assert_same_rows(second, doubled)
    # Nothing new: a restart changes nothing.
    third = counts.streaming_item_counts(spark, sources, out, ckpt).collect()
    assert_same_rows(third, doubled)


def test_streaming_pairs_equal_batch_pairs(spark, small_dir, tmp_folder):
    sources = {s.year: f"{tmp_folder}/in/{s.year}" for s in SURVEY_WAVES}
    for year, path in sources.items():
        _copy_wave(small_dir, year, path, 0)
    got = counts.streaming_pair_counts(spark, sources, f"{tmp_folder}/out", f"{tmp_folder}/ckpt")
    assert_same_rows(got.collect(), survey.pair_counts_by_year(spark, small_dir).collect())
