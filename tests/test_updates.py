"""Updating the published item graph with delivered exports."""

from __future__ import annotations

import pytest

from basketgraph.plans import survey, survey_sql, updates
from basketgraph.sources import files
from tests.compare import assert_same_rows

TABLE = "bigint, y2018 bigint, y2019 bigint"


def test_without_exports_the_graph_is_that_of_the_waves(spark, small_dir, duck_small, tmp_folder):
    got = updates.update_graph(spark, small_dir, {}, f"{tmp_folder}/store", f"{tmp_folder}/out")
    assert_same_rows(got.collect(), duck_small.execute(survey_sql.SURVEY_PAIR_CLOSENESS_SQL).fetchall())
    vertices = files.read_csv(spark, f"{tmp_folder}/out/vertices", f"name string, type string, y2017 {TABLE}")
    assert_same_rows(vertices.collect(), duck_small.execute(survey_sql.VERTEX_TABLE_SQL).fetchall())
    edges = files.read_csv(spark, f"{tmp_folder}/out/edges", f"src string, dst string, y2017 {TABLE}")
    assert_same_rows(edges.collect(), duck_small.execute(survey_sql.EDGE_TABLE_SQL).fetchall())


def test_exports_are_added_once(spark, small_dir, tmp_folder):
    one, two = f"{tmp_folder}/2018-00.csv", f"{tmp_folder}/2019-00.csv"
    # Answers made up for the test.
    with open(one, "w") as f:
        f.write('Respondent,IDE,LanguageWorkedWith\n1,Vim,"Go;Zig"\n1,Vim,"Go;Zig"\n2,,\n')
    with open(two, "w") as f:
        f.write('LanguageWorkedWith,Respondent\n"Zig;Go;Go",7\nZig,8\nGo,9\n')

    def run(**exports):
        named = {f"{name[1:]}-00.csv": path for name, path in exports.items()}
        rows = updates.update_graph(spark, small_dir, named, f"{tmp_folder}/store", f"{tmp_folder}/out").collect()
        return {(r["src"], r["dst"]): tuple(r[2:]) for r in rows}

    before = run()
    assert ("Go", "Zig") not in before
    first = run(y2018=one)
    assert first["Go", "Zig"] == (0, 2, 0, 2, 1.0)
    both = run(y2018=one, y2019=two)
    assert both["Go", "Zig"] == (0, 2, 1, 3, 0.75)
    assert run(y2019=two) == both
    items = {r["name"]: r["total"] for r in survey.item_respondents(spark, small_dir).collect()}
    old = before.get(("Go", "Vim"), (0, 0, 0, 0))
    assert both["Go", "Vim"][3] == old[3] + 2
    assert both["Go", "Vim"][4] == pytest.approx((old[3] + 2) / min(items.get("Go", 0) + 4, items.get("Vim", 0) + 2))


def test_exports_of_unknown_years_are_refused(spark, small_dir, tmp_folder):
    with pytest.raises(ValueError, match="survey year"):
        updates.update_graph(spark, small_dir, {"1999-00.csv": tmp_folder}, f"{tmp_folder}/store", f"{tmp_folder}/out")
