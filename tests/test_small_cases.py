"""Small hand-made cases: tokens, baskets, pairs, scores, merges and files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketgraph.functions.counts import parse_count
from basketgraph.functions.tokens import basket, cell_tokens
from basketgraph.operators import baskets as B
from basketgraph.operators import counting as C
from basketgraph.operators import store as S
from basketgraph.plans.survey import pair_closeness
from basketgraph.sources import files, snapshots
from basketgraph.sources.waves import SURVEY_WAVES, harmonize
from tests.compare import assert_same_rows

W17 = "Respondent long, HaveWorkedLanguage string, HaveWorkedDatabase string, HaveWorkedPlatform string, IDE string, HaveWorkedFramework string"
W18 = "Respondent long, LanguageWorkedWith string, DatabaseWorkedWith string, PlatformWorkedWith string, IDE string, FrameworkWorkedWith string, OperatingSystem string"
W19 = "Respondent long, LanguageWorkedWith string, DatabaseWorkedWith string, PlatformWorkedWith string, DevEnviron string, WebFrameWorkedWith string, MiscTechWorkedWith string, OpSys string"


@pytest.fixture(scope="module")
def sheets(spark):
    waves = {
        2017: spark.createDataFrame([(1, "Scala; Java", "NA", "Windows Desktop", "NA", "NA")], W17),
        2018: spark.createDataFrame([(2, "Java;Scala", "NA", "NA", "Vim", "NA", "NA")], W18),
        2019: spark.createDataFrame(
            [
                (3, "Java;Other(s):", "NA", "Windows", "NA", "Spring", "NA", "Windows"),
                (4, "Go", None, "N/A", "NA", "NA", "NA", "NA"),
                (5, "NA", "NA", "NA", "NA", "NA", "NA", "NA"),
            ],
            W19,
        ),
    }
    return harmonize(waves, SURVEY_WAVES)


def test_vertices_of_small_survey(sheets):
    got = C.vertex_counts(B.item_tokens(sheets), [2017, 2018, 2019]).collect()
    want = [
        ("Spring", "framework", 0, 0, 1),
        ("Vim", "ide", 0, 1, 0),
        ("Go", "language", 0, 0, 1),
        ("Java", "language", 1, 1, 1),
        ("Scala", "language", 1, 1, 0),
        ("Windows", "os", 0, 0, 1),
        ("Windows", "platform", 1, 0, 1),
    ]
    assert_same_rows(got, want)


def test_edges_and_closeness_of_small_survey(sheets):
    fields = ["language", "database", "platform", "ide", "framework", "os"]
    got = pair_closeness(sheets, fields, [2017, 2018, 2019]).select(
        "src", "dst", "y2017", "y2018", "y2019", "closeness"
    )
    want = [
        ("Java", "Scala", 1, 1, 0, 1.0),
        ("Java", "Spring", 0, 0, 1, 1.0),
        ("Java", "Vim", 0, 1, 0, 1.0),
        ("Java", "Windows", 1, 0, 1, 1.0),
        ("Scala", "Vim", 0, 1, 0, 1.0),
        ("Scala", "Windows", 1, 0, 0, 0.5),
        ("Spring", "Windows", 0, 0, 1, 1.0),
    ]
    assert_same_rows(got.collect(), want)


def test_first_seen_orientation(sheets):
    ordered = B.pairs(B.baskets(sheets, order="first_seen"))
    got = C.edge_counts(ordered, [2017, 2018, 2019]).collect()
    rows = {(r.src, r.dst): (r.y2017, r.y2018, r.y2019) for r in got}
    assert rows[("Scala", "Java")] == (1, 0, 0)
    assert rows[("Java", "Scala")] == (0, 1, 0)
    assert ("Windows", "Spring") in rows


def test_self_pairs_count_item_named_twice(sheets):
    got = C.spread_by_period(B.self_pairs(sheets), ["name"], [2017, 2018, 2019]).collect()
    assert_same_rows(got, [("Windows", 0, 0, 1)])


def test_alias_collapses_two_spellings(spark):
    df = spark.createDataFrame([(1, 2019, "HTML;HTML/CSS;Go")], "Respondent long, year int, language string")
    got = B.pairs(B.baskets(df, ["language"])).select("src", "dst").collect()
    assert_same_rows(got, [("Go", "HTML/CSS")])


def test_declared_period_without_rows_is_zero(sheets):
    got = C.vertex_counts(B.item_tokens(sheets), [2017, 2018, 2019, 2020])
    assert got.where("y2020 != 0").count() == 0


def test_basket_of_n_items_gives_all_pairs(spark):
    # Invented cells with padding, empties, sentinels and repeats.
    cells = [" a ; b;;c; a ;NA;Other(s):;N/A; d ;", "x", None, "p;q", ";;"]
    df = spark.createDataFrame([(i, 2019, c) for i, c in enumerate(cells)], "Respondent long, year int, f string")
    bk = B.baskets(df, ["f"]).collect()
    sizes = {r.Respondent: len(r["items"]) for r in bk}
    assert sizes == {0: 4, 1: 1, 3: 2}
    pairs = B.pairs(B.baskets(df, ["f"])).groupBy("Respondent").count().collect()
    assert {r.Respondent: r["count"] for r in pairs} == {0: 6, 3: 1}
    assert B.pairs(B.baskets(df, ["f"])).where("src >= dst").count() == 0


def test_sheet_is_split_once_and_like_its_cells(spark):
    # Invented cells: missing, blank, padded, repeated over cells, and with separators at their ends.
    first = [None, "", " ", "NA", " NA ;x", "\tGo ;\n C;;", "HTML;HTML/CSS", "a\x0b;\x0bc\f; d e ;N/A", "b;a;b"]
    second = [None, "b; HTML ", ";Other(s):;Linux Desktop;;a", ";"]
    df = spark.createDataFrame([(a, b) for a in first for b in second], "a string, b string")
    cells = F.concat(cell_tokens("a"), cell_tokens("b"))
    got = df.select("a", "b", basket(["a", "b"]).alias("sorted"), basket(["a", "b"], order="first_seen").alias("seen"))
    want = df.select("a", "b", F.array_sort(F.array_distinct(cells)), F.array_distinct(cells))
    assert list(map(tuple, got.collect())) == list(map(tuple, want.collect()))
    plan = df.select(basket(["a", "b"]).alias("items"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_token_order_does_not_change_counts(spark):
    a = spark.createDataFrame([(1, 2019, "b;a;c")], "Respondent long, year int, f string")
    b = spark.createDataFrame([(1, 2019, "c;b;a")], "Respondent long, year int, f string")
    ea = C.edge_counts(B.pairs(B.baskets(a, ["f"])), [2019]).collect()
    eb = C.edge_counts(B.pairs(B.baskets(b, ["f"])), [2019]).collect()
    assert_same_rows(ea, eb)


def test_parse_count(spark):
    texts = ["12", " 7 ", "12.7", "-3.5", "+4", "", "n/a", None, "1e3", "99999999999999999999", "3.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_count("t")).collect()]
    assert got == [12, 7, 12, -3, 4, None, None, None, None, None, None, None]


def test_upsert_and_duplicate_keys(spark):
    stored = spark.createDataFrame(
        [("A", "ide", 1, 1, 1, 3), ("C", "os", 1, 0, 0, 1)],
        "label string, kind string, year2017 long, year2018 long, year2019 long, total long",
    )
    batch_file = spark.createDataFrame(
        [("A", "ide", "0", "0", "9"), ("A", "os", "4", "5", "0"), ("B", "language", "1", "2", "3")],
        "name string, type string, y2017 string, y2018 string, y2019 string",
    )
    assert_same_rows(S.duplicate_keys(batch_file).collect(), [("A", 2)])
    up = S.upsert_vertices(S.vertex_properties(batch_file), stored)
    want = [
        ("A", "os", 4, 5, 0, 9, "batch"),
        ("B", "language", 1, 2, 3, 6, "batch"),
        ("C", "os", 1, 0, 0, 1, "stored"),
    ]
    assert_same_rows(up.collect(), want)
    again = S.upsert_vertices(S.vertex_properties(batch_file), up.drop("origin"))
    assert_same_rows(again.drop("origin").collect(), [w[:6] for w in want])


def test_merge_keeps_parallel_edges_and_drops_missing_endpoints(spark):
    nodes = spark.createDataFrame(
        [("A", "ide", 4, 4, 4, 12), ("B", "os", 2, 2, 2, 6)],
        "label string, kind string, year2017 long, year2018 long, year2019 long, total long",
    )
    batch = spark.createDataFrame(
        [("A", "B", "1", "0", "0"), ("A", "B", "2", "0", "0"), ("A", "X", "1", "0", "0"), ("A", "B", "1", "0", "0")],
        "src string, dst string, y2017 string, y2018 string, y2019 string",
    )
    scored = S.score_edges(S.accepted_edges(S.parsed_edges(batch), nodes), nodes)
    stored = scored.where("year2017 = 1")
    merged = S.merge_edges(stored, scored)
    assert merged.where("dst = 'X'").count() == 0
    assert merged.where("src = 'A' and dst = 'B'").count() == 2
    assert S.merge_edges(merged, scored).count() == merged.count()
    by_key = S.merge_edges_by_key(stored, scored).collect()
    assert [(r.src, r.dst, r.year2017) for r in by_key] == [("A", "B", 2)]
    refused = S.edge_quarantine(batch, nodes).collect()
    assert [(r.dst, r.reason) for r in refused] == [("X", "missing_endpoint")]


def test_csv_round_trip_keeps_every_value(spark, tmp_folder):
    # Invented names that exercise quoting, spaces, nulls and non-ASCII text.
    rows = [
        ('say "a," ok', "7", None),
        (" lead", "trail ", ""),
        ("C#", "C++", ".NET"),
        ("naïve/é", "a\nb", "\\x"),
        ("dup", "1", "2"),
        ("dup", "1", "2"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    files.write_csv(df, f"{tmp_folder}/t")
    files.write_csv(df, f"{tmp_folder}/t")
    back = files.read_csv_columns(spark, f"{tmp_folder}/t", ["a", "b", "c"]).collect()
    assert_same_rows(back, rows)


def test_snapshot_survives_a_stopped_load(spark, tmp_folder):
    nodes = spark.createDataFrame([("A", 1)], "label string, n long")
    edges = spark.createDataFrame([("A", "A")], "src string, dst string")
    assert snapshots.latest_snapshot(spark, tmp_folder) is None
    first = snapshots.write_snapshot(spark, tmp_folder, nodes, edges)
    stopped = snapshots.new_snapshot_path(tmp_folder)
    snapshots.write_table(nodes, stopped, "nodes")
    assert snapshots.latest_snapshot(spark, tmp_folder) == first
    second = snapshots.write_snapshot(spark, tmp_folder, nodes, edges)
    assert snapshots.latest_snapshot(spark, tmp_folder) == second


def test_no_python_evaluation_in_survey_plan(spark, sf_dir):
    from basketgraph.plans import survey

    plan = survey.survey_pair_closeness(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_trends_of_odd_sheets(spark, tmp_folder):
    from basketgraph.plans import survey

    waves = {
        2017: ([(1, "Go", None, "", "NA", " ; ")], W17),
        2018: ([(2, "Go;Go; C", None, None, None, None, None)] * 2 + [(3, "C", None, None, None, None, "NA")], W18),
        2019: ([(4, "NA", "C", None, None, None, None, None), (4, None, None, None, None, None, None, None)], W19),
    }
    for year, (rows, schema) in waves.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/wave_{year}.parquet")
    want = [
        ("Go", "language", 1.0, 2 / 3, None, 2 / 3 - 1),
        ("C", "language", 0.0, 1.0, None, 1.0),
        ("C", "database", None, None, 1.0, None),
    ]
    assert_same_rows(survey.item_trends(spark, tmp_folder).collect(), want)


@pytest.mark.parametrize("name", ["survey_pair_closeness", "survey_to_scored_graph", "item_trends"])
def test_survey_jobs_read_each_wave_once(spark, sf_dir, name):
    """Items, pairs and both endpoint sides, or items and their totals, come from one shared aggregate.

    The waves are scanned once, and the two generators that turn sheets into
    tokens and pairs appear once in the final plan, not once per side.
    """
    from basketgraph.plans import survey

    df = getattr(survey, name)(spark, sf_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == len(SURVEY_WAVES)
    assert final.count("Generate ") == 2


def test_top_k_plans_without_full_sort(spark, sf_dir):
    from basketgraph.plans import graph_files

    plan = graph_files.top_vertices(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_order_filter_reaches_the_scan(spark, sf_dir):
    from basketgraph.plans import orders

    plan = orders.dated_orders(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "o_orderdate" in plan.split("PushedFilters")[1][:200]


def _python_basket(cells):
    import re

    from basketgraph.functions.tokens import ALIASES, SENTINELS

    items = set()
    for cell in cells:
        if cell is None:
            continue
        for tok in re.split(r"\s*;\s*", cell.strip()):
            if tok and tok not in SENTINELS:
                items.add(ALIASES.get(tok, tok))
    return sorted(items)


def test_baskets_and_pairs_agree_with_python(spark):
    import random

    rnd = random.Random(11)
    # Made-up answer words, including sentinels, aliases, case variants and padding.
    words = ["Go", "go", "C#", "C++", ".NET", "HTML", "HTML/CSS", "Mac OS", "MacOS", "NA", "N/A",
             "Other(s):", "", " ", "Node, js", "Émile", "Windows Desktop", "Windows"]
    rows = []
    for i in range(300):
        cells = []
        for _ in range(3):
            if rnd.random() < 0.15:
                cells.append(None)
            else:
                toks = [rnd.choice(words) for _ in range(rnd.randrange(0, 6))]
                cells.append((" " if rnd.random() < 0.3 else "") + (" ; " if rnd.random() < 0.5 else ";").join(toks))
        rows.append((i, 2019, *cells))
    df = spark.createDataFrame(rows, "Respondent long, year int, a string, b string, c string")
    got_baskets = {r.Respondent: list(r["items"]) for r in B.baskets(df, ["a", "b", "c"]).collect()}
    want_baskets = {i: _python_basket(r[2:]) for i, r in enumerate(rows) if _python_basket(r[2:])}
    assert got_baskets == want_baskets
    got_pairs = sorted((r.Respondent, r.src, r.dst) for r in B.pairs(B.baskets(df, ["a", "b", "c"])).collect())
    want_pairs = sorted(
        (i, x, y) for i, items in want_baskets.items() for j, x in enumerate(items) for y in items[j + 1:]
    )
    assert got_pairs == want_pairs


def test_a_long_alias_dictionary_is_a_table(spark, small_dir):
    from basketgraph.functions.tokens import ALIASES
    from basketgraph.operators import baskets as B
    from basketgraph.sources.waves import read_harmonized

    sheets = read_harmonized(spark, small_dir)
    few = B.alias_rows(sheets, ALIASES)
    many = few.union(spark.range(1_000_000).selectExpr("concat('old ', id)", "concat('new ', id)"))
    for build in (B.item_tokens, B.alias_table):
        short, long = build(sheets, aliases=ALIASES), build(sheets, aliases=many)
        assert short.columns == long.columns
        assert short.exceptAll(long).isEmpty() and long.exceptAll(short).isEmpty()
