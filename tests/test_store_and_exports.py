"""Repeated store loads, reports of the exploration, CSV exports and closest items, on small made-up rows."""

from __future__ import annotations

from basketgraph.operators import store as S
from basketgraph.plans import graph_files, survey
from basketgraph.sources import snapshots

NODE, EDGE = graph_files.NODE_SCHEMA, graph_files.EDGE_SCHEMA


def write_batch(spark, folder, nodes, edges):
    spark.createDataFrame(nodes, NODE).write.parquet(f"{folder}/node_batch.parquet")
    spark.createDataFrame(edges, EDGE).write.parquet(f"{folder}/edge_batch.parquet")


def test_two_batches_stay_in_one_store_and_a_repeat_adds_nothing(spark, tmp_folder):
    one, two, store = (f"{tmp_folder}/{n}" for n in ("one", "two", "store"))
    write_batch(spark, one, [("A", "ide", "4", "4", "4"), ("B", "ide", "4", "4", "4")], [("A", "B", "1", "1", "1")])
    write_batch(spark, two, [("C", "os", "2", "2", "2"), ("D", "os", "2", "2", "2")], [("C", "D", "1", "0", "1"), ("C", "X", "1", "1", "1")])
    nodes = "label string, kind string, year2017 long, year2018 long, year2019 long, total long"
    edges = ", ".join(f"{c} {'string' if c in ('src', 'dst') else 'long' if 'year' in c else 'double'}" for c in S.relationship_columns())
    spark.createDataFrame([], nodes).write.parquet(f"{one}/stored_nodes.parquet")
    spark.createDataFrame([], edges).write.parquet(f"{one}/stored_edges.parquet")
    graph_files.store_load(spark, one, store)
    for _ in range(2):
        load = graph_files.store_load(spark, two, store)
        assert sorted(r.label for r in load.snapshot.nodes(spark).collect()) == ["A", "B", "C", "D"]
        assert sorted((r.src, r.dst) for r in load.snapshot.edges(spark).collect()) == [("A", "B"), ("C", "D")]
        assert [(r.dst, r.reason) for r in load.quarantine.collect()] == [("X", "missing_endpoint")]
    assert snapshots.latest_snapshot(spark, store) == load.snapshot


def test_exploration_writes_its_rankings(spark, small_dir, tmp_folder):
    found = graph_files.explore(spark, small_dir, f"{tmp_folder}/out")
    tops = spark.read.parquet(f"{tmp_folder}/out/top_vertices").orderBy("rank").collect()
    assert tops == graph_files.top_vertices(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in found.bottom_edges.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_exports_are_read_by_their_own_header(spark, tmp_path):
    # Made-up exports: columns in another order, quotes, line breaks, a backslash before a quote, empty fields.
    rest = "PlatformWorkedWith,FrameworkWorkedWith,OperatingSystem"
    exports = {
        "wave_2017.csv/a.csv": "Respondent,IDE\n",
        "wave_2018.csv/a.csv": f"IDE,Respondent,LanguageWorkedWith,DatabaseWorkedWith,{rest}\n"
        + 2 * 'Vim,7," C, ""D"";\\",,"",NA,Linux\n',
        "wave_2018.csv/b.csv": f'Comment,Respondent,DatabaseWorkedWith,LanguageWorkedWith,{rest},IDE\n"two\nlines",6,SQL,,,,,\n',
        "wave_2019.csv/a.csv": "Respondent,LanguageWorkedWith,DatabaseWorkedWith,PlatformWorkedWith,DevEnviron,"
        "WebFrameWorkedWith,MiscTechWorkedWith,OpSys\n8,Go,,,,,,\n9,,,,,React,,BSD\n",
    }
    for name, text in exports.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    got = sorted(map(tuple, survey.csv_survey_scan(spark, str(tmp_path)).collect()), key=str)
    sheet = (7, 2018, ' C, "D";\\', None, None, "Vim", "NA", "Linux")
    assert got == [
        (6, 2018, None, "SQL", None, None, None, None),
        sheet,
        sheet,
        (8, 2019, "Go", None, None, None, "", None),
        (9, 2019, None, None, None, None, "React", "BSD"),
    ]


def test_closest_items_agree_with_sorting_every_pair(spark, small_dir):
    sides: dict[str, list] = {}
    for r in survey.survey_pair_closeness(spark, small_dir).collect():
        sides.setdefault(r.src, []).append((-r.closeness, -r.total, r.dst.encode()))
        sides.setdefault(r.dst, []).append((-r.closeness, -r.total, r.src.encode()))
    want = {(n, i + 1, p[2].decode(), -p[1], -p[0]) for n, all_ in sides.items() for i, p in enumerate(sorted(all_)[:10])}
    closest = survey.closest_items(spark, small_dir)
    assert set(map(tuple, closest.collect())) == want
    # Pairs meet the totals of their two items once, not once more for the other direction.
    final = closest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Join [") == 2


def test_small_distinct_counts_are_exact(spark, small_dir):
    items = survey.respondent_baskets(spark, small_dir).selectExpr("Respondent", "year", "explode(items) name")
    exact = items.distinct().groupBy("name", "year").count().toDF("name", "year", "respondents")
    got = survey.approx_item_respondents(spark, small_dir).select(*exact.columns)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in exact.collect()}


def test_csv_without_line_breaks_is_split(spark, tmp_folder):
    from basketgraph.sources import files

    rows = spark.range(20000).selectExpr("cast(id as string) AS a", "repeat('x, \"y\" ', 40) AS b", "'' AS c")
    files.write_csv(rows, f"{tmp_folder}/t", single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = files.read_csv(spark, f"{tmp_folder}/t", line_breaks=False)
        assert back.rdd.getNumPartitions() > 1
        assert back.exceptAll(rows).isEmpty() and back.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_duplicate_respondents_by_hand(spark, small_dir, tmp_folder):
    from datetime import datetime

    from pyspark.sql import functions as F

    from basketgraph.plans import survey
    from basketgraph.sources.waves import SURVEY_WAVES

    for spec in SURVEY_WAVES:
        wave = spark.read.parquet(f"{small_dir}/wave_{spec.year}.parquet").limit(0)
        other = next(c for c in wave.columns if c != spec.respondent and wave.schema[c].dataType.simpleString() == "string")
        # Made-up sheets: 1 once, 2 twice the same, 3 with null, empty text and null again, 4 a microsecond apart.
        first, next_ = datetime(2018, 1, 2, 3, 4, 5, 6), datetime(2018, 1, 2, 3, 4, 5, 7)
        rows = [(1, "a", first), (2, "a", first), (2, "a", first), (3, None, None), (3, "", None), (3, None, None)]
        rows += [(4, "a", first), (4, "a", next_)]
        made = spark.createDataFrame(rows, "r int, o string, t timestamp").select(
            F.col("r").alias(spec.respondent), F.col("o").alias(other), F.col("t").alias("SubmittedAt")
        )
        wave.select(*[c for c in wave.columns if c not in made.columns]).unionByName(made, True).write.parquet(
            f"{tmp_folder}/wave_{spec.year}.parquet"
        )
    got = sorted(tuple(r) for r in survey.duplicate_respondents(spark, tmp_folder).collect())
    assert got == [(s.year, *counts) for s in SURVEY_WAVES for counts in ((2, 2, 1), (3, 3, 2), (4, 2, 2))]
