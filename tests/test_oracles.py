"""Every job with a SQL statement of what it returns matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from basketgraph.plans import graph_files, graph_sql, orders, orders_sql, survey, survey_sql
from tests.compare import assert_same_rows

CASES = [
    (survey.harmonized_responses, survey_sql.HARMONIZED_RESPONSES_SQL),
    (survey.item_tokens, survey_sql.ITEM_TOKENS_SQL),
    (survey.item_counts_by_year, survey_sql.ITEM_COUNTS_BY_YEAR_SQL),
    (survey.normalize_aliases, survey_sql.NORMALIZE_ALIASES_SQL),
    (survey.vertex_table, survey_sql.VERTEX_TABLE_SQL),
    (survey.respondent_baskets, survey_sql.RESPONDENT_BASKETS_SQL),
    (survey.basket_pairs, survey_sql.BASKET_PAIRS_SQL),
    (survey.pair_counts_by_year, survey_sql.PAIR_COUNTS_BY_YEAR_SQL),
    (survey.edge_table, survey_sql.EDGE_TABLE_SQL),
    (survey.edge_table_first_seen, survey_sql.EDGE_TABLE_FIRST_SEEN_SQL),
    (survey.self_pair_counts, survey_sql.SELF_PAIR_COUNTS_SQL),
    (survey.item_respondents, survey_sql.ITEM_RESPONDENTS_SQL),
    (survey.survey_pair_closeness, survey_sql.SURVEY_PAIR_CLOSENESS_SQL),
    (survey.vertex_name_conflicts, survey_sql.VERTEX_NAME_CONFLICTS_SQL),
    (survey.sorted_vertices, survey_sql.SORTED_VERTICES_SQL),
    (survey.sorted_edges, survey_sql.SORTED_EDGES_SQL),
    (survey.edge_table_head, survey_sql.EDGE_TABLE_HEAD_SQL),
    (survey.edge_distance, survey_sql.EDGE_DISTANCE_SQL),
    (survey.survey_to_scored_graph, survey_sql.SURVEY_TO_SCORED_GRAPH_SQL),
    (survey.item_trends, survey_sql.ITEM_TRENDS_SQL),
    (survey.duplicate_respondents, survey_sql.DUPLICATE_RESPONDENTS_SQL),
    (orders.order_attribute_graph, orders_sql.ORDER_ATTRIBUTE_GRAPH_SQL),
    (orders.order_attribute_vertices, orders_sql.ORDER_ATTRIBUTE_VERTICES_SQL),
    (orders.order_attribute_top_pairs, orders_sql.ORDER_ATTRIBUTE_TOP_PAIRS_SQL),
    (orders.part_graph_edges, orders_sql.PART_GRAPH_EDGES_SQL),
    (graph_files.cast_counts, graph_sql.CAST_COUNTS_SQL),
    (graph_files.vertex_properties, graph_sql.VERTEX_PROPERTIES_SQL),
    (graph_files.symmetrize_edges, graph_sql.SYMMETRIZE_EDGES_SQL),
    (graph_files.filter_vertices, graph_sql.FILTER_VERTICES_SQL),
    (graph_files.filter_edges, graph_sql.FILTER_EDGES_SQL),
    (graph_files.top_vertices, graph_sql.TOP_VERTICES_SQL),
    (graph_files.bottom_edges, graph_sql.BOTTOM_EDGES_SQL),
    (graph_files.bfs_reach_levels, graph_sql.BFS_REACH_LEVELS_SQL),
    (graph_files.scored_graph, graph_sql.SCORED_GRAPH_SQL),
    (graph_files.upsert_vertices, graph_sql.UPSERT_VERTICES_SQL),
    (graph_files.duplicate_keys, graph_sql.DUPLICATE_KEYS_SQL),
    (graph_files.edge_endpoints, graph_sql.EDGE_ENDPOINTS_SQL),
    (graph_files.edge_quarantine, graph_sql.EDGE_QUARANTINE_SQL),
    (graph_files.parallel_edges, graph_sql.PARALLEL_EDGES_SQL),
    (graph_files.graph_exploration, graph_sql.GRAPH_EXPLORATION_SQL),
    (graph_files.directed_bfs_paths, graph_sql.DIRECTED_BFS_PATHS_SQL),
    (graph_files.shortest_path, graph_sql.SHORTEST_PATH_SQL),
    (orders.order_attribute_bfs, orders_sql.ORDER_ATTRIBUTE_BFS_SQL),
    (orders.part_graph_bfs_levels, orders_sql.PART_GRAPH_BFS_LEVELS_SQL),
    (orders.part_shortest_paths, orders_sql.PART_SHORTEST_PATHS_SQL),
    (orders.part_path_steps, orders_sql.PART_PATH_STEPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir).collect(), duck.execute(sql).fetchall())


def test_store_load_matches_sql(spark, sf_dir, duck, tmp_folder):
    got = graph_files.graph_store_load(spark, sf_dir, tmp_folder).collect()
    assert_same_rows(got, duck.execute(graph_sql.GRAPH_STORE_LOAD_SQL).fetchall())


def test_merge_by_key_matches_sql(spark, sf_dir, duck, tmp_folder):
    got = graph_files.merge_edges_by_key(spark, sf_dir, tmp_folder).collect()
    assert_same_rows(got, duck.execute(graph_sql.MERGE_EDGES_BY_KEY_SQL).fetchall())


def test_ingestion_writes_both_tables(spark, sf_dir, duck, tmp_folder):
    got = survey.survey_ingestion(spark, sf_dir, tmp_folder).collect()
    assert_same_rows(got, duck.execute(survey_sql.VERTEX_TABLE_SQL).fetchall())
    schema = "src string, dst string, y2017 bigint, y2018 bigint, y2019 bigint"
    from basketgraph.sources import files

    edges = files.read_csv(spark, f"{tmp_folder}/edges", schema).collect()
    assert_same_rows(edges, duck.execute(survey_sql.EDGE_TABLE_SQL).fetchall())
    # A rerun overwrites instead of appending.
    again = survey.survey_ingestion(spark, sf_dir, tmp_folder).collect()
    assert_same_rows(again, got)


def test_json_export_round_trips(spark, sf_dir, duck, tmp_folder):
    got = survey.graph_json_export(spark, sf_dir, tmp_folder).collect()
    assert_same_rows(got, duck.execute(survey_sql.VERTEX_TABLE_SQL).fetchall())


def test_csv_export_round_trips(spark, sf_dir, duck, tmp_folder):
    got = graph_files.graph_csv_export(spark, sf_dir, tmp_folder).collect()
    assert_same_rows(got, duck.execute(graph_sql.GRAPH_CSV_EXPORT_SQL).fetchall())
    vertices = graph_files.read_vertex_csv(spark, f"{tmp_folder}/vertices")
    assert vertices.columns == ["id", "type", "y2017", "y2018", "y2019"]
    assert vertices.count() == duck.execute("SELECT count(*) FROM node_batch").fetchall()[0][0]


@pytest.mark.parametrize("by_key", [False, True])
def test_repeat_load_changes_nothing(spark, sf_dir, tmp_folder, by_key):
    from basketgraph.sources import snapshots

    first = graph_files.store_load(spark, sf_dir, tmp_folder, by_key=by_key).snapshot
    again = graph_files.load_batch(
        graph_files.node_file(spark, sf_dir),
        graph_files.edge_file(spark, sf_dir),
        first.nodes(spark),
        first.edges(spark),
        by_key,
    )
    assert_same_rows(again.edges.collect(), first.edges(spark).collect())
    assert_same_rows(again.nodes.drop("origin").collect(), first.nodes(spark).drop("origin").collect())
    assert snapshots.latest_snapshot(spark, tmp_folder) == first
    quarantine = graph_files.snap_quarantine(spark, first)
    assert {r.reason for r in quarantine.collect()} <= {"missing_endpoint", "null_count"}


# Searches run jobs level by level while they are built, so only one-plan jobs are listed.
ITERATIVE = {"order_attribute_bfs", "part_graph_bfs_levels", "part_shortest_paths", "part_path_steps"}
PLAN_JOBS = [
    c[0] for c in CASES if c[0].__module__.endswith(("survey", "orders")) and c[0].__name__ not in ITERATIVE
] + [
    graph_files.cast_counts,
    graph_files.symmetrize_edges,
    graph_files.scored_graph,
    graph_files.upsert_vertices,
    graph_files.edge_endpoints,
    graph_files.edge_quarantine,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_waves_read_from_csv_exports(spark, sf_dir, tmp_folder):
    from basketgraph.operators import baskets as B
    from basketgraph.operators import counting as C
    from basketgraph.sources import files
    from basketgraph.sources.waves import SURVEY_WAVES, SURVEY_YEARS, read_harmonized, read_waves

    for year, wave in read_waves(spark, sf_dir).items():
        files.write_csv(wave, f"{tmp_folder}/wave_{year}.csv")
    from_csv = read_harmonized(spark, tmp_folder, SURVEY_WAVES, fmt="csv")
    from_parquet = read_harmonized(spark, sf_dir)
    assert_same_rows(from_csv.collect(), from_parquet.collect())
    got = C.vertex_counts(B.item_tokens(from_csv), SURVEY_YEARS).collect()
    assert_same_rows(got, survey.vertex_table(spark, sf_dir).collect())


def test_row_and_token_order_do_not_change_the_edge_table(spark, small_dir):
    import random
    import re

    from basketgraph.operators import baskets as B
    from basketgraph.operators import counting as C
    from basketgraph.sources.waves import SURVEY_YEARS, harmonize, read_waves

    rnd = random.Random(5)
    waves = read_waves(spark, small_dir)
    shuffled = {}
    for year, wave in waves.items():
        rows = [r.asDict() for r in wave.collect()]
        rnd.shuffle(rows)
        for r in rows:
            for k, v in r.items():
                if isinstance(v, str) and ";" in v:
                    parts = re.split(r";", v)
                    rnd.shuffle(parts)
                    r[k] = ";".join(parts)
        shuffled[year] = spark.createDataFrame(rows, wave.schema)
    want = C.edge_counts(B.pairs(B.baskets(harmonize(waves))), SURVEY_YEARS).collect()
    got = C.edge_counts(B.pairs(B.baskets(harmonize(shuffled))), SURVEY_YEARS).collect()
    assert_same_rows(got, want)


def test_closeness_lies_in_unit_interval(spark, sf_dir):
    rows = survey.survey_pair_closeness(spark, sf_dir).collect()
    assert rows and all(0 < r.closeness <= 1 and r.src < r.dst for r in rows)
    assert all(r.total == r.y2017 + r.y2018 + r.y2019 for r in rows)
