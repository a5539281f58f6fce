"""Expected-result SQL (DuckDB dialect) for the vertex/edge file and store jobs, used by the tests.

``node_batch``, ``edge_batch``, ``stored_nodes`` and ``stored_edges`` are
registered as views under their own names.
"""

from __future__ import annotations


def _parse(col: str) -> str:
    """A text count parsed to BIGINT: sign and digits, a decimal truncated, else null."""
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


PARSED_CTE = f"""
WITH nodes AS (
  SELECT name, type, {_parse('y2017')} AS y2017, {_parse('y2018')} AS y2018, {_parse('y2019')} AS y2019
  FROM node_batch),
edges AS (
  SELECT DISTINCT src, dst, {_parse('y2017')} AS y2017, {_parse('y2018')} AS y2018,
         {_parse('y2019')} AS y2019
  FROM edge_batch),
sym_pairs AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b,
         sum(y2017) AS y2017, sum(y2018) AS y2018, sum(y2019) AS y2019
  FROM edges GROUP BY ALL),
sym AS (
  SELECT a AS src, b AS dst, y2017, y2018, y2019 FROM sym_pairs
  UNION ALL SELECT b, a, y2017, y2018, y2019 FROM sym_pairs WHERE a <> b),
vertices AS (SELECT DISTINCT name AS id, type, y2017, y2018, y2019, y2017 + y2018 + y2019 AS total FROM nodes),
props AS (
  SELECT name AS label, type AS kind, y2017 AS year2017, y2018 AS year2018, y2019 AS year2019,
         y2017 + y2018 + y2019 AS total
  FROM nodes),
batch AS (
  SELECT label, arg_max_null(kind, (kind, year2017, year2018, year2019)) AS kind,
         arg_max_null(year2017, (kind, year2017, year2018, year2019)) AS year2017,
         arg_max_null(year2018, (kind, year2017, year2018, year2019)) AS year2018,
         arg_max_null(year2019, (kind, year2017, year2018, year2019)) AS year2019
  FROM props GROUP BY label),
batch_nodes AS (SELECT *, year2017 + year2018 + year2019 AS total FROM batch),
upserted AS (
  SELECT label, kind, year2017, year2018, year2019, total, 'stored' AS origin FROM stored_nodes
  WHERE label NOT IN (SELECT label FROM batch_nodes)
  UNION ALL SELECT label, kind, year2017, year2018, year2019, total, 'batch' FROM batch_nodes)
"""


def _scored(nodes: str) -> str:
    def yearly(y: int) -> str:
        return (
            f"CAST(e.y{y} AS DOUBLE) / (CASE WHEN l.year{y} IS NULL OR r.year{y} IS NULL THEN NULL "
            f"WHEN l.year{y} = 0 OR r.year{y} = 0 THEN 0.001 ELSE least(l.year{y}, r.year{y}) END) "
            f"AS closeness{y}"
        )

    return f"""
SELECT e.src, e.dst, e.y2017 AS year2017, e.y2018 AS year2018, e.y2019 AS year2019,
       {yearly(2017)}, {yearly(2018)}, {yearly(2019)},
       CAST(e.y2017 + e.y2018 + e.y2019 AS DOUBLE) /
         nullif(CASE WHEN l.total < r.total AND l.total > 0 THEN l.total ELSE r.total END, 0) AS closeness
FROM edges e JOIN {nodes} l ON l.label = e.src JOIN {nodes} r ON r.label = e.dst
WHERE e.y2017 IS NOT NULL AND e.y2018 IS NOT NULL AND e.y2019 IS NOT NULL
"""


CAST_COUNTS_SQL = PARSED_CTE + "SELECT name, type, y2017, y2018, y2019 FROM nodes"

VERTEX_PROPERTIES_SQL = PARSED_CTE + "SELECT * FROM props"

SYMMETRIZE_EDGES_SQL = PARSED_CTE + "SELECT * FROM sym"

FILTER_VERTICES_SQL = PARSED_CTE + "SELECT * FROM vertices WHERE type = 'ide' AND total >= 1000"

FILTER_EDGES_SQL = PARSED_CTE + "SELECT * FROM sym WHERE src <> 'Scala' OR dst <> 'Sublime Text'"

TOP_VERTICES_SQL = PARSED_CTE + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, id, type, y2017, y2018, y2019, total
FROM vertices
WINDOW w AS (ORDER BY total DESC NULLS LAST, id, type, y2017 NULLS LAST, y2018 NULLS LAST, y2019 NULLS LAST)
ORDER BY rank LIMIT 5
"""

BOTTOM_EDGES_SQL = PARSED_CTE + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, src, dst, y2017, y2018, y2019,
       y2017 + y2018 + y2019 AS total
FROM edges
WINDOW w AS (ORDER BY y2017 + y2018 + y2019 ASC NULLS LAST, src, dst,
             y2017 NULLS LAST, y2018 NULLS LAST, y2019 NULLS LAST)
ORDER BY rank LIMIT 5
"""

BFS_REACH_LEVELS_SQL = PARSED_CTE.replace("WITH nodes", "WITH RECURSIVE nodes", 1) + """,
adj AS (SELECT DISTINCT src, dst FROM sym),
bfs(id, level) AS (
  SELECT DISTINCT src, 0 FROM adj WHERE src = 'Scala'
  UNION
  SELECT a.dst, b.level + 1 FROM bfs b JOIN adj a ON a.src = b.id WHERE b.level < 64),
firsts AS (SELECT id, min(level) AS level FROM bfs GROUP BY id)
SELECT CAST(level AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS new_vertices FROM firsts GROUP BY level
"""

SCORED_GRAPH_SQL = PARSED_CTE + _scored("batch_nodes")

UPSERT_VERTICES_SQL = PARSED_CTE + "SELECT * FROM upserted"

DUPLICATE_KEYS_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS rows FROM node_batch GROUP BY name HAVING count(*) > 1
"""

EDGE_ENDPOINTS_SQL = PARSED_CTE + """
SELECT e.src, e.dst, e.y2017 AS year2017, e.y2018 AS year2018, e.y2019 AS year2019,
       l.kind AS src_kind, l.total AS src_total, r.kind AS dst_kind, r.total AS dst_total
FROM edges e JOIN upserted l ON l.label = e.src JOIN upserted r ON r.label = e.dst
"""

EDGE_QUARANTINE_SQL = PARSED_CTE + f"""
SELECT src, dst, y2017, y2018, y2019,
       CASE WHEN src NOT IN (SELECT label FROM upserted) OR dst NOT IN (SELECT label FROM upserted)
            THEN 'missing_endpoint' ELSE 'null_count' END AS reason
FROM edge_batch
WHERE src NOT IN (SELECT label FROM upserted) OR dst NOT IN (SELECT label FROM upserted)
   OR {_parse('y2017')} IS NULL OR {_parse('y2018')} IS NULL OR {_parse('y2019')} IS NULL
"""

GRAPH_STORE_LOAD_SQL = PARSED_CTE + f""",
scored AS ({_scored("upserted")})
SELECT src, dst, year2017, year2018, year2019, closeness2017, closeness2018, closeness2019, closeness
FROM stored_edges
UNION
SELECT * FROM scored
"""

MERGE_EDGES_BY_KEY_SQL = PARSED_CTE + f""",
scored AS ({_scored("upserted")}),
best AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY year2017 DESC, year2018 DESC, year2019 DESC) = 1)
SELECT src, dst, year2017, year2018, year2019, closeness2017, closeness2018, closeness2019, closeness
FROM stored_edges s WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.src = s.src AND b.dst = s.dst)
UNION ALL
SELECT * FROM best
"""

PARALLEL_EDGES_SQL = """
SELECT src, dst, CAST(count(*) AS BIGINT) AS edges, min(closeness) AS min_closeness,
       max(closeness) AS max_closeness
FROM stored_edges GROUP BY src, dst HAVING count(*) > 1
"""

GRAPH_CSV_EXPORT_SQL = "SELECT src, dst, y2017, y2018, y2019 FROM edge_batch"


_RECURSIVE_CTE = PARSED_CTE.replace("WITH nodes", "WITH RECURSIVE nodes", 1)

# Fewest-hop paths over ``adj`` from ``starts`` to ``targets`` (CTEs the caller
# defines), at most 10 hops: distances first, then walks that follow them.
_FEWEST_HOP_PATHS = """,
bfs(id, level) AS (
  SELECT id, 0 FROM starts
  UNION
  SELECT a.dst, b.level + 1 FROM bfs b JOIN adj a ON a.src = b.id WHERE b.level < 10),
dist AS (SELECT id, min(level) AS d FROM bfs GROUP BY id),
depth AS (SELECT min(d) AS d FROM dist WHERE id IN (SELECT id FROM targets)),
walk(head, path, hops) AS (
  SELECT id, id, 0 FROM starts
  UNION ALL
  SELECT a.dst, w.path || ' -> ' || a.dst, w.hops + 1
  FROM walk w JOIN adj a ON a.src = w.head JOIN dist x ON x.id = a.dst AND x.d = w.hops + 1
  WHERE w.hops < (SELECT d FROM depth))
SELECT DISTINCT CAST(hops AS INTEGER) AS hops, path FROM walk
WHERE head IN (SELECT id FROM targets) AND hops = (SELECT d FROM depth)
"""

GRAPH_EXPLORATION_SQL = _RECURSIVE_CTE + """,
vid AS (SELECT DISTINCT id FROM vertices),
adj AS (
  SELECT DISTINCT src, dst FROM sym
  WHERE src IN (SELECT id FROM vid) AND dst IN (SELECT id FROM vid)
    AND NOT (src = 'Scala' AND dst = 'Sublime Text') AND NOT (src = 'Sublime Text' AND dst = 'Scala')),
starts AS (SELECT DISTINCT id FROM vertices WHERE id = 'Scala'),
targets AS (SELECT DISTINCT id FROM vertices WHERE id = 'Sublime Text' AND type = 'ide')
""" + _FEWEST_HOP_PATHS

DIRECTED_BFS_PATHS_SQL = _RECURSIVE_CTE + """,
vid AS (SELECT DISTINCT id FROM vertices),
adj AS (
  SELECT DISTINCT src, dst FROM edges
  WHERE src IN (SELECT id FROM vid) AND dst IN (SELECT id FROM vid)
    AND NOT (src = 'Scala' AND dst = 'Sublime Text')),
starts AS (SELECT DISTINCT id FROM vertices WHERE id = 'Scala'),
targets AS (SELECT DISTINCT id FROM vertices WHERE id = 'Sublime Text' AND type = 'ide')
""" + _FEWEST_HOP_PATHS

# One shortest path, each vertex reached from its smallest predecessor. The
# oracle bounds the search at 64 levels, far beyond these graphs' diameters.
SHORTEST_PATH_SQL = _RECURSIVE_CTE + """,
adj AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
bfs(id, level) AS (
  SELECT DISTINCT src, 0 FROM adj WHERE src = 'Scala'
  UNION
  SELECT a.dst, b.level + 1 FROM bfs b JOIN adj a ON a.src = b.id WHERE b.level < 64),
dist AS (SELECT id, min(level) AS d FROM bfs GROUP BY id),
pred AS (
  SELECT a.dst AS id, min(a.src) AS p
  FROM adj a JOIN dist du ON du.id = a.src JOIN dist dv ON dv.id = a.dst AND dv.d = du.d + 1
  GROUP BY a.dst),
back(id, step) AS (
  SELECT id, d FROM dist WHERE id = 'Sublime Text'
  UNION ALL
  SELECT p.p, b.step - 1 FROM back b JOIN pred p ON p.id = b.id WHERE b.step > 0)
SELECT CAST(step AS INTEGER) AS step, id AS place, CAST(step AS DOUBLE) AS cost FROM back
"""

STORED_GRAPH_CLEANUP_SQL = """
WITH best AS (
  SELECT e.src, e.dst, max(row(e.year2017, e.year2018, e.year2019)) AS y, CAST(count(*) AS BIGINT) AS merged
  FROM stored_edges e
  WHERE e.src IN (SELECT label FROM stored_nodes) AND e.dst IN (SELECT label FROM stored_nodes)
  GROUP BY e.src, e.dst),
edges AS (SELECT src, dst, y[1] AS year2017, y[2] AS year2018, y[3] AS year2019, merged FROM best)
SELECT e.src, e.dst, e.year2017, e.year2018, e.year2019,
""" + "".join(f"""
       CAST(e.year{y} AS DOUBLE) / CASE WHEN l.year{y} IS NULL OR r.year{y} IS NULL THEN NULL
         WHEN l.year{y} = 0 OR r.year{y} = 0 THEN 0.001::DOUBLE
         ELSE least(l.year{y}, r.year{y}) END AS closeness{y},
""" for y in (2017, 2018, 2019)) + """
       CAST(e.year2017 + e.year2018 + e.year2019 AS DOUBLE)
         / nullif(CASE WHEN l.total > 0 AND l.total < r.total THEN l.total ELSE r.total END, 0) AS closeness,
       e.merged
FROM edges e JOIN stored_nodes l ON l.label = e.src JOIN stored_nodes r ON r.label = e.dst
"""
