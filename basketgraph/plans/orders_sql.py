"""Expected-result SQL (DuckDB dialect) for the order co-occurrence jobs, used by the tests.

``orders``, ``lineitem`` and ``part`` are registered as views under their own
names. Baskets here are built by a self-join of distinct (order, item) rows.
"""

from __future__ import annotations

ORDER_ITEMS_CTE = """
WITH li AS (
  SELECT o_orderkey AS rid, CAST(year(o_orderdate) AS INTEGER) AS yr, l_partkey, p_brand, p_type, p_name
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey LEFT JOIN part ON p_partkey = l_partkey
  WHERE year(o_orderdate) BETWEEN 1995 AND 1997),
tok AS (
  SELECT rid, yr, p_brand AS id FROM li WHERE p_brand IS NOT NULL
  UNION SELECT rid, yr, p_type FROM li WHERE p_type IS NOT NULL
  UNION SELECT rid, yr, p_name FROM li WHERE p_name IS NOT NULL),
ptok AS (SELECT DISTINCT rid, yr, l_partkey AS id FROM li WHERE l_partkey IS NOT NULL),
v AS (
  SELECT id,
         CAST(count(*) FILTER (WHERE yr = 1995) AS BIGINT) AS y1995,
         CAST(count(*) FILTER (WHERE yr = 1996) AS BIGINT) AS y1996,
         CAST(count(*) FILTER (WHERE yr = 1997) AS BIGINT) AS y1997,
         CAST(count(*) AS BIGINT) AS total
  FROM tok GROUP BY id),
e AS (
  SELECT a.id AS src, b.id AS dst,
         CAST(count(*) FILTER (WHERE a.yr = 1995) AS BIGINT) AS y1995,
         CAST(count(*) FILTER (WHERE a.yr = 1996) AS BIGINT) AS y1996,
         CAST(count(*) FILTER (WHERE a.yr = 1997) AS BIGINT) AS y1997,
         CAST(count(*) AS BIGINT) AS total
  FROM tok a JOIN tok b ON a.rid = b.rid AND a.id < b.id GROUP BY a.id, b.id),
g AS (
  SELECT e.*, CAST(e.total AS DOUBLE) / least(l.total, r.total) AS closeness
  FROM e JOIN v l ON l.id = e.src JOIN v r ON r.id = e.dst),
pe AS (
  SELECT a.id AS src, b.id AS dst,
         CAST(count(*) FILTER (WHERE a.yr = 1995) AS BIGINT) AS y1995,
         CAST(count(*) FILTER (WHERE a.yr = 1996) AS BIGINT) AS y1996,
         CAST(count(*) FILTER (WHERE a.yr = 1997) AS BIGINT) AS y1997,
         CAST(count(*) AS BIGINT) AS total
  FROM ptok a JOIN ptok b ON a.rid = b.rid AND a.id < b.id GROUP BY a.id, b.id)
"""

ORDER_ATTRIBUTE_GRAPH_SQL = ORDER_ITEMS_CTE + "SELECT * FROM g"

ORDER_ATTRIBUTE_VERTICES_SQL = ORDER_ITEMS_CTE + "SELECT * FROM v"

ORDER_ATTRIBUTE_TOP_PAIRS_SQL = ORDER_ITEMS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY closeness DESC, total DESC, src, dst) AS INTEGER) AS rank,
       src, dst, total, closeness
FROM g ORDER BY closeness DESC, total DESC, src, dst LIMIT 10
"""

PART_GRAPH_EDGES_SQL = ORDER_ITEMS_CTE + "SELECT * FROM pe"


_RECURSIVE_CTE = ORDER_ITEMS_CTE.replace("WITH li", "WITH RECURSIVE li", 1)

_PART_ADJ = """,
padj AS (SELECT src, dst FROM pe UNION ALL SELECT dst, src FROM pe),
pverts AS (SELECT DISTINCT id FROM ptok),
ends AS (SELECT min(id) AS a, max(id) AS b FROM (SELECT id FROM pverts ORDER BY id LIMIT 2))
"""

# Breadth-first levels from part 0 (or the smallest part). The oracle bounds
# the search at 32 levels, far beyond the graph's diameter.
PART_GRAPH_BFS_LEVELS_SQL = _RECURSIVE_CTE + _PART_ADJ + """,
start AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM pverts WHERE id = 0) THEN 0 ELSE (SELECT min(id) FROM pverts) END AS id),
bfs(id, level) AS (
  SELECT id, 0 FROM start
  UNION
  SELECT a.dst, b.level + 1 FROM bfs b JOIN padj a ON a.src = b.id WHERE b.level < 32),
firsts AS (SELECT id, min(level) AS level FROM bfs GROUP BY id)
SELECT CAST(level AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS new_vertices FROM firsts GROUP BY level
"""

_PART_DIST = """,
bfs(id, level) AS (
  SELECT a, 0 FROM ends
  UNION
  SELECT a.dst, b.level + 1 FROM bfs b JOIN padj a ON a.src = b.id WHERE b.level < 32),
dist AS (SELECT id, min(level) AS d FROM bfs GROUP BY id)
"""

PART_SHORTEST_PATHS_SQL = _RECURSIVE_CTE + _PART_ADJ + _PART_DIST + """,
walk(head, path, hops) AS (
  SELECT a, CAST(a AS VARCHAR), 0 FROM ends
  UNION ALL
  SELECT p.dst, w.path || ',' || CAST(p.dst AS VARCHAR), w.hops + 1
  FROM walk w JOIN padj p ON p.src = w.head JOIN dist x ON x.id = p.dst AND x.d = w.hops + 1
  WHERE w.hops < (SELECT d FROM dist WHERE id = (SELECT b FROM ends)))
SELECT DISTINCT CAST(hops AS INTEGER) AS hops, path FROM walk
WHERE head = (SELECT b FROM ends) AND hops = (SELECT d FROM dist WHERE id = (SELECT b FROM ends))
"""

PART_PATH_STEPS_SQL = _RECURSIVE_CTE + _PART_ADJ + _PART_DIST + """,
pred AS (
  SELECT p.dst AS id, min(p.src) AS p
  FROM padj p JOIN dist du ON du.id = p.src JOIN dist dv ON dv.id = p.dst AND dv.d = du.d + 1
  GROUP BY p.dst),
back(id, step) AS (
  SELECT id, d FROM dist WHERE id = (SELECT b FROM ends)
  UNION ALL
  SELECT p.p, b.step - 1 FROM back b JOIN pred p ON p.id = b.id WHERE b.step > 0)
SELECT CAST(step AS INTEGER) AS step, id AS place, CAST(step AS DOUBLE) AS cost FROM back
"""

# Fewest-hop paths between two brands over the attribute graph without their
# direct pair, at most 10 hops.
ORDER_ATTRIBUTE_BFS_SQL = _RECURSIVE_CTE + """,
adj AS (
  SELECT src, dst FROM g WHERE NOT (src = 'Brand#1' AND dst = 'Brand#2')
  UNION ALL SELECT dst, src FROM g WHERE NOT (src = 'Brand#1' AND dst = 'Brand#2')),
starts AS (SELECT 'Brand#1' AS id),
targets AS (SELECT 'Brand#2' AS id),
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
