"""Expected-result SQL (DuckDB dialect) for the survey jobs, used by the test suite.

The wave tables are registered as views under their own names. Each constant
states, independently of the DataFrame code, what the matching job returns.
"""

from __future__ import annotations

from basketgraph.functions.tokens import ALIASES


def _alias_case(column: str) -> str:
    whens = " ".join(f"WHEN '{raw}' THEN '{canon}'" for raw, canon in ALIASES.items())
    return f"CASE {column} {whens} ELSE {column} END"


# Harmonized sheets with a row number per sheet, then one row per clean token.
SURVEY_TOKENS_CTE = f"""
WITH sheets AS (
  SELECT row_number() OVER () AS sheet, *
  FROM (
    SELECT Respondent, 2017 AS year, HaveWorkedLanguage AS language, HaveWorkedDatabase AS database,
           HaveWorkedPlatform AS platform, IDE AS ide, HaveWorkedFramework AS framework, 'NA' AS os
    FROM wave_2017
    UNION ALL
    SELECT Respondent, 2018, LanguageWorkedWith, DatabaseWorkedWith, PlatformWorkedWith, IDE,
           FrameworkWorkedWith, OperatingSystem
    FROM wave_2018
    UNION ALL
    SELECT Respondent, 2019, LanguageWorkedWith, DatabaseWorkedWith, PlatformWorkedWith, DevEnviron,
           concat_ws(';', WebFrameWorkedWith, MiscTechWorkedWith), OpSys
    FROM wave_2019)),
cells AS (
  SELECT sheet, Respondent, year, 1 AS fpos, 'language' AS type, language AS cell FROM sheets
  UNION ALL SELECT sheet, Respondent, year, 2, 'database', database FROM sheets
  UNION ALL SELECT sheet, Respondent, year, 3, 'platform', platform FROM sheets
  UNION ALL SELECT sheet, Respondent, year, 4, 'ide', ide FROM sheets
  UNION ALL SELECT sheet, Respondent, year, 5, 'framework', framework FROM sheets
  UNION ALL SELECT sheet, Respondent, year, 6, 'os', os FROM sheets),
split AS (
  SELECT sheet, Respondent, year, fpos, type,
         unnest(string_split_regex(trim(cell), '\\s*;\\s*')) AS raw,
         generate_subscripts(string_split_regex(trim(cell), '\\s*;\\s*'), 1) AS tpos
  FROM cells WHERE cell IS NOT NULL),
tokens AS (
  SELECT sheet, Respondent, year, fpos, tpos, type, raw, {_alias_case('raw')} AS name
  FROM split WHERE raw NOT IN ('', 'NA', 'N/A', 'Other(s):')),
basket AS (SELECT DISTINCT sheet, Respondent, year, name FROM tokens),
pairs AS (
  SELECT a.sheet, a.Respondent, a.year, a.name AS src, b.name AS dst
  FROM basket a JOIN basket b ON a.sheet = b.sheet AND a.name < b.name)
"""

HARMONIZED_RESPONSES_SQL = SURVEY_TOKENS_CTE + """
SELECT CAST(Respondent AS BIGINT) AS Respondent, CAST(year AS INTEGER) AS year,
       language, database, platform, ide, framework, os
FROM sheets
"""

ITEM_TOKENS_SQL = SURVEY_TOKENS_CTE + """
SELECT CAST(Respondent AS BIGINT) AS Respondent, CAST(year AS INTEGER) AS year, type, name
FROM tokens
"""

ITEM_COUNTS_BY_YEAR_SQL = SURVEY_TOKENS_CTE + """
SELECT name, type, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS mentions
FROM tokens GROUP BY name, type, year
"""

NORMALIZE_ALIASES_SQL = SURVEY_TOKENS_CTE + """
SELECT raw, type, any_value(name) AS name, CAST(count(*) AS BIGINT) AS mentions
FROM tokens GROUP BY raw, type
"""

VERTEX_TABLE_SQL = SURVEY_TOKENS_CTE + """
SELECT name, type,
       CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017,
       CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
       CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019
FROM tokens GROUP BY name, type
"""

ITEM_TRENDS_SQL = SURVEY_TOKENS_CTE + """,
answers AS (SELECT year, type, count(DISTINCT sheet) AS sheets FROM tokens GROUP BY year, type),
named AS (SELECT year, type, name, count(DISTINCT sheet) AS sheets FROM tokens GROUP BY year, type, name),
shares AS (
  SELECT i.name, i.type, a.year, coalesce(n.sheets, 0) / a.sheets AS share
  FROM (SELECT DISTINCT name, type FROM tokens) i JOIN answers a USING (type)
  LEFT JOIN named n ON n.name = i.name AND n.type = i.type AND n.year = a.year)
SELECT name, type,
       max(share) FILTER (WHERE year = 2017) AS share2017,
       max(share) FILTER (WHERE year = 2018) AS share2018,
       max(share) FILTER (WHERE year = 2019) AS share2019,
       CASE WHEN count(*) > 1 THEN arg_max(share, year) - arg_min(share, year) END AS change
FROM shares GROUP BY name, type
"""

RESPONDENT_BASKETS_SQL = SURVEY_TOKENS_CTE + """
SELECT CAST(any_value(Respondent) AS BIGINT) AS Respondent, CAST(any_value(year) AS INTEGER) AS year,
       list_sort(list(DISTINCT name)) AS items
FROM tokens GROUP BY sheet
"""

BASKET_PAIRS_SQL = SURVEY_TOKENS_CTE + """
SELECT CAST(Respondent AS BIGINT) AS Respondent, CAST(year AS INTEGER) AS year, src, dst FROM pairs
"""

PAIR_COUNTS_BY_YEAR_SQL = SURVEY_TOKENS_CTE + """
SELECT src, dst, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS sheets
FROM pairs GROUP BY src, dst, year
"""

EDGE_TABLE_SQL = SURVEY_TOKENS_CTE + """
SELECT src, dst,
       CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017,
       CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
       CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019
FROM pairs GROUP BY src, dst
"""

EDGE_TABLE_FIRST_SEEN_SQL = SURVEY_TOKENS_CTE + """,
firsts AS (
  SELECT sheet, year, name, min(fpos * 1000000 + tpos) AS pos FROM tokens GROUP BY sheet, year, name)
SELECT a.name AS src, b.name AS dst,
       CAST(count(*) FILTER (WHERE a.year = 2017) AS BIGINT) AS y2017,
       CAST(count(*) FILTER (WHERE a.year = 2018) AS BIGINT) AS y2018,
       CAST(count(*) FILTER (WHERE a.year = 2019) AS BIGINT) AS y2019
FROM firsts a JOIN firsts b ON a.sheet = b.sheet AND a.pos < b.pos
GROUP BY a.name, b.name
"""

SELF_PAIR_COUNTS_SQL = SURVEY_TOKENS_CTE + """,
repeats AS (SELECT sheet, year, name FROM tokens GROUP BY sheet, year, name HAVING count(*) >= 2)
SELECT name,
       CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017,
       CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
       CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019
FROM repeats GROUP BY name
"""

ITEM_RESPONDENTS_SQL = SURVEY_TOKENS_CTE + """
SELECT name,
       CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017,
       CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
       CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019,
       CAST(count(*) AS BIGINT) AS total
FROM basket GROUP BY name
"""

SURVEY_PAIR_CLOSENESS_SQL = SURVEY_TOKENS_CTE + """,
items AS (SELECT name, count(*) AS total FROM basket GROUP BY name),
e AS (
  SELECT src, dst,
         CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017,
         CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
         CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019,
         CAST(count(*) AS BIGINT) AS total
  FROM pairs GROUP BY src, dst)
SELECT e.*, CAST(e.total AS DOUBLE) / least(l.total, r.total) AS closeness
FROM e JOIN items l ON l.name = e.src JOIN items r ON r.name = e.dst
"""

VERTEX_NAME_CONFLICTS_SQL = (
    "WITH v AS (" + VERTEX_TABLE_SQL + ")\n"
    """SELECT name, list_sort(list(type)) AS types, max(type) AS kept,
       CAST(sum(y2017 + y2018 + y2019) - max_by(y2017 + y2018 + y2019, type) AS BIGINT) AS lost_mentions
FROM v GROUP BY name HAVING count(*) >= 2
"""
)

SORTED_VERTICES_SQL = (
    "WITH v AS (" + VERTEX_TABLE_SQL + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY type, name) AS BIGINT) AS pos, name, type, "
    "y2017, y2018, y2019 FROM v"
)

SORTED_EDGES_SQL = (
    "WITH e AS (" + EDGE_TABLE_SQL + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY src, dst) AS BIGINT) AS pos, src, dst, "
    "y2017, y2018, y2019 FROM e"
)

EDGE_TABLE_HEAD_SQL = (
    "WITH e AS (" + EDGE_TABLE_SQL + ")\n"
    "SELECT src, dst, y2017, y2018, y2019 FROM e ORDER BY src, dst LIMIT 100"
)

EDGE_DISTANCE_SQL = (
    "WITH e AS (" + EDGE_TABLE_SQL + ")\n"
    "SELECT src, dst, y2017 + y2018 + y2019 AS total, "
    "CASE WHEN y2017 + y2018 + y2019 = 0 THEN NULL "
    "ELSE 100000.0 / (y2017 + y2018 + y2019) END AS distance FROM e"
)

SURVEY_TO_SCORED_GRAPH_SQL = (
    "WITH v AS (" + VERTEX_TABLE_SQL + "),\n"
    "e AS (" + EDGE_TABLE_SQL + "),\n"
    """n AS (SELECT name, arg_max(y2017, type) AS y2017, arg_max(y2018, type) AS y2018,
              arg_max(y2019, type) AS y2019 FROM v GROUP BY name),
nt AS (SELECT *, y2017 + y2018 + y2019 AS total FROM n)
SELECT e.src, e.dst, e.y2017 AS year2017, e.y2018 AS year2018, e.y2019 AS year2019,
  e.y2017 / (CASE WHEN l.y2017 = 0 OR r.y2017 = 0 THEN 0.001 ELSE least(l.y2017, r.y2017) END) AS closeness2017,
  e.y2018 / (CASE WHEN l.y2018 = 0 OR r.y2018 = 0 THEN 0.001 ELSE least(l.y2018, r.y2018) END) AS closeness2018,
  e.y2019 / (CASE WHEN l.y2019 = 0 OR r.y2019 = 0 THEN 0.001 ELSE least(l.y2019, r.y2019) END) AS closeness2019,
  CAST(e.y2017 + e.y2018 + e.y2019 AS DOUBLE) /
    nullif(CASE WHEN l.total < r.total AND l.total > 0 THEN l.total ELSE r.total END, 0) AS closeness
FROM e JOIN nt l ON l.name = e.src JOIN nt r ON r.name = e.dst
"""
)

# Duplicate sheets per wave: rows per respondent, and distinct full rows among them.
DUPLICATE_RESPONDENTS_SQL = """
WITH r AS (
  SELECT 2017 AS year, Respondent, count(*) AS n FROM wave_2017 GROUP BY ALL
  UNION ALL SELECT 2018, Respondent, count(*) FROM wave_2018 GROUP BY ALL
  UNION ALL SELECT 2019, Respondent, count(*) FROM wave_2019 GROUP BY ALL),
d AS (
  SELECT 2017 AS year, Respondent, count(*) AS n FROM (SELECT DISTINCT * FROM wave_2017) GROUP BY Respondent
  UNION ALL SELECT 2018, Respondent, count(*) FROM (SELECT DISTINCT * FROM wave_2018) GROUP BY Respondent
  UNION ALL SELECT 2019, Respondent, count(*) FROM (SELECT DISTINCT * FROM wave_2019) GROUP BY Respondent)
SELECT CAST(r.year AS INTEGER) AS year, CAST(r.Respondent AS BIGINT) AS Respondent,
       CAST(r.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_sheets
FROM r JOIN d USING (year, Respondent) WHERE r.n > 1
"""
