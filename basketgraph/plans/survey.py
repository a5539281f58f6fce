"""Survey jobs: raw yearly waves to item counts, baskets, pair counts and scores.

Every job reads the wave tables of a folder (``wave_<year>.parquet``) and is a
lazy DataFrame plan. The row-level steps (harmonizing, tokenizing, baskets,
pairs) are narrow; each count is a single ``groupBy`` with map-side partial
aggregation, so a hot item or pair is combined inside each task before it is
shuffled, and years are spread into columns in the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.functions.scores import DISTANCE_SCALE, distance, overlap_coefficient
from basketgraph.functions.counts import period_total
from basketgraph.functions.tokens import cell_tokens
from basketgraph.operators import baskets as B
from basketgraph.operators import counting as C
from basketgraph.operators.ordering import top_k, with_positions
from basketgraph.operators.store import latest_per_label, score_edges
from basketgraph.sources import files
from basketgraph.sources.tables import read_table
from basketgraph.sources.waves import FIELDS, SURVEY_WAVES, SURVEY_YEARS, read_harmonized
from basketgraph.session import cut_lineage, scratch_folder

YEAR_COLS = [f"y{y}" for y in SURVEY_YEARS]


def harmonized_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The three waves stacked under shared field names, one row per answer sheet."""
    return read_harmonized(spark, folder)


def item_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean, canonical token: ``Respondent, year, type, name``."""
    return B.item_tokens(read_harmonized(spark, folder))


def item_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per item, field and year, in long form."""
    return C.item_mentions_by_period(item_tokens(spark, folder)).select(
        "name", "type", "year", "mentions"
    )


def normalize_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw spelling per field with its canonical name and mention count."""
    return B.alias_table(read_harmonized(spark, folder))


def vertex_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per item and field, one column per survey year, zeros for absent years."""
    return C.vertex_counts(item_tokens(spark, folder), SURVEY_YEARS)


def item_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Which items gain or lose ground: their share of the sheets that answer the field, per year.

    A sheet counts once for an item, however often it names it. A share is null for
    a year in which nobody answers the field. ``change`` is the latest share minus
    the earliest, null if there are not two.
    """
    sheets = read_harmonized(spark, folder)
    # One row for each cell, so that one expression finds the tokens of every field.
    fields = F.array(*[F.struct(F.lit(f).alias("type"), F.col(f).alias("cell")) for f in FIELDS])
    cells = sheets.select("year", F.inline(fields))
    answers = cells.select("year", "type", F.array_distinct(cell_tokens("cell")).alias("names"))
    # A cell with any items gives one more row, without a name, that counts the sheet as answering.
    marked = F.when(F.size("names") > 0, F.array_append("names", F.lit(None)))
    rows = answers.select("year", "type", F.explode(marked).alias("name"))
    # Items and totals are told apart by a flag the aggregate computes: a filter on the
    # name would be pushed below it, and each side would read and tokenize the waves.
    total = F.max(F.col("name").isNull()).alias("_total")
    counts = C.spread_by_period(rows, ["name", "type"], SURVEY_YEARS, "year", more=[total])
    totals = counts.where("_total").select("type", *[F.col(c).alias(f"all_{c}") for c in YEAR_COLS])
    shares = {f"share{c[1:]}": F.try_divide(c, f"all_{c}") for c in YEAR_COLS}
    trends = counts.where("not _total").join(totals, "type").select(
        "name", "type", *[share.alias(name) for name, share in shares.items()]
    )
    known = F.filter(F.array(*shares), lambda share: share.isNotNull())
    change = F.when(F.size(known) > 1, F.element_at(known, -1) - F.element_at(known, 1))
    return trends.withColumn("change", change)


def respondent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's distinct canonical items, sorted; sheets with no item are left out."""
    return B.baskets(read_harmonized(spark, folder))


def _all_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets of every sheet, empty ones included (generators skip them anyway)."""
    return B.baskets(read_harmonized(spark, folder), drop_empty=False)


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of distinct items per sheet, ``src < dst``."""
    return B.pairs(_all_baskets(spark, folder))


def pair_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets per item pair and year, in long form."""
    return C.pair_counts_by_period(basket_pairs(spark, folder))


def edge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets per unordered item pair, one column per survey year."""
    return C.edge_counts(basket_pairs(spark, folder), SURVEY_YEARS)


def edge_table_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts with each pair oriented by which item the sheet names first."""
    ordered = B.baskets(read_harmonized(spark, folder), order="first_seen", drop_empty=False)
    return C.edge_counts(B.pairs(ordered), SURVEY_YEARS)


def self_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets per year that name one canonical item in two or more places."""
    repeats = B.self_pairs(read_harmonized(spark, folder))
    return C.spread_by_period(repeats, ["name"], SURVEY_YEARS)


def item_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets per item and year whose basket holds the item, fields merged, and their total."""
    return C.basket_item_counts(_all_baskets(spark, folder), SURVEY_YEARS)


def survey_pair_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts per year, their total, and the overlap coefficient against item totals.

    Item and pair counts come from one generator and one aggregate, so the
    waves are scanned and tokenized once. The item side has one row per
    distinct item, so the optimizer may broadcast it when its measured size
    allows; no broadcast is forced.
    """
    return pair_closeness(read_harmonized(spark, folder), FIELDS, SURVEY_YEARS)


def score_pairs(edges: DataFrame, items: DataFrame, item_col: str, how: str = "inner") -> DataFrame:
    """Add ``closeness = total / min(item total of src, item total of dst)``.

    ``how="left"`` is for edges whose endpoints all have an item row (both
    counted from the same baskets): it returns the same rows as the inner join
    but infers no not-null filter on the edge side, so an edge plan that shares
    its aggregate with ``items`` stays identical to it and is computed once.
    """
    left = items.select(F.col(item_col).alias("src"), F.col("total").alias("_l"))
    right = items.select(F.col(item_col).alias("dst"), F.col("total").alias("_r"))
    cols = edges.columns
    return (
        edges.join(left, "src", how)
        .join(right, "dst", how)
        .select(*cols, overlap_coefficient("total", "_l", "_r").alias("closeness"))
    )


def vertex_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names counted under two or more fields: the types, the one a name-keyed store keeps,
    and the mentions the other types would lose."""
    v = vertex_table(spark, folder).withColumn("_sum", period_total(YEAR_COLS))
    return (
        v.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_set("type")).alias("types"),
            F.max("type").alias("kept"),
            F.sum("_sum").alias("_all"),
            F.max_by("_sum", "type").alias("_kept_sum"),
        )
        .where(F.col("_n") > 1)
        .select("name", "types", "kept", (F.col("_all") - F.col("_kept_sum")).alias("lost_mentions"))
    )


def sorted_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex table with its 1-based export position (by type, then name)."""
    v = vertex_table(spark, folder)
    return with_positions(v, ["type", "name"]).select("pos", "name", "type", *YEAR_COLS)


def sorted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table with its 1-based export position (by src, then dst)."""
    e = edge_table(spark, folder)
    return with_positions(e, ["src", "dst"]).select("pos", "src", "dst", *YEAR_COLS)


def edge_table_head(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the sorted edge table (a top-n, not a full sort)."""
    e = edge_table(spark, folder)
    return top_k(e, ["src", "dst"], n).drop("rank")


def edge_distance(spark: SparkSession, folder: str, scale: float = DISTANCE_SCALE) -> DataFrame:
    """Each pair's total co-occurrence and its path distance ``scale / total``."""
    e = edge_table(spark, folder).withColumn("total", period_total(YEAR_COLS))
    return e.select("src", "dst", "total", distance("total", scale).alias("distance"))


def survey_nodes(vertices: DataFrame) -> DataFrame:
    """Vertex table reduced to one node per name (greatest type wins), as a store keeps it."""
    props = vertices.select(
        F.col("name").alias("label"),
        F.col("type").alias("kind"),
        *[F.col(f"y{y}").alias(f"year{y}") for y in SURVEY_YEARS],
    ).withColumn("total", period_total([f"year{y}" for y in SURVEY_YEARS]))
    return latest_per_label(props, SURVEY_YEARS)


def vertex_and_edge_tables(
    spark: SparkSession, folder: str, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The vertex and the edge table from one scan and one aggregate.

    Token rows and pair rows come from one generator and are counted per year
    together; the two tables are selections of that single result. With
    ``materialize`` the aggregate (one row per item or pair) is checkpointed, so
    two separate writes still read the raw waves only once.
    """
    # Tokens are never null, so the filter drops nothing; stating it here puts
    # the not-null filter that joins on the vertex name infer below the
    # aggregate for both tables alike, so their plans stay identical.
    rows = B.tokens_and_pairs(read_harmonized(spark, folder)).where(F.col("b").isNotNull())
    # The two tables are told apart by a flag the aggregate computes, not by a
    # filter on the ``kind`` key: a key filter is pushed below the aggregate,
    # so each table would scan and tokenize the waves on its own.
    both = rows.groupBy("kind", "a", "b").agg(
        *C.period_counts("year", SURVEY_YEARS), F.max(F.col("kind") == 1).alias("_pair")
    )
    if materialize:
        both = cut_lineage(both)
    vertices = both.where(~F.col("_pair")).select(
        F.col("b").alias("name"), F.col("a").alias("type"), *YEAR_COLS
    )
    edges = both.where(F.col("_pair")).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), *YEAR_COLS
    )
    return vertices, edges


def survey_to_scored_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Raw waves to the scored relationship table a store load would hold.

    Every pair item is also one of its sheet's tokens, so each edge endpoint
    has a node and the left joins of ``score_edges`` drop nothing.
    """
    vertices, edges = vertex_and_edge_tables(spark, folder)
    return score_edges(edges, survey_nodes(vertices), SURVEY_YEARS, how="left")


def survey_ingestion(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole ingestion job: write the vertex and edge tables as header CSV folders.

    Both folders are overwritten, so a rerun leaves the same content. The
    returned vertex table is read back from its written folder under the
    declared schema, so it shows exactly what was stored.
    """
    out = output or scratch_folder(spark, "survey-ingestion")
    vertices, edges = vertex_and_edge_tables(spark, folder, materialize=True)
    files.write_csv(vertices, f"{out}/vertices")
    files.write_csv(edges, f"{out}/edges")
    schema = "name string, type string, " + ", ".join(f"{c} bigint" for c in YEAR_COLS)
    return files.read_csv(spark, f"{out}/vertices", schema)


def graph_json_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the vertex and edge tables as JSON lines and read the vertices back."""
    out = output or scratch_folder(spark, "graph-json")
    vertices, edges = vertex_and_edge_tables(spark, folder, materialize=True)
    files.write_json(vertices, f"{out}/vertices")
    files.write_json(edges, f"{out}/edges")
    schema = "name string, type string, " + ", ".join(f"{c} bigint" for c in YEAR_COLS)
    return files.read_json(spark, f"{out}/vertices", schema)


#: Writes rows so that different ones never look alike: nulls by name, times to the microsecond.
WHOLE_ROW = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def duplicate_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents on more than one row of a wave: rows, and distinct sheets among them.

    Sheets are compared by a SHA-256 digest of all their columns (null differs
    from empty text), so only respondents and digests are shuffled. Repeats are
    combined before that; a respondent with many rows never needs one task.
    """
    parts = []
    for spec in SURVEY_WAVES:
        wave = read_table(spark, folder, f"wave_{spec.year}")
        sheet = F.sha2(F.to_json(F.struct(*wave.columns), WHOLE_ROW), 256)
        sheets = wave.groupBy(spec.respondent, sheet).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            sheets.groupBy(F.col(spec.respondent).cast("long").alias("Respondent"))
            .agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("distinct_sheets"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(spec.year).cast("int").alias("year"), "Respondent", "rows", "distinct_sheets")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Sketch size of the estimated pair counts: 2^16 registers give a relative standard
# error of about 0.4%, so a 2% bound holds with a wide margin.
HLL_LG_K = 16


# Entries of a theta sketch, as a power of two. Smaller sets are counted exactly;
# for larger ones the relative standard error is about 0.4%.
THETA_LG_K = 16


def approx_item_respondents(spark: SparkSession, folder: str, lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimated distinct respondents per item and year, from mergeable theta sketches."""
    bk = _all_baskets(spark, folder)
    exploded = C.explode_items(bk, ["Respondent", "year"])
    return exploded.groupBy("name", "year").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("Respondent", lg_k)).cast("double").alias("respondents")
    )


def approx_distinct_pairs(spark: SparkSession, folder: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct item pairs per survey year.

    Pairs are sketched where they are generated, so only one sketch per task
    and year is shuffled, never the pairs themselves.
    """
    pairs = basket_pairs(spark, folder)
    # The pair key joins both names with a separator that item names do not hold.
    key = F.concat_ws("\u0001", "src", "dst")
    sketches = pairs.groupBy("year").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k))).cast("double").alias("pairs")
    )
    years = spark.createDataFrame([(y,) for y in SURVEY_YEARS], "year int")
    return years.join(sketches, "year", "left").select(
        "year", F.coalesce("pairs", F.lit(0.0)).alias("pairs")
    )


def approx_pair_count_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Quartiles and the 90th percentile of sheets per pair, per year (rank error 1/accuracy)."""
    counts = pair_counts_by_year(spark, folder)
    q = F.percentile_approx("sheets", [0.25, 0.5, 0.75, 0.9], accuracy)
    return counts.groupBy("year").agg(q.alias("_q")).select(
        "year",
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
    )


def pair_closeness(
    responses: DataFrame,
    fields: list[str] | tuple[str, ...],
    periods: list[int] | tuple[int, ...],
    period_col: str = "year",
    keys: tuple[str, ...] = ("Respondent", "year"),
) -> DataFrame:
    """Any multi-select table to its scored pair table.

    ``responses`` has one row per sheet with the given multi-select ``fields``;
    cells are tokenized, cleaned and aliased as in the survey jobs. Returns
    ``src, dst, y<period>..., total, closeness``.
    """
    return basket_closeness(B.baskets(responses, fields, keys, drop_empty=False), periods, period_col)


def basket_closeness(baskets: DataFrame, periods: list[int] | tuple[int, ...], period_col: str = "year") -> DataFrame:
    """The scored pair table of baskets that are made already: ``src, dst, y<period>..., total, closeness``."""
    # Items and pairs are told apart by a flag the aggregate computes, not by a
    # filter on the ``dst`` key: a key filter would be pushed below the
    # aggregate into each branch, leaving three different scans, while a flag
    # filter leaves one shuffle that the edge and both item sides reuse.
    both = (
        B.items_and_pairs(baskets, [period_col])
        .where(F.col("src").isNotNull())
        .groupBy("src", "dst")
        .agg(*C.period_counts(period_col, periods), F.max(F.col("dst").isNull()).alias("_item"))
        .withColumn("total", period_total([C.period_column(p) for p in periods]))
    )
    edges = both.where(~F.col("_item")).drop("_item")
    items = both.where(F.col("_item")).select(F.col("src").alias("name"), "total")
    return score_pairs(edges, items, "name", how="left")


def closest_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` closest partners of every survey item (ties: larger total, then name).

    Ranks are cut to ``k`` before rows are exchanged, so an item with very many
    partners sends at most ``k`` of them from each task.
    """
    # A pair gives its two rows where it is scored; a union of both sides would count and score all pairs twice.
    sides = [F.struct(F.col(a).alias("name"), F.col(b).alias("partner")) for a, b in (("src", "dst"), ("dst", "src"))]
    both = survey_pair_closeness(spark, folder).select("total", "closeness", F.inline(F.array(*sides)))
    order = Window.partitionBy("name").orderBy(F.desc("closeness"), F.desc("total"), "partner")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("name", "rank", "partner", "total", "closeness")


def csv_survey_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The answer sheets of the header CSV exports ``wave_<year>.csv``, harmonized like the stored waves."""
    return read_harmonized(spark, folder, fmt="csv")
