"""Row-wise basket operators: tokens, baskets and item pairs.

Everything here works within one answer sheet (one row), so none of these
operators shuffles. Pairs are produced by two chained generators (position of
the first item, then every later item), which streams the n(n-1)/2 pairs of a
basket without building them as one quadratic array.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketgraph.functions.tokens import (
    ALIASES,
    DELIMITER,
    SENTINELS,
    basket,
    cell_tokens,
    repeated_items,
)
from basketgraph.sources.waves import FIELDS


def _typed_tokens(field: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.struct(F.lit(field).alias("type"), t.alias("name")))


def canonical_names(tokens: DataFrame, aliases: DataFrame, column: str = "name") -> DataFrame:
    """Replace the old spellings in ``column`` by a dictionary table of ``raw`` and ``name``.

    The dictionary may be of any size. It is first cut down to the spellings that
    occur, and only those meet the tokens. Of several names for one spelling the
    smallest counts.
    """
    one_name = aliases.groupBy("raw").agg(F.min("name").alias("_canonical"))
    used = one_name.join(tokens.select(F.col(column).alias("raw")).distinct(), "raw")
    named = tokens.join(used.withColumnRenamed("raw", "_raw"), F.col(column) == F.col("_raw"), "left")
    return named.withColumn(column, F.coalesce("_canonical", column)).select(*tokens.columns)


def item_tokens(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    keys: Sequence[str] = ("Respondent", "year"),
    *,
    delimiter: str = DELIMITER,
    sentinels: Iterable[str] = SENTINELS,
    aliases: Mapping[str, str] | DataFrame | None = ALIASES,
) -> DataFrame:
    """One row per token occurrence: ``<keys>, type, name``.

    A token repeated within a cell gives two rows; a null cell gives none.
    A short dictionary of ``aliases`` can be a mapping, which is applied within
    each row; a long one is a table, see ``canonical_names``.
    """
    if isinstance(aliases, DataFrame):
        raw = item_tokens(responses, fields, keys, delimiter=delimiter, sentinels=sentinels, aliases=None)
        return canonical_names(raw, aliases)
    per_field = [
        _typed_tokens(
            f, cell_tokens(f, delimiter=delimiter, sentinels=sentinels, aliases=aliases)
        )
        for f in fields
    ]
    return responses.select(*keys, F.inline(F.concat(*per_field)))


def raw_tokens(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    keys: Sequence[str] = ("Respondent", "year"),
    *,
    delimiter: str = DELIMITER,
    sentinels: Iterable[str] = SENTINELS,
) -> DataFrame:
    """Token occurrences before aliasing: ``<keys>, type, raw``."""
    return item_tokens(
        responses, fields, keys, delimiter=delimiter, sentinels=sentinels, aliases=None
    ).withColumnRenamed("name", "raw")


def alias_rows(responses: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """A mapping as a dictionary table of ``raw`` and ``name``."""
    return responses.sparkSession.createDataFrame(list(aliases.items()), "raw string, name string")


def alias_table(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    aliases: Mapping[str, str] | DataFrame = ALIASES,
    **token_options,
) -> DataFrame:
    """Each raw spelling per field with its canonical name and mention count.

    Spellings are counted first, so the dictionary meets each of them once per field.
    """
    raw = raw_tokens(responses, fields, keys=(), **token_options)
    counted = raw.groupBy("raw", "type").agg(F.count(F.lit(1)).alias("mentions"))
    dictionary = aliases if isinstance(aliases, DataFrame) else alias_rows(responses, aliases)
    names = dictionary.groupBy("raw").agg(F.min("name").alias("name"))
    return counted.join(names, "raw", "left").select(
        "raw", "type", F.coalesce("name", "raw").alias("name"), "mentions"
    )


def with_basket(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    *,
    order: str = "sorted",
    items: str = "items",
    **token_options,
) -> DataFrame:
    """Add the sheet's basket: distinct canonical items over all fields."""
    return responses.withColumn(items, basket(fields, order=order, **token_options))


def baskets(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    keys: Sequence[str] = ("Respondent", "year"),
    *,
    order: str = "sorted",
    drop_empty: bool = True,
    **token_options,
) -> DataFrame:
    """``<keys>, items`` per sheet; with ``drop_empty`` only sheets whose basket is not empty.

    Empty baskets are dropped by a generator over the computed basket rather
    than a filter: a filter would be pushed below the projection and tokenize
    every sheet twice. Pair and item generators need no filter at all, since an
    empty basket yields no rows (``drop_empty=False``).
    """
    computed = responses.select(*keys, basket(fields, order=order, **token_options).alias("items"))
    if not drop_empty:
        return computed
    kept = F.when(F.size("items") > 0, F.array("items"))
    return computed.select(*keys, F.explode(kept).alias("items"))


def _positions(items: str) -> Column:
    """``_i, src`` for each basket position.

    The outer form is used on purpose: for a plain ``posexplode`` the optimizer
    adds a "basket not empty" filter and pushes it down to the scan, where it
    tokenizes every sheet a second time. An empty basket instead gives one row
    with a null position, and the later-items ``slice`` of a null position is
    null, so that row yields no pair.
    """
    return F.posexplode_outer(items).alias("_i", "src")


def pairs(
    baskets_df: DataFrame,
    keys: Sequence[str] = ("Respondent", "year"),
    items: str = "items",
) -> DataFrame:
    """Every pair of positions ``i < j`` of each basket: ``<keys>, src, dst``.

    With sorted, distinct baskets this is every unordered pair once, ``src < dst``.
    With first-seen baskets ``src`` is the item the sheet named first.
    """
    first = baskets_df.select(*keys, items, _positions(items))
    return first.select(
        *keys,
        "src",
        F.explode(F.slice(items, F.col("_i") + 2, F.size(items))).alias("dst"),
    )


def items_and_pairs(
    baskets_df: DataFrame,
    keys: Sequence[str] = ("Respondent", "year"),
    items: str = "items",
) -> DataFrame:
    """Each basket item once with ``dst`` null, plus every pair of the basket.

    One generator feeds both the item counts and the pair counts, so a single
    aggregate over ``(src, dst)`` yields both from one scan of the baskets.
    """
    first = baskets_df.select(*keys, items, _positions(items))
    later = F.concat(
        F.array(F.lit(None).cast("string")), F.slice(items, F.col("_i") + 2, F.size(items))
    )
    return first.select(*keys, "src", F.explode(later).alias("dst"))


def self_pairs(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    keys: Sequence[str] = ("Respondent", "year"),
    **token_options,
) -> DataFrame:
    """``<keys>, name`` once per sheet and item that the sheet names two or more times."""
    tokens = F.concat(*[cell_tokens(f, **token_options) for f in fields])
    ordered = responses.select(*keys, F.array_sort(tokens).alias("_sorted"))
    return ordered.select(*keys, F.explode(repeated_items(F.col("_sorted"), presorted=True)).alias("name"))


def tokens_and_pairs(
    responses: DataFrame,
    fields: Sequence[str] = FIELDS,
    keys: Sequence[str] = ("year",),
    *,
    with_items: bool = False,
    **token_options,
) -> DataFrame:
    """Token occurrences and basket pairs of each sheet, as rows of one generator.

    Returns ``<keys>, kind, a, b``: ``kind = 0`` rows are token occurrences
    (``a`` the field, ``b`` the item, repeats kept), ``kind = 1`` rows are the
    basket's unordered pairs (``a < b``). Counting both in one aggregate reads
    and tokenizes the input once for the vertex and the edge table. With
    ``with_items`` each basket item comes once more, as a pair whose ``b`` is null.
    """
    def token_row(field: str):
        return lambda t: F.struct(
            F.lit(0).alias("kind"), F.lit(field).alias("a"), t.alias("b"), F.lit(-1).alias("pos")
        )

    per_field = [F.transform(cell_tokens(f, **token_options), token_row(f)) for f in fields]
    # Each stage is its own projection, so the tokenizing expressions are
    # evaluated once per sheet rather than once per use.
    tokenized = responses.select(*keys, F.concat(*per_field).alias("_tokens"))
    with_items = tokenized.select(
        *keys,
        "_tokens",
        F.array_sort(F.array_distinct(F.transform("_tokens", lambda t: t["b"]))).alias("_items"),
    )
    starts = F.transform(
        "_items",
        lambda x, i: F.struct(F.lit(1).alias("kind"), x.alias("a"), F.lit(None).cast("string").alias("b"), i.alias("pos")),
    )
    first = with_items.select(*keys, "_items", F.inline(F.concat("_tokens", starts)))
    later = F.slice("_items", F.col("pos") + 2, F.size("_items"))
    if with_items:
        later = F.concat(F.array(F.lit(None).cast("string")), later)
    partner = F.when(F.col("kind") == 0, F.array("b")).otherwise(later)
    return first.select(*keys, "kind", "a", F.explode(partner).alias("b"))
