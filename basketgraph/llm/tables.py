"""Intermediate tables of the text operators, written to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.session import saved


def _ids_name_rows(docs: DataFrame, id_col: str) -> bool:
    """Whether the ids are unique and not null."""
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    return ids.groupBy("id").count().where("id is null or count > 1").isEmpty()


def with_row_ids(docs: DataFrame, id_col: str, text_col: str, name: str, nulls_last: bool = True) -> DataFrame:
    """Add the column ``name``: a number for each row, unique and never null, in the order of the ids.

    Where the ids are unique and not null, they are the numbers. Otherwise the
    rows are sorted by id and text and numbered.
    """
    if _ids_name_rows(docs, id_col):
        return docs.withColumn(name, F.col(id_col).cast("long"))
    number = F.col(id_col).cast("long")
    order = [number.asc_nulls_last() if nulls_last else number.asc_nulls_first(), F.asc_nulls_last(text_col)]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(rows.withColumn(name, F.monotonically_increasing_id()), "row-ids")


def for_each_row(
    operator: Callable[[DataFrame], DataFrame],
    docs: DataFrame,
    refers: str | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """Apply an operator that needs unique ids to ``doc_id`` and ``text`` of any table.

    If ids are null or repeat, the operator sees row numbers instead, and every
    row is judged as a document of its own. Its result gets the ids back, in
    ``doc_id`` and in ``refers``, a column that names another row.
    """
    docs = docs.select("doc_id", "text")
    if _ids_name_rows(docs, "doc_id"):
        return operator(docs)
    rows = with_row_ids(docs, "doc_id", "text", "row", nulls_last)
    found = operator(rows.select(F.col("row").alias("doc_id"), "text"))
    columns = found.columns
    for column in filter(None, ("doc_id", refers)):
        names = rows.select(F.col("row").alias(column), F.col("doc_id").alias("name"))
        found = found.join(names, column).drop(column).withColumnRenamed("name", column)
    return found.select(*columns)
