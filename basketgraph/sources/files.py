"""Exchange files: header CSV and JSON-lines folders that round-trip every value.

Spark's CSV defaults lose information: the writer trims leading and trailing
spaces, the default escape character splits fields holding doubled quotes, and
the reader turns both an empty field and a quoted empty string into null. The
functions here keep spaces, quote with doubled quotes, read multi-line fields,
and read an unquoted empty field as null but ``""`` as the empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketgraph.sources.records import csv_records

_CSV_WRITE = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_READ = {
    "quote": '"',
    "escape": '"',
    # Without it, NUL characters in quoted fields are lost.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_options() -> dict[str, str | bool]:
    """Options to read what ``write_csv`` writes.

    An unquoted empty field stands for null, and the parser hands it over as the
    ``nullValue``. That is new for every read, so no field can equal it.
    """
    return _CSV_READ | {"nullValue": uuid.uuid4().hex}


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Overwrite ``folder`` with ``df`` as header CSV; ``single_file`` coalesces to one part."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(folder)


def _cells(record: str, width: int) -> Column:
    """The fields of a record as an array of ``width`` texts."""
    names = [f"c{i}" for i in range(width)]
    parsed = F.from_csv(record, ", ".join(f"{n} string" for n in names), _read_options())
    # Parsed once, whatever number of fields is taken from it.
    return F.transform(F.array(parsed), lambda c: F.array(*[c[n] for n in names]))[0]


def _headers(records: DataFrame) -> tuple[DataFrame, int]:
    """The column names of each file, as an array, and the largest number of them."""
    commas = F.octet_length("record") - F.octet_length(F.replace("record", F.lit(","), F.lit(""))) + 1
    heads = records.where("header")
    width = heads.agg(F.max(commas)).first()[0] or 1
    return heads.select("file", _cells("record", width).alias("names")), width


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a header CSV file, or a folder of them, with several tasks for each large file.

    Fields may hold line breaks; finding the records then takes a pass of its own,
    whose result is stored. Pass ``line_breaks=False`` where no field holds any.

    Without a schema every column is a string named by the header of the first
    file. With a schema, columns bind by position under the declared names and
    types (headers are skipped, not matched), as a typed reader of graph files does.
    """
    if not line_breaks:
        reader = spark.read.options(**_read_options()).option("header", True)
        if schema is not None:
            reader = reader.schema(schema).option("enforceSchema", True)
        return reader.csv(folder)
    records = csv_records(spark, folder)
    if schema is None:
        names = _headers(records)[0].orderBy("file").select("names").first()
        fields = [n for n in names[0] if n is not None] if names else []
        schema = StructType([StructField(n, StringType()) for n in fields])
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    types = ", ".join(f"c{i} {field.dataType.simpleString()}" for i, field in enumerate(schema))
    if not types:
        return spark.createDataFrame([], schema)
    rows = records.where("not header").select(F.from_csv("record", types, _read_options()).alias("row"))
    return rows.select(*[F.col(f"row.c{i}").alias(field.name) for i, field in enumerate(schema)])


def read_csv_columns(spark: SparkSession, folder: str | list[str], columns: list[str]) -> DataFrame:
    """Read the named columns of header CSV files, as strings; ``folder`` can also be a list of files and folders.

    Each file is matched by its own header, so the files of a folder may order
    their columns differently. A column that a file lacks is null in its rows.
    """
    records = csv_records(spark, folder)
    heads, width = _headers(records)
    cells = records.where("not header").select("file", _cells("record", width).alias("cells")).join(heads, "file")
    # Places count from 1, and 0 stands for none.
    place = {c: F.array_position("names", F.lit(c)).cast("int") - 1 for c in columns}
    return cells.select(*[F.when(p >= 0, F.get("cells", p)).alias(c) for c, p in place.items()])


def write_json(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df`` as JSON lines, one object per row."""
    df.write.mode("overwrite").json(folder)


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a JSON-lines folder under a declared schema."""
    return spark.read.schema(schema).json(folder)
