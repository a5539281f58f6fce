"""Cut CSV files into records with several tasks per file, though fields may hold line breaks.

Whether a line break ends a record depends on everything before it in the file:
it does where the number of quote characters so far is even. One pass counts the
quotes of each file block. Their running sum tells for every block whether it
begins inside a quoted field, and so each block can be cut on its own. Only the
records that lie across a border are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.session import saved


class _Cutter:
    """Puts the lines of one block after the other together to records."""

    def __init__(self) -> None:
        self.file, self.block, self.inside = None, None, False
        self.lines: list[str] = []
        self.rows: list[tuple] = []
        self.header = self.continues = False

    def open_block(self, file: str, block: int, inside: bool) -> None:
        self.file, self.block, self.inside = file, block, inside
        self.continues, self.header = inside, block == 0

    def close_block(self) -> None:
        if self.lines:
            self._add("rest" if self.continues else "begun", ended=False)

    def _add(self, part: str | None, ended: bool = True) -> None:
        record = "\n".join(self.lines)
        if ended and record.endswith("\r"):
            record = record[:-1]  # the line ended in both characters
        self.rows.append((self.file, self.block, self.header, part, record))
        self.lines, self.continues, self.header = [], False, False

    def read(self, lines: pa.Array) -> None:
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        odd = (np.cumsum(quotes) + self.inside) % 2 == 1
        for line, open_ in zip(lines.to_pylist(), odd.tolist()):
            self.lines.append(line)
            if not open_:
                self._add("rest" if self.continues else None)
        self.inside = bool(odd[-1])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter, names = _Cutter(), ["file", "block", "header", "part", "record"]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string()]
    place = None
    for batch in batches:
        key = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                if key[start] != place:
                    cutter.close_block()
                    cutter.open_block(*(batch.column(i)[start].as_py() for i in (1, 2, 3)))
                    place = key[start]
                cutter.read(batch.column(4).slice(start, end - start))
        rows, cutter.rows = cutter.rows, []
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)
    cutter.close_block()
    columns = zip(*cutter.rows) if cutter.rows else [()] * 5
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of CSV files, or of all in a folder, as text: ``file``, ``header`` (whether it is the file's first) and ``record``.

    Fields that hold quotes are quoted, with their own quotes doubled. Records keep
    their inner line breaks and lose the one at their end; empty lines between
    records are dropped. The records are written to the shared checkpoint folder.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")
    # One row for each block of a file, fewer than the tasks that read them.
    lines = lines.join(F.broadcast(blocks.select("file", "block", inside)), ["file", "block"], "left")
    inside = F.coalesce("inside", F.raise_error(F.lit("the files were cut into other blocks at the second reading")))
    lines = lines.select(F.xxhash64("file", "block").alias("place"), "file", "block", inside.alias("inside"), "value")
    cut = lines.mapInArrow(_cut, "file string, block long, header boolean, part string, record string")
    cut = saved(cut, "csv-records")

    # What a block has of a record begun before follows on the last beginning.
    begun = F.count_if(F.col("part") == "begun")
    order = Window.partitionBy("file").orderBy("block", F.desc("part")).rowsBetween(Window.unboundedPreceding, 0)
    across = cut.where("part is not null").withColumn("number", begun.over(order))
    pieces = F.array_sort(F.collect_list(F.struct("block", "record")))
    joined = across.groupBy("file", "number").agg(F.bool_or("header").alias("header"), pieces.alias("pieces"))
    joined = joined.select("file", "header", F.array_join("pieces.record", "\n").alias("record"))
    whole = cut.where("part is null").select("file", "header", "record")
    return whole.union(joined).where("record != ''")
