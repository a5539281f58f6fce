"""CSV files whose fields hold line breaks, read by several tasks."""

from __future__ import annotations

import csv
import random

import pytest

from basketgraph.sources.files import read_csv, read_csv_columns, write_csv


@pytest.fixture()
def small_blocks(spark):
    """Cut files into blocks of about 200 bytes, so that records cross their borders."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    for name in names:
        spark.conf.set(name, "200")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, header, rows, end="\r\n"):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_blocks_are_whole(spark, tmp_path, small_blocks, end):
    rng = random.Random(5)
    parts = ["plain", '"', "\n", "\r\n", ",", "\\", "\n\n", "é", '""', " ", "\0"]
    rows = [[str(i), *("".join(rng.choices(parts, k=rng.choice([1, 3, 9, 120]))) for _ in range(2))] for i in range(60)]
    for name, part in (("a", rows[:40]), ("b", rows[40:])):
        write(tmp_path / f"{name}.csv", ["n", "x\ny", "z"], part, end)
    table = read_csv(spark, str(tmp_path))
    assert table.columns == ["n", "x\ny", "z"]
    assert sorted(map(list, table.collect())) == sorted(rows)
    tasks = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    assert tasks > 20
    typed = read_csv(spark, str(tmp_path), "number long, first string, last string").collect()
    assert sorted([str(r.number), r.first, r.last] for r in typed) == sorted(rows)


def test_columns_are_found_by_the_header_of_each_file(spark, tmp_path):
    write(tmp_path / "1.csv", ["a", "b"], [["1", ""], ["2", "x,y"]])
    write(tmp_path / "2.csv", ["b", "c", "a"], [["z", "0", "3"]], "\n")
    write(tmp_path / "3.csv", ["c"], [])
    got = read_csv_columns(spark, str(tmp_path), ["a", "b"]).collect()
    assert sorted(map(tuple, got)) == [("1", None), ("2", "x,y"), ("3", "z")]


def test_a_folder_without_rows_gives_none(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    assert read_csv(spark, str(tmp_path), "a string").collect() == []
    assert read_csv(spark, str(tmp_path)).collect() == []
    assert read_csv_columns(spark, str(tmp_path), ["a"]).collect() == []


def test_written_values_come_back_exactly(spark, tmp_path):
    values = [None, "", "\0", "a\0b", '"', '\0"', "\\", " x ", "\n", "a,b", "\r\n", "NA"]
    rows = [(str(i), v) for i, v in enumerate(values)]
    write_csv(spark.createDataFrame(rows, "i string, v string"), str(tmp_path / "out"))
    got = read_csv(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got), key=lambda r: int(r[0])) == rows
