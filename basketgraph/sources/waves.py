"""Survey waves: read yearly exports and give their columns shared field names.

Each yearly export names its multi-select columns differently. A
:class:`WaveSpec` says, per harmonized field, which raw columns feed it
(several columns are joined with ``;``) or which constant stands in when the
wave lacks the field. Columns are always matched by name, never by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.sources import files

# Harmonized multi-select fields, in the order a sheet is read.
FIELDS: tuple[str, ...] = ("language", "database", "platform", "ide", "framework", "os")


@dataclass(frozen=True)
class WaveSpec:
    """How one wave maps onto the harmonized fields.

    ``columns`` maps a field to the raw column names that feed it; ``constants``
    maps a field the wave lacks to a stand-in value.
    """

    year: int
    columns: Mapping[str, Sequence[str]]
    constants: Mapping[str, str] = field(default_factory=dict)
    respondent: str = "Respondent"

    def raw_columns(self) -> list[str]:
        """The columns of the export that any field or the respondent is taken from."""
        return list(dict.fromkeys([self.respondent, *(c for raw in self.columns.values() for c in raw)]))

    def cell(self, name: str) -> Column:
        if name in self.columns:
            raw = list(self.columns[name])
            if len(raw) == 1:
                return F.col(raw[0]).cast("string")
            # Several columns: joined by ';', null sides skipped, '' when all are null.
            return F.concat_ws(";", *[F.col(c) for c in raw])
        if name in self.constants:
            return F.lit(self.constants[name])
        return F.lit(None).cast("string")


# Column names of the three yearly developer-survey exports.
SURVEY_WAVES: tuple[WaveSpec, ...] = (
    WaveSpec(
        2017,
        {
            "language": ["HaveWorkedLanguage"],
            "database": ["HaveWorkedDatabase"],
            "platform": ["HaveWorkedPlatform"],
            "ide": ["IDE"],
            "framework": ["HaveWorkedFramework"],
        },
        constants={"os": "NA"},
    ),
    WaveSpec(
        2018,
        {
            "language": ["LanguageWorkedWith"],
            "database": ["DatabaseWorkedWith"],
            "platform": ["PlatformWorkedWith"],
            "ide": ["IDE"],
            "framework": ["FrameworkWorkedWith"],
            "os": ["OperatingSystem"],
        },
    ),
    WaveSpec(
        2019,
        {
            "language": ["LanguageWorkedWith"],
            "database": ["DatabaseWorkedWith"],
            "platform": ["PlatformWorkedWith"],
            "ide": ["DevEnviron"],
            "framework": ["WebFrameWorkedWith", "MiscTechWorkedWith"],
            "os": ["OpSys"],
        },
    ),
)

SURVEY_YEARS: tuple[int, ...] = tuple(w.year for w in SURVEY_WAVES)


def wave_table_name(year: int) -> str:
    """Table name of the wave of a year."""
    return f"wave_{year}"


def harmonize_wave(raw: DataFrame, spec: WaveSpec, fields: Sequence[str] = FIELDS) -> DataFrame:
    """One wave as ``Respondent, year, <fields...>``, raw cell text unchanged."""
    return raw.select(
        F.col(spec.respondent).cast("long").alias("Respondent"),
        F.lit(spec.year).cast("int").alias("year"),
        *[spec.cell(f).alias(f) for f in fields],
    )


def harmonize(
    waves: Mapping[int, DataFrame],
    specs: Sequence[WaveSpec] = SURVEY_WAVES,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Stack harmonized waves by column name, keeping repeated rows."""
    parts = [harmonize_wave(waves[s.year], s, fields) for s in specs if s.year in waves]
    if not parts:
        raise ValueError("no wave matches the given specs")
    return reduce(DataFrame.unionByName, parts)


def read_exports(spark: SparkSession, paths: str | list[str], spec: WaveSpec) -> DataFrame:
    """The mapped columns of a wave's header CSV exports, as text; an empty field is a missing answer."""
    names = spec.raw_columns()
    cells = files.read_csv_columns(spark, paths, names)
    return cells.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in names])


def read_waves(
    spark: SparkSession,
    folder: str,
    specs: Sequence[WaveSpec] = SURVEY_WAVES,
    fmt: str = "parquet",
) -> dict[int, DataFrame]:
    """Read each wave ``wave_<year>`` of a folder.

    ``fmt="parquet"`` reads ``wave_<year>.parquet``; ``fmt="csv"`` reads the
    header CSV export ``wave_<year>.csv``, a file or a folder of them. Each file's
    columns are found by its own header, and only those that the wave maps are
    taken, as text. An empty field is a missing answer, quoted or not.
    """
    base = folder.rstrip("/")
    if fmt == "parquet":
        return {s.year: spark.read.parquet(f"{base}/{wave_table_name(s.year)}.parquet") for s in specs}
    if fmt == "csv":
        return {s.year: read_exports(spark, f"{base}/{wave_table_name(s.year)}.csv", s) for s in specs}
    raise ValueError(f"unknown wave format {fmt!r}")


def read_harmonized(
    spark: SparkSession,
    folder: str,
    specs: Sequence[WaveSpec] = SURVEY_WAVES,
    fields: Sequence[str] = FIELDS,
    fmt: str = "parquet",
) -> DataFrame:
    """Read and harmonize all waves of a folder in one step."""
    return harmonize(read_waves(spark, folder, specs, fmt), specs, fields)
