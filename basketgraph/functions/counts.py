"""Count parsing and per-period arithmetic as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# A count written as text: optional white space, optional sign, digits, and
# optionally a decimal fraction; group 1 is the integer part.
_COUNT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"


def parse_count(text: str | Column) -> Column:
    """Parse a count written as text into a long.

    White space at both ends is ignored. Digits with an optional sign give that
    integer; a decimal gives its integer part, truncated toward zero. Anything
    else (empty text, words such as ``n/a``, null, or a value outside the
    64-bit range) gives null: a non-matching text extracts "", which does not
    cast.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(c, _COUNT, 1).try_cast("long")


def period_total(cols: Sequence[str | Column]) -> Column:
    """Sum of the period columns as a long; null if any of them is null."""
    total: Column | None = None
    for c in cols:
        term = (F.col(c) if isinstance(c, str) else c).cast("long")
        total = term if total is None else total + term
    return total if total is not None else F.lit(0).cast("long")


def null_skipping_sum(cols: Sequence[str | Column]) -> Column:
    """Sum of the columns ignoring nulls; null only when all are null."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    any_present = F.lit(False)
    total = F.lit(0).cast("long")
    for p in parts:
        any_present = any_present | p.isNotNull()
        total = total + F.coalesce(p.cast("long"), F.lit(0))
    return F.when(any_present, total)
