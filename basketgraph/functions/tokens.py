"""Column expressions that turn a multi-select cell into clean item tokens.

A cell such as ``" Java;Scala ; Other(s):;;HTML"`` holds several answers. The
expressions here split it, drop non-answers and map old spellings to their
canonical names, all as JVM-side array functions (no Python per row).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between answers: a semicolon with any white space around it.
SEPARATOR = ";"
DELIMITER = rf"\s*{SEPARATOR}\s*"

# Answers that mean "no answer"; the empty token is always dropped as well.
SENTINELS: tuple[str, ...] = ("NA", "N/A", "Other(s):")

# Old spellings and the canonical item name each stands for. Matching is exact
# and case-sensitive, and the map is applied once (no chains).
ALIASES: dict[str, str] = {
    "Bash/Shell": "Bash/Shell/PowerShell",
    "HTML": "HTML/CSS",
    "Google Cloud Platform": "Google Cloud Platform/App Engine",
    "Linux Desktop": "Linux",
    "Mac OS": "MacOS",
    "Windows Desktop or Server": "Windows",
    "Windows Desktop": "Windows",
    "BSD": "BSD/Unix",
    "Angular": "Angular/Angular.js",
}



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space characters removed at the ends of a cell: space, tab, line feed,
# vertical tab, form feed and carriage return (the class the separator matches).
WHITESPACE = " \t\n\u000b\f\r"


def strip_whitespace(c: str | Column) -> Column:
    """Remove white space at both ends of a string (a character trim, no regex)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def split_cell(cell: str | Column, delimiter: str = DELIMITER) -> Column:
    """Split a cell into raw tokens; a null cell gives an empty array, never null."""
    return F.coalesce(F.split(strip_whitespace(cell), delimiter), F.array().cast("array<string>"))


def drop_non_answers(tokens: Column, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Remove empty tokens and the exact sentinel answers from a token array."""
    dropped = [*sentinels, ""]
    return F.filter(tokens, lambda t: ~t.isin(dropped))


def alias_map(aliases: Mapping[str, str] = ALIASES) -> Column:
    """A literal map column from old spelling to canonical name."""
    if not aliases:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def canonical(token: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """Canonical name of one token: its alias target, or the token itself."""
    if not aliases:
        return token
    return F.coalesce(F.try_element_at(alias_map(aliases), token), token)


def canonical_tokens(tokens: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """Apply the alias map once to every token of an array."""
    if not aliases:
        return tokens
    lookup = alias_map(aliases)
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lookup, t), t))


def cell_tokens(
    cell: str | Column,
    *,
    delimiter: str = DELIMITER,
    sentinels: Iterable[str] = SENTINELS,
    aliases: Mapping[str, str] | None = ALIASES,
) -> Column:
    """Clean tokens of one cell, in cell order, repeats kept, aliases applied."""
    tokens = drop_non_answers(split_cell(cell, delimiter), sentinels)
    return canonical_tokens(tokens, aliases or {})


def basket(
    cells: Iterable[str | Column],
    *,
    delimiter: str = DELIMITER,
    sentinels: Iterable[str] = SENTINELS,
    aliases: Mapping[str, str] | None = ALIASES,
    order: str = "sorted",
) -> Column:
    """Distinct canonical items over several cells.

    ``order="sorted"`` sorts the basket in binary (code point) order;
    ``order="first_seen"`` keeps each item at its first position across the
    cells in the given order.
    """
    if delimiter == DELIMITER:
        # The cells become one text first, so that a sheet is split and cleaned once, not cell by cell.
        sheet = F.concat_ws(SEPARATOR, *cells)
        tokens = F.transform(F.split(sheet, SEPARATOR), strip_whitespace)
    else:
        tokens = F.concat(*[split_cell(c, delimiter) for c in cells])
    answers = F.array_except(tokens, F.array(*[F.lit(s) for s in [*sentinels, ""]]))
    distinct = F.array_distinct(canonical_tokens(answers, aliases or {}))
    if order == "sorted":
        return F.sort_array(distinct)
    if order == "first_seen":
        return distinct
    raise ValueError(f"unknown basket order {order!r}")


def repeated_items(tokens: Column, presorted: bool = False) -> Column:
    """Distinct items that occur at least twice in a token array, sorted.

    Pass a column already holding the sorted array with ``presorted=True``, so
    the sort is not repeated for every element the lambda looks at.
    """
    ordered = tokens if presorted else F.array_sort(tokens)
    return F.array_distinct(
        F.filter(ordered, lambda t, i: (i > 0) & (t == F.element_at(ordered, i)))
    )
