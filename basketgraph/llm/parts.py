"""Ask a large table of stored blocks many questions, one bounded part of them after the other."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketgraph.llm.tables import saved

#: Bytes of questions sent to every task at once.
PART_BYTES = 16 << 20


def for_each_part(asked: DataFrame, row_bytes: int, answer: Callable[[Broadcast], DataFrame]) -> DataFrame:
    """Send ``asked`` to all tasks in parts, and collect what ``answer`` makes of each.

    ``answer`` gets a broadcast Arrow table of rows of about ``row_bytes`` and
    returns a DataFrame that reads it. That is written before the next part is
    sent, so the memory for questions does not grow with their number, while the
    table they are put to is read once for each part and never shuffled.
    """
    asked = saved(asked, "questions")
    parts = max(1, -(-asked.count() * row_bytes // PART_BYTES))
    part = F.pmod(F.xxhash64(*asked.columns), F.lit(parts))
    answers = []
    for number in range(parts):
        sent = asked.sparkSession.sparkContext.broadcast(asked.where(part == number).toArrow())
        answers.append(saved(answer(sent), "answers"))
        sent.destroy()
    return reduce(DataFrame.union, answers)
