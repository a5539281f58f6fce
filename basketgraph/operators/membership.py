"""Tell which rows of a large table can have a key of a small one, without moving the large one.

The small table's keys become a bitmap: one bit for the remainder of each key's
hash. It is sent to all tasks, where every row of the large table looks up its own
bit. A row whose bit is not set has none of the keys. The others may have one, and
only they need a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key: about one row in sixteen without a match passes by chance.
BITS_PER_KEY = 16
#: Bits at most, as a power of two: a bitmap of 128 MB. Beyond 70 million keys, more rows pass by chance.
MOST_BITS = 30
#: 64-bit words of one row of the bitmap.
WORDS = 512


def _bitmap(keys: DataFrame, slot: Column) -> DataFrame:
    """Rows of ``WORDS`` words, numbered by ``_part``, with the bits of all keys set."""
    slots = keys.select(F.shiftright(slot, 6).alias("word"), (slot % 64).cast("int").alias("bit"))
    set_bits = F.bit_or(F.expr("shiftleft(1L, bit)"))
    words = slots.groupBy("word").agg(set_bits.alias("bits"))
    entries = F.map_from_entries(F.collect_list(F.struct((F.col("word") % WORDS).cast("int"), "bits")))
    parts = words.groupBy(F.expr(f"word div {WORDS}").alias("_part")).agg(entries.alias("m"))
    every = F.sequence(F.lit(0), F.lit(WORDS - 1))
    zero = F.lit(0).cast("long")
    return parts.select("_part", F.transform(every, lambda i: F.coalesce(F.try_element_at("m", i), zero)).alias("_words"))


def may_have_key(rows: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int) -> DataFrame:
    """The rows whose ``on`` columns may equal those of any of ``keys``, a table of about ``n_keys`` rows.

    No row with an equal key is lost (null equals null), and few others pass.
    ``rows`` is only scanned.
    """
    bits = min(MOST_BITS, max(15, (BITS_PER_KEY * n_keys).bit_length()))
    slot = F.shiftrightunsigned(F.xxhash64(*on), 64 - bits)
    part = F.shiftright(slot, 15)
    word = F.shiftright(slot, 6).bitwiseAND(F.lit(WORDS - 1)).cast("int")
    is_set = F.getbit(F.get("_words", word), (slot % 64).cast("int")) == 1
    bitmap = F.broadcast(_bitmap(keys, slot))
    return rows.join(bitmap, (part == F.col("_part")) & is_set, "left_semi")
