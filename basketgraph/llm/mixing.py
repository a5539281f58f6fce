"""Mix sources of documents to target weights by a temperature.

A source's weight is its share of all tokens to the power of an exponent between
1 (shares as they are) and 0 (all sources alike). The exponent is bisected until
the mixture meets a target entropy, or until no source repeats more often than
allowed. Each source then fills its part of the token budget with blocks. A block
is a permutation of the whole source; the last one stops where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketgraph.llm.tables import saved

#: Exponents tried by one job, and jobs: an interval shrinks to its 32nd part each time.
STEPS, ROUNDS = 32, 6
#: Bits of a permutation key that number the ranges in which tokens are summed up.
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def _tried(sizes: DataFrame, exponents: list[float]) -> list[dict]:
    """For each exponent, what the mixture would be; one row for each exponent leaves Spark."""
    share, power = F.col("share"), F.col("exponent")
    return [
        r.asDict()
        for r in sizes.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.sum(F.pow(share, power)).alias("norm"),
            F.sum(F.pow(share, power) * power * F.log(share)).alias("logs"),
            F.max(F.pow(share, power - 1)).alias("most"),
            F.min(F.pow(share, power - 1)).alias("least"),
        )
        .orderBy("exponent")
        .collect()
    ]


def _too_flat(mix: dict, budget_share: float | None, max_repeats: float, entropy: float | None) -> bool:
    if entropy is not None:
        return math.log(mix["norm"]) - mix["logs"] / mix["norm"] > entropy
    repeats = mix["most"] / (mix["least"] if budget_share is None else mix["norm"] / budget_share)
    return repeats > max_repeats


def mixing_plan(
    sizes: DataFrame,
    max_repeats: float = 1.5,
    entropy: float | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Weight and number of passes of each source: ``source``, ``tokens``, ``weight``, ``passes``.

    ``sizes`` has ``source`` and ``tokens``. The flattest mixture is taken in
    which no source is passed more than ``max_repeats`` times or, if ``entropy``
    is given (in nats), whose entropy is not above it. If even the shares as they
    are don't meet the target, they are used. ``budget`` is the number of tokens
    of the mixture. Without one it is the smallest with which every source is
    passed at least once, so nothing is left out. Sources without tokens have no
    weight and are passed once.
    """
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    shares = sizes.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    budget_share = None if budget is None else budget / (total or 1)
    low, high = 0.0, 1.0
    if total:
        for _ in range(ROUNDS):
            grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
            flat = [_too_flat(m, budget_share, max_repeats, entropy) for m in _tried(shares, grid)]
            first = flat.index(False) if False in flat else STEPS
            low, high = grid[max(0, first - 1)], grid[first]
        mix = _tried(shares, [high])[0]
        scale = 1 / mix["least"] if budget_share is None else budget_share / mix["norm"]
        norm = mix["norm"]
    else:
        scale = norm = 1.0
    share = F.col("tokens") / F.lit(float(total or 1))
    some = F.col("tokens") > 0
    return sizes.select(
        "source",
        "tokens",
        F.when(some, F.pow(share, F.lit(high)) / norm).otherwise(0.0).alias("weight"),
        F.when(some, F.round(F.pow(share, F.lit(high - 1)) * scale, 9)).otherwise(1.0).alias("passes"),
    )


def _key(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), block)


def _range(key: Column) -> Column:
    return F.shiftright(key, 64 - RANGE_BITS)


def _last_keys(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """For each source, the key at which its last, partial block reaches the budget.

    Tokens are first summed in ranges of keys. Only the range in which the budget
    ends is sorted, a small and even part of a source of any size.
    """
    source = F.col("source").eqNullSafe(F.col("of"))
    partial = plan.where("passes > floor(passes)").select(
        F.col("source").alias("of"),
        F.floor("passes").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("room"),
    )
    keyed = rows.join(partial, source).withColumn("key", _key(F.col("whole"), seed))
    keyed = keyed.select("of", "room", "tokens", "key", _range(F.col("key")).alias("range"))
    ranges = keyed.groupBy("of", "room", "range").agg(F.sum("tokens").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("of").orderBy("range")) - F.col("sum")
    last = (
        ranges.withColumn("before", before)
        .where("before <= room and room < before + sum")
        .select(F.col("of").alias("source"), F.col("range").alias("last"), "before")
    )
    within = keyed.join(last, source & (F.col("range") == F.col("last")))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("of").orderBy("key"))
    ended = within.withColumn("upto", upto).where("upto <= room").groupBy("of").agg(F.max("key").alias("key"))
    start = F.shiftleft(F.col("last").cast("long"), 64 - RANGE_BITS) - 1
    # A range whose first text is too long ends the block just before the range.
    low = F.when(F.col("last") > -(1 << (RANGE_BITS - 1)), start)
    return last.join(ended, source, "left").select(
        F.col("source").alias("of"), F.coalesce("key", low).alias("last_key")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    into: str = "draw",
    **targets,
) -> DataFrame:
    """Draw ``docs`` so that each source has its weight; ``targets`` are those of ``mixing_plan``.

    Returns the columns of ``docs`` and a struct called ``into``, which replaces a
    column of that name: ``block`` (which pass
    over the source), ``position`` (0 to 1: rows read in this order have the target
    weights at every point), ``weight`` and ``passes`` of the source. A row occurs
    once for each block that has it. Tokens are words between ASCII white space.
    Null is a source like any other. Rows with equal ids are drawn alike.
    """
    docs = docs.drop(into)
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("tokens"),
        ),
        "mixing-sizes",
    )
    plan = mixing_plan(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), **targets)
    plan = saved(plan, "mixing-plan")
    cuts = saved(_last_keys(rows, plan, seed), "mixing-cuts")
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.struct("source", "weight", "passes", "last_key").alias("_mix")
    )
    drawn = docs.join(plan, F.col(source_col).eqNullSafe(F.col("_mix.source")))
    blocks = F.sequence(F.lit(0).cast("long"), F.ceil("_mix.passes") - 1)
    drawn = drawn.where("_mix.passes > 0").withColumn("_block", F.explode(blocks))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col("_block"))
    whole = F.col("_block") < F.floor("_mix.passes")
    place = key / F.lit(2.0**64) + 0.5
    draw = F.struct(
        F.col("_block").alias("block"),
        ((F.col("_block") + place) / F.ceil("_mix.passes")).alias("position"),
        F.col("_mix.weight").alias("weight"),
        F.col("_mix.passes").alias("passes"),
    )
    return drawn.where(whole | (key <= F.col("_mix.last_key"))).select(*docs.columns, draw.alias(into))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw ``documents`` with sources repeated up to 1.5 times: ids with block, position and weight."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "draw.*")
