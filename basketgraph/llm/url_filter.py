"""Judge URLs by rules on hosts and paths, such as those of a block list.

Each URL expands into every expression a rule could have: its host and all
parent domains, each with every prefix of the path that is as long as some
rule's path. Expressions and rules meet by the first digits of their SHA-256
digests; the full digests confirm. Of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of a digest by which expressions and rules are joined.
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"

#: Host, slash and path prefix of each rule, with its verdict.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _expressions(host: Column, path: Column, lengths: list[int], most_labels: int) -> Column:
    """The host and its parent domains, with each path prefix that has the length of a rule's path.

    No rule has more than ``most_labels`` labels in its host, so longer domains are left out.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - (most_labels - 1)), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.filter(
        F.transform(F.array(*map(F.lit, lengths)), lambda n: F.substring(path, F.lit(1), n)),
        lambda p: F.length(p) > 0,
    )
    pairs = F.transform(suffixes, lambda s: F.transform(F.array_distinct(prefixes), lambda p: F.concat(s, p)))
    return F.flatten(pairs)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Apply ``rules`` (``rule``, ``verdict``) to the URL of every page.

    A rule is a host, a slash and the rest of a path prefix. It fits its host and
    all subdomains where the URL's path starts with the rule's. The longest rule
    wins; of equally long ones, that with the longer host, then the smaller text;
    of one rule with several verdicts, the smallest verdict. Rules without a slash
    or null never fit.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits), one row for each row of ``pages``.
    Rows that repeat give repeated rows. The list of rules may be long; only the
    distinct lengths of their paths reach the Spark driver, at most one for each
    character of the longest path.
    """
    rules = (
        rules.where("instr(rule, '/') > 0")
        .groupBy("rule")
        .agg(F.min("verdict").alias("verdict"))
        .withColumn("host_length", F.instr("rule", "/") - 1)
        .withColumn("rule_digest", F.sha2("rule", 256))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    dots = F.regexp_count(F.substring("rule", F.lit(1), F.col("host_length").cast("int")), F.lit(r"\."))
    about = rules.groupBy((F.length("rule") - F.col("host_length")).alias("length")).agg(F.max(dots).alias("dots")).collect()
    lengths, most_labels = sorted(r.length for r in about), max((r.dots + 1 for r in about), default=1)
    key = ["id", "host", "path"]
    urls = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .groupBy(*key)
        .agg(F.count("*").alias("rows"))
    )
    found = _expressions(F.col("host"), F.col("path"), lengths, most_labels)
    expressions = (
        urls.select(*key, "rows", F.explode_outer(found).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    order = F.struct(
        F.length("rule").alias("length"), "host_length", "rule", "verdict"
    )
    best = F.max(F.when(F.expr("digest = rule_digest"), order)).alias("best")
    return (
        expressions.join(rules, "prefix", "left")
        .groupBy(*key, "rows")
        .agg(best)
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"),
        )
        .drop("copy")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every URL of ``pages`` by the standard rules."""
    listed = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in RULES])
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
