"""URL rules against a plain version, and the token shares of drawn sources."""

from __future__ import annotations

import itertools
import time

import pytest
from pyspark.sql import functions as F

from basketgraph.llm.mixing import mix_sources
from basketgraph.llm.url_filter import RULES, judge_urls, url_verdicts


def plain_verdict(host: str, path: str, rules) -> tuple[str | None, str]:
    fit = []
    for rule, verdict in rules:
        own, slash, rest = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fit.append((len(rule), len(own), rule, verdict))
    return max(fit)[2:] if fit else (None, "allow")


def test_every_combination_of_hosts_and_paths(spark, tmp_path):
    hosts = ["org", "example.org", "a.b.example.org", "badexample.org", "com", "x.com", "de", "", "org.", ".org", "a..com"]
    paths = ["", "/", "/es", "/es/", "/es/x/y", "/en/1", "/en/12", "/en/2", "/fr/", "/de/", "//fr/"]
    made = list(enumerate(itertools.product(hosts, paths)))
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q#f", h, p) for i, (h, p) in made], "page_id int, url string, h string, p string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: plain_verdict(h, p, RULES) for i, (h, p) in made}
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_a_host_of_very_many_labels_takes_no_longer(spark):
    url = "http://" + "a." * 20_000 + "example.org/es/"
    pages, rules = spark.createDataFrame([(1, url)], "page_id int, url string"), spark.createDataFrame(list(RULES), "rule string, verdict string")
    began = time.time()
    assert [r.rule for r in judge_urls(pages, rules).collect()] == ["example.org/es/"]
    assert time.time() - began < 20


@pytest.mark.parametrize("targets", [{}, {"budget": 30_000}, {"budget": 90_000, "max_repeats": 4}, {"entropy": 0.9}])
def test_drawn_tokens_have_the_weights(spark, targets):
    # 6000, 2000 and 500 texts of three, five and ten words; the table has columns named like those that are added.
    sizes = {"large": (6000, 3), "middle": (2000, 5), "small": (500, 10)}
    rows = [(f"{s}{i}", " ".join(["w"] * words), s) for s, (n, words) in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string").withColumns({"draw": F.lit(1), "block": F.lit(2)})
    drawn = mix_sources(docs, **targets)
    assert drawn.columns == ["doc_id", "text", "source", "block", "draw"]
    tokens = F.size(F.split("text", " "))
    sums = drawn.groupBy("source").agg(F.sum(tokens).alias("n"), F.first("draw.weight").alias("weight")).collect()
    total = sum(r.n for r in sums)
    assert abs(sum(r.weight for r in sums) - 1) < 1e-6
    for r in sums:
        assert abs(r.n / total - r.weight) < 0.002
    if "budget" in targets:
        assert abs(total - targets["budget"]) < 50
