"""Approximate aggregates within their stated bounds, checked against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.sketch import heavy_hitters
from tessera.plans import links as link_jobs
from tessera.plans import titles


def test_distinct_words_within_two_percent(spark, sf001):
    exact = titles.title_counts(spark, sf001).count()
    est = titles.approx_distinct_title_words(spark, sf001).first()["words"]
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, sf001):
    exact = {r.word: r.cnt for r in titles.title_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.cnt for r in titles.approx_heavy_title_words(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.002 * total:
            assert w in got
    for w, c in got.items():
        assert exact[w] >= 0.001 * total
        assert abs(c - exact[w]) <= 0.0005 * total


def test_heavy_hitters_with_one_dominant_word(spark):
    # One word is a third of all rows, spread over every partition.
    rows = [("hot",)] * 3000 + [(f"w{i % 1500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "word string").repartition(8)
    got = {r.word: r.cnt for r in heavy_hitters(df, support=0.05, error=0.01).collect()}
    assert set(got) == {"hot"}
    assert 3000 <= got["hot"] <= 3000 + 0.01 * 9000


def test_heavy_hitters_of_no_words(spark):
    assert heavy_hitters(spark.createDataFrame([(None,)], "word string")).collect() == []


def test_in_degree_quantiles_rank_bound(spark, sf001):
    vals = sorted(r.in_links for r in link_jobs.page_in_degree(spark, sf001).collect())
    n = len(vals)
    for r in link_jobs.approx_in_degree_quantiles(spark, sf001).collect():
        lo = sum(1 for v in vals if v < r.in_links)
        hi = sum(1 for v in vals if v <= r.in_links)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert link_jobs.approx_in_degree_quantiles(spark, sf001).where(F.col("p").isin(0.5, 0.9, 0.99, 0.999)).count() == 4
