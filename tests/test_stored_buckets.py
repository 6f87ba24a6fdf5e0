"""Rows stored in buckets stay where they are in joins, and can be added to."""

from __future__ import annotations

from tessera.functions.plans import arrange, extend, release
from tessera.operators import graph


def exchanges(df) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("Exchange") + df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_join_shuffles_only_the_other_side(spark):
    edges = arrange(spark.range(1000).selectExpr("id % 50 AS src", "id AS dst").repartition("src"), "src", "edges")
    ranks = spark.range(50).selectExpr("id AS src", "1.0 AS rank")
    assert exchanges(edges.join(ranks.hint("merge"), "src")) == 1
    assert exchanges(edges.groupBy("src").count()) == 0
    more = extend(edges, spark.range(3).selectExpr("id AS src", "id AS dst"))
    assert more.count() == 1003 and more.where("src = 1").count() == 21
    release(more)


def test_a_round_of_page_rank_leaves_the_links_in_place(spark):
    shares = arrange(spark.range(100).selectExpr("id % 10 AS src", "id % 7 AS dst", "0.05D AS share").repartition("src"), "src", "shares")
    ranks = spark.range(10).selectExpr("id", "1.0D AS rank")
    plan = graph._passed_ranks(ranks, shares, ranks.select("id"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    release(shares)
