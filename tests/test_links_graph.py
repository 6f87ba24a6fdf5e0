"""Link analysis and graph loops: the small exact graph, laws on the sf0.01 link graph, long chains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, links
from tessera.plans import links as link_jobs
from tessera.sources.adjacency import classify_link_lines, parse_link_lines

ADJ = ["1: 2 3 3", "2: 3 6", "3: 2", "4: 4", "5:"]


def pages_of(spark, rows=ADJ):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_no bigint, line string")
    return parse_link_lines(df)


def kv(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_in_degree_orphans_top(spark):
    p = pages_of(spark)
    assert kv(links.in_degree(p), "page_id", "in_links") == {1: 0, 2: 2, 3: 3, 4: 1, 5: 0, 6: 1}
    assert sorted(r.page_id for r in links.orphan_pages(p).collect()) == [1, 5]
    top = links.top_linked_pages(links.in_degree(p), 3).orderBy("position").collect()
    assert [(r.page_id, r.in_links) for r in top] == [(3, 3), (2, 2), (6, 1)]


def test_league_ranks(spark):
    p = pages_of(spark)
    league = spark.createDataFrame([(1,), (3,), (4,), (6,), (99,), (3,)], "page_id bigint")
    assert kv(links.popularity_league(p, league), "page_id", "rank") == {1: 0, 4: 1, 6: 1, 3: 3}


def test_components_and_distances_small(spark):
    p = pages_of(spark)
    v = links.all_pages(p).withColumnRenamed("page_id", "id")
    e = links.to_edges(p)
    assert kv(graph.connected_components(v, e), "id", "component") == {1: 1, 2: 1, 3: 1, 6: 1, 4: 4, 5: 5}
    assert kv(graph.shortest_paths(v, e, 1), "id", "distance") == {1: 0, 2: 1, 3: 1, 6: 2, 4: None, 5: None}
    assert kv(graph.shortest_paths(v, e, 1, unreachable=2147483647), "id", "distance")[5] == 2147483647
    assert all(r.distance is None for r in graph.shortest_paths(v, e, 77).collect())


def test_line_dialects_and_rejects(spark):
    # Made-up lines for the test, malformed on purpose.
    rows = ["12: 3 4", "12 3 4", " 7\t", "8:", "7x12", "page12: 1", ";", "#", "1:2:3", "-", "", "  ", "1 :2", "0001 2"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_no bigint, line string")
    got = {r.line_no: (r.status, r.page_id, r.targets) for r in classify_link_lines(df).collect()}
    assert got[0] == ("valid", 12, [3, 4]) and got[1] == ("valid", 12, [3, 4])
    assert got[2] == ("valid", 7, []) and got[3] == ("valid", 8, [])
    assert got[13] == ("valid", 1, [2])
    assert [got[i][0] for i in (4, 5, 6, 7, 8, 9, 12)] == ["invalid"] * 7
    assert got[10][0] == "blank" and got[11][0] == "blank"


def test_long_chain_settles(spark):
    n = 2000
    e = spark.range(1, n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    v = spark.range(1, n + 1)
    cc = graph.connected_components(v, e)
    assert cc.select("component").distinct().collect()[0][0] == 1
    assert cc.count() == n


def test_round_limit_raises(spark):
    e = spark.range(1, 200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    v = spark.range(1, 201)
    with pytest.raises(graph.NotConvergedError):
        graph.connected_components(v, e, max_rounds=1)
    with pytest.raises(graph.NotConvergedError):
        graph.shortest_paths(v, e, 1, max_rounds=3)


def test_league_reads_the_lines_once(spark, sf0001):
    found = links.member_in_degree(link_jobs.pages(spark, sf0001), link_jobs.league(spark, sf0001))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("link_lines.parquet") == 1
