"""Property tests on small random inputs, and plan-shape checks."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph, links, words
from tessera.plans import corpus
from tessera.session import read_table
from tessera.sources.adjacency import parse_link_lines
from tessera.streaming import words as stream_words

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

adjacency = st.lists(
    st.tuples(st.integers(1, 30), st.lists(st.integers(1, 40), max_size=6)), min_size=1, max_size=25
)


def graph_of(spark, rows):
    lines = [(i, f"{p}: " + " ".join(map(str, ts))) for i, (p, ts) in enumerate(rows)]
    return parse_link_lines(spark.createDataFrame(lines, "line_no bigint, line string"))


@SETTINGS
@given(adjacency)
def test_link_laws(spark, rows):
    p = graph_of(spark, rows)
    deg = {r.page_id: r.in_links for r in links.in_degree(p).collect()}
    n_edges = sum(len(ts) for _, ts in rows)
    assert sum(deg.values()) == n_edges
    heads = {h for h, _ in rows}
    targets = {t for _, ts in rows for t in ts}
    assert set(deg) == heads | targets
    assert {r.page_id for r in links.orphan_pages(p).collect()} == {h for h in heads if deg[h] == 0}


@SETTINGS
@given(adjacency)
def test_component_laws(spark, rows):
    p = graph_of(spark, rows)
    v = links.all_pages(p).withColumnRenamed("page_id", "id")
    lab = {r.id: r.component for r in graph.connected_components(v, links.to_edges(p)).collect()}
    for h, ts in rows:
        for t in ts:
            assert lab[h] == lab[t]
    assert all(lab[c] == c and c <= i for i, c in lab.items())


@SETTINGS
@given(st.lists(st.text(alphabet="ab c_\t.É", max_size=12), min_size=1, max_size=10))
def test_counts_sum_to_tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    toks = words.normalize_words(words.tokenize(df, "text"))
    total = words.count_words(toks).agg(F.sum("cnt")).first()[0] or 0
    assert total == toks.count()


def test_stream_equals_batch_over_several_files(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf0001, "stream_lines.parquet"))
    step = max(1, table.num_rows // 4)
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), f"{src}/part{i}.parquet")
    lines = stream_words.read_stream(spark, src, stream_words.STREAM_LINES_SCHEMA, "*.parquet", 1)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream_words.start_counts(stream_words.running_counts(stream_words.stream_words(lines)), out, ckpt).awaitTermination()
    got = {r.word: r.cnt for r in stream_words.current_counts(spark, out).collect()}
    batch = corpus.split_stream_words(spark, sf0001).groupBy("word").count().collect()
    assert got == {r.word: r["count"] for r in batch}
    assert spark.read.parquet(out).select("batch_id").distinct().count() >= 4


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_plan_and_no_python(spark, sf0001):
    titles = read_table(spark, sf0001, "titles")
    counts = words.word_count(titles, "text")
    top = words.top_words(counts, 10)
    text = plan_text(top)
    assert "TakeOrderedAndProject" in text
    for df in (counts, top, links.in_degree(parse_link_lines(read_table(spark, sf0001, "link_lines")))):
        t = plan_text(df)
        assert "Python" not in t and "ArrowEval" not in t
