"""Daily stream lists, cell histories, page ranks and restarts, on rows made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators import widetable as wt
from tessera.plans import streams, vectors, widetables
from tessera.streaming import words

PUTS = "put_id bigint, table_name string, row_key string, family string, qualifier string, value string, put_ts timestamp, received_at timestamp"


def test_counts_after_each_day(spark, scratch_dir):
    at = lambda d, h: datetime(2026, 5, d, h)
    lines = [(1, "f", 1, at(3, 1), "b b a"), (2, "f", 2, at(1, 23), "a the"), (3, "f", 3, at(1, 0), "a C"), (4, "f", 4, at(5, 0), " "), (5, "f", 5, at(3, 2), "b")]
    spark.createDataFrame(lines, words.STREAM_LINES_SCHEMA).repartition(2).write.parquet(f"{scratch_dir}/stream_lines.parquet")
    spark.createDataFrame([("stream", "the")], "list_name string, word string").write.parquet(f"{scratch_dir}/stop_words.parquet")
    d1, d3, d5 = date(2026, 5, 1), date(2026, 5, 3), date(2026, 5, 5)
    updates = sorted(map(tuple, streams.stream_word_count_updates(spark, scratch_dir).collect()))
    assert updates == [(d1, "C", 1), (d1, "a", 2), (d1, "the", 1), (d3, "a", 3), (d3, "b", 3)]
    top = sorted(map(tuple, streams.stream_top_words_timeline(spark, scratch_dir, n=2).collect()))
    assert top == [(d1, 1, "a", 2), (d1, 2, "c", 1), (d3, 1, "a", 3), (d3, 2, "b", 3), (d5, 1, "a", 3), (d5, 2, "b", 3)]


def test_last_day_equals_the_running_top(spark, sf0001):
    timeline = streams.stream_top_words_timeline(spark, sf0001)
    last = timeline.where(F.col("day") == timeline.agg(F.max("day")).first()[0]).drop("day")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, streams.stream_top_words_job(spark, sf0001).collect()))


def test_periods_of_a_cell(spark):
    at = lambda m: datetime(2026, 5, 1, 0, m)
    rows = [(1, "x", at(1)), (2, "x", at(2)), (4, "", at(3)), (3, "z", at(3)), (5, "x", at(9)), (5, "x", at(9))]
    df = spark.createDataFrame([(i, "t", "k", "f", "q", v, ts) for i, v, ts in rows], PUTS.removesuffix(", received_at timestamp"))
    got = [tuple(r)[4:] for r in wt.cell_history(df).orderBy("valid_from").collect()]
    assert got == [("x", at(1), at(3)), ("", at(3), at(9)), ("x", at(9), None)]


def test_current_periods_equal_the_loaded_cells(spark, sf0001):
    cell = ["table_name", "row_key", "family", "qualifier", "value"]
    now = widetables.wide_table_cell_history(spark, sf0001).where("valid_to IS NULL").select(*cell)
    loaded = widetables.wide_table_load_puts(spark, sf0001).select(*cell)
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, loaded.collect()))


def test_puts_split_over_batches_are_rejected_whole(spark, scratch_dir):
    at = datetime(2026, 5, 1)
    row = lambda i, family, qualifier, value: (i, "t", f"k{i}", family, qualifier, value, at, at)
    spark.createDataFrame([("t", "f", at)], "table_name string, family string, created_at timestamp").write.parquet(f"{scratch_dir}/table_families.parquet")
    first = [row(1, "f", "a", "1"), row(2, "g", "a", "1"), row(3, "f", "a", "1"), row(4, "f", "a", "1")]
    second = [row(1, "g", "b", "1"), row(2, "f", "b", "1"), row(3, "f", "b", "2"), row(4, "f", "a", "2")]
    ckpt, place = f"{scratch_dir}/ckpt", f"{scratch_dir}/place"
    name = "split_" + os.path.basename(scratch_dir).replace("-", "_").lower()
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, PUTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/cell_puts.parquet")
        # another name for the same place, as a new process would have to open it
        got = streams.stream_cell_upsert(spark, scratch_dir, f"{name}_{i}", ckpt, location=place)
    assert sorted((r.put_id, r.qualifier, r.value) for r in got.collect()) == [(3, "a", "1"), (3, "b", "2")]


def test_top_list_restarts_after_a_stopped_first_write(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/batch_id=0/_temporary")
    assert words._previous_top(spark, scratch_dir, 0) is None
    assert words._previous_top(spark, scratch_dir, 1) is None


def test_long_ranges_expand_in_chunks(spark):
    k = 2 * words.LOG_CHUNK + 1
    got = words.number_range(spark.createDataFrame([("w", 5, k), ("v", 0, 1)], "word string, start bigint, k bigint"))
    assert tuple(got.where("word = 'w'").agg(F.min("cnt"), F.max("cnt"), F.countDistinct("cnt"), F.count("cnt")).first()) == (6, 5 + k, k, k)


def test_ranks_solve_their_equation(spark):
    links = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 4), (5, 1)]
    got = graph.page_rank(spark.createDataFrame([(i,) for i in range(1, 7)], "id long"), spark.createDataFrame(links, "src long, dst long"))
    rank = {r.id: r["rank"] for r in got.collect()}
    sinks = rank[4] + rank[6]
    for p in rank:
        passed = sum(rank[a] / sum(s == a for s, _ in links) for a, b in links if b == p)
        assert abs(rank[p] - (0.15 / 6 + 0.85 * (passed + sinks / 6))) < 1e-4 * rank[p]
    assert abs(sum(rank.values()) - 1) < 1e-6


def test_cross_validation_beats_chance(spark, sf001):
    rows = vectors.forest_cross_validation_job(spark, sf001).collect()
    share = lambda label: sum(r.correct for r in rows if r.label == label) / sum(r.lines for r in rows if r.label == label)
    assert share(0) + share(1) > 1 and all(0 <= r.correct <= r.lines for r in rows)
