"""Repeated and late deliveries of stream lines over several runs, on lines made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import widetable as wt
from tessera.plans import streams
from tessera.streaming.words import STREAM_LINES_SCHEMA

START = datetime(2026, 5, 1)


def deliver(spark, folder, lines):
    """Add a file of lines ``(line_id, file_name, minute)``; their text is their id."""
    rows = [(i, name, i, START + timedelta(minutes=m), f" {i}\t") for i, name, m in lines]
    spark.createDataFrame(rows, STREAM_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/stream_lines.parquet")


def test_lines_pass_once_over_restarts(spark, scratch_dir):
    run = lambda: streams.stream_lines_once_job(spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", delay="6 hours")
    deliver(spark, scratch_dir, [(1, "a", 0), (2, "a", 1), (1, "a", 0), (3, "b", 500)])
    assert sorted(r.line_id for r in run().collect()) == [1, 2, 3]
    deliver(spark, scratch_dir, [(3, "b", 500), (4, "b", 400), (5, "b", 501)])  # a repeat and a late line
    rows = run().collect()
    assert sorted((r.line_id, r.text) for r in rows) == [(i, str(i)) for i in range(1, 6)]
    assert sorted(r.line_id for r in run().collect()) == [1, 2, 3, 4, 5]


def test_sessions_over_restarts(spark, scratch_dir):
    def run():
        out = streams.stream_sessions_job(spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", delay="6 hours")
        minutes = lambda c: (F.unix_timestamp(c) - int(START.timestamp())) / 60
        return sorted(map(tuple, out.select("file_name", minutes("started_at"), minutes("ended_at"), "lines").collect()))

    deliver(spark, scratch_dir, [(1, "a", 0), (2, "a", 5), (2, "a", 5), (3, "a", 11), (4, "b", 0)])
    assert run() == [("a", 0, 5, 2), ("a", 11, 11, 1), ("b", 0, 0, 1)]
    deliver(spark, scratch_dir, [(5, "a", 8), (6, "a", 1000), (3, "a", 11)])  # joins two open sessions
    assert run() == [("a", 0, 11, 4), ("a", 1000, 1000, 1), ("b", 0, 0, 1)]
    closed = spark.read.parquet(f"{scratch_dir}/out")
    assert sorted((r.file_name, r.lines) for r in closed.collect()) == [("a", 4), ("b", 1)]
    deliver(spark, scratch_dir, [(7, "a", 1003), (8, "b", 5000)])
    assert run() == [("a", 0, 11, 4), ("a", 1000, 1003, 2), ("b", 0, 0, 1), ("b", 5000, 5000, 1)]


def test_values_on_receipt_over_days(spark):
    at = lambda h: START + timedelta(hours=h)
    # (put_id, value, put_ts, received_at): the third comes late, the last two at one instant
    puts = [(1, "a", at(0), at(0)), (2, "b", at(30), at(30)), (3, "c", at(20), at(60)), (4, "d", at(61), at(61)), (5, "e", at(61), at(61))]
    table = spark.createDataFrame([(i, "t", "k", "f", "q", *rest) for i, *rest in puts], "put_id long, table_name string, row_key string, family string, qualifier string, value string, put_ts timestamp, received_at timestamp")
    held = {r.put_id: (r.held_value, r.held_put_id) for r in wt.values_on_receipt(table).collect()}
    assert held == {1: (None, None), 2: ("a", 1), 3: ("b", 2), 4: ("b", 2), 5: ("b", 2)}


@pytest.mark.parametrize("share", [1, 4, 10**9])  # no busy cell, one, and all of them
def test_values_on_receipt_of_busy_and_quiet_cells(spark, monkeypatch, share):
    monkeypatch.setattr(wt, "BUSY_SHARE", share)
    draw = random.Random(5)
    at = lambda h: START + timedelta(hours=h)
    rows = [(i, "t", draw.choice(["hot", "hot", "hot", "a", "b", "c", ""]), "f", "q", draw.choice("xyz"), at(draw.randrange(90)), at(draw.randrange(90))) for i in range(120)]
    odd = [(200, "t", None, "f", "q", "x", at(1), at(1)), (201, "t", "a", "f", "q", "x", at(50), None), (202, "t", "b", "f", "q", None, at(95), at(2))]
    columns = "put_id long, table_name string, row_key string, family string, qualifier string, value string, put_ts timestamp, received_at timestamp"
    got = wt.values_on_receipt(spark.createDataFrame(rows + odd, columns))
    want = {}
    for r in rows + odd[2:]:
        earlier = [(o[6], o[0], o[5]) for o in rows + odd if o[2] == r[2] and (o[7] is None or o[7] < r[7])]
        want[r[0]] = max(earlier, default=(None, None, None), key=lambda h: h[:2])
    assert {r.put_id: (r.held_put_ts, r.held_put_id, r.held_value) for r in got.collect()} == want
    assert "ExistingRDD" not in got._jdf.queryExecution().executedPlan().toString()  # the writes are worked out once
