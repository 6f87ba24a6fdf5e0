"""Streaming counters: per-batch updates, the exact change log, the top-N, and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tessera.streaming import words


def write_lines(folder: str, name: str, texts: list[str], first_id: int) -> None:
    os.makedirs(folder, exist_ok=True)
    n = len(texts)
    table = pa.table(
        {
            "line_id": pa.array(range(first_id, first_id + n), pa.int64()),
            "file_name": pa.array([name] * n),
            "line_no": pa.array(range(1, n + 1), pa.int64()),
            "arrived_at": pa.array([dt.datetime(2026, 5, 1)] * n, pa.timestamp("us", tz="UTC")),
            "text": pa.array(texts),
        }
    )
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(1.1)  # file streams order files by modification time


def stream(spark, folder):
    return words.read_stream(spark, folder, words.STREAM_LINES_SCHEMA, "*.parquet", max_files_per_trigger=1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_update_mode_batches_and_restart(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    write_lines(src, "a.parquet", ["x x y"], 0)

    def counts():
        return words.running_counts(words.stream_words(stream(spark, src)))

    words.start_counts(counts(), out, ckpt).awaitTermination()
    write_lines(src, "b.parquet", ["x z"], 10)
    words.start_counts(counts(), out, ckpt).awaitTermination()
    log = spark.read.parquet(out)
    assert rows(log.where("batch_id = 0"), "word", "cnt") == [("x", 2), ("y", 1)]
    assert rows(log.where("batch_id = 1"), "word", "cnt") == [("x", 3), ("z", 1)]
    assert rows(words.current_counts(spark, out), "word", "cnt") == [("x", 3), ("y", 1), ("z", 1)]
    # A restart with nothing new adds nothing.
    words.start_counts(counts(), out, ckpt).awaitTermination()
    assert rows(words.current_counts(spark, out), "word", "cnt") == [("x", 3), ("y", 1), ("z", 1)]


def test_running_count_log_continues_after_restart(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    write_lines(src, "a.parquet", ["x x y"], 0)

    def log():
        words.start_counts(words.stream_word_count(stream(spark, src)), out, ckpt).awaitTermination()
        return words.running_count_log(spark, out)

    assert rows(log(), "word", "cnt") == [("x", 1), ("x", 2), ("y", 1)]
    write_lines(src, "b.parquet", ["x z"], 10)
    assert rows(log().where("batch_id = 1"), "word", "cnt") == [("x", 3), ("z", 1)]
    assert rows(log(), "word", "cnt") == [("x", 1), ("x", 2), ("x", 3), ("y", 1), ("z", 1)]


def test_top_words_and_report(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    write_lines(src, "a.parquet", ["x x y"], 0)
    write_lines(src, "b.parquet", ["x z"], 10)
    counts = words.running_counts(words.normalized_words(stream(spark, src), ["the"]))
    words.start_top_words(counts, out, ckpt, n=2).awaitTermination()
    top = words.latest_batch(spark, f"{out}/top").orderBy("position").collect()
    assert [(r.position, r.word, r.cnt) for r in top] == [(1, "x", 3), (2, "y", 1)]
    first = spark.read.parquet(f"{out}/top").where("batch_id = 0").orderBy("position").collect()
    assert [(r.word, r.cnt) for r in first] == [("x", 2), ("y", 1)]
    assert words.latest_batch(spark, f"{out}/report").first().report == "top-words = [ (y , 1) , (x , 3) ]"


def test_empty_report(spark):
    empty = spark.createDataFrame([], "position bigint, word string, cnt bigint")
    assert words.report_line(empty).first().report == "top-words = [  ]"


def test_stream_lines_trim(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    write_lines(src, "a.parquet", ["  a b \t", "\t", "", "\r", "c"], 0)
    df = words.stream_lines(spark.read.parquet(src))
    assert [r.text for r in df.orderBy("line_id").collect()] == ["a b", "c"]


def test_report_on_timed_trigger(spark, sf0001):
    from tessera.plans import streams

    timed = streams.stream_top_words_report(spark, sf0001, interval="20 milliseconds").first().report
    once = streams.stream_top_words_report(spark, sf0001).first().report
    assert timed == once and timed.startswith("top-words = [ (")


def test_text_file_stream(spark, scratch_dir):
    src = f"{scratch_dir}/txt"
    os.makedirs(src)
    with open(f"{src}/a.txt", "w") as fh:
        fh.write("The cat\n\n  the Cat  \n")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    lines = words.stream_lines(words.read_text_stream(spark, src))
    words.start_counts(words.running_counts(words.stream_words(lines)), out, ckpt).awaitTermination()
    assert rows(words.current_counts(spark, out), "word", "cnt") == [("Cat", 1), ("The", 1), ("cat", 1), ("the", 1)]


def test_cumulative_scores(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    write_lines(src, "a.parquet", ["x x y"], 0)
    write_lines(src, "b.parquet", ["x z"], 10)
    counts = words.stream_normalized_count(stream(spark, src), [])
    words.start_top_words(counts, out, ckpt, n=2, cumulative=True).awaitTermination()
    top = words.latest_batch(spark, f"{out}/top").orderBy("position").collect()
    assert [(r.word, r.score) for r in top] == [("x", 6), ("y", 1)]
