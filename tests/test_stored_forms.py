"""Tables stored as folders, odd line ends and large counts, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import token_pattern, tokens
from tessera.operators.words import top_n_statistics
from tessera.plans import streams, vectors
from tessera.sources.adjacency import parse_link_lines
from tessera.streaming.words import cumulative_score


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    for name in ("stream_lines", "cell_puts", "table_families"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.stream_read_lines, streams.stream_cell_upsert):
        one, many = (sorted(map(str, job(spark, d).collect())) for d in (sf0001, scratch_dir))
        assert one == many and one


def test_model_jobs_need_only_their_own_table(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/spec_lines.parquet").write.parquet(f"{scratch_dir}/spec_lines.parquet")
    members = vectors.kmeans_cars_members(spark, scratch_dir)
    assert members.columns == ["line_no", "name", "cluster"]
    groups = vectors.kmeans_cars_job(spark, scratch_dir)
    assert members.count() == groups.agg(F.sum(F.size("names"))).first()[0]


def test_line_ends_inside_links_are_invalid(spark):
    lines = ["12: 3", "12: 3\r", "12: 3\n4", "12: 3\u2028", "12:\u0085"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert {r.line_no for r in parse_link_lines(df).collect()} == {0}


def test_wide_delimiters_and_large_counts(spark):
    df = spark.createDataFrame([("a0　b0",)], "t string")
    assert df.select(tokens("t", token_pattern("　"))).first()[0] == ["a0", "b0"]
    counts = spark.createDataFrame([("w", 2_000_000_000)] * 10, "word string, cnt long")
    assert tuple(top_n_statistics(counts).first()) == (2_000_000_000, 20_000_000_000, 2_000_000_000, 2_000_000_000, 0)
    assert cumulative_score(spark.createDataFrame([(134217729,)], "cnt long")).first().score == 134217729 * 134217730 // 2
