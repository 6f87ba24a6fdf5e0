"""Model invariants and file round trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.plans import titles
from tessera.plans import vectors as vec_jobs
from tessera.sources.text import read_key_values, read_lines, write_key_values, write_lines


def test_assign_given_centres(spark):
    df = spark.createDataFrame([("p", [0.0, 0.0]), ("q", [0.0, 1.0]), ("r", [9.0, 9.0]), ("s", [9.0, 8.0])], "name string, features array<double>")
    groups = ml.cluster_members(ml.kmeans_assign(df, [[0.0, 0.0], [9.0, 9.0]])).collect()
    assert sorted((r.cluster, tuple(r.names)) for r in groups) == [(0, ("p", "q")), (1, ("r", "s"))]
    # Ties go to the smaller centre number.
    tie = spark.createDataFrame([("t", [1.0])], "name string, features array<double>")
    assert ml.kmeans_assign(tie, [[0.0], [2.0]]).first().cluster == 0


def test_kmeans_is_a_fixed_point(spark, sf001):
    cents = vec_jobs.kmeans_centres(spark, sf001).collect()
    specs = vec_jobs.parse_named_vectors(spark, sf001)
    assert sum(r.members for r in cents) == specs.count()
    assert len(cents) <= 4
    centres = [list(r.centre) for r in sorted(cents, key=lambda r: r.cluster)]
    numbers = [r.cluster for r in sorted(cents, key=lambda r: r.cluster)]
    points = [list(r.features) for r in specs.collect()]
    sizes = {}
    for p in points:
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres]
        best = min(d)
        sizes[numbers[d.index(best)]] = sizes.get(numbers[d.index(best)], 0) + 1
    assert sizes == {r.cluster: r.members for r in cents}
    groups = vec_jobs.kmeans_cars_job(spark, sf001).collect()
    assert sorted(n for r in groups for n in r.names) == sorted(r.name for r in specs.collect())


def test_forest_separates_classes(spark):
    rnd = random.Random(7)
    rows = [([rnd.random() for _ in range(8)], 0.0) for _ in range(100)]
    rows += [([10 + rnd.random() for _ in range(8)], 1.0) for _ in range(100)]
    train = spark.createDataFrame(rows, "features array<double>, label double")
    model = ml.forest_fit(train)
    test = spark.createDataFrame([([0.5] * 8,), ([10.5] * 8,)], "features array<double>")
    for voting in ("hard", "soft"):
        got = [r.prediction for r in ml.forest_predict(test, model, voting).collect()]
        assert got == [0.0, 1.0]


def test_fits_do_not_depend_on_the_placement_of_rows(spark):
    rows = spark.range(3000).selectExpr("array(double(id % 97), double(id * 7 % 31), rand(5)) AS features", "double(id % 97 > 40) AS label")
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    few, many = rows.repartition(2), rows.repartition(8)
    centres = [sorted(map(tuple, ml.kmeans_fit(df).clusterCenters())) for df in (few, many)]
    assert [pytest.approx(c) for c in centres[0]] == centres[1]
    assert ml.forest_fit(few).toDebugString.split("\n")[1:] == ml.forest_fit(many).toDebugString.split("\n")[1:]


def test_forest_job_beats_majority(spark, data_root):
    import os

    sf = os.path.join(data_root, "sf0.1")
    pred = vec_jobs.random_forest_job(spark, sf)
    truth = vec_jobs.parse_labeled_vectors(spark, sf).where("set_name = 'test'")
    from tessera.sources.vectors import classify_labeled_vectors
    from tessera.session import read_table

    raw = classify_labeled_vectors(read_table(spark, sf, "labeled_lines")).where("status = 'valid' AND set_name = 'test'")
    joined = pred.join(raw.select("line_no", F.col("label").alias("y")), "line_no")
    n = joined.count()
    assert n == truth.count() and n >= 100
    acc = joined.where(F.col("prediction") == F.col("y")).count() / n
    share = joined.groupBy("y").count().agg(F.max("count")).first()[0] / n
    assert acc >= share


def test_key_value_round_trip_and_strict_values(spark, scratch_dir):
    df = spark.createDataFrame([("a'b", 3), ('"q', 10)], "word string, cnt bigint")
    write_key_values(df, f"{scratch_dir}/kv", "word", "cnt")
    back = sorted(tuple(r) for r in read_key_values(spark, f"{scratch_dir}/kv").collect())
    assert back == [('"q', 10), ("a'b", 3)]
    # A made-up key/value file with a malformed value.
    bad = spark.createDataFrame([("x\t1",), ("y\t1.5",)], "line string")
    write_lines(bad, "line", f"{scratch_dir}/bad")
    with pytest.raises(Exception):
        read_key_values(spark, f"{scratch_dir}/bad").collect()


def test_text_lines_round_trip(spark, scratch_dir):
    texts = ["", " a\tb ", "x\x0cy", "plain"]
    write_lines(spark.createDataFrame([(t,) for t in texts], "text string"), "text", f"{scratch_dir}/t")
    assert sorted(r.text for r in read_lines(spark, f"{scratch_dir}/t").collect()) == sorted(texts)


def test_title_counts_write_tab_lines(spark, sf0001, scratch_dir):
    counts = titles.title_count_job(spark, sf0001, out_dir=f"{scratch_dir}/tc")
    back = read_key_values(spark, f"{scratch_dir}/tc")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())


def test_file_readers(spark, scratch_dir):
    from tessera.sources.adjacency import read_adjacency
    from tessera.sources.vectors import read_labeled_vectors, read_named_vectors

    def put(rows, name):
        write_lines(spark.createDataFrame([(r,) for r in rows], "text string"), "text", f"{scratch_dir}/{name}")
        return f"{scratch_dir}/{name}"

    adj = read_adjacency(spark, put(["1: 2 3", "", "2 3", "x"], "adj"))
    assert sorted((r.page_id, tuple(r.targets)) for r in adj.collect()) == [(1, (2, 3)), (2, (3,))]
    named = read_named_vectors(spark, put(['"a b",1,2', "", '"c",3,x'], "named"), width=2)
    assert [(r.name, r.features) for r in named.collect()] == [('"a b"', [1.0, 2.0])]
    lab = read_labeled_vectors(spark, put(["1,2,0", "3,4,1"], "lab"), width=2)
    assert sorted((tuple(r.features), r.label) for r in lab.collect()) == [((1.0, 2.0), 0.0), ((3.0, 4.0), 1.0)]
    test = read_labeled_vectors(spark, put(["1,2,0"], "test"), keep_label=False, width=2)
    assert test.columns == ["line_no", "features"]


def test_lookup_file_keeps_entries_untrimmed(spark, scratch_dir):
    from tessera.sources.lookup import read_lookup

    # A made-up side file: a repeated entry, a trailing blank, a lone blank and an empty line.
    rows = ["the", "the", "the ", " ", "", "And"]
    write_lines(spark.createDataFrame([(r,) for r in rows], "text string"), "text", f"{scratch_dir}/stop")
    assert sorted(r.value for r in read_lookup(spark, f"{scratch_dir}/stop").collect()) == sorted(set(rows))
