"""Wide tables: create and ensure, upserts with versions, sparse rows, missing keys, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tessera.operators import widetable as wt
from tessera.plans.widetables import ensure_all, load_all, new_database
from tessera.session import fresh_dir

T0 = dt.datetime(2026, 5, 1)


def put_log(spark, rows):
    schema = (
        "put_id bigint, table_name string, row_key string, family string, qualifier string, value string, "
        "put_ts timestamp, received_at timestamp"
    )
    full = [(p, t, k, f, q, v, T0 + dt.timedelta(seconds=p), T0 + dt.timedelta(seconds=p)) for p, t, k, f, q, v in rows]
    return spark.createDataFrame(full, schema)


# A made-up table and put log for the tests.
FAMILIES = [("people", "bio"), ("people", "job")]
PUTS = [
    (1, "people", "r2", "bio", "name", "Ada"),
    (1, "people", "r2", "bio", "city", "Oslo"),
    (1, "people", "r2", "job", "title", "chemist"),
    (2, "people", "r10", "bio", "name", "Bo"),
    (3, "people", "r3", "job", "title", "pilot"),
    (4, "people", "r2", "bio", "city", "Lima"),
]


@pytest.fixture
def loaded(spark):
    db = new_database(spark, "t")
    fams = spark.createDataFrame(FAMILIES, "table_name string, family string")
    ensure_all(spark, db, fams)
    load_all(spark, db, put_log(spark, PUTS), fams, fresh_dir(spark, "quarantine", db))
    return db, fams


def test_get_rows_and_scan(spark, loaded):
    db, _ = loaded
    got = wt.get_rows(spark, db, "people", ["r2", "r10", "r9"], {"name": "bio:name", "city": "bio:city"})
    assert sorted(tuple(r) for r in got.collect()) == [("r10", "Bo", None), ("r2", "Ada", "Lima"), ("r9", None, None)]
    scan = wt.scan_table(spark, db, "people", ["bio:name"]).orderBy("position").collect()
    assert [(r.position, r.row_key, r.value) for r in scan] == [(1, "r10", "Bo"), (2, "r2", "Ada")]


def test_rerun_changes_nothing(spark, loaded):
    db, fams = loaded
    before = sorted(tuple(r) for r in spark.table(f"{db}.people").collect())
    load_all(spark, db, put_log(spark, PUTS + PUTS), fams, fresh_dir(spark, "quarantine", db))
    after = sorted(tuple(r) for r in spark.table(f"{db}.people").collect())
    assert before == after


def test_late_put_does_not_overwrite(spark, loaded):
    db, fams = loaded
    late = [(0, "people", "r2", "bio", "city", "Rome")]  # older put time, arriving last
    load_all(spark, db, put_log(spark, late), fams, fresh_dir(spark, "quarantine", db))
    got = wt.get_rows(spark, db, "people", ["r2"], {"city": "bio:city"}).first()
    assert got.city == "Lima"


def test_rejections(spark):
    fams = spark.createDataFrame(FAMILIES, "table_name string, family string")
    # Made-up puts, invalid on purpose.
    log = put_log(
        spark,
        [
            (1, "people", "a", "bio", "name", "x"),
            (2, "people", "b", "Bio", "name", "x"),
            (3, "people", "c", "bio", "name", None),
            (4, "people", "d", "bio", "name", "x"),
            (4, "people", "d", "bio", "name", "y"),
            (5, "people", "e", "extra", "name", None),
            (6, "nowhere", "f", "bio", "name", "x"),
        ],
    )
    got = {r.put_id: r.reason for r in wt.rejected_puts(wt.validate_puts(log, fams)).collect()}
    assert got == {2: "undeclared_family", 3: "null_value", 4: "conflicting_values", 5: "undeclared_family", 6: "undeclared_family"}


def test_create_twice_fails_and_ensure_keeps_cells(spark, loaded):
    db, fams = loaded
    with pytest.raises(Exception):
        wt.create_table(spark, db, "people", ["bio", "job"])
    assert wt.ensure_table(spark, db, "people", ["bio", "job"]) is False
    assert spark.table(f"{db}.people").count() == 6
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView(f"tmp_{uuid.uuid4().hex[:6]}")
    assert [r.table_name for r in wt.list_tables(spark, db).collect()] == ["people"]


def test_put_to_undeclared_family_fails(spark, loaded):
    db, _ = loaded
    bad = put_log(spark, [(9, "people", "z", "other", "q", "v")]).select(
        "row_key", "family", "qualifier", "value", "put_ts", "put_id"
    )
    with pytest.raises(Exception, match="undeclared family"):
        wt.put_rows(spark, db, "people", bad)
    assert spark.table(f"{db}.people").count() == 6


def test_snapshot_rows(spark, loaded):
    db, _ = loaded
    snap = {r.row_key: r.cells for r in wt.snapshot(spark, db, "people").collect()}
    assert snap == {
        "r2": {"bio:name": "Ada", "bio:city": "Lima", "job:title": "chemist"},
        "r10": {"bio:name": "Bo"},
        "r3": {"job:title": "pilot"},
    }


def save(df, path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.Table.from_pandas(df.toPandas()), path, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_stream_upsert_restart_applies_each_put_once(spark):
    import os
    import time

    from tessera.streaming.cells import CELL_PUTS_SCHEMA, start_cell_upsert
    from tessera.streaming.words import read_stream

    src = fresh_dir(spark, "test", "puts")
    os.makedirs(src)
    fams = spark.createDataFrame(FAMILIES, "table_name string, family string")
    db = new_database(spark, "s")
    ensure_all(spark, db, fams)
    ckpt, quarantine = fresh_dir(spark, "test", "ckpt"), fresh_dir(spark, "test", "quarantine")
    log = put_log(spark, PUTS)
    save(log.where("put_id <= 2"), f"{src}/a.parquet")
    time.sleep(1.1)

    def run():
        puts = read_stream(spark, src, CELL_PUTS_SCHEMA, "*.parquet", 1)
        start_cell_upsert(puts, db, fams, quarantine, ckpt).awaitTermination()

    run()
    # A retried put and the remaining ones arrive after a restart.
    save(log.where("put_id >= 2"), f"{src}/b.parquet")
    run()
    run()
    spark.catalog.refreshTable(f"{db}.people")
    assert spark.table(f"{db}.people").count() == 6
    assert wt.latest_cells(spark, db, "people").count() == 5
    got = wt.get_rows(spark, db, "people", ["r2"], {"city": "bio:city", "name": "bio:name"}).first()
    assert (got.city, got.name) == ("Lima", "Ada")


def test_late_puts_have_ranges_of_their_own(spark):
    ids = lambda found: spark.createDataFrame([(i,) for i in found], "put_id long")
    assert wt.put_ranges(ids([])) == []
    assert wt.put_ranges(ids([7])) == [(7, 7)]
    assert wt.put_ranges(ids([*range(90_000, 90_100), 12, 40_000]), most=3) == [(12, 12), (40_000, 40_000), (90_000, 90_099)]
    many = wt.put_ranges(ids(range(0, 10**9, 10**7)), most=4)
    assert len(many) == 4 and (many[0][0], many[-1][1]) == (0, 99 * 10**7)


def test_one_late_put_reads_few_stored_cells(spark):
    db = new_database(spark, "t")
    wt.create_table(spark, db, "people", ["bio"])
    for first in range(0, 1000, 100):  # ten loads, each with files of its own
        cells = spark.range(first, first + 100).selectExpr("'r' || id AS row_key", "'bio' AS family", "'n' AS qualifier", "'v' AS value", "now() AS put_ts", "id AS put_id")
        wt.put_rows(spark, db, "people", cells.coalesce(1))
    batch = spark.createDataFrame([(3,), (950,), (960,)], "put_id long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = wt.stored_cells_of(spark, db, "people", batch, wt.put_ranges(batch))
        plan = found._jdf.queryExecution().executedPlan()
        assert len(plan.executeCollect()) == 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    leaves = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    scan = next(leaf for leaf in leaves if "FileScan" in leaf.toString())
    assert scan.metrics().apply("numOutputRows").value() == 200
