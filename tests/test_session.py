"""Shared-folder helpers: outputs and stages go below the session's checkpoint folder, never reused."""

from __future__ import annotations

from tessera.functions.plans import materialize, release
from tessera.operators.widetable import path_exists
from tessera.session import CHECKPOINT_CONF, fresh_dir, shared_root, table_path


def test_fresh_dirs_are_new_and_below_the_shared_root(spark):
    root = shared_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = fresh_dir(spark, "outputs", "job"), fresh_dir(spark, "outputs", "job")
    assert a != b and a.startswith(root + "/outputs/job/")
    assert table_path("/data/", "titles") == "/data/titles.parquet"


def test_released_stage_is_deleted_and_others_are_kept(spark):
    stage = materialize(spark.range(10), "probe")
    path = stage.inputFiles()[0].rsplit("/", 1)[0]
    assert stage.count() == 10 and path_exists(spark, path)
    release(stage)
    assert not path_exists(spark, path)
    plain = spark.range(3)
    release(plain)
    assert plain.count() == 3
