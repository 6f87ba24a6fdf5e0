"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir, read_table
from tessera.sources.lookup import stop_list


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """The caller's output folder, or a new one under the shared folder."""
    return out_dir or fresh_dir(spark, "outputs", name)


def stop_words(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """One named list of the stop-word side table, entries as written."""
    return stop_list(read_table(spark, data_dir, "stop_words", spread=False), list_name)


def positioned(df: DataFrame) -> DataFrame:
    """Sort a ranked result by its position column (for single-file, in-order output)."""
    return df.orderBy(F.col("position"))


def reference_sql(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` kept beside the jobs (DuckDB dialect).

    Each file states in plain SQL what one job returns, over the tables registered as views under
    their own names; the tests compare the job with it.
    """
    from pathlib import Path

    return (Path(__file__).parent / f"{name}.sql").read_text()
