"""Wide-table jobs: create tables from the declared families (``table_families``) and load the put log
(``cell_puts``) into them, then read cells back by key, by scan or as whole rows.

Each job works in a new catalog database under the shared folder unless ``database`` names an
existing one, so runs do not see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.operators import widetable as wt
from tessera.session import fresh_dir, read_table, shared_root

# Row keys and cells fetched by the key-lookup job: exact keys (case and blanks matter) and an absent one.
LOOKUP_KEYS = ("emp0", "emp1", "emp10", "emp2", "EMP1", "emp1 ", "nobody")
LOOKUP_CELLS = {"name": "personal:name", "city": "personal:city"}
SCAN_CELLS = ("personal:name",)
PROFILE_CELLS = {"handle": "profile:handle", "ability": "profile:ability"}


def new_database(spark: SparkSession, prefix: str = "wide") -> str:
    """Create an empty catalog database in a new folder under the shared folder; return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    reopen_database(spark, name)
    return name


def reopen_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Make a database known to this session, with the tables kept at its location from earlier ones.

    By default it lies below the shared folder, under its own name.
    """
    wt.open_database(spark, name, location or f"{shared_root(spark)}/tables/{name}")


def _families_by_table(families: DataFrame) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for r in families.select("table_name", "family").distinct().collect():
        out.setdefault(r["table_name"], []).append(r["family"])
    return out


def create_all(spark: SparkSession, database: str, families: DataFrame) -> None:
    """Create every declared table; fails on a table that already exists."""
    for name, fams in sorted(_families_by_table(families).items()):
        wt.create_table(spark, database, name, fams)


def ensure_all(spark: SparkSession, database: str, families: DataFrame) -> None:
    """Create the declared tables that are missing; existing tables and cells are left alone."""
    for name, fams in sorted(_families_by_table(families).items()):
        wt.ensure_table(spark, database, name, fams)


def load_all(spark: SparkSession, database: str, puts: DataFrame, families: DataFrame, quarantine: str) -> DataFrame:
    """Validate the put log once, quarantine the rejected puts, append the accepted cells per table.

    Returns the validated log (stored once). Rerunning stores nothing new.
    """
    checked = materialize(wt.validate_puts(puts, families), "checked")
    wt.rejected_puts(checked).write.mode("overwrite").parquet(quarantine)
    ok = wt.accepted_cells(checked)
    for name in sorted(_families_by_table(families)):
        wt.put_rows(spark, database, name, ok.where(F.col("table_name") == name))
    return checked


def latest_all(spark: SparkSession, database: str) -> DataFrame:
    """Latest value of every cell of every table of the database, with its ``table_name``."""
    names = [r["table_name"] for r in wt.list_tables(spark, database).collect()]
    parts = [wt.latest_cells(spark, database, n).select(F.lit(n).alias("table_name"), "*") for n in sorted(names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_key", "family", "qualifier", "value", "put_ts", "put_id")


def _loaded(spark: SparkSession, data_dir: str, database: str | None) -> str:
    db = database or new_database(spark)
    families = read_table(spark, data_dir, "table_families", spread=False)
    ensure_all(spark, db, families)
    load_all(spark, db, read_table(spark, data_dir, "cell_puts"), families, fresh_dir(spark, "quarantine", db))
    return db


def wide_table_create(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """``(table_name, family)`` read back from the newly created tables."""
    db = database or new_database(spark)
    create_all(spark, db, read_table(spark, data_dir, "table_families", spread=False))
    return wt.declared_families(spark, db)


def wide_table_ensure(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """``(table_name, family)`` after creating only the missing tables."""
    db = database or new_database(spark)
    ensure_all(spark, db, read_table(spark, data_dir, "table_families", spread=False))
    return wt.declared_families(spark, db)


def wide_table_list(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """``(table_name)`` of every table after the declared tables are ensured."""
    db = database or new_database(spark)
    ensure_all(spark, db, read_table(spark, data_dir, "table_families", spread=False))
    return wt.list_tables(spark, db)


def wide_table_load_puts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """``(table_name, row_key, family, qualifier, value, put_ts, put_id)``: latest value of every cell."""
    return latest_all(spark, _loaded(spark, data_dir, database))


def wide_table_rejected_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(put_id, table_name, row_key, reason)``: every rejected put with the first reason that applies."""
    checked = wt.validate_puts(read_table(spark, data_dir, "cell_puts"), read_table(spark, data_dir, "table_families", spread=False))
    return wt.rejected_puts(checked)


def wide_table_get_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "staff",
    keys=LOOKUP_KEYS,
    cells=None,
    database: str | None = None,
) -> DataFrame:
    """``(row_key, name, city)`` for each requested key; null for a missing cell or row."""
    db = _loaded(spark, data_dir, database)
    return wt.get_rows(spark, db, table, keys, cells or LOOKUP_CELLS)


def wide_table_scan(
    spark: SparkSession, data_dir: str, table: str = "staff", cells=SCAN_CELLS, database: str | None = None
) -> DataFrame:
    """``(position, row_key, family, qualifier, value)``: the chosen cells of every row, in key order."""
    db = _loaded(spark, data_dir, database)
    return wt.scan_table(spark, db, table, cells)


def super_table_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Ensure ``roster``, load its puts, and scan its profile cells: ``(row_key, handle, ability)``."""
    db = database or new_database(spark)
    families = read_table(spark, data_dir, "table_families", spread=False).where(F.col("table_name") == "roster")
    ensure_all(spark, db, families)
    puts = read_table(spark, data_dir, "cell_puts").where(F.col("table_name") == "roster")
    load_all(spark, db, puts, families, fresh_dir(spark, "quarantine", db))
    return wt.scan_columns(spark, db, "roster", PROFILE_CELLS).select("row_key", *PROFILE_CELLS)


def wide_table_snapshot(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """``(table_name, row_key, cells)``: every row with a map of all its latest cells."""
    db = _loaded(spark, data_dir, database)
    names = sorted(r["table_name"] for r in wt.list_tables(spark, db).collect())
    parts = [wt.snapshot(spark, db, n).select(F.lit(n).alias("table_name"), "row_key", "cells") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wide_table_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each cell has held, with the period in which it was current."""
    families = read_table(spark, data_dir, "table_families", spread=False)
    return wt.cell_history(wt.accepted_cells(wt.validate_puts(read_table(spark, data_dir, "cell_puts"), families)))


def wide_table_values_on_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted write with what its cell held when it was received, to find puts that came too late.

    A ``held_put_ts`` later than a write's own ``put_ts`` marks a write without effect. Repeated rows are one write.
    """
    families = read_table(spark, data_dir, "table_families", spread=False)
    checked = wt.validate_puts(read_table(spark, data_dir, "cell_puts"), families, keep=["received_at"])
    return wt.values_on_receipt(wt.accepted_cells(checked).distinct())
