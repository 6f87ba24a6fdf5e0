"""Wide-column tables as Spark SQL tables of cells.

A wide table is an external Parquet table of cells ``(row_key, qualifier, value, put_ts, put_id,
family)`` partitioned by ``family``, registered in a catalog database whose location the caller
chooses. Its declared families are kept in the table properties. The table is an append-only log of
accepted cells; a read resolves each ``(row_key, family, qualifier)`` to the value of the latest put
(greatest ``put_ts``, ties to the greater ``put_id``) with ``max_by``, which aggregates partially
inside each task, so a hot row key does not gather its history in one task.

Writes are idempotent: a put's cells already stored are skipped (anti join on put id, family and
qualifier), so replaying a log, or resuming a load that stopped halfway, stores each cell once and
never changes what a read returns. A late put never overwrites a newer value because reads order by
put time, not by arrival.

Filters on family prune partitions; filters on row key and qualifier reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.plans import bounded_broadcast, materialize, number_rows

FAMILIES_PROPERTY = "tessera.families"
CELL_COLUMNS = "row_key STRING, qualifier STRING, value STRING, put_ts TIMESTAMP, put_id BIGINT, family STRING"
CELL_ORDER = ["row_key", "qualifier", "value", "put_ts", "put_id", "family"]
BUSY_SHARE = 10_000  # a cell with more than this part of all writes has its history split by days
REASONS = ("undeclared_family", "null_value", "conflicting_values")


def _q(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def _stored(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The table's cells as stored now.

    The file listing is refreshed first: a streaming micro-batch writes through its own session, and
    another session's cached listing would miss the files it added.
    """
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(_q(database, name))


def open_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the catalog database that holds the wide tables, at ``location``, if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _location(spark: SparkSession, database: str, name: str) -> str:
    db = spark.catalog.getDatabase(database)
    return f"{db.locationUri.rstrip('/')}/{name}"


def withdrawn_path(spark: SparkSession, database: str) -> str:
    """Folder of the ids of puts that were stored in part before a later row made them invalid.

    Its name is no table name. Reads leave the cells of these puts out.
    """
    return _location(spark, database, "withdrawn.puts")


def rejected_path(spark: SparkSession, database: str) -> str:
    """Folder of the rejected puts of a database that a stream fills."""
    return _location(spark, database, "rejected.puts")


def put_ranges(puts: DataFrame, most: int = 32) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold every ``put_id``, with the widest gaps between them.

    Puts arrive roughly in order of their ids, so a batch covers a short range and, for each late put, a single id.
    """
    low, high = puts.agg(F.min("put_id"), F.max("put_id")).first()
    if low is None:
        return []
    width = (high - low) // 4096 + 1
    parts = puts.groupBy(F.floor((F.col("put_id") - low) / width)).agg(F.min("put_id").alias("low"), F.max("put_id").alias("high"))
    ranges = sorted((r.low, r.high) for r in parts.collect())  # up to 4096 rows
    gaps = sorted(range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0])[: most - 1]
    cuts = [0, *sorted(gaps), len(ranges)]
    return [(ranges[a][0], ranges[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


def in_ranges(ranges: list[tuple[int, int]]) -> Column:
    """Whether ``put_id`` lies in one of the ranges: a filter by which the Parquet reader skips row groups."""
    return reduce(or_, (F.col("put_id").between(low, high) for low, high in ranges), F.lit(False))


def stored_cells_of(spark: SparkSession, database: str, name: str, puts: DataFrame, ranges: list[tuple[int, int]]) -> DataFrame:
    """Stored cells of the given ``put_id`` values, which lie in ``ranges``; most of the stored row groups are skipped."""
    return _stored(spark, database, name).where(in_ranges(ranges)).join(puts, "put_id", "left_semi")


def create_table(spark: SparkSession, database: str, name: str, families: Iterable[str]) -> None:
    """Create an empty wide table with the given families. Fails if the table exists."""
    fams = sorted(set(families))
    if not fams or any("," in f or "'" in f or f == "" for f in fams):
        raise ValueError(f"invalid family names for {name}: {fams}")
    spark.sql(
        f"CREATE TABLE {_q(database, name)} ({CELL_COLUMNS}) USING parquet PARTITIONED BY (family) "
        f"LOCATION '{_location(spark, database, name)}' "
        f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{','.join(fams)}')"
    )


def ensure_table(spark: SparkSession, database: str, name: str, families: Iterable[str]) -> bool:
    """Create the table only if it is missing; return whether it was created.

    If cell files exist at the table's location from an earlier session, they are attached again.
    """
    if spark.catalog.tableExists(f"{database}.{name}"):
        return False
    create_table(spark, database, name, families)
    if path_exists(spark, _location(spark, database, name)):
        spark.sql(f"ALTER TABLE {_q(database, name)} RECOVER PARTITIONS")
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name)`` of every table of the database; temporary views are not listed."""
    shown = spark.sql(f"SHOW TABLES IN `{database}`")
    return shown.where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def families_of(spark: SparkSession, database: str, name: str) -> list[str]:
    """Declared families of a table, from its properties."""
    props = spark.sql(f"SHOW TBLPROPERTIES {_q(database, name)} ('{FAMILIES_PROPERTY}')").first()
    return [f for f in props["value"].split(",") if f]


def declared_families(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, family)`` for every table of the database, read back from the catalog."""
    names = [r["table_name"] for r in list_tables(spark, database).collect()]
    rows = [(n, f) for n in names for f in families_of(spark, database, n)]
    return spark.createDataFrame(rows, "table_name string, family string")


def validate_puts(puts: DataFrame, families: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Each cell row of the log with ``reason``: null for an accepted put, else why it is rejected.

    ``keep`` names more columns of the log to carry along.

    A put is every row sharing a ``put_id``. The whole put is rejected if a row names a family not
    declared for its table, has a null value, or gives one cell two values; the first of those
    reasons in that order is given. Repeated identical rows change none of the three checks, so they
    are not removed here (``rejected_puts`` and ``put_rows`` keep one row per put and per cell). One
    shuffle by ``put_id`` serves all three checks: both windows are clustered by the put.
    """
    cells = puts.select("put_id", "table_name", "row_key", "family", "qualifier", "value", "put_ts", *keep)
    fam = bounded_broadcast(families.select("table_name", "family").distinct().withColumn("_declared", F.lit(True)))
    checked = cells.join(fam, ["table_name", "family"], "left").repartition("put_id")
    by_put = Window.partitionBy("put_id")
    by_cell = Window.partitionBy("put_id", "family", "qualifier")
    conflict = (F.min("value").over(by_cell) != F.max("value").over(by_cell)).cast("int")
    flagged = checked.select(
        *cells.columns,
        F.max(F.col("_declared").isNull().cast("int")).over(by_put).alias("_undeclared"),
        F.max(F.col("value").isNull().cast("int")).over(by_put).alias("_null"),
        F.max(F.coalesce(conflict, F.lit(0))).over(by_put).alias("_conflict"),
    )
    reason = (
        F.when(F.col("_undeclared") == 1, F.lit(REASONS[0]))
        .when(F.col("_null") == 1, F.lit(REASONS[1]))
        .when(F.col("_conflict") == 1, F.lit(REASONS[2]))
    )
    return flagged.select(*cells.columns, reason.alias("reason"))


def rejected_puts(validated: DataFrame) -> DataFrame:
    """``(put_id, table_name, row_key, reason)``: one row per rejected put."""
    return (
        validated.where(F.col("reason").isNotNull())
        .groupBy("put_id")
        .agg(F.min("table_name").alias("table_name"), F.min("row_key").alias("row_key"), F.min("reason").alias("reason"))
    )


def accepted_cells(validated: DataFrame) -> DataFrame:
    """Cells of the accepted puts."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def put_rows(spark: SparkSession, database: str, name: str, cells: DataFrame) -> None:
    """Append accepted cells ``(row_key, family, qualifier, value, put_ts, put_id)`` to a table.

    Cells already stored under the same put are skipped, so a rerun stores nothing new.
    Unknown families are refused.
    """
    fams = families_of(spark, database, name)
    # The family check fails the write itself (no separate pass over the cells).
    family = F.when(F.col("family").isin(fams), F.col("family")).otherwise(
        F.raise_error(F.concat(F.lit(f"put to an undeclared family of {name}: "), F.col("family")))
    )
    checked = cells.withColumn("family", family.cast("string"))
    ranges = put_ranges(cells)
    if not ranges:
        return
    # Only the stored puts of these ranges can repeat.
    stored = _stored(spark, database, name).where(in_ranges(ranges)).select("put_id", "family", "qualifier")
    new = checked.select(*CELL_ORDER).dropDuplicates(["put_id", "family", "qualifier"])
    fresh = new.join(stored, ["put_id", "family", "qualifier"], "left_anti").select(*CELL_ORDER)
    # Files sorted by row key give tight row-group statistics, so key lookups skip most row groups.
    fresh.sortWithinPartitions("family", "row_key").write.insertInto(_q(database, name))


def latest_cells(
    spark: SparkSession, database: str, name: str, where: Column | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """``(row_key, family, qualifier, value, put_ts, put_id)``: the latest value of every cell.

    ``where`` and ``keys``, a table of row keys, choose cells before any are aggregated.
    """
    log = _stored(spark, database, name)
    if where is not None:
        log = log.where(where)
    if keys is not None:
        log = log.join(bounded_broadcast(keys), "row_key", "left_semi")
    withdrawn = withdrawn_path(spark, database)
    if path_exists(spark, withdrawn):
        log = log.join(spark.read.schema("put_id bigint").parquet(withdrawn), "put_id", "left_anti")
    order = F.struct("put_ts", "put_id")
    best = F.max_by(F.struct("value", "put_ts", "put_id"), order)
    return log.groupBy("row_key", "family", "qualifier").agg(best.alias("c")).select(
        "row_key", "family", "qualifier", "c.value", "c.put_ts", "c.put_id"
    )


def _cell_filter(columns: Iterable[str]) -> Column:
    cond = F.lit(False)
    for spec in columns:
        fam, qual = spec.split(":", 1)
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cond


def get_rows(
    spark: SparkSession, database: str, name: str, keys: Iterable[str] | DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """``(row_key, <one column per cell>)`` for each distinct requested key.

    ``columns`` maps output names to ``family:qualifier``. A missing cell or row gives null. Keys
    match exactly (case and blanks included).
    """
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias("row_key")).distinct()
        where, wanted = _cell_filter(columns.values()), key_df
    else:
        key_list = list(dict.fromkeys(keys))
        key_df = spark.createDataFrame([(k,) for k in key_list], "row_key string")
        where, wanted = _cell_filter(columns.values()) & F.col("row_key").isin(key_list), None
    cells = latest_cells(spark, database, name, where, wanted).withColumn("_spec", F.concat_ws(":", "family", "qualifier"))
    picked = cells.groupBy("row_key").agg(
        *[F.max(F.when(F.col("_spec") == spec, F.col("value"))).alias(out) for out, spec in columns.items()]
    )
    return key_df.join(picked, "row_key", "left").select("row_key", *columns.keys())


def scan_table(spark: SparkSession, database: str, name: str, columns: Iterable[str]) -> DataFrame:
    """``(position, row_key, family, qualifier, value)`` of the chosen cells, in row-key byte order.

    Rows without any of the cells are skipped. Spark compares strings as UTF-8 bytes, so ``emp10``
    sorts before ``emp2``.
    """
    cells = latest_cells(spark, database, name, _cell_filter(columns)).select("row_key", "family", "qualifier", "value")
    return number_rows(cells, F.col("row_key"), F.col("family"), F.col("qualifier"))


def scan_columns(spark: SparkSession, database: str, name: str, columns: Mapping[str, str]) -> DataFrame:
    """``(row_key, <one column per cell>)`` for every row having at least one of the chosen cells."""
    cells = latest_cells(spark, database, name, _cell_filter(columns.values())).withColumn(
        "_spec", F.concat_ws(":", "family", "qualifier")
    )
    return cells.groupBy("row_key").agg(
        *[F.max(F.when(F.col("_spec") == spec, F.col("value"))).alias(out) for out, spec in columns.items()]
    )


def cell_history(accepted: DataFrame) -> DataFrame:
    """Every value that each cell has held: ``(table_name, row_key, family, qualifier, value, valid_from, valid_to)``.

    Of the puts to a cell at one instant that with the largest id counts. A period lasts until the value
    changes; ``valid_to`` is null for the current one. Late puts take their place by ``put_ts``.
    """
    cell = ["table_name", "row_key", "family", "qualifier"]
    held = accepted.groupBy(*cell, "put_ts").agg(F.max_by("value", "put_id").alias("value"))
    in_time = Window.partitionBy(*cell).orderBy("put_ts")
    begins = held.withColumn("_before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("_before")))
    return begins.select(*cell, "value", F.col("put_ts").alias("valid_from"), F.lead("put_ts").over(in_time).alias("valid_to"))


def values_on_receipt(writes: DataFrame) -> DataFrame:
    """``writes`` with what each one's cell held when it was received: ``held_value, held_put_ts, held_put_id``.

    That is the latest put (by ``put_ts``, then id) among the writes to the cell with an earlier ``received_at``; null
    if there is none. Writes received at one instant do not see each other. Writes without a full cell or a
    time are left out, but those without a time count as earlier than all others.

    The writes of a busy cell are compared within each day of receipt, and the days by their latest puts alone, so the
    history of a cell that is written all the time is spread over tasks by days.
    """
    cell = ["table_name", "row_key", "family", "qualifier"]
    put = F.struct("put_ts", "put_id", "value")
    stored = materialize(writes.dropna(subset=cell), "writes")
    dealt = stored.withColumn("_code", F.xxhash64(*cell)).join(F.broadcast(_busy_cells(stored, cell)), "_code", "left")
    dealt = dealt.select(*writes.columns, "_busy", F.when(F.col("_busy"), F.to_date("received_at")).alias("_day"))
    days = dealt.where("_busy").groupBy(*cell, "_day").agg(F.max(put).alias("_put"))
    earlier_days = Window.partitionBy(*cell).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*cell, "_day", F.max("_put").over(earlier_days).alias("_before"))
    earlier_today = Window.partitionBy(*cell, "_day").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    today = dealt.withColumn("_today", F.max(put).over(earlier_today))
    # greatest() passes over nulls
    held = today.join(days, [*cell, "_day"], "left").withColumn("_held", F.greatest("_today", "_before"))
    return held.where("received_at IS NOT NULL").select(*writes.columns, *[F.col(f"_held.{c}").alias(f"held_{c}") for c in ("value", "put_ts", "put_id")])


def _busy_cells(writes: DataFrame, cell: list[str]) -> DataFrame:
    """``(_code, _busy)``: hashes of the cells with more than one in ``BUSY_SHARE`` of all writes, so fewer than that many."""
    counts = writes.groupBy(F.xxhash64(*cell).alias("_code")).agg(F.count(F.lit(1)).alias("writes"))
    return counts.where(F.col("writes") > writes.count() // BUSY_SHARE).select("_code", F.lit(True).alias("_busy"))


def snapshot(spark: SparkSession, database: str, name: str) -> DataFrame:
    """``(row_key, cells)``: every row with a map from ``family:qualifier`` to its latest value."""
    cells = latest_cells(spark, database, name)
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
