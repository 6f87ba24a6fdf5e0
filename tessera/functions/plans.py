"""Plan helpers: size-checked broadcasts and global row numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side (in rows) that is shipped to every task instead of being shuffled.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only when it has at most ``max_rows`` rows.

    The check costs one small job over the lookup side. Larger inputs are returned unchanged, so the
    join falls back to a shuffle join (and adaptive execution may still broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def number_rows(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add a 1-based global position in the given total order.

    A window without ``partitionBy`` would move every row into one task. Instead the rows are
    range-sorted across partitions, each row keeps its index within its partition, and each partition's offset is
    the number of rows in the partitions before it: one small row per partition. The sorted rows are
    written once with their partition and row ids, so both passes read the same numbering.
    """
    sorted_df = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "numbered",
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    from pyspark.sql import Window

    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias(name),
        *[c for c in df.columns],
    )
    return numbered


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and return a DataFrame reading it.

    This cuts the lineage like a reliable checkpoint and survives the loss of executors, but it
    computes the plan once: an RDD checkpoint of an uncached plan computes it a second time to
    write it.
    """
    from tessera.session import fresh_dir

    path = fresh_dir(df.sparkSession, "stages", name)
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    stored._stage_path = path  # only a DataFrame made here carries one, so only its folder can be released
    return stored


def arrange(df: DataFrame, by: str, name: str = "stage") -> DataFrame:
    """Like ``materialize``, but stored in buckets by the column ``by``.

    Joins and groups on that column then read the rows where they belong and only shuffle the other side. Loops keep
    their edges this way, so that a round moves what has changed and not the graph. Rows should come partitioned by
    ``by``, else every task writes a file for each bucket.
    """
    from tessera.session import fresh_dir

    spark = df.sparkSession
    path, buckets = fresh_dir(spark, "stages", name), int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{path.rpartition('-')[2]}"
    df.write.format("parquet").bucketBy(buckets, by).option("path", path).saveAsTable(table)
    return _arranged(spark, path, (table, buckets, by))


def extend(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``rows`` to what ``arrange`` has stored; the DataFrame returned reads both and replaces ``stored``."""
    table, buckets, by = stored._stage_table
    rows.write.format("parquet").mode("append").bucketBy(buckets, by).saveAsTable(table)
    return _arranged(stored.sparkSession, stored._stage_path, stored._stage_table)


def _arranged(spark: SparkSession, path: str, table: tuple[str, int, str]) -> DataFrame:
    stored = spark.table(table[0])
    stored._stage_path, stored._stage_table = path, table
    return stored


def release(df: DataFrame) -> None:
    """Delete the folder of a stage made by ``materialize`` or ``arrange`` in this run, once nothing reads it.

    Iterative jobs call this for the rounds they have moved past, so their disk use stays at a few
    rounds instead of growing with the number of rounds. Other DataFrames are left alone.
    """
    path = df.__dict__.pop("_stage_path", None)
    if path is None:
        return
    spark = df.sparkSession
    if table := df.__dict__.pop("_stage_table", None):
        spark.sql(f"DROP TABLE {table[0]}")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
