"""Streaming upsert of a wide-table put log into the cell tables.

Each micro-batch is validated like a batch load (a put is rejected whole for an undeclared family,
a null value or two values for one cell), its rejected puts go to the quarantine folder under the
batch's id, and its accepted cells are appended to their tables. Appends skip cells already stored
under the same put, so a batch replayed after a restart, or a retried put, changes nothing; reads
resolve every cell to the latest put by put time, so a late put never hides a newer value.

The rows of a put may arrive in several micro-batches. Each batch is therefore judged together with what
is stored of its puts: a put rejected earlier stays rejected, and a put whose later row is invalid is
withdrawn, so reads leave its stored cells out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.plans import materialize, release
from tessera.operators import widetable as wt

CELL_PUTS_SCHEMA = (
    "put_id bigint, table_name string, row_key string, family string, qualifier string, value string, "
    "put_ts timestamp, received_at timestamp"
)

PUT_COLUMNS = ("put_id", "table_name", "row_key", "family", "qualifier", "value", "put_ts")


def start_cell_upsert(
    puts: DataFrame,
    database: str,
    families: DataFrame,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of ``puts`` into the tables of ``database``.

    ``families`` is ``(table_name, family)``; the tables must exist (see ``widetable.ensure_table``).
    """
    spark = puts.sparkSession
    tables = sorted({r["table_name"] for r in families.select("table_name").distinct().collect()})
    fams = materialize(families.select("table_name", "family").distinct(), "fams")

    def each_batch(df: DataFrame, batch_id: int) -> None:
        batch = materialize(df.select(*PUT_COLUMNS), "batch")
        ranges = wt.put_ranges(batch)
        if not ranges:
            return
        ids, known = batch.select("put_id").distinct(), batch
        for t in tables:
            stored = wt.stored_cells_of(spark, database, t, ids, ranges)
            known = known.unionByName(stored.withColumn("table_name", F.lit(t)).select(*PUT_COLUMNS))
        checked = materialize(wt.validate_puts(known, fams), "checked")
        ok, rejected = wt.accepted_cells(checked), wt.rejected_puts(checked)
        if wt.path_exists(spark, quarantine):
            earlier = spark.read.schema("put_id bigint, batch_id bigint").parquet(quarantine)
            earlier = earlier.where((F.col("batch_id") < batch_id) & wt.in_ranges(ranges)).select("put_id")
            ok, rejected = ok.join(earlier, "put_id", "left_anti"), rejected.join(earlier, "put_id", "left_anti")
        # Before the rejects, so that a batch cut short between the two steps finds the same puts again.
        for t in tables:
            stored = wt.stored_cells_of(spark, database, t, ids, ranges).select("put_id").distinct()
            gone = stored.join(rejected.select("put_id"), "put_id", "left_semi")
            if not gone.isEmpty():
                gone.write.mode("overwrite").parquet(f"{wt.withdrawn_path(spark, database)}/batch_id={batch_id}/table_name={t}")
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        for t in tables:
            wt.put_rows(spark, database, t, ok.where(F.col("table_name") == t))
        release(checked)
        release(batch)

    writer = puts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
