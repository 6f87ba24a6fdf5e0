"""Proportional stratified interleaving of documents into shards, with DataFrame functions only.

Within each source the rows are shuffled by a seeded hash and ranked; a row's place in the mixture is its
fractional rank, ``(rank - 1/2) / rows of the source``. Sorting all rows by that fraction spreads every
source evenly over the whole order, so each shard, an equal cut of it, has the mixture of the corpus.

No rank is taken over an unbounded group: rows are counted per slice of the hash (or of the fraction),
ranked within their slice, and shifted by the rows in the slices before. Slices hold about
``slice_rows`` rows, whatever share of the rows one source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.plans import materialize

SLICE_ROWS = 20_000


def _ranked(rows: DataFrame, group: str, slice_: Column, order: list[Column], name: str, slice_rows_name: str = "_slice") -> DataFrame:
    """Add the 0-based rank ``name`` and the group's row count ``name_of``, slice by slice."""
    rows = rows.withColumn(slice_rows_name, slice_)
    counts = rows.groupBy(group, slice_rows_name).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(slice_rows_name).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_g"),
        F.col(slice_rows_name).alias("_s"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias(f"{name}_of"),
    )
    place = Window.partitionBy(group, slice_rows_name).orderBy(*order)
    return (
        rows.withColumn("_row", F.row_number().over(place) - 1)
        .join(starts, (F.col(group) == F.col("_g")) & (F.col(slice_rows_name) == F.col("_s")))
        .withColumn(name, F.col("_before") + F.col("_row"))
        .drop("_row", "_g", "_s", "_before", slice_rows_name)
    )


def shard_rows(
    docs: DataFrame,
    shards: int = 40,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "source",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """``(<id_col>, size, text_crc32, law, shard, slot, grown_shard)``: one row per input row.

    Shards differ by one row at most (``law`` is ``rows``); ``slot`` numbers a shard's rows from 0 without
    gaps, in shuffled order. ``size`` is the text's UTF-8 length plus 16. Rows without a source form a
    stratum of their own; null texts have size 16 and the checksum of an empty text. Repeated rows each
    get a slot. ``grown_shard`` is null: another shard count moves rows. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("key"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit("")).alias("stratum"),
    ).withColumn("mixed", F.xxhash64(F.lit(seed), "key", "text_crc32", "size"))
    rows = materialize(rows, "shard_rows")
    total = rows.count()
    slices = max(1, -(-total // slice_rows))
    order = [F.col("mixed"), F.col("key"), F.col("text_crc32"), F.col("size")]
    by_hash = F.floor((F.col("mixed") / F.lit(2.0**64) + 0.5) * slices)
    within = _ranked(rows, "stratum", by_hash, order, "rank")
    # Fractions are compared as whole numbers of 2**-40, then by hash: the order is total and repeatable.
    fraction = F.floor((F.col("rank") + 0.5) / F.col("rank_of") * F.lit(2.0**40)).cast("long")
    spread = materialize(within.select("key", "size", "text_crc32", "mixed", fraction.alias("fraction"), F.lit(0).alias("all")), "fractions")
    by_fraction = F.floor(F.col("fraction") / F.lit(2.0**40) * slices)
    placed = _ranked(spread, "all", by_fraction, [F.col("fraction"), *order], "place")
    # Shard s takes the places from ceil(s * total / shards) on.
    shard = F.floor((F.col("place") * shards) / F.lit(max(total, 1))) if total * shards < 2**53 else F.expr(f"(place * {shards}) div {total}")
    start = -F.floor(-(F.col("shard") * F.lit(total)) / F.lit(shards))
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("key").alias(id_col),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("place") - start).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
