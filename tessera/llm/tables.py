"""Helpers shared by the corpus operators: row keys and Arrow text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.plans import number_rows

# Text handled at once by the vectorised steps; keeps their working arrays small.
CHUNK_BYTES = 1 << 20


def keyed(docs: DataFrame, id_col: str, text_col: str, nulls_first: bool = True) -> DataFrame:
    """``(_id, key, text)``: the two columns of ``docs`` with a unique, non-null row id.

    The key itself serves as the id when it is unique and never null, which one aggregate over the
    key column tells. Otherwise the rows are numbered in order of key and text, so
    repeated rows stay separate documents; ids that are null come first or last.
    """
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    if dict(rows.dtypes)["key"] in ("bigint", "int"):
        odd = rows.groupBy("key").count().where(F.col("key").isNull() | (F.col("count") > 1))
        if odd.isEmpty():
            return rows.select(F.col("key").cast("bigint").alias("_id"), "key", "text")
    return number_rows(rows, F.col("key").asc_nulls_first() if nulls_first else F.col("key").asc_nulls_last(), F.col("text").asc_nulls_first(), name="_id")


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those with the smallest hash of the id: the same ones on every run.

    Only hashes are sorted; of the other columns, tasks send on no more than what the sample holds.
    """
    mixed = F.xxhash64(id_col, F.lit(29))
    last = df.select(mixed.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(mixed <= F.lit(last).cast("bigint")).limit(rows)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column as one array, and the ``n + 1`` offsets of its values.

    Nulls are empty. No value is decoded or copied.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    ends = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize) if len(column) else np.zeros(1, kind)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, ends.astype(np.int64)


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes together; a longer row comes alone."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


def spans_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values in a one-dimensional mask."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]
