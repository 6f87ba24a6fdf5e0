"""Text files: one row per line in, ``key<TAB>value`` and tuple lines out.

Writers produce plain text with ``DataFrame.write.text`` rather than CSV, because the CSV writer
quotes and escapes values that contain quotes, which would change the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``text``) of a text file or of every file in a folder.

    Lines are split at LF; the text keeps blanks, tabs and control characters, and empty lines are rows.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "text")


def write_lines(df: DataFrame, col: Column | str, path: str, single_file: bool = False) -> str:
    """Write one text line per row. ``single_file`` writes one ordered file (for small, ranked results)."""
    out = df.select((F.col(col) if isinstance(col, str) else col).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def key_value_line(key: Column | str, value: Column | str | None = None) -> Column:
    """``key<TAB>value``, or the key alone when no value is given."""
    k = F.col(key) if isinstance(key, str) else key
    if value is None:
        return k.cast("string")
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws("\t", k.cast("string"), v.cast("string"))


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None, single_file: bool = False) -> str:
    """Write ``key<TAB>value`` lines (or key-only lines) to a new folder."""
    return write_lines(df, key_value_line(key, value), path, single_file=single_file)


def read_key_values(
    spark: SparkSession,
    path: str,
    key_type: T.DataType | str = "string",
    value_type: T.DataType | str = "bigint",
) -> DataFrame:
    """Read ``key<TAB>value`` lines, splitting each at its first tab, and type both parts.

    The casts are strict (ANSI): a value that does not parse fails the job instead of becoming null.
    A line without a tab fails the same way.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    tab = F.instr("value", "\t")
    key = F.substring_index("value", "\t", 1)
    rest = F.expr("substr(value, instr(value, '\t') + 1)")
    checked = F.when(tab > 0, rest).otherwise(F.raise_error(F.concat(F.lit("no tab in key/value line: "), "value")))
    return lines.select(
        _strict_cast(key, key_type).alias("key"),
        _strict_cast(checked, value_type).alias("value"),
    )


def _strict_cast(col: Column, dtype: T.DataType | str) -> Column:
    name = dtype if isinstance(dtype, str) else dtype.simpleString()
    if name == "string":
        return col
    # Fails on malformed input whatever the session's ANSI setting is.
    parsed = col.try_cast(name)
    return F.when(parsed.isNull() & col.isNotNull(), F.raise_error(F.concat(F.lit(f"not a {name}: "), col))).otherwise(
        parsed
    )


def tuple_line(*cols: Column | str) -> Column:
    """``(a,b)``: the text form of a pair as the original jobs printed it, with no blanks or quoting."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def list_text(col: Column | str, sep: str = ", ") -> Column:
    """``[a, b]``: the text form of an array (``sep=','`` gives the dense-vector form ``[x,y]``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("["), F.array_join(c.cast("array<string>"), sep), F.lit("]"))


def write_tuples(df: DataFrame, path: str, *cols: Column | str, single_file: bool = False) -> str:
    """Write one ``(a,b)`` line per row."""
    return write_lines(df, tuple_line(*cols), path, single_file=single_file)
