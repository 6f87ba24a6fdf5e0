"""Streaming word counts, their exact change log, the running top-N and its text report.

The counters are Spark streaming aggregations in update mode: each micro-batch emits the new total
of every word it touched. Sinks are ``foreachBatch`` functions that write each batch's rows into the
folder ``<out>/batch_id=<n>`` with overwrite, so a batch replayed after a restart replaces its own
earlier output instead of adding to it; with the query checkpoint this gives exactly-once results.
Counts only rise, so the current count of a word is the largest count ever written for it.

The top-N is kept the same way: after batch ``n`` the list is the best N of the list stored for the
latest earlier batch and the words batch ``n`` updated. A word outside the previous list whose count
did not change cannot enter it, so no batch rereads the whole state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import STREAM_STOP_WORDS, trim_control
from tessera.operators.words import remove_stop_words, split_words
from tessera.session import is_folder, table_path

STREAM_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, text string"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one Parquet table of a data folder, stored as a single file or as a folder of part files."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return read_stream(spark, path, schema, None, max_files_per_trigger)
    return read_stream(spark, data_dir, schema, f"{name}.parquet", max_files_per_trigger)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines (column ``text``) of the text files arriving in a folder."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).withColumnRenamed("value", "text")


def stream_lines(lines: DataFrame, col: str = "text") -> DataFrame:
    """Each line trimmed of characters U+0000 to U+0020; lines left empty are dropped."""
    cols = [c for c in lines.columns if c != col and c != "arrived_at"]
    return lines.select(*cols, trim_control(col).alias(col)).where(F.length(col) > 0)


def stream_words(lines: DataFrame, col: str = "text") -> DataFrame:
    """The stream tokenizer over a (batch or streaming) line DataFrame: one ``word`` per row, case kept."""
    return split_words(lines, col)


def normalized_words(lines: DataFrame, stop_words: DataFrame | Iterable[str], col: str = "text") -> DataFrame:
    """Stream words lowercased, without the given stop words (entries compared exactly as written)."""
    words = stream_words(lines, col).select(F.lower("word").alias("word"))
    return remove_stop_words(words, stop_words)


def running_counts(words: DataFrame) -> DataFrame:
    """``(word, cnt)``: running count per word (a streaming aggregation)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def stream_word_count(lines: DataFrame, col: str = "text") -> DataFrame:
    """Running case-sensitive count of the stream words, no stop words removed."""
    return running_counts(stream_words(lines, col))


def stream_normalized_count(
    lines: DataFrame, stop_words: DataFrame | Iterable[str] = STREAM_STOP_WORDS, col: str = "text"
) -> DataFrame:
    """Running count of lowercased stream words without the stop words (the stream list by default)."""
    return running_counts(normalized_words(lines, stop_words, col))


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(_batch_path(out, batch_id))


def start_counts(counts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a counter in update mode; every batch's updated ``(word, cnt)`` rows go to ``out``."""
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every word written by ``start_counts``."""
    return spark.read.parquet(out).groupBy("word").agg(F.max("cnt").cast("bigint").alias("cnt"))


def _previous_top(spark: SparkSession, top_out: str, batch_id: int) -> DataFrame | None:
    from tessera.operators.widetable import path_exists

    if not path_exists(spark, top_out):
        return None
    # With a given schema, a folder that a stopped first attempt left without files reads as no rows.
    stored = spark.read.schema("word string, cnt bigint, batch_id bigint").parquet(top_out).where(F.col("batch_id") < batch_id)
    last = stored.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return stored.where(F.col("batch_id") == last).select("word", "cnt")


def merge_top(updates: DataFrame, previous: DataFrame | None, n: int) -> DataFrame:
    """Best ``n`` of the previous list and the updated counts, by count desc then word asc."""
    cand = updates.select("word", "cnt")
    if previous is not None:
        cand = cand.unionByName(previous)
    best = cand.groupBy("word").agg(F.max("cnt").alias("cnt"))
    from tessera.operators.words import top_n

    return top_n(best, [F.col("cnt").desc(), F.col("word").asc()], n)


def report_line(top: DataFrame) -> DataFrame:
    """One row ``report``: ``top-words = [ (w , c) , ... ]`` in ascending count order (reverse rank)."""
    entry = F.concat(F.lit("("), F.col("word"), F.lit(" , "), F.col("cnt").cast("string"), F.lit(")"))
    pairs = F.sort_array(F.collect_list(F.struct(F.col("position"), entry.alias("e"))), asc=False)
    body = F.array_join(F.transform(pairs, lambda s: s["e"]), " , ")
    return top.agg(F.concat(F.lit("top-words = [ "), body, F.lit(" ]")).alias("report"))


def cumulative_score(top: DataFrame) -> DataFrame:
    """Add ``score``: the sum of the running counts 1, 2, ..., c of a word seen c times, c(c+1)/2.

    This is how a ranker that adds up every running count it receives scores words; it orders
    words exactly as their counts do.
    """
    return top.withColumn("score", F.expr("cast(cast(cnt as decimal(20,0)) * (cnt + 1) div 2 as bigint)"))


def start_top_words(
    counts: DataFrame,
    out: str,
    checkpoint: str,
    n: int = 10,
    trigger: dict | None = None,
    cumulative: bool = False,
) -> StreamingQuery:
    """Keep the global top ``n`` after every batch, and its report line.

    ``<out>/counts`` receives the updated counts, ``<out>/top`` the list after each batch and
    ``<out>/report`` the report line after each batch. A processing-time trigger limits reports to
    one per interval. ``cumulative=True`` also stores each word's ``score`` (see ``cumulative_score``).
    """
    spark = counts.sparkSession

    def each_batch(df: DataFrame, batch_id: int) -> None:
        # Each step reads what the previous one stored, so the batch's plan runs once.
        write_batch(df.select("word", "cnt"), f"{out}/counts", batch_id)
        updates = spark.read.parquet(_batch_path(f"{out}/counts", batch_id))
        top = merge_top(updates, _previous_top(spark, f"{out}/top", batch_id), n)
        write_batch(cumulative_score(top) if cumulative else top, f"{out}/top", batch_id)
        top = spark.read.parquet(_batch_path(f"{out}/top", batch_id))
        write_batch(report_line(top), f"{out}/report", batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest batch written to ``folder``."""
    stored = spark.read.parquet(folder)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


# Exact change log: one row per occurrence with the running count.

# Numbers that one array of the log's expansion holds.
LOG_CHUNK = 100_000


def running_count_log(spark: SparkSession, out: str) -> DataFrame:
    """``(word, cnt, batch_id)``: for a word seen c times so far, the rows (word, 1) ... (word, c).

    ``out`` is the folder of a counter started with ``start_counts``, whose checkpoint keeps the count of each
    word over restarts. It stores the new total of every word that a batch updated; the numbers between a
    word's previous total and that one belong to the batch.
    """
    totals = spark.read.parquet(out)
    before = F.lag("cnt", 1, 0).over(Window.partitionBy("word").orderBy("batch_id"))
    return number_range(totals.select("word", "batch_id", before.alias("start"), (F.col("cnt") - before).alias("k")))


def number_range(ranges: DataFrame) -> DataFrame:
    """The ``k`` numbers after ``start`` of each row ``(word, start, k)`` as ``cnt``, one row each; other columns stay.

    Ranges are cut into chunks of ``LOG_CHUNK`` numbers and the chunks dealt to all tasks before they are
    expanded, so neither an array nor a task grows with a word's frequency.
    """
    kept = [c for c in ranges.columns if c not in ("start", "k")]
    end = F.col("start") + F.col("k")
    chunks = ranges.where("k > 0").select(*kept, end.alias("end"), F.explode(F.sequence(F.col("start") + 1, end, F.lit(LOG_CHUNK))).alias("low"))
    dealt = chunks.repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word", "low")
    return dealt.select(*kept, F.explode(F.sequence("low", F.least(F.col("low") + (LOG_CHUNK - 1), F.col("end")))).alias("cnt"))


def start_append(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start an append-mode query whose batches go to ``<out>/batch_id=<n>``."""
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
