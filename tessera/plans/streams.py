"""Streaming jobs over the delivered line log (``stream_lines``) and the put log (``cell_puts``).

Each job reads its table as a file stream, runs to the end of the available input
(``availableNow``) with a checkpoint under the shared folder, and returns the final result read from
its sink. Pass ``checkpoint`` and ``out_dir`` of an earlier run to continue it: the checkpoint makes
the restart process every line exactly once. ``max_files_per_trigger`` splits a folder of files into
several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.functions.text import trim_control
from tessera.operators.widetable import rejected_path
from tessera.operators.words import remove_stop_words, split_words
from tessera.plans.common import output_dir, stop_words
from tessera.session import fresh_dir, read_table
from tessera.streaming import cells, deliveries, words

STREAM_TABLE = "stream_lines"
PUTS_TABLE = "cell_puts"


def line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return words.read_table_stream(spark, data_dir, STREAM_TABLE, words.STREAM_LINES_SCHEMA, max_files_per_trigger)


def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    return output_dir(spark, name, out_dir), checkpoint or fresh_dir(spark, "checkpoints", name)


def stream_read_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """``(line_id, file_name, line_no, text)``: every delivered line, trimmed, blank ones dropped."""
    out, ckpt = _dirs(spark, "stream_read_lines", out_dir, checkpoint)
    q = words.start_append(words.stream_lines(line_stream(spark, data_dir)), out, ckpt)
    q.awaitTermination()
    return spark.read.parquet(out).select("line_id", "file_name", "line_no", "text")


def stream_word_count_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """``(word, cnt)``: running case-sensitive count of every stream word; updates emitted per batch."""
    out, ckpt = _dirs(spark, "stream_word_count_job", out_dir, checkpoint)
    counts = words.running_counts(words.stream_words(line_stream(spark, data_dir)))
    words.start_counts(counts, out, ckpt).awaitTermination()
    return words.current_counts(spark, out)


def _normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.running_counts(words.normalized_words(line_stream(spark, data_dir), stop_words(spark, data_dir, "stream")))


def stream_normalized_count_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """``(word, cnt)``: running count of lowercased stream words without the stream stop list."""
    out, ckpt = _dirs(spark, "stream_normalized_count_job", out_dir, checkpoint)
    words.start_counts(_normalized_counts(spark, data_dir), out, ckpt).awaitTermination()
    return words.current_counts(spark, out)


def _run_top(spark: SparkSession, data_dir: str, name: str, out_dir, checkpoint, n: int, trigger=None) -> str:
    out, ckpt = _dirs(spark, name, out_dir, checkpoint)
    query = words.start_top_words(_normalized_counts(spark, data_dir), out, ckpt, n, trigger)
    if trigger and "processingTime" in trigger:
        # A timed trigger never ends by itself: stop once the input present now is processed.
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    return out


def stream_top_words_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, n: int = 10
) -> DataFrame:
    """``(position, word, cnt)``: global top ``n`` normalized words, refreshed after every batch."""
    out = _run_top(spark, data_dir, "stream_top_words_job", out_dir, checkpoint, n)
    return words.latest_batch(spark, f"{out}/top").select("position", "word", "cnt")


def stream_top_words_cumulative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, n: int = 10
) -> DataFrame:
    """``(position, word, score)``: the top list scored by the sum of running counts, c(c+1)/2.

    The score is monotone in the count, so the list and its order are those of the true counts.
    """
    top = stream_top_words_job(spark, data_dir, out_dir, checkpoint, n)
    return words.cumulative_score(top).select("position", "word", "score")


def stream_top_words_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    n: int = 10,
    interval: str | None = None,
) -> DataFrame:
    """``(report)``: the final report line of the top ``n``, in ascending count order.

    With ``interval`` (e.g. ``'20 milliseconds'``) the stream runs on a processing-time trigger and
    emits at most one report per interval; without it, the available input is processed and the
    query stops.
    """
    trigger = {"processingTime": interval} if interval else None
    out = _run_top(spark, data_dir, "stream_top_words_report", out_dir, checkpoint, n, trigger)
    return words.latest_batch(spark, f"{out}/report").select("report")


def stream_running_count_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """``(word, cnt)``: one row per word occurrence, numbered 1..c per word by a stateful counter.

    ``out_dir`` receives the totals of the words that each batch updated; the log is expanded from them.
    """
    out, ckpt = _dirs(spark, "stream_running_count_log", out_dir, checkpoint)
    words.start_counts(words.stream_word_count(line_stream(spark, data_dir)), out, ckpt).awaitTermination()
    return words.running_count_log(spark, out).select("word", "cnt")


def stream_cell_upsert(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Apply the put log as a stream to the wide tables; return the latest value of every cell.

    To continue an earlier run, also in a new process, pass its ``database`` and ``checkpoint``, and the
    database's ``location`` if it is not the default one.
    Columns ``(table_name, row_key, family, qualifier, value, put_ts, put_id)``.
    """
    from tessera.plans.widetables import ensure_all, latest_all, new_database, reopen_database

    db = database or new_database(spark)
    reopen_database(spark, db, location)
    families = read_table(spark, data_dir, "table_families", spread=False)
    ensure_all(spark, db, families)
    ckpt = checkpoint or fresh_dir(spark, "checkpoints", "stream_cell_upsert")
    puts = words.read_table_stream(spark, data_dir, PUTS_TABLE, cells.CELL_PUTS_SCHEMA, max_files_per_trigger)
    cells.start_cell_upsert(puts, db, families, rejected_path(spark, db), ckpt).awaitTermination()
    return latest_all(spark, db)


def _daily_counts(spark: SparkSession, data_dir: str, name: str, split, out_dir: str | None, checkpoint: str | None) -> DataFrame:
    """``(day, word, cnt)``: per word and UTC day of arrival, how often it occurred up to that day's end.

    The stream counts words per day, so lines that reach the stream late or in any order still count for
    the day on which they arrived. Each day of the input also has a row with a null word.
    """
    out, ckpt = _dirs(spark, name, out_dir, checkpoint)
    day = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    lines = line_stream(spark, data_dir).withColumn("day", day)
    found = split(lines).unionByName(lines.select("day", F.lit(None).cast("string").alias("word")))
    # a day's marker is one row per line: partial aggregation leaves one for each task
    words.start_counts(found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")), out, ckpt).awaitTermination()
    daily = spark.read.parquet(out).groupBy("day", "word").agg(F.max("cnt").alias("cnt"))
    so_far = Window.partitionBy("word", F.when(F.col("word").isNull(), F.col("day"))).orderBy("day")
    return daily.select("day", "word", F.sum("cnt").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("cnt"))


def stream_word_count_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """``(day, word, cnt)``: after each day of the stream, the new count of every word that occurred on it."""
    split = lambda lines: split_words(lines, keep=["day"])
    return _daily_counts(spark, data_dir, "stream_word_count_updates", split, out_dir, checkpoint).where("word IS NOT NULL")


def stream_top_words_timeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, n: int = 10
) -> DataFrame:
    """``(day, position, word, cnt)``: the top ``n`` normalized words since the stream began, after each day.

    A word can only enter the list on a day on which it occurs, and then it is among the first ``n`` of that
    day's updated words. Only such words are followed through the days between their occurrences.
    """
    stop = stop_words(spark, data_dir, "stream")
    split = lambda lines: remove_stop_words(split_words(lines, keep=["day"]).withColumn("word", F.lower("word")), stop).select("day", "word")
    counts = materialize(_daily_counts(spark, data_dir, "stream_top_words_timeline", split, out_dir, checkpoint), "daily_counts")
    days, counts = counts.where("word IS NULL").select("day").distinct(), counts.where("word IS NOT NULL")
    best = Window.partitionBy("day").orderBy(F.col("cnt").desc(), "word")
    entering = counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select("word").distinct()
    until = F.date_sub(F.lead("day").over(Window.partitionBy("word").orderBy("day")), 1)
    followed = counts.join(entering, "word", "left_semi").withColumn("until", until)
    last = days.agg(F.max("day")).first()[0]
    followed = followed.select(F.explode(F.sequence("day", F.coalesce("until", F.lit(last)))).alias("day"), "word", "cnt")
    ranked = followed.join(days, "day", "left_semi").withColumn("position", F.row_number().over(best).cast("bigint"))
    return ranked.where(F.col("position") <= n).select("day", "position", "word", "cnt")


def stream_lines_once_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    delay: str = deliveries.DELAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(line_id, file_name, line_no, arrived_at, text)``: every line once, trimmed, blank ones dropped.

    Some lines are delivered twice, also in different batches; the second delivery is dropped if it comes within
    ``delay``, so later counts are right.
    """
    out, ckpt = _dirs(spark, "stream_lines_once_job", out_dir, checkpoint)
    lines = deliveries.lines_once(line_stream(spark, data_dir, max_files_per_trigger), delay)
    kept = lines.withColumn("text", trim_control("text")).where(F.length("text") > 0)
    words.start_append(kept, out, ckpt).awaitTermination()
    return spark.read.schema(words.STREAM_LINES_SCHEMA).parquet(out).drop("batch_id")


def stream_sessions_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    gap: str = "5 minutes",
    delay: str = deliveries.DELAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(file_name, started_at, ended_at, lines)``: the sessions in which each source file's lines arrived.

    A pause of more than ``gap`` ends a session. ``out_dir`` receives each session once, when no line that comes
    within ``delay`` can change it; those still open at the end of the input are read from the query's state.
    """
    out, ckpt = _dirs(spark, "stream_sessions_job", out_dir, checkpoint)
    sessions = deliveries.line_sessions(line_stream(spark, data_dir, max_files_per_trigger), gap, delay)
    words.start_append(sessions, out, ckpt).awaitTermination()
    closed = spark.read.schema(sessions.schema).parquet(out).drop("batch_id")
    return deliveries.session_bounds(closed.unionByName(deliveries.open_sessions(spark, ckpt)), gap)
