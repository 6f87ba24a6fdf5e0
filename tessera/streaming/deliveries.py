"""The line stream by time of arrival: lines without repeated deliveries, and the sessions in which they came.

A watermark on ``arrived_at`` trails the latest arrival by ``delay``. It says how long the stream still expects late
lines and repeated deliveries, so what is kept per line or session goes once the watermark has passed it. A line
that comes even later in a new batch is left out; choose ``delay`` longer than any delay that occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELAY = "1 day"


def lines_once(lines: DataFrame, delay: str = DELAY) -> DataFrame:
    """Every line at its first delivery only; lines with one ``line_id`` are deliveries of one line."""
    return lines.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["line_id"])


def line_sessions(lines: DataFrame, gap: str, delay: str = DELAY) -> DataFrame:
    """``(file_name, session_window, lines)``: runs of lines of one file, each at most ``gap`` after the one before it.

    In append mode a session comes once, when the watermark has passed its end. The window ends ``gap`` after the
    session's last line.
    """
    window = F.session_window("arrived_at", gap)
    return lines_once(lines, delay).groupBy("file_name", window).agg(F.count(F.lit(1)).alias("lines"))


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions of ``line_sessions`` that a stopped query still holds in its state, in the same columns."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where(F.col("operatorName").startswith("sessionWindow")).first()
    state = spark.read.format("statestore").option("operatorId", operator.operatorId).load(checkpoint)
    return state.select("value.file_name", "value.session_window", F.col("value.count").alias("lines"))


def session_bounds(sessions: DataFrame, gap: str) -> DataFrame:
    """``(file_name, started_at, ended_at, lines)``: first and last arrival of each session."""
    last = F.col("session_window.end") - F.expr(f"INTERVAL {gap}")
    return sessions.select("file_name", F.col("session_window.start").alias("started_at"), last.alias("ended_at"), "lines")
