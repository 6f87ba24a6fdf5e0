"""Conversations as single training texts, with the parts that a model learns marked.

A conversation becomes ``<|im_start|>role\\ntext<|im_end|>\\n`` for each run of turns of one role. Texts of a run are
joined by ``<|im_sep|>``, so every turn can be told apart again. Only assistant texts are learned.

Everything is a Spark expression: the turns of a conversation are collected as structs and sorted, neighbours of
one role are merged with array functions, and the parts are concatenated. One conversation is one row, so its text
must fit in a Spark string (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_newline|>"
LEARNED_ROLE = "assistant"


def collect_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation in order, as structs ``(role, text)``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by number, nulls
    first, equal numbers by role and text; repeated rows stay. A null role or text is empty. Rows without an id
    form one conversation without an id.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, text, segments)``: the text of each conversation of ``collect_turns``, and its parts.

    ``segments`` holds structs ``(text, learned)`` that make up ``text`` in order; those with ``learned`` are the
    loss mask, one for each assistant turn. A conversation without turns gives an empty text.
    """
    turns = F.col("turns")
    role = lambda i: F.get(turns, i).role
    numbers = F.when(F.size(turns) > 0, F.sequence(F.lit(0), F.size(turns) - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(numbers, lambda i: (i == 0) | (role(i) != role(i - 1)))
    runs = conversations.select("conv_id", "turns", starts.alias("starts"))

    def run_parts(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size(turns))
        learned = role(start) == LEARNED_ROLE
        head = F.concat(F.lit(START), F.replace(escape(role(start)), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("learned"))
        texts = F.transform(
            F.slice(turns, start + 1, end - start),
            lambda t, i: F.array(plain(F.when(i == 0, head).otherwise(SEPARATOR)), F.struct(escape(t.text).alias("text"), learned.alias("learned"))),
        )
        return F.concat(F.flatten(texts), F.array(plain(F.lit(END + "\n"))))

    parts = runs.select("conv_id", F.flatten(F.transform("starts", run_parts)).alias("segments"))
    return parts.select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def parsed_turns(text: Column | str) -> Column:
    """The turns that a formatted text holds, as ``format_conversations`` was given them."""
    blocks = F.transform(F.split(text, r"<\|im_end\|>\n"), lambda b: F.substring_index(b, START, -1))

    def block_turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(head, F.lit(NEWLINE), F.lit("\n")))
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    # what follows the last end mark is no block
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), block_turns))


def learned_text(segments: Column | str) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescape(s.text)), "")


def escape(text: Column) -> Column:
    """``text`` without ``<|``: one backslash more stands between ``<`` and ``|``, so no text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what each formatted conversation holds, read back from it.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the text under the loss mask.
    """
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    read = formatted.select("conv_id", parsed_turns("text").alias("turns"), learned_text("segments").alias("learned"), F.length("text").alias("chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.array_join(F.transform("turns", line), "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.col("chars").cast("bigint").alias("formatted_chars"),
    )
