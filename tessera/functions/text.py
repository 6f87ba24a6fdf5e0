"""Text expressions: tokenizers, the control-character trim, lowercasing and stop-word presets.

All of them are built-in Spark expressions (regular expressions evaluated in the JVM), so they stay
inside whole-stage code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default batch delimiter set: space, tab and , ; . ? ! - : @ [ ] ( ) { } _ * /
BATCH_DELIMITERS = " \t,;.?!-:@[](){}_*/"

# Characters that always split, whatever the caller's set: a text column may hold several lines.
LINE_BREAKS = "\r\n"

# The stream tokenizer splits at whitespace (space, tab, LF, VT, FF, CR), ASCII digits and
# ~ ` ! @ # $ % ^ & * ( ) + = _ : ; ' " , . < > ? / \ [ ] { }. Hyphen and | are not delimiters.
STREAM_TOKEN_PATTERN = r"""[^ \t\n\x0B\f\r~`!@#$%^&*()+=_:;'",.<>?/\\0-9\[\]{}]+"""

# Removes characters U+0000 to U+0020 at both ends of a string.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The stream normalizer's stop list, in its original order (the lone blank can match no token).
STREAM_STOP_WORDS = (
    "the", "be", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not", "that", "have", "i", "it",
    "for", "on", "with", "he", "she", "as", "you", "do", "this", "but", "his", "by", "from", "they", "we", "her",
    "or", "will", "my", "one", "all", "s", "if", "any", "our", "may", "your", "these", "d", " ", "me", "so",
    "what", "him",
)

# Number of leading entries of Spark's English stop-word list that form the batch stop list.
BATCH_STOP_WORD_COUNT = 127


def batch_stop_words() -> list[str]:
    """The 127-word batch stop list: the first 127 entries of Spark's bundled English list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")[:BATCH_STOP_WORD_COUNT]


def token_pattern(delimiters: str | Iterable[str] = BATCH_DELIMITERS) -> str:
    """Regex matching maximal runs of characters outside a delimiter character set.

    ``delimiters`` is a set of single characters, not a pattern; CR and LF are always added.
    """
    chars = sorted(set("".join(delimiters)) | set(LINE_BREAKS))
    body = "".join(_class_char(c) for c in chars)
    return f"[^{body}]+"


def _class_char(c: str) -> str:
    if c in "\\]^-[&":
        return "\\" + c
    if ord(c) < 0x20 or ord(c) == 0x7F:
        return f"\\x{ord(c):02X}"
    return re.sub(r"\s", lambda m: f"\\x{{{ord(m.group(0)):X}}}", c)


def tokens(col: Column | str, pattern: str) -> Column:
    """Array of the matches of ``pattern`` in ``col``, in order."""
    return F.regexp_extract_all(_col(col), F.lit(pattern), 0)


def trim_control(col: Column | str) -> Column:
    """``col`` without characters U+0000 to U+0020 at either end (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(col), TRIM_PATTERN, "")


def trim_blanks(col: Column | str) -> Column:
    """``col`` without spaces and tabs at either end."""
    return F.regexp_replace(_col(col), r"^[ \t]+|[ \t]+\z", "")


def normalize(col: Column | str) -> Column:
    """Trim control characters and blanks at both ends, then lowercase."""
    return F.lower(trim_control(col))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
