"""Line-level text functions for spooled reports and documents.

A line is a run of characters ending in ``\\n`` (which it keeps) or the
unterminated text after the last ``\\n``; a ``\\r`` stays part of its line.  The
functions split text into such lines with one regular expression and reassemble
it with array functions, all inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One line with its terminator, or the unterminated tail.
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

# Trailer lines a report client appends after the report itself.
TRAILER_LINES = 3


def lines(text: Column) -> Column:
    """The text's lines as an array of strings, terminators kept."""
    return F.regexp_extract_all(text, F.lit(LINE_PATTERN), 0)


def line_count(text: Column) -> Column:
    """Number of lines; 0 for empty text, null for null."""
    return F.size(lines(text)).cast("bigint")


def strip_trailer(text: Column, n: int = TRAILER_LINES) -> Column:
    """Text without its last ``n`` lines; '' for ``n`` lines or fewer; null stays null."""
    parts = lines(text)
    keep = F.greatest(F.size(parts) - F.lit(n), F.lit(0))
    return F.array_join(F.slice(parts, F.lit(1), keep), "")


def trailer(text: Column, n: int = TRAILER_LINES) -> Column:
    """The last ``n`` lines of the text, or all of it when it has ``n`` lines or fewer."""
    kept = strip_trailer(text, n)
    return text.substr(F.length(kept) + 1, F.length(text))


def count_occurrences(text: Column, literal: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``literal`` in the text."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))
    return (removed / F.lit(len(literal))).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
