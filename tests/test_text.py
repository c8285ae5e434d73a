"""Trailer removal and line handling."""

import pytest
from pyspark.sql import functions as F

from decimal_analytics.functions import count_occurrences, line_count, strip_trailer, trailer

# Text, expected output with n=3.
TRAILER_CASES = [
    ("a\nb\nc\nd\ne\n", "a\nb\n"),
    ("a\nb\nc\nd\ne", "a\nb\n"),
    ("<r/>\n\nok\n\n", "<r/>\n"),
    ("a\r\nb\r\nc\r\nd\r\n", "a\r\n"),
    ("a\nb\nc\n", ""),
    ("", ""),
    (None, None),
    ("\n\n\n\n", "\n"),
    ("é✓\nß\n\t \nx\ny", "é✓\nß\n"),
]


@pytest.fixture(scope="module")
def stripped(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TRAILER_CASES)], "i int, text string")
    out = df.select(
        "i",
        strip_trailer(F.col("text")).alias("kept"),
        trailer(F.col("text")).alias("removed"),
        line_count(F.col("text")).alias("n"),
    )
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(TRAILER_CASES)))
def test_strip_trailer(stripped, i):
    text, expected = TRAILER_CASES[i]
    row = stripped[i]
    assert row.kept == expected
    if text is not None:
        assert row.kept + row.removed == text
        assert row.n == len(text.splitlines(keepends=True)) if "\r" not in text else True


def test_line_count_edge(spark):
    df = spark.createDataFrame([("",), ("x",), ("x\n",), ("x\ny",)], "t string")
    assert [r.n for r in df.select(line_count(F.col("t")).alias("n")).collect()] == [0, 1, 1, 2]


def test_count_occurrences(spark):
    df = spark.createDataFrame([("<testcase a/><testcase b/><failure><failure>",), ("aaaa",), (None,)], "t string")
    got = df.select(
        count_occurrences(F.col("t"), "<testcase ").alias("tc"),
        count_occurrences(F.col("t"), "<failure>").alias("f"),
        count_occurrences(F.col("t"), "aa").alias("aa"),
    ).collect()
    assert (got[0].tc, got[0].f) == (2, 2)
    assert got[1].aa == 2
    assert got[2].tc is None
