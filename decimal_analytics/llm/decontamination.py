"""Removal of benchmark passages from a corpus.

A window is 13 consecutive words of a benchmark item (a shorter item is one
window), and a document word is hit if it lies in any occurrence of a window.

Most documents share nothing with the benchmark, so windows are compared in two
steps.  Any occurrence of a window of n words covers a whole aligned run of
(n + 1) // 2 document words; the scan therefore looks up only aligned runs,
which do not overlap, in the hash set of all runs of the windows.  Documents
with a match then have every window compared word for word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize, read_table, row_key

WINDOW_WORDS = 13
# Characters that separate words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows of benchmark runs or windows that are sent to every executor; more are shuffled.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    folded = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.filter(F.split(F.coalesce(folded, F.lit("")), SEPARATORS), lambda w: w != "")


def _loose_words(text: Column) -> Column:
    """Words in full lower case: equal wherever :func:`words` are, and cheaper to make."""
    folded = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ")))
    return F.filter(F.split(folded, SEPARATORS), lambda w: w != "")


def _runs(found: Column, width: int, step: int, join: Callable[..., Column]) -> Column:
    """``join`` of every ``step``-th run of ``width`` words; null if there are fewer words.

    Words are taken one by one, since slicing an array copies all of it.
    """
    last = F.size(found) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))
    return F.transform(starts, lambda i: join(*(F.get(found, i + k) for k in range(width))))


def _joined(*found: Column) -> Column:
    return F.concat_ws(" ", *found)


def _sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: n (words), window (joined by spaces), items (ids that hold it)."""
    found = benchmark.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    n = F.least(F.size("w"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("w") - n + 1)  # items are short, so slices will do
    return (
        found.select("item_id", "w", n.alias("n"), F.explode(starts).alias("i"))
        .select("item_id", "n", F.array_join(F.slice("w", F.col("i"), F.col("n")), " ").alias("window"))
        .groupBy("n", "window")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: key, doc_id, n_words, n_hit, items (sorted ids) and starts.

    ``starts`` lists the hit stretches as (start, length) in words.  Documents
    without words or hits get zeros and empty lists.  Rows that repeat an id
    and its text stay separate rows.
    """
    windows = materialize(benchmark_windows(benchmark, width), "benchmark-windows")
    lengths = {r["n"]: r["k"] for r in windows.groupBy("n").agg(F.count("*").alias("k")).collect()}
    keyed = docs.select(
        row_key(F.col("doc_id"), F.col("text")).alias("key"), "doc_id", "text"
    )
    total = sum(lengths.values())
    likely = None
    for part in sorted({(n + 1) // 2 for n in lengths}):
        fitting = [n for n in lengths if (n + 1) // 2 == part]
        held = windows.filter(F.col("n").isin(fitting)).select(_loose_words(F.col("window")).alias("w"))
        runs = held.select(F.explode(_runs(F.col("w"), part, 1, F.xxhash64)).alias("run")).distinct()
        own = keyed.select("key", _loose_words(F.col("text")).alias("w"))
        own = own.select("key", F.explode(_runs(F.col("w"), part, part, F.xxhash64)).alias("run"))
        near = own.join(_sized(runs, total * width), "run", "left_semi").select("key")
        likely = near if likely is None else likely.unionByName(near)
    if likely is None:  # a benchmark without words
        likely = keyed.select("key").filter(F.lit(False))
    checked = keyed.join(likely.distinct(), "key", "left_semi").select("key", words(F.col("text")).alias("w"))
    found = None
    for n in sorted(lengths):
        own = checked.select("key", F.posexplode(_runs(F.col("w"), n, 1, _joined)).alias("start", "window"))
        own = own.join(_sized(windows.filter(F.col("n") == n), lengths[n]), "window")
        own = own.select("key", "start", "n", "items").dropDuplicates(["key", "start"])
        found = own if found is None else found.unionByName(own)
    sized = keyed.select("key", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if found is None:
        hits = keyed.select("key", F.lit(0).alias("start"), F.lit(0).alias("n"))
        hits = hits.withColumn("items", F.array().cast("array<string>")).filter(F.lit(False))
    else:
        hits = found
    before = Window.partitionBy("key").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("start") + F.col("n")).over(before), F.lit(0))
    per_doc = (
        hits.withColumn("from", F.greatest("start", covered))
        .withColumn("fresh", F.greatest(F.col("start") + F.col("n") - F.col("from"), F.lit(0)))
        .groupBy("key")
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.array_sort(F.collect_list(F.when(F.col("fresh") > 0, F.struct("from", "fresh")))).alias("starts"),
        )
    )
    return sized.join(per_doc, "key", "left").select(
        "key",
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "starts",
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, spans: bool = False) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    With ``spans`` the hit words of documents that stay (and the separators
    before them) are cut from their texts as well.
    """
    found = contamination(docs, benchmark).filter(F.col("n_hit") > 0)
    found = found.select("key", "n_hit", "n_words", "starts").dropDuplicates(["key"]).alias("f")
    own = docs.alias("d")
    same = row_key(F.col("d.doc_id"), F.col("d.text")) == F.col("f.key")
    if not spans:
        bad = found.filter(is_contaminated(F.col("n_hit"), F.col("n_words")))
        return own.join(bad.alias("f"), same, "left_anti")
    pieces = F.regexp_extract_all(
        F.col("d.text"), F.lit(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|.+$"), 0
    )
    outside = F.filter(
        pieces,
        lambda piece, i: ~F.exists(
            F.col("f.starts"), lambda s: (i >= s["from"]) & (i < s["from"] + s["fresh"])
        ),
    )
    text = F.when(F.col("f.n_hit").isNull(), F.col("d.text")).otherwise(F.array_join(outside, ""))
    keep = F.col("f.n_hit").isNull() | ~is_contaminated(F.col("f.n_hit"), F.col("f.n_words"))
    columns = [text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return own.join(found, same, "left").filter(keep).select(*columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Hit words and benchmark items of every document, with a digest of the item ids."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
