"""Removal of boilerplate lines by their templates.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens, with fields that hold digits generalised from the
start.  A leaf that recurs can hold several templates: the tokens that stand at
their position in enough documents are constant, the others variable fields, and
lines with the same constants have one template.  The tokens that most lines of
the leaf share form one more, for fields with a few common values.  A line that
fits a template is boilerplate if the template recurs across documents.

A copied document repeats all its lines in the same surroundings.  So that this
does not count as recurrence, a template is counted once for each family of
documents that hold it.  A few runs of words, chosen by their hashes, stand for
each line.  Documents with lines of which no such run stands elsewhere are families
of one; the others are copies or near copies and belong together if they share
their rarest runs.
Whole copies are left to the near-duplicate join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize, read_table, row_key
from decimal_analytics.llm.components import components
from decimal_analytics.operators.joins import lookup_join

LEADING_TOKENS = 4
MIN_DOCUMENTS = 10
# Lines of fewer tokens than SHORT recur by chance and need twice as many documents;
# from PASSAGE tokens on, two different documents do not agree by chance.
SHORT, LONG, PASSAGE = 4, 25, 50
# Share of a leaf's lines that must agree on a token for it to be part of the template.
CONSTANT_SHARE = 0.5
# Share of a line's tokens that must be constants of the template.
FITTING_SHARE = 0.7
# Runs of tokens by which a changed copy of a line is still known: their length and number.
RUN_TOKENS = 5
RUNS = 4
PLACES = (1 << 24) - 1
# Share of a document's tokens in lines of its own from which it is no near copy.
OWN_SHARE = 0.1
# Rarest runs by which near copies find each other.
RAREST = 8
FIELD = "<*>"


def line_tokens(line: Column) -> Column:
    """Lower-case tokens between white space, those with a digit replaced by a field mark."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(line)
    return F.filter(F.split(F.lower(masked), r"\s+"), lambda t: t != "")


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with tokens: key, whole (hash of the text), line (number from 0), size, leaf, tokens (joined)."""
    # Tokens are made inside the generator, whose output later steps read without repeating the work.
    parsed = F.transform(F.split("text", "\n"), line_tokens)
    whole = docs.filter(F.col("text").isNotNull()).select(
        row_key(F.col("doc_id"), F.col("text")).alias("key"), F.xxhash64("text").alias("whole"), "text"
    )
    lines = whole.select("key", "whole", F.posexplode(parsed).alias("line", "tokens")).filter(F.size("tokens") > 0)
    return lines.select(
        "key",
        "whole",
        "line",
        F.size("tokens").alias("size"),
        F.xxhash64(F.size("tokens"), *[F.get("tokens", F.lit(i)) for i in range(LEADING_TOKENS)]).alias("leaf"),
        # Joined tokens take a fraction of an array's room; none holds a space.
        F.array_join("tokens", " ").alias("tokens"),
    )


def document_families(lines: DataFrame) -> DataFrame:
    """The family of each text: whole, family.  Copies and near copies have one family."""
    split = lines.select("whole", "line", "size", F.split("tokens", " ").alias("tokens"))
    # Runs start at the tokens with the least hashes; a mark holds a hash and, below, its place.
    starts = F.slice("tokens", F.lit(1), F.greatest(F.col("size") - RUN_TOKENS + 1, F.lit(1)))
    marks = F.transform(starts, lambda t, i: F.xxhash64(t).bitwiseAND(F.lit(~PLACES)).bitwiseOR(i.cast("long")))
    chosen = split.withColumn("mark", F.explode(F.slice(F.sort_array(marks), 1, RUNS)))
    run = F.xxhash64(F.slice("tokens", (F.col("mark").bitwiseAND(F.lit(PLACES)) + 1).cast("int"), RUN_TOKENS)).alias("run")
    runs = materialize(chosen.select("whole", "line", "size", run).distinct(), "runs")
    shared = runs.select("whole", "run").distinct().groupBy("run").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    # Counts are compared by their magnitude, as near copies miss different lines.
    shared = materialize(shared.select("run", F.floor(F.log2("n")).alias("n")), "shared-runs")
    found = lookup_join(runs, shared, "run", "left")
    per_line = found.groupBy("whole", "line").agg(
        F.first("size").alias("size"), F.min("n").isNull().alias("own"), F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "run"))).alias("runs")
    )
    texts = per_line.groupBy("whole").agg(
        (F.sum(F.when(F.col("own"), F.col("size")).otherwise(0)) >= OWN_SHARE * F.sum("size")).alias("own"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"),
    )
    # Much commoner lines than the rarest are shared with strangers.
    rarest = F.filter(F.slice("runs", 1, RAREST), lambda x: x["n"] <= F.get("runs", F.lit(0))["n"] + 1)
    texts = materialize(texts.select("whole", F.when(~F.col("own"), rarest["run"]).alias("runs")), "texts")
    mark = F.get("runs", F.lit(0))
    joined = components(texts.select(mark.alias("a"), F.explode("runs").alias("b")))
    marked = texts.select("whole", mark.alias("node")).join(joined, "node", "left")
    return marked.select("whole", F.coalesce("component", "node", "whole").alias("family"))


def needed_documents(size: Column, min_documents: int) -> Column:
    """Different documents in which a line of ``size`` tokens must occur to be boilerplate."""
    return (
        F.when(size < SHORT, 2 * min_documents)
        .when(size < LONG, min_documents)
        .when(size < PASSAGE, max(2, min_documents // 2))
        .otherwise(2)
    )


def _recurring(lines: DataFrame, group: str, min_documents: int) -> DataFrame:
    """Groups of equally long lines that occur in enough families; a hot group is counted in parts."""
    parts = lines.select(group, "size", "family").distinct()
    counted = parts.groupBy(group, "size").agg(F.count("*").alias("n"))
    return counted.filter(F.col("n") >= needed_documents(F.col("size"), min_documents)).select(group)


def template_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines that fit a template recurring across documents: key, line.

    Each join on leaves reads and writes tables, so that one leaf with many
    lines can be split over tasks where its lines have to be shuffled.
    """
    lines = materialize(document_lines(docs), "lines")
    # Families are worked out only for texts with a line that recurs at all, copies included.
    repeated = materialize(_recurring(lines.withColumn("family", F.col("whole")), "leaf", min_documents), "repeated-leaves")
    common = materialize(lookup_join(lines, repeated, "leaf", "left_semi"), "repeated-lines")
    texts = materialize(common.select("whole").distinct(), "texts-with-repeats")
    families = materialize(document_families(lookup_join(lines, texts, "whole", "left_semi")), "families")
    common = lookup_join(common, families, "whole", "inner")
    leaves = materialize(_recurring(common, "leaf", min_documents), "leaves")
    likely = materialize(lookup_join(common, leaves, "leaf", "left_semi"), "template-lines")
    # A line counts once in each family, however often copies repeat it.
    once = likely.select("leaf", "family", "tokens").distinct().withColumn("tokens", F.split("tokens", " "))
    size = once.groupBy("leaf").agg(F.count("*").alias("n"), F.first(F.size("tokens")).alias("size"))
    counted = once.select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").agg(F.count("*").alias("k"))
    place = F.xxhash64("at", "token")
    constant = (
        counted.join(size, "leaf")
        .groupBy("leaf")
        .agg(
            F.collect_list(F.when(F.col("k") >= needed_documents(F.col("size"), min_documents), place)).alias("frequent"),
            F.collect_list(F.when(F.col("k") > CONSTANT_SHARE * F.col("n"), place)).alias("common"),
        )
    )
    places = F.transform(F.split("tokens", " "), lambda t, i: F.xxhash64(i, t))
    placed = lookup_join(likely.withColumn("places", places), materialize(constant, "constants"), "leaf", "inner")
    placed = placed.withColumn("own", F.array_intersect("places", "frequent"))
    enough = FITTING_SHARE * F.col("size")
    fits = F.array(
        F.when(F.size("own") >= enough, F.xxhash64("leaf", "own")),
        F.when(F.size(F.array_intersect("places", "common")) >= enough, F.col("leaf")),
    )
    fitting = placed.select("family", "key", "line", "size", F.explode(F.array_compact(fits)).alias("template"))
    fitting = materialize(fitting, "fitting-lines")
    recurring = materialize(_recurring(fitting, "template", min_documents), "recurring-templates")
    found = lookup_join(fitting, recurring, "template", "left_semi")
    # Of a passage, which is content and no boilerplate, the first copy stays.
    first = found.filter(F.col("size") >= PASSAGE).groupBy("template").agg(F.min(F.struct("key", "line")).alias("place"))
    places = found.select(F.struct("key", "line").alias("place")).distinct()
    return lookup_join(places, first.select("place").distinct(), "place", "left_anti").select("place.*")


def drop_template_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All documents, without the lines that recur across documents.

    Adds n_dropped (lines removed) and replaces text.  Null texts stay null, a
    text made of such lines only becomes empty, and every other line keeps its
    wording and order.  Repeated rows are treated alike.  A passage of 50 words or more that
    different documents share stays in the first of them.  ``min_documents``
    holds for lines of usual length; short lines need more, long passages fewer.
    """
    drops = template_lines(docs, min_documents).groupBy("key").agg(F.collect_list("line").alias("drops"))
    names = {c: f"d{i}" for i, c in enumerate(docs.columns) if c not in ("text", "n_dropped")}
    own = docs.select(
        *[F.col(f"`{c}`").alias(name) for c, name in names.items()],
        row_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.split("text", "\n").alias("all_lines"),
    )
    joined = own.join(drops, "key", "left")
    # Positions are set against each other as whole arrays, whose cost grows with their lengths only.
    places = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), "drops")
    kept = F.when(F.col("drops").isNull(), F.col("all_lines")).otherwise(F.transform(places, lambda i: F.get("all_lines", i)))
    columns = [F.array_join(kept, "\n").alias(c) if c == "text" else F.col(names[c]).alias(c) for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"))


def documents_without_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without its boilerplate lines: doc_id, n_dropped, n_chars, text."""
    cleaned = drop_template_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_dropped", F.length("text").cast("long").alias("n_chars"), "text")
