"""URL filtering by rules and by trust that spreads over links between hosts.

Rules decide the pages they fit.  The hosts of allowed pages are trusted seeds
and those of blocked pages distrusted seeds.  Trust follows links (a trusted
host vouches for what it links to) and distrust follows them backwards (a host
that links to blocked ones is suspect), each as a personalised PageRank.  A page
without a rule is blocked if its host has gathered more distrust than trust.

Links are the absolute addresses in a page's ``href`` attributes.  Relative
ones stay on the host and add nothing.  A host and a parent domain, such as
``blog.site.org`` and ``site.org``, are linked both ways because they are run
together, but only if the parent is itself the host of a page or of a link: nobody
runs all of ``co.uk``.  Numeric addresses have no parents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize, read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# (host and path, verdict); a rule covers the host and all its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DAMPING = 0.85
# Ranks have settled when this share of them, or less, moves between two written tables.
SETTLED = 0.001
# Steps between two written tables, so that no plan grows with the number of steps.
STEPS_PER_TABLE = 8
NUMERIC_HOST = r"^\[|(^|\.)[0-9]+(:[0-9]*)?$"


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _domain(i: Column) -> Column:
    """The domain made of the labels ``l`` from the i-th on."""
    return F.array_join(F.slice("l", i, F.size("l")), ".")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: src, dst."""
    href = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(https?://[^"'\s>]+)"""), 1)
    hosts = pages.select(url_host(F.col("url")).alias("src"))
    named = pages.select(url_host(F.col("url")).alias("src"), F.explode(href).alias("to"))
    named = named.select("src", url_host(F.col("to")).alias("dst")).distinct()
    every = hosts.unionByName(named.select(F.col("dst").alias("src"))).distinct()
    # All parent domains of at least two labels that are hosts themselves.
    labels = F.split("src", r"\.")
    depth = F.size(labels) - 1
    parents = every.filter((depth >= 2) & ~F.col("src").rlike(NUMERIC_HOST)).select(
        F.col("src").alias("dst"), labels.alias("l"), F.explode(F.sequence(F.lit(2), depth)).alias("i")
    )
    family = parents.select(_domain(F.col("i")).alias("src"), "dst").join(every, "src", "left_semi")
    edges = named.unionByName(family).unionByName(family.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.filter((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != "")).distinct()


def spread(links: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank of several kinds at once, until the ranks settle.

    ``links`` has kind, src, dst and ``seeds`` has kind, host, weight; each
    kind's weights are scaled to a sum of 1.  Returns kind, host, rank for the
    hosts that gather any.
    """
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("weight"))
    start = materialize(start, "seeds")
    out = links.groupBy("kind", "src").agg(F.count("*").alias("n"))
    edges = materialize(links.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", "n"), "links")
    restart = start.select("kind", "host", ((1 - DAMPING) * F.col("weight")).alias("rank"))
    before = start.withColumnRenamed("weight", "rank")
    while True:
        rank = before
        for _ in range(STEPS_PER_TABLE):
            moved = rank.join(edges, ["kind", "host"]).select(
                "kind", F.col("dst").alias("host"), (DAMPING * F.col("rank") / F.col("n")).alias("rank")
            )
            rank = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        rank = materialize(rank, "ranks")
        both = rank.unionByName(before.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("change"))
        if (both.agg(F.sum(F.abs("change"))).first()[0] or 0) <= settled:
            return rank
        before = rank


def host_trust(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Trust and distrust gathered by each host: host, trust, distrust."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    seeds = (
        pages.select(host.alias("host"), rule_of(host, path, rules)[1].alias("kind"))
        .filter(F.col("kind").isNotNull())
        .groupBy("kind", "host")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    links = materialize(host_links(pages), "host-links")
    both = links.select(F.lit("allow").alias("kind"), "src", "dst").unionByName(
        links.select(F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    ranks = spread(both, seeds)
    return ranks.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("rank")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(0.0)).alias("distrust"),
    )


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, ratio: float = 1.0) -> DataFrame:
    """One verdict per page row: page_id, host, path, rule, verdict, trust, distrust.

    A page without a rule is blocked where distrust exceeds ``ratio`` times
    trust.  Hosts that gather neither, and pages without a host, are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, decision = rule_of(host, path, rules)
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), rule.alias("rule"), decision.alias("decision"))
    known = judged.join(host_trust(pages, rules), "host", "left")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > ratio * trust, "block").otherwise("allow")
    return known.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("decision", by_host).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on all pages under the standing rules."""
    return judge_pages(read_table(spark, tables, "pages"))
