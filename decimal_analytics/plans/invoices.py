"""Exact order invoices from line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions.arithmetic import BAD_OPERAND, NULL_INPUT, OK
from decimal_analytics.functions.operands import with_operands
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources import read_table

# Invoices in plain SQL (DuckDB dialect), an independent check on whole millionths.
ORDER_INVOICES_SQL = """
WITH texts AS (
  SELECT l_orderkey, l_extendedprice IS NULL OR l_discount IS NULL OR l_tax IS NULL AS missing,
         l_extendedprice IS NOT NULL AS has_price, l_discount IS NOT NULL AS has_discount, l_tax IS NOT NULL AS has_tax,
         CAST(TRY_CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS price,
         CAST(TRY_CAST(CAST(l_discount AS VARCHAR) AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS discount,
         CAST(TRY_CAST(CAST(l_tax AS VARCHAR) AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS tax
  FROM lineitem
),
lines AS (
  SELECT *, (has_price AND NOT coalesce(abs(price) < 1000000000000000000, false))
         OR (has_discount AND NOT coalesce(discount BETWEEN 0 AND 1000000, false))
         OR (has_tax AND NOT coalesce(tax BETWEEN 0 AND 1000000, false)) AS bad
  FROM texts
),
sums AS (
  SELECT l_orderkey, count(*) AS lines, bool_or(bad) AS bad, bool_or(missing) AS missing,
         sum(CASE WHEN NOT bad THEN price * (1000000 - discount) END) AS net,
         sum(CASE WHEN NOT bad THEN price * (1000000 - discount) * tax END) AS tax
  FROM lines GROUP BY l_orderkey
),
cents AS (
  SELECT *, sign(net) * ((abs(net) + 5000000000) // 10000000000) AS net_cents,
         sign(tax) * ((abs(tax) + 5000000000000000) // 10000000000000000) AS tax_cents
  FROM sums
)
SELECT o_orderkey, o_custkey, CASE WHEN bad THEN 'bad_operand' WHEN missing THEN 'null_input' ELSE 'ok' END AS status, lines,
       CASE WHEN NOT bad AND NOT missing THEN CAST(net_cents AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) END AS net,
       CASE WHEN NOT bad AND NOT missing THEN CAST(tax_cents AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) END AS tax,
       CASE WHEN NOT bad AND NOT missing THEN CAST(net_cents + tax_cents AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) END AS gross
FROM cents JOIN orders ON l_orderkey = o_orderkey
"""


def computed_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_status``, ``line_net`` and ``line_tax``, both exact and null unless the status is ok.

    A value that is not finite or too large, and a rate outside 0 to 1, is bad_operand.
    """
    sources = {"_price": "l_extendedprice", "_discount": "l_discount", "_rate": "l_tax"}
    parsed, values = with_operands(lines, sources)
    rates = [values[n].value for n in ("_discount", "_rate")]
    bad = values["_price"].bad | values["_discount"].bad | values["_rate"].bad
    for rate in rates:
        bad = bad | F.coalesce((rate < 0) | (rate > 1), F.lit(False))
    missing = values["_price"].missing | values["_discount"].missing | values["_rate"].missing
    status = F.when(bad, BAD_OPERAND).when(missing, NULL_INPUT).otherwise(OK)
    # Rates of 0 to 1 need 7 digits, which leaves the products exact within 38.
    discount, rate = [r.try_cast("decimal(7,6)") for r in rates]
    kept = (F.lit(1).cast("decimal(1,0)") - discount).cast("decimal(7,6)")
    net = F.when(F.col("line_status") == OK, values["_price"].value * kept)
    priced = parsed.withColumn("line_status", status).withColumn("line_net", net)
    return priced.withColumn("line_tax", F.col("line_net") * rate).select(*lines.columns, "line_status", "line_net", "line_tax")


def _cents(total: Column) -> Column:
    return F.when(F.col("status") == OK, F.round(total, 2)).cast("decimal(38,2)")


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per order of :func:`computed_lines`: status, lines, and net, tax and gross in whole cents.

    One bad line holds back its order.  Sums are exact while they stay below 10^20.
    """
    has = {s: F.max(F.col("line_status") == s) for s in (BAD_OPERAND, NULL_INPUT)}
    sums = lines.groupBy("l_orderkey").agg(
        F.when(has[BAD_OPERAND], BAD_OPERAND).when(has[NULL_INPUT], NULL_INPUT).otherwise(OK).alias("status"),
        F.count("*").alias("lines"),
        F.try_sum("line_net").alias("net"),
        F.try_sum("line_tax").alias("tax"),
    )
    rounded = sums.select("l_orderkey", "status", "lines", _cents(F.col("net")).alias("net"), _cents(F.col("tax")).alias("tax"))
    return rounded.withColumn("gross", (F.col("net") + F.col("tax")).cast("decimal(38,2)"))


def order_invoices(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Invoice every order that has line items; set aside lines that cannot be invoiced.

    Under ``out_dir``: ``totals`` (of every order key the lines name) and ``quarantine`` (lines
    with a ``reason``: their status, or missing_order).
    """
    out = out_dir or fresh_dir(spark, "order_invoices")
    columns = ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax"]
    lines = computed_lines(read_table(spark, tables, "lineitem").select(*columns))
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey")
    totals = invoice_totals(lines).join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    totals.write.parquet(f"{out}/totals")
    written = spark.read.schema(totals.schema).parquet(f"{out}/totals")
    # Only the keys without an order are looked up, not every line's order.
    missing = written.filter("o_orderkey IS NULL").select("l_orderkey", F.lit("missing_order").alias("order_reason"))
    reason = F.when(F.col("line_status") != OK, F.col("line_status")).when(F.col("l_orderkey").isNull(), "missing_order")
    held = lookup_join(lines, missing, "l_orderkey").select(*columns, reason.otherwise(F.col("order_reason")).alias("reason"))
    held.filter("reason IS NOT NULL").write.parquet(f"{out}/quarantine")
    invoices = written.filter("o_orderkey IS NOT NULL")
    return invoices.select("o_orderkey", "o_custkey", "status", "lines", "net", "tax", "gross")
