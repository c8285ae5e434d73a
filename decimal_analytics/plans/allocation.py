"""Splitting order totals over line items to the cent.

A share is total times price over the sum of prices, cut down to whole cents; the
cents still missing go to the lines that lost most.  Totals are whole cents and prices
whole millionths, so products, remainders and comparisons are exact in 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions.arithmetic import BAD_OPERAND, WHOLE, ZERO_DIVISOR
from decimal_analytics.operators.ordering import number_rows
from decimal_analytics.sources import read_table

# Totals and prices stay below this magnitude.
LIMIT = 10**12

# Shares in plain SQL (DuckDB dialect), an independent check.
ORDER_TOTAL_ALLOCATION_SQL = """
WITH lines AS (
  SELECT l_orderkey, l_linenumber, l_extendedprice,
         CAST(CAST(o_totalprice AS DECIMAL(18, 2)) * 100 AS HUGEINT) AS total,
         CAST(CAST(l_extendedprice AS DECIMAL(18, 6)) * 1000000 AS HUGEINT) AS price
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
),
sums AS (
  SELECT *, sum(price) OVER (PARTITION BY l_orderkey) AS prices FROM lines
),
cut AS (
  SELECT *, ((total * price) % prices + prices) % prices AS lost FROM sums
),
floors AS (
  SELECT *, (total * price - lost) // prices AS cents FROM cut
),
ranked AS (
  SELECT *, total - sum(cents) OVER (PARTITION BY l_orderkey) AS missing,
         row_number() OVER (PARTITION BY l_orderkey
           ORDER BY lost DESC NULLS LAST, l_linenumber NULLS LAST, l_extendedprice) AS place
  FROM floors
)
SELECT l_orderkey, l_linenumber, l_extendedprice,
       CAST(cents + CASE WHEN place <= missing THEN 1 ELSE 0 END AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) AS share
FROM ranked
"""


def _units(value: Column, places: int) -> Column:
    """A double rounded half away from zero, in units of its last place; stops the job when it is no such number."""
    finite = ~(F.isnan(value) | (F.abs(value) == float("inf")))
    rounded = F.when(finite, value).try_cast(f"decimal(38,{places})")
    fits = F.coalesce(F.abs(rounded) < LIMIT, F.lit(False))
    units = F.when(fits, rounded).cast(f"decimal({12 + places},{places})") * F.lit(10**places)
    stop = F.raise_error(F.lit(f"allocation stopped: {BAD_OPERAND}"))
    return F.when(value.isNull() | fits, units).otherwise(stop.cast("bigint")).cast(f"decimal({12 + places},0)")


def allocate(lines: DataFrame, totals: DataFrame, key: str, price: str, total: str, tie: str) -> DataFrame:
    """Add ``share`` to each line: its part of the total of its ``key``, in proportion to ``price``.

    ``totals`` has one row per key.  Shares add up to the total exactly.  Missing cents go one
    each to the largest remainders, ties to the smaller ``tie`` (null last), then the
    smaller price.  A null price takes no part; it and a null or missing total give null.
    A number that is not finite or too large, and prices that sum to zero, stop the job.
    """
    priced = lines.select(*lines.columns, _units(F.col(price), 6).alias("_price"))
    sums = priced.groupBy(key).agg(F.sum("_price").alias("_sum"))
    wanted = totals.select(F.col(key), _units(F.col(total), 2).alias("_total"))
    orders = sums.join(wanted, key, "left")
    stop = F.raise_error(F.lit(f"allocation stopped: {ZERO_DIVISOR}")).cast(WHOLE)
    divisor = F.when((F.col("_sum") == 0) & F.col("_total").isNotNull(), stop).otherwise(F.abs("_sum"))
    orders = orders.select(key, "_total", F.signum("_sum").cast("int").alias("_sign"), divisor.alias("_divisor"))
    joined = priced.join(orders, key).withColumn("_product", F.col("_total") * F.col("_price") * F.col("_sign"))
    lost = F.pmod("_product", "_divisor")
    cut = joined.withColumn("_lost", lost).withColumn(
        "_cents", ((F.col("_product") - F.col("_lost")) / F.col("_divisor")).cast("decimal(34,0)")
    )
    # Lines without a remainder never get a cent, so those without a price may stand among them.
    ranked = number_rows(
        cut.select(
            *lines.columns, "_total", "_cents", F.coalesce(-F.col("_lost"), F.lit(0)).alias("_rank"), F.col(tie).isNull().alias("_untied")
        ),
        key,
        ["_rank", "_untied", tie, price],
    )
    missing = ranked.groupBy(key).agg((F.max("_total") - F.sum("_cents")).alias("_missing"))
    cents = F.col("_cents") + F.when(F.col("place") < F.col("_missing"), 1).otherwise(0)
    share = (cents.cast("decimal(35,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")
    return ranked.join(missing, key).select(*lines.columns, share.alias("share"))


def order_total_allocation(spark: SparkSession, tables: str) -> DataFrame:
    """Every line item's share of its order's total."""
    lines = read_table(spark, tables, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    totals = read_table(spark, tables, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_totalprice")
    return allocate(lines, totals, "l_orderkey", "l_extendedprice", "o_totalprice", "l_linenumber")
