"""Decimal jobs over the ``lineitem`` fact table.

Prices, discounts and quantities are doubles.  Each measure is rounded half
away from zero to 6 places and then treated as an exact decimal, so the jobs
never compare or add floating-point values.  All of them are single scans with
a generated filter-and-project stage; only the summaries shuffle, and those
aggregate partially on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions import (
    DIVIDE,
    ERROR_STATUSES,
    MULTIPLY,
    ZERO_DIVISOR,
    divide,
    is_tie,
    multiply,
    quotient_equals,
    to_whole,
)
from decimal_analytics.functions.operands import with_operands
from decimal_analytics.functions.sql import register_sql
from decimal_analytics.operators.aggregates import exact_sum
from decimal_analytics.operators.audit import quarantine, quotient_notices, with_quotient_match, with_result
from decimal_analytics.operators.verdicts import reconcile, summarize
from decimal_analytics.sources import read_table


def _lineitem(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "lineitem")


# The per-flag summary in plain SQL (DuckDB dialect), an independent check.
LINEITEM_DISCOUNT_SUMMARY_SQL = """
WITH measures AS (
  SELECT l_returnflag, l_linenumber,
         CASE WHEN isfinite(l_extendedprice) THEN TRY_CAST(l_extendedprice AS DECIMAL(38, 6)) END AS price,
         CASE WHEN isfinite(l_discount) THEN TRY_CAST(l_discount AS DECIMAL(38, 6)) END AS discount,
         CASE WHEN isfinite(l_quantity) THEN TRY_CAST(l_quantity AS DECIMAL(38, 6)) END AS quantity
  FROM lineitem
),
bounded AS (
  SELECT l_returnflag, l_linenumber,
         CASE WHEN abs(price) < 1000000000000 THEN CAST(price AS DECIMAL(18, 6)) END AS price,
         CASE WHEN abs(discount) < 1000000000000 THEN CAST(discount AS DECIMAL(19, 6)) END AS discount,
         CASE WHEN abs(quantity) < 1000000000000 THEN CAST(quantity AS DECIMAL(18, 6)) END AS quantity
  FROM measures
)
SELECT l_returnflag,
       count(*) AS lines,
       sum(price * discount) AS discount_total,
       CAST(count(*) FILTER (WHERE discount = 0) AS BIGINT) AS zero_divisors,
       CAST(count(*) FILTER (WHERE l_linenumber <> 0
                               AND quantity = 6 * CAST(l_linenumber AS DECIMAL(19, 6))) AS BIGINT) AS matches
FROM bounded
GROUP BY l_returnflag
"""

# Ratio-6 notices in plain SQL (DuckDB dialect), an independent check.
LINEITEM_RATIO_NOTICES_SQL = """
SELECT l_orderkey, l_linenumber, CAST(6 AS DECIMAL(38, 20)) AS quotient,
       'quotient equals 6' AS message
FROM lineitem
WHERE l_linenumber IS NOT NULL
  AND l_linenumber <> 0
  AND isfinite(l_quantity)
  AND abs(l_quantity) < 1e12
  AND CAST(l_quantity AS DECIMAL(18, 6)) = 6 * CAST(l_linenumber AS DECIMAL(18, 6))
"""


def discount_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per return flag: lines, exact discount total, zero-discount lines, ratio-6 lines.

    Each measure is parsed once per row (staged projections), then one hash
    aggregate by flag combines on the map side.
    """
    parsed, ops = with_operands(
        _lineitem(spark, tables),
        {"_price": "l_extendedprice", "_discount": "l_discount", "_quantity": "l_quantity", "_line": "l_linenumber"},
    )
    price, discount, quantity, line = (ops[n] for n in ("_price", "_discount", "_quantity", "_line"))
    return (
        parsed.groupBy("l_returnflag")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum(multiply(price.value, discount.value)).alias("discount_total"),
            F.count_if(discount.value == 0).alias("zero_divisors"),
            F.count_if(quotient_equals(quantity.value, line.value, 6)).alias("matches"),
        )
    )


# Discount amounts in plain SQL (DuckDB dialect), an independent check.  DuckDB
# casts a double to a decimal rounding half away from zero.
LINEITEM_DISCOUNT_AMOUNTS_SQL = """
WITH measures AS (
  SELECT l_orderkey, l_linenumber,
         CASE WHEN isfinite(l_extendedprice) THEN TRY_CAST(l_extendedprice AS DECIMAL(38, 6)) END AS price,
         CASE WHEN isfinite(l_discount) THEN TRY_CAST(l_discount AS DECIMAL(38, 6)) END AS discount
  FROM lineitem
)
SELECT l_orderkey, l_linenumber,
       CASE WHEN abs(price) < 1000000000000 AND abs(discount) < 1000000000000
            THEN CAST(price AS DECIMAL(18, 6)) * CAST(discount AS DECIMAL(19, 6)) END AS amount
FROM measures
"""


def discount_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact price times discount for every line item."""
    rows = with_result(
        _lineitem(spark, tables), "l_extendedprice", "l_discount", MULTIPLY, "amount", on_error="null"
    )
    return rows.select("l_orderkey", "l_linenumber", "amount")


# Unit prices in plain SQL (DuckDB dialect), an independent check: the
# quotient is rounded at 20 places with integer arithmetic on the measures
# scaled by 10^6, then written out as a decimal(38, 20).
LINEITEM_UNIT_PRICES_SQL = """
WITH measures AS (
  SELECT l_orderkey, l_linenumber,
         CASE WHEN isfinite(l_extendedprice) THEN TRY_CAST(l_extendedprice AS DECIMAL(38, 6)) END AS price,
         CASE WHEN isfinite(l_quantity) THEN TRY_CAST(l_quantity AS DECIMAL(38, 6)) END AS quantity
  FROM lineitem
),
scaled AS (
  SELECT l_orderkey, l_linenumber,
         CASE WHEN abs(price) < 1000000000000 THEN CAST(price * 1000000 AS HUGEINT) END AS a_units,
         CASE WHEN abs(quantity) < 1000000000000 THEN CAST(quantity * 1000000 AS HUGEINT) END AS b_units,
         CAST('100000000000000000000' AS HUGEINT) AS e20
  FROM measures
),
quotients AS (
  SELECT *,
         CASE WHEN b_units <> 0 THEN
           (abs(a_units) * e20) // abs(b_units)
             + CASE WHEN 2 * ((abs(a_units) * e20) % abs(b_units)) >= abs(b_units) THEN 1 ELSE 0 END
         END AS q20
  FROM scaled
)
SELECT l_orderkey, l_linenumber,
       CAST(CASE WHEN sign(a_units) * sign(b_units) < 0 AND q20 > 0 THEN '-' ELSE '' END
            || CAST(q20 // e20 AS VARCHAR) || '.' || lpad(CAST(q20 % e20 AS VARCHAR), 20, '0')
            AS DECIMAL(38, 20)) AS unit_price
FROM quotients
"""


def unit_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Extended price divided by quantity, rounded half away from zero at 20 places."""
    rows = with_result(
        _lineitem(spark, tables), "l_extendedprice", "l_quantity", DIVIDE, "unit_price", on_error="null"
    )
    return rows.select("l_orderkey", "l_linenumber", "unit_price")


def _ratio_six(df: DataFrame) -> DataFrame:
    return with_quotient_match(df, "l_quantity", "l_linenumber", 6, name="_match").filter("_match")


# The same rows in plain SQL (DuckDB dialect), used as an independent check.
LINEITEM_RATIO_SIX_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity
FROM lineitem
WHERE l_linenumber IS NOT NULL
  AND l_linenumber <> 0
  AND isfinite(l_quantity)
  AND abs(l_quantity) < 1e12
  AND CAST(l_quantity AS DECIMAL(18, 6)) = 6 * CAST(l_linenumber AS DECIMAL(18, 6))
"""


def ratio_six(spark: SparkSession, tables: str) -> DataFrame:
    """Line items whose rounded quantity is exactly 6 times the line number."""
    return _ratio_six(_lineitem(spark, tables)).select("l_orderkey", "l_linenumber", "l_quantity")


def ratio_notices(spark: SparkSession, tables: str) -> DataFrame:
    """One notice per line item whose quantity to line-number ratio is 6."""
    return quotient_notices(
        _lineitem(spark, tables), "l_quantity", "l_linenumber", ["l_orderkey", "l_linenumber"], 6
    )


def ratio_integers(spark: SparkSession, tables: str) -> DataFrame:
    """Quantity per line number, rounded to whole units with ties away from zero."""
    rows = with_result(_lineitem(spark, tables), "l_quantity", "l_linenumber", DIVIDE, "_q", on_error="null")
    q = F.col("_q")
    return rows.select("l_orderkey", "l_linenumber", to_whole(q).alias("whole"), is_tie(q).alias("tie"))


# Rejected rows of price / discount in plain SQL (DuckDB dialect), an independent check.
LINEITEM_DISCOUNT_QUARANTINE_SQL = """
WITH measures AS (
  SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount,
         CASE WHEN isfinite(l_extendedprice) THEN TRY_CAST(l_extendedprice AS DECIMAL(38, 6)) END AS price,
         CASE WHEN isfinite(l_discount) THEN TRY_CAST(l_discount AS DECIMAL(38, 6)) END AS discount
  FROM lineitem
),
statuses AS (
  SELECT l_orderkey, l_linenumber,
         CASE WHEN (l_extendedprice IS NOT NULL AND NOT coalesce(abs(price) < 1000000000000, false))
                OR (l_discount IS NOT NULL AND NOT coalesce(abs(discount) < 1000000000000, false))
              THEN 'bad_operand'
              WHEN l_extendedprice IS NULL OR l_discount IS NULL THEN 'null_input'
              WHEN discount = 0 THEN 'zero_divisor'
              ELSE 'ok' END AS status
  FROM measures
)
SELECT l_orderkey, l_linenumber, status FROM statuses
WHERE status IN ('bad_operand', 'zero_divisor')
"""


def discount_quarantine_split(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Split price / discount into (accepted with quotient, rejected with status).

    Every row lands in exactly one side; nothing raises.
    """
    rows = _lineitem(spark, tables).select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount"
    )
    accepted, rejected = quarantine(rows, "l_extendedprice", "l_discount", DIVIDE)
    return (
        accepted.select("l_orderkey", "l_linenumber", "status", "quotient"),
        rejected.select("l_orderkey", "l_linenumber", "status"),
    )


def discount_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected line items of price / discount, with their status."""
    return discount_quarantine_split(spark, tables)[1]


# One SQL statement calling the published functions over every line item.  The
# inner query hands over only measures the functions accept (finite, below
# 10^12 after rounding); others become null, as does a quantity rounding to 0.
SQL_FUNCTIONS_QUERY = """
SELECT l_orderkey,
       l_linenumber,
       dec_multiply(price, discount) AS amount,
       dec_divide(IF(try_cast(quantity AS DECIMAL(38, 6)) <> 0, price, NULL),
                  IF(try_cast(quantity AS DECIMAL(38, 6)) <> 0, quantity, NULL)) AS unit_price
FROM (
  SELECT l_orderkey,
         l_linenumber,
         CASE WHEN abs(try_cast(l_extendedprice AS DECIMAL(38, 6))) < CAST(1000000000000 AS DECIMAL(38, 6))
              THEN l_extendedprice END AS price,
         CASE WHEN abs(try_cast(l_discount AS DECIMAL(38, 6))) < CAST(1000000000000 AS DECIMAL(38, 6))
              THEN l_discount END AS discount,
         CASE WHEN abs(try_cast(l_quantity AS DECIMAL(38, 6))) < CAST(1000000000000 AS DECIMAL(38, 6))
              THEN l_quantity END AS quantity
  FROM lineitem_calls
)
"""


# Both published functions over every line item in plain SQL (DuckDB dialect),
# an independent check; the quotient as in the unit-price statement.
LINEITEM_SQL_FUNCTIONS_SQL = """
WITH measures AS (
  SELECT l_orderkey, l_linenumber,
         CASE WHEN isfinite(l_extendedprice) THEN TRY_CAST(l_extendedprice AS DECIMAL(38, 6)) END AS price,
         CASE WHEN isfinite(l_discount) THEN TRY_CAST(l_discount AS DECIMAL(38, 6)) END AS discount,
         CASE WHEN isfinite(l_quantity) THEN TRY_CAST(l_quantity AS DECIMAL(38, 6)) END AS quantity
  FROM lineitem
),
scaled AS (
  SELECT l_orderkey, l_linenumber,
         CASE WHEN abs(price) < 1000000000000 AND abs(discount) < 1000000000000
              THEN CAST(price AS DECIMAL(18, 6)) * CAST(discount AS DECIMAL(19, 6)) END AS amount,
         CASE WHEN abs(price) < 1000000000000 THEN CAST(price * 1000000 AS HUGEINT) END AS a_units,
         CASE WHEN abs(quantity) < 1000000000000 THEN CAST(quantity * 1000000 AS HUGEINT) END AS b_units,
         CAST('100000000000000000000' AS HUGEINT) AS e20
  FROM measures
),
quotients AS (
  SELECT *,
         CASE WHEN b_units <> 0 THEN
           (abs(a_units) * e20) // abs(b_units)
             + CASE WHEN 2 * ((abs(a_units) * e20) % abs(b_units)) >= abs(b_units) THEN 1 ELSE 0 END
         END AS q20
  FROM scaled
)
SELECT l_orderkey, l_linenumber, amount,
       CAST(CASE WHEN sign(a_units) * sign(b_units) < 0 AND q20 > 0 THEN '-' ELSE '' END
            || CAST(q20 // e20 AS VARCHAR) || '.' || lpad(CAST(q20 % e20 AS VARCHAR), 20, '0')
            AS DECIMAL(38, 20)) AS unit_price
FROM quotients
"""


def sql_functions(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``dec_multiply`` / ``dec_divide`` and call them from SQL over lineitem."""
    register_sql(spark)
    _lineitem(spark, tables).createOrReplaceTempView("lineitem_calls")
    return spark.sql(SQL_FUNCTIONS_QUERY)


# Quantity per line number (and per earlier line number) rounded at 20 places
# with integer arithmetic on values scaled by 10^6, in plain SQL (DuckDB
# dialect): the shared first step of the independent checks below.
LINE_RATIOS_SQL = """
WITH measures AS (
  SELECT l_orderkey, l_linenumber, l_returnflag, l_linestatus,
         CASE WHEN isfinite(l_quantity) THEN TRY_CAST(l_quantity AS DECIMAL(38, 6)) END AS quantity
  FROM lineitem
),
scaled AS (
  SELECT *,
         CASE WHEN abs(quantity) < 1000000000000 THEN CAST(quantity * 1000000 AS HUGEINT) END AS a_units,
         CAST(l_linenumber AS HUGEINT) * 1000000 AS line_units,
         (CAST(l_linenumber AS HUGEINT) - 1) * 1000000 AS earlier_units,
         CAST('100000000000000000000' AS HUGEINT) AS e20
  FROM measures
),
quotients AS (
  SELECT *,
         CASE WHEN line_units <> 0 THEN
           (abs(a_units) * e20) // abs(line_units)
             + CASE WHEN 2 * ((abs(a_units) * e20) % abs(line_units)) >= abs(line_units) THEN 1 ELSE 0 END
         END AS q20,
         sign(a_units) * sign(line_units) AS q_sign,
         CASE WHEN earlier_units <> 0 THEN
           (abs(a_units) * e20) // abs(earlier_units)
             + CASE WHEN 2 * ((abs(a_units) * e20) % abs(earlier_units)) >= abs(earlier_units) THEN 1 ELSE 0 END
         END AS r20,
         sign(a_units) * sign(earlier_units) AS r_sign
  FROM scaled
),
reconciled AS (
  SELECT l_orderkey, l_linenumber, l_returnflag, l_linestatus, earlier_units,
         CAST(r_sign * (r20 // e20 + CASE WHEN 2 * (r20 % e20) >= e20 THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) AS actual,
         CAST(CASE WHEN r_sign >= 0 THEN r20 // e20
                   ELSE -(r20 // e20 + CASE WHEN r20 % e20 > 0 THEN 1 ELSE 0 END) END AS DECIMAL(38, 0)) AS expected
  FROM quotients
),
verdicts AS (
  SELECT *,
         CASE WHEN earlier_units = 0 THEN 'errored'
              WHEN actual IS NOT DISTINCT FROM expected THEN 'passed'
              ELSE 'failed' END AS verdict
  FROM reconciled
)
"""

# Whole quantity per line number and ties, in plain SQL (DuckDB dialect).
LINEITEM_RATIO_INTEGERS_SQL = LINE_RATIOS_SQL + """
SELECT l_orderkey, l_linenumber,
       CAST(q_sign * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) AS whole,
       CASE WHEN q20 IS NOT NULL THEN q20 % e20 = e20 // 2 END AS tie
FROM quotients
"""

# The rounding reconciliation in plain SQL (DuckDB dialect).
LINEITEM_ROUNDING_RECONCILE_SQL = LINE_RATIOS_SQL + """
SELECT l_orderkey, l_linenumber, l_returnflag, l_linestatus, actual, expected, verdict,
       CASE WHEN verdict = 'errored' THEN 'zero_divisor'
            WHEN verdict = 'failed'
              THEN coalesce(CAST(actual AS VARCHAR), 'NULL') || ' <> ' || coalesce(CAST(expected AS VARCHAR), 'NULL')
       END AS detail
FROM verdicts
"""

# Its verdict counts with subtotals in plain SQL (DuckDB dialect).
LINEITEM_ROUNDING_ROLLUP_SQL = LINE_RATIOS_SQL + """
SELECT l_returnflag, l_linestatus,
       CAST(GROUPING(l_returnflag, l_linestatus) AS BIGINT) AS level_id,
       count(*) AS checks,
       CAST(count(*) FILTER (WHERE verdict = 'passed') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE verdict = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE verdict = 'errored') AS BIGINT) AS errored
FROM verdicts
GROUP BY ROLLUP (l_returnflag, l_linestatus)
"""


def rounding_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Rounded against floored quantity per earlier line number, with verdicts."""
    lines = _lineitem(spark, tables).withColumn("_divisor", F.col("l_linenumber") - 1)
    parsed, ops = with_operands(lines, {"_quantity": "l_quantity", "_d": "_divisor"})
    divisor = ops["_d"]
    q = F.col("_q")
    rows = parsed.withColumn("_q", divide(F.col("_quantity"), divisor.value)).select(
        "l_orderkey",
        "l_linenumber",
        "l_returnflag",
        "l_linestatus",
        to_whole(q).alias("actual"),
        F.floor(q).cast("decimal(38,0)").alias("expected"),
        F.when(divisor.value == 0, F.lit(ZERO_DIVISOR)).alias("status"),
    )
    return reconcile(rows, status="status", error_statuses=ERROR_STATUSES).drop("status")


def rounding_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict counts of the rounding reconciliation per flag and status, with subtotals."""
    return summarize(rounding_reconcile(spark, tables), ["l_returnflag", "l_linestatus"])


def verdicts_xml(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the rounding verdicts as xUnit XML to a fresh folder and read them back.

    Returns name ('<l_orderkey>.<l_linenumber>'), classname
    ('<l_returnflag>.<l_linestatus>'), outcome and detail, one row per line item.
    """
    from decimal_analytics.session import fresh_dir
    from decimal_analytics.sources.xunit import read_verdicts, write_verdicts

    out = out_dir or fresh_dir(spark, "lineitem_xunit")
    verdicts = rounding_reconcile(spark, tables).select(
        F.concat_ws(".", F.col("l_orderkey").cast("string"), F.col("l_linenumber").cast("string")).alias("name"),
        F.concat_ws(".", "l_returnflag", "l_linestatus").alias("classname"),
        "verdict",
        "detail",
    )
    write_verdicts(verdicts, out)
    return read_verdicts(spark, out)
