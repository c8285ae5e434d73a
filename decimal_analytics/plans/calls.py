"""Arithmetic jobs over delivered check calls: products, quotients, flags, notices.

Row-level jobs are one scan and one generated projection.  Jobs that report
per distinct call first reduce to one row per ``call_id`` (a hash aggregate
with map-side combining); jobs that report per check then aggregate by
``test_id`` with partial aggregation, so the check holding a tenth of all rows
is pre-summed on every mapper instead of landing on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from decimal_analytics.functions import (
    BAD_OPERAND,
    BAD_OPERATION,
    DIVIDE,
    MULTIPLY,
    OK,
    ZERO_DIVISOR,
    divide,
    is_tie,
    normalized_op,
    notice_text,
    operation_status,
    per_operation,
    quotient_equals,
    to_whole,
    trim_space,
)
from decimal_analytics.functions.operands import NUMERIC_TEXT, operand_from_wide, settled
from decimal_analytics.plans.call_sql import CALL_OPERANDS_SQL, CALL_VERDICTS_SQL
from decimal_analytics.operators.aggregates import exact_sum
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.operators.calls import (
    is_operation,
    one_row_per_call,
    per_call_results,
    product_column,
    quotient_column,
    with_call_status,
)
from decimal_analytics.functions.text import utc_day
from decimal_analytics.sources import read_table

QUARANTINE_STATUSES = (BAD_OPERATION, BAD_OPERAND, ZERO_DIVISOR)


def _calls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "check_calls")


def multiply_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Exact product of every multiplication row; bad operands give null, never an error."""
    rows = with_call_status(_calls(spark, tables).filter(is_operation(MULTIPLY)))
    return rows.select("call_id", "status", product_column().alias("product"))


# Quotients of every division row in plain SQL (DuckDB dialect), an independent
# check: rounded at 20 places with integer arithmetic on operands scaled by
# 10^6, then written out as a decimal(38, 20).
DIVIDE_CALLS_SQL = CALL_OPERANDS_SQL + """,
scaled AS (
  SELECT *,
         CAST(CAST(a AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS a_units,
         CAST(CAST(b AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS b_units,
         CAST('100000000000000000000' AS HUGEINT) AS e20
  FROM statuses WHERE operation = 'divide'
),
quotients AS (
  SELECT *,
         CASE WHEN status = 'ok' THEN
           (abs(a_units) * e20) // abs(b_units)
             + CASE WHEN 2 * ((abs(a_units) * e20) % abs(b_units)) >= abs(b_units) THEN 1 ELSE 0 END
         END AS q20
  FROM scaled
)
SELECT call_id, status,
       CAST(CASE WHEN sign(a_units) * sign(b_units) < 0 AND q20 > 0 THEN '-' ELSE '' END
            || CAST(q20 // e20 AS VARCHAR) || '.' || lpad(CAST(q20 % e20 AS VARCHAR), 20, '0')
            AS DECIMAL(38, 20)) AS quotient
FROM quotients
"""


def divide_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Quotient at 20 places of every division row; bad rows give null with a status."""
    rows = with_call_status(_calls(spark, tables).filter(is_operation(DIVIDE)))
    return rows.select("call_id", "status", quotient_column().alias("quotient"))


def strict_quotients(rows: DataFrame) -> DataFrame:
    """Quotients in strict mode: the first bad operand or zero divisor stops the job.

    The check sits in a filter so that it runs however the result is used (a
    projection that nobody reads would be pruned).  The error names the status.
    """
    failing = F.col("status").isin(BAD_OPERAND, ZERO_DIVISOR)
    guarded = rows.filter(
        F.when(
            failing,
            F.raise_error(
                F.concat(
                    F.lit("divide stopped: "),
                    F.col("status"),
                    F.lit(" in call "),
                    F.col("call_id").cast("string"),
                )
            ),
        ).otherwise(F.lit(True))
    )
    return guarded.select("call_id", quotient_column().alias("quotient"))


def divide_raise_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Strict division of every division row; fails on bad operands or zero divisors."""
    rows = with_call_status(_calls(spark, tables).filter(is_operation(DIVIDE)))
    return strict_quotients(rows)


def _division_flags(spark: SparkSession, tables: str) -> DataFrame:
    rows = with_call_status(_calls(spark, tables).filter(is_operation(DIVIDE)))
    return rows.withColumn(
        "match", (F.col("status") == OK) & quotient_equals(F.col("a"), F.col("b"), 6)
    )


def quotient_six_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Every division row, flagged when its exact quotient is 6 (never null)."""
    return _division_flags(spark, tables).select("call_id", "match")


def quotient_notices(
    spark: SparkSession, tables: str, value: Decimal | int | str = 6
) -> DataFrame:
    """One notice per division row (repeats kept) whose exact quotient equals ``value``."""
    rows = with_call_status(_calls(spark, tables).filter(is_operation(DIVIDE)))
    hits = rows.filter((F.col("status") == OK) & quotient_equals(F.col("a"), F.col("b"), value))
    return hits.select(
        "call_id",
        "run_id",
        "test_id",
        quotient_column().alias("quotient"),
        F.lit(notice_text(value)).alias("message"),
    )


def _division_hit(value) -> Column:
    """A division row with a usable quotient exactly equal to ``value`` (never null)."""
    ok_division = (F.col("operation") == DIVIDE) & (F.col("status") == OK)
    return F.coalesce(ok_division, F.lit(False)) & quotient_equals(F.col("a"), F.col("b"), value)


def _division_quotient() -> Column:
    return F.when(F.col("operation") == DIVIDE, quotient_column())


def divide_and_notify_outputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(quotients of every division row, one notice per distinct call equal to 6)."""
    calls = _calls(spark, tables)
    rows = with_call_status(calls.filter(is_operation(DIVIDE)))
    quotients = rows.select("call_id", "run_id", "status", quotient_column().alias("quotient"))
    per_call = per_call_results(
        calls, {"run_id": F.col("run_id"), "hit": _division_hit(6), "quotient": _division_quotient()}
    )
    notices = per_call.filter(F.col("hit")).select(
        "call_id",
        "run_id",
        "quotient",
        F.lit(notice_text(6)).alias("message"),
    )
    return quotients, notices


# Notices of distinct division calls whose quotient is exactly 6, and the
# status of every row as ingestion judges it, in plain SQL (DuckDB dialect).
DIVIDE_AND_NOTIFY_SQL = CALL_OPERANDS_SQL + """
SELECT call_id, run_id, CAST(6 AS DECIMAL(38, 20)) AS quotient, 'quotient equals 6' AS message
FROM latest WHERE operation = 'divide' AND status = 'ok' AND a = 6 * b
"""

CALL_QUARANTINE_SQL = CALL_OPERANDS_SQL + """
SELECT call_id, status,
       CASE WHEN status IN ('bad_operation', 'bad_operand', 'zero_divisor') THEN 'quarantine'
            ELSE 'accepted' END AS sink
FROM statuses
"""


def divide_and_notify(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the quotient table, append new notices to the notice table; return all notices.

    A call that has its notice already gets no second one, so the job can be
    run again on the same folder.
    """
    from decimal_analytics.session import fresh_dir
    from decimal_analytics.streaming.upsert import BatchFolders

    out = out_dir or fresh_dir(spark, "divide_and_notify")
    quotients, notices = divide_and_notify_outputs(spark, tables)
    quotients.write.mode("overwrite").parquet(f"{out}/quotients")
    table = BatchFolders(f"{out}/notices")
    if table.exists(spark):
        notices = notices.join(table.read_all(spark).select("call_id"), "call_id", "left_anti")
    notices.write.mode("append").parquet(table.path)
    return table.read_all(spark)


# Targets of the multi-value notice job, and their type.
DEFAULT_TARGETS = (Decimal("0.5"), Decimal("2"), Decimal("6"))
TARGET_TYPE = DecimalType(18, 6)


def multi_target_notices(
    spark: SparkSession, tables: str, targets=DEFAULT_TARGETS
) -> DataFrame:
    """One notice per (distinct division call, target) whose exact quotient equals the target.

    The targets are a short literal list, expanded per row with ``explode``
    (no join), and each comparison is ``a == target * b`` in exact decimals.
    """
    ok_division = F.coalesce((F.col("operation") == DIVIDE) & (F.col("status") == OK), F.lit(False))
    per_call = per_call_results(
        _calls(spark, tables), {"valid": ok_division, "a": F.col("a"), "b": F.col("b")}
    )
    rows = per_call.filter(F.col("valid"))
    target_list = F.array(*[F.lit(Decimal(str(t))).cast(TARGET_TYPE) for t in targets])
    expanded = rows.select("call_id", "a", "b", F.explode(target_list).alias("target"))
    hits = expanded.filter(F.col("a") == F.col("target") * F.col("b"))
    plain = F.regexp_replace(
        F.regexp_replace(F.col("target").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return hits.select("call_id", "target", F.concat(F.lit("quotient equals "), plain).alias("message"))


# Whole-number results and ties in plain SQL (DuckDB dialect), an independent
# check built on the integer-arithmetic quotients of the verdict statement.
INTEGER_RESULTS_SQL = CALL_VERDICTS_SQL + """
SELECT s.call_id, s.operation AS op, r.actual AS whole,
       CASE WHEN s.operation = 'multiply' THEN abs(s.a * s.b) % 1 = 0.5
            ELSE q.q20 % s.e20 = s.e20 // 2 END AS tie
FROM scaled s
JOIN results r ON s.call_id = r.call_id
LEFT JOIN quotients q ON s.call_id = q.call_id
WHERE s.status = 'ok'
"""


def integer_results(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-number result and tie flag of every computable call."""
    ok = F.coalesce(F.col("status") == OK, F.lit(False))
    per_call = per_call_results(
        _calls(spark, tables),
        {
            "ok": ok,
            "is_divide": F.col("operation") == DIVIDE,
            "whole": per_operation(F.col("operation"), F.col("a"), F.col("b"), to_whole),
            "tie": per_operation(F.col("operation"), F.col("a"), F.col("b"), is_tie),
        },
    )
    return per_call.filter(F.col("ok")).select(
        "call_id",
        F.when(F.col("is_divide"), F.lit(DIVIDE)).otherwise(F.lit(MULTIPLY)).alias("op"),
        "whole",
        "tie",
    )


def exact_product_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per check: valid multiplication calls and the exact sum of their products."""
    valid = F.coalesce((F.col("operation") == MULTIPLY) & (F.col("status") == OK), F.lit(False))
    per_call = per_call_results(
        _calls(spark, tables),
        {"test_id": F.col("test_id"), "valid": valid, "product": product_column()},
    )
    return per_call.filter(F.col("valid")).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("calls"),
        exact_sum(F.col("product")).alias("total"),
    )


def zero_divisor_by_test(spark: SparkSession, tables: str) -> DataFrame:
    """Per check: division calls, those whose divisor rounds to zero, and their share."""
    per_call = per_call_results(
        _calls(spark, tables),
        {
            "test_id": F.col("test_id"),
            "is_divide": F.coalesce(F.col("operation") == DIVIDE, F.lit(False)),
            "status_code": status_code(F.col("status")),
        },
    )
    rows = per_call.filter(F.col("is_divide")).withColumn(
        "status", status_from_code(F.col("status_code"))
    )
    return (
        rows.groupBy("test_id")
        .agg(
            F.count(F.lit(1)).alias("divisions"),
            F.count_if(F.col("status") == ZERO_DIVISOR).alias("zero_divisors"),
        )
        .withColumn("share", F.col("zero_divisors") / F.col("divisions"))
    )


def _with_operand_texts(calls: DataFrame) -> DataFrame:
    """Trimmed operand text and its number test, each computed once per row."""
    trimmed = calls.select(
        "*",
        normalized_op(F.col("op")).alias("operation"),
        trim_space(F.col("a_raw")).alias("_a_text"),
        trim_space(F.col("b_raw")).alias("_b_text"),
    )
    return trimmed.select(
        "*",
        F.coalesce(F.col("_a_text").rlike(NUMERIC_TEXT), F.lit(False)).alias("_a_num"),
        F.coalesce(F.col("_b_text").rlike(NUMERIC_TEXT), F.lit(False)).alias("_b_num"),
    )


def _with_wide_operands(texts: DataFrame, places, wanted=None) -> DataFrame:
    """Each operand read once per number of places (or only at those ``wanted``), before anything uses it."""

    def applies(p, text):
        return text if wanted is None else F.when(wanted == p, text)

    plain = texts.select("*", *[F.when(F.col(f"_{n}_num"), settled(F.col(f"_{n}_text"))).alias(f"_{n}_plain") for n in "ab"])
    wide = [
        applies(p, F.col(f"_{n}_plain")).try_cast(DecimalType(38, p)).alias(f"_{n}_wide_{p}") for n in "ab" for p in places
    ]
    return plain.select("*", *wide)


def _whole_at(places: int):
    """Status and whole-number result at ``places``, over :func:`_with_wide_operands` columns."""
    operation = F.col("operation")
    a, b = (
        operand_from_wide(F.col(f"_{n}_wide_{places}"), F.col(f"{n}_raw").isNotNull(), places) for n in "ab"
    )
    status = operation_status(operation, a, b, check_operation=False)
    whole = F.when(status == OK, per_operation(operation, a.value, b.value, to_whole))
    return status, whole


# Operand places a run may ask for; a run without a setting uses the default.
RUN_PLACES = (2, 4, 6, 8)


def _results_at_places(calls: DataFrame, places) -> DataFrame:
    """Per call: whether it is a multiplication or division, and its status and
    whole-number result at each number of places (fixed-width, so the per-call
    reduction is a hash aggregate)."""
    texts = _with_wide_operands(_with_operand_texts(calls), places)
    columns = {"run_id": F.col("run_id"), "arith": F.coalesce(F.col("operation").isin(MULTIPLY, DIVIDE), F.lit(False))}
    for p in places:
        s_p, w_p = _whole_at(p)
        columns[f"status_{p}"] = status_code(s_p)
        columns[f"whole_{p}"] = w_p
    computed = texts.select("call_id", "attempt", *[c.alias(n) for n, c in columns.items()])
    return one_row_per_call(computed, list(columns)).filter(F.col("arith"))


# Whole-number results at each run's operand places in plain SQL (DuckDB
# dialect), an independent check with integer-arithmetic quotients.
PER_RUN_SCALE_RESULTS_SQL = CALL_OPERANDS_SQL + """,
placed AS (
  SELECT l.call_id, l.operation, l.a_raw, l.b_raw, l.a_text, l.b_text,
         CAST(coalesce(r.decimal_places, 6) AS INTEGER) AS places
  FROM latest l LEFT JOIN check_runs r ON l.run_id = r.run_id
  WHERE l.operation IN ('multiply', 'divide')
),
at_2 AS (
  SELECT call_id, operation, a_raw, b_raw,
         CASE WHEN abs(a_wide) < 10000000000000000 THEN CAST(a_wide AS DECIMAL(38, 2)) END AS a,
         CASE WHEN abs(b_wide) < 10000000000000000 THEN CAST(b_wide AS DECIMAL(38, 2)) END AS b
  FROM (SELECT call_id, operation, a_raw, b_raw,
               CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(a_text AS DECIMAL(38, 2)) END AS a_wide,
               CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(b_text AS DECIMAL(38, 2)) END AS b_wide
        FROM placed)
),
judged_2 AS (
  SELECT call_id,
         CASE WHEN (a_raw IS NOT NULL AND a IS NULL) OR (b_raw IS NOT NULL AND b IS NULL) THEN 'bad_operand'
              WHEN a_raw IS NULL OR b_raw IS NULL THEN 'null_input'
              WHEN operation = 'divide' AND b = 0 THEN 'zero_divisor'
              ELSE 'ok' END AS status,
         a, b, operation,
         CAST(a * 100 AS HUGEINT) AS a_units,
         CAST(b * 100 AS HUGEINT) AS b_units
  FROM at_2
),
whole_2 AS (
  SELECT call_id, status,
         CASE WHEN status <> 'ok' THEN NULL
              WHEN operation = 'multiply' THEN CAST(round(a * b, 0) AS DECIMAL(38, 0))
              ELSE CAST(sign(a_units) * sign(b_units)
                        * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END) AS DECIMAL(38, 0))
         END AS whole
  FROM (SELECT *, CAST('100000000000000000000' AS HUGEINT) AS e20,
               CASE WHEN status = 'ok' AND operation = 'divide' THEN
                 (abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) // abs(b_units)
                   + CASE WHEN 2 * ((abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) % abs(b_units))
                               >= abs(b_units) THEN 1 ELSE 0 END
               END AS q20
        FROM judged_2)
),
at_4 AS (
  SELECT call_id, operation, a_raw, b_raw,
         CASE WHEN abs(a_wide) < 100000000000000 THEN CAST(a_wide AS DECIMAL(38, 4)) END AS a,
         CASE WHEN abs(b_wide) < 100000000000000 THEN CAST(b_wide AS DECIMAL(38, 4)) END AS b
  FROM (SELECT call_id, operation, a_raw, b_raw,
               CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(a_text AS DECIMAL(38, 4)) END AS a_wide,
               CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(b_text AS DECIMAL(38, 4)) END AS b_wide
        FROM placed)
),
judged_4 AS (
  SELECT call_id,
         CASE WHEN (a_raw IS NOT NULL AND a IS NULL) OR (b_raw IS NOT NULL AND b IS NULL) THEN 'bad_operand'
              WHEN a_raw IS NULL OR b_raw IS NULL THEN 'null_input'
              WHEN operation = 'divide' AND b = 0 THEN 'zero_divisor'
              ELSE 'ok' END AS status,
         a, b, operation,
         CAST(a * 10000 AS HUGEINT) AS a_units,
         CAST(b * 10000 AS HUGEINT) AS b_units
  FROM at_4
),
whole_4 AS (
  SELECT call_id, status,
         CASE WHEN status <> 'ok' THEN NULL
              WHEN operation = 'multiply' THEN CAST(round(a * b, 0) AS DECIMAL(38, 0))
              ELSE CAST(sign(a_units) * sign(b_units)
                        * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END) AS DECIMAL(38, 0))
         END AS whole
  FROM (SELECT *, CAST('100000000000000000000' AS HUGEINT) AS e20,
               CASE WHEN status = 'ok' AND operation = 'divide' THEN
                 (abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) // abs(b_units)
                   + CASE WHEN 2 * ((abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) % abs(b_units))
                               >= abs(b_units) THEN 1 ELSE 0 END
               END AS q20
        FROM judged_4)
),
at_6 AS (
  SELECT call_id, operation, a_raw, b_raw,
         CASE WHEN abs(a_wide) < 1000000000000 THEN CAST(a_wide AS DECIMAL(38, 6)) END AS a,
         CASE WHEN abs(b_wide) < 1000000000000 THEN CAST(b_wide AS DECIMAL(38, 6)) END AS b
  FROM (SELECT call_id, operation, a_raw, b_raw,
               CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(a_text AS DECIMAL(38, 6)) END AS a_wide,
               CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(b_text AS DECIMAL(38, 6)) END AS b_wide
        FROM placed)
),
judged_6 AS (
  SELECT call_id,
         CASE WHEN (a_raw IS NOT NULL AND a IS NULL) OR (b_raw IS NOT NULL AND b IS NULL) THEN 'bad_operand'
              WHEN a_raw IS NULL OR b_raw IS NULL THEN 'null_input'
              WHEN operation = 'divide' AND b = 0 THEN 'zero_divisor'
              ELSE 'ok' END AS status,
         a, b, operation,
         CAST(a * 1000000 AS HUGEINT) AS a_units,
         CAST(b * 1000000 AS HUGEINT) AS b_units
  FROM at_6
),
whole_6 AS (
  SELECT call_id, status,
         CASE WHEN status <> 'ok' THEN NULL
              WHEN operation = 'multiply' THEN CAST(round(a * b, 0) AS DECIMAL(38, 0))
              ELSE CAST(sign(a_units) * sign(b_units)
                        * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END) AS DECIMAL(38, 0))
         END AS whole
  FROM (SELECT *, CAST('100000000000000000000' AS HUGEINT) AS e20,
               CASE WHEN status = 'ok' AND operation = 'divide' THEN
                 (abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) // abs(b_units)
                   + CASE WHEN 2 * ((abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) % abs(b_units))
                               >= abs(b_units) THEN 1 ELSE 0 END
               END AS q20
        FROM judged_6)
),
at_8 AS (
  SELECT call_id, operation, a_raw, b_raw,
         CASE WHEN abs(a_wide) < 10000000000 THEN CAST(a_wide AS DECIMAL(38, 8)) END AS a,
         CASE WHEN abs(b_wide) < 10000000000 THEN CAST(b_wide AS DECIMAL(38, 8)) END AS b
  FROM (SELECT call_id, operation, a_raw, b_raw,
               CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(a_text AS DECIMAL(38, 8)) END AS a_wide,
               CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(b_text AS DECIMAL(38, 8)) END AS b_wide
        FROM placed)
),
judged_8 AS (
  SELECT call_id,
         CASE WHEN (a_raw IS NOT NULL AND a IS NULL) OR (b_raw IS NOT NULL AND b IS NULL) THEN 'bad_operand'
              WHEN a_raw IS NULL OR b_raw IS NULL THEN 'null_input'
              WHEN operation = 'divide' AND b = 0 THEN 'zero_divisor'
              ELSE 'ok' END AS status,
         a, b, operation,
         CAST(a * 100000000 AS HUGEINT) AS a_units,
         CAST(b * 100000000 AS HUGEINT) AS b_units
  FROM at_8
),
whole_8 AS (
  SELECT call_id, status,
         CASE WHEN status <> 'ok' THEN NULL
              WHEN operation = 'multiply' THEN CAST(round(a * b, 0) AS DECIMAL(38, 0))
              ELSE CAST(sign(a_units) * sign(b_units)
                        * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END) AS DECIMAL(38, 0))
         END AS whole
  FROM (SELECT *, CAST('100000000000000000000' AS HUGEINT) AS e20,
               CASE WHEN status = 'ok' AND operation = 'divide' THEN
                 (abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) // abs(b_units)
                   + CASE WHEN 2 * ((abs(a_units) * CAST('100000000000000000000' AS HUGEINT)) % abs(b_units))
                               >= abs(b_units) THEN 1 ELSE 0 END
               END AS q20
        FROM judged_8)
)
SELECT p.call_id, p.places,
       CASE p.places WHEN 2 THEN w2.status WHEN 4 THEN w4.status WHEN 6 THEN w6.status WHEN 8 THEN w8.status END AS status,
       CASE p.places WHEN 2 THEN w2.whole WHEN 4 THEN w4.whole WHEN 6 THEN w6.whole WHEN 8 THEN w8.whole END AS whole
FROM placed p
JOIN whole_2 w2 ON p.call_id = w2.call_id
JOIN whole_4 w4 ON p.call_id = w4.call_id
JOIN whole_6 w6 ON p.call_id = w6.call_id
JOIN whole_8 w8 ON p.call_id = w8.call_id
"""


def per_run_scale_results(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-number result of every call with operands kept to its run's places.

    The run table is joined to every delivered row first (broadcast after a
    size check, so no shuffle; beyond the bound a shuffle join with adaptive
    skew handling).  Each row is then computed once, at its run's places (a
    ``CASE`` evaluates only the matching branch), and only the fixed-width
    results are reduced to the call's latest delivery.  A run that asks for
    other places than 2, 4, 6 or 8 stops the job.
    """
    runs = read_table(spark, tables, "check_runs").select("run_id", "decimal_places")
    rows = lookup_join(_calls(spark, tables), runs, "run_id").withColumn(
        "places", F.coalesce(F.col("decimal_places"), F.lit(6)).cast("int")
    )
    status = F.when(F.lit(False), F.lit(None).cast("tinyint"))
    whole = F.when(F.lit(False), F.lit(None).cast("decimal(38,0)"))
    for p in RUN_PLACES:
        s_p, w_p = _whole_at(p)
        status = status.when(F.col("places") == p, status_code(s_p))
        whole = whole.when(F.col("places") == p, w_p)
    unknown = F.concat(F.lit("no operand type for decimal places: "), F.col("places").cast("string"))
    status = status.otherwise(F.raise_error(unknown).cast("tinyint"))
    computed = _with_wide_operands(_with_operand_texts(rows), RUN_PLACES, F.col("places")).select(
        "call_id",
        "attempt",
        F.coalesce(F.col("operation").isin(MULTIPLY, DIVIDE), F.lit(False)).alias("arith"),
        "places",
        status.alias("status_code"),
        whole.alias("whole"),
    )
    per_call = one_row_per_call(computed, ("arith", "places", "status_code", "whole"))
    return per_call.filter(F.col("arith")).select(
        "call_id", "places", status_from_code(F.col("status_code")).alias("status"), "whole"
    )


# Calls whose whole-number result changes between 2 and 6 operand places, in
# plain SQL (DuckDB dialect), an independent check with integer-arithmetic
# quotients at each scale.
SCALE_SENSITIVE_CALLS_SQL = CALL_OPERANDS_SQL + """,
whole_2 AS (
  SELECT call_id, operation,
         CASE WHEN abs(a_wide) < 10000000000000000 AND abs(b_wide) < 10000000000000000 THEN CAST(a_wide AS DECIMAL(18, 2)) END AS a,
         CASE WHEN abs(a_wide) < 10000000000000000 AND abs(b_wide) < 10000000000000000 THEN CAST(b_wide AS DECIMAL(18, 2)) END AS b
  FROM (SELECT call_id, operation,
               CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(a_text AS DECIMAL(38, 2)) END AS a_wide,
               CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(b_text AS DECIMAL(38, 2)) END AS b_wide
        FROM latest)
),
result_2 AS (
  SELECT call_id,
         CASE WHEN a IS NULL OR b IS NULL THEN NULL
              WHEN operation = 'multiply'
                THEN CAST(round(CAST(a AS DECIMAL(38, 2)) * CAST(b AS DECIMAL(38, 2)), 0) AS DECIMAL(38, 0))
              WHEN b = 0 THEN NULL
              ELSE CAST(sign(a) * sign(b) * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END)
                        AS DECIMAL(38, 0)) END AS whole
  FROM (SELECT *,
               CAST('100000000000000000000' AS HUGEINT) AS e20,
               CASE WHEN b <> 0 THEN
                 (abs(CAST(CAST(a AS DECIMAL(38, 2)) * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT))
                   // abs(CAST(CAST(b AS DECIMAL(38, 2)) * 100 AS HUGEINT))
                 + CASE WHEN 2 * ((abs(CAST(CAST(a AS DECIMAL(38, 2)) * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT))
                                  % abs(CAST(CAST(b AS DECIMAL(38, 2)) * 100 AS HUGEINT)))
                             >= abs(CAST(CAST(b AS DECIMAL(38, 2)) * 100 AS HUGEINT)) THEN 1 ELSE 0 END
               END AS q20
        FROM whole_2)
),
whole_6 AS (
  SELECT call_id, operation,
         CASE WHEN abs(a_wide) < 1000000000000 AND abs(b_wide) < 1000000000000 THEN CAST(a_wide AS DECIMAL(18, 6)) END AS a,
         CASE WHEN abs(a_wide) < 1000000000000 AND abs(b_wide) < 1000000000000 THEN CAST(b_wide AS DECIMAL(18, 6)) END AS b
  FROM (SELECT call_id, operation,
               CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(a_text AS DECIMAL(38, 6)) END AS a_wide,
               CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(b_text AS DECIMAL(38, 6)) END AS b_wide
        FROM latest)
),
result_6 AS (
  SELECT call_id,
         CASE WHEN a IS NULL OR b IS NULL THEN NULL
              WHEN operation = 'multiply'
                THEN CAST(round(CAST(a AS DECIMAL(38, 6)) * CAST(b AS DECIMAL(38, 6)), 0) AS DECIMAL(38, 0))
              WHEN b = 0 THEN NULL
              ELSE CAST(sign(a) * sign(b) * (q20 // e20 + CASE WHEN 2 * (q20 % e20) >= e20 THEN 1 ELSE 0 END)
                        AS DECIMAL(38, 0)) END AS whole
  FROM (SELECT *,
               CAST('100000000000000000000' AS HUGEINT) AS e20,
               CASE WHEN b <> 0 THEN
                 (abs(CAST(CAST(a AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT))
                   // abs(CAST(CAST(b AS DECIMAL(38, 6)) * 1000000 AS HUGEINT))
                 + CASE WHEN 2 * ((abs(CAST(CAST(a AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT))
                                  % abs(CAST(CAST(b AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)))
                             >= abs(CAST(CAST(b AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)) THEN 1 ELSE 0 END
               END AS q20
        FROM whole_6)
)
SELECT l.call_id, r2.whole AS whole_2, r6.whole AS whole_6
FROM latest l
JOIN result_2 r2 ON l.call_id = r2.call_id
JOIN result_6 r6 ON l.call_id = r6.call_id
WHERE l.operation IN ('multiply', 'divide')
  AND r2.whole IS NOT NULL AND r6.whole IS NOT NULL AND r2.whole <> r6.whole
"""


def scale_sensitive_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Calls whose whole-number result differs between 2 and 6 operand places."""
    per_call = _results_at_places(_calls(spark, tables), (2, 6))
    ok = status_code(F.lit(OK))
    return per_call.filter(
        (F.col("status_2") == ok) & (F.col("status_6") == ok) & (F.col("whole_2") != F.col("whole_6"))
    ).select("call_id", "whole_2", "whole_6")


def ingest_status(calls: DataFrame) -> DataFrame:
    """Input rows unchanged plus ``status`` (bad_operation, bad_operand, null_input, zero_divisor, ok)."""
    rows = with_call_status(calls)
    return rows.select(*calls.columns, "status")


def ingest_split(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows), both with status; together they are the input."""
    rows = ingest_status(_calls(spark, tables))
    bad = F.col("status").isin(*QUARANTINE_STATUSES)
    return rows.filter(~bad), rows.filter(bad)


def ingest_calls(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load calls under the declared schema, write accepted and quarantined rows apart.

    Returns both outputs as written, one row per input row.
    """
    from decimal_analytics.session import fresh_dir

    out = out_dir or fresh_dir(spark, "ingest_calls")
    rows = ingest_status(_calls(spark, tables))
    bad = F.col("status").isin(*QUARANTINE_STATUSES)
    # One pass over the input writes both sides: the side is a partition column.
    rows.withColumn("sink", F.when(bad, "quarantine").otherwise("accepted")).write.mode(
        "overwrite"
    ).partitionBy("sink").parquet(out)
    written = spark.read.parquet(out)
    return written.select(*_calls(spark, tables).columns, "status")


# Format classes of operand text, tested in this order; the first that applies wins.
# Patterns end in \z: in Java regular expressions $ also matches before a
# final line break, which would count "32\n" as plain.
PLAIN_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
EXPONENT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"
DECIMAL_COMMA_TEXT = r"^[+-]?[0-9]+,[0-9]+\z"


def operand_format(text: Column) -> Column:
    """Format class of raw operand text (see the patterns above)."""
    trimmed = trim_space(text)
    return (
        F.when(text.isNull(), "null")
        .when(trimmed == "", "blank")
        .when(text.rlike(PLAIN_TEXT), "plain")
        .when(text.rlike(EXPONENT_TEXT), "exponent")
        .when(trimmed.rlike(PLAIN_TEXT) | trimmed.rlike(EXPONENT_TEXT), "padded")
        .when(text.rlike(DECIMAL_COMMA_TEXT), "decimal_comma")
        .otherwise("other")
    )


# Products of every multiplication row in plain SQL (DuckDB dialect), an independent check.
MULTIPLY_CALLS_SQL = CALL_OPERANDS_SQL + """
SELECT call_id, status, CASE WHEN status = 'ok' THEN a * b END AS product
FROM statuses WHERE operation = 'multiply'
"""

# Quotient-equals-6 flags of every division row in plain SQL (DuckDB dialect).
QUOTIENT_SIX_FLAGS_SQL = CALL_OPERANDS_SQL + """
SELECT call_id, coalesce(status = 'ok' AND a = 6 * b, false) AS match
FROM statuses WHERE operation = 'divide'
"""

# Notices for division rows whose quotient is exactly 6, in plain SQL (DuckDB dialect).
QUOTIENT_NOTICES_SQL = CALL_OPERANDS_SQL + """
SELECT call_id, run_id, test_id, CAST(6 AS DECIMAL(38, 20)) AS quotient,
       'quotient equals 6' AS message
FROM statuses WHERE operation = 'divide' AND status = 'ok' AND a = 6 * b
"""

# Notices per distinct division call and target (0.5, 2, 6) in plain SQL (DuckDB dialect).
MULTI_TARGET_NOTICES_SQL = CALL_OPERANDS_SQL + """
SELECT call_id, target, 'quotient equals ' || label AS message
FROM latest
CROSS JOIN (VALUES (CAST(0.5 AS DECIMAL(18, 6)), '0.5'),
                   (CAST(2 AS DECIMAL(18, 6)), '2'),
                   (CAST(6 AS DECIMAL(18, 6)), '6')) AS targets(target, label)
WHERE operation = 'divide' AND status = 'ok' AND a = target * b
"""

# Zero divisors per check over distinct division calls, in plain SQL (DuckDB dialect).
ZERO_DIVISOR_BY_TEST_SQL = CALL_OPERANDS_SQL + """
SELECT test_id, count(*) AS divisions,
       CAST(count(*) FILTER (WHERE status = 'zero_divisor') AS BIGINT) AS zero_divisors,
       count(*) FILTER (WHERE status = 'zero_divisor') / count(*) AS share
FROM latest WHERE operation = 'divide'
GROUP BY test_id
"""

# Exact product totals per check over distinct valid multiplication calls (DuckDB dialect).
EXACT_PRODUCT_TOTALS_SQL = CALL_OPERANDS_SQL + """
SELECT test_id, count(*) AS calls, sum(a * b) AS total
FROM latest WHERE operation = 'multiply' AND status = 'ok'
GROUP BY test_id
"""


# Operand format classes in plain SQL (DuckDB dialect), an independent check.
OPERAND_FORMAT_PROFILE_SQL = """
WITH operands AS (
  SELECT 'a' AS side, a_raw AS t FROM check_calls
  UNION ALL
  SELECT 'b' AS side, b_raw AS t FROM check_calls
),
classes AS (
  SELECT side,
         CASE
           WHEN t IS NULL THEN 'null'
           WHEN trim(t, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'blank'
           WHEN regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'plain'
           WHEN regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?[eE][+-]?[0-9]+') THEN 'exponent'
           WHEN regexp_full_match(trim(t, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'padded'
           WHEN regexp_full_match(t, '[+-]?[0-9]+,[0-9]+') THEN 'decimal_comma'
           ELSE 'other'
         END AS format
  FROM operands
)
SELECT side, format, count(*) AS values FROM classes GROUP BY side, format
"""


def operand_format_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of operand values per side and format class, to size cleaning work."""
    sides = _calls(spark, tables).select(
        F.explode(
            F.array(
                F.struct(F.lit("a").alias("side"), operand_format(F.col("a_raw")).alias("format")),
                F.struct(F.lit("b").alias("side"), operand_format(F.col("b_raw")).alias("format")),
            )
        ).alias("v")
    )
    return sides.groupBy("v.side", "v.format").agg(F.count(F.lit(1)).alias("values"))


# Late arrivals per UTC call day in plain SQL (DuckDB dialect), an independent check.
LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', called_at) AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(called_at) > 3600000000) AS late,
       max(epoch_us(arrived_at) - epoch_us(called_at)) AS max_delay_us
FROM check_calls
GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per call day: rows, rows arriving over an hour late, and the worst delay in microseconds."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("called_at")
    return (
        _calls(spark, tables)
        .select(utc_day(F.col("called_at")).alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > 3_600_000_000).alias("late"),
            F.max("delay").alias("max_delay_us"),
        )
    )


# The checks the job reports, with their exact shares, in plain SQL (DuckDB dialect).
HEAVY_TESTS_APPROX_SQL = """
WITH total AS (SELECT greatest(count(*), 1) AS n FROM check_calls)
SELECT c.test_id, count(*) / max(total.n) AS share
FROM check_calls c CROSS JOIN total
WHERE c.test_id IS NOT NULL
GROUP BY c.test_id
HAVING count(*) / max(total.n) >= 0.0075
"""


def heavy_tests_approx(spark: SparkSession, tables: str, threshold: float = 0.0075) -> DataFrame:
    """Checks whose share of all delivered rows is about ``threshold`` or more.

    Counts per check come from a hash aggregate that combines on the map side,
    so the shares are exact (well within any stated error).  The total row
    count is a footer-only count of the Parquet scan, passed back as a literal.
    """
    calls = _calls(spark, tables).select("test_id")
    total = calls.count()
    per_test = calls.filter(F.col("test_id").isNotNull()).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_test.select(
        "test_id", (F.col("rows") / F.lit(max(total, 1))).alias("share")
    ).filter(F.col("share") >= threshold)


def quotient_quantiles_approx(
    spark: SparkSession, tables: str, accuracy: int = 1_000
) -> DataFrame:
    """Per check: valid division count and approximate median and 99th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), with rank error about ``1 / accuracy``.
    """
    valid = F.coalesce((F.col("operation") == DIVIDE) & (F.col("status") == OK), F.lit(False))
    per_call = per_call_results(
        _calls(spark, tables),
        {
            "test_id": F.col("test_id"),
            "valid": valid,
            "x": F.when(valid, divide(F.col("a"), F.col("b"))).cast("double"),
        },
    )
    x = F.col("x")
    return (
        per_call.filter(F.col("valid")).groupBy("test_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(x, [0.5, 0.99], accuracy).alias("p"),
        )
        .select("test_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p99"))
    )


# Calls the published SQL functions over every delivered call.  Only trimmed
# operands that are plain decimals below 10^12 after rounding reach the
# functions (and, for division, only divisors that do not round to zero);
# every other row gets null.  The guards sit on the arguments, not around the
# calls, because Spark casts a function's arguments before its body runs.
SQL_ROUTINES_QUERY = r"""
WITH operands AS (
  SELECT call_id,
         regexp_extract(trim(BOTH ' \t\n\r\u000C\u000B' FROM a_raw), '^[+-]?[0-9]+(\\.[0-9]+)?$', 0) AS a_text,
         regexp_extract(trim(BOTH ' \t\n\r\u000C\u000B' FROM b_raw), '^[+-]?[0-9]+(\\.[0-9]+)?$', 0) AS b_text
  FROM delivered_calls
),
checked AS (
  SELECT call_id, a_text, b_text,
         a_text RLIKE '^[+-]?[0-9]+(\\.[0-9]+)?$'
           AND abs(try_cast(a_text AS DECIMAL(38, 6))) < CAST(1000000000000 AS DECIMAL(38, 6)) AS a_ok,
         b_text RLIKE '^[+-]?[0-9]+(\\.[0-9]+)?$'
           AND abs(try_cast(b_text AS DECIMAL(38, 6))) < CAST(1000000000000 AS DECIMAL(38, 6)) AS b_ok,
         coalesce(try_cast(b_text AS DECIMAL(38, 6)) <> 0, false) AS divisor_ok
  FROM operands
)
SELECT call_id,
       dec_multiply(IF(a_ok AND b_ok, a_text, NULL), IF(a_ok AND b_ok, b_text, NULL)) AS product,
       dec_divide(IF(a_ok AND b_ok AND divisor_ok, a_text, NULL),
                  IF(a_ok AND b_ok AND divisor_ok, b_text, NULL)) AS quotient
FROM checked
"""


# The routines' results over every call in plain SQL (DuckDB dialect), an
# independent check: plain-decimal operands below 10^12, quotients rounded at
# 20 places with integer arithmetic.
SQL_ROUTINES_DEPLOY_SQL = """
WITH texts AS (
  SELECT call_id,
         trim(a_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a_text,
         trim(b_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS b_text
  FROM check_calls
),
parsed AS (
  SELECT call_id,
         CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(a_text AS DECIMAL(38, 6)) END AS a,
         CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(b_text AS DECIMAL(38, 6)) END AS b
  FROM texts
),
usable AS (
  SELECT call_id,
         CASE WHEN abs(a) < 1000000000000 AND abs(b) < 1000000000000 THEN a END AS a,
         CASE WHEN abs(a) < 1000000000000 AND abs(b) < 1000000000000 THEN b END AS b
  FROM parsed
),
scaled AS (
  SELECT call_id, a, b,
         CAST(a * 1000000 AS HUGEINT) AS a_units,
         CAST(b * 1000000 AS HUGEINT) AS b_units,
         CAST('100000000000000000000' AS HUGEINT) AS e20
  FROM usable
),
quotients AS (
  SELECT *,
         CASE WHEN b_units <> 0 THEN
           (abs(a_units) * e20) // abs(b_units)
             + CASE WHEN 2 * ((abs(a_units) * e20) % abs(b_units)) >= abs(b_units) THEN 1 ELSE 0 END
         END AS q20
  FROM scaled
)
SELECT call_id,
       CAST(a AS DECIMAL(18, 6)) * CAST(b AS DECIMAL(19, 6)) AS product,
       CAST(CASE WHEN sign(a_units) * sign(b_units) < 0 AND q20 > 0 THEN '-' ELSE '' END
            || CAST(q20 // e20 AS VARCHAR) || '.' || lpad(CAST(q20 % e20 AS VARCHAR), 20, '0')
            AS DECIMAL(38, 20)) AS quotient
FROM quotients
"""


def sql_routines_deploy(spark: SparkSession, tables: str) -> DataFrame:
    """Publish (or republish) dec_multiply and dec_divide and call them over every call."""
    from decimal_analytics.functions.sql import register_sql

    register_sql(spark)
    _calls(spark, tables).createOrReplaceTempView("delivered_calls")
    return spark.sql(SQL_ROUTINES_QUERY)
