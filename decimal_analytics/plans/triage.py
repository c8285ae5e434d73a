"""Why calls did not pass, and what their missing expectations should probably be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions import DIVIDE, MULTIPLY, OK, divide, multiply, per_operation, round_with_rule, to_whole, trim_space
from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.operators.calls import one_row_per_call, whole_result, with_call_status
from decimal_analytics.operators.expectations import with_expected_in_effect
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.operators.verdicts import FAILED, PASSED, reconcile
from decimal_analytics.plans.call_sql import CALL_VERDICTS_SQL
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources import read_table

# Callers who have not worked out a result yet expect this one.
PLACEHOLDER = 1


def judged_calculations(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Verdicts, one row per call, that still carry the calculation: ``divides``, ``a`` and ``b``."""
    computed = with_call_status(calls).select(
        "call_id",
        "attempt",
        "run_id",
        "test_id",
        (F.col("operation") == DIVIDE).alias("divides"),
        "a",
        "b",
        status_code(F.col("status")).alias("status_code"),
        whole_result().alias("actual"),
        "expected",
    )
    kept = [c for c in computed.columns if c not in ("call_id", "attempt")]
    judged = with_expected_in_effect(one_row_per_call(computed, kept), updates)
    return reconcile(judged.withColumn("status", status_from_code(F.col("status_code"))), status="status")


# Causes in plain SQL (DuckDB dialect), an independent check.  It compares whole numbers
# of millionths: e is x / y cut down or up when |e * y - x| < |y|, and x / y rounded half
# away from zero when twice that distance is below |y|, or equal to it with |e * y| > |x|.
FAILURE_TRIAGE_SQL = CALL_VERDICTS_SQL + """,
bad AS (
  SELECT v.*, s.operation, s.a_units AS a, s.b_units AS b, CAST(1000000000000 AS HUGEINT) AS one,
         CASE WHEN abs(v.expected) <= 1000000000000000000000000 THEN CAST(v.expected AS HUGEINT) END AS e
  FROM verdicts v JOIN scaled s ON v.call_id = s.call_id WHERE v.verdict <> 'passed'
),
calculations AS (
  SELECT call_id, e, a * b AS x, one AS y, operation = 'multiply' AS own FROM bad WHERE status = 'ok'
  UNION ALL SELECT call_id, e, a, b, operation = 'divide' FROM bad WHERE status = 'ok' AND b <> 0 AND abs(e) <= one * 1000000
  UNION ALL SELECT call_id, e, b, a, false FROM bad WHERE status = 'ok' AND a <> 0 AND abs(e) <= one * 1000000
),
matches AS (
  SELECT call_id, bool_or(own AND abs(e * y - x) < abs(y)) AS cut,
         bool_or(2 * abs(e * y - x) < abs(y) OR (2 * abs(e * y - x) = abs(y) AND abs(e * y) > abs(x))) AS other
  FROM calculations GROUP BY call_id
)
SELECT bad.call_id, bad.run_id, bad.test_id,
       lower(trim(owner, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS owner,
       CASE WHEN status <> 'ok' THEN status WHEN expected IS NULL THEN 'no_expectation'
            WHEN expected = 1 THEN 'placeholder' WHEN cut THEN 'rounding'
            WHEN other THEN 'other_calculation' ELSE 'unexplained' END AS cause
FROM bad LEFT JOIN matches ON bad.call_id = matches.call_id LEFT JOIN check_runs r ON bad.run_id = r.run_id
"""


def failure_cause() -> Column:
    """The first cause that applies to a failed or errored row of :func:`judged_calculations`.

    In order: the row's error status, no_expectation, placeholder, rounding (the exact
    result was cut down or up), other_calculation (a times b, a by b, or b by a), unexplained.
    """
    a, b, expected = F.col("a"), F.col("b"), F.col("expected")
    operation = F.when(F.col("divides"), DIVIDE).otherwise(MULTIPLY)
    cut = [expected == per_operation(operation, a, b, lambda x, r=rule: round_with_rule(x, r)) for rule in ("floor", "ceiling")]
    other = [expected == to_whole(result) for result in (multiply(a, b), divide(a, b), divide(b, a))]
    found = F.when(F.col("status") != OK, F.col("status")).when(expected.isNull(), "no_expectation")
    found = found.when(expected == PLACEHOLDER, "placeholder")
    for name, tests in (("rounding", cut), ("other_calculation", other)):
        for test in tests:
            found = found.when(test, name)
    return found.otherwise("unexplained")


def failure_triage(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """One cause for every call that did not pass, also written as one list per owner.

    The lists are folders ``list=<owner>`` under ``out_dir``.  Rows are gathered by owner
    before they are written, and an owner with very many is spread over several files.
    """
    out = out_dir or fresh_dir(spark, "failure_triage")
    owners = read_table(spark, tables, "check_runs").select("run_id", F.lower(trim_space(F.col("owner"))).alias("owner"))
    judged = judged_calculations(read_table(spark, tables, "check_calls"), read_table(spark, tables, "expected_updates"))
    causes = judged.filter(F.col("verdict") != PASSED).withColumn("cause", failure_cause())
    listed = lookup_join(causes, owners, "run_id").select("call_id", "run_id", "test_id", "owner", "cause")
    # The folder's name is a copy: read back from it, an empty owner would turn into null.
    lists = listed.withColumn("list", F.col("owner")).hint("rebalance", "list")
    lists.write.partitionBy("list").parquet(out)
    return spark.read.schema(listed.schema).parquet(out).select(*listed.columns)


# Proposals in plain SQL (DuckDB dialect), an independent check.
EXPECTATION_FILL_SQL = CALL_VERDICTS_SQL + """,
asked AS (
  SELECT v.call_id, v.expected, l.operation AS op,
         v.expected IS NULL OR (v.expected = 1 AND v.verdict = 'failed') AS unfilled,
         CASE WHEN l.operation = 'multiply' THEN least(l.a, l.b) ELSE l.a END AS a,
         CASE WHEN l.operation = 'multiply' THEN greatest(l.a, l.b) ELSE l.b END AS b
  FROM verdicts v JOIN latest l ON v.call_id = l.call_id WHERE v.status = 'ok'
),
votes AS (
  SELECT op, a, b, expected, count(*) AS support FROM asked WHERE NOT unfilled GROUP BY ALL
),
ranked AS (
  SELECT *, sum(support) OVER (PARTITION BY op, a, b) AS filled,
         rank() OVER (PARTITION BY op, a, b ORDER BY support DESC) AS place
  FROM votes
),
best AS (
  SELECT op, a, b, max(expected) AS proposed, max(support) AS support, max(filled) AS filled
  FROM ranked WHERE place = 1 GROUP BY op, a, b HAVING count(*) = 1
)
SELECT call_id, proposed, CAST(support AS BIGINT) AS support, CAST(filled AS BIGINT) AS filled
FROM asked JOIN best ON asked.op = best.op AND asked.a = best.a AND asked.b = best.b WHERE unfilled
"""


def proposals(judged: DataFrame) -> DataFrame:
    """What most other callers expect, for each call of ``judged`` whose expectation was never filled in.

    Calculations are equal when operation and operands are equal as numbers; the factors of a
    product may change places.  A call gets no row when no value leads the others.
    Returns call_id, proposed, support (callers who expect it) and filled (all who expect something).
    """
    a, b = F.col("a"), F.col("b")
    first, second = F.when(F.col("divides"), a), F.when(F.col("divides"), b)
    calculation = F.struct(
        "divides", first.otherwise(F.least(a, b)).alias("a"), second.otherwise(F.greatest(a, b)).alias("b")
    )
    open_ = F.col("expected").isNull() | ((F.col("expected") == PLACEHOLDER) & (F.col("verdict") == FAILED))
    asked = judged.filter(F.col("status") == OK).select(
        "call_id", calculation.alias("calculation"), "expected", open_.alias("unfilled")
    )
    # Votes are counted per value, then per number of votes, so no calculation's callers meet in one task.
    votes = asked.filter(~F.col("unfilled")).groupBy("calculation", "expected").agg(F.count("*").alias("support"))
    levels = votes.groupBy("calculation", "support").agg(F.count("*").alias("values"), F.max("expected").alias("proposed"))
    leading = levels.groupBy("calculation").agg(
        F.max_by("proposed", "support").alias("proposed"),
        F.max("support").alias("support"),
        F.sum(F.col("support") * F.col("values")).alias("filled"),
        F.max_by("values", "support").alias("values"),
    )
    found = asked.filter("unfilled").join(leading.filter("values = 1"), "calculation")
    return found.select("call_id", "proposed", "support", "filled")


def expectation_fill(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Proposed expectations, also written as corrections that an expectation merge can take.

    Under ``out_dir``: ``proposals``, and ``corrections`` with the columns of ``expected_updates``.
    """
    out = out_dir or fresh_dir(spark, "expectation_fill")
    updates = read_table(spark, tables, "expected_updates")
    found = proposals(judged_calculations(read_table(spark, tables, "check_calls"), updates))
    found.write.parquet(f"{out}/proposals")
    written = spark.read.schema(found.schema).parquet(f"{out}/proposals")
    reason = F.format_string("expected by %d of %d callers", "support", "filled")
    corrections = written.select(
        "call_id", F.col("proposed").alias("expected"), F.current_timestamp().alias("updated_at"), reason.alias("reason")
    )
    corrections.select(*updates.columns).write.parquet(f"{out}/corrections")
    return written
