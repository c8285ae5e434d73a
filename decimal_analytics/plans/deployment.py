"""Publishing the arithmetic routines, then running all checks from another session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions import DIVIDE, ERROR_STATUSES, MULTIPLY, OK, to_whole
from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.functions.sql import DIVIDE_FUNCTION, MULTIPLY_FUNCTION, register_sql
from decimal_analytics.operators.calls import one_row_per_call, with_call_status
from decimal_analytics.operators.expectations import with_expected_in_effect
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.operators.verdicts import reconcile, verdict_counts
from decimal_analytics.plans.call_sql import CALL_VERDICTS_SQL
from decimal_analytics.sources import read_table

# Verdict counts of enabled checks in plain SQL (DuckDB dialect), an independent check.
DEPLOY_AND_TEST_SQL = CALL_VERDICTS_SQL + """
SELECT t.test_id, count(v.call_id) AS calls,
       count(*) FILTER (WHERE verdict = 'passed') AS passed,
       count(*) FILTER (WHERE verdict = 'failed') AS failed,
       count(*) FILTER (WHERE verdict = 'errored') AS errored
FROM check_tests t LEFT JOIN verdicts v ON v.test_id = t.test_id
WHERE t.enabled GROUP BY t.test_id
"""


def publish(spark: SparkSession) -> str:
    """Create or replace the routines for all sessions, from a session of its own; returns their database."""
    publisher = spark.newSession()
    register_sql(publisher, permanent=True)
    return ".".join(f"`{name}`" for name in (publisher.catalog.currentCatalog(), publisher.catalog.currentDatabase()))


def results_by_name(calls: DataFrame, database: str) -> DataFrame:
    """Add ``actual``, the whole-number result of each usable call, computed by the published routines.

    The routines stop on a zero divisor, so they only see operands of calls with status ok.
    """
    ok = F.col("status") == OK
    guarded = calls.select(
        "*",
        *[F.when(ok & (F.col("operation") == op), F.col(side)).alias(f"{op}_{side}") for op in (MULTIPLY, DIVIDE) for side in "ab"],
    )
    product = F.expr(f"{database}.{MULTIPLY_FUNCTION}({MULTIPLY}_a, {MULTIPLY}_b)")
    quotient = F.expr(f"{database}.{DIVIDE_FUNCTION}({DIVIDE}_a, {DIVIDE}_b)")
    return guarded.select(*calls.columns, F.coalesce(to_whole(product), to_whole(quotient)).alias("actual"))


def deploy_and_test(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict counts of every enabled check, with all results computed by routines that another session published."""
    calls = results_by_name(with_call_status(read_table(spark, tables, "check_calls")), publish(spark)).select(
        "call_id", "attempt", "test_id", status_code(F.col("status")).alias("status_code"), "actual", "expected"
    )
    per_call = one_row_per_call(calls, ("test_id", "status_code", "actual", "expected"))
    judged = with_expected_in_effect(per_call, read_table(spark, tables, "expected_updates"))
    judged = judged.withColumn("status", status_from_code(F.col("status_code")))
    verdicts = reconcile(judged, status="status", error_statuses=ERROR_STATUSES)
    counts = verdicts.groupBy("test_id").agg(*verdict_counts()).withColumnRenamed("checks", "calls")
    enabled = read_table(spark, tables, "check_tests").filter("enabled").select("test_id")
    return lookup_join(enabled, counts, "test_id").na.fill(0, ["calls", "passed", "failed", "errored"])
