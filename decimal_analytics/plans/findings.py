"""What the verdict table says about checks over time and about the callers' expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions import DIVIDE, MULTIPLY, OK
from decimal_analytics.functions.arithmetic import STATUSES, status_code
from decimal_analytics.operators.calls import one_row_per_call, whole_result, with_call_status
from decimal_analytics.operators.expectations import with_expected_in_effect
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.operators.ordering import number_rows
from decimal_analytics.operators.verdicts import PASSED
from decimal_analytics.plans.call_sql import CALL_VERDICTS_SQL
from decimal_analytics.plans.verdicts import call_verdicts
from decimal_analytics.sources import read_table

# Series of bad runs in plain SQL (DuckDB dialect), an independent check.
FAILURE_EPISODES_SQL = CALL_VERDICTS_SQL + """,
runs AS (
  SELECT test_id, run_id, started_at, bool_or(verdict <> 'passed') AS bad
  FROM verdicts JOIN check_runs USING (run_id) WHERE test_id IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER w AS place, lead(run_id) OVER w AS next_run_id
  FROM runs WINDOW w AS (PARTITION BY test_id ORDER BY started_at, run_id)
),
islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY test_id ORDER BY place) AS island FROM placed WHERE bad
)
SELECT test_id, arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id,
       CAST(min(started_at) AS TIMESTAMP) AS failing_since, count(*) AS runs,
       nullif(arg_max(coalesce(next_run_id, -1), place), -1) AS fixed_run_id
FROM islands GROUP BY test_id, island
"""


def bad_series(runs: DataFrame) -> DataFrame:
    """Unbroken series of bad runs per check, from rows (test_id, run_id, started_at, bad).

    Runs follow each other by started_at, then run_id.  Runs are numbered, and the bad
    ones among them once more: within a series both numbers rise together, so their
    difference names it.  No check's runs meet in one task.
    """
    placed = number_rows(runs, "test_id", ["started_at", "run_id"])
    bad = number_rows(placed.filter("bad").withColumnRenamed("place", "at"), "test_id", ["at"])
    series = bad.groupBy("test_id", (F.col("at") - F.col("place")).alias("series")).agg(
        F.min_by("run_id", "at").alias("first_run_id"),
        F.max_by("run_id", "at").alias("last_run_id"),
        F.min("started_at").alias("failing_since"),
        F.count("*").alias("runs"),
        (F.max("at") + 1).alias("place"),
    )
    after = placed.select("test_id", "place", F.col("run_id").alias("fixed_run_id"))
    return series.join(after, ["test_id", "place"], "left").drop("series", "place")


def failure_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """For each check every series of runs with a failed or errored call, and the run that ended it."""
    started = read_table(spark, tables, "check_runs").select("run_id", "started_at")
    calls = call_verdicts(spark, tables).filter(F.col("test_id").isNotNull())
    runs = calls.groupBy("test_id", "run_id").agg(F.max(F.col("verdict") != PASSED).alias("bad"))
    return bad_series(lookup_join(runs, started, "run_id", "inner"))


# Disputed calculations in plain SQL (DuckDB dialect), an independent check.
CONFLICTING_EXPECTATIONS_SQL = CALL_VERDICTS_SQL + """,
asked AS (
  SELECT l.operation AS op, CAST(v.actual AS DECIMAL(38, 0)) AS actual, v.expected,
         CAST(CASE WHEN l.operation = 'multiply' THEN least(l.a, l.b) ELSE l.a END AS DECIMAL(18, 6)) AS a,
         CAST(CASE WHEN l.operation = 'multiply' THEN greatest(l.a, l.b) ELSE l.b END AS DECIMAL(18, 6)) AS b
  FROM verdicts v JOIN latest l ON v.call_id = l.call_id WHERE v.status = 'ok'
)
SELECT op, a, b, max(actual) AS actual, count(*) AS calls, count(DISTINCT expected) AS expectations,
       count(*) FILTER (WHERE expected = actual) AS right_calls
FROM asked GROUP BY op, a, b HAVING count(DISTINCT expected) > 1
"""


def disputed(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Calculations for whose result the callers' expectations in effect differ.

    Calculations are equal when operation and operands are equal as numbers; the factors of
    a product may change places.  Returns op, a, b, actual, calls, expectations
    (different ones, null left out) and right (calls that expect the actual result).
    """
    computed = with_call_status(calls).select(
        "call_id",
        "attempt",
        (F.col("operation") == DIVIDE).alias("divides"),
        "a",
        "b",
        status_code(F.col("status")).alias("status_code"),
        whole_result().alias("actual"),
        "expected",
    )
    per_call = one_row_per_call(computed, ("divides", "a", "b", "status_code", "actual", "expected"))
    usable = with_expected_in_effect(per_call, updates).filter(F.col("status_code") == STATUSES.index(OK))
    first, second = F.when(F.col("divides"), F.col("a")), F.when(F.col("divides"), F.col("b"))
    keyed = usable.select(
        "divides",
        first.otherwise(F.least("a", "b")).alias("a"),
        second.otherwise(F.greatest("a", "b")).alias("b"),
        "actual",
        "expected",
    )
    # One row per expectation first, so a calculation that a third of all calls ask for stays small.
    by_expectation = keyed.groupBy("divides", "a", "b", "actual", "expected").agg(F.count("*").alias("calls"))
    found = by_expectation.groupBy("divides", "a", "b", "actual").agg(
        F.sum("calls").alias("calls"),
        F.count("expected").alias("expectations"),
        F.sum(F.when(F.col("expected") == F.col("actual"), F.col("calls")).otherwise(0)).alias("right"),
    )
    op = F.when(F.col("divides"), DIVIDE).otherwise(MULTIPLY).alias("op")
    return found.filter("expectations > 1").select(op, "a", "b", "actual", "calls", "expectations", "right")


def conflicting_expectations(spark: SparkSession, tables: str) -> DataFrame:
    """Calculations for which at least one caller must expect a wrong result."""
    return disputed(read_table(spark, tables, "check_calls"), read_table(spark, tables, "expected_updates"))
