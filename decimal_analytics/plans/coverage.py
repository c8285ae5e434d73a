"""What the checks test, and which few of them catch every run with a problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decimal_analytics.functions import DIVIDE, MULTIPLY, OK, multiply, normalized_op, quotient_equals
from decimal_analytics.functions.arithmetic import BAD_OPERAND, NULL_INPUT, OPERATIONS, ZERO_DIVISOR
from decimal_analytics.operators.calls import one_row_per_call, with_call_status
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.operators.ordering import number_rows
from decimal_analytics.operators.verdicts import PASSED
from decimal_analytics.plans.call_sql import CALL_OPERANDS_SQL, CALL_VERDICTS_SQL
from decimal_analytics.plans.verdicts import call_verdicts
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources import read_table

SHARED_CASES = ("negative", "fraction", NULL_INPUT, BAD_OPERAND)
DIVISION_CASES = (ZERO_DIVISOR, "six")

# Cases per check in plain SQL (DuckDB dialect), an independent check on whole millionths.
CASE_COVERAGE_SQL = CALL_OPERANDS_SQL + """,
units AS (
  SELECT test_id, operation, status, CAST(CAST(a AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS a,
         CAST(CAST(b AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS b
  FROM latest
),
found AS (
  SELECT test_id, operation, status AS arithmetic_case FROM units WHERE status IN ('null_input', 'bad_operand', 'zero_divisor')
  UNION ALL SELECT test_id, operation, 'negative' FROM units WHERE status = 'ok' AND (a < 0 OR b < 0)
  UNION ALL SELECT test_id, operation, 'fraction' FROM units WHERE status = 'ok'
    AND CASE WHEN operation = 'multiply' THEN (a * b) % 1000000000000 <> 0 ELSE a % b <> 0 END
  UNION ALL SELECT test_id, operation, 'six' FROM units WHERE status = 'ok' AND operation = 'divide' AND a = 6 * b
),
wanted AS (
  SELECT test_id, operation, arithmetic_case
  FROM (SELECT test_id, lower(trim(context, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS operation
        FROM check_tests WHERE enabled)
  JOIN (VALUES ('negative'), ('fraction'), ('null_input'), ('bad_operand'), ('zero_divisor'), ('six')) AS c(arithmetic_case)
    ON operation = 'divide' OR (operation = 'multiply' AND arithmetic_case NOT IN ('zero_divisor', 'six'))
)
SELECT w.test_id, w.arithmetic_case, count(f.test_id) AS calls
FROM wanted w LEFT JOIN found f
  ON w.test_id = f.test_id AND w.operation = f.operation AND w.arithmetic_case = f.arithmetic_case
GROUP BY ALL
"""


def cases_tested(calls: DataFrame, tests: DataFrame) -> DataFrame:
    """Per enabled check of an operation and per case of it, the calls that test the case; 0 is a gap.

    negative: an operand below zero.  fraction: the exact result is no whole number.  six: the
    exact quotient is 6.  The others are call statuses.  ``tests`` names the operation in ``context``.
    """
    a, b, status = F.col("a"), F.col("b"), F.col("status")
    divides = F.col("operation") == DIVIDE
    rest = F.when(divides, F.when(b != 0, a % b) != 0).otherwise(multiply(a, b) % 1 != 0)
    applies = {name: status == name for name in (NULL_INPUT, BAD_OPERAND, ZERO_DIVISOR)} | {
        "negative": (status == OK) & ((a < 0) | (b < 0)),
        "fraction": (status == OK) & rest,
        "six": (status == OK) & divides & quotient_equals(a, b, 6),
    }
    # Whether a call counts is settled after its latest delivery is known, so all deliveries take part.
    code = F.when(divides, 1).when(F.col("operation") == MULTIPLY, 0).alias("code")
    rows = with_call_status(calls).select("call_id", "attempt", "test_id", code, *[c.alias(n) for n, c in applies.items()])
    latest = one_row_per_call(rows, ["test_id", "code", *applies]).filter(F.col("code").isNotNull())
    counts = latest.groupBy("test_id", "code").agg(*[F.count_if(F.col(n)).alias(n) for n in applies])
    checks = tests.filter("enabled").select("test_id", normalized_op(F.col("context")).alias("operation"))
    checks = checks.filter(F.col("operation").isin(*OPERATIONS)).select(
        "test_id", F.when(F.col("operation") == DIVIDE, 1).otherwise(0).alias("code")
    )

    def listed(names: tuple[str, ...]):
        return F.array(*[F.struct(F.lit(n).alias("arithmetic_case"), F.coalesce(n, F.lit(0)).alias("calls")) for n in names])

    cases = F.when(F.col("code") == 1, listed(SHARED_CASES + DIVISION_CASES)).otherwise(listed(SHARED_CASES))
    return checks.join(counts, ["test_id", "code"], "left").select("test_id", F.inline(cases))


def case_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Which cases of the arithmetic each enabled check has tested, and which it never has."""
    return cases_tested(read_table(spark, tables, "check_calls"), read_table(spark, tables, "check_tests"))


# The greedy choice in plain SQL (DuckDB dialect), an independent check: one step per chosen check.
SMOKE_CHECK_SET_SQL = CALL_VERDICTS_SQL.replace("WITH texts", "WITH RECURSIVE texts", 1) + """,
caught AS (
  SELECT v.test_id, list(DISTINCT v.run_id) AS runs
  FROM verdicts v JOIN check_tests t ON v.test_id = t.test_id WHERE t.enabled AND v.verdict <> 'passed' GROUP BY v.test_id
),
steps AS (
  SELECT 0 AS position, CAST(NULL AS BIGINT) AS test_id, CAST(0 AS BIGINT) AS new_runs, CAST([] AS BIGINT[]) AS covered
  UNION ALL
  SELECT * FROM (
    SELECT s.position + 1, c.test_id, CAST(len(list_filter(c.runs, lambda r: NOT list_contains(s.covered, r))) AS BIGINT) AS n,
           list_distinct(list_concat(s.covered, c.runs))
    FROM steps s, caught c
    WHERE len(list_filter(c.runs, lambda r: NOT list_contains(s.covered, r))) > 0
    ORDER BY n DESC, c.test_id LIMIT 1
  )
)
SELECT position, test_id, new_runs, CAST(len(covered) AS BIGINT) AS caught_runs FROM steps WHERE position > 0
"""


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def covering_checks(caught: DataFrame) -> DataFrame:
    """Checks chosen greedily until every run is caught, from distinct rows (test_id, run_id).

    Greedy means: always the check that catches most runs not caught yet, ties to the
    smaller test_id.  Choosing one at a time would take a job for each.  But a check that
    leads all others in each of its own runs is chosen before any of them, with just the
    runs it has now, so all such checks are taken at once.  A check never gains runs, so
    the order of choice is that of the runs they added, then of test_id.
    """
    spark = caught.sparkSession
    out = fresh_dir(spark, "covering_checks")
    left, rounds = _stored(caught, f"{out}/left-0"), 0
    while rounds == 0 or not left.isEmpty():
        counts = left.groupBy("test_id").agg(F.count("*").alias("new_runs"))
        strength = F.struct("new_runs", (-F.col("test_id")).alias("first"))
        leaders = lookup_join(left, counts, "test_id").groupBy("run_id").agg(F.max(strength).alias("leader"))
        leaders = _stored(
            leaders.select("run_id", (-F.col("leader.first")).alias("test_id"), "leader.new_runs"), f"{out}/leaders-{rounds}"
        )
        chosen = leaders.groupBy("test_id", "new_runs").agg(F.count("*").alias("led")).filter("led = new_runs")
        chosen.select("test_id", "new_runs").write.parquet(f"{out}/chosen/round={rounds}")
        done = leaders.join(chosen.select("test_id"), "test_id", "left_semi").select("run_id")
        rounds += 1
        left = _stored(left.join(done, "run_id", "left_anti").select("test_id", "run_id"), f"{out}/left-{rounds}")
    chosen = spark.read.schema("test_id long, new_runs long").parquet(f"{out}/chosen").select("test_id", "new_runs")
    # Different counts are few even for very many runs: n of them need n * (n + 1) / 2 runs.
    levels = chosen.groupBy("new_runs").agg(F.count("*").alias("checks"))
    more = Window.orderBy(F.desc("new_runs")).rowsBetween(Window.unboundedPreceding, -1)
    before = levels.select(
        "new_runs",
        F.coalesce(F.sum("checks").over(more), F.lit(0)).alias("earlier"),
        F.coalesce(F.sum(F.col("checks") * F.col("new_runs")).over(more), F.lit(0)).alias("caught"),
    )
    placed = lookup_join(number_rows(chosen, "new_runs", ["test_id"]), before, "new_runs")
    place = F.col("place") + 1
    return placed.select(
        (F.col("earlier") + place).cast("int").alias("position"),
        "test_id",
        "new_runs",
        (F.col("caught") + place * F.col("new_runs")).alias("caught_runs"),
    )


def smoke_check_set(spark: SparkSession, tables: str) -> DataFrame:
    """A small set of enabled checks that would have caught every run with a failed or errored call."""
    enabled = read_table(spark, tables, "check_tests").filter("enabled").select("test_id")
    bad = call_verdicts(spark, tables).filter(F.col("verdict") != PASSED)
    return covering_checks(lookup_join(bad.select("test_id", "run_id").distinct(), enabled, "test_id", "inner"))
