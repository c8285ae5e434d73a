"""Reports over check verdicts: rollups, failures, flakiness, regressions, runs.

Every report starts from the verdict table of :mod:`decimal_analytics.plans.verdicts`.
Groupings by check or run use hash aggregates with map-side combining, so the
check that holds a tenth of all calls (or the run holding a third) is
pre-summed on every mapper.  Small catalogs (checks, runs) are joined through
a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from decimal_analytics.functions import OK, per_operation, round_with_rule, to_whole
from decimal_analytics.functions.arithmetic import ROUNDING_RULES
from decimal_analytics.functions.operands import trim_space
from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.operators.calls import one_row_per_call, per_call_results, whole_result, with_call_status
from decimal_analytics.operators.expectations import with_expected_in_effect, with_latest_corrections
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.operators.ordering import previous_in_order, time_then_id
from decimal_analytics.operators.verdicts import (
    ERRORED,
    FAILED,
    PASSED,
    reconcile,
    summarize,
    verdict_counts,
)
from decimal_analytics.plans.call_sql import CALL_VERDICTS_SQL
from decimal_analytics.plans.verdicts import call_verdicts, with_hierarchy
from decimal_analytics.functions.text import utc_day
from decimal_analytics.sources import read_table


# Verdict counts with subtotals in plain SQL (DuckDB dialect), an independent check.
VERDICT_ROLLUP_SQL = CALL_VERDICTS_SQL + """
SELECT t.suite_path, t.suite, t.context,
       CAST(GROUPING(t.suite_path, t.suite, t.context) AS BIGINT) AS level_id,
       count(*) AS checks,
       CAST(count(*) FILTER (WHERE v.verdict = 'passed') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE v.verdict = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE v.verdict = 'errored') AS BIGINT) AS errored
FROM verdicts v LEFT JOIN check_tests t ON v.test_id = t.test_id
GROUP BY ROLLUP (t.suite_path, t.suite, t.context)
"""

# Exact gaps of failed calls in plain SQL (DuckDB dialect), an independent check.
FAILURE_GAP_HISTOGRAM_SQL = CALL_VERDICTS_SQL + """
SELECT CAST(actual - expected AS DECIMAL(38, 0)) AS gap, count(*) AS calls
FROM verdicts
WHERE verdict = 'failed' AND actual IS NOT NULL AND expected IS NOT NULL
GROUP BY 1
"""

# Flaky checks in plain SQL (DuckDB dialect), an independent check.
FLAKY_TESTS_SQL = CALL_VERDICTS_SQL + """,
counts AS (
  SELECT test_id,
         CAST(count(*) FILTER (WHERE verdict = 'passed') AS BIGINT) AS passed,
         CAST(count(*) FILTER (WHERE verdict = 'failed') AS BIGINT) AS failed,
         CAST(count(*) FILTER (WHERE verdict = 'errored') AS BIGINT) AS errored
  FROM verdicts WHERE test_id IS NOT NULL GROUP BY test_id
)
SELECT c.test_id, t.test_name, c.passed, c.failed, c.errored
FROM counts c LEFT JOIN check_tests t ON c.test_id = t.test_id
WHERE c.passed > 0 AND c.failed > 0
"""

# The 20 checks with the most failed calls in plain SQL (DuckDB dialect).
TOP_FAILING_TESTS_SQL = CALL_VERDICTS_SQL + """,
counts AS (
  SELECT test_id, CAST(count(*) FILTER (WHERE verdict = 'failed') AS BIGINT) AS failed
  FROM verdicts WHERE test_id IS NOT NULL GROUP BY test_id
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY failed DESC, test_id ASC) AS INTEGER) AS rank, test_id, failed
  FROM counts WHERE failed > 0
)
SELECT r.rank, r.test_id, t.test_name, r.failed
FROM ranked r LEFT JOIN check_tests t ON r.test_id = t.test_id
WHERE r.rank <= 20
"""


# Daily pass rates per suite in plain SQL (DuckDB dialect), an independent check.
DAILY_SUITE_PASS_RATE_SQL = CALL_VERDICTS_SQL + """
SELECT CAST(timezone('UTC', l.called_at) AS DATE) AS day, t.suite,
       count(*) AS checks,
       CAST(count(*) FILTER (WHERE v.verdict = 'passed') AS BIGINT) AS passed,
       count(*) FILTER (WHERE v.verdict = 'passed') / count(*) AS pass_rate
FROM verdicts v
JOIN latest l ON v.call_id = l.call_id
LEFT JOIN check_tests t ON v.test_id = t.test_id
GROUP BY 1, 2
"""

# Regressions (bad run right after a good one) in plain SQL (DuckDB dialect).
VERDICT_REGRESSIONS_SQL = CALL_VERDICTS_SQL + """,
outcomes AS (
  SELECT test_id, run_id, bool_or(verdict IN ('failed', 'errored')) AS bad
  FROM verdicts WHERE test_id IS NOT NULL GROUP BY test_id, run_id
),
ordered AS (
  SELECT o.test_id, o.run_id, o.bad,
         lag(o.run_id) OVER w AS previous_run_id,
         lag(o.bad) OVER w AS previous_bad
  FROM outcomes o JOIN check_runs r ON o.run_id = r.run_id
  WINDOW w AS (PARTITION BY o.test_id ORDER BY r.started_at, o.run_id)
)
SELECT test_id, run_id, previous_run_id FROM ordered WHERE bad AND NOT previous_bad
"""


def verdict_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict counts per suite path, suite and context, with subtotals and a grand total."""
    placed = with_hierarchy(spark, tables, call_verdicts(spark, tables))
    return summarize(placed, ["suite_path", "suite", "context"])


def daily_suite_pass_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of passed verdicts per UTC call day and suite."""
    verdicts = call_verdicts(spark, tables, extra=("called_at",))
    suites = read_table(spark, tables, "check_tests").select("test_id", "suite")
    return (
        lookup_join(verdicts, suites, "test_id")
        .groupBy(utc_day(F.col("called_at")).alias("day"), "suite")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("verdict") == PASSED).alias("passed"),
        )
        .withColumn("pass_rate", F.col("passed") / F.col("checks"))
    )


def failing_tests_approx_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct checks with a failed or errored call, per UTC call day.

    Calls first shrink to distinct pairs of day and check, of which there are few
    however many calls there are, so the count can be exact and needs no sketch.
    """
    verdicts = call_verdicts(spark, tables, extra=("called_at",))
    failing = F.when(F.col("verdict").isin(FAILED, ERRORED), F.col("test_id"))
    pairs = verdicts.select(utc_day(F.col("called_at")).alias("day"), failing.alias("test_id")).distinct()
    return pairs.groupBy("day").agg(F.count("test_id").alias("failing_tests"))


def failure_gap_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of failed calls per exact difference between actual and expected."""
    verdicts = call_verdicts(spark, tables).filter(
        (F.col("verdict") == FAILED) & F.col("actual").isNotNull() & F.col("expected").isNotNull()
    )
    gap = F.try_subtract(F.col("actual"), F.col("expected")).try_cast(DecimalType(38, 0))
    return verdicts.groupBy(gap.alias("gap")).agg(F.count(F.lit(1)).alias("calls"))


def first_failure_per_test(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest failing call of each check (ties to the smallest call id).

    A minimum per check over one fixed-width key ordered like
    ``(called_at, call_id)``: a hash aggregate that combines on the map side,
    unlike a window that would sort a hot check's rows in one task.
    """
    verdicts = call_verdicts(spark, tables, extra=("called_at",)).filter(
        F.col("test_id").isNotNull() & F.col("verdict").isin(FAILED, ERRORED)
    )
    key = time_then_id("called_at", "call_id")
    first = verdicts.groupBy("test_id").agg(
        *[F.min_by(F.col(c), key).alias(c) for c in ("call_id", "run_id", "called_at")],
        F.min_by(F.col("verdict") == ERRORED, key).alias("errored"),
    )
    return first.select(
        "test_id",
        "call_id",
        "run_id",
        "called_at",
        F.when(F.col("errored"), F.lit(ERRORED)).otherwise(F.lit(FAILED)).alias("verdict"),
    )


def _per_test_counts(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("test_id").isNotNull()).groupBy("test_id").agg(
        *verdict_counts()
    )


def flaky_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Checks with both passed and failed calls, with their verdict counts."""
    counts = _per_test_counts(call_verdicts(spark, tables)).filter(
        (F.col("passed") > 0) & (F.col("failed") > 0)
    )
    names = read_table(spark, tables, "check_tests").select("test_id", "test_name")
    return lookup_join(counts, names, "test_id").select(
        "test_id", "test_name", "passed", "failed", "errored"
    )


def top_failing_tests(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` checks with the most failed calls (ties by check id).

    Counts are aggregated per check first; the top-k is then taken over one
    row per check, which Spark plans as a bounded per-partition top-k.
    """
    counts = _per_test_counts(call_verdicts(spark, tables)).filter(F.col("failed") > 0)
    top = counts.orderBy(F.col("failed").desc(), F.col("test_id").asc()).limit(k)
    names = read_table(spark, tables, "check_tests").select("test_id", "test_name")
    ranked = lookup_join(top, names, "test_id")
    order = Window.orderBy(F.col("failed").desc(), F.col("test_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "test_id", "test_name", "failed"
    )


# Placeholder expectations in plain SQL (DuckDB dialect), an independent check.
PLACEHOLDER_EXPECTATIONS_SQL = """
WITH deliveries AS (
  SELECT call_id, test_id, expected,
         row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) AS delivery_rank
  FROM check_calls
),
instants AS (
  SELECT call_id, updated_at, max(expected) AS expected
  FROM expected_updates GROUP BY call_id, updated_at
),
latest AS (
  SELECT call_id, expected,
         row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC) AS instant_rank
  FROM instants
),
in_effect AS (
  SELECT d.call_id, d.test_id,
         CASE WHEN l.call_id IS NOT NULL THEN l.expected ELSE d.expected END AS expected
  FROM deliveries d LEFT JOIN latest l ON d.call_id = l.call_id AND l.instant_rank = 1
  WHERE d.delivery_rank = 1
)
SELECT test_id, count(*) AS calls,
       CAST(count(*) FILTER (WHERE expected = 1) AS BIGINT) AS placeholder,
       CAST(count(*) FILTER (WHERE expected IS NULL) AS BIGINT) AS missing,
       count(*) FILTER (WHERE expected = 1) + count(*) FILTER (WHERE expected IS NULL) = count(*)
         AND count(*) FILTER (WHERE expected = 1) >= 1 AS unfilled
FROM in_effect
WHERE test_id IS NOT NULL
GROUP BY test_id
"""


def placeholder_expectations(spark: SparkSession, tables: str) -> DataFrame:
    """Per check: calls, calls expecting the placeholder 1, calls expecting nothing."""
    verdicts = call_verdicts(spark, tables).filter(F.col("test_id").isNotNull())
    counts = verdicts.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("expected") == 1).alias("placeholder"),
        F.count_if(F.col("expected").isNull()).alias("missing"),
    )
    return counts.withColumn(
        "unfilled",
        (F.col("placeholder") + F.col("missing") == F.col("calls")) & (F.col("placeholder") >= 1),
    )


# Rounding-rule mismatches in plain SQL (DuckDB dialect), an independent check.
# A quotient's rules work on its integer parts: whole part w and remainder r
# of |q| * 10^20, with the sign applied last.
ROUNDING_RULE_MISMATCHES_SQL = CALL_VERDICTS_SQL + """,
parts AS (
  SELECT s.call_id, s.operation, s.a * s.b AS product,
         sign(s.a_units) * sign(s.b_units) AS sgn,
         q.q20 // s.e20 AS w, q.q20 % s.e20 AS r, s.e20
  FROM scaled s LEFT JOIN quotients q ON s.call_id = q.call_id
  WHERE s.status = 'ok'
),
rules AS (
  SELECT call_id,
         CASE WHEN operation = 'multiply' THEN CAST(round_even(product, 0) AS DECIMAL(38, 0))
              ELSE CAST(sgn * (w + CASE WHEN 2 * r > e20 OR (2 * r = e20 AND w % 2 = 1) THEN 1 ELSE 0 END)
                        AS DECIMAL(38, 0)) END AS half_even,
         CASE WHEN operation = 'multiply' THEN CAST(trunc(product) AS DECIMAL(38, 0))
              ELSE CAST(sgn * w AS DECIMAL(38, 0)) END AS toward_zero,
         CASE WHEN operation = 'multiply' THEN CAST(floor(product) AS DECIMAL(38, 0))
              WHEN sgn >= 0 THEN CAST(w AS DECIMAL(38, 0))
              ELSE CAST(-(w + CASE WHEN r > 0 THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) END AS floor_rule,
         CASE WHEN operation = 'multiply' THEN CAST(ceil(product) AS DECIMAL(38, 0))
              WHEN sgn >= 0 THEN CAST(w + CASE WHEN r > 0 THEN 1 ELSE 0 END AS DECIMAL(38, 0))
              ELSE CAST(-w AS DECIMAL(38, 0)) END AS ceiling_rule
  FROM parts
),
matched AS (
  SELECT v.call_id, v.test_id,
         CASE WHEN u.half_even = v.expected THEN 'half_even'
              WHEN u.toward_zero = v.expected THEN 'toward_zero'
              WHEN u.floor_rule = v.expected THEN 'floor'
              WHEN u.ceiling_rule = v.expected THEN 'ceiling' END AS rule
  FROM verdicts v JOIN rules u ON v.call_id = u.call_id
  WHERE v.verdict = 'failed' AND v.expected IS NOT NULL
)
SELECT call_id, test_id, rule FROM matched WHERE rule IS NOT NULL
"""


def results_by_rule(calls: DataFrame) -> DataFrame:
    """Per call its whole-number result, and how far each other rounding rule is from it.

    Rules differ by at most one, so ``rule_<name>`` is -1, 0 or 1 (null unless ok):
    the per-call reduction carries one wide result and not one for each rule.
    """
    ok = F.col("status") == OK
    rules = {"actual": to_whole} | {
        f"rule_{name}": lambda x, n=name: round_with_rule(x, n) for name in ROUNDING_RULES
    }
    rounded = with_call_status(calls).select(
        "call_id",
        "attempt",
        "test_id",
        status_code(F.col("status")).alias("status_code"),
        "expected",
        *[
            F.when(ok, per_operation(F.col("operation"), F.col("a"), F.col("b"), rule)).alias(name)
            for name, rule in rules.items()
        ],
    )
    names = [f"rule_{name}" for name in ROUNDING_RULES]
    # A step of its own, so that each rule is applied once to a row.
    offsets = rounded.withColumns({n: (F.col(n) - F.col("actual")).cast("tinyint") for n in names})
    return one_row_per_call(offsets, ("test_id", "status_code", "actual", "expected", *names))


def rounding_rule_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Failed calls whose expectation equals the result under another rounding rule.

    Every delivered row is rounded under each candidate rule before the
    per-call reduction, so only numbers are shuffled.
    """
    per_call = results_by_rule(read_table(spark, tables, "check_calls"))
    updates = read_table(spark, tables, "expected_updates")
    judged = with_expected_in_effect(per_call, updates).withColumn(
        "status", status_from_code(F.col("status_code"))
    )
    failed = reconcile(judged, status="status").filter(
        (F.col("verdict") == FAILED) & F.col("expected").isNotNull()
    )
    rule = F.lit(None).cast("string")
    for name in reversed(ROUNDING_RULES):
        result = F.col("actual") + F.col(f"rule_{name}")
        rule = F.when(result == F.col("expected"), F.lit(name)).otherwise(rule)
    return failed.select("call_id", "test_id", rule.alias("rule")).filter(F.col("rule").isNotNull())


def correction_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Corrected calls whose verdict changes because of their corrections.

    Each corrected call is judged twice: against its own expectation as
    delivered and against the correction in effect.  One row per call where
    the two verdicts differ, with both expectations, the result and the time
    of the correction in effect.  Errored calls stay errored either way.  The
    per-call results are reduced by hash aggregate before the join with the
    corrections, which are reduced per call as well, so the join meets one
    row per call on each side.
    """
    per_call = per_call_results(
        read_table(spark, tables, "check_calls"),
        {
            "test_id": F.col("test_id"),
            "status_code": status_code(F.col("status")),
            "actual": whole_result(),
            "own_expected": F.col("expected"),
        },
    )
    updates = read_table(spark, tables, "expected_updates")
    joined = with_latest_corrections(per_call, updates, "inner").withColumn(
        "status", status_from_code(F.col("status_code"))
    )
    before = reconcile(joined, expected="own_expected", status="status").select(
        *joined.columns, F.col("verdict").alias("verdict_before")
    )
    after = reconcile(before, expected="latest_expected", status="status")
    return after.filter(F.col("verdict_before") != F.col("verdict")).select(
        "call_id",
        "test_id",
        "actual",
        "own_expected",
        F.col("latest_expected").alias("expected"),
        "updated_at",
        "verdict_before",
        F.col("verdict").alias("verdict_after"),
    )


def run_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: finished, duration, and its distinct calls by verdict (runs without calls too)."""
    runs = read_table(spark, tables, "check_runs").select("run_id", "started_at", "ended_at")
    per_run = call_verdicts(spark, tables).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("verdict") == PASSED).alias("passed"),
        F.count_if(F.col("verdict") == FAILED).alias("failed"),
        F.count_if(F.col("verdict") == ERRORED).alias("errored"),
    )
    joined = runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id",
        "started_at",
        F.col("ended_at").isNotNull().alias("finished"),
        (F.unix_micros("ended_at") - F.unix_micros("started_at")).alias("duration_us"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("calls", "passed", "failed", "errored")],
    )


def verdict_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Checks that went bad in a run right after a good previous run.

    Verdicts are first reduced to one outcome per (check, run); the previous
    run of each check is then found without sorting a hot check's runs in one
    task (see :func:`decimal_analytics.operators.ordering.previous_in_order`).
    """
    runs = read_table(spark, tables, "check_runs").select("run_id", "started_at")
    verdicts = call_verdicts(spark, tables).filter(F.col("test_id").isNotNull())
    outcomes = verdicts.groupBy("test_id", "run_id").agg(
        F.max(F.col("verdict").isin(FAILED, ERRORED)).alias("bad")
    )
    placed = lookup_join(outcomes, runs, "run_id", how="inner")
    ordered = previous_in_order(placed, "test_id", "started_at", "run_id", "bad")
    return ordered.filter(F.col("bad") & ~F.col("previous_bad")).select(
        "test_id", "run_id", "previous_run_id"
    )


# Orphaned calls in plain SQL (DuckDB dialect), an independent check.
ORPHAN_TEST_CALLS_SQL = """
WITH ranked AS (
  SELECT call_id, test_id, run_id,
         row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) AS rn
  FROM check_calls
),
calls AS (SELECT call_id, test_id, run_id FROM ranked WHERE rn = 1)
SELECT c.call_id, c.test_id, c.run_id,
       CASE WHEN c.test_id IS NULL THEN 'no_test'
            WHEN t.test_id IS NULL THEN 'unknown_test'
            ELSE 'disabled_test' END AS reason
FROM calls c LEFT JOIN check_tests t ON c.test_id = t.test_id
WHERE c.test_id IS NULL OR t.test_id IS NULL OR NOT t.enabled
"""


def orphan_test_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct calls with no enabled check, and why: no_test, unknown_test, disabled_test."""
    per_call = one_row_per_call(read_table(spark, tables, "check_calls"), ("test_id", "run_id"))
    tests = read_table(spark, tables, "check_tests").select(
        "test_id", F.col("enabled").alias("test_enabled"), F.lit(True).alias("test_known")
    )
    joined = lookup_join(per_call, tests, "test_id")
    reason = (
        F.when(F.col("test_id").isNull(), "no_test")
        .when(F.col("test_known").isNull(), "unknown_test")
        .when(~F.col("test_enabled"), "disabled_test")
    )
    return joined.select("call_id", "test_id", "run_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# Normalized catalog in plain SQL (DuckDB dialect), an independent check.
CHECK_CATALOG_NORMALIZED_SQL = """
WITH keyed AS (
  SELECT test_id, suite_path, suite,
         CASE WHEN lower(trim(context, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('multiply', 'divide')
              THEN lower(trim(context, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS operation,
         lower(trim(suite_path, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) || '.' || lower(trim(suite, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) || '.'
           || lower(trim(test_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name_key
  FROM check_tests
)
SELECT test_id, suite_path, suite, operation, name_key,
       count(*) OVER (PARTITION BY name_key, operation) AS collisions
FROM keyed
"""


def _normalized(name: str):
    return F.lower(trim_space(F.col(name)))


def check_catalog_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized operation and name key per check, and how many checks share them.

    The collision count is a window over (name_key, operation); the catalog is
    a few tens of thousands of rows, so the shuffle is small.
    """
    tests = read_table(spark, tables, "check_tests")
    context = F.lower(trim_space(F.col("context")))
    operation = F.when(context.isin("multiply", "divide"), context)
    keyed = tests.select(
        "test_id",
        "suite_path",
        "suite",
        operation.alias("operation"),
        F.concat_ws(".", _normalized("suite_path"), _normalized("suite"), _normalized("test_name")).alias("name_key"),
    )
    group = Window.partitionBy("name_key", "operation")
    return keyed.withColumn("collisions", F.count(F.lit(1)).over(group))


def xunit_export_roundtrip(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Export every call verdict as xUnit XML and read it back under an explicit schema.

    classname: the check's suite path, suite and context joined by '.', or
    'unknown' for a missing or unknown check.  Returns call_id, classname,
    outcome and detail, one row per verdict.
    """
    from decimal_analytics.session import fresh_dir
    from decimal_analytics.sources.xunit import read_verdicts, write_verdicts

    out = out_dir or fresh_dir(spark, "xunit_export")
    placed = with_hierarchy(spark, tables, call_verdicts(spark, tables))
    known = F.col("suite_path").isNotNull() | F.col("suite").isNotNull() | F.col("context").isNotNull()
    rows = placed.select(
        F.col("call_id").cast("string").alias("name"),
        F.when(known, F.concat_ws(".", "suite_path", "suite", "context"))
        .otherwise(F.lit("unknown"))
        .alias("classname"),
        "verdict",
        "detail",
    )
    write_verdicts(rows, out)
    back = read_verdicts(spark, out)
    return back.select(F.col("name").cast("bigint").alias("call_id"), "classname", "outcome", "detail")
