"""The check run: every delivered call validated, computed, narrowed and judged.

``call_verdicts`` is the core table, one row per call::

    call_id, run_id, test_id, status, actual, expected, verdict, detail

Plan: calls are reduced to one row per ``call_id`` and corrections to the one
in effect per ``call_id`` (two hash aggregates with map-side combining); the
two meet in a join that reuses that partitioning; everything else is a
projection.  ``run_checks`` writes the verdict table, a quarantine of errored
calls, one xUnit report folder per run and the verdict counts per suite and
context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions import ERROR_STATUSES
from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.operators.calls import one_row_per_call, whole_result, with_call_status
from decimal_analytics.plans.call_sql import CALL_VERDICTS_SQL
from decimal_analytics.operators.expectations import with_expected_in_effect
from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.operators.verdicts import reconcile, summarize
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources import read_table

VERDICT_COLUMNS = (
    "call_id",
    "run_id",
    "test_id",
    "status",
    "actual",
    "expected",
    "verdict",
    "detail",
)


# The verdict table in plain SQL (DuckDB dialect).
CHECK_RUN_VERDICTS_SQL = CALL_VERDICTS_SQL + """
SELECT call_id, run_id, test_id, status, actual, expected, verdict,
       CASE WHEN verdict = 'errored' THEN status
            WHEN verdict = 'failed'
              THEN coalesce(CAST(actual AS VARCHAR), 'NULL') || ' <> ' || coalesce(CAST(expected AS VARCHAR), 'NULL')
       END AS detail
FROM verdicts
"""


def judge(rows: DataFrame) -> DataFrame:
    """Verdict columns for call rows that already carry the expectation in effect.

    Row-level only (no aggregation), so batch and streaming jobs share it.
    """
    judged = with_call_status(rows).withColumn("actual", whole_result())
    return reconcile(judged, status="status", error_statuses=ERROR_STATUSES)


def verdicts_from(calls: DataFrame, updates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Verdict rows from a calls table and a corrections table.

    Each delivered row is validated and computed where it lies (no shuffle);
    only the fixed-width results (ids, status code, whole-number result, own
    expectation) are then reduced to the call's latest delivery, a hash
    aggregate that combines on the map side and shuffles a few numbers per
    row instead of the operand text.  ``extra`` names further fixed-width
    per-call columns to carry along (for example ``called_at``).
    """
    computed = with_call_status(calls).select(
        "call_id",
        "attempt",
        "run_id",
        "test_id",
        status_code(F.col("status")).alias("status_code"),
        whole_result().alias("actual"),
        "expected",
        *extra,
    )
    per_call = one_row_per_call(
        computed, ("run_id", "test_id", "status_code", "actual", "expected", *extra)
    )
    judged = with_expected_in_effect(per_call, updates).withColumn(
        "status", status_from_code(F.col("status_code"))
    )
    return reconcile(judged, status="status", error_statuses=ERROR_STATUSES).select(
        *VERDICT_COLUMNS, *extra
    )


def call_verdicts(spark: SparkSession, tables: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Verdict rows for every distinct call of ``check_calls``."""
    return verdicts_from(
        read_table(spark, tables, "check_calls"),
        read_table(spark, tables, "expected_updates"),
        extra,
    )


def with_hierarchy(spark: SparkSession, tables: str, verdicts: DataFrame) -> DataFrame:
    """Add suite_path, suite and context of each verdict's check (null when unknown)."""
    tests = read_table(spark, tables, "check_tests").select(
        "test_id", "suite_path", "suite", "context"
    )
    return lookup_join(verdicts, tests, "test_id")


def run_checks(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Run every delivered call end to end and write the run's outputs.

    Writes, under ``out_dir`` (a fresh folder under the shared checkpoint
    folder by default): ``verdicts`` (Parquet), ``quarantine`` (errored calls),
    ``xunit/run_id=<run>`` (XML reports, one folder per run) and ``rollup``
    (verdict counts per suite path, suite and context).  Returns the verdict
    table as written.
    """
    from decimal_analytics.sources.xunit import write_verdicts

    out = out_dir or fresh_dir(spark, "check_run")
    verdicts = call_verdicts(spark, tables)
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    written = spark.read.parquet(f"{out}/verdicts")
    written.filter(F.col("verdict") == "errored").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    placed = with_hierarchy(spark, tables, written)
    known = F.col("suite_path").isNotNull() | F.col("suite").isNotNull() | F.col("context").isNotNull()
    report = placed.select(
        "run_id",
        F.col("call_id").cast("string").alias("name"),
        F.when(known, F.concat_ws(".", "suite_path", "suite", "context"))
        .otherwise(F.lit("unknown"))
        .alias("classname"),
        "verdict",
        "detail",
    )
    write_verdicts(report, f"{out}/xunit", partition_by="run_id")
    summarize(placed, ["suite_path", "suite", "context"]).write.mode("overwrite").parquet(
        f"{out}/rollup"
    )
    return written.select(*VERDICT_COLUMNS)


def run_report_counts(spark: SparkSession, xunit_dir: str) -> DataFrame:
    """Per run folder of xUnit reports: test cases, failures and errors, read back from the XML.

    The folders are those :func:`run_checks` writes (``run_id=<run>``); the
    counts are one hash aggregate by run over the parsed test cases, so a run
    holding a third of all calls is pre-counted on every reader task.
    """
    from decimal_analytics.sources.xunit import read_verdicts

    cases = read_verdicts(spark, xunit_dir, folder_key="run_id")
    return cases.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("testcases"),
        F.count_if(F.col("outcome") == "failed").alias("failures"),
        F.count_if(F.col("outcome") == "errored").alias("errors"),
    )


def run_xunit_reports(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Run the checks, then read each run's xUnit report folder back and count its cases.

    One row per run with at least one call: ``run_id``, ``testcases`` (its
    distinct calls), ``failures`` and ``errors`` (its failed and errored
    calls), all taken from the XML files as written.
    """
    out = out_dir or fresh_dir(spark, "run_xunit_reports")
    run_checks(spark, tables, out)
    return run_report_counts(spark, f"{out}/xunit")
