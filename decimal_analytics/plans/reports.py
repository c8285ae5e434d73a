"""Trailer removal over spooled reports and documents.

A report client appends trailer lines (usually three) after each spooled
report.  These jobs strip them with array functions on the whole text, never a
prefix, and keep every other character as it was: Unicode, ``\\r``, blank
lines and white space.  Each row is handled on its own, so the work spreads
over all tasks with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions import count_occurrences, line_count, strip_trailer, trailer
from decimal_analytics.operators.verdicts import ERRORED, FAILED
from decimal_analytics.plans.call_sql import CALL_VERDICTS_SQL
from decimal_analytics.plans.verdicts import call_verdicts
from decimal_analytics.session import fresh_dir, shared_dir
from decimal_analytics.sources import read_table
from decimal_analytics.sources.spool_files import read_report_folder
from decimal_analytics.sources.testcases import TESTCASES_DDL, testcases

CLOSING_TAG = "</testsuites>"


# Trailer removal in plain SQL (DuckDB dialect), an independent check.
DOCUMENTS_STRIP_TRAILERS_SQL = """
WITH split AS (
  SELECT doc_id, text, regexp_extract_all(text, '[^\\n]*\\n|[^\\n]+') AS parts FROM documents
)
SELECT doc_id,
       CASE WHEN text IS NULL THEN NULL
            ELSE array_to_string(list_slice(parts, 1, greatest(len(parts) - 3, 0)), '') END AS text
FROM split
"""

# Test-case counts per cleaned report in plain SQL (DuckDB dialect), an independent check.
REPORT_TESTCASE_COUNTS_SQL = """
WITH split AS (
  SELECT report_id, run_id, regexp_extract_all(body, '[^\\n]*\\n|[^\\n]+') AS parts
  FROM spool_reports WHERE body IS NOT NULL
),
kept AS (
  SELECT report_id, run_id,
         array_to_string(list_slice(parts, 1, greatest(len(parts) - 3, 0)), '') AS body
  FROM split
)
SELECT report_id, run_id,
       CAST((length(body) - length(replace(body, '<testcase ', ''))) / 10 AS BIGINT) AS testcases,
       CAST((length(body) - length(replace(body, '<failure>', ''))) / 9 AS BIGINT) AS failures,
       CAST((length(body) - length(replace(body, '<error>', ''))) / 7 AS BIGINT) AS errors
FROM kept
"""


# Cleaned reports in plain SQL (DuckDB dialect), an independent check.
SPOOL_CLEANUP_SQL = """
WITH split AS (
  SELECT report_id, run_id, file_name, body,
         regexp_extract_all(body, '[^\\n]*\\n|[^\\n]+') AS parts
  FROM spool_reports
)
SELECT report_id, run_id, file_name,
       CASE WHEN body IS NULL THEN NULL
            ELSE array_to_string(list_slice(parts, 1, greatest(len(parts) - 3, 0)), '') END AS body
FROM split
"""


def documents_strip_trailers(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without its last three lines."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", strip_trailer(F.col("text")).alias("text"))


def cleaned_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Every spooled report with its body stripped of the three trailer lines."""
    reports = read_table(spark, tables, "spool_reports")
    return reports.select("report_id", "run_id", "file_name", strip_trailer(F.col("body")).alias("body"))


def spool_cleanup(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Publish cleaned reports, replacing what earlier runs of this job wrote there.

    They go to ``out_dir``, or else to the job's own folder under the shared one.

    Spark's overwrite mode clears the output folder before the new files are
    committed.  Returns the published table.
    """
    out = out_dir or f"{shared_dir(spark)}/decimal_analytics/spool_cleanup"
    cleaned_reports(spark, tables).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Trailer audit in plain SQL (DuckDB dialect), an independent check.
SPOOL_TRAILER_AUDIT_SQL = """
WITH split AS (
  SELECT report_id, body, regexp_extract_all(body, '[^\\n]*\\n|[^\\n]+') AS parts
  FROM spool_reports WHERE body IS NOT NULL
),
kept AS (
  SELECT report_id, body, parts,
         array_to_string(list_slice(parts, 1, greatest(len(parts) - 3, 0)), '') AS kept
  FROM split
)
SELECT report_id,
       CAST(len(parts) AS BIGINT) AS n_lines,
       substr(body, length(kept) + 1) AS removed,
       ends_with(regexp_replace(kept, '[\\r\\n]+$', ''), '</testsuites>') AS closed
FROM kept
"""


def spool_trailer_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What trailer removal takes from each report, and whether the rest still closes it."""
    reports = read_table(spark, tables, "spool_reports").filter(F.col("body").isNotNull())
    kept = strip_trailer(F.col("body"))
    closed = F.regexp_replace(kept, r"[\r\n]+\z", "").endswith(CLOSING_TAG)
    return reports.select(
        "report_id",
        line_count(F.col("body")).alias("n_lines"),
        trailer(F.col("body")).alias("removed"),
        closed.alias("closed"),
    )


def report_testcase_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Test cases, failures and errors in each cleaned report."""
    reports = read_table(spark, tables, "spool_reports").filter(F.col("body").isNotNull())
    kept = strip_trailer(F.col("body"))
    return reports.select(
        "report_id",
        "run_id",
        count_occurrences(kept, "<testcase ").alias("testcases"),
        count_occurrences(kept, "<failure>").alias("failures"),
        count_occurrences(kept, "<error>").alias("errors"),
    )


def spool_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<report_id>.xml`` files and strip each file's trailer."""
    files = read_report_folder(spark, folder)
    return files.select(
        "report_id",
        line_count(F.col("text")).alias("n_lines"),
        strip_trailer(F.col("text")).alias("body"),
    )


# Spooled reports against verdicts per run in plain SQL (DuckDB dialect), an independent check.
RUN_REPORT_RECONCILIATION_SQL = CALL_VERDICTS_SQL + """,
split AS (
  SELECT report_id, run_id, regexp_extract_all(body, '[^\\n]*\\n|[^\\n]+') AS parts
  FROM spool_reports WHERE body IS NOT NULL
),
kept AS (
  SELECT run_id, array_to_string(list_slice(parts, 1, greatest(len(parts) - 3, 0)), '') AS body
  FROM split
),
reported AS (
  SELECT run_id, count(*) AS reports,
         sum((length(body) - length(replace(body, '<testcase ', ''))) // 10) AS testcases,
         sum((length(body) - length(replace(body, '<failure>', ''))) // 9) AS failures,
         sum((length(body) - length(replace(body, '<error>', ''))) // 7) AS errors
  FROM kept GROUP BY run_id
),
recorded AS (
  SELECT run_id, count(*) AS calls,
         count(*) FILTER (WHERE verdict = 'failed') AS failed,
         count(*) FILTER (WHERE verdict = 'errored') AS errored
  FROM verdicts GROUP BY run_id
),
joined AS (
  SELECT coalesce(p.run_id, c.run_id) AS run_id,
         CAST(coalesce(p.reports, 0) AS BIGINT) AS reports,
         CAST(coalesce(p.testcases, 0) AS BIGINT) AS reported_testcases,
         CAST(coalesce(p.failures, 0) AS BIGINT) AS reported_failures,
         CAST(coalesce(p.errors, 0) AS BIGINT) AS reported_errors,
         CAST(coalesce(c.calls, 0) AS BIGINT) AS calls,
         CAST(coalesce(c.failed, 0) AS BIGINT) AS failed,
         CAST(coalesce(c.errored, 0) AS BIGINT) AS errored
  FROM reported p FULL JOIN recorded c ON p.run_id = c.run_id
)
SELECT *, reported_testcases = calls AND reported_failures = failed AND reported_errors = errored AS consistent
FROM joined
"""


def run_report_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: what its spooled reports say against what its verdict table says.

    Reports (non-null bodies, trailer removed) give test cases, failures and
    errors per run; the verdicts give distinct calls, failed and errored per
    run.  One row per run found on either side; ``consistent`` is true when
    the three pairs agree (a side without rows counts as zeros).  Both sides
    are hash aggregates by run, combined on the map side, so a run holding a
    third of all calls is pre-counted on every task; the join then meets one
    row per run from each side.
    """
    reported = report_testcase_counts(spark, tables).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("testcases").alias("reported_testcases"),
        F.sum("failures").alias("reported_failures"),
        F.sum("errors").alias("reported_errors"),
    )
    recorded = call_verdicts(spark, tables).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("verdict") == FAILED).alias("failed"),
        F.count_if(F.col("verdict") == ERRORED).alias("errored"),
    )
    counts = ("reports", "reported_testcases", "reported_failures", "reported_errors", "calls", "failed", "errored")
    joined = reported.join(recorded, "run_id", "full").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    consistent = (
        (F.col("reported_testcases") == F.col("calls"))
        & (F.col("reported_failures") == F.col("failed"))
        & (F.col("reported_errors") == F.col("errored"))
    )
    return joined.withColumn("consistent", consistent)


def report_testcase_load(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load the test cases of all spooled reports, and set aside reports that are not intact.

    A report is intact if it is a well-formed XML document once its trailer is gone; null
    and empty ones are not.  Each report is parsed once and written under ``out_dir`` (a
    fresh folder by default), with its cases in ``intact=true``, or with its body as it
    came in ``intact=false``, so the two hold every report.  The folder must not exist yet.
    Returns one row per test case.
    """
    out = out_dir or fresh_dir(spark, "report_testcases")
    reports = read_table(spark, tables, "spool_reports")
    parsed = reports.withColumn("cases", testcases(strip_trailer(F.col("body"))))
    intact = F.col("cases").isNotNull()
    body = F.when(~intact, F.col("body")).alias("body")
    parsed.select("report_id", "run_id", "file_name", "spooled_at", "cases", body, intact.alias("intact")).write.partitionBy(
        "intact"
    ).parquet(out)
    loaded = spark.read.schema(f"report_id long, run_id long, cases {TESTCASES_DDL}, intact boolean").parquet(out)
    cases = loaded.filter("intact").select("report_id", "run_id", F.explode("cases").alias("case"))
    return cases.select(
        "report_id", "case.position", "run_id", "case.classname", "case.name", "case.seconds", "case.outcome", "case.message"
    )
