"""Jobs against their plain-SQL statements, run by DuckDB over the same Parquet tables."""

from collections import Counter

import duckdb
import pytest

from decimal_analytics.plans import allocation, calls, checks, coverage, deployment, findings, invoices, lineitem, reports, triage, verdicts
from decimal_analytics.streaming import jobs as streams
from decimal_analytics.streaming import rollup

CASES = [
    ("lineitem_ratio_six", lineitem.ratio_six, lineitem.LINEITEM_RATIO_SIX_SQL),
    ("late_arrival_report", calls.late_arrival_report, calls.LATE_ARRIVAL_REPORT_SQL),
    ("operand_format_profile", calls.operand_format_profile, calls.OPERAND_FORMAT_PROFILE_SQL),
    ("orphan_test_calls", checks.orphan_test_calls, checks.ORPHAN_TEST_CALLS_SQL),
    ("check_catalog_normalized", checks.check_catalog_normalized, checks.CHECK_CATALOG_NORMALIZED_SQL),
    ("documents_strip_trailers", reports.documents_strip_trailers, reports.DOCUMENTS_STRIP_TRAILERS_SQL),
    ("report_testcase_counts", reports.report_testcase_counts, reports.REPORT_TESTCASE_COUNTS_SQL),
    ("multiply_calls", calls.multiply_calls, calls.MULTIPLY_CALLS_SQL),
    ("quotient_six_flags", calls.quotient_six_flags, calls.QUOTIENT_SIX_FLAGS_SQL),
    ("quotient_notices", calls.quotient_notices, calls.QUOTIENT_NOTICES_SQL),
    ("multi_target_notices", calls.multi_target_notices, calls.MULTI_TARGET_NOTICES_SQL),
    ("zero_divisor_by_test", calls.zero_divisor_by_test, calls.ZERO_DIVISOR_BY_TEST_SQL),
    ("exact_product_totals", calls.exact_product_totals, calls.EXACT_PRODUCT_TOTALS_SQL),
    ("lineitem_discount_amounts", lineitem.discount_amounts, lineitem.LINEITEM_DISCOUNT_AMOUNTS_SQL),
    ("lineitem_discount_quarantine", lineitem.discount_quarantine, lineitem.LINEITEM_DISCOUNT_QUARANTINE_SQL),
    ("spool_trailer_audit", reports.spool_trailer_audit, reports.SPOOL_TRAILER_AUDIT_SQL),
    ("spool_cleanup", reports.spool_cleanup, reports.SPOOL_CLEANUP_SQL),
    ("lineitem_discount_summary", lineitem.discount_summary, lineitem.LINEITEM_DISCOUNT_SUMMARY_SQL),
    ("lineitem_ratio_notices", lineitem.ratio_notices, lineitem.LINEITEM_RATIO_NOTICES_SQL),
    ("placeholder_expectations", checks.placeholder_expectations, checks.PLACEHOLDER_EXPECTATIONS_SQL),
    ("check_run_verdicts", verdicts.run_checks, verdicts.CHECK_RUN_VERDICTS_SQL),
    ("verdict_rollup", checks.verdict_rollup, checks.VERDICT_ROLLUP_SQL),
    ("failure_gap_histogram", checks.failure_gap_histogram, checks.FAILURE_GAP_HISTOGRAM_SQL),
    ("flaky_tests", checks.flaky_tests, checks.FLAKY_TESTS_SQL),
    ("top_failing_tests", checks.top_failing_tests, checks.TOP_FAILING_TESTS_SQL),
    ("daily_suite_pass_rate", checks.daily_suite_pass_rate, checks.DAILY_SUITE_PASS_RATE_SQL),
    ("verdict_regressions", checks.verdict_regressions, checks.VERDICT_REGRESSIONS_SQL),
    ("run_report_reconciliation", reports.run_report_reconciliation, reports.RUN_REPORT_RECONCILIATION_SQL),
    ("integer_results", calls.integer_results, calls.INTEGER_RESULTS_SQL),
    ("rounding_rule_mismatches", checks.rounding_rule_mismatches, checks.ROUNDING_RULE_MISMATCHES_SQL),
    ("divide_and_notify", calls.divide_and_notify, calls.DIVIDE_AND_NOTIFY_SQL),
    ("stream_multiply_calls", streams.stream_multiply_calls, calls.MULTIPLY_CALLS_SQL),
    ("stream_quarantine", streams.stream_quarantine, calls.CALL_QUARANTINE_SQL),
    ("stream_verdict_upsert", streams.stream_verdict_upsert, verdicts.CHECK_RUN_VERDICTS_SQL),
    ("events_stream_notices", streams.events_stream_notices, streams.EVENTS_STREAM_NOTICES_SQL),
    ("lineitem_ratio_integers", lineitem.ratio_integers, lineitem.LINEITEM_RATIO_INTEGERS_SQL),
    ("lineitem_rounding_reconcile", lineitem.rounding_reconcile, lineitem.LINEITEM_ROUNDING_RECONCILE_SQL),
    ("lineitem_rounding_rollup", lineitem.rounding_rollup, lineitem.LINEITEM_ROUNDING_ROLLUP_SQL),
    ("divide_calls", calls.divide_calls, calls.DIVIDE_CALLS_SQL),
    ("lineitem_unit_prices", lineitem.unit_prices, lineitem.LINEITEM_UNIT_PRICES_SQL),
    ("lineitem_sql_functions", lineitem.sql_functions, lineitem.LINEITEM_SQL_FUNCTIONS_SQL),
    ("sql_routines_deploy", calls.sql_routines_deploy, calls.SQL_ROUTINES_DEPLOY_SQL),
    ("heavy_tests_approx", calls.heavy_tests_approx, calls.HEAVY_TESTS_APPROX_SQL),
    ("scale_sensitive_calls", calls.scale_sensitive_calls, calls.SCALE_SENSITIVE_CALLS_SQL),
    ("order_total_allocation", allocation.order_total_allocation, allocation.ORDER_TOTAL_ALLOCATION_SQL),
    ("failure_episodes", findings.failure_episodes, findings.FAILURE_EPISODES_SQL),
    ("conflicting_expectations", findings.conflicting_expectations, findings.CONFLICTING_EXPECTATIONS_SQL),
    ("deploy_and_test", deployment.deploy_and_test, deployment.DEPLOY_AND_TEST_SQL),
    ("case_coverage", coverage.case_coverage, coverage.CASE_COVERAGE_SQL),
    ("smoke_check_set", coverage.smoke_check_set, coverage.SMOKE_CHECK_SET_SQL),
    ("failure_triage", triage.failure_triage, triage.FAILURE_TRIAGE_SQL),
    ("expectation_fill", triage.expectation_fill, triage.EXPECTATION_FILL_SQL),
    ("order_invoices", invoices.order_invoices, invoices.ORDER_INVOICES_SQL),
    ("stream_verdict_rollup", rollup.stream_verdict_rollup, checks.VERDICT_ROLLUP_SQL),
    ("per_run_scale_results", calls.per_run_scale_results, calls.PER_RUN_SCALE_RESULTS_SQL),
]
TABLES = ("lineitem", "orders", "check_calls", "check_tests", "check_runs", "documents", "spool_reports", "expected_updates", "events")


def _duckdb(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, size, name, job, sql):
    base = str(data_root / size)
    got = Counter(tuple(r) for r in job(spark, base).collect())
    want = Counter(_duckdb(base, sql))
    assert got == want
