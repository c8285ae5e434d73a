"""Reruns into the same folder, extreme operand text, strict division and shared SQL functions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from decimal_analytics.functions import divide, operand_from_text
from decimal_analytics.functions.sql import register_sql
from decimal_analytics.plans import calls, reports, verdicts
from decimal_analytics.session import shared_dir
from decimal_analytics.sources.xunit import read_verdicts


def test_extreme_exponents_are_settled_without_a_cast(spark):
    texts = ["1e-999999999", "12.5e-30000000", "5e-2", "123456e-0005", "0.0000004e7", "1e999999999"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    operand = operand_from_text(F.col("t"))
    got = [(r.v, r.bad) for r in rows.select("i", operand.value.alias("v"), operand.bad.alias("bad")).orderBy("i").collect()]
    assert [float(v) for v, _ in got[:5]] == [0, 0, 0.05, 1.23456, 4]
    assert got[5] == (None, True)


def test_routines_trim_form_feeds_and_refuse_the_letter_f(spark, tmp_path):
    rows = [(1, "12f", "2"), (2, "\f12\f", "2"), (3, "1e-30000000", "2")]
    spark.createDataFrame(rows, "call_id long, a_raw string, b_raw string").write.parquet(f"{tmp_path}/check_calls.parquet")
    got = {r.call_id: r["product"] for r in calls.sql_routines_deploy(spark, str(tmp_path)).collect()}
    assert got[1] is None and got[2] == 24 and got[3] is None


def test_notifying_twice_keeps_one_notice_per_call(spark, sf0001, tmp_path):
    first = calls.divide_and_notify(spark, sf0001, str(tmp_path)).count()
    again = calls.divide_and_notify(spark, sf0001, str(tmp_path))
    assert again.count() == first == again.select("call_id").distinct().count()


def test_report_cleanup_replaces_its_own_output(spark, sf0001):
    first = reports.spool_cleanup(spark, sf0001).count()
    assert reports.spool_cleanup(spark, sf0001).count() == first
    assert spark.read.parquet(f"{shared_dir(spark)}/decimal_analytics/spool_cleanup").count() == first


def test_reports_name_unknown_checks(spark, sf001, tmp_path):
    verdicts.run_checks(spark, sf001, str(tmp_path))
    cases = read_verdicts(spark, f"{tmp_path}/xunit", folder_key="run_id")
    assert cases.filter("classname is null or classname = ''").count() == 0
    assert cases.filter("classname = 'unknown'").count() > 0


def test_strict_division_names_the_error(spark):
    rows = spark.sql("select cast(1 as decimal(18,6)) a, cast(0 as decimal(18,6)) b")
    assert rows.select(divide(F.col("a"), F.col("b"))).first()[0] is None
    with pytest.raises(PySparkException, match="zero_divisor"):
        rows.select(divide(F.col("a"), F.col("b"), on_error="raise")).collect()


def test_another_session_can_call_permanent_functions(spark):
    register_sql(spark, permanent=True)
    assert spark.newSession().sql("select dec_divide(1, 4)").first()[0] * 4 == 1


def test_other_decimal_places_stop_the_job(spark, tmp_path):
    calls_row = "select 1L call_id, 1L run_id, 1L test_id, 'divide' op, '1' a_raw, '2' b_raw, 1 attempt"
    spark.sql(calls_row).write.parquet(f"{tmp_path}/check_calls.parquet")
    spark.sql("select 1L run_id, 3 decimal_places").write.parquet(f"{tmp_path}/check_runs.parquet")
    with pytest.raises(PySparkException, match="decimal places: 3"):
        calls.per_run_scale_results(spark, str(tmp_path)).collect()
