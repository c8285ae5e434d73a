"""SQL routines, xUnit export and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from decimal_analytics.functions.sql import register_sql
from decimal_analytics.plans import calls, checks, lineitem, reports
from decimal_analytics.plans.verdicts import call_verdicts, run_checks
from decimal_analytics.sources.xunit import read_verdicts, write_verdicts


def test_sql_routines(spark):
    assert register_sql(spark) == ["dec_multiply", "dec_divide"]
    register_sql(spark)  # publishing again replaces the definitions
    row = spark.sql(
        "SELECT dec_multiply('1.2', 2) p, dec_divide(2, 3) q, dec_divide(-5, 2) r, "
        "dec_multiply(NULL, 1) n, dec_multiply(0.0000005, 1) h"
    ).first()
    assert str(row.p) == "2.400000000000"
    assert str(row.q) == "0.66666666666666666667"
    assert str(row.r) == "-2.50000000000000000000"
    assert row.n is None
    assert str(row.h) == "0.000001000000"
    with pytest.raises(Exception, match="zero_divisor"):
        spark.sql("SELECT dec_divide(1, 0.0000004)").collect()
    with pytest.raises(Exception):
        spark.sql("SELECT dec_multiply(1000000000000, 1)").collect()


def test_sql_routines_over_calls(spark, sf0001):
    rows = calls.sql_routines_deploy(spark, sf0001)
    assert rows.count() == spark.read.parquet(f"{sf0001}/check_calls.parquet").count()
    assert rows.filter(F.col("product").isNotNull() | F.col("quotient").isNotNull()).count() > 0


def test_xunit_round_trip_special_text(spark, tmp_path):
    # Made-up verdict text with markup characters, quotes and non-ASCII letters.
    rows = [
        ("1", " core. divide ", "failed", "5 <> 6 & <x> \"q\" 'é' ✓"),
        ("2", "unknown", "passed", None),
        ("3", "a.b.c", "errored", "zero_divisor"),
    ]
    df = spark.createDataFrame(rows, "name string, classname string, verdict string, detail string")
    write_verdicts(df.repartition(3), str(tmp_path / "x"))
    back = sorted(tuple(r) for r in read_verdicts(spark, str(tmp_path / "x")).collect())
    assert back == [
        ("1", " core. divide ", "failed", "5 <> 6 & <x> \"q\" 'é' ✓"),
        ("2", "unknown", "passed", None),
        ("3", "a.b.c", "errored", "zero_divisor"),
    ]


def test_run_checks_writes_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    written = run_checks(spark, sf0001, out)
    assert written.count() == call_verdicts(spark, sf0001).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == written.filter("verdict = 'errored'").count()
    xml = read_verdicts(spark, f"{out}/xunit")
    assert xml.count() == written.count()
    runs = {p.name for p in (tmp_path / "run" / "xunit").iterdir() if p.name.startswith("run_id=")}
    assert len(runs) == written.select("run_id").distinct().count()
    rollup = spark.read.parquet(f"{out}/rollup")
    assert rollup.filter("level_id = 7").first().checks == written.count()


def test_xunit_export_round_trip(spark, sf0001, tmp_path):
    back = checks.xunit_export_roundtrip(spark, sf0001, str(tmp_path / "x"))
    verdicts = call_verdicts(spark, sf0001)
    assert back.count() == verdicts.count()
    joined = back.join(verdicts.withColumnRenamed("detail", "want"), "call_id")
    assert joined.filter(F.col("outcome") != F.col("verdict")).count() == 0
    assert joined.filter(~F.col("detail").eqNullSafe(F.col("want"))).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf0001):
    frames = [
        lineitem.discount_summary(spark, sf0001),
        lineitem.rounding_rollup(spark, sf0001),
        call_verdicts(spark, sf0001),
        checks.verdict_rollup(spark, sf0001),
        reports.spool_trailer_audit(spark, sf0001),
        calls.quotient_quantiles_approx(spark, sf0001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_projection_reaches_scan(spark, sf0001):
    plan = _plan(lineitem.discount_amounts(spark, sf0001))
    assert "Exchange" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "l_tax" not in scan and "l_shipdate" not in scan


def test_rollup_single_exchange(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(lineitem.rounding_rollup(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_verdict_join_reuses_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(call_verdicts(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Calls: one exchange.  Corrections: one per (call, instant), then one per
    # call over the already reduced rows.  The join adds none.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("ShuffledHashJoin") == 1
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_run_xunit_reports_count_each_runs_verdicts(spark, data_root, tmp_path, size):
    from collections import Counter

    from decimal_analytics.plans.verdicts import run_xunit_reports

    base = str(data_root / size)
    got = {tuple(r) for r in run_xunit_reports(spark, base, str(tmp_path / "run")).collect()}
    tally = Counter()
    for r in call_verdicts(spark, base).collect():
        tally[(r.run_id, "cases")] += 1
        tally[(r.run_id, r.verdict)] += 1
    runs = {run for run, _ in tally}
    want = {(run, tally[(run, "cases")], tally[(run, "failed")], tally[(run, "errored")]) for run in runs}
    assert got == want
