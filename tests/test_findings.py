"""Episodes, disputes, published routines, allocation and report loading on rows that the tests make up."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from decimal_analytics.operators.ordering import number_rows
from decimal_analytics.plans.allocation import allocate
from decimal_analytics.plans.deployment import publish, results_by_name
from decimal_analytics.plans.findings import bad_series, disputed
from decimal_analytics.operators.calls import with_call_status
from decimal_analytics.plans.reports import report_testcase_load
from decimal_analytics.sources.testcases import parse_testcases


def test_series_equal_a_plain_walk(spark):
    chance = random.Random(5)
    rows = [(t, r, r // 3, chance.random() < 0.6) for t in range(6) for r in range(chance.choice([1, 5, 90]))]
    runs = spark.createDataFrame(rows, "test_id long, run_id long, second long, bad boolean")
    runs = runs.select("test_id", "run_id", F.timestamp_seconds("second").alias("started_at"), "bad").repartition(6)
    want = set()
    for test in range(6):
        series = []
        for _, run, _, bad in [*sorted(r for r in rows if r[0] == test), (test, None, None, False)]:
            if bad:
                series.append(run)
            elif series:
                want.add((test, series[0], series[-1], len(series), run))
                series = []
    got = bad_series(runs).select("test_id", "first_run_id", "last_run_id", "runs", "fixed_run_id").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert bad_series(runs.limit(0)).collect() == []


def test_places_of_a_large_group_and_of_null(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 4 > 0, F.lit("hot")).alias("g"), (-F.col("id")).alias("x"))
    got = [(r.g, r.place, r.x) for r in number_rows(rows.repartition(9), "g", ["x"]).collect()]
    for group in ("hot", None):
        values = sorted(x for g, _, x in got if g == group)
        assert sorted((p, x) for g, p, x in got if g == group) == list(enumerate(values))


# Made-up calls: equal calculations in other spellings, with callers who disagree.
CALLS = [
    (1, "multiply", "2", "3", 6), (2, " MULTIPLY", "3.0", "2E0", 7), (3, "multiply", "+2", "03", None),
    (4, "divide", "2", "3", 1), (5, "divide", "3", "2", 2), (6, "divide", "-0", "5", 0), (7, "divide", "0", "5.0", 1),
    (8, "divide", "1", "0", 3), (9, "divide", "1", "0", 4), (10, "multiply", "x", "1", 1), (11, None, None, None, None),
]


@pytest.fixture
def calls(spark):
    rows = spark.createDataFrame(CALLS, "call_id long, op string, a_raw string, b_raw string, e int")
    return rows.selectExpr("*", "1L test_id", "1 attempt", "cast(e as decimal(38,0)) expected")


def test_disputed_calculations(spark, calls):
    updates = spark.createDataFrame([], "call_id long, expected decimal(38,0), updated_at timestamp")
    got = {tuple(r) for r in disputed(calls, updates).collect()}
    assert got == {("multiply", 2, 3, 6, 3, 2, 1), ("divide", 0, 5, 0, 2, 2, 1)}


def test_other_sessions_call_published_routines(spark, calls):
    assert publish(spark) == publish(spark)  # publishing again replaces the routines
    rows = results_by_name(with_call_status(calls), publish(spark)).select("call_id", "actual").collect()
    assert {r.call_id: r.actual for r in rows} == {1: 6, 2: 6, 3: 6, 4: 1, 5: 2, 6: 0, 7: 0} | dict.fromkeys(range(8, 12))


def shares(spark, lines, totals):
    lines = spark.createDataFrame(lines, "k long, line int, price double").repartition(3)
    found = allocate(lines, spark.createDataFrame(totals, "k long, total double"), "k", "price", "total", "line")
    return sorted(((r.k, r.line, r.price, r.share) for r in found.collect()), key=repr)


def test_shares_add_up(spark):
    chance = random.Random(2)
    lines = [(k, i, chance.choice([0.01, 33.33, 10.0, 999999999999.0, -5.5])) for k in range(40) for i in range(k % 9 + 1)]
    lines += [(100, i, 1.0) for i in range(3000)] + [(101, 1, None), (101, None, 3.0), (102, 1, 2.0), (103, 1, 1.0)]
    totals = [(k, round(chance.uniform(-1000, 1000), 3)) for k in range(40)] + [(100, 100.0), (101, 7.005), (102, None)]
    sums = {k: sum(Decimal(repr(p)) for x, _, p in lines if x == k and p is not None) for k, _ in totals}
    lines, totals = [x for x in lines if sums.get(x[0], 1)], [x for x in totals if sums[x[0]]]
    found = {}
    for k, line, price, share in shares(spark, lines, totals):
        found.setdefault(k, []).append((line, price, share))
    for k, total in totals:
        if total is None:
            continue
        cents = Decimal(repr(total)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        assert sum(s for _, _, s in found[k] if s is not None) == cents
        assert all(abs(s - cents * Decimal(repr(p)) / sums[k]) < Decimal("0.01") for _, p, s in found[k] if p is not None)
    assert [s for *_, s in found[101] if s is None] == [None] and found[102][0][2] is None and found[103][0][2] is None
    # The cents that are left go to the first lines where all remainders tie.
    assert {line for line, _, s in found[100] if s == Decimal("0.04")} == set(range(1000))


@pytest.mark.parametrize(
    "prices,total,name",
    [([1.0, -1.0], 5.0, "zero_divisor"), ([float("nan")], 5.0, "bad_operand"), ([1.0], float("inf"), "bad_operand"), ([1e12], 5.0, "bad_operand")],
)
def test_invalid_arithmetic_stops_the_job(spark, prices, total, name):
    with pytest.raises(Exception, match=name):
        shares(spark, [(1, i, p) for i, p in enumerate(prices)], [(1, total)])


# A made-up report with CDATA, entities, nesting and a time that is no number.
REPORT = """<?xml version="1.0" encoding="ISO-8859-1"?>
<testsuites><testsuite name="outer">
<testcase classname="a.b" name="x &amp; y" time=".003"/>
<testcase name="é"><failure>a &lt; b <![CDATA[<&>]]></failure><error type="E">late</error></testcase>
<testsuite><testcase name="x" time="1,5"><failure/></testcase></testsuite>
<testcase time="2E-1"><skipped>no outcome</skipped></testcase>
</testsuite></testsuites>"""


def test_cases_of_a_report():
    cases = [tuple(case.values()) for case in parse_testcases(REPORT.replace("\n", "\r\n"))]
    assert cases == [
        (1, "a.b", "x & y", 0.003, "passed", None),
        (2, None, "é", None, "errored", "late"),
        (3, None, "x", None, "failed", None),
        (4, None, None, 0.2, "passed", None),
    ]
    assert parse_testcases("<a><testcase><failure>a &lt; b <![CDATA[<&>]]></failure></testcase></a>")[0]["message"] == "a < b <&>"
    for broken in (None, "", " ", "text", "<a>", "<a/><b/>", "<a>&nope;</a>", " <?xml version='1.0'?><a/>", "<a b=1/>", "<a/>rest", "<a>\ud800</a>"):
        assert parse_testcases(broken) is None
    assert parse_testcases("<a/>\n") == []


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_loaded_and_set_aside_reports_are_all_reports(spark, data_root, tmp_path, size):
    tables, out = str(data_root / size), str(tmp_path / "out")
    cases = report_testcase_load(spark, tables, out)
    written = spark.read.parquet(out)
    reports = spark.read.parquet(f"{tables}/spool_reports.parquet")
    assert sorted(r[0] for r in written.select("report_id").collect()) == sorted(r[0] for r in reports.select("report_id").collect())
    assert written.filter("intact = 'true'").select(F.sum(F.size("cases"))).first()[0] == cases.count()
    bodies = {r.report_id: r.body for r in reports.collect()}
    assert all(r.body == bodies[r.report_id] for r in written.filter("intact = 'false'").collect())
