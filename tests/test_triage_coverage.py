"""Causes, proposals, case coverage, check selection, invoices and live counts on rows that the tests make up."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from decimal_analytics.plans.checks import verdict_rollup
from decimal_analytics.plans.coverage import cases_tested, covering_checks
from decimal_analytics.plans.invoices import computed_lines, invoice_totals, order_invoices
from decimal_analytics.plans.triage import expectation_fill, failure_cause, failure_triage, judged_calculations, proposals
from decimal_analytics.sources import read_table
from decimal_analytics.streaming.rollup import current_rollup, stream_verdict_rollup


def made_up_calls(spark, rows):
    """Calls (call_id, op, a_raw, b_raw, expected), each delivered once."""
    calls = spark.createDataFrame(rows, "call_id long, op string, a_raw string, b_raw string, e long")
    return calls.selectExpr("*", "7L run_id", "1L test_id", "1 attempt", "cast(e as decimal(38,0)) expected")


@pytest.fixture
def no_updates(spark):
    return spark.createDataFrame([], "call_id long, expected decimal(38,0), updated_at timestamp")


def test_each_failure_has_its_first_cause(spark, no_updates):
    cases = [
        ("power", "1", "2", 3, "bad_operation"), ("divide", "x", None, 3, "bad_operand"), ("divide", None, "0", 3, "null_input"),
        ("divide", "1", "0", 1, "zero_divisor"), ("divide", "9", "2", None, "no_expectation"), ("divide", "9", "2", 1, "placeholder"),
        ("divide", "9", "2", 4, "rounding"), ("divide", "-9", "2", -4, "rounding"), ("multiply", "2.5", "1", 2, "rounding"),
        ("divide", "9", "2", 18, "other_calculation"), ("divide", "2", "9", 5, "other_calculation"),
        ("multiply", "9.0", "2e0", 5, "other_calculation"), ("multiply", "0", "5", 8, "unexplained"), ("divide", "9", "2", 7, "unexplained"),
    ]
    calls = made_up_calls(spark, [(i, *c[:4]) for i, c in enumerate(cases)])
    found = judged_calculations(calls, no_updates).select("call_id", failure_cause()).collect()
    assert {i: cause for i, cause in found} == {i: c[4] for i, c in enumerate(cases)}


def test_causes_are_listed_by_owner(spark, sf0001, tmp_path):
    out = str(tmp_path / "lists")
    found = failure_triage(spark, sf0001, out)
    lists = spark.read.parquet(out).groupBy("list").agg(F.count_distinct("owner"), F.count("*").alias("n")).collect()
    assert all(owners <= 1 for _, owners, _ in lists) and sum(r.n for r in lists) == found.count()


def test_only_a_clear_majority_is_proposed(spark, no_updates):
    rows = [(1, "multiply", "2", "3", None), (2, "multiply", "3.0", "2", 1), (3, "multiply", "3", "2", 7), (4, "multiply", "2", "3", 7),
            (5, "multiply", "2", "3", 6), (6, "divide", "2", "3", None), (7, "divide", "3", "2", 2), (8, "divide", "8", "2", None),
            (9, "divide", "8", "2", 4), (10, "divide", "8", "2", 5), (11, "divide", "2", "2", 1), (12, "divide", "2", "2", None)]
    found = proposals(judged_calculations(made_up_calls(spark, rows), no_updates)).collect()
    # 6 has no other caller, 8 a tie; 11 expects 1 and is right, so it is no placeholder.
    assert sorted(map(tuple, found)) == [(1, 7, 2, 3), (2, 7, 2, 3), (12, 1, 1, 1)]


def test_proposals_can_be_merged_as_corrections(spark, sf0001, tmp_path):
    found = expectation_fill(spark, sf0001, str(tmp_path))
    corrections = spark.read.parquet(f"{tmp_path}/corrections")
    assert corrections.dtypes == read_table(spark, sf0001, "expected_updates").dtypes
    assert Counter(corrections.select("call_id", "expected").collect()) == Counter(found.select("call_id", "proposed").collect())


def test_gaps_are_listed(spark):
    calls = made_up_calls(spark, [(1, " DIVIDE", "0.6", "0.1", 1), (2, "divide", "-11", "2", 1), (3, "multiply", "0.5", "1", 1), (4, "divide", "1", "0", 1)])
    tests = spark.createDataFrame(
        [(1, " Divide ", True), (2, "multiply", True), (3, "divide", False), (4, "other", True), (5, None, True)],
        "test_id long, context string, enabled boolean",
    )
    found = {(r.test_id, r.arithmetic_case): r.calls for r in cases_tested(calls, tests).collect()}
    divide = {"negative": 1, "fraction": 1, "null_input": 0, "bad_operand": 0, "zero_divisor": 1, "six": 1}
    assert found == {(1, k): n for k, n in divide.items()} | {(2, k): 0 for k in list(divide)[:4]}


def greedy(caught):
    """The same choice, one check at a time."""
    done, rows = set(), []
    while best := max(caught, key=lambda t: (len(caught[t] - done), -t), default=None):
        new = len(caught[best] - done)
        if not new:
            break
        done |= caught[best]
        rows.append((len(rows) + 1, best, new, len(done)))
    return rows


@pytest.mark.parametrize("seed,checks,runs,share", [(1, 60, 200, 0.03), (2, 40, 60, 0.2), (3, 1, 1, 1)])
def test_choosing_many_checks_at_once_equals_one_by_one(spark, seed, checks, runs, share):
    chance = random.Random(seed)
    caught = {t: {r for r in range(runs) if chance.random() < share} for t in range(1, checks + 1)}
    pairs = spark.createDataFrame([(t, r) for t, found in caught.items() for r in found], "test_id long, run_id long")
    assert sorted(map(tuple, covering_checks(pairs).collect())) == greedy(caught)


def test_no_problem_needs_no_check(spark):
    assert covering_checks(spark.createDataFrame([], "test_id long, run_id long")).collect() == []


def test_invoices_are_exact(spark):
    rows = [(1, 0.1, 0.05, 0.08)] * 3 + [(2, 10.0, 1.5, 0.0), (2, None, 0.0, 0.0), (3, 10.0, 0.0, None), (4, float("nan"), 0.0, 0.0),
            (5, 1e12, 0.0, 0.0), (6, -0.005, 0.0, 1.0), (7, 999999999999.0, 0.0, 1.0), (None, 1.0, 0.0, 0.0)]
    lines = spark.createDataFrame(rows, "l_orderkey long, l_extendedprice double, l_discount double, l_tax double")
    found = {r.l_orderkey: (r.status, r.lines, r.net, r.tax, r.gross) for r in invoice_totals(computed_lines(lines)).collect()}
    money = [Decimal(x) for x in ("0.29", "0.02", "0.31", "-0.01", "-0.02", "1.00", "0.00", "999999999999.00", "1999999999998.00")]
    assert found == {
        1: ("ok", 3, *money[:3]), 2: ("bad_operand", 2, None, None, None), 3: ("null_input", 1, None, None, None),
        4: ("bad_operand", 1, None, None, None), 5: ("bad_operand", 1, None, None, None), 6: ("ok", 1, money[3], money[3], money[4]),
        7: ("ok", 1, money[7], money[7], money[8]), None: ("ok", 1, money[5], money[6], money[5]),
    }


def test_lines_are_invoiced_or_set_aside(spark, odd, tmp_path):
    invoices = order_invoices(spark, odd, str(tmp_path))
    held = spark.read.parquet(f"{tmp_path}/quarantine")
    orders, lines = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("orders", "lineitem"))
    lost = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti").count()
    assert invoices.agg(F.sum("lines")).first()[0] + lost == lines.count()
    assert held.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti").count() == lost
    assert {r[0] for r in invoices.filter("status <> 'ok'").select("o_orderkey").collect()} <= {r[0] for r in held.select("l_orderkey").collect()}


def test_live_counts_in_any_order_and_after_a_stop(spark, odd, tmp_path):
    """Files arrive newest first, corrections before their calls; the stream stops and starts between them."""
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    read_table(spark, odd, "check_tests").write.parquet(f"{tables}/check_tests.parquet")

    def deliver(name, part):
        rows = read_table(spark, odd, name)
        newest_first = Window.orderBy(F.desc("updated_at" if name == "expected_updates" else "attempt"), F.hash(*rows.columns))
        third = rows.withColumn("part", F.ntile(3).over(newest_first)).filter(F.col("part") == part + 1)
        third.drop("part").coalesce(1).write.parquet(f"{tables}/{name}-{part}.parquet")

    deliver("expected_updates", 0)
    deliver("check_calls", 0)
    stream_verdict_rollup(spark, tables, out, max_files=1)
    deliver("check_calls", 1)
    deliver("expected_updates", 1)
    halfway = Counter(map(tuple, stream_verdict_rollup(spark, tables, out, max_files=1).collect()))
    assert halfway == Counter(map(tuple, verdict_rollup(spark, tables).collect()))
    deliver("expected_updates", 2)
    deliver("check_calls", 2)
    stream_verdict_rollup(spark, tables, out, max_files=1)
    stream_verdict_rollup(spark, tables, out, max_files=1)
    found = Counter(map(tuple, current_rollup(spark, tables, out).collect()))
    assert found == Counter(map(tuple, verdict_rollup(spark, odd).collect()))
