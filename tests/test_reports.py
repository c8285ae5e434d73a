"""Verdict reports against plain-Python computations over the reference verdicts."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_CEILING, ROUND_DOWN, ROUND_FLOOR, ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from decimal_analytics.plans import calls as call_jobs
from decimal_analytics.plans import checks

from reference_checks import latest_deliveries, result, status, verdicts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, data_root):
    base = data_root / request.param

    def naive(value):
        if isinstance(value, dt.datetime) and value.tzinfo is not None:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value

    def read(name):
        rows = pq.read_table(base / f"{name}.parquet").to_pylist()
        return [{k: naive(v) for k, v in row.items()} for row in rows]

    calls = read("check_calls")
    updates = [(u["call_id"], u["expected"], u["updated_at"]) for u in read("expected_updates")]
    tests = {t["test_id"]: t for t in read("check_tests")}
    runs = {r["run_id"]: r for r in read("check_runs")}
    latest = {c["call_id"]: c for c in latest_deliveries(calls)}
    return str(base), calls, verdicts(calls, updates), tests, runs, latest


def _day(ts):
    return ts.date()


def test_verdict_rollup(spark, world):
    base, _, v, tests, _, _ = world
    counts = defaultdict(Counter)
    for run_id, test_id, st, act, exp, verdict, det in v.values():
        t = tests.get(test_id)
        key = (t["suite_path"], t["suite"], t["context"]) if t else (None, None, None)
        for level, width in ((0, 3), (1, 2), (3, 1), (7, 0)):
            counts[key[:width] + (None,) * (3 - width) + (level,)][verdict] += 1
    want = {k: (sum(c.values()), c["passed"], c["failed"], c["errored"]) for k, c in counts.items()}
    got = {(r.suite_path, r.suite, r.context, r.level_id): (r.checks, r.passed, r.failed, r.errored) for r in checks.verdict_rollup(spark, base).collect()}
    assert got == want


def test_run_totals(spark, world):
    base, _, v, _, runs, _ = world
    per_run = defaultdict(Counter)
    for run_id, _, _, _, _, verdict, _ in v.values():
        per_run[run_id][verdict] += 1
    got = {r.run_id: tuple(r)[1:] for r in checks.run_totals(spark, base).collect()}
    for run_id, r in runs.items():
        c = per_run.get(run_id, Counter())
        duration = None
        if r["ended_at"] is not None:
            duration = (r["ended_at"] - r["started_at"]) // dt.timedelta(microseconds=1)
        assert got[run_id] == (r["started_at"], r["ended_at"] is not None, duration, sum(c.values()), c["passed"], c["failed"], c["errored"])
    assert len(got) == len(runs)


def test_failure_reports(spark, world):
    base, _, v, tests, runs, latest = world
    failing = defaultdict(list)
    per_test = defaultdict(Counter)
    gaps = Counter()
    for call_id, (run_id, test_id, st, act, exp, verdict, det) in v.items():
        if verdict == "failed" and act is not None and exp is not None:
            gap = act - exp
            gaps[gap if abs(gap) < Decimal(10) ** 38 else None] += 1
        if test_id is None:
            continue
        per_test[test_id][verdict] += 1
        if verdict in ("failed", "errored"):
            failing[test_id].append((latest[call_id]["called_at"], call_id, run_id, verdict))
    got = {r.test_id: (r.called_at, r.call_id, r.run_id, r.verdict) for r in checks.first_failure_per_test(spark, base).collect()}
    assert got == {t: min(rows) for t, rows in failing.items()}
    got = {r.gap: r.calls for r in checks.failure_gap_histogram(spark, base).collect()}
    assert got == dict(gaps)
    flaky = {t: (tests[t]["test_name"] if t in tests else None, c["passed"], c["failed"], c["errored"]) for t, c in per_test.items() if c["passed"] and c["failed"]}
    assert {r.test_id: tuple(r)[1:] for r in checks.flaky_tests(spark, base).collect()} == flaky
    ranked = sorted(((-c["failed"], t) for t, c in per_test.items() if c["failed"]))[:20]
    want_top = [(i + 1, t, tests[t]["test_name"] if t in tests else None, -f) for i, (f, t) in enumerate(ranked)]
    assert sorted(tuple(r) for r in checks.top_failing_tests(spark, base).collect()) == want_top


def test_placeholders_and_pass_rates(spark, world):
    base, _, v, tests, _, latest = world
    per_test = defaultdict(lambda: [0, 0, 0])
    rates = defaultdict(lambda: [0, 0])
    for call_id, (run_id, test_id, st, act, exp, verdict, det) in v.items():
        t = tests.get(test_id)
        key = (_day(latest[call_id]["called_at"]), t["suite"] if t else None)
        rates[key][0] += 1
        rates[key][1] += verdict == "passed"
        if test_id is None:
            continue
        per_test[test_id][0] += 1
        per_test[test_id][1] += exp == 1
        per_test[test_id][2] += exp is None
    got = {r.test_id: (r.calls, r.placeholder, r.missing, r.unfilled) for r in checks.placeholder_expectations(spark, base).collect()}
    assert got == {t: (n, p, m, p + m == n and p >= 1) for t, (n, p, m) in per_test.items()}
    got = {(r.day, r.suite): (r.checks, r.passed, r.pass_rate) for r in checks.daily_suite_pass_rate(spark, base).collect()}
    assert got == {k: (n, p, p / n) for k, (n, p) in rates.items()}


def test_rounding_rules(spark, world):
    base, _, v, _, _, latest = world
    want = {}
    for call_id, (run_id, test_id, st, act, exp, verdict, det) in v.items():
        if verdict != "failed" or exp is None:
            continue
        c = latest[call_id]
        _, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if va is None:
            continue
        r = result(o, va, vb)
        for name, mode in (("half_even", ROUND_HALF_EVEN), ("toward_zero", ROUND_DOWN), ("floor", ROUND_FLOOR), ("ceiling", ROUND_CEILING)):
            if r.quantize(Decimal(1), rounding=mode) == exp:
                want[call_id] = (test_id, name)
                break
    got = {r.call_id: (r.test_id, r.rule) for r in checks.rounding_rule_mismatches(spark, base).collect()}
    assert got == want


def test_rounding_rules_carry_one_wide_result(spark):
    schema = "call_id bigint, test_id bigint, op string, a_raw string, b_raw string, expected decimal(38,0), attempt int"
    rows = [(1, 1, "multiply", "2.5", "1", 2, 1), (2, 1, "divide", "-7", "2", -3, 1), (3, 1, "divide", "1", "0", 1, 1)]
    calls = spark.createDataFrame([(*r[:5], Decimal(r[5]), r[6]) for r in rows], schema)
    found = checks.results_by_rule(calls)
    assert [n for n, kind in found.dtypes if kind == "decimal(38,0)"] == ["actual", "expected"]
    names = [f"rule_{n}" for n in ("half_even", "toward_zero", "floor", "ceiling")]
    got = {r.call_id: (r.actual, *[r[n] for n in names]) for r in found.collect()}
    assert got == {1: (3, -1, -1, -1, 0), 2: (-4, 0, 1, 0, 1), 3: (None,) * 5}


def test_regressions(spark, world):
    base, _, v, _, runs, _ = world
    bad = defaultdict(bool)
    for run_id, test_id, st, act, exp, verdict, det in v.values():
        if test_id is not None and run_id in runs:
            bad[(test_id, run_id)] |= verdict in ("failed", "errored")
    by_test = defaultdict(list)
    for (test_id, run_id), b in bad.items():
        by_test[test_id].append((runs[run_id]["started_at"], run_id, b))
    want = set()
    for test_id, rows in by_test.items():
        rows.sort()
        for prev, cur in zip(rows, rows[1:]):
            if cur[2] and not prev[2]:
                want.add((test_id, cur[1], prev[1]))
    got = {tuple(r) for r in checks.verdict_regressions(spark, base).collect()}
    assert got == want


def test_approximate_reports(spark, world):
    base, calls, v, _, _, latest = world
    failing = defaultdict(set)
    days = set()
    for call_id, (run_id, test_id, st, act, exp, verdict, det) in v.items():
        day = _day(latest[call_id]["called_at"])
        days.add(day)
        if test_id is not None and verdict in ("failed", "errored"):
            failing[day].add(test_id)
    got = {r.day: r.failing_tests for r in checks.failing_tests_approx_distinct(spark, base).collect()}
    assert set(got) == days
    for day in days:
        exact = len(failing[day])
        assert abs(got[day] - exact) <= 0.05 * exact

    n = len(calls)
    share = Counter(c["test_id"] for c in calls if c["test_id"] is not None)
    got = {r.test_id: r.share for r in call_jobs.heavy_tests_approx(spark, base).collect()}
    for t, rows in share.items():
        if rows / n >= 0.01:
            assert t in got
        if rows / n < 0.005:
            assert t not in got
    for t, s in got.items():
        assert abs(s - share[t] / n) <= 0.0025

    xs = defaultdict(list)
    for c in latest.values():
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "divide" and st == "ok":
            xs[c["test_id"]].append(float(result(o, va, vb)))
    got = {r.test_id: (r.n, r.p50, r.p99) for r in call_jobs.quotient_quantiles_approx(spark, base).collect()}
    assert set(got) == set(xs)
    for t, values in xs.items():
        values.sort()
        n_t, p50, p99 = got[t]
        assert n_t == len(values)
        for q, value in ((0.5, p50), (0.99, p99)):
            lo = values[max(1, math.floor((q - 0.01) * n_t)) - 1]
            hi = values[min(n_t, math.ceil((q + 0.01) * n_t)) - 1]
            assert lo <= value <= hi


def test_zero_divisors_by_test(spark, world):
    base, _, _, _, _, latest = world
    counts = defaultdict(lambda: [0, 0])
    for c in latest.values():
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "divide":
            counts[c["test_id"]][0] += 1
            counts[c["test_id"]][1] += st == "zero_divisor"
    got = {r.test_id: (r.divisions, r.zero_divisors, r.share) for r in call_jobs.zero_divisor_by_test(spark, base).collect()}
    assert got == {t: (d, z, z / d) for t, (d, z) in counts.items()}


def test_previous_in_order_across_and_within_buckets(spark):
    from decimal_analytics.operators.ordering import previous_in_order

    base = dt.datetime(2026, 3, 1, 10, 0)
    rows = [
        (1, 10, base, True),
        (1, 11, base + dt.timedelta(minutes=5), False),
        (1, 9, base + dt.timedelta(minutes=5), True),  # same instant: run 9 comes first
        (1, 12, base + dt.timedelta(hours=3), True),  # next bucket, two buckets later
        (2, 20, base + dt.timedelta(days=1), False),
    ]
    df = spark.createDataFrame(rows, "test_id bigint, run_id bigint, started_at timestamp, bad boolean")
    got = {(r.test_id, r.run_id): (r.previous_run_id, r.previous_bad) for r in previous_in_order(df, "test_id", "started_at", "run_id", "bad").collect()}
    assert got == {
        (1, 10): (None, None),
        (1, 9): (10, True),
        (1, 11): (9, True),
        (1, 12): (11, False),
        (2, 20): (None, None),
    }


def _strip_three(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    return "".join(lines[: max(len(lines) - 3, 0)])


def test_run_report_reconciliation(spark, world):
    from decimal_analytics.plans import reports

    base, _, v, _, _, _ = world
    reported = defaultdict(lambda: [0, 0, 0, 0])
    for r in pq.read_table(f"{base}/spool_reports.parquet").to_pylist():
        if r["body"] is None:
            continue
        kept = _strip_three(r["body"])
        counts = reported[r["run_id"]]
        counts[0] += 1
        counts[1] += kept.count("<testcase ")
        counts[2] += kept.count("<failure>")
        counts[3] += kept.count("<error>")
    recorded = defaultdict(lambda: [0, 0, 0])
    for run_id, _, _, _, _, verdict, _ in v.values():
        recorded[run_id][0] += 1
        recorded[run_id][1] += verdict == "failed"
        recorded[run_id][2] += verdict == "errored"
    want = {}
    for run in set(reported) | set(recorded):
        rep, rec = reported.get(run, [0, 0, 0, 0]), recorded.get(run, [0, 0, 0])
        want[run] = (*rep, *rec, rep[1:] == rec)
    got = {r.run_id: tuple(r)[1:] for r in reports.run_report_reconciliation(spark, base).collect()}
    assert got == want


def test_correction_impact(spark, world):
    from reference_checks import latest_corrections

    base, _, v, _, _, latest = world
    updates = [
        (u["call_id"], u["expected"], u["updated_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
        for u in pq.read_table(f"{base}/expected_updates.parquet").to_pylist()
    ]
    in_effect = latest_corrections(updates)
    when = {}
    for call_id, _, updated_at in updates:
        when[call_id] = max(when.get(call_id, updated_at), updated_at)
    want = {}
    for call_id, (_, test_id, st, act, exp, verdict, _) in v.items():
        if call_id not in in_effect:
            continue
        own = latest[call_id]["expected"]
        if st in ("bad_operation", "bad_operand", "zero_divisor"):
            before = "errored"
        else:
            before = "passed" if act == own else "failed"
        if before != verdict:
            want[call_id] = (test_id, act, own, exp, when[call_id], before, verdict)
    got = {r.call_id: tuple(r)[1:] for r in checks.correction_impact(spark, base).collect()}
    assert got == want
