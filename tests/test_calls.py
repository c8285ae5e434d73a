"""Check-call jobs against the plain-Python statement of the rules."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from decimal_analytics.plans import calls as jobs
from decimal_analytics.plans.verdicts import call_verdicts, verdicts_from
from decimal_analytics.sources.tables import CHECK_CALLS, EXPECTED_UPDATES

from reference_checks import latest_deliveries, parse, result, status, verdicts, whole


def _records(path):
    return pq.read_table(path).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = data_root / request.param
    calls = _records(base / "check_calls.parquet")
    updates = [(u["call_id"], u["expected"], u["updated_at"]) for u in _records(base / "expected_updates.parquet")]
    return str(base), calls, updates


def test_verdicts_match_reference(spark, tables):
    base, calls, updates = tables
    want = verdicts(calls, updates)
    got = {r.call_id: tuple(r)[1:] for r in call_verdicts(spark, base).collect()}
    assert got == want


def test_multiply_and_divide_rows(spark, tables):
    base, calls, _ = tables
    prods = sorted((r.call_id, r.status, r.product) for r in jobs.multiply_calls(spark, base).collect())
    quots = sorted((r.call_id, r.status, r.quotient) for r in jobs.divide_calls(spark, base).collect())
    want_p, want_q = [], []
    for c in calls:
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "multiply":
            want_p.append((c["call_id"], st, result(o, va, vb) if st == "ok" else None))
        elif o == "divide":
            want_q.append((c["call_id"], st, result(o, va, vb) if st == "ok" else None))
    assert prods == sorted(want_p)
    assert quots == sorted(want_q)


def test_flags_and_integers(spark, tables):
    base, calls, _ = tables
    flags = sorted((r.call_id, r.match) for r in jobs.quotient_six_flags(spark, base).collect())
    want = []
    wholes = {}
    for c in calls:
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "divide":
            want.append((c["call_id"], st == "ok" and va == 6 * vb))
    for c in latest_deliveries(calls):
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if st == "ok":
            r = result(o, va, vb)
            wholes[c["call_id"]] = (o, whole(r), abs(r - r.to_integral_value(rounding="ROUND_FLOOR")) == Decimal("0.5"))
    assert flags == sorted(want)
    got = {r.call_id: (r.op, r.whole, r.tie) for r in jobs.integer_results(spark, base).collect()}
    assert got == wholes


def test_per_run_scale(spark, tables, data_root):
    base, calls, _ = tables
    runs = {r["run_id"]: r["decimal_places"] for r in _records(f"{base}/check_runs.parquet")}
    want = {}
    for c in latest_deliveries(calls):
        op = (c["op"] or "").strip(" \t\n\r\f\x0b").lower()
        if op not in ("multiply", "divide"):
            continue
        p = runs.get(c["run_id"]) or 6
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"], places=p)
        want[c["call_id"]] = (p, st, whole(result(o, va, vb)) if st == "ok" else None)
    got = {r.call_id: (r.places, r.status, r.whole) for r in jobs.per_run_scale_results(spark, base).collect()}
    assert got == want


def test_exact_product_totals(spark, tables):
    base, calls, _ = tables
    totals = {}
    for c in latest_deliveries(calls):
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "multiply" and st == "ok":
            n, s = totals.get(c["test_id"], (0, Decimal(0)))
            totals[c["test_id"]] = (n + 1, s + va * vb)
    got = {r.test_id: (r.calls, r.total) for r in jobs.exact_product_totals(spark, base).collect()}
    assert got == {k: (n, s if abs(s) < Decimal(10) ** 26 else None) for k, (n, s) in totals.items()}


def test_multi_target_notices(spark, tables):
    base, calls, _ = tables
    want = set()
    for c in latest_deliveries(calls):
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "divide" and st == "ok":
            for t, text in ((Decimal("0.5"), "0.5"), (Decimal(2), "2"), (Decimal(6), "6")):
                if va == t * vb:
                    want.add((c["call_id"], t, f"quotient equals {text}"))
    got = {(r.call_id, r.target, r.message) for r in jobs.multi_target_notices(spark, base).collect()}
    assert got == want


def test_scale_sensitive_calls(spark, tables):
    base, calls, _ = tables
    want = {}
    for c in latest_deliveries(calls):
        s2, a2, b2, o = status(c["op"], c["a_raw"], c["b_raw"], places=2, check_op=False)
        s6, a6, b6, _ = status(c["op"], c["a_raw"], c["b_raw"], places=6, check_op=False)
        if o in ("multiply", "divide") and s2 == s6 == "ok":
            w2, w6 = whole(result(o, a2, b2)), whole(result(o, a6, b6))
            if w2 != w6:
                want[c["call_id"]] = (w2, w6)
    got = {r.call_id: (r.whole_2, r.whole_6) for r in jobs.scale_sensitive_calls(spark, base).collect()}
    assert got == want


def test_divide_and_notify(spark, tables, tmp_path):
    base, calls, _ = tables
    six = Decimal(6).quantize(Decimal("1e-20"))
    want = set()
    for c in latest_deliveries(calls):
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        if o == "divide" and st == "ok" and va == 6 * vb:
            want.add((c["call_id"], c["run_id"], six, "quotient equals 6"))
    got = {tuple(r) for r in jobs.divide_and_notify(spark, base, str(tmp_path / "n")).collect()}
    assert got == want
    quotients = spark.read.parquet(str(tmp_path / "n" / "quotients"))
    assert quotients.count() == sum(
        1 for c in calls if (c["op"] or "").strip(" \t\n\r\f\x0b").lower() == "divide"
    )


# Made-up calls for the test, covering odd operand text and repeated deliveries.
T = dt.datetime(2026, 4, 1)
BUILT_CALLS = [
    (1, 10, 100, "multiply", "1", "2", Decimal(1), T, T, 1),
    (1, 10, 100, "multiply", "1", "2", Decimal(1), T, T + dt.timedelta(days=1), 2),
    (2, 10, 100, " DIVIDE ", "1", "2", Decimal(1), T, T, 1),
    (3, 10, 100, "divide", "1", "0.0000004", Decimal(1), T, T, 1),
    (4, 10, None, "modulo", "1", "2", None, T, T, 1),
    (5, 11, 101, None, "1", "2", None, T, T, 1),
    (6, 11, 101, "multiply", None, "2", None, T, T, 1),
    (7, 11, 101, "multiply", "12,5", "2", None, T, T, 1),
    (8, 11, 101, "divide", "-12", "-2", Decimal(6), T, T, 1),
    (9, 11, 101, "Multiply", "1.2", "2", Decimal(2), T, T, 1),
]
BUILT_UPDATES = [(1, Decimal(2), T), (9, None, T), (9, Decimal(3), T), (42, Decimal(1), T)]


def test_built_rows(spark):
    calls = spark.createDataFrame(BUILT_CALLS, CHECK_CALLS)
    updates = spark.createDataFrame([(c, e, t, None) for c, e, t in BUILT_UPDATES], EXPECTED_UPDATES)
    got = {r.call_id: (r.status, r.actual, r.expected, r.verdict, r.detail) for r in verdicts_from(calls, updates).collect()}
    assert got == {
        1: ("ok", Decimal(2), Decimal(2), "passed", None),
        2: ("ok", Decimal(1), Decimal(1), "passed", None),
        3: ("zero_divisor", None, Decimal(1), "errored", "zero_divisor"),
        4: ("bad_operation", None, None, "errored", "bad_operation"),
        5: ("bad_operation", None, None, "errored", "bad_operation"),
        6: ("null_input", None, None, "passed", None),
        7: ("bad_operand", None, None, "errored", "bad_operand"),
        8: ("ok", Decimal(6), Decimal(6), "passed", None),
        9: ("ok", Decimal(2), Decimal(3), "failed", "2 <> 3"),
    }


def test_strict_division_fails_then_succeeds(spark, sf0001):
    from pyspark.sql import functions as F

    from decimal_analytics.operators.calls import is_operation, with_call_status
    from decimal_analytics.sources import read_table

    rows = with_call_status(read_table(spark, sf0001, "check_calls").filter(is_operation("divide")))
    with pytest.raises(Exception, match="zero_divisor|bad_operand"):
        jobs.strict_quotients(rows).collect()
    with pytest.raises(Exception, match="zero_divisor|bad_operand"):
        jobs.strict_quotients(rows).count()
    clean = rows.filter(~F.col("status").isin("bad_operand", "zero_divisor"))
    assert jobs.strict_quotients(clean).count() == clean.count()


def test_parse_reference_sanity():
    assert parse(" 1.2500E+01\n") == ("ok", Decimal("12.500000"))
    assert parse("999999999999.9999995")[0] == "bad"


def _naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def test_dedup_calls(spark, tables):
    from collections import defaultdict

    from decimal_analytics.plans.records import dedup_calls

    base, calls, _ = tables
    groups = defaultdict(list)
    for c in calls:
        groups[c["call_id"]].append(c)
    want = {}
    for call_id, rows in groups.items():
        top = max(rows, key=lambda c: c["attempt"])
        want[call_id] = (
            top["run_id"], top["test_id"], top["op"], top["a_raw"], top["b_raw"], top["expected"],
            _naive(top["called_at"]), _naive(min(c["arrived_at"] for c in rows)),
            max(c["attempt"] for c in rows), len(rows),
        )
    got = {r.call_id: tuple(r)[1:] for r in dedup_calls(spark, base).collect()}
    assert got == want


def test_ingest_calls_splits_every_row(spark, tables, tmp_path):
    from collections import Counter

    base, calls, _ = tables
    out = tmp_path / "ingest"
    got = jobs.ingest_calls(spark, base, str(out))
    want = Counter((c["call_id"], c["attempt"], status(c["op"], c["a_raw"], c["b_raw"])[0]) for c in calls)
    assert Counter((r.call_id, r.attempt, r.status) for r in got.collect()) == want
    sides = {p.name for p in out.iterdir() if p.name.startswith("sink=")}
    assert sides <= {"sink=accepted", "sink=quarantine"}
    quarantined = spark.read.parquet(str(out / "sink=quarantine"))
    assert quarantined.filter("status not in ('bad_operation', 'bad_operand', 'zero_divisor')").count() == 0
