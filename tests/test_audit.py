"""Table operators over any DataFrame, against the plain-Python statement of the rules."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from decimal_analytics.operators import audit

from reference_checks import parse, result

TEXT_ROWS = [
    (1, "12", "2"),
    (2, " 0.6 ", "0.1"),
    (3, "-12", "-2"),
    (4, "11", "2"),
    (5, "1.2500E+01", "\t2\n"),
    (6, "12,5", "2"),
    (7, None, "0"),
    (8, "5", "0.0000004"),
    (9, "0", "-0"),
    (10, "1000000000000", "1"),
    (11, "999999999999.9999994", "1"),
    (12, "NaN", "1"),
    (13, "", "1"),
    (14, "7", None),
    (15, "+006", "1."),
    (16, "2", "3"),
]

DOUBLE_ROWS = [
    (1, 12.0, 2.0),
    (2, 0.6, 0.1),
    (3, float("nan"), 1.0),
    (4, float("inf"), 1.0),
    (5, None, 0.0),
    (6, 1.0, -0.0),
    (7, 1e13, 1.0),
    (8, 2.5, 0.0000004),
    (9, -5.0, 2.0),
]


def _status(op, sa, va, sb, vb):
    if "bad" in (sa, sb):
        return "bad_operand"
    if "missing" in (sa, sb):
        return "null_input"
    if op == "divide" and vb == 0:
        return "zero_divisor"
    return "ok"


def _parse_double(x):
    if x is None:
        return "missing", None
    if math.isnan(x) or math.isinf(x):
        return "bad", None
    v = Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** 12:
        return "bad", None
    return "ok", v + 0


def _expected(rows, parser, op):
    out = {}
    for key, a, b in rows:
        sa, va = parser(a)
        sb, vb = parser(b)
        st = _status(op, sa, va, sb, vb)
        out[key] = (st, result(op, va, vb) if st == "ok" else None)
    return out


@pytest.mark.parametrize("op", ["multiply", "divide"])
@pytest.mark.parametrize("kind", ["text", "double"])
def test_status_and_result(spark, op, kind):
    rows, schema, parser = (
        (TEXT_ROWS, "k int, a string, b string", parse)
        if kind == "text"
        else (DOUBLE_ROWS, "k int, a double, b double", _parse_double)
    )
    df = spark.createDataFrame(rows, schema)
    got = {
        r.k: (r.status, r.value)
        for r in df.select(
            "k",
            audit.operand_status(df, "a", "b", op).alias("status"),
            audit.result_column(df, "a", "b", op).alias("value"),
        ).collect()
    }
    assert got == _expected(rows, parser, op)


def test_quarantine_puts_every_row_on_one_side(spark):
    df = spark.createDataFrame(TEXT_ROWS, "k int, a string, b string")
    accepted, rejected = audit.quarantine(df, "a", "b", "divide")
    want = _expected(TEXT_ROWS, parse, "divide")
    acc = {r.k: (r.status, r.quotient) for r in accepted.collect()}
    rej = {r.k: r.status for r in rejected.collect()}
    assert set(acc) | set(rej) == set(want) and not set(acc) & set(rej)
    assert all(want[k] == v for k, v in acc.items())
    assert all(want[k][0] == s and s in ("bad_operand", "zero_divisor") for k, s in rej.items())


def test_strict_result_raises_naming_the_status(spark):
    df = spark.createDataFrame(TEXT_ROWS, "k int, a string, b string")
    with pytest.raises(Exception, match="bad_operand|zero_divisor"):
        audit.with_result(df, "a", "b", "divide").collect()
    clean = df.filter("k in (1, 2, 3, 7, 14, 16)")
    got = {r.k: r.quotient for r in audit.with_result(clean, "a", "b", "divide").collect()}
    assert got == {k: v for k, (_, v) in _expected(TEXT_ROWS, parse, "divide").items() if k in got}
    lenient = audit.with_result(df, "a", "b", "divide", on_error="null")
    assert lenient.count() == len(TEXT_ROWS)


def test_quotient_notices_keep_repeats_and_judge_before_rounding(spark):
    # 0.6/0.1, 12/2, -12/-2 and +006/1. are exactly 6; 11/2 rounds to 6 but is not 6.
    rows = TEXT_ROWS + [(1, "12", "2")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    got = sorted(tuple(r) for r in audit.quotient_notices(df, "a", "b", ["k"]).collect())
    six = Decimal(6).quantize(Decimal("1e-20"))
    assert got == [(1, six, "quotient equals 6"), (1, six, "quotient equals 6"),
                   (2, six, "quotient equals 6"), (3, six, "quotient equals 6"),
                   (15, six, "quotient equals 6")]


def test_to_integer_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.5"),), (Decimal("-2.5"),), (Decimal("2.4"),), (None,)], "x decimal(38,20)")
    assert [r[0] for r in df.select(audit.to_integer(df.x)).collect()] == [1, -3, 2, None]


def test_operand_rejects_other_types(spark):
    df = spark.createDataFrame([(True,)], "flag boolean")
    with pytest.raises(TypeError):
        audit.operand(df, "flag")
