"""Operand parsing, statuses, exact results and whole-number narrowing."""

from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decimal_analytics.functions import (
    divide,
    is_tie,
    multiply,
    operand_from_double,
    operand_from_text,
    operation_status,
    per_operation,
    quotient_equals,
    to_whole,
)

getcontext().prec = 80

# Edge cases: name, op, a, b, result, whole, match, status (null-tolerant mode).
EDGE_CASES = [
    ("six", "divide", "12", "2", "6", "6", True, "ok"),
    ("six_negatives", "divide", "-12", "-2", "6", "6", True, "ok"),
    ("six_fractions", "divide", "0.6", "0.1", "6", "6", True, "ok"),
    ("rounds_to_six", "divide", "11", "2", "5.5", "6", False, "ok"),
    ("nearly_six", "divide", "600000000000.000001", "100000000000", "6.00000000000000001", "6", False, "ok"),
    ("repeating", "divide", "2", "3", "0.66666666666666666667", "1", False, "ok"),
    ("negative_tie", "divide", "-5", "2", "-2.5", "-3", False, "ok"),
    ("largest_quotient", "divide", "999999999999.999999", "0.000001", "999999999999999999", "999999999999999999", False, "ok"),
    ("by_zero", "divide", "1", "0", None, None, False, "zero_divisor"),
    ("zero_by_zero", "divide", "0", "0", None, None, False, "zero_divisor"),
    ("tiny_divisor", "divide", "1", "0.0000004", None, None, False, "zero_divisor"),
    ("null_by_zero", "divide", None, "0", None, None, False, "null_input"),
    ("null_factor", "multiply", "2", None, None, None, None, "null_input"),
    ("smallest_product", "multiply", "0.000001", "0.000001", "0.000000000001", "0", None, "ok"),
    ("largest_product", "multiply", "999999999999.999999", "999999999999.999999", "999999999999999998000000.000000000001", "999999999999999998000000", None, "ok"),
    ("too_large", "multiply", "1000000000000", "1", None, None, None, "bad_operand"),
    ("not_a_number", "multiply", "NaN", "1", None, None, None, "bad_operand"),
    ("padded", "multiply", " \t2.5\n", "+2", "5", "5", None, "ok"),
    ("exponent", "multiply", "1.2500E+01", "2", "25", "25", None, "ok"),
    ("decimal_comma", "multiply", "12,5", "2", None, None, None, "bad_operand"),
    ("fifty_digit_fraction", "multiply", "0.52100005263631000578473100521000000000000000000000", "1", "0.521", "1", None, "ok"),
    ("fifty_digit_integer", "multiply", "00526315263105789994263689421000000000000000000000", "1", None, None, None, "bad_operand"),
    ("blank", "divide", "   ", "1", None, None, False, "bad_operand"),
    ("rounds_up_to_limit", "multiply", "999999999999.9999995", "1", None, None, None, "bad_operand"),
]


@pytest.fixture(scope="module")
def edge_rows(spark):
    rows = [(c[0], c[1], c[2], c[3]) for c in EDGE_CASES]
    df = spark.createDataFrame(rows, "name string, op string, a string, b string")
    a, b = operand_from_text(F.col("a")), operand_from_text(F.col("b"))
    status = operation_status(F.col("op"), a, b)
    ok = status == "ok"
    out = df.select(
        "name",
        status.alias("status"),
        F.when(ok, per_operation(F.col("op"), a.value, b.value, lambda x: x.cast("string"))).alias("result"),
        F.when(ok, per_operation(F.col("op"), a.value, b.value, to_whole)).alias("whole"),
        F.when(F.col("op") == "divide", ok & quotient_equals(a.value, b.value, 6)).alias("match"),
    )
    return {r.name: r for r in out.collect()}


@pytest.mark.parametrize("case", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_case(edge_rows, case):
    name, op, _, _, result, whole, match, status = case
    row = edge_rows[name]
    assert row.status == status
    if result is None:
        assert row.result is None
    else:
        assert Decimal(row.result) == Decimal(result)
    assert (row.whole is None) if whole is None else row.whole == Decimal(whole)
    if op == "divide":
        assert row.match is bool(match)


def test_result_types(spark):
    df = spark.createDataFrame([("1", "3")], "a string, b string")
    a, b = operand_from_text(F.col("a")), operand_from_text(F.col("b"))
    out = df.select(multiply(a.value, b.value).alias("p"), divide(a.value, b.value).alias("q"))
    assert out.schema["p"].dataType.simpleString() == "decimal(37,12)"
    assert out.schema["q"].dataType.simpleString() == "decimal(38,20)"


def test_double_operands(spark):
    rows = [(0.1,), (float("nan"),), (float("inf"),), (None,), (2.0000005,), (1e12,), (-0.0000005,)]
    df = spark.createDataFrame(rows, "x double")
    op = operand_from_double(F.col("x"))
    got = df.select(op.value.alias("v"), op.bad.alias("bad"), op.missing.alias("missing")).collect()
    assert got[0].v == Decimal("0.1") and not got[0].bad
    assert got[1].v is None and got[1].bad
    assert got[2].v is None and got[2].bad
    assert got[3].v is None and got[3].missing and not got[3].bad
    assert got[4].v == Decimal("2.000001")
    assert got[5].bad
    assert got[6].v == Decimal("-0.000001")


def test_ties_and_whole(spark):
    df = spark.createDataFrame([(Decimal("0.5"),), (Decimal("-2.5"),), (Decimal("2.4"),), (None,)], "x decimal(38,20)")
    got = df.select(to_whole(F.col("x")).alias("w"), is_tie(F.col("x")).alias("t")).collect()
    assert [r.w for r in got] == [Decimal(1), Decimal(-3), Decimal(2), None]
    assert [r.t for r in got] == [True, True, False, None]


def _round6(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


operand_text = st.decimals(
    min_value=Decimal("-999999999999"), max_value=Decimal("999999999999"), places=8, allow_nan=False
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(operand_text, operand_text), min_size=1, max_size=40))
def test_exact_against_python_decimal(spark, pairs):
    rows = [(str(a), str(b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = operand_from_text(F.col("a")), operand_from_text(F.col("b"))
    got = df.select(
        multiply(a.value, b.value).alias("p"), divide(a.value, b.value).alias("q"), a.bad.alias("abad")
    ).collect()
    for (ta, tb), row in zip(rows, got):
        ra, rb = _round6(Decimal(ta)), _round6(Decimal(tb))
        if abs(ra) >= Decimal(10) ** 12:
            assert row.abad
            continue
        assert row.p == ra * rb
        if rb == 0:
            assert row.q is None
        else:
            assert row.q == (ra / rb).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)
