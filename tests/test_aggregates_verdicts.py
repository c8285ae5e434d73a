"""Exact sums, reconciliation and verdict summaries."""

from decimal import Decimal

from pyspark.sql import functions as F

from decimal_analytics.operators.aggregates import exact_sum
from decimal_analytics.operators.verdicts import reconcile, summarize

MAX = Decimal("999999999999999999999999.999999999999")


def test_exact_sum_is_exact(spark):
    vals = [MAX, Decimal("-0.000000000001"), Decimal("1.123456789012"), Decimal("-5.5"), None]
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(37,12)")
    got = df.agg(exact_sum(F.col("x")).alias("s")).first().s
    assert got == sum(v for v in vals if v is not None)


def test_exact_sum_order_independent(spark):
    # Partial sums far beyond 10^26 cancel out: the total still comes back.
    rows = [(MAX,)] * 150 + [(-MAX,)] * 149
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "x decimal(37,12)").repartition(parts)
        assert df.agg(exact_sum(F.col("x")).alias("s")).first().s == MAX


def test_exact_sum_limits(spark):
    over = spark.createDataFrame([(MAX,)] * 101, "x decimal(37,12)")
    assert over.agg(exact_sum(F.col("x")).alias("s")).first().s is None
    nulls = spark.createDataFrame([(None,), (None,)], "x decimal(37,12)")
    assert nulls.agg(exact_sum(F.col("x")).alias("s")).first().s is None
    negative = spark.createDataFrame([(Decimal("-0.25"),), (Decimal("-0.5"),)], "x decimal(37,12)")
    assert negative.agg(exact_sum(F.col("x")).alias("s")).first().s == Decimal("-0.75")


def test_reconcile_mixed_scales(spark):
    # A plain null-safe comparison would round 0.5 to 1 before comparing.
    rows = [
        (Decimal("0.5"), Decimal(1), "failed"),
        (Decimal(1), Decimal(1), "passed"),
        (None, None, "passed"),
        (Decimal(1), None, "failed"),
        (Decimal(1), Decimal(10) ** 30, "failed"),
        (None, Decimal(10) ** 30, "failed"),
    ]
    df = spark.createDataFrame(rows, "actual decimal(38,20), expected decimal(38,0), want string")
    got = reconcile(df).collect()
    assert [r.verdict for r in got] == [r[2] for r in rows]


def test_reconcile_reference_cases(spark):
    # The six original unit checks: each expects the unfilled placeholder 1.
    rows = [
        ("m1", "multiply", Decimal(2), Decimal(1), None),
        ("m2", "multiply", Decimal(0), Decimal(1), None),
        ("m3", "multiply", Decimal(2), Decimal(1), None),
        ("d1", "divide", Decimal(1), Decimal(1), None),
        ("d2", "divide", Decimal(1), Decimal(1), None),
        ("d3", "divide", Decimal(1), Decimal(1), None),
    ]
    df = spark.createDataFrame(rows, "name string, op string, actual decimal(38,0), expected decimal(38,0), status string")
    verdicts = reconcile(df, status="status")
    got = {r.name: (r.verdict, r.detail) for r in verdicts.collect()}
    assert got["m1"] == ("failed", "2 <> 1")
    assert got["m2"] == ("failed", "0 <> 1")
    assert got["d1"] == ("passed", None)
    summary = summarize(verdicts, ["op"]).collect()
    by_key = {(r.op, r.level_id): (r.checks, r.passed, r.failed, r.errored) for r in summary}
    assert by_key[("multiply", 0)] == (3, 0, 3, 0)
    assert by_key[("divide", 0)] == (3, 3, 0, 0)
    assert by_key[(None, 1)] == (6, 3, 3, 0)


def test_reconcile_error_status(spark):
    df = spark.createDataFrame(
        [(None, Decimal(1), "zero_divisor"), (None, None, "null_input"), (Decimal(3), Decimal(1), "ok")],
        "actual decimal(38,0), expected decimal(38,0), status string",
    )
    got = [(r.verdict, r.detail) for r in reconcile(df, status="status").collect()]
    assert got == [("errored", "zero_divisor"), ("passed", None), ("failed", "3 <> 1")]


def test_summarize_null_key_and_empty(spark):
    df = spark.createDataFrame(
        [("a", None, "passed"), ("a", "x", "failed"), (None, None, "errored")],
        "l1 string, l2 string, verdict string",
    )
    rows = summarize(df, ["l1", "l2"]).collect()
    keys = {(r.l1, r.l2, r.level_id): r.checks for r in rows}
    assert keys[("a", None, 0)] == 1  # real null key
    assert keys[("a", None, 1)] == 2  # subtotal
    assert keys[(None, None, 0)] == 1
    assert keys[(None, None, 1)] == 1
    assert keys[(None, None, 3)] == 3
    assert summarize(df.limit(0), ["l1", "l2"]).count() == 0


def test_lookup_join_broadcasts_only_measured_small_dimensions(spark):
    from decimal_analytics.operators.joins import lookup_join, measure

    facts = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k bigint, f string")
    dim = spark.createDataFrame([(1, "ab"), (2, None), (2, "é")], "k bigint, name string")
    rows, size = measure(dim)
    assert rows == 3 and size == 3 * (16 + 8) + 2 + 2
    small = lookup_join(facts, dim, "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    big = lookup_join(facts, dim, "k", max_bytes=size - 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    from collections import Counter

    assert Counter(map(tuple, small.collect())) == Counter(map(tuple, big.collect()))
