"""Line-item jobs: published figures, SQL parity and plan shape."""

from decimal import Decimal

from pyspark.sql import functions as F

from decimal_analytics.plans import lineitem


def test_discount_summary_small(spark, sf0001):
    rows = {r.l_returnflag: r for r in lineitem.discount_summary(spark, sf0001).collect()}
    assert (rows["A"].lines, rows["A"].discount_total, rows["A"].zero_divisors, rows["A"].matches) == (
        1962,
        Decimal("5146296.4071"),
        82,
        44,
    )
    assert (rows["N"].lines, rows["N"].discount_total, rows["N"].zero_divisors, rows["N"].matches) == (
        2070,
        Decimal("5660477.7720"),
        112,
        37,
    )
    assert (rows["R"].lines, rows["R"].discount_total) == (1968, Decimal("5287142.9737"))


def test_published_counts(spark, sf001):
    assert lineitem.ratio_six(spark, sf001).count() == 1240
    assert lineitem.ratio_notices(spark, sf001).count() == 1240
    ties = lineitem.ratio_integers(spark, sf001).filter("tie").count()
    assert ties == 7806
    assert lineitem.discount_quarantine(spark, sf001).count() == 2941
    verdicts = {r.verdict: r["count"] for r in lineitem.rounding_reconcile(spark, sf001).groupBy("verdict").count().collect()}
    assert verdicts == {"passed": 32267, "failed": 19143, "errored": 8590}
    assert lineitem.rounding_rollup(spark, sf001).count() == 10


def test_quarantine_partitions_every_row(spark, sf001):
    accepted, rejected = lineitem.discount_quarantine_split(spark, sf001)
    assert accepted.count() + rejected.count() == 60000
    assert accepted.filter(F.col("status") == "ok").filter(F.col("quotient").isNull()).count() == 0


def test_sql_functions_equal_column_jobs(spark, sf001):
    via_sql = lineitem.sql_functions(spark, sf001)
    amounts = lineitem.discount_amounts(spark, sf001).withColumn("i", F.monotonically_increasing_id())
    prices = lineitem.unit_prices(spark, sf001).withColumn("i", F.monotonically_increasing_id())
    via_columns = amounts.join(prices.select("i", "unit_price"), "i").drop("i")
    assert via_sql.exceptAll(via_columns).count() == 0
    assert via_columns.exceptAll(via_sql).count() == 0


def test_verdicts_xml_round_trip(spark, sf0001, tmp_path):
    back = lineitem.verdicts_xml(spark, sf0001, out_dir=str(tmp_path / "xml"))
    src = lineitem.rounding_reconcile(spark, sf0001).select(
        F.concat_ws(".", F.col("l_orderkey").cast("string"), F.col("l_linenumber").cast("string")).alias("name"),
        F.concat_ws(".", "l_returnflag", "l_linestatus").alias("classname"),
        F.col("verdict").alias("outcome"),
        "detail",
    )
    assert back.count() == 6000
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def _measure(x):
    """A double as the jobs see it: rounded half away from zero to 6 places, or bad/missing."""
    import math
    from decimal import ROUND_HALF_UP

    if x is None:
        return "missing", None
    if math.isnan(x) or math.isinf(x):
        return "bad", None
    v = Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return ("bad", None) if abs(v) >= Decimal(10) ** 12 else ("ok", v)


def test_line_jobs_on_odd_rows(spark, odd):
    from collections import Counter
    from decimal import ROUND_FLOOR, ROUND_HALF_UP

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{odd}/lineitem.parquet").to_pylist()
    q20 = Decimal("1e-20")
    amounts, prices, six, wholes, rejected, verdicts = Counter(), Counter(), Counter(), Counter(), Counter(), Counter()
    for r in rows:
        key = (r["l_orderkey"], r["l_linenumber"])
        sp, p = _measure(r["l_extendedprice"])
        sd, d = _measure(r["l_discount"])
        sq, q = _measure(r["l_quantity"])
        line = r["l_linenumber"]
        amounts[(*key, p * d if p is not None and d is not None else None)] += 1
        ok_q = q is not None and line not in (None, 0)
        prices[(*key, (p / q).quantize(q20, ROUND_HALF_UP) if p is not None and q not in (None, 0) else None)] += 1
        if ok_q and q == 6 * line:
            six[(*key, r["l_quantity"])] += 1
        ratio = (q / line).quantize(q20, ROUND_HALF_UP) if ok_q else None
        wholes[(*key, ratio.quantize(1, ROUND_HALF_UP) if ratio is not None else None,
                None if ratio is None else abs(ratio % 1) == Decimal("0.5"))] += 1
        status = "bad_operand" if "bad" in (sp, sd) else "null_input" if "missing" in (sp, sd) else "zero_divisor" if d == 0 else "ok"
        if status in ("bad_operand", "zero_divisor"):
            rejected[(*key, status)] += 1
        divisor = None if line is None else line - 1
        qq = (q / divisor).quantize(q20, ROUND_HALF_UP) if q is not None and divisor not in (None, 0) else None
        act = qq.quantize(1, ROUND_HALF_UP) if qq is not None else None
        exp = qq.quantize(1, ROUND_FLOOR) if qq is not None else None
        verdict = "errored" if divisor == 0 else "passed" if act == exp else "failed"
        verdicts[(*key, act, exp, verdict)] += 1
    got = lambda df: Counter(tuple(x) for x in df.collect())
    assert got(lineitem.discount_amounts(spark, odd)) == amounts
    assert got(lineitem.unit_prices(spark, odd)) == prices
    assert got(lineitem.ratio_six(spark, odd)) == six
    assert got(lineitem.ratio_integers(spark, odd)) == wholes
    assert got(lineitem.discount_quarantine(spark, odd)) == rejected
    assert got(lineitem.rounding_reconcile(spark, odd).select(
        "l_orderkey", "l_linenumber", "actual", "expected", "verdict")) == verdicts
