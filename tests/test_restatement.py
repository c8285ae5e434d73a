"""Monthly verdict counts against judging all calls and corrections known at each month's end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from decimal_analytics.plans.restatement import monthly_verdict_restatement, restated_counts
from decimal_analytics.plans.verdicts import call_verdicts, verdicts_from
from decimal_analytics.sources import read_table


def judged_each_month(calls, updates, instants):
    want, before = Counter(), {}
    for as_of in instants:
        known = verdicts_from(
            calls.filter(F.col("arrived_at") < F.lit(as_of)), updates.filter(F.col("updated_at") < F.lit(as_of))
        ).collect()
        counts = {}
        for row in known:
            count = counts.setdefault(row.test_id, Counter())
            count[row.verdict] += 1
            count["restated"] += before.get(row.call_id, row.verdict) != row.verdict
        before = {row.call_id: row.verdict for row in known}
        for test_id, n in counts.items():
            calls_known = n["passed"] + n["failed"] + n["errored"]
            want[as_of, test_id, calls_known, n["passed"], n["failed"], n["errored"], n["restated"]] += 1
    return want


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_month_equals_judging_what_was_known(spark, data_root, size):
    tables = str(data_root / size)
    got = Counter(map(tuple, monthly_verdict_restatement(spark, tables).collect()))
    instants = sorted({row[0] for row in got})
    calls, updates = (read_table(spark, tables, name) for name in ("check_calls", "expected_updates"))
    assert len(instants) > 3 and got == judged_each_month(calls, updates, instants)
    last = Counter(row.test_id for row in call_verdicts(spark, tables).collect())
    assert {row[1]: row[2] for row in got if row[0] == instants[-1]} == last


def test_late_deliveries_and_early_corrections(spark):
    # Made-up calls: one moves to another check, one is corrected before it arrives, one arrives on a month's first instant.
    rows = [
        (1, 1, 10, "multiply", "2", "3", 6, "2026-01-05", 1),
        (1, 1, 11, "multiply", "2", "3", 7, "2026-03-05", 2),
        (2, 1, 10, "divide", "6", "0", 1, "2026-02-10", 1),
        (3, 1, None, "multiply", "1", "1", 2, "2026-02-01", 1),
    ]
    calls = spark.createDataFrame(
        rows, "call_id long, run_id long, test_id long, op string, a_raw string, b_raw string, expected int, day string, attempt int"
    ).selectExpr("*", "timestamp(day) called_at", "timestamp(day) arrived_at").withColumn("expected", F.col("expected").cast("decimal(38,0)"))
    updates = spark.createDataFrame([(3, 1, "2026-01-20"), (3, 5, "2026-04-02"), (9, 1, "2026-04-03")], "call_id long, e int, day string")
    updates = updates.selectExpr("call_id", "cast(e as decimal(38,0)) expected", "timestamp(day) updated_at", "'' reason")
    got = {(r.as_of.month, r.test_id): tuple(r)[2:] for r in restated_counts(calls, updates).collect()}
    assert got == {
        (2, 10): (1, 1, 0, 0, 0),
        (3, 10): (2, 1, 0, 1, 0),
        (3, None): (1, 1, 0, 0, 0),
        (4, 10): (1, 0, 0, 1, 0),
        (4, 11): (1, 0, 1, 0, 1),
        (4, None): (1, 1, 0, 0, 0),
        (5, 10): (1, 0, 0, 1, 0),
        (5, 11): (1, 0, 1, 0, 0),
        (5, None): (1, 0, 1, 0, 1),
    }
    assert restated_counts(calls.limit(0), updates.limit(0)).collect() == []
