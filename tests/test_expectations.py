"""Corrections: value in effect, merge, history and folding new corrections."""

import datetime as dt
from decimal import Decimal

from decimal_analytics.operators.calls import one_row_per_call
from decimal_analytics.operators.expectations import (
    expected_history,
    expected_merge,
    latest_corrections,
    with_expected_in_effect,
)
from decimal_analytics.plans.records import merge_corrections_into

T0 = dt.datetime(2026, 3, 1)
T1 = dt.datetime(2026, 3, 2)
T2 = dt.datetime(2026, 3, 3)
CALLS = "call_id bigint, expected decimal(38,0), called_at timestamp, attempt int"
UPDATES = "call_id bigint, expected decimal(38,0), updated_at timestamp"


def _frames(spark):
    calls = spark.createDataFrame(
        [(1, Decimal(5), T0, 1), (1, Decimal(5), T0, 1), (2, Decimal(7), T0, 1), (3, None, T0, 1)], CALLS
    )
    updates = spark.createDataFrame(
        [
            (1, Decimal(1), T1),
            (1, None, T2),
            (1, Decimal(9), T2),  # same instant as the null: the value wins
            (1, Decimal(9), T2),  # exact repeat
            (2, None, T1),  # clears the expectation
            (4, Decimal(3), T1),  # unknown call
            (3, None, T1),
            (3, None, T1),
        ],
        UPDATES,
    )
    return calls, updates


def test_latest_corrections(spark):
    _, updates = _frames(spark)
    got = {r.call_id: (r.latest_expected, r.updated_at) for r in latest_corrections(updates).collect()}
    assert got[1] == (Decimal(9), T2)
    assert got[2] == (None, T1)
    assert got[3] == (None, T1)


def test_expected_merge(spark):
    calls, updates = _frames(spark)
    got = {r.call_id: (r.expected, r.updated_at, r.corrected, r.known) for r in expected_merge(calls, updates).collect()}
    assert got == {
        1: (Decimal(9), T2, True, True),
        2: (None, T1, True, True),
        3: (None, T1, True, True),
        4: (Decimal(3), T1, True, False),
    }


def test_merge_order_independent(spark):
    calls, updates = _frames(spark)
    a = expected_merge(calls, updates).collect()
    b = expected_merge(calls, updates.orderBy("updated_at", ascending=False).repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_folding_corrections_twice_changes_nothing(spark):
    calls, updates = _frames(spark)
    first = updates.filter("updated_at < timestamp'2026-03-03'")
    later = updates.filter("updated_at >= timestamp'2026-03-03'")
    base = expected_merge(calls, first)
    once = merge_corrections_into(spark, base, later)
    twice = merge_corrections_into(spark, once, later)
    # An older correction folded after a newer one changes nothing either.
    stale = merge_corrections_into(spark, twice, first)
    full = expected_merge(calls, updates)
    for frame in (once, twice, stale):
        assert sorted(frame.collect()) == sorted(full.collect())


def test_expected_history(spark):
    calls, updates = _frames(spark)
    rows = expected_history(calls, updates).orderBy("call_id", "version").collect()
    got = [(r.call_id, r.version, r.expected, r.valid_from, r.valid_to) for r in rows]
    assert got == [
        (1, 0, Decimal(5), T0, T1),
        (1, 1, Decimal(1), T1, T2),
        (1, 2, Decimal(9), T2, None),
        (2, 0, Decimal(7), T0, T1),
        (2, 1, None, T1, None),
        (3, 0, None, T0, T1),
        (3, 1, None, T1, None),
    ]


def test_in_place_upserts_equal_full_merge(spark, tmp_path):
    from decimal_analytics.plans import records

    calls, updates = _frames(spark)
    newer = updates.filter("updated_at >= timestamp'2026-03-03'")
    older = updates.filter("updated_at < timestamp'2026-03-03'")
    path = str(tmp_path / "m")
    records.upsert_corrections(spark, newer, path, 0)
    records.upsert_corrections(spark, older, path, 1)  # older corrections arrive last
    records.upsert_corrections(spark, older, path, 2)  # and again
    got = records.expectations_in_effect(spark, calls, path)
    assert sorted(got.collect()) == sorted(expected_merge(calls, updates).collect())

    hist = str(tmp_path / "h")
    records.upsert_history(spark, calls, newer, hist, 0)
    records.upsert_history(spark, calls, older, hist, 1)
    records.upsert_history(spark, calls, older, hist, 2)
    rows = records.read_history(spark, hist)
    assert sorted(rows.collect()) == sorted(expected_history(calls, updates).collect())


def test_calls_are_not_sorted_to_meet_their_corrections(spark):
    calls, updates = _frames(spark)
    per_call = one_row_per_call(calls, ("expected",))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for corrections too many to copy
    try:
        merged = with_expected_in_effect(per_call, updates)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        got = {r.call_id: r.expected for r in merged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert got == {1: Decimal(9), 2: None, 3: None}
