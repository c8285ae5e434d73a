"""Positions and neighbours within a key, cut into time slices, against a plain sort."""

import datetime as dt
import random

from decimal_analytics.operators.ordering import position_and_next, previous_in_order, time_then_id


def _rows(seed):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for key in range(4):
        # Key 0 is hot: many rows, spread over a few hours and crowded into one.
        n = 300 if key == 0 else rng.randint(1, 12)
        seen = set()
        while len(seen) < n:
            kind = 0 if not seen else rng.choice([1, 1, 1, 2])
            minutes = rng.choice([rng.randint(0, 59), rng.randint(0, 60 * 30)])
            seconds = rng.randint(0, 59)
            ts = base + dt.timedelta(minutes=minutes, seconds=seconds)
            if (kind, ts) not in seen:
                seen.add((kind, ts))
                rows.append((key, kind, ts, rng.randint(0, 5)))
    return rows


def test_position_and_next_matches_a_plain_sort(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k bigint, kind int, ts timestamp, v int")
    got = {
        (r.k, r.kind, r.ts): (r.position, r.next_ts)
        for r in position_and_next(df, "k", "ts", group=("kind",)).collect()
    }
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            nxt = ordered[i + 1][2] if i + 1 < len(ordered) else None
            want[(key, r[1], r[2])] = (i + 1, nxt)
    assert got == want


def test_previous_in_order_matches_a_plain_sort(spark):
    rows = [(k, i, ts, v % 2 == 0) for i, (k, _, ts, v) in enumerate(_rows(11))]
    df = spark.createDataFrame(rows, "k bigint, run bigint, ts timestamp, bad boolean")
    got = {
        (r.k, r.run): (r.previous_run, r.previous_bad)
        for r in previous_in_order(df, "k", "ts", "run", "bad").collect()
    }
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(ordered):
            prev = ordered[i - 1] if i else None
            want[(key, r[1])] = (prev[1], prev[3]) if prev else (None, None)
    assert got == want


def test_time_then_id_orders_like_the_pair(spark):
    base = dt.datetime(2026, 3, 1)
    pairs = [
        (base, -(2**63)),
        (base, -1),
        (base, 0),
        (base, 2**63 - 1),
        (base + dt.timedelta(microseconds=1), -(2**63)),
        (dt.datetime(1969, 12, 31, 23, 59, 59), 5),
        (dt.datetime(2100, 1, 1), 7),
    ]
    df = spark.createDataFrame(pairs, "ts timestamp, id bigint")
    got = [(r.ts, r.id) for r in df.orderBy(time_then_id("ts", "id")).collect()]
    assert got == sorted(pairs)
