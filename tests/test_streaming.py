"""Streaming jobs: final output equals the batch job, restarts resume without doubling."""

import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from decimal_analytics.operators.expectations import expected_merge
from decimal_analytics.plans import calls as call_jobs
from decimal_analytics.plans.checks import run_totals
from decimal_analytics.plans.verdicts import call_verdicts
from decimal_analytics.sources import read_table
from decimal_analytics.streaming import jobs as streams
from decimal_analytics.streaming.upsert import KeyedTable


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_tables(tmp_path_factory, data_root):
    """A copy of the small tables with check_calls split into several arriving files."""
    target = tmp_path_factory.mktemp("tables")
    source = data_root / "sf0.001"
    for name in ("expected_updates", "check_runs", "check_tests", "events"):
        pq.write_table(pq.read_table(source / f"{name}.parquet"), target / f"{name}.parquet")
    # The newest calls come first, so every later file is late.
    calls = pq.read_table(source / "check_calls.parquet").sort_by([("called_at", "descending")])
    step = (calls.num_rows + 7) // 8
    for i in range(8):
        pq.write_table(calls.slice(i * step, step), target / f"check_calls-{i}.parquet")
    return str(target)


def test_multiply_stream_equals_batch(spark, split_tables, tmp_path):
    got = streams.stream_multiply_calls(spark, split_tables, str(tmp_path), max_files=2)
    _same(got, call_jobs.multiply_calls(spark, split_tables))


def test_quarantine_stream_partitions_input(spark, split_tables, tmp_path):
    got = streams.stream_quarantine(spark, split_tables, str(tmp_path), max_files=3)
    calls = read_table(spark, split_tables, "check_calls")
    assert got.count() == calls.count()
    statuses = call_jobs.ingest_status(calls).select("call_id", "status")
    _same(got.select("call_id", "status"), statuses)
    assert got.filter("sink = 'quarantine' and status in ('ok', 'null_input')").count() == 0
    # A second start on the same checkpoint writes nothing again.
    again = streams.stream_quarantine(spark, split_tables, str(tmp_path), max_files=3)
    assert again.count() == calls.count()


def test_verdict_upsert_equals_batch(spark, split_tables, tmp_path):
    got = streams.stream_verdict_upsert(spark, split_tables, str(tmp_path), max_files=1)
    _same(got, call_verdicts(spark, split_tables))


def test_expected_merge_stream_equals_batch(spark, split_tables, tmp_path):
    got = streams.stream_expected_merge(spark, split_tables, str(tmp_path))
    want = expected_merge(read_table(spark, split_tables, "check_calls"), read_table(spark, split_tables, "expected_updates"))
    _same(got, want)


def test_run_progress_matches_batch_totals(spark, split_tables, tmp_path):
    got = streams.stream_run_progress(spark, split_tables, str(tmp_path), max_files=1)
    totals = run_totals(spark, split_tables).filter("calls > 0").select("run_id", "calls", "passed", "failed", "errored")
    _same(got.drop("last_arrived_at"), totals.join(got.select("run_id"), "run_id", "left_semi"))
    last = read_table(spark, split_tables, "check_calls").groupBy("run_id").agg({"arrived_at": "max"})
    assert got.count() == last.count()


def test_hourly_notices_count_each_call_once(spark, split_tables, tmp_path):
    from pyspark.sql import functions as F

    got = streams.stream_notice_counts_hourly(spark, split_tables, str(tmp_path), max_files=1)
    calls = read_table(spark, split_tables, "check_calls").select("call_id", "called_at").dropDuplicates(["call_id"])
    matching = call_jobs.quotient_notices(spark, split_tables).select("call_id").distinct()
    hours = matching.join(calls, "call_id").groupBy(F.date_trunc("hour", "called_at").alias("window_start"))
    _same(got, hours.agg(F.count("*").alias("notices")))



def test_events_notices(spark, sf001, tmp_path):
    got = streams.events_stream_notices(spark, sf001, str(tmp_path))
    assert got.count() == 117
    zeros = spark.read.parquet(str(tmp_path / "zero_divisors")).groupBy().sum("zero_divisors").first()[0]
    assert zeros == 2024


def test_restart_resumes_without_loss_or_doubles(spark, split_tables, tmp_path):
    out = str(tmp_path / "run")
    result = {}

    def first_start():
        try:
            result["first"] = streams.check_run_restart(spark, split_tables, out, max_files=1)
        except Exception as error:  # the stop may come before any batch was written
            result["first"] = error

    worker = threading.Thread(target=first_start)
    worker.start()
    verdict_dir = Path(out) / "verdicts"
    deadline = time.time() + 120
    while time.time() < deadline and not (verdict_dir.exists() and any(verdict_dir.glob("batch_id=*"))):
        time.sleep(0.05)
    for query in spark.streams.active:
        query.stop()
    worker.join()
    second = streams.check_run_restart(spark, split_tables, out, max_files=1)
    want = call_verdicts(spark, split_tables)
    _same(second, want)
    # A start after completion changes no row.
    third = streams.check_run_restart(spark, split_tables, out, max_files=1)
    _same(third, want)


def test_keyed_table_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], order_by="attempt")
    batch = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, attempt int, v string")
    table.upsert_batch(batch, 0)
    table.upsert_batch(batch, 0)
    older = spark.createDataFrame([(1, 1, "late")], "k int, attempt int, v string")
    table.upsert_batch(older, 1)
    got = sorted((r.k, r.v) for r in table.read(spark).collect())
    assert got == [(1, "b"), (2, "c")]


def test_expected_merge_stream_with_newest_corrections_first(spark, data_root, tmp_path):
    # Corrections arrive newest first, in several files, so older ones come last.
    source = data_root / "odd"
    target = tmp_path / "tables"
    target.mkdir()
    pq.write_table(pq.read_table(source / "check_calls.parquet"), target / "check_calls.parquet")
    updates = pq.read_table(source / "expected_updates.parquet").sort_by([("updated_at", "descending")])
    step = (updates.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(updates.slice(i * step, step), target / f"expected_updates-{i}.parquet")
    got = streams.stream_expected_merge(spark, str(target), str(tmp_path / "out"), max_files=1)
    want = expected_merge(read_table(spark, str(target), "check_calls"), read_table(spark, str(target), "expected_updates"))
    _same(got, want)


def test_keyed_table_folds_many_batches(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ["k"], order_by="n")
    for i in range(5):
        table.upsert_batch(spark.createDataFrame([(1, i, i), (10 + i, 0, i)], "k int, n int, v int"), i)
    before = {tuple(r) for r in table.read(spark).collect()}
    table.fold(spark, after=3)
    assert table.read_all(spark).select("batch_id").distinct().count() == 1
    assert {tuple(r) for r in table.read(spark).collect()} == before
    table.upsert_batch(spark.createDataFrame([(1, 9, 9)], "k int, n int, v int"), 5)
    assert (1, 9, 9) in {tuple(r) for r in table.read(spark).collect()}


def test_keyed_table_ranks_by_order_then_batch_in_one_bigint(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ["k"], order_by="n")
    low, high = -(2**31), 2**31 - 1
    table.upsert_batch(spark.createDataFrame([(1, high, 1), (2, -1, 1), (3, 5, 1), (4, low, 1)], "k int, n int, v int"), 0)
    table.upsert_batch(spark.createDataFrame([(1, 0, 2), (2, -2, 2), (3, 5, 2), (4, low, 2)], "k int, n int, v int"), 7)
    rows = table.read_all(spark)
    rank, fixed = table._rank(rows, ["n", "batch_id"])
    assert fixed and rows.select(rank).dtypes[0][1] == "bigint"
    assert {r.k: r.v for r in table.read(spark).collect()} == {1: 1, 2: 1, 3: 2, 4: 2}
