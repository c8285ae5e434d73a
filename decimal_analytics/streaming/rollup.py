"""Verdict counts kept current from changes only.

Calls and corrections arrive in one stream.  Each micro-batch looks up the calls it
touches, takes their old verdicts out of the counts and puts the new ones in; no other
call is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.operators.calls import whole_result, with_call_status
from decimal_analytics.operators.verdicts import ERRORED, FAILED, PASSED, reconcile
from decimal_analytics.plans.verdicts import with_hierarchy
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources.tables import stream_table
from decimal_analytics.streaming.jobs import run_until_done
from decimal_analytics.streaming.upsert import KeyedTable

# What a call's latest delivery says, and what its latest correction says.
DELIVERED = ("test_id", "status_code", "actual", "expected")
VERDICTS = (PASSED, FAILED, ERRORED)
LEVELS = ("suite_path", "suite", "context")


def _tables(out: str) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(f"{out}/calls", ["call_id"]), KeyedTable(f"{out}/counts", ["test_id"])


def combined(rows: DataFrame) -> DataFrame:
    """One row per call from deliveries, corrections and earlier rows of the same call.

    The highest attempt and the latest correction win, and of corrections made at one
    instant the greatest, so rows may come in any order and more than once.
    """
    latest = [F.max_by(c, "attempt").alias(c) for c in DELIVERED]
    instants = rows.groupBy("call_id", "updated_at").agg(
        F.max("corrected").alias("corrected"), F.max("attempt").alias("attempt"), *latest
    )
    return instants.groupBy("call_id").agg(
        F.max_by("corrected", "updated_at").alias("corrected"),
        F.max("updated_at").alias("updated_at"),
        F.max("attempt").alias("attempt"),
        *latest,
    )


def signed_counts(calls: DataFrame, sign: int) -> DataFrame:
    """Verdicts per check, times ``sign``; corrections whose call has not arrived count nowhere."""
    expected = F.when(F.col("updated_at").isNotNull(), F.col("corrected")).otherwise(F.col("expected"))
    known = calls.filter(F.col("attempt").isNotNull()).withColumn("expected", expected)
    judged = reconcile(known.withColumn("status", status_from_code(F.col("status_code"))), status="status")
    return judged.groupBy("test_id").agg(*[(F.count_if(F.col("verdict") == v) * sign).alias(v) for v in VERDICTS])


def apply_changes(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the calls and counts under ``out`` up to date with one micro-batch."""
    calls, counts = _tables(out)
    batch.persist()
    touched = batch.select("call_id").distinct()
    before = calls.read_before(spark, batch_id, touched)
    calls.write_batch(combined(batch if before is None else before.unionByName(batch)), batch_id)
    batch.unpersist()
    after = calls.read_batch(spark, batch_id)
    changes = signed_counts(after, 1)
    if before is not None:
        changes = changes.unionByName(signed_counts(before, -1))
    changes = changes.withColumn("changed", F.lit(True))
    totals = counts.read_before(spark, batch_id)
    if totals is not None:
        changes = changes.unionByName(totals.withColumn("changed", F.lit(False)))
    summed = changes.groupBy("test_id").agg(*[F.sum(v).alias(v) for v in VERDICTS], F.max("changed").alias("changed"))
    counts.write_batch(summed.filter("changed").drop("changed"), batch_id)


def current_rollup(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Verdict counts per suite path, suite and context with subtotals, as of the last finished batch.

    It reads one small row per check, so it may be asked for at any time while the stream runs.
    """
    _, counts = _tables(out)
    if counts.exists(spark):
        found = counts.read(spark)
    else:
        found = spark.createDataFrame([], ", ".join(f"{c} long" for c in ("test_id", *VERDICTS)))
    total = sum((F.col(v) for v in VERDICTS[1:]), F.col(PASSED))
    placed = with_hierarchy(spark, tables, found.withColumn("checks", total).filter("checks > 0"))
    sums = [F.sum(c).alias(c) for c in ("checks", *VERDICTS)]
    rolled = placed.rollup(*LEVELS).agg(F.grouping_id().alias("level_id"), *sums)
    return rolled.select(*LEVELS, F.col("level_id").cast("bigint").alias("level_id"), "checks", *VERDICTS)


def stream_verdict_rollup(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Follow calls and corrections as they arrive and return the verdict counts after all of them.

    Start it again on the same ``out_dir`` to go on: finished batches are skipped, and an
    interrupted one is replayed into its own folders.
    """
    out = (out_dir or fresh_dir(spark, "stream_verdict_rollup")).rstrip("/")
    delivered = with_call_status(stream_table(spark, tables, "check_calls", max_files)).select(
        "call_id", "attempt", "test_id", status_code(F.col("status")).alias("status_code"), whole_result().alias("actual"), "expected"
    )
    updates = stream_table(spark, tables, "expected_updates", max_files)
    corrections = updates.select("call_id", "updated_at", F.col("expected").alias("corrected"))
    arriving = delivered.unionByName(corrections, allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, out, batch, batch_id)

    run_until_done(arriving.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    for table in _tables(out):
        table.fold(spark)
    return current_rollup(spark, tables, out)
