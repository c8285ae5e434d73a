"""Structured Streaming jobs over arriving calls, corrections, events and report files.

Every job reads its input with ``readStream`` under a declared schema, keeps
its progress in a checkpoint folder (so a restart resumes where it stopped and
writes nothing twice) and writes to a file sink or a :class:`KeyedTable`.  The
column logic is the same as the batch jobs', so the final output equals the
batch result.  ``trigger(availableNow=True)`` processes what is there and
stops, which is how the jobs are run on a schedule; a long-running deployment
passes a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from decimal_analytics.functions import (
    DIVIDE,
    MULTIPLY,
    OK,
    ZERO_DIVISOR,
    divide,
    notice_text,
    operand_from_decimal,
    quotient_equals,
)
from decimal_analytics.functions.arithmetic import ERROR_STATUSES, status_code, status_from_code
from decimal_analytics.functions.text import line_count, strip_trailer
from decimal_analytics.operators.calls import is_operation, product_column, with_call_status
from decimal_analytics.operators.expectations import with_latest_corrections
from decimal_analytics.operators.verdicts import reconcile
from decimal_analytics.plans.calls import QUARANTINE_STATUSES
from decimal_analytics.plans import records
from decimal_analytics.plans.verdicts import VERDICT_COLUMNS, judge
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources import read_table, stream_table
from decimal_analytics.sources.spool_files import empty_report_files, stream_report_folder
from decimal_analytics.streaming.upsert import BatchFolders, KeyedTable

NOTICE = notice_text(6)


def run_until_done(writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream writer with its checkpoint and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()
    query.awaitTermination()
    return query


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or fresh_dir(spark, name)).rstrip("/")


def stream_multiply_calls(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Exact products of multiplication calls, appended to a Parquet sink as calls arrive."""
    out = _out(spark, out_dir, "stream_multiply_calls")
    calls = stream_table(spark, tables, "check_calls", max_files)
    rows = with_call_status(calls.filter(is_operation(MULTIPLY))).select(
        "call_id", "status", product_column().alias("product")
    )
    run_until_done(rows.writeStream.format("parquet").option("path", f"{out}/products"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/products")


def stream_quarantine(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Split arriving calls into accepted and quarantine sinks by status.

    One file sink partitioned by ``sink`` writes both sides in one pass; the
    file sink's commit log makes a restart write no row twice.
    """
    out = _out(spark, out_dir, "stream_quarantine")
    calls = stream_table(spark, tables, "check_calls", max_files)
    rows = with_call_status(calls).select(
        "call_id",
        "status",
        F.when(F.col("status").isin(*QUARANTINE_STATUSES), "quarantine")
        .otherwise("accepted")
        .alias("sink"),
    )
    writer = rows.writeStream.format("parquet").partitionBy("sink").option("path", f"{out}/calls")
    run_until_done(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/calls").select("call_id", "status", "sink")


def _stored_results(calls: DataFrame) -> DataFrame:
    """Fixed-width results of arriving calls, with the expectation each was delivered with."""
    return judge(calls).select(
        "call_id",
        "run_id",
        "test_id",
        status_code(F.col("status")).alias("status_code"),
        "actual",
        "expected",
        "attempt",
        "arrived_at",
    )


def _current_verdicts(spark: SparkSession, tables: str, table: KeyedTable) -> DataFrame:
    """Verdicts of the stored calls against the corrections in effect when this is read."""
    stored = table.read(spark).withColumn("status", status_from_code(F.col("status_code")))
    updates = read_table(spark, tables, "expected_updates")
    corrected = F.when(F.col("updated_at").isNotNull(), F.col("latest_expected")).otherwise(F.col("expected"))
    current = with_latest_corrections(stored, updates).withColumn("expected", corrected)
    return reconcile(current, status="status", error_statuses=ERROR_STATUSES).select(*VERDICT_COLUMNS)


def _upsert_verdicts(spark: SparkSession, tables: str, out: str, max_files: int | None) -> DataFrame:
    """Upsert arriving calls' results by call, keeping the highest delivery attempt.

    The table stores fixed-width columns (ids, a status code, the whole-number
    result and the expectation), so its per-call reduction is a hash
    aggregate.  Corrections are joined, and verdict and detail text derived,
    when it is read.
    """
    table = KeyedTable(f"{out}/verdicts", ["call_id"], order_by="attempt")
    stored = _stored_results(stream_table(spark, tables, "check_calls", max_files)).drop("arrived_at")
    run_until_done(stored.writeStream.foreachBatch(table.upsert_batch), f"{out}/_checkpoint")
    table.fold(spark)
    return _current_verdicts(spark, tables, table)


def stream_verdict_upsert(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep a verdict table current, one row per call, as calls stream in.

    Upserting by ``call_id`` never doubles a call; the call's latest delivery
    (highest attempt) decides its row, whatever the arrival order.
    """
    return _upsert_verdicts(spark, tables, _out(spark, out_dir, "stream_verdicts"), max_files)


def check_run_restart(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The check run as a resumable job: run it again on the same folder to resume.

    Progress is the stream checkpoint under ``out_dir``: a start after a stop
    skips committed input and replays the interrupted micro-batch into the
    same batch folder; a start after completion finds nothing new and leaves
    the verdict table unchanged.
    """
    return _upsert_verdicts(spark, tables, _out(spark, out_dir, "check_run"), max_files)


def stream_expected_merge(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Apply streamed corrections as upserts; returns the expectation in effect per call.

    Each micro-batch reduces its corrections to the latest per call and
    upserts them into a keyed table that keeps, per call, the greatest
    ``(updated_at, expected)`` over all batches.  The stream itself keeps no
    per-call state, so its state does not grow with the number of calls; the
    maximum does not depend on arrival order, and a replayed batch overwrites
    its own folder, so a restart applies no correction twice.
    """
    out = _out(spark, out_dir, "stream_expected_merge")
    path = f"{out}/corrections"
    updates = stream_table(spark, tables, "expected_updates", max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records.upsert_corrections(spark, batch, path, batch_id)

    run_until_done(updates.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return records.expectations_in_effect(spark, read_table(spark, tables, "check_calls"), path)


def stream_notice_counts_hourly(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Hourly counts of quotient-equals-6 calls by call time, however late they arrive.

    Each matching call is upserted once by ``call_id``; hours are counted when
    the table is read, so neither late files nor repeats change the result and
    the stream keeps no state.
    """
    out = _out(spark, out_dir, "stream_notice_counts")
    table = KeyedTable(f"{out}/notices", ["call_id"], order_by="attempt")
    calls = stream_table(spark, tables, "check_calls", max_files)
    rows = with_call_status(calls.filter(is_operation(DIVIDE)))
    notices = rows.filter((F.col("status") == OK) & quotient_equals(F.col("a"), F.col("b"), 6))
    stored = notices.select("call_id", "called_at", "attempt")
    run_until_done(stored.writeStream.foreachBatch(table.upsert_batch), f"{out}/_checkpoint")
    table.fold(spark)
    hour = F.window("called_at", "1 hour")["start"]
    return table.read(spark).groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("notices"))


def stream_run_progress(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-run totals of distinct calls and verdicts, kept current as calls arrive.

    One fixed-width row per call is upserted (the highest attempt wins) and
    each micro-batch notes the latest arrival per run; both are totalled by
    run when read.  The stream keeps no state, so files may come in any order.
    """
    out = _out(spark, out_dir, "stream_run_progress")
    table = KeyedTable(f"{out}/calls", ["call_id"], order_by="attempt")
    arrivals = BatchFolders(f"{out}/arrivals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch.drop("arrived_at"), batch_id)
        latest = batch.groupBy("run_id").agg(F.max("arrived_at").alias("last_arrived_at"))
        arrivals.write_batch(latest, batch_id)

    stored = _stored_results(stream_table(spark, tables, "check_calls", max_files))
    run_until_done(stored.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    table.fold(spark)
    totals = (
        _current_verdicts(spark, tables, table)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("verdict") == "passed").alias("passed"),
            F.count_if(F.col("verdict") == "failed").alias("failed"),
            F.count_if(F.col("verdict") == "errored").alias("errored"),
        )
    )
    last = arrivals.read_all(spark).groupBy("run_id").agg(F.max("last_arrived_at").alias("last_arrived_at"))
    return totals.join(last, "run_id", "left")


# Event notices in plain SQL (DuckDB dialect), an independent check: the
# floored value is exactly 6 times user_id % 5 (remainder with the sign of
# user_id), for usable values and non-zero divisors.
EVENTS_STREAM_NOTICES_SQL = """
SELECT event_id, user_id, CAST(6 AS DECIMAL(38, 20)) AS quotient, 'quotient equals 6' AS message
FROM events
WHERE user_id IS NOT NULL
  AND isfinite(value)
  AND abs(floor(value)) < 1000000000000
  AND user_id % 5 <> 0
  AND floor(value) = 6 * (user_id % 5)
"""


def events_stream_notices(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Notices for events whose floored value divided by ``user_id % 5`` is exactly 6.

    Each micro-batch appends its notices and its count of zero divisors (rows
    with ``user_id % 5 == 0``); a zero divisor never stops the stream.
    """
    out = _out(spark, out_dir, "events_notices")
    notices_path, zeros_path = f"{out}/notices", f"{out}/zero_divisors"
    events = stream_table(spark, tables, "events", max_files)
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    # Floor the double itself (rounding to 6 places first would move -0.0000001
    # to 0); values far beyond the operand range are bad before flooring.
    a = operand_from_decimal(F.when(finite & (F.abs(value) < 1e15), F.floor(value)))
    b = operand_from_decimal(F.col("user_id") % 5)
    rows = events.select(
        "event_id",
        "user_id",
        a.value.alias("a"),
        b.value.alias("b"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        hits = batch.filter(quotient_equals(F.col("a"), F.col("b"), 6))
        hits.select(
            "event_id",
            "user_id",
            divide(F.col("a"), F.col("b")).alias("quotient"),
            F.lit(NOTICE).alias("message"),
        ).write.mode("overwrite").parquet(f"{notices_path}/batch_id={batch_id}")
        batch.filter(F.col("a").isNotNull() & (F.col("b") == 0)).agg(
            F.count(F.lit(1)).alias("zero_divisors")
        ).write.mode("overwrite").parquet(f"{zeros_path}/batch_id={batch_id}")
        batch.unpersist()

    run_until_done(rows.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return spark.read.parquet(notices_path).select(
        "event_id", "user_id", F.col("quotient").cast(DecimalType(38, 20)), "message"
    )


def stream_spool_cleanup(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Watch ``folder`` for report files and write each one cleaned of its trailer.

    The file source records every file it has processed in the checkpoint, so
    a restart does not process a file twice.  Zero-length files, which file
    sources skip, are looked for once per start; those already in the table are
    left alone.
    """
    out = _out(spark, out_dir, "stream_spool_cleanup")
    table = KeyedTable(f"{out}/cleaned", ["report_id"])
    empty = KeyedTable(f"{out}/empty", ["report_id"])
    files = stream_report_folder(spark, folder, max_files)

    def cleaned(reports: DataFrame) -> DataFrame:
        return reports.select(
            "report_id",
            line_count(F.col("text")).alias("n_lines"),
            strip_trailer(F.col("text")).alias("body"),
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(cleaned(batch), batch_id)

    run_until_done(files.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    found = cleaned(empty_report_files(spark, folder))
    start = 0
    if empty.exists(spark):
        known = empty.read_all(spark)
        start = known.agg(F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).first()[0]
        found = found.join(known.select("report_id"), "report_id", "left_anti")
    if start == 0 or not found.isEmpty():
        empty.upsert_batch(found, start)
    swept = empty.read(spark)
    if not table.exists(spark):
        return swept
    written = table.read(spark)
    return written.unionByName(swept.join(written, "report_id", "left_anti"))


__all__ = [
    "ZERO_DIVISOR",
    "check_run_restart",
    "events_stream_notices",
    "run_until_done",
    "stream_expected_merge",
    "stream_multiply_calls",
    "stream_notice_counts_hourly",
    "stream_quarantine",
    "stream_run_progress",
    "stream_spool_cleanup",
    "stream_verdict_upsert",
]
