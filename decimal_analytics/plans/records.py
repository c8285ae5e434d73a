"""Call records: de-duplicated calls and the expectation in effect, current and historical.

The corrections table is merged as an upsert (latest correction wins) and as
a history of validity intervals.  Both are kept as tables written in place:
each run writes one batch folder (``upsert_corrections``, ``upsert_history``)
and readers combine the batches (``expectations_in_effect``,
``read_history``), so folding new corrections in rewrites nothing already
stored.  ``merge_corrections_into`` folds corrections into a merged
DataFrame directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.operators import calls as call_ops
from decimal_analytics.operators import expectations
from decimal_analytics.session import fresh_dir
from decimal_analytics.sources import read_table
from decimal_analytics.streaming.upsert import BatchFolders, KeyedTable


def dedup_calls(spark: SparkSession, tables: str) -> DataFrame:
    """One clean row per call: first arrival, last attempt and delivery count."""
    return call_ops.dedup_calls(read_table(spark, tables, "check_calls"))


def expected_merge_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Expectation in effect for every call named by calls or corrections (no writes)."""
    return expectations.expected_merge(
        read_table(spark, tables, "check_calls"), read_table(spark, tables, "expected_updates")
    )


def expectation_table(path: str) -> BatchFolders:
    """Corrections reduced per batch: per call, the latest instant and its greatest value.

    Reading applies the same reduction across batches.  The rule is a
    maximum, so applying a batch twice, or an older correction after a newer
    one, changes nothing.
    """
    return BatchFolders(path)


def upsert_corrections(spark: SparkSession, corrections: DataFrame, path: str, batch_id: int) -> None:
    """Upsert one batch of corrections into the expectation table at ``path``."""
    latest = expectations.latest_corrections(corrections).select(
        "call_id", F.col("latest_expected").alias("expected"), "updated_at"
    )
    expectation_table(path).write_batch(latest, batch_id)


def expectations_in_effect(spark: SparkSession, calls: DataFrame, path: str) -> DataFrame:
    """The expectation in effect per call: the stored correction, else the call's own value."""
    own = calls.groupBy("call_id").agg(
        F.max_by(F.col("expected"), F.col("attempt")).alias("own_expected")
    ).withColumn("known", F.lit(True))
    table = expectation_table(path)
    if table.exists(spark):
        corrected = expectations.latest_corrections(table.read_all(spark))
    else:
        corrected = spark.createDataFrame(
            [], "call_id bigint, latest_expected decimal(38,0), updated_at timestamp"
        )
    return own.join(corrected, "call_id", "full").select(
        "call_id",
        F.when(F.col("updated_at").isNotNull(), F.col("latest_expected"))
        .otherwise(F.col("own_expected"))
        .alias("expected"),
        "updated_at",
        F.col("updated_at").isNotNull().alias("corrected"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def expected_merge(
    spark: SparkSession, tables: str, out_dir: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Upsert the corrections into the expectation table and return what is in effect.

    Running it again with a later ``batch_id`` and new corrections upserts
    those into the same table in place.
    """
    path = f"{(out_dir or fresh_dir(spark, 'expectations')).rstrip('/')}/corrections"
    upsert_corrections(spark, read_table(spark, tables, "expected_updates"), path, batch_id)
    return expectations_in_effect(spark, read_table(spark, tables, "check_calls"), path)


def expected_history_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Validity intervals of every call's expectation (no writes)."""
    return expectations.expected_history(
        read_table(spark, tables, "check_calls"), read_table(spark, tables, "expected_updates")
    )


def history_tables(path: str) -> tuple[KeyedTable, BatchFolders]:
    """The history table's two parts: each call's own version, and its corrections.

    Own versions are keyed by call and taken from the highest delivery
    attempt.  Corrections are stored one row per (call, instant) per batch
    and combined on reading by keeping each instant's greatest value, so
    upserting a batch twice, or an older batch after a newer one, changes
    nothing.
    """
    own = KeyedTable(f"{path}/own", ["call_id"], order_by="attempt")
    return own, BatchFolders(f"{path}/corrections")


def upsert_history(
    spark: SparkSession, calls: DataFrame, corrections: DataFrame, path: str, batch_id: int
) -> None:
    """Merge calls and new corrections into the history table at ``path``, in place.

    Each batch writes only its own calls' versions and its corrections (one
    row per call and instant); nothing already stored is rewritten.
    Corrections of calls not yet known are kept and appear once their call
    does.
    """
    own_table, correction_table = history_tables(path)
    own = calls.groupBy("call_id").agg(
        F.max_by(F.col("expected"), F.col("attempt")).alias("expected"),
        F.max_by(F.col("called_at"), F.col("attempt")).alias("valid_from"),
        F.max(F.col("attempt")).alias("attempt"),
    )
    own_table.upsert_batch(own, batch_id)
    correction_table.write_batch(expectations.correction_versions(corrections), batch_id)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """History rows (call_id, version, expected, valid_from, valid_to) from the table."""
    own_table, correction_table = history_tables(path)
    own = own_table.read(spark).select("call_id", "valid_from", "expected")
    corrections = (
        correction_table.read_all(spark)
        .groupBy("call_id", "valid_from")
        .agg(F.max("expected").alias("expected"))
    )
    return expectations.versions_to_history(own, corrections)


def expected_history(
    spark: SparkSession, tables: str, out_dir: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Merge the corrections into the history table in place and return its rows."""
    path = f"{(out_dir or fresh_dir(spark, 'expected_history')).rstrip('/')}/history"
    upsert_history(
        spark,
        read_table(spark, tables, "check_calls"),
        read_table(spark, tables, "expected_updates"),
        path,
        batch_id,
    )
    return read_history(spark, path)


def merge_corrections_into(
    spark: SparkSession, current: DataFrame, new_corrections: DataFrame
) -> DataFrame:
    """Fold new corrections into a previously merged expectation table.

    ``current`` has the columns of :func:`expected_merge`.  A correction
    replaces a row only when it is later (or at the same instant and
    greater), so folding the same corrections twice changes nothing.
    """
    latest = expectations.latest_corrections(new_corrections)
    old = F.struct(F.col("updated_at"), F.col("expected"))
    new = F.struct(F.col("new_updated_at"), F.col("latest_expected"))
    joined = current.join(
        latest.withColumnRenamed("updated_at", "new_updated_at"), "call_id", "full"
    )
    take_new = F.col("new_updated_at").isNotNull() & (
        F.col("updated_at").isNull() | (new > old)
    )
    return joined.select(
        "call_id",
        F.when(take_new, F.col("latest_expected")).otherwise(F.col("expected")).alias("expected"),
        F.when(take_new, F.col("new_updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        (F.coalesce(F.col("corrected"), F.lit(False)) | F.col("new_updated_at").isNotNull()).alias(
            "corrected"
        ),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )
