"""Verdict counts as they were known at the end of every month.

A call's verdict changes only when a delivery arrives or an expectation is
corrected.  Both are reduced to one row per call and month, in which something of
the call became known; a window over these few rows gives its verdict from then on.
Only changes are added up per check and month, and running totals turn them
into counts, so no month computes all calls again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decimal_analytics.functions import ERROR_STATUSES
from decimal_analytics.functions.arithmetic import status_code, status_from_code
from decimal_analytics.functions.text import utc_day
from decimal_analytics.operators.calls import whole_result, with_call_status
from decimal_analytics.operators.verdicts import ERRORED, FAILED, PASSED, reconcile
from decimal_analytics.sources import read_table


def _known_from(ts: Column) -> Column:
    """Number of the month from whose first instant (UTC) on something of time ``ts`` is known."""
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day)


def _first_instant(month: Column) -> Column:
    year, zero = F.floor(month / 12).cast("int"), F.lit(0)
    return F.make_timestamp(year, month % 12 + 1, F.lit(1), zero, zero, zero, F.lit("UTC"))


def verdict_states(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """A call's verdict from each month on in which it may have changed: call_id, month, test_id, verdict.

    In effect are the delivery with the highest attempt and the latest correction known by
    then.  Corrections of a call that has not arrived yet wait for it.
    """
    delivered = with_call_status(calls).select(
        "call_id",
        _known_from(F.col("arrived_at")).alias("month"),
        "attempt",
        "test_id",
        status_code(F.col("status")).alias("status_code"),
        whole_result().alias("actual"),
        "expected",
    )
    # Corrections of one instant collapse to their greatest value.
    corrected = updates.groupBy("call_id", "updated_at").agg(F.max("expected").alias("correction"))
    corrected = corrected.withColumn("month", _known_from(F.col("updated_at")))
    latest = [F.max_by(c, "attempt").alias(c) for c in ("test_id", "status_code", "actual", "expected")]
    months = delivered.unionByName(corrected, allowMissingColumns=True).groupBy("call_id", "month").agg(
        F.max("attempt").alias("attempt"),
        *latest,
        F.max("updated_at").alias("updated_at"),
        F.max_by("correction", "updated_at").alias("correction"),
    )
    so_far = Window.partitionBy("call_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    delivery = F.when(F.col("attempt").isNotNull(), F.struct("attempt", "test_id", "status_code", "actual", "expected"))
    correction = F.when(F.col("updated_at").isNotNull(), F.struct("correction"))
    states = months.select(
        "call_id",
        "month",
        F.max(delivery).over(so_far).alias("delivery"),
        F.last(correction, ignorenulls=True).over(so_far).alias("corrected"),
    ).filter(F.col("delivery").isNotNull())
    judged = states.select(
        "call_id",
        "month",
        "delivery.test_id",
        status_from_code(F.col("delivery.status_code")).alias("status"),
        "delivery.actual",
        F.when(F.col("corrected").isNotNull(), F.col("corrected.correction"))
        .otherwise(F.col("delivery.expected"))
        .alias("expected"),
    )
    judged = reconcile(judged, status="status", error_statuses=ERROR_STATUSES)
    return judged.select("call_id", "month", "test_id", "verdict")


def restated_counts(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Verdict counts per check at every month's end, from the calls and corrections known by then.

    One row per (as_of, test_id) with a call known before as_of, which is 00:00 UTC on the
    first of a month; a null test_id is a check of its own.  ``restated`` counts calls
    whose verdict at the month's end before was another one.  A call that a later delivery
    moves to another check counts there from then on.
    """
    in_order = Window.partitionBy("call_id").orderBy("month")
    states = verdict_states(calls, updates).select(
        "*",
        F.lag("verdict").over(in_order).alias("old_verdict"),
        F.lag("test_id").over(in_order).alias("old_test"),
    )
    known, restated = F.col("old_verdict").isNotNull(), F.col("verdict") != F.col("old_verdict")
    now = F.struct("test_id", "verdict", F.lit(1).alias("n"), F.coalesce(restated, F.lit(False)).cast("int").alias("restated"))
    before = F.struct(
        F.col("old_test").alias("test_id"), F.col("old_verdict").alias("verdict"), F.lit(-1).alias("n"), F.lit(0).alias("restated")
    )
    changed = states.filter(~known | restated | ~F.col("test_id").eqNullSafe(F.col("old_test")))
    moves = changed.select("month", F.inline(F.when(known, F.array(now, before)).otherwise(F.array(now))))
    columns = {"calls": F.lit(True)} | {v: F.col("verdict") == v for v in (PASSED, FAILED, ERRORED)}
    changes = moves.groupBy("test_id", "month").agg(
        *[F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in columns.items()],
        F.sum("restated").alias("restated"),
    )
    arrived = calls.agg(F.max(_known_from(F.col("arrived_at"))).alias("month"))
    updated = updates.agg(F.max(_known_from(F.col("updated_at"))).alias("month"))
    last = arrived.unionByName(updated).agg(F.max("month")).first()[0] or 0
    # Counts hold until the check's next change, or until the last month.
    by_month = Window.partitionBy("test_id").orderBy("month")
    until = F.coalesce(F.lead("month").over(by_month) - 1, F.lit(last))
    counts = changes.select(
        "test_id",
        F.col("month").alias("changed"),
        *[F.sum(name).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in columns],
        "restated",
        F.sequence("month", until).alias("months"),
    )
    monthly = counts.withColumn("month", F.explode("months")).filter(F.col("calls") > 0)
    return monthly.select(
        _first_instant(F.col("month")).alias("as_of"),
        "test_id",
        *columns,
        F.when(F.col("month") == F.col("changed"), F.col("restated")).otherwise(0).cast("bigint").alias("restated"),
    )


def monthly_verdict_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Every check's verdict counts as known at each month's end, and how many verdicts changed since the last."""
    return restated_counts(read_table(spark, tables, "check_calls"), read_table(spark, tables, "expected_updates"))
