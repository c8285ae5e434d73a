"""Expectation corrections: the value in effect per call, and its history.

A correction names a call, a new expected value (null clears it) and when it
was made.  The value in effect is the latest correction; corrections made at
the same instant resolve to the greatest value, null only when all of them are
null.  That rule is a maximum over ``(updated_at, expected)`` with nulls
ordered first, so it is an associative aggregate: it combines on the map side,
gives the same answer in any arrival order, and applying a correction twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decimal_analytics.operators.ordering import position_and_next


def latest_corrections(updates: DataFrame) -> DataFrame:
    """Per corrected call: ``latest_expected`` and ``updated_at`` of the correction in effect.

    Two hash aggregates, both combining on the map side: corrections made at
    the same instant collapse to their greatest value (``max`` skips nulls,
    so null only when all are null), then each call keeps the value of its
    latest instant.  Instants are unique per call after the first step, so
    ``max_by`` is exact; a call holding a third of all corrections is
    pre-reduced on every mapper.
    """
    per_instant = updates.groupBy("call_id", "updated_at").agg(F.max("expected").alias("expected"))
    return per_instant.groupBy("call_id").agg(
        F.max_by(F.col("expected"), F.col("updated_at")).alias("latest_expected"),
        F.max("updated_at").alias("updated_at"),
    )


def with_latest_corrections(calls_per_call: DataFrame, updates: DataFrame, how: str = "left") -> DataFrame:
    """Join :func:`latest_corrections` to one-row-per-call input.

    Each task looks its calls up among its corrections, one short row per corrected
    call.  A merge join would sort every call next to the aggregate that made them.
    """
    return calls_per_call.join(latest_corrections(updates).hint("shuffle_hash"), "call_id", how)


def with_expected_in_effect(calls_per_call: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace ``expected`` of one-row-per-call input with the value in effect.

    Both sides are aggregated by ``call_id``, so the join reuses their hash
    partitioning and adds no exchange.
    """
    return (
        with_latest_corrections(calls_per_call, updates)
        .withColumn(
            "expected",
            F.when(F.col("updated_at").isNotNull(), F.col("latest_expected")).otherwise(
                F.col("expected")
            ),
        )
        .drop("latest_expected", "updated_at")
    )


def expected_merge(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Expectation in effect for every call named by either table.

    Columns: call_id, expected, updated_at (of the latest correction),
    corrected, known (the call occurs in the calls table).
    """
    own = calls.groupBy("call_id").agg(
        F.max_by(F.col("expected"), F.col("attempt")).alias("own_expected")
    )
    latest = latest_corrections(updates)
    return (
        own.withColumn("known", F.lit(True))
        .join(latest, "call_id", "full")
        .select(
            "call_id",
            F.when(F.col("updated_at").isNotNull(), F.col("latest_expected"))
            .otherwise(F.col("own_expected"))
            .alias("expected"),
            "updated_at",
            F.col("updated_at").isNotNull().alias("corrected"),
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        )
    )


def versions_to_history(own: DataFrame, corrections: DataFrame) -> DataFrame:
    """History rows from each call's own version and its corrections, one per instant.

    Both have ``(call_id, valid_from, expected)``.  A call's own value is version
    0 and ends with its first correction; each correction is valid until the
    next one starts.  Only corrections are put in order, in time slices (see
    :mod:`decimal_analytics.operators.ordering`), so a call with a third of
    them is not sorted in one task and calls without any take no part.
    Corrections of calls missing from ``own`` are left out.
    """
    # A correction without an instant comes first, and leaves the end of version 0 open.
    dated = F.count("valid_from") == F.count(F.lit(1))
    first = corrections.groupBy("call_id").agg(F.when(dated, F.min("valid_from")).alias("valid_to"))
    originals = own.join(first, "call_id", "left").select(
        "call_id", F.lit(0).alias("version"), "expected", "valid_from", "valid_to"
    )
    known = corrections.join(own.select("call_id"), "call_id", "left_semi")
    later = position_and_next(known, "call_id", "valid_from").select(
        "call_id",
        F.col("position").cast("int").alias("version"),
        "expected",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
    )
    return originals.unionByName(later)


def own_versions(calls: DataFrame) -> DataFrame:
    """Version 0 of every call: its own expected value from ``called_at`` (latest delivery)."""
    latest = F.max_by(F.struct("expected", "called_at"), F.col("attempt")).alias("latest")
    return calls.groupBy("call_id").agg(latest).select(
        "call_id",
        F.col("latest.called_at").alias("valid_from"),
        F.col("latest.expected").alias("expected"),
    )


def correction_versions(updates: DataFrame) -> DataFrame:
    """One version per (call, correction instant), holding the greatest value of that instant."""
    return updates.groupBy("call_id", "updated_at").agg(F.max("expected").alias("expected")).select(
        "call_id", F.col("updated_at").alias("valid_from"), "expected"
    )


def expected_history(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of each call's expectation.

    Version 0 is the call's own expected value from ``called_at``; corrections
    follow by ``updated_at`` (same-instant corrections collapse to the greatest
    value).  ``valid_to`` is the next version's ``valid_from``.  Corrections of
    unknown calls are left out.
    """
    return versions_to_history(own_versions(calls), correction_versions(updates))
