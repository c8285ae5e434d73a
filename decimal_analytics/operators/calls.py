"""Per-call validation, computation and de-duplication of delivered check calls.

A call may be delivered several times (exact repeats and re-deliveries with a
higher attempt); its rows agree in everything except ``arrived_at`` and
``attempt``.  Jobs that report per call first reduce to one row per
``call_id`` with a hash aggregate, which combines repeats on the map side
before the shuffle, so repeated rows cost little network traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decimal_analytics.functions import (
    DIVIDE,
    MULTIPLY,
    OK,
    divide,
    multiply,
    normalized_op,
    operation_status,
    per_operation,
    to_whole,
)
from decimal_analytics.functions.operands import DEFAULT_PLACES, with_text_operands

CALL_COLUMNS = ("run_id", "test_id", "op", "a_raw", "b_raw", "expected", "called_at")


def one_row_per_call(calls: DataFrame, columns: Sequence[str] = CALL_COLUMNS) -> DataFrame:
    """One row per ``call_id`` carrying ``columns``, taken from the call's latest delivery.

    Rows equal in ``call_id`` and ``attempt`` are copies, so each column's
    value at the highest attempt is well defined, and a re-delivery
    supersedes an earlier one when they differ.  Each column is reduced with
    its own ``max_by``: when every column is fixed-width (numbers, dates,
    status codes) Spark plans a hash aggregate that combines on the map side;
    text columns make it sort-based, so jobs compute their per-row results
    first and reduce those.
    """
    latest = [F.max_by(F.col(c), F.col("attempt")).alias(c) for c in columns]
    return calls.groupBy("call_id").agg(*latest)


def dedup_calls(calls: DataFrame) -> DataFrame:
    """One clean row per call: first arrival, last attempt and delivery count.

    Columns other than arrival and attempt come from the latest delivery.
    """
    latest = F.max_by(F.struct(*CALL_COLUMNS), F.col("attempt")).alias("latest")
    return calls.groupBy("call_id").agg(
        latest,
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("attempt").alias("last_attempt"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "call_id",
        *[f"latest.{c}" for c in CALL_COLUMNS],
        "first_arrived_at",
        "last_attempt",
        "deliveries",
    )


def with_call_status(
    calls: DataFrame, places: int = DEFAULT_PLACES, check_operation: bool = True
) -> DataFrame:
    """Add ``operation`` (normalized op), operands ``a`` and ``b`` and ``status``.

    status, first that applies: bad_operation (when ``check_operation``),
    bad_operand, null_input, zero_divisor (divide only), ok.  Each operand
    text is parsed once per row (see :func:`with_text_operands`).
    """
    named = calls.withColumn("operation", normalized_op(F.col("op")))
    parsed, operands = with_text_operands(named, {"a": "a_raw", "b": "b_raw"}, places)
    status = operation_status(F.col("operation"), operands["a"], operands["b"], check_operation)
    return parsed.withColumn("status", status)


def per_call_results(
    calls: DataFrame, columns: dict[str, Column], places: int = DEFAULT_PLACES
) -> DataFrame:
    """Compute ``columns`` on every delivered row, then keep each call's latest delivery.

    The expressions see the columns of :func:`with_call_status` (``operation``,
    ``a``, ``b``, ``status``).  Computing first means the per-call reduction
    carries only results; when they are fixed-width it is a hash aggregate.
    """
    rows = with_call_status(calls, places)
    computed = rows.select("call_id", "attempt", *[c.alias(n) for n, c in columns.items()])
    return one_row_per_call(computed, list(columns))


def whole_result(status: Column | None = None) -> Column:
    """Product or quotient of ``a`` and ``b`` rounded to a whole number; null unless ok."""
    status = F.col("status") if status is None else status
    return F.when(status == OK, per_operation(F.col("operation"), F.col("a"), F.col("b"), to_whole))


def is_operation(*names: str) -> Column:
    """Rows whose normalized op is one of ``names``."""
    return normalized_op(F.col("op")).isin(*names)


def product_column() -> Column:
    return F.when(F.col("status") == OK, multiply(F.col("a"), F.col("b")))


def quotient_column() -> Column:
    return F.when(F.col("status") == OK, divide(F.col("a"), F.col("b")))


__all__ = [
    "CALL_COLUMNS",
    "DIVIDE",
    "MULTIPLY",
    "dedup_calls",
    "is_operation",
    "one_row_per_call",
    "per_call_results",
    "product_column",
    "quotient_column",
    "whole_result",
    "with_call_status",
]
