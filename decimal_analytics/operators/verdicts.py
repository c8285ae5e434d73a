"""Reconciling computed against expected values, and verdict summaries.

``reconcile`` adds ``verdict`` and ``detail`` to every row; ``summarize`` counts
verdicts per group with subtotals (one shuffle, partial aggregation on the map
side, so a group holding a third of all rows never lands on one task whole).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from decimal_analytics.functions.arithmetic import ERROR_STATUSES

PASSED = "passed"
FAILED = "failed"
ERRORED = "errored"


def values_equal(df: DataFrame, actual: str, expected: str) -> Column:
    """Null-safe equality that never rounds either side.

    Spark compares decimals in a common type, and when that type would need
    more than 38 digits it drops fraction digits first, so ``0.5`` could equal
    ``1``.  When the common type would be too wide, the expected side is
    converted to the actual side's type instead (a value that does not fit is
    unequal).
    """
    a_type = df.schema[actual].dataType
    e_type = df.schema[expected].dataType
    a, e = F.col(actual), F.col(expected)
    if isinstance(a_type, DecimalType) and isinstance(e_type, DecimalType):
        int_digits = max(a_type.precision - a_type.scale, e_type.precision - e_type.scale)
        if int_digits + max(a_type.scale, e_type.scale) > 38:
            return (a.isNull() & e.isNull()) | F.coalesce(a == e.try_cast(a_type), F.lit(False))
    return a.eqNullSafe(e)


def reconcile(
    df: DataFrame,
    actual: str = "actual",
    expected: str = "expected",
    status: str | None = None,
    error_statuses: Sequence[str] = ERROR_STATUSES,
) -> DataFrame:
    """Add ``verdict`` and ``detail`` columns.

    verdict: ``errored`` when ``status`` is an error status, else ``passed`` when
    actual equals expected (two nulls are equal), else ``failed``.
    detail: the status when errored, ``'<actual> <> <expected>'`` (null shown as
    NULL) when failed, null when passed.
    """
    equal = values_equal(df, actual, expected)
    errored = (
        F.coalesce(F.col(status).isin(*error_statuses), F.lit(False))
        if status
        else F.lit(False)
    )
    verdict = F.when(errored, ERRORED).when(equal, PASSED).otherwise(FAILED)
    detail = F.when(errored, F.col(status) if status else F.lit(None)).when(
        ~equal, F.concat(_shown(actual), F.lit(" <> "), _shown(expected))
    )
    return df.withColumn("verdict", verdict).withColumn("detail", detail)


def _shown(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("NULL"))


def verdict_counts() -> list[Column]:
    """Aggregates counting rows per verdict."""
    return [
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("verdict") == PASSED).alias("passed"),
        F.count_if(F.col("verdict") == FAILED).alias("failed"),
        F.count_if(F.col("verdict") == ERRORED).alias("errored"),
    ]


def summarize(verdicts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Verdict counts per level prefix, with subtotals and a grand total.

    ``level_id`` is Spark's grouping id: 0 for the full key, then 1, 3, 7, ...
    as trailing levels are rolled up, so a subtotal never looks like a group
    whose key is null.  Empty input gives no rows.
    """
    return (
        verdicts.rollup(*levels)
        .agg(F.grouping_id().alias("level_id"), *verdict_counts())
        .select(*levels, F.col("level_id").cast("bigint"), "checks", "passed", "failed", "errored")
    )
