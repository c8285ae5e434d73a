"""Table operators for any DataFrame holding two operand columns.

These are the general forms of the call and line-item jobs: give a DataFrame,
the names of its two operand columns (text, floating-point, integer or
decimal) and the operation, and get the exact result, a status per row, a
quarantine split or a notice table.  Everything is a projection or a filter,
so none of them shuffles and all of them work on streaming DataFrames too.

Statuses, first that applies: ``bad_operand`` (given but not a number, NaN,
infinite, or too large for ``decimal(18, places)``), ``null_input``,
``zero_divisor`` (division only, after rounding), ``ok``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from decimal_analytics.functions.arithmetic import (
    BAD_OPERAND,
    DIVIDE,
    MULTIPLY,
    OK,
    ZERO_DIVISOR,
    divide,
    multiply,
    notice_text,
    operation_status,
    quotient_equals,
    to_whole,
)
from decimal_analytics.functions.operands import (
    DEFAULT_PLACES,
    Operand,
    operand_from_decimal,
    operand_from_double,
    operand_from_text,
    with_operands,
)

# Statuses that stop a strict computation or send a row to quarantine.
REJECTED_STATUSES = (BAD_OPERAND, ZERO_DIVISOR)


def operand(df: DataFrame, name: str, places: int = DEFAULT_PLACES) -> Operand:
    """Parse column ``name`` of ``df`` as an operand, by its type."""
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, StringType):
        return operand_from_text(column, places)
    if isinstance(dtype, (DoubleType, FloatType)):
        return operand_from_double(column, places)
    if isinstance(dtype, (DecimalType, IntegralType)):
        return operand_from_decimal(column, places)
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} is not an operand")


def _check_op(op: str) -> str:
    if op not in (MULTIPLY, DIVIDE):
        raise ValueError(f"operation must be {MULTIPLY!r} or {DIVIDE!r}, not {op!r}")
    return op


def operand_status(
    df: DataFrame, a: str, b: str, op: str, places: int = DEFAULT_PLACES
) -> Column:
    """Status of each row for ``a <op> b``: bad_operand, null_input, zero_divisor or ok."""
    return operation_status(
        _check_op(op), operand(df, a, places), operand(df, b, places), check_operation=False
    )


def result_column(df: DataFrame, a: str, b: str, op: str, places: int = DEFAULT_PLACES) -> Column:
    """Exact product (``decimal(37, 12)`` at 6 places) or quotient (``decimal(38, 20)``).

    Null unless the row's status is ok; never raises.
    """
    x, y = operand(df, a, places), operand(df, b, places)
    status = operation_status(_check_op(op), x, y, check_operation=False)
    value = multiply(x.value, y.value) if op == MULTIPLY else divide(x.value, y.value)
    return F.when(status == OK, value)


# Names of the parsed operand columns the DataFrame operators add while they work.
_A, _B = "_operand_a", "_operand_b"


def with_status(
    df: DataFrame, a: str, b: str, op: str, places: int = DEFAULT_PLACES, name: str = "status"
) -> DataFrame:
    """Add the row status as column ``name``, with each operand parsed once per row.

    Also adds the parsed operands as ``_operand_a`` and ``_operand_b``, which
    the other operators here read and then drop.
    """
    parsed, operands = with_operands(df, {_A: a, _B: b}, places)
    status = operation_status(_check_op(op), operands[_A], operands[_B], check_operation=False)
    return parsed.withColumn(name, status)


def _parsed_result(op: str) -> Column:
    a, b = F.col(_A), F.col(_B)
    value = multiply(a, b) if op == MULTIPLY else divide(a, b)
    return F.when(F.col("_status") == OK, value)


def with_result(
    df: DataFrame,
    a: str,
    b: str,
    op: str,
    name: str | None = None,
    places: int = DEFAULT_PLACES,
    on_error: str = "raise",
) -> DataFrame:
    """Add the result of ``a <op> b`` as column ``name`` (``product`` or ``quotient``).

    ``on_error="raise"`` stops the job at the first bad operand or zero
    divisor with an error naming the status, as an unguarded routine would;
    the check sits in a filter so it runs however the result is used.
    ``on_error="null"`` gives null for such rows instead.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    name = name or ("product" if _check_op(op) == MULTIPLY else "quotient")
    staged = with_status(df, a, b, op, places, name="_status")
    if on_error == "raise":
        failing = F.col("_status").isin(*REJECTED_STATUSES)
        message = F.concat(F.lit(f"{op} stopped: "), F.col("_status"))
        staged = staged.filter(F.when(failing, F.raise_error(message)).otherwise(F.lit(True)))
    return staged.withColumn(name, _parsed_result(op)).drop(_A, _B, "_status")


def quarantine(
    df: DataFrame,
    a: str,
    b: str,
    op: str,
    places: int = DEFAULT_PLACES,
    name: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted with the result, rejected with ``status``).

    Every input row lands in exactly one side; rows with a null operand are
    accepted with a null result, as in the lenient mode.
    """
    name = name or ("product" if _check_op(op) == MULTIPLY else "quotient")
    staged = with_status(df, a, b, op, places, name="_status")
    rejected = F.col("_status").isin(*REJECTED_STATUSES)
    accepted = staged.filter(~rejected).withColumn(name, _parsed_result(op))
    return (
        accepted.withColumnRenamed("_status", "status").drop(_A, _B),
        staged.filter(rejected).withColumnRenamed("_status", "status").drop(_A, _B),
    )


def quotient_matches(
    df: DataFrame, a: str, b: str, value: Decimal | int | str = 6, places: int = DEFAULT_PLACES
) -> Column:
    """True when the exact quotient ``a / b`` equals ``value``; false (never null) otherwise."""
    x, y = operand(df, a, places), operand(df, b, places)
    status = operation_status(DIVIDE, x, y, check_operation=False)
    return (status == OK) & quotient_equals(x.value, y.value, value)


def quotient_notices(
    df: DataFrame,
    a: str,
    b: str,
    keys: Sequence[str],
    value: Decimal | int | str = 6,
    message: str | None = None,
    places: int = DEFAULT_PLACES,
) -> DataFrame:
    """One notice row per input row whose exact quotient equals ``value``.

    Columns: ``keys``, ``quotient`` (``decimal(38, 20)``) and ``message``
    (``'quotient equals <value>'`` by default).  Repeated rows give repeated
    notices; the result is unchanged.
    """
    staged = with_status(df, a, b, DIVIDE, places, name="_status")
    hits = staged.filter((F.col("_status") == OK) & quotient_equals(F.col(_A), F.col(_B), value))
    return hits.select(
        *keys,
        _parsed_result(DIVIDE).alias("quotient"),
        F.lit(message if message is not None else notice_text(value)).alias("message"),
    )


def with_quotient_match(
    df: DataFrame, a: str, b: str, value: Decimal | int | str = 6, places: int = DEFAULT_PLACES,
    name: str = "match",
) -> DataFrame:
    """Add ``name``: whether the exact quotient ``a / b`` equals ``value`` (never null)."""
    staged = with_status(df, a, b, DIVIDE, places, name="_status")
    match = (F.col("_status") == OK) & quotient_equals(F.col(_A), F.col(_B), value)
    return staged.withColumn(name, match).drop(_A, _B, "_status")


def to_integer(x: Column) -> Column:
    """Round to a whole ``decimal(38, 0)``, ties away from zero (0.5 gives 1, -2.5 gives -3)."""
    return to_whole(x)
