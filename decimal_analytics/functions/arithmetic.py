"""Exact multiplication and division of parsed operands, and whole-number rounding.

With operands in ``decimal(18, 6)`` Spark types the product as
``decimal(37, 12)`` (exact) and the quotient as ``decimal(38, 20)``, rounded
half away from zero at the 20th place.  Statuses say why a row has no result;
they are computed first so that no row ever reaches a failing expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from decimal_analytics.functions.operands import Operand

MULTIPLY = "multiply"
DIVIDE = "divide"
OPERATIONS = (MULTIPLY, DIVIDE)

# Row statuses, in the order they are tested: the first that applies wins.
BAD_OPERATION = "bad_operation"
BAD_OPERAND = "bad_operand"
NULL_INPUT = "null_input"
ZERO_DIVISOR = "zero_divisor"
OK = "ok"

# Statuses that stop a strict job or send a row to quarantine.
ERROR_STATUSES = (BAD_OPERATION, BAD_OPERAND, ZERO_DIVISOR)

WHOLE = DecimalType(38, 0)
QUOTIENT = DecimalType(38, 20)
PRODUCT = DecimalType(37, 12)

# Statuses as small codes, in test order.  A code is a fixed-width value, so
# per-call reductions that carry it stay hash aggregates (a string would force
# a sort-based aggregate).
STATUSES = (OK, NULL_INPUT, ZERO_DIVISOR, BAD_OPERAND, BAD_OPERATION)


def status_code(status: Column) -> Column:
    """The status as a tinyint code (its position in ``STATUSES``); null stays null."""
    code = F.when(F.lit(False), F.lit(None))
    for i, name in enumerate(STATUSES):
        code = code.when(status == name, F.lit(i))
    return code.cast("tinyint")


def status_from_code(code: Column) -> Column:
    """The status name of a code from :func:`status_code`."""
    return F.element_at(F.array(*[F.lit(s) for s in STATUSES]), code.cast("int") + 1)


def operation_status(
    op: Column | str, a: Operand, b: Operand, check_operation: bool = True
) -> Column:
    """First applicable status of one call: operation, operands, zero divisor."""
    op_col = F.lit(op) if isinstance(op, str) else op
    status = F.when(F.lit(False), F.lit(None))
    if check_operation:
        status = F.when(op_col.isNull() | ~op_col.isin(*OPERATIONS), BAD_OPERATION)
    return (
        status.when(a.bad | b.bad, BAD_OPERAND)
        .when(a.missing | b.missing, NULL_INPUT)
        .when((op_col == DIVIDE) & (b.value == 0), ZERO_DIVISOR)
        .otherwise(OK)
    )


def multiply(a: Column, b: Column) -> Column:
    """Exact product of two decimal operands; null if either is null."""
    return a * b


def divide(a: Column, b: Column, on_error: str = "null") -> Column:
    """Quotient rounded half away from zero at 20 places.

    A zero divisor gives null, or stops the job with ``on_error="raise"``.
    Null operands give null either way.
    """
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error is 'null' or 'raise', not {on_error!r}")
    quotient = F.when(b != 0, a / b)
    if on_error == "raise":
        stopped = F.raise_error(F.lit(f"divide stopped: {ZERO_DIVISOR}")).cast(QUOTIENT)
        quotient = quotient.when(a.isNotNull() & (b == 0), stopped)
    return quotient.cast(QUOTIENT)


def per_operation(op: Column | str, a: Column, b: Column, narrow) -> Column:
    """Apply ``narrow`` to the product or the quotient, by operation name.

    The two results keep their own types (``decimal(37, 12)`` and
    ``decimal(38, 20)``) until ``narrow`` reduces them; one column holding both
    would be cut to a common type with fewer places.
    """
    op_col = F.lit(op) if isinstance(op, str) else op
    return F.when(op_col == MULTIPLY, narrow(multiply(a, b))).when(
        op_col == DIVIDE, narrow(divide(a, b))
    )


def to_whole(x: Column) -> Column:
    """Round half away from zero to a whole number (0.5 gives 1, -2.5 gives -3)."""
    return F.round(x, 0).cast(WHOLE)


def is_tie(x: Column) -> Column:
    """True when decimal ``x`` lies exactly halfway between two whole numbers.

    Tested on the fractional part ``x % 1``, whose type keeps every fraction
    digit of ``x`` (``decimal(38, 20) % 1`` is ``decimal(21, 20)``); the
    remainder takes the sign of ``x``.  Subtracting ``floor(x)`` instead would
    widen past 38 digits and make Spark drop fraction digits first.
    """
    return F.abs(x % F.lit(1)) == F.lit(Decimal("0.5"))


# Rounding rules a failed expectation may have used instead of half away from
# zero, in the order they are tried.
ROUNDING_RULES = ("half_even", "toward_zero", "floor", "ceiling")


def round_with_rule(x: Column, rule: str) -> Column:
    """Round ``x`` to a whole number by the named rule."""
    if rule == "half_even":
        return F.bround(x, 0).cast(WHOLE)
    if rule == "toward_zero":
        return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast(WHOLE)
    if rule == "floor":
        return F.floor(x).cast(WHOLE)
    if rule == "ceiling":
        return F.ceil(x).cast(WHOLE)
    if rule == "half_away":
        return to_whole(x)
    raise ValueError(f"unknown rounding rule {rule!r}")


def quotient_equals(a: Column, b: Column, value: Decimal | int | str = 6) -> Column:
    """True when ``a / b`` equals ``value`` exactly, tested as ``a == value * b``.

    No quotient is rounded and nothing can fail: a null operand or a zero
    divisor gives false, never null.
    """
    target = F.lit(Decimal(str(value))).cast(DecimalType(18, 6))
    return F.coalesce((b != 0) & (a == target * b), F.lit(False))


def notice_text(value: Decimal | int | str = 6) -> str:
    """Notice message for a target value in plain notation without trailing zeros."""
    plain = format(Decimal(str(value)).normalize(), "f")
    return f"quotient equals {plain}"
