"""Turning raw operands into exact decimals.

An operand is held as ``decimal(18, places)``: 6 places by default, so values
below 10^12 in magnitude fit, products of two operands are exact in
``decimal(37, 12)`` and quotients come out as ``decimal(38, 20)``.  Rounding to
the operand scale is half away from zero (Spark's decimal casts round
``HALF_UP``).

Each helper returns an :class:`Operand`: the decimal value (null unless usable)
and a ``bad`` flag for a value that was given but cannot be used.  Both are
plain Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, StringType

# White space trimmed from both ends of operand and operation text:
# space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Numeric text: optional sign, digits with an optional point (and fraction),
# optional exponent.  Checked after trimming.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Widest decimal Spark holds; text is first read at this width so that values
# with many digits round correctly before the range check.
MAX_PRECISION = 38
OPERAND_PRECISION = 18
DEFAULT_PLACES = 6


@dataclass(frozen=True)
class Operand:
    """A parsed operand: ``value`` is null unless usable; ``bad`` marks unusable input."""

    value: Column
    bad: Column
    missing: Column


def operand_type(places: int = DEFAULT_PLACES) -> DecimalType:
    return DecimalType(OPERAND_PRECISION, places)


def operand_limit(places: int = DEFAULT_PLACES) -> int:
    """Smallest magnitude that no longer fits ``decimal(18, places)``."""
    return 10 ** (OPERAND_PRECISION - places)


def trim_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.trim(text, F.lit(WHITESPACE))


def is_numeric_text(text: Column) -> Column:
    """True when trimmed text is a number; null stays null."""
    return trim_space(text).rlike(NUMERIC_TEXT)


def settled(text: Column) -> Column:
    """Numeric text that rounds to zero by its exponent alone becomes ``0``.

    Casting spends time in proportion to a negative exponent.  A number with
    fewer digits than the exponent takes away is below any operand's last place.
    """
    exponent = F.regexp_extract(text, r"[eE]-0*([0-9]+)\z", 1).try_cast(DecimalType(MAX_PRECISION, 0))
    tiny = text.rlike(r"[eE]-0*[0-9]{3,}\z") & (
        exponent.isNull() | (exponent > F.length(text) + MAX_PRECISION)
    )
    return F.when(tiny, F.lit("0")).otherwise(text)


def _bounded(wide: Column, given: Column, places: int) -> Operand:
    # The limit takes the wide value's own type: comparing decimal(38, p) with
    # decimal(38, 0) would make Spark round both to scale 0 first.
    limit = F.lit(Decimal(operand_limit(places))).cast(DecimalType(MAX_PRECISION, places))
    in_range = F.coalesce(F.abs(wide) < limit, F.lit(False))
    value = F.when(in_range, wide.cast(operand_type(places)))
    bad = given & ~in_range
    return Operand(value=value, bad=bad, missing=~given)


def operand_from_wide(wide: Column, given: Column, places: int = DEFAULT_PLACES) -> Operand:
    """Bound an already parsed ``decimal(38, places)`` value; ``given`` says input was present."""
    return _bounded(wide, given, places)


def operand_from_text(text: Column, places: int = DEFAULT_PLACES) -> Operand:
    """Parse operand text: trim, check the number format, round to ``places``.

    Non-numeric text, and numbers whose rounded magnitude reaches
    ``10^(18 - places)``, are bad.  Null text is missing, not bad.
    """
    trimmed = trim_space(text)
    numeric = F.coalesce(trimmed.rlike(NUMERIC_TEXT), F.lit(False))
    wide = F.when(numeric, settled(trimmed)).try_cast(DecimalType(MAX_PRECISION, places))
    return _bounded(wide, text.isNotNull(), places)


def operand_from_double(value: Column, places: int = DEFAULT_PLACES) -> Operand:
    """Round a double half away from zero to ``places`` and hold it exactly.

    NaN, infinities and values whose rounded magnitude reaches
    ``10^(18 - places)`` are bad; null is missing.
    """
    finite = ~(F.isnan(value) | (F.abs(value) == float("inf")))
    wide = F.when(finite, value).try_cast(DecimalType(MAX_PRECISION, places))
    return _bounded(wide, value.isNotNull(), places)


def operand_from_decimal(value: Column, places: int = DEFAULT_PLACES) -> Operand:
    """Round an integer or decimal column half away from zero to ``places``."""
    wide = value.try_cast(DecimalType(MAX_PRECISION, places))
    return _bounded(wide, value.isNotNull(), places)


def normalized_op(op: Column) -> Column:
    """Operation name trimmed and lower-cased (``' DIVIDE '`` gives ``divide``)."""
    return F.lower(trim_space(op))


def _wide_parse(df: DataFrame, source: str, places: int) -> tuple[Column, bool]:
    """The wide-decimal parse of ``source`` by its type, and whether it is text."""
    dtype = df.schema[source].dataType
    column = F.col(source)
    wide_type = DecimalType(MAX_PRECISION, places)
    if isinstance(dtype, StringType):
        return column, True
    if isinstance(dtype, (DoubleType, FloatType)):
        finite = ~(F.isnan(column) | (F.abs(column) == float("inf")))
        return F.when(finite, column).try_cast(wide_type), False
    if isinstance(dtype, (DecimalType, IntegralType)):
        return column.try_cast(wide_type), False
    raise TypeError(f"column {source!r} of type {dtype.simpleString()} is not an operand")


def with_operands(
    df: DataFrame, sources: dict[str, str], places: int = DEFAULT_PLACES
) -> tuple[DataFrame, dict[str, Operand]]:
    """Add one parsed operand column per entry of ``sources`` (output name to source column).

    Text, floating-point, integer and decimal sources are accepted.  The
    parse is built as separate projections (text: trimmed, then the number
    test and wide decimal; numbers: the wide decimal), and then the value
    rounded and bounded.  Each step's result is read more than once by the
    next, so Catalyst keeps the steps apart and every row's input is parsed
    once, instead of once per place the value is used.  Returns the
    DataFrame (helper columns dropped) and an :class:`Operand` per output.
    """
    helpers = []
    first = []
    text_outs = []
    for out, source in sources.items():
        wide, is_text = _wide_parse(df, source, places)
        if is_text:
            first.append(trim_space(wide).alias(f"_{out}_text"))
            helpers.append(f"_{out}_text")
            text_outs.append(out)
        else:
            first.append(wide.alias(f"_{out}_wide"))
        helpers.append(f"_{out}_wide")
    staged = df.select("*", *first)
    if text_outs:
        staged = staged.select(
            "*",
            *[
                F.when(F.coalesce(F.col(f"_{n}_text").rlike(NUMERIC_TEXT), F.lit(False)), settled(F.col(f"_{n}_text")))
                .try_cast(DecimalType(MAX_PRECISION, places))
                .alias(f"_{n}_wide")
                for n in text_outs
            ],
        )
    limit = F.lit(Decimal(operand_limit(places))).cast(DecimalType(MAX_PRECISION, places))
    bounded = staged.select(
        "*",
        *[
            F.when(F.abs(F.col(f"_{n}_wide")) < limit, F.col(f"_{n}_wide").cast(operand_type(places))).alias(n)
            for n in sources
        ],
    ).drop(*helpers)
    operands = {
        n: Operand(
            value=F.col(n),
            bad=F.col(s).isNotNull() & F.col(n).isNull(),
            missing=F.col(s).isNull(),
        )
        for n, s in sources.items()
    }
    return bounded, operands


def with_text_operands(
    df: DataFrame, texts: dict[str, str], places: int = DEFAULT_PLACES
) -> tuple[DataFrame, dict[str, Operand]]:
    """:func:`with_operands` for text columns (kept for callers that only parse text)."""
    return with_operands(df, texts, places)
