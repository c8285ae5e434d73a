"""Exact decimal arithmetic, reconciliation and report cleanup as Spark jobs.

Operands arrive as text or doubles, are rounded half away from zero to a fixed
number of places, and are multiplied or divided with Spark's decimal types so
that products are exact and quotients are rounded at 20 places.  On top of the
column functions sit table jobs: call validation and quarantine, expectation
merging, verdicts, rollups, notices, xUnit export and trailer removal.
"""

from decimal_analytics.functions import (
    divide,
    multiply,
    operand_from_double,
    operand_from_text,
    quotient_equals,
    strip_trailer,
    to_whole,
)

__all__ = [
    "divide",
    "multiply",
    "operand_from_double",
    "operand_from_text",
    "quotient_equals",
    "strip_trailer",
    "to_whole",
]
