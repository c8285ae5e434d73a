"""Publishing multiply and divide as named SQL functions.

``register_sql`` (re)creates ``dec_multiply`` and ``dec_divide`` as temporary
SQL functions; creating them again replaces the earlier definitions.  Both take
``decimal(18, 6)`` parameters, so arguments are rounded half away from zero to
6 places on entry, and both are plain SQL expressions that Catalyst inlines
into the calling projection (no Python runs per row).

A zero divisor (after rounding) raises an error naming ``zero_divisor``, and an
argument that does not fit ``decimal(18, 6)`` raises Spark's out-of-range
error, as the unguarded routines would.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MULTIPLY_FUNCTION = "dec_multiply"
DIVIDE_FUNCTION = "dec_divide"

CREATE_MULTIPLY = f"""
CREATE OR REPLACE {{kind}} {MULTIPLY_FUNCTION}(a DECIMAL(18, 6), b DECIMAL(18, 6))
RETURNS DECIMAL(37, 12)
RETURN a * b
"""

CREATE_DIVIDE = f"""
CREATE OR REPLACE {{kind}} {DIVIDE_FUNCTION}(a DECIMAL(18, 6), b DECIMAL(18, 6))
RETURNS DECIMAL(38, 20)
RETURN CASE
  WHEN b = 0 THEN raise_error('zero_divisor: {DIVIDE_FUNCTION} divisor rounds to 0')
  ELSE a / b
END
"""


def register_sql(spark: SparkSession, permanent: bool = False) -> list[str]:
    """Create or replace ``dec_multiply`` and ``dec_divide``; returns their names.

    They belong to this session, or with ``permanent`` to the current database
    of the catalog, where every session can call them.
    """
    kind = "FUNCTION" if permanent else "TEMPORARY FUNCTION"
    spark.sql(CREATE_MULTIPLY.format(kind=kind))
    spark.sql(CREATE_DIVIDE.format(kind=kind))
    return [MULTIPLY_FUNCTION, DIVIDE_FUNCTION]
