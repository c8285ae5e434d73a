"""Aggregates that stay exact and do not depend on the order rows are summed in.

Spark sums ``decimal(p, s)`` into ``decimal(min(38, p + 10), s)`` and treats a
partial sum that leaves 38 digits as an overflow, so with mixed signs the
outcome could depend on how rows fall into partitions.  ``exact_sum`` instead
adds whole parts and fractional parts (as integers) separately; each partial
sum stays far inside 38 digits, so partial aggregation on the map side is safe
and the result is the same however the rows are grouped.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WHOLE = DecimalType(38, 0)


def exact_sum(x: Column, precision: int = 37, scale: int = 12) -> Column:
    """Exact sum of a ``decimal(precision, scale)`` column, as ``decimal(38, scale)``.

    Null when every input is null, and null when the magnitude of the total
    reaches ``10^(38 - scale)``.  ``precision`` may be at most 37 so that the
    split into whole and fractional parts is itself exact (the default fits
    products of two ``decimal(18, 6)`` operands).
    """
    if precision > 37:
        raise ValueError("exact_sum needs inputs of precision 37 or less")
    int_digits = 38 - scale
    units = F.lit(Decimal(10**scale)).cast(_WHOLE)
    truncated = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    whole = truncated.cast(DecimalType(precision - scale, 0))
    # |x - whole| < 1, so it fits scale + 1 digits and scales up exactly.
    fraction = (x - whole).cast(DecimalType(scale + 1, scale))
    frac = (fraction * units.cast(DecimalType(scale + 1, 0))).cast(_WHOLE)
    sum_whole = F.try_sum(whole.cast(_WHOLE))
    sum_frac = F.try_sum(frac)
    # Floor form: total = int_total + rem / 10^scale with 0 <= rem < 10^scale.
    rem = F.pmod(sum_frac, units).cast(_WHOLE)
    carry = ((sum_frac - rem) / units).cast(_WHOLE)
    int_total = F.try_add(sum_whole, carry)
    negative_fraction = (int_total < 0) & (rem > 0)
    abs_int = F.when(negative_fraction, -int_total - 1).otherwise(F.abs(int_total))
    abs_frac = F.when(negative_fraction, units - rem).otherwise(rem)
    text = F.concat(
        F.when(int_total < 0, F.lit("-")).otherwise(F.lit("")),
        abs_int.cast("string"),
        F.lit("."),
        F.lpad(abs_frac.cast("string"), scale, "0"),
    )
    limit = F.lit(Decimal(10**int_digits)).cast(_WHOLE)
    fits = abs_int < limit
    return F.when(fits, text.try_cast(DecimalType(38, scale)))
