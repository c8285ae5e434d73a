"""Joining facts to a dimension table whose size is measured before broadcasting.

A dimension is broadcast only when one small aggregate over it proves it fits:
at most ``max_rows`` rows and ``max_bytes`` of data (text counted by its UTF-8
length, other columns by their fixed width).  Past either bound the join is
left to Spark (a shuffle join with adaptive skew handling), so a dimension
that grows never floods executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DecimalType, MapType, StringType, StructType

# Largest dimension that may be copied to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes counted per row on top of its columns (row header and hash-table entry).
ROW_OVERHEAD_BYTES = 16


def _column_bytes(name: str, dtype) -> Column:
    column = F.col(name)
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(dtype, DecimalType):
        return F.lit(16)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(column)), F.lit(0))
    return F.lit(8)


def _row_bytes(dim: DataFrame) -> Column:
    size = F.lit(ROW_OVERHEAD_BYTES)
    for field in dim.schema.fields:
        size = size + _column_bytes(field.name, field.dataType)
    return size.cast("bigint")


def measure(dim: DataFrame) -> tuple[int, int]:
    """Rows and bytes of ``dim``, from one aggregate job."""
    row = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(dim)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key``, broadcasting ``dim`` only when it is proven small."""
    rows, size = measure(dim)
    if rows <= max_rows and size <= max_bytes:
        dim = F.broadcast(dim)
    return facts.join(dim, key, how)
