"""Positions and neighbours of rows ordered in time within a key, without hot-key sorts.

A window ``partitionBy(key).orderBy(ts)`` sorts all of a key's rows in one
task; when one key holds a third of the data, that task does a third of the
work.  These helpers instead cut each key's rows into time slices (one hour by
default): rows are ordered inside a slice by a window over ``(key, slice)``,
and one summary row per slice (its row count and its first and last rows)
carries positions and neighbours across slices.  The number of slices per key
is bounded by the time span, not by the data volume, so the only window over a
whole key runs over those few summary rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decimal_analytics.operators.joins import lookup_join
from decimal_analytics.session import fresh_dir

# Width of the time slices a key's rows are cut into (one hour, in microseconds).
SLICE_MICROS = 3_600_000_000


def _slice(ts: str, group: Sequence[str], width: int):
    return F.struct(*[F.col(g) for g in group], F.floor(F.unix_micros(ts) / F.lit(width)).alias("t"))


def position_and_next(
    rows: DataFrame,
    key: str,
    ts: str,
    group: Sequence[str] = (),
    width: int = SLICE_MICROS,
) -> DataFrame:
    """Add ``position`` (1-based) and ``next_<ts>`` per ``key``, ordered by ``(*group, ts)``.

    ``group`` names leading sort columns (for example a version kind that
    puts an original row before its corrections).  ``(*group, ts)`` must be
    unique within a key.  ``next_<ts>`` is null for a key's last row.
    """
    sliced = rows.withColumn("_slice", _slice(ts, group, width))
    inside = Window.partitionBy(key, "_slice").orderBy(ts)
    local = sliced.select(
        "*",
        F.row_number().over(inside).alias("_rn"),
        F.lead(ts).over(inside).alias("_next"),
    )
    summary = sliced.groupBy(key, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first")
    )
    across = Window.partitionBy(key).orderBy("_slice")
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = summary.select(
        key,
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    joined = local.join(carried, [key, "_slice"])
    return joined.select(
        *rows.columns,
        (F.col("_before") + F.col("_rn")).alias("position"),
        F.coalesce(F.col("_next"), F.col("_next_first")).alias(f"next_{ts}"),
    )


def previous_in_order(
    rows: DataFrame, key: str, ts: str, tie: str, value: str, width: int = SLICE_MICROS
) -> DataFrame:
    """Add ``previous_<tie>`` and ``previous_<value>``: the row before, per ``key``, by (ts, tie).

    ``tie`` is a bigint that makes ``(ts, tie)`` unique within a key.

    The first row of a slice takes the last row of the key's nearest earlier
    slice, found by a window over one summary row per (key, slice).
    """
    sliced = rows.withColumn("_slice", _slice(ts, (), width))
    inside = Window.partitionBy(key, "_slice").orderBy(ts, tie)
    with_prev = sliced.withColumn("_prev", F.lag(F.struct(tie, value)).over(inside))
    # The last row of each slice, by a fixed-width (ts, tie) key: a hash aggregate.
    order_key = time_then_id(ts, tie)
    last = sliced.groupBy(key, "_slice").agg(
        F.max_by(F.col(tie), order_key).alias("_tie"), F.max_by(F.col(value), order_key).alias("_value")
    )
    across = Window.partitionBy(key).orderBy("_slice")
    carried = last.select(
        key,
        "_slice",
        F.lag(F.struct(F.col("_tie").alias(tie), F.col("_value").alias(value))).over(across).alias("_carry"),
    )
    joined = with_prev.join(carried, [key, "_slice"], "left")
    prev = F.coalesce(
        F.col("_prev"),
        F.struct(F.col(f"_carry.{tie}").alias(tie), F.col(f"_carry.{value}").alias(value)),
    )
    return joined.select(
        *rows.columns,
        prev[tie].alias(f"previous_{tie}"),
        prev[value].alias(f"previous_{value}"),
    )


def time_then_id(ts: str, ident: str) -> Column:
    """An exact ``decimal(38, 0)`` that orders rows like ``(ts, ident)``.

    ``ts`` in microseconds times 10^20, plus the bigint ``ident`` shifted to
    be non-negative (below 2^64, so below 10^20).  A fixed-width key lets
    ``min_by``/``max_by`` pick "the earliest, then the smallest id" inside a
    hash aggregate, where a struct key would force a sort-based one.
    """
    shift = F.lit(Decimal(2**63)).cast("decimal(38,0)")
    scale = F.lit(Decimal(10**20)).cast("decimal(38,0)")
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return (micros * scale + (F.col(ident).cast("decimal(38,0)") + shift)).cast("decimal(38,0)")


def number_rows(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, counted from 0 within each ``group`` in ascending ``order``, null first.

    Any order will do, not only one in time.  Rows are sorted across tasks and
    written, and each task's rows of a group start where the tasks before left off, so a
    group of any size is spread over many tasks.  Rows that tie keep any order.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    path = fresh_dir(rows.sparkSession, "numbered")
    numbered = spread.select("*", F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("_task"))
    numbered.write.parquet(path)
    written = rows.sparkSession.read.schema(numbered.schema).parquet(path)
    # One row for each group in each task; inside a struct a null group is looked up like any other.
    piece = F.struct(F.col(group).alias("group"), F.col("_task").alias("task")).alias("_piece")
    pieces = written.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(piece, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = lookup_join(written.select("*", piece), starts, "_piece")
    return placed.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"))
