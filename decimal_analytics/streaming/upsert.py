"""Tables that streaming micro-batches write into exactly once.

Each micro-batch writes its rows to its own folder ``batch_id=<n>`` with
overwrite, so a batch replayed after a stop replaces its own earlier attempt
and nothing is written twice.  Readers combine the batches:

* :class:`KeyedTable` keeps, per key, the row of the highest batch (or of the
  highest ``order_by`` value, then batch): the latest upsert wins.
* :class:`BatchFolders` hands all rows to the reader, for tables whose merge
  is an associative aggregate (a maximum, a sum) that the reader applies.

Reads are aggregates by key that Spark combines on the map side.  When every
value column is fixed-width and the ordering packs into one number, each
column is reduced with its own ``max_by`` and the aggregate is hash-based;
otherwise one ``max_by`` over a struct of the values keeps whole rows
together (a sort-based aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

BATCH_COLUMN = "batch_id"
# Batches that a keyed table may gather before they are folded into one.
FOLD_AFTER = 16

_FIXED_WIDTH = (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)


class BatchFolders:
    """Rows written per micro-batch under ``path``, one folder per batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; a replay of the same batch replaces it."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return spark.read.parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has been written yet."""
        try:
            spark.read.parquet(self.path).schema
        except AnalysisException:
            return False
        return True

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every row of every batch, with its ``batch_id``."""
        return spark.read.parquet(self.path)


class KeyedTable(BatchFolders):
    """Rows keyed by ``keys`` under ``path``; micro-batches upsert, readers see the latest.

    With ``order_by`` (for example a delivery attempt), the row with the
    highest ``(order_by, batch)`` wins instead of simply the latest batch, so
    the outcome does not depend on the order in which rows arrived.
    """

    def __init__(self, path: str, keys: Sequence[str], order_by: str | None = None):
        super().__init__(path)
        self.keys = list(keys)
        self.order_by = order_by

    def _rank(self, rows: DataFrame, order: list[str]) -> tuple[Column, bool]:
        """The ordering as one column, and whether it is a single fixed-width number."""
        if len(order) == 1:
            dtype = rows.schema[order[0]].dataType
            return F.col(order[0]), isinstance(dtype, _FIXED_WIDTH)
        first = rows.schema[order[0]].dataType
        if len(order) == 2 and all(isinstance(rows.schema[c].dataType, IntegerType) for c in order):
            # Two ints in one bigint: an aggregate keeps a copy of the rank beside every value.
            return F.shiftleft(F.col(order[0]).cast("bigint"), 32) + F.col(order[1]), True
        if len(order) == 2 and order[1] == BATCH_COLUMN and isinstance(first, IntegralType):
            # (order, batch) as order * 10^19 + batch: batch ids are below 10^19.
            packed = F.col(order[0]).cast("decimal(38,0)") * F.lit(Decimal(10**19)).cast(
                "decimal(38,0)"
            ) + F.col(BATCH_COLUMN).cast("decimal(38,0)")
            return packed.cast("decimal(38,0)"), True
        return F.struct(*order), False

    def _latest(self, rows: DataFrame, order: list[str]) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        rank, packed = self._rank(rows, order)
        fixed = all(isinstance(rows.schema[c].dataType, _FIXED_WIDTH) for c in values)
        if packed and fixed:
            return rows.groupBy(*self.keys).agg(*[F.max_by(F.col(c), rank).alias(c) for c in values])
        latest = F.max_by(F.struct(*values), rank).alias("latest")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently, keeping one row per key."""
        if self.order_by:
            batch = self._latest(batch, [self.order_by])
        self.write_batch(batch, batch_id)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Rows of the batches since the last fold, and of its base table."""
        rows = super().read_all(spark)
        base = BatchFolders(f"{self.path}-base")
        if not base.exists(spark):
            return rows
        folded = base.read_all(spark)
        last = folded.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None:  # only empty tables have been folded
            return rows
        return rows.filter(F.col(BATCH_COLUMN) > last).unionByName(folded.filter(F.col(BATCH_COLUMN) == last))

    def read_before(self, spark: SparkSession, batch_id: int, keys: DataFrame | None = None) -> DataFrame | None:
        """The rows as they were before a batch, of ``keys`` only if given; None before the first.

        A replayed batch finds what its first attempt found.
        """
        if not self.exists(spark):
            return None
        rows = self.read_all(spark).filter(F.col(BATCH_COLUMN) < batch_id)
        if keys is not None:
            rows = rows.join(keys, self.keys, "left_semi")
        return self._latest(rows, [BATCH_COLUMN])

    def fold(self, spark: SparkSession, after: int = FOLD_AFTER) -> None:
        """Merge finished batches into one base table once there are more than ``after``.

        Call it while no stream writes to the table.  Reads then start from the
        newest base, so their cost follows the number of keys and not of batches.
        """
        if not self.exists(spark):
            return
        rows = self.read_all(spark)
        seen = rows.agg(F.count_distinct(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
        if seen[0] > after:
            BatchFolders(f"{self.path}-base").write_batch(self.read(spark), seen[1])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows: per key, the one of the highest order (then latest batch)."""
        rows = self.read_all(spark)
        order = ([self.order_by] if self.order_by else []) + [BATCH_COLUMN]
        return self._latest(rows, order)
