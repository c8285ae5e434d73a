"""Declared schemas of the check-service tables and a reader that applies them.

Tables are Parquet folders or files named ``<table>.parquet`` under one base
folder.  Reading with a declared schema keeps column types stable (no
inference) and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHECK_CALLS = _schema(
    ("call_id", LongType()),
    ("run_id", LongType()),
    ("test_id", LongType()),
    ("op", StringType()),
    ("a_raw", StringType()),
    ("b_raw", StringType()),
    ("expected", DecimalType(38, 0)),
    ("called_at", TimestampType()),
    ("arrived_at", TimestampType()),
    ("attempt", IntegerType()),
)

CHECK_RUNS = _schema(
    ("run_id", LongType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("owner", StringType()),
    ("host", StringType()),
    ("decimal_places", IntegerType()),
    ("trigger", StringType()),
)

CHECK_TESTS = _schema(
    ("test_id", LongType()),
    ("suite_path", StringType()),
    ("suite", StringType()),
    ("context", StringType()),
    ("test_name", StringType()),
    ("description", StringType()),
    ("enabled", BooleanType()),
    ("defined_at", TimestampType()),
)

EXPECTED_UPDATES = _schema(
    ("call_id", LongType()),
    ("expected", DecimalType(38, 0)),
    ("updated_at", TimestampType()),
    ("reason", StringType()),
)

SPOOL_REPORTS = _schema(
    ("report_id", LongType()),
    ("run_id", LongType()),
    ("file_name", StringType()),
    ("body", StringType()),
    ("spooled_at", TimestampType()),
)

LINEITEM = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
    ("l_tax", DoubleType()),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", TimestampNTZType()),
)

ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()),
    ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
)

EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

DOCUMENTS = _schema(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

SCHEMAS: dict[str, StructType] = {
    "check_calls": CHECK_CALLS,
    "check_runs": CHECK_RUNS,
    "check_tests": CHECK_TESTS,
    "expected_updates": EXPECTED_UPDATES,
    "spool_reports": SPOOL_REPORTS,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "events": EVENTS,
    "documents": DOCUMENTS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_glob(base: str, name: str) -> str:
    """``<name>.parquet`` (a file or a folder) plus later arrivals ``<name>-<part>.parquet``."""
    return f"{base.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_glob(base, name))


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
):
    """Read table ``name`` under ``base`` as a stream of arriving files.

    The file source picks up files matching the same pattern as
    :func:`read_table` as they appear; ``max_files_per_trigger`` bounds the
    size of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(base, name))
