"""What several corpus operators share: table access, written tables, document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.session import fresh_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that every executor shares and read it back.

    This cuts the lineage: later steps survive a lost executor without
    repeating what came before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text: Column) -> Column:
    """A key for a document's row that holds with null or repeated ids.

    Rows share a key only if they agree in id and text, and then every
    operator gives them the same result.
    """
    return F.struct(
        F.coalesce(doc_id.cast("string"), F.lit("")).alias("id"),
        F.xxhash64(doc_id, text).alias("text"),
    )
