"""xUnit-style XML export of verdicts, and reading it back under an explicit schema.

Each verdict row becomes one ``testcase`` element under a ``testsuite`` root::

    <testsuite>
      <testcase name="..." classname="...">
        <failure>detail</failure>        (failed)    or
        <error>detail</error>            (errored)
      </testcase>
    </testsuite>

Spark's XML source writes one file per task, so the export is parallel and
never funnels rows through one task or the driver; a reader gets one row per
``testcase`` however many files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

ROOT_TAG = "testsuite"
ROW_TAG = "testcase"

# Schema of a testcase element as read back: attributes carry the "_" prefix.
TESTCASE_SCHEMA = StructType(
    [
        StructField("_name", StringType(), True),
        StructField("_classname", StringType(), True),
        StructField("failure", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

_XML_OPTIONS = {
    "rootTag": ROOT_TAG,
    "rowTag": ROW_TAG,
    "attributePrefix": "_",
    "ignoreSurroundingSpaces": "false",
    "encoding": "UTF-8",
}


def testcases(verdicts: DataFrame, name: str, classname: str) -> DataFrame:
    """Shape verdict rows as testcase rows (attributes and one optional child)."""
    return verdicts.select(
        F.col(name).cast("string").alias("_name"),
        F.col(classname).alias("_classname"),
        F.when(F.col("verdict") == "failed", F.col("detail")).alias("failure"),
        F.when(F.col("verdict") == "errored", F.col("detail")).alias("error"),
        *[c for c in verdicts.columns if c not in (name, classname, "verdict", "detail")],
    )


def write_verdicts(
    verdicts: DataFrame,
    path: str,
    name: str = "name",
    classname: str = "classname",
    partition_by: str | None = None,
    mode: str = "overwrite",
) -> None:
    """Write verdict rows (with ``verdict`` and ``detail``) as xUnit XML files.

    ``partition_by`` puts each value's testcases in its own folder, for example
    one report folder per run.
    """
    rows = testcases(verdicts, name, classname)
    keep = ["_name", "_classname", "failure", "error"]
    rows = rows.select(*keep, *([partition_by] if partition_by else []))
    if partition_by:
        # Range partitioning on (folder key, name) gives each task a contiguous
        # slice of folders, so the file count stays near tasks + folders, and a
        # folder holding a third of all rows is split over many tasks.
        rows = rows.repartitionByRange(partition_by, "_name")
    writer = rows.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.format("xml").options(**_XML_OPTIONS).save(path)


def read_verdicts(spark: SparkSession, path: str, folder_key: str | None = None) -> DataFrame:
    """Read testcases back: name, classname, outcome and detail (null when passed).

    With ``folder_key`` (for example ``run_id`` for reports written with
    ``partition_by="run_id"``), the key is read from the folder names as a
    bigint column placed first.
    """
    schema = TESTCASE_SCHEMA
    if folder_key:
        schema = StructType([*TESTCASE_SCHEMA.fields, StructField(folder_key, LongType(), True)])
    rows = spark.read.format("xml").options(**_XML_OPTIONS).schema(schema).load(path)
    return rows.select(
        *([folder_key] if folder_key else []),
        F.col("_name").alias("name"),
        F.col("_classname").alias("classname"),
        F.when(F.col("failure").isNotNull(), "failed")
        .when(F.col("error").isNotNull(), "errored")
        .otherwise("passed")
        .alias("outcome"),
        F.coalesce(F.col("failure"), F.col("error")).alias("detail"),
    )
