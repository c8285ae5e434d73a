"""Folders of spooled report files, one whole file per row.

Files are read with Spark's ``binaryFile`` source, which yields one row per
file with its bytes, decoded here as UTF-8 so that line ends and every other
character stay exactly as written.  The report id comes from the file name
``<report_id>.xml``.

Spark's file sources leave out zero-length files, but an empty report is
still a report, so the readers add one empty row per zero-length file, found
by listing the folder's metadata (names and sizes only, as Spark's own file
index does on the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

REPORT_FILES = "*.xml"
REPORT_NAME = r"([0-9]+)\.xml$"

# Fixed schema of Spark's binaryFile source (a stream must declare it).
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def _decoded(files: DataFrame) -> DataFrame:
    return files.select(
        F.regexp_extract(F.col("path"), REPORT_NAME, 1).cast("bigint").alias("report_id"),
        F.decode(F.col("content"), "UTF-8").alias("text"),
    )


def empty_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """``report_id`` and ``text`` ('') for every zero-length report file in ``folder``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{folder.rstrip('/')}/{REPORT_FILES}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    names = [str(st.getPath().toString()) for st in statuses if st.isFile() and st.getLen() == 0]
    paths = spark.createDataFrame([(name,) for name in names], "path string")
    return paths.select(
        F.regexp_extract(F.col("path"), REPORT_NAME, 1).cast("bigint").alias("report_id"),
        F.lit("").alias("text"),
    )


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report file: ``report_id`` and its whole ``text``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", REPORT_FILES)
        .load(folder)
        .select("path", "content")
    )
    return _decoded(files).unionByName(empty_report_files(spark, folder))


def stream_report_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as :func:`read_report_folder`, as a stream of newly added files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", REPORT_FILES)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _decoded(reader.load(folder).select("path", "content"))
