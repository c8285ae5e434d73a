"""Where jobs keep the tables they write.

Jobs that write intermediate or output tables place them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  When that setting is
missing they fall back to the SQL warehouse folder (``spark.sql.warehouse.dir``),
which is where a cluster keeps its managed tables.  A warehouse on a local disk
(its default) serves only while Spark itself runs on one machine.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Sub-folder of the warehouse that holds job outputs when no checkpoint folder is named.
WAREHOUSE_SUBDIR = "decimal_analytics_jobs"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        on_disk = warehouse and urlsplit(warehouse).scheme in ("", "file")
        if warehouse and (not on_disk or spark.sparkContext.master.startswith("local")):
            path = f"{warehouse.rstrip('/')}/{WAREHOUSE_SUBDIR}"
    if not path:
        raise RuntimeError(
            "neither spark.checkpoint.dir nor spark.sql.warehouse.dir names a shared folder; give "
            "the job an explicit output folder or name a folder every executor shares"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/decimal_analytics/{name}-{uuid.uuid4().hex}"
