"""Where jobs write their tables and checkpoints.

Jobs that write results put them under the shared folder the cluster
names in ``spark.checkpoint.dir``, each run in a fresh subfolder. Only a
local session without that setting gets a private temporary folder, so a
cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rollkeep-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/rollkeep/{name}-{uuid.uuid4().hex[:12]}"


def in_ranges(df: DataFrame, name: str, *order) -> DataFrame:
    """``df`` split into ranges of ``order``, numbered in that order in column ``__range``.

    Work that follows the order of all rows can then go range by range and pass
    one summary row of each range on. Stored, so that every row keeps its range if a task runs again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)
