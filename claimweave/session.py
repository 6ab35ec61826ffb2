"""Where jobs keep intermediate and output tables.

Jobs that must survive lost executors cut lineage by writing to the shared
folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the running session; this module never invents a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as configured on the cluster."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/claimweave/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one intermediate result feeds several outputs, so a lost
    executor costs a re-read instead of a recomputation of the whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
