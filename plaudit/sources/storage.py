"""Where jobs keep their outputs and lineage cuts.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor (and a restarted job) sees the same files.  Only when
the setting is absent on a local session (tests, a laptop) does the library
pick a fresh folder of its own and record it in the session.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder, from the session's settings."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs on a cluster need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="plaudit-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, unused folder for one run of ``job_name`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "plaudit-runs", job_name, uuid.uuid4().hex)
    return path


def store_rows(df: DataFrame, job_name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the stored rows.

    Later steps read the files instead of computing the rows again.  A stored
    table also enters a join through a plain shuffle, which Spark can split when
    one key holds many rows; the output of an aggregation it cannot.
    """
    path = new_run_dir(df.sparkSession, job_name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries.

    It does so once the driver has collected the plans that refer to them, which by
    itself may take longer than a job with many large steps has disk space for.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
