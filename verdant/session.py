"""Session-level settings the jobs rely on: shared work folder and checkpoint folder."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.verdant.workspace"


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (registry copies, scored tables).

    ``spark.verdant.workspace`` wins when set; otherwise the session's warehouse folder.
    On a cluster, a warehouse that the executors do not share gives way to the checkpoint folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and not executors_share(spark, root):
            unshared, root = root, spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            if not root or not executors_share(spark, root):
                raise ValueError(f"executors do not share the warehouse folder {unshared}: set {WORKSPACE_CONF} to a shared folder")
    return root.rstrip("/")


def executors_share(spark: SparkSession, folder: str) -> bool:
    """Whether files that executors write under a folder can be seen from here, tried with one row a core."""
    rows = spark.sparkContext.defaultParallelism
    trial = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/verdant-trial-{uuid.uuid4().hex}")
    fs = trial.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        spark.range(0, rows, 1, rows).write.parquet(trial.toString())
        return sum(file.getPath().getName().startswith("part-") for file in fs.listStatus(trial)) == rows
    except (PySparkException, Py4JJavaError):  # a folder that executors cannot write to
        return False
    finally:
        fs.delete(trial, True)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the workspace for one run of a job."""
    return f"{workspace_root(spark)}/verdant-runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, setting one under the workspace if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or f"{workspace_root(spark)}/verdant-checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def settle(df):
    """Compute a frame once and keep it in the checkpoint folder, where a lost executor takes nothing with it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(df):
    """Spread a batch frame that is read from fewer files than the cluster has cores.

    Used before CPU-heavy batch stages (Arrow kernels, iterative fits). Tables of
    many files and streams pass through untouched, and no job is started to find out.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
