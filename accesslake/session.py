"""Where jobs put intermediate data, and session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Intermediate tables, checkpoints and default export folders live below it, so
    that every executor can read them and they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        path = getter() if getter else None
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that all executors share"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write below the shared folder."""
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    current = getter() if getter else None
    if not current:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return shared_dir(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/accesslake/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """A catalog table name no earlier call in this session has used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
