"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job tables, stream checkpoints and ``DataFrame.checkpoint()`` output.

    It is ``spark.checkpoint.dir`` or, where that is unset, a folder in the session's
    warehouse, which the executors of a cluster share as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under :func:`work_dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark))


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared work folder."""
    return f"{work_dir(spark)}/simtide/{name}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored at ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
