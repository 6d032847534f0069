"""A Parquet table kept as numbered versions, for idempotent merges without a table format.

Each write goes to a new ``version=<n>`` folder under the table path and commits
when Spark's job commit completes, so a reader never sees a half-written
version and a failed write leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """Number of the newest committed version (optionally below ``below``), or None."""
    try:
        versions = spark.read.parquet(path).select("version").distinct()
    except Exception as error:  # a new table has no folder yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    if below is not None:
        versions = versions.filter(F.col("version") < below)
    top = versions.agg(F.max("version")).first()[0]
    return None if top is None else int(top)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    version = latest_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(f"{path}/version={version}")


def write_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version and return its number."""
    version = latest_version(df.sparkSession, path)
    nxt = 0 if version is None else version + 1
    df.write.mode("overwrite").parquet(f"{path}/version={nxt}")
    return nxt
