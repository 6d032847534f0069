"""Streams that take every row once: a table of the ids that have landed.

A stream that drops repeated rows has to know the ids it has seen. Kept as streaming state they
grow for ever; dropped after a watermark, rows that are read late are lost. Here they are a
table split by the hour of arrival instead. Copies of a row share their arrival time, so each
micro-batch compares its rows with the few hours that it holds, however old they are.

Every part is named for its hour and micro-batch, and a micro-batch that runs again after a
failure replaces its own parts and doesn't look at them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.sources.request_logs import distinct_by
from simtide.streaming.runner import read_stream, run_available

WriteBatch = Callable[[DataFrame, int], None]


def hour_of(time: str) -> Column:
    """Whole hours from 1970 to a timestamp; -1 for null."""
    return F.coalesce(F.floor(F.unix_seconds(time) / 3600), F.lit(-1)).cast("bigint")


def _landed(spark: SparkSession, path: str, hours: Iterable[int]) -> DataFrame | None:
    """The ids of ``hours`` with their ``epoch``, or None without any; only these folders are listed."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/hour={{{','.join(map(str, hours))}}}")
    except Exception as error:  # none of these hours was written yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def only_new(path: str, key: str, arrival: str, write: WriteBatch) -> WriteBatch:
    """A ``foreachBatch`` function that hands ``write`` each row once, though it may be delivered repeatedly.

    Rows with equal ``key`` are copies with the same ``arrival``. Their ids land under ``path``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        once = distinct_by(batch, [key]).withColumn("hour", hour_of(arrival)).persist()
        new = once
        try:
            # A micro-batch holds a few hours, however many rows it has.
            hours = [row["hour"] for row in once.select("hour").distinct().collect()]
            seen = _landed(spark, path, hours) if hours else None
            if seen is not None:
                new = once.join(seen.filter(F.col("epoch") < batch_id).select(key), key, "left_anti").persist()
            write(new.select(batch.columns), batch_id)
            ids = new.select(key, "hour", F.lit(batch_id).cast("bigint").alias("epoch"))
            ids.repartition(spark.sparkContext.defaultParallelism, "hour").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("hour", "epoch").parquet(path)
        finally:
            new.unpersist()
            once.unpersist()

    return run


def run_new_rows(
    spark: SparkSession, source: str, out: str, key: str, arrival: str, write: WriteBatch, max_files_per_trigger: int | None = None
) -> None:
    """Stream the Parquet files under ``source`` through ``write``, each row once; see :func:`only_new`.

    Progress and landed ids are kept under ``out``, so the next run goes on where this one ended.
    ``max_files_per_trigger`` bounds a micro-batch; the results don't depend on it.
    """
    stream = read_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(only_new(f"{out}/landed", key, arrival, write)), f"{out}/checkpoint")
