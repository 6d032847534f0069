"""Running Structured Streaming jobs over file sources, with exactly-once outputs.

* :func:`read_stream` reads Parquet files as they appear under a path, oldest
  first; a path naming one file is read as a one-file glob.
* :func:`run_available` runs a query over everything available now and stops;
  the checkpoint lets the next run resume where this one ended.
* :func:`epoch_sink` writes each micro-batch's result into its own
  ``epoch=<batch_id>`` folder with overwrite, so a batch replayed after a failure
  replaces its earlier, possibly partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

def stream_source(path: str) -> str:
    """A path a file stream accepts: a glob matching exactly ``path`` (file or folder)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a streaming DataFrame with the table's schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now, then stop; resumable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def epoch_sink(
    path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``path/epoch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/epoch={batch_id}")

    return write


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All epochs written by :func:`epoch_sink` (empty when no batch ran)."""
    try:
        return spark.read.parquet(path)
    except Exception as error:  # no epoch written yet: the path does not exist
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
