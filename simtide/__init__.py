"""simtide: similarity analytics over request logs, price series and text streams, on Spark.

Subpackages:

* ``sources``   -- readers that turn raw tables (log lines, close loads, feed lines,
  chat lines) into clean typed DataFrames.
* ``functions`` -- Column-level helpers (vector arithmetic, keyed uniform values,
  tokenising, scalable ordered ranks).
* ``operators`` -- DataFrame -> DataFrame operators (frequency vectors, pair scores,
  triple search, neighbours, sketches, graph components, data quality).
* ``streaming`` -- Structured Streaming jobs (per-batch and windowed word counts,
  exactly-once ingest, running totals, streaming overlap scores).
* ``plans``     -- whole jobs taking ``(spark, root)`` where ``root`` is the folder
  holding the Parquet tables; each returns a DataFrame.
"""

__version__ = "0.1.0"


def _ship_python_kernels_with_tasks() -> None:
    """Pickle this package's functions by value when Spark sends them to executors.

    The few NumPy/pandas kernels (block scoring, streaming state) then run in
    executor Python processes whether or not this package is installed there.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_python_kernels_with_tasks()
