"""Raw files: text lines, CSV with a declared or inferred schema, and indexed CSV export.

These read the same inputs the jobs work on when they arrive as files instead of
tables: request logs as headerless ``sid,ip`` CSV, quote files with a header,
any text as lines. Every reader is a plain Spark reader, so scans split by file
block and column selections and filters reach the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

REQUEST_SCHEMA = "sid INT, ip INT"


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), blank lines included."""
    return spark.read.text(path)


def _decoded(path: Column) -> Column:
    """A URL-encoded path as plain text; a plus sign is itself there."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def folder_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The lines of all text files below ``path`` with their ``folder``, from ``spark.read`` or ``spark.readStream``.

    The folder is the path of a file's folder, or for files of :func:`write_folders` the name
    given there. Lines end in LF, CR or both; blank ones are included.
    """
    parent = F.regexp_replace(_decoded(F.col("_metadata.file_path")), "/[^/]*$", "")
    name = F.regexp_extract(parent, "/folder=([^/]*)$", 1)
    folder = F.when(name == "", parent).when(name == "__HIVE_DEFAULT_PARTITION__", "").otherwise(_decoded(name))
    return reader.option("recursiveFileLookup", True).text(path).select(folder.alias("folder"), "value")


def write_folders(lines: DataFrame, path: str) -> None:
    """Write text lines (``folder, value``) as headerless text files below ``path``, one folder for each name.

    Line breaks within a value start new lines in the file.
    """
    lines.select("folder", "value").hint("rebalance", "folder").write.partitionBy("folder").text(path)


def typed_csv(spark: SparkSession, path: str, schema: str = REQUEST_SCHEMA) -> DataFrame:
    """Headerless CSV with a declared schema; fields that do not fit become NULL.

    Extra fields are ignored and missing ones are NULL (permissive mode); blank
    lines are skipped by the reader.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").csv(path, header=False)


def inferred_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV whose first line is the header, with column types inferred from the data."""
    reader = spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def in_file_order(df: DataFrame) -> list[Column]:
    """Sort keys that reproduce the order of rows in the files a DataFrame was read from.

    Rows keep their order within a file split, and splits are ordered by file and
    offset, so the file path, the split start and a per-split increasing id
    together give file order.
    """
    return [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    ]


def head_rows(df: DataFrame, n: int, order: Sequence[Column | str], index_col: str = "row_idx") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 0-based index column first.

    The sort keys are computed once as columns (so a non-deterministic key such
    as a row id keeps its value), the ordered limit runs as a distributed
    top-``n`` (each task keeps ``n`` rows), and the index is numbered over those
    ``n`` rows only.
    """
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select(*df.columns, *[(F.col(o) if isinstance(o, str) else o).alias(k) for o, k in zip(order, keys)])
    top = keyed.orderBy(*keys).limit(n)
    numbered = top.withColumn(index_col, F.row_number().over(Window.orderBy(*keys)) - 1)
    return numbered.select(F.col(index_col).cast("bigint").alias(index_col), *df.columns)


def write_indexed_csv(df: DataFrame, path: str, index_col: str = "row_idx", partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV part files whose header names the index column ``""``.

    Values are written as they are: empty strings stay empty, nothing is trimmed,
    and quotes inside values are doubled.
    """
    out = df.withColumnRenamed(index_col, "")
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _column(name: str) -> Column:
    """The column called ``name``, whatever characters that holds."""
    return F.col(f"`{name.replace('`', '``')}`")


def numbered_rows(df: DataFrame, order: Sequence[str], path: str, index_col: str = "row_idx") -> DataFrame:
    """Store ``df`` in ``order`` under ``path`` and number its rows from 0 without gaps, ``index_col`` first.

    Rows are sorted by ranges, so no task sees them all: each range counts its own rows, and
    adds how many the ranges before it hold. There is one such count per range.
    """
    place = F.monotonically_increasing_id()  # the range in the upper bits, the row within it in the lower 33
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    before = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    offsets = rows.groupBy("_range").agg(F.count("*").alias("n")).select("_range", before.alias("_before"))
    index = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return rows.join(offsets, "_range").select(index.cast("bigint").alias(index_col), *map(_column, df.columns))


def write_whole_csv(df: DataFrame, path: str, order: Sequence[str], index_col: str | None = None) -> None:
    """Write ``df`` as part files that are one comma-separated file when joined by name.

    Rows are in ``order`` across the files, and only the first file has a header, in which
    ``index_col`` has no name. Values are written as they are; see :func:`write_indexed_csv`.
    """
    options = {"emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = F.struct(*(F.lit("" if c == index_col else c).alias(f"c{n}") for n, c in enumerate(df.columns)))
    values = F.to_csv(F.struct(*(_column(c).alias(f"c{n}") for n, c in enumerate(df.columns))), options)
    keys = [f"_k{n}" for n in range(len(order))]
    lines = df.select(*(_column(c).alias(k) for c, k in zip(order, keys)), values.alias("value"))
    write_lines(df.sparkSession.range(1).select(F.to_csv(names, options).alias("value")), lines, path, keys)


def write_lines(header: DataFrame, lines: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write ``lines`` (``value``) in ``order`` as part files that are one file when joined by name, after the ``header``."""
    nothing = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in order]
    rows = header.select(F.lit(0).alias("_part"), *nothing, "value").unionByName(lines.select(F.lit(1).alias("_part"), *order, "value"))
    keys = ["_part", *order]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("value").write.text(path)
