"""Quote-feed jobs: keyword search, file profiles, validation, typed load and head export.

Each job reads ``feed_lines`` under ``root``; every function takes ``(spark, root)``
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtide.session import job_dir, read_table
from simtide.sources import feeds as fd
from simtide.sources.files import write_indexed_csv

HEAD_ROWS = 1000
TYPED_SCHEMA = "exchange string, ticker string, trade_date date, price double, volume bigint, comment string"

KEYWORD_LINES_SQL = """
SELECT DISTINCT file_name, line_no, line FROM feed_lines WHERE contains(line, 'NASDAQ')
"""

KEYWORD_LINE_COUNT_SQL = """
SELECT count(*) AS n FROM (
    SELECT DISTINCT file_name, line_no FROM feed_lines WHERE contains(line, 'NASDAQ')
)
"""

# Distinct lines with their fields: commas inside quotes are masked before the
# split (pieces between quotes alternate outside/inside), then quotes removed.
FEED_FIELDS_CTE = """
WITH lines AS (SELECT file_name, line_no, any_value(line) AS line FROM feed_lines GROUP BY 1, 2),
f AS (
    SELECT *, list_transform(
        string_split(array_to_string(list_transform(string_split(line, '"'),
            lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), '"'), ','),
        lambda x: replace(replace(x, chr(1), ','), '"', '')) AS v
    FROM lines
), d AS (SELECT * FROM f WHERE line_no <> 1 AND line <> '')
"""

FEED_FILE_PROFILE_SQL = FEED_FIELDS_CTE + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_blank,
       count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS n_data,
       count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND len(v) <> 6) AS n_bad_fields,
       count(*) FILTER (WHERE contains(line, 'NASDAQ')) AS n_keyword,
       max(line_no) AS max_line_no
FROM f GROUP BY file_name
"""

FEED_QUARANTINE_SQL = FEED_FIELDS_CTE + """
, r AS (
    SELECT file_name, line_no, line,
        CASE WHEN len(v) <> 6 THEN 'field_count'
             WHEN NOT regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(v[3] AS DATE) IS NULL THEN 'bad_date'
             WHEN NOT regexp_full_match(v[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_price'
             WHEN NOT regexp_full_match(v[5], '[0-9]+') THEN 'bad_volume' END AS reason
    FROM d
)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

FEED_CSV_LOAD_SQL = FEED_FIELDS_CTE + """
SELECT file_name, line_no, nullif(v[1], '') AS exchange, nullif(v[2], '') AS ticker,
    CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v[3] AS DATE) END AS trade_date,
    CASE WHEN regexp_full_match(v[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v[4] AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(v[5], '[0-9]+') THEN TRY_CAST(v[5] AS BIGINT) END AS volume,
    nullif(v[6], '') AS comment
FROM d
"""

FEED_HEAD_EXPORT_SQL = FEED_FIELDS_CTE + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_idx
    FROM d WHERE len(v) <= 6
)
SELECT file_name, row_idx, nullif(v[1], '') AS exchange, nullif(v[2], '') AS ticker,
       nullif(v[3], '') AS trade_date, nullif(v[4], '') AS price, nullif(v[5], '') AS volume,
       nullif(v[6], '') AS comment
FROM ranked WHERE row_idx < 1000
"""


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def feed_keyword_lines(spark: SparkSession, root: str, keyword: str = fd.KEYWORD) -> DataFrame:
    """Lines that contain the keyword, case-sensitive."""
    return fd.keyword_lines(_feed(spark, root), keyword)


def feed_keyword_line_count(spark: SparkSession, root: str, keyword: str = fd.KEYWORD) -> DataFrame:
    """The whole line-search job: one row with the number of matching lines."""
    return fd.keyword_lines(_feed(spark, root), keyword).agg(F.count("*").cast("bigint").alias("n"))


def feed_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per quote file: line, blank, data, bad-field-count and keyword line counts."""
    return fd.file_profile(_feed(spark, root))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that fail the header layout or types, with the first reason.

    One pass writes two tables to a fresh folder: ``status=typed`` has the typed values of
    the lines that pass, ``status=quarantine`` the lines that fail, which are returned.
    """
    out = job_dir(spark, "feed_quarantine")
    status = F.when(F.col("reason").isNull(), "typed").otherwise("quarantine")
    fd.checked_rows(_feed(spark, root)).withColumn("status", status).write.partitionBy("status").parquet(out)
    return load_status(spark, out, "quarantine").select("file_name", "line_no", "line", "reason")


def load_status(spark: SparkSession, path: str, status: str) -> DataFrame:
    """The ``typed`` or the ``quarantine`` table that :func:`feed_quarantine` wrote to ``path``."""
    schema = f"file_name string, line_no bigint, {TYPED_SCHEMA}, line string, reason string, status string"
    return spark.read.schema(schema).parquet(path).filter(F.col("status") == status).drop("status")


def feed_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Quote files read as CSV with a header and typed columns."""
    return fd.typed_rows(_feed(spark, root))


def head_rows(feed: DataFrame, n: int = HEAD_ROWS) -> tuple[DataFrame, DataFrame]:
    """First ``n`` accepted data rows of every file, and the rejected lines.

    A line with more than six fields is rejected; missing trailing fields and
    empty fields are NULL; values stay text as written. The per-file
    ``row_number() <= n`` filter is planned as a group limit, so each task keeps
    at most ``n`` rows per file before the shuffle.
    """
    lines = fd.with_values(fd.data_lines(feed))
    too_wide = F.col("n_fields") > len(fd.FEED_FIELDS)
    rejected = lines.filter(too_wide).select("file_name", "line_no", "line")
    accepted = lines.filter(~too_wide)
    order = Window.partitionBy("file_name").orderBy("line_no")
    head = (
        accepted.withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") <= n)
        .select(
            "file_name",
            (F.col("_rn") - 1).cast("bigint").alias("row_idx"),
            *[fd.text_or_null(F.col(f"f{i}")).alias(name) for i, name in enumerate(fd.FEED_FIELDS)],
        )
    )
    return head, rejected


def write_head_export(head: DataFrame, path: str) -> None:
    """One CSV folder per source file, overwriting, with an unnamed index column first."""
    write_indexed_csv(
        head.select("file_name", "row_idx", *fd.FEED_FIELDS), path, "row_idx", partition_by=("file_name",)
    )


def feed_head_export(spark: SparkSession, root: str, n: int = HEAD_ROWS) -> DataFrame:
    """The whole head-export job: export the first ``n`` data rows of every file.

    The rows are written once as Parquet and exported from there, so the CSV
    folders, the list of rejected lines and the returned rows all come from one
    computation, under a fresh folder in the shared work folder.
    """
    head, rejected = head_rows(_feed(spark, root), n)
    out = job_dir(spark, "feed_head_export")
    head.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_head_export(rows, f"{out}/export")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return rows
