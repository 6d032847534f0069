"""Request logs: raw ``sid,ip`` lines parsed with the declared two-integer schema.

A raw table holds one row per delivered line (``line_id``, ``log_file``,
``logged_at``, ``ingested_at``, ``line``). A line delivered twice appears as two
identical rows, so every job treats rows with equal ``line_id`` as one line.

Parsing follows a headerless CSV read with the schema ``sid INT, ip INT``:
the line is split at every comma (quotes have no meaning), field 1 is ``sid``
and field 2 is ``ip``; a field that is not an optional sign followed by ASCII
digits within the signed 32-bit range becomes NULL, a missing field is NULL and
later fields are ignored. Empty lines produce no row.

Everything here is narrow (per-row, codegen'd) except the de-duplication on
``line_id``, which hashes on a uniformly spread key and so never suffers from a
hot server or client.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only (no spaces, no full-width digits).
INT_FIELD_PATTERN = r"^[+-]?[0-9]+\z"

# Validation outcomes, in the order they are checked.
OUTCOMES = ("blank", "bad_sid", "sid_out_of_domain", "bad_ip", "valid")

DEFAULT_NUM_KEYS = 100

# How many lines a task de-duplicates at most, on average.
TASK_LINES = 1_000_000


def distinct_by(df: DataFrame, keys: list[str], n_rows: int = 0) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies.

    Keys are almost all unique, so a map-side partial aggregation would hash
    every row and remove little; hash-partitioning on the keys first lets the
    de-duplication run once, after the single shuffle. Each task holds its keys in memory,
    so tables of more than ``TASK_LINES`` rows (``n_rows``) are dealt to a number of tasks that
    grows with them, which adaptive execution does not lower again.
    """
    if n_rows > TASK_LINES:
        parts = max(math.ceil(n_rows / TASK_LINES), df.sparkSession.sparkContext.defaultParallelism)
        return df.repartition(parts, *keys).dropDuplicates(keys)
    return df.repartition(*keys).dropDuplicates(keys)


def _n_rows(lines: DataFrame) -> int:
    """The rows of a stored table, which its files' footers tell; 0 for a stream."""
    return 0 if lines.isStreaming else lines.count()


def int_field(field: Column) -> Column:
    """A text field as INT, or NULL when it is not a plain 32-bit integer."""
    return F.when(field.rlike(INT_FIELD_PATTERN), field.try_cast("int"))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``sid`` and ``ip`` parsed from the first two comma-separated fields."""
    fields = F.split(F.col(line_col), ",", -1)
    return lines.withColumns(
        {"sid": int_field(F.get(fields, 0)), "ip": int_field(F.get(fields, 1))}
    )


def outcome(num_keys: int = DEFAULT_NUM_KEYS, line_col: str = "line") -> Column:
    """The first validation outcome that applies to a parsed line."""
    sid, ip = F.col("sid"), F.col("ip")
    return (
        F.when(F.col(line_col) == "", "blank")
        .when(sid.isNull(), "bad_sid")
        .when(~sid.between(0, num_keys - 1), "sid_out_of_domain")
        .when(ip.isNull(), "bad_ip")
        .otherwise("valid")
    )


def is_valid(num_keys: int = DEFAULT_NUM_KEYS) -> Column:
    return F.col("sid").between(0, num_keys - 1) & F.col("ip").isNotNull()


def parsed_requests(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct non-empty line: ``line_id, sid, ip`` (either may be NULL).

    Fields are parsed once, before the de-duplicating shuffle on ``line_id``.
    """
    return distinct_by(
        with_fields(lines.filter(F.col("line") != "").select("line_id", "line", *keep)).select(
            "line_id", "sid", "ip", *keep
        ),
        ["line_id"],
        _n_rows(lines),
    )


def valid_requests(
    lines: DataFrame, num_keys: int = DEFAULT_NUM_KEYS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct valid line: ``line_id, sid, ip`` plus the ``keep`` columns.

    A line is valid when ``sid`` lies in ``0..num_keys-1`` and ``ip`` is not NULL
    (``ip = -1`` is an ordinary address). The validity test runs after the
    de-duplication, on already parsed fields, so the same shuffle also serves
    the row count of :func:`input_row_count`.
    """
    return parsed_requests(lines, keep).filter(is_valid(num_keys))


def validation_summary(lines: DataFrame, num_keys: int = DEFAULT_NUM_KEYS) -> DataFrame:
    """Number of distinct lines per validation outcome; every outcome gets a row.

    The counts are conditional aggregates of a single global aggregation (partial
    per task, one tiny final merge), then unpivoted into one row per outcome.
    """
    distinct = distinct_by(
        with_fields(lines.select("line_id", "line"))
        .withColumn("outcome", outcome(num_keys))
        .select("line_id", "outcome"),
        ["line_id"],
        _n_rows(lines),
    )
    wide = distinct.agg(
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in OUTCOMES]
    )
    return wide.unpivot([], list(OUTCOMES), "outcome", "n_lines")


def input_row_count(lines: DataFrame) -> DataFrame:
    """One row ``n_rows``: the distinct non-empty lines, valid or not."""
    return parsed_requests(lines).agg(F.count("*").cast("bigint").alias("n_rows"))
