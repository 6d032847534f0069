"""Quote feed files delivered as raw lines.

A feed table has one row per delivered line: ``file_name``, ``line_no`` (1-based
position in the file) and ``line``. Line 1 of every file is the header
``exchange,ticker,trade_date,price,volume,comment``; a line delivered twice is
two identical rows, so ``(file_name, line_no)`` identifies a line.

Fields are split at commas outside double quotes (a quote toggles the quoted
state; the quote characters are removed from the values). Everything is a Column
expression, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simtide.sources.request_logs import distinct_by

# The layout of a quote file, in field order.
FEED_FIELDS = ("exchange", "ticker", "trade_date", "price", "volume", "comment")
KEYWORD = "NASDAQ"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)`` (copies are identical rows)."""
    return distinct_by(feed, ["file_name", "line_no"])


def field_values(line: Column | str = "line") -> Column:
    """The line's fields, split at commas outside double quotes, with the quotes removed.

    The pieces between quotes lie outside and inside them in turn, and none holds a quote:
    so quotes can mark the separating commas, and the line is passed over once.
    """
    pieces = F.split(line, '"', -1)
    marked = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", '"')).otherwise(piece))
    return F.split(F.array_join(marked, ""), '"', -1)


def text_or_null(field: Column) -> Column:
    """Text exactly as written; an empty or missing field is NULL."""
    return F.when(field != "", field)


def date_value(field: Column) -> Column:
    """A DATE only when written ``yyyy-mm-dd`` and valid on the calendar."""
    return F.when(field.rlike(DATE_PATTERN), field.try_cast("date"))


def price_value(field: Column) -> Column:
    """A DOUBLE only for a plain decimal or exponent number (no spaces, commas or words)."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def volume_value(field: Column) -> Column:
    """A BIGINT only for plain ASCII digits."""
    return F.when(field.rlike(DIGITS_PATTERN), field.try_cast("bigint"))


def with_values(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the unquoted field values ``f0..f5`` (NULL when missing)."""
    parsed = lines.withColumn("_v", field_values("line")).withColumn("n_fields", F.size("_v"))
    return parsed.withColumns({f"f{i}": F.get(F.col("_v"), i) for i in range(len(FEED_FIELDS))}).drop("_v")


def data_lines(feed: DataFrame) -> DataFrame:
    """Distinct non-empty lines other than each file's header line (filtered before the shuffle)."""
    return distinct_lines(feed.filter((F.col("line_no") != 1) & (F.col("line") != "")))


def typed_columns() -> list[Column]:
    """A line's place and its typed values; unfit values are NULL, extra fields ignored."""
    return [
        F.col("file_name"),
        F.col("line_no"),
        text_or_null(F.col("f0")).alias("exchange"),
        text_or_null(F.col("f1")).alias("ticker"),
        date_value(F.col("f2")).alias("trade_date"),
        price_value(F.col("f3")).alias("price"),
        volume_value(F.col("f4")).alias("volume"),
        text_or_null(F.col("f5")).alias("comment"),
    ]


def typed_rows(feed: DataFrame) -> DataFrame:
    """Data lines as typed rows."""
    return with_values(data_lines(feed)).select(*typed_columns())


def rejection_reason() -> Column:
    """First failing check of a data line, NULL when it passes."""
    return (
        F.when(F.col("n_fields") != len(FEED_FIELDS), "field_count")
        .when(date_value(F.col("f2")).isNull(), "bad_date")
        .when(price_value(F.col("f3")).isNull(), "bad_price")
        .when(~F.col("f4").rlike(DIGITS_PATTERN), "bad_volume")
    )


def checked_rows(feed: DataFrame) -> DataFrame:
    """Data lines with their typed values, the ``line`` and the first ``reason`` to reject it (NULL if it passes)."""
    rows = with_values(data_lines(feed)).withColumn("reason", rejection_reason())
    return rows.select(*typed_columns(), "line", "reason")


def keyword_lines(feed: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Distinct lines containing ``keyword`` (case-sensitive, anywhere).

    Copies of a line are identical, so the filter runs first: it reaches the
    Parquet scan and only matching lines enter the de-duplicating shuffle.
    """
    return distinct_lines(
        feed.filter(F.col("line").contains(keyword)).select("file_name", "line_no", "line")
    )


def file_profile(feed: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Per file: lines, blank lines, data lines, wrong field counts, keyword lines, last line."""
    lines = with_values(distinct_lines(feed))
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    return lines.groupBy("file_name").agg(
        F.count("*").cast("bigint").alias("n_lines"),
        F.count_if(F.col("line") == "").cast("bigint").alias("n_blank"),
        F.count_if(is_data).cast("bigint").alias("n_data"),
        F.count_if(is_data & (F.col("n_fields") != len(FEED_FIELDS))).cast("bigint").alias("n_bad_fields"),
        F.count_if(F.col("line").contains(keyword)).cast("bigint").alias("n_keyword"),
        F.max("line_no").cast("bigint").alias("max_line_no"),
    )
