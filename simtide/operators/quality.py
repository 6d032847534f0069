"""Data-quality summaries and the curated close table.

``close_quality`` checks each symbol's history before the similarity search;
``merge_closes`` folds new loads into a curated table that keeps the latest
revision of every (symbol, date), so reapplying or reordering loads changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtide.sources.closes import CLOSE_COLUMNS, latest_closes


def close_quality(loads: DataFrame) -> DataFrame:
    """Per symbol: dates, missing dates, NULL/NaN latest closes, corrections, repeats, usability.

    Three aggregations of shrinking size: per load key (counting identical
    repeats), per (symbol, date) (latest close, corrected or not), per symbol.
    """
    n_dates_total = loads.select("trade_date").distinct().agg(F.count("*")).scalar()
    per_key = loads.groupBy("symbol_id", "trade_date", "revision").agg(
        F.count("*").alias("copies"), F.first("close").alias("close")
    )
    per_date = per_key.groupBy("symbol_id", "trade_date").agg(
        F.max_by("close", "revision").alias("close"),
        F.max("revision").alias("top_revision"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )
    valued = F.col("close").isNotNull() & ~F.isnan("close")
    per_symbol = per_date.groupBy("symbol_id").agg(
        F.count("*").cast("bigint").alias("n_dates"),
        F.count_if(F.col("close").isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.isnan("close")).cast("bigint").alias("n_nan"),
        F.count_if(F.col("top_revision") > 1).cast("bigint").alias("n_revised"),
        F.sum("repeats").cast("bigint").alias("n_repeated"),
        F.max(valued & (F.col("close") != 0)).alias("any_nonzero"),
    )
    return per_symbol.select(
        "symbol_id",
        "n_dates",
        (n_dates_total - F.col("n_dates")).cast("bigint").alias("n_missing"),
        "n_null",
        "n_nan",
        "n_revised",
        "n_repeated",
        (
            (F.col("n_dates") == n_dates_total)
            & (F.col("n_null") == 0)
            & (F.col("n_nan") == 0)
            & F.coalesce(F.col("any_nonzero"), F.lit(False))
        ).alias("usable"),
    )


def merge_closes(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The curated table after applying ``loads``: highest revision per (symbol, date).

    A lower or equal revision never replaces a stored row (rows equal in
    ``symbol_id, trade_date, revision`` are copies), so the result does not
    depend on load order, splitting or repetition.
    """
    incoming = loads.select(*CLOSE_COLUMNS)
    combined = incoming if current is None else current.select(*CLOSE_COLUMNS).unionByName(incoming)
    return latest_closes(combined).select(*CLOSE_COLUMNS)
