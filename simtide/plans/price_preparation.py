"""Preparing prices for the triple search: from quote files, through gap checks, to and from wide files.

Every function takes ``(spark, root)``, the folder with the tables ``feed_lines``,
``symbols``, ``daily_closes`` and ``thin_closes``, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtide.operators.triples import adjacent_triples
from simtide.plans.feeds import FEED_FIELDS_CTE
from simtide.session import ensure_checkpoint_dir, job_dir, read_table
from simtide.sources import closes as C
from simtide.sources import feeds as fd
from simtide.sources import files

PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

FEED_DAILY_PRICES_SQL = FEED_FIELDS_CTE + """
, q AS (
    SELECT file_name, line_no, v[2] AS ticker, TRY_CAST(v[3] AS DATE) AS trade_date, TRY_CAST(v[4] AS DOUBLE) AS price
    FROM f
    WHERE line_no <> 1 AND regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(v[4], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
)
SELECT symbol_id, trade_date, arg_max(price, (file_name, line_no)) AS close, count(*) AS n_quotes
FROM q JOIN symbols USING (ticker) WHERE trade_date IS NOT NULL GROUP BY symbol_id, trade_date
"""

CLOSE_SERIES_GAPS_SQL = """
WITH loads AS (
    SELECT symbol_id, trade_date, close, revision, 1 AS first FROM daily_closes
    UNION ALL SELECT symbol_id, trade_date, close, revision, 0 FROM thin_closes
), dates AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS t FROM (SELECT DISTINCT trade_date FROM daily_closes)
), latest AS (
    SELECT DISTINCT ON (symbol_id, trade_date) symbol_id, trade_date, close, true AS held
    FROM loads ORDER BY symbol_id, trade_date, revision DESC, first DESC
), grid AS (
    SELECT s.symbol_id, d.trade_date, d.t, held, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM (SELECT DISTINCT symbol_id FROM loads) s CROSS JOIN dates d LEFT JOIN latest USING (symbol_id, trade_date)
), near AS (
    SELECT *, lag(close) OVER w AS before, lead(close) OVER w AS after,
           t - row_number() OVER (PARTITION BY symbol_id, close IS NULL ORDER BY t) AS run
    FROM grid WINDOW w AS (PARTITION BY symbol_id ORDER BY t)
)
SELECT symbol_id, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_dates,
       count(*) FILTER (WHERE held IS NULL) AS n_absent, arg_min(before, t) FILTER (WHERE before IS NOT NULL) AS close_before,
       arg_max(after, t) FILTER (WHERE after IS NOT NULL) AS close_after
FROM near WHERE close IS NULL GROUP BY symbol_id, run
"""

FILLED_PRICE_EXPORT_SQL = """
WITH loads AS (
    SELECT symbol_id, trade_date, close, revision, 1 AS first FROM daily_closes
    UNION ALL SELECT symbol_id, trade_date, close, revision, 0 FROM thin_closes
), latest AS (
    SELECT DISTINCT ON (symbol_id, trade_date) symbol_id, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM loads ORDER BY symbol_id, trade_date, revision DESC, first DESC
), grid AS (
    SELECT s.symbol_id, d.trade_date, close
    FROM (SELECT DISTINCT symbol_id FROM loads) s CROSS JOIN (SELECT DISTINCT trade_date FROM daily_closes) d
    LEFT JOIN latest USING (symbol_id, trade_date)
), filled AS (
    SELECT symbol_id, trade_date, last_value(close IGNORE NULLS) OVER w AS close, close IS NULL AS is_filled,
           first_value(close) OVER w AS opening
    FROM grid WINDOW w AS (PARTITION BY symbol_id ORDER BY trade_date)
)
SELECT row_number() OVER (ORDER BY symbol_id, trade_date) - 1 AS row_idx, symbol_id, trade_date, close, is_filled
FROM filled WHERE opening IS NOT NULL
"""

log = logging.getLogger(__name__)


def feed_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """One closing price per known symbol and trading date: that of the last quote in file and line order."""
    lines = fd.with_values(read_table(spark, root, "feed_lines").filter("line_no <> 1"))
    price = F.when(F.col("f3").rlike(PRICE_PATTERN), F.col("f3").try_cast("double"))
    quotes = lines.select("file_name", "line_no", F.col("f1").alias("ticker"), fd.date_value(F.col("f2")).alias("trade_date"), price.alias("price"))
    # Only quotes reach the shuffle that drops repeated lines.
    quotes = fd.distinct_lines(quotes.filter("trade_date IS NOT NULL AND price IS NOT NULL"))
    symbols = read_table(spark, root, "symbols").select("symbol_id", "ticker")
    return quotes.join(symbols, "ticker").groupBy("symbol_id", "trade_date").agg(
        F.max_by("price", F.struct("file_name", "line_no")).alias("close"), F.count("*").alias("n_quotes")
    )


def _all_loads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The loads of both close tables, and the trading dates, which are those of ``daily_closes``."""
    daily, thin = (read_table(spark, root, t).select("symbol_id", "trade_date", "close", "revision") for t in ("daily_closes", "thin_closes"))
    return daily.withColumn("first", F.lit(1)).unionByName(thin.withColumn("first", F.lit(0))), C.date_index(daily)


def _current_closes(loads: DataFrame, dates: DataFrame) -> DataFrame:
    """``symbol_id, t, close`` of the row that counts on each trading date; of equal revisions that of ``daily_closes``."""
    latest = loads.groupBy("symbol_id", "trade_date").agg(F.max_by(F.struct("close"), F.struct("revision", "first")).alias("row"))
    return latest.join(dates, "trade_date").select("symbol_id", "t", C.clean_close("row.close").alias("close"))


def close_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's runs of trading dates without a close, with the closes on both sides.

    Trading dates are those of ``daily_closes``; of equal revisions its row counts before
    that of ``thin_closes``. ``n_absent`` dates of a gap have no row at all.
    """
    loads, dates = _all_loads(spark, root)
    n_dates = dates.count()
    held = _current_closes(loads, dates).withColumn("edge", F.lit(False))
    # A row before the first date and one after the last make gaps at both ends like all others.
    edges = loads.select("symbol_id").distinct().select(
        "symbol_id", F.explode(F.array(F.lit(-1), F.lit(n_dates))).alias("t"), F.lit(None).cast("double").alias("close"), F.lit(True).alias("edge")
    )
    by_date = Window.partitionBy("symbol_id").orderBy("t")  # at most one row per trading date
    empty = F.col("close").isNull() & ~F.col("edge")
    rows = held.unionByName(edges).withColumn("empty", empty).withColumn("n_empty", F.sum(F.col("empty").cast("int")).over(by_date))
    following = F.lead(F.struct("t", "close", "n_empty")).over(by_date)
    gaps = rows.filter("NOT empty").withColumn("next", following).filter("next.t - t > 1").select(
        "symbol_id", (F.col("t") + 1).alias("from"), (F.col("next.t") - 1).alias("to"),
        (F.col("next.t") - F.col("t") - 1).cast("bigint").alias("n_dates"),
        (F.col("next.n_empty") - F.col("n_empty")).alias("n_empty"),
        F.col("close").alias("close_before"), F.col("next.close").alias("close_after"),
    )
    starts = dates.select(F.col("t").alias("from"), F.col("trade_date").alias("gap_start"))
    ends = dates.select(F.col("t").alias("to"), F.col("trade_date").alias("gap_end"))
    return gaps.join(starts, "from").join(ends, "to").select(
        "symbol_id", "gap_start", "gap_end", "n_dates", (F.col("n_dates") - F.col("n_empty")).alias("n_absent"), "close_before", "close_after"
    )


def filled_closes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Complete series of both close tables, and the symbols that can't be completed.

    A missing close takes the symbol's latest earlier one. Series without a close on the first
    trading date have nothing to begin with and are listed as ``symbol_id`` instead.
    """
    loads, dates = _all_loads(spark, root)
    n_dates = dates.count()
    by_date = Window.partitionBy("symbol_id").orderBy("t")  # at most one row per trading date
    held = _current_closes(loads, dates).filter("close IS NOT NULL").select(
        "*", F.min("t").over(Window.partitionBy("symbol_id")).alias("opening"), F.lead("t", 1, n_dates).over(by_date).alias("next")
    ).filter("opening = 0")
    # Every close holds until the next one.
    days = held.select("symbol_id", "close", F.col("t").alias("own"), F.explode(F.sequence("t", F.col("next") - 1)).alias("t"))
    filled = days.join(dates, "t").select("symbol_id", "trade_date", "close", (F.col("t") != F.col("own")).alias("is_filled"))
    return filled, loads.select("symbol_id").distinct().join(held.filter("t = 0"), "symbol_id", "left_anti")


def filled_price_export(spark: SparkSession, root: str) -> DataFrame:
    """Fill the gaps of all price series and export the table as numbered comma-separated text.

    The part files under ``csv``, joined by name, are one file in order with a single header.
    Symbols that can't be completed are written to ``incomplete``.
    """
    out = job_dir(spark, "filled_price_export")
    filled, incomplete = filled_closes(spark, root)
    incomplete.write.parquet(f"{out}/incomplete")
    rows = files.numbered_rows(filled, ["symbol_id", "trade_date"], f"{out}/rows")
    files.write_whole_csv(rows, f"{out}/csv", ["row_idx"], index_col="row_idx")
    log.info("exported to %s/csv; %d symbols can't be completed", out, spark.read.parquet(f"{out}/incomplete").count())
    return rows


def wide_file_triple_search(spark: SparkSession, root: str, tau: float = 0.8) -> DataFrame:
    """Write the closes as one wide comma-separated file, read it back and search its adjacent triples.

    The file has a row per trading date and a column ``symbol_<id>`` per symbol. Triples with
    an empty or infinite price or a zero norm are left out.
    """
    path = f"{job_dir(spark, 'wide_file_triple_search')}/closes"
    header, lines = C.wide_lines(read_table(spark, root, "daily_closes"))
    files.write_lines(header, lines, path, ["trade_date"])
    ensure_checkpoint_dir(spark)
    vectors = C.wide_file_vectors(spark.read.text(path), "trade_date").withColumn(
        "symbol_id", F.regexp_extract("name", "([0-9-]+)$", 1).cast("bigint")
    ).checkpoint()
    found = adjacent_triples(vectors, vectors.count(), ("max",), keep=("symbol_id",), at_least=tau)
    return found.select("ordinal", *(F.col(f"symbol_id_{s}").alias(f"sym_{s}") for s in "ijk"), F.col("cos_max").alias("score"))
