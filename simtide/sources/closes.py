"""Daily close loads turned into curated prices and dense per-symbol vectors.

A load row is ``(symbol_id, trade_date, close, volume, revision, loaded_at)``.
Corrections arrive as higher revisions and some loads are repeated verbatim, so
the curated price of a (symbol, date) is the row with the highest revision.

Series are aligned on the trading dates present in the table: element ``t`` of a
symbol's vector is its close on the ``t``-th distinct date (ascending), NULL when
the row is missing or the close is NULL or NaN. Symbols take positions
``0..n-1`` by ascending ``symbol_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simtide.functions.ranking import ordered_rank

CLOSE_COLUMNS = ("symbol_id", "trade_date", "close", "volume", "revision", "loaded_at")


def latest_closes(loads: DataFrame) -> DataFrame:
    """One row per (symbol_id, trade_date): the columns of its highest-revision row.

    A hash aggregation with ``max_by``: partial results per task, so repeated
    loads and corrections cost one shuffled row per key and task.
    """
    row = F.struct(*[F.col(c) for c in ("close", "volume", "revision", "loaded_at")])
    return (
        loads.groupBy("symbol_id", "trade_date")
        .agg(F.max_by(row, "revision").alias("r"))
        .select("symbol_id", "trade_date", "r.close", "r.volume", "r.revision", "r.loaded_at")
    )


def date_index(loads: DataFrame) -> DataFrame:
    """``trade_date, t``: 0-based position of every distinct trading date.

    The window runs over the distinct dates only, which the calendar bounds
    (one row per trading day) whatever the number of symbols.
    """
    return (
        loads.select("trade_date")
        .distinct()
        .withColumn("t", (F.row_number().over(Window.orderBy("trade_date")) - 1).cast("int"))
    )


def clean_close(c: str = "close"):
    """NULL for a missing or NaN close."""
    return F.when(~F.isnan(c), F.col(c))


def series_vectors(loads: DataFrame) -> DataFrame:
    """``symbol_id, vec, n_null, complete, norm, mean, pos`` for every symbol in the loads.

    ``vec`` has one element per distinct trading date; ``complete`` is true when no
    element is NULL, and ``norm`` and ``mean`` are NULL otherwise. Each symbol's elements are gathered by one aggregation keyed
    by symbol (about one row per trading day each) and laid out with a map lookup
    over the date positions.
    """
    latest = latest_closes(loads)
    dates = date_index(loads)
    # The vector length is a plan constant: one small action over the distinct dates.
    n_dates = dates.count()
    # The date index is bounded by the calendar, so it is broadcast.
    points = latest.join(F.broadcast(dates), "trade_date").select(
        "symbol_id", "t", clean_close().alias("v")
    )
    # Norm and mean are aggregate outputs: expressions that use them inside array
    # lambdas then read a value instead of recomputing a sum per element.
    vectors = points.groupBy("symbol_id").agg(
        F.map_from_entries(F.collect_list(F.struct("t", "v"))).alias("m"),
        F.count("v").alias("n_valid"),
        F.sum(F.col("v") * F.col("v")).alias("sumsq"),
        F.avg("v").alias("mean"),
    )
    vec = F.transform(F.sequence(F.lit(0), F.lit(n_dates - 1)), lambda t: F.col("m")[t])
    complete = F.col("n_valid") == n_dates
    vectors = vectors.select(
        "symbol_id",
        vec.alias("vec"),
        (F.lit(n_dates) - F.col("n_valid")).cast("bigint").alias("n_null"),
        complete.alias("complete"),
        F.when(complete, F.sqrt("sumsq")).alias("norm"),
        F.when(complete, F.col("mean")).alias("mean"),
    )
    # Positions are ranked on the ids alone, so no sort ever moves the arrays.
    positions = ordered_rank(vectors.select("symbol_id"), [], "symbol_id", "pos").select(
        "symbol_id", (F.col("pos") - 1).alias("pos")
    )
    return vectors.join(positions, "symbol_id")


def columns_to_vectors(wide: DataFrame, value_cols: list[str], order_col: str) -> DataFrame:
    """Treat every value column of a wide table as one vector, ordered by ``order_col``.

    Returns ``id, name, vec`` with ``id`` the column's position in ``value_cols``.
    The table is unpivoted to long form and each column's values are gathered by
    one aggregation keyed by the column, sorted by the row order.
    """
    long = wide.select(
        order_col,
        F.posexplode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in value_cols])
        ).alias("id", "cell"),
    )
    gathered = long.groupBy("id").agg(
        F.first(F.col("cell.name")).alias("name"),
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col("cell.v").alias("v")))).alias("e"),
    )
    return gathered.select(
        F.col("id").cast("bigint").alias("id"), "name", F.transform("e", lambda x: x["v"]).alias("vec")
    )


def wide_lines(loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header and the lines (``trade_date, value``) of a wide comma-separated file of latest closes.

    There is a line per trading date and a column ``symbol_<id>`` per symbol, in order of the ids;
    missing closes are empty. Columns exist only in the text, so their number has no limit.
    """
    ids = loads.select("symbol_id").distinct()
    header = ids.agg(F.array_sort(F.collect_list("symbol_id")).alias("ids")).select(
        F.concat(F.lit("trade_date"), F.array_join(F.transform("ids", lambda i: F.concat(F.lit(",symbol_"), i.cast("string"))), "")).alias("value")
    )
    # A close stands after as many commas as its column is behind that of the close before it. An empty cell ends each line.
    positions = ordered_rank(ids, [], "symbol_id", "pos")
    closes = latest_closes(loads).select("symbol_id", "trade_date", clean_close().alias("close")).join(positions, "symbol_id")
    edges = loads.select("trade_date").distinct().crossJoin(F.broadcast(ids.agg(F.count("*").alias("pos")))).select(
        "trade_date", "pos", F.lit(None).cast("double").alias("close"), F.lit(True).alias("last")
    )
    cells = closes.filter("close IS NOT NULL").select("trade_date", "pos", "close", F.lit(False).alias("last")).unionByName(edges)
    before = F.lag("pos", 1, 0).over(Window.partitionBy("trade_date").orderBy("pos", "last"))
    text = F.concat(F.expr("repeat(',', int(pos - before))"), F.coalesce(F.col("close").cast("string"), F.lit("")))
    parts = cells.withColumn("before", before).select("trade_date", F.struct("pos", "last", text.alias("text")).alias("cell"))
    lines = parts.groupBy("trade_date").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    return header, lines.select("trade_date", F.concat(F.col("trade_date").cast("string"), F.array_join("cells.text", "")).alias("value"))


def wide_file_vectors(lines: DataFrame, key: str) -> DataFrame:
    """``pos, name, vec, complete, norm`` for every value column of a wide comma-separated file.

    ``lines`` has the file's lines as ``value``; its first column is named ``key`` and orders
    the rows. Cells are read in long form, so the number of columns has no limit. A vector
    is complete if all its values are finite numbers; ``norm`` is NULL otherwise.
    """
    fields = lines.select(F.split("value", ",", -1).alias("fields"))
    cells = fields.select(
        F.col("fields")[0].alias("row"), F.posexplode(F.slice("fields", 2, F.size("fields") - 1)).alias("pos", "cell")
    )
    header = F.col("row") == key
    v = F.when(~header, F.col("cell").try_cast("double"))
    finite = F.when(F.abs("v") < float("inf"), F.col("v"))
    gathered = cells.withColumn("v", v).groupBy("pos").agg(
        F.max(F.when(header, F.col("cell"))).alias("name"),
        F.array_sort(F.collect_list(F.when(~header, F.struct("row", "v")))).alias("rows"),
        (F.count(finite) == F.count_if(~header)).alias("complete"),
        F.sqrt(F.sum(finite * finite)).alias("norm"),
    )
    return gathered.select(
        F.col("pos").cast("bigint").alias("pos"), "name", F.transform("rows", lambda r: r["v"]).alias("vec"),
        "complete", F.when(F.col("complete"), F.col("norm")).alias("norm"),
    )
