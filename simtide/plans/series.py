"""Price-series jobs over daily close loads.

Which series move like the element-wise minimum, maximum or mean of two others,
and which series are alike? Each job reads ``daily_closes`` (and ``symbols``
where tickers are needed) under ``root``, curates the latest revision of every
(symbol, date), aligns series on the common trading dates and works on one dense
vector per symbol. Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.functions import vectors as V
from simtide.functions.keyed_random import keyed_uniform
from simtide.operators import neighbors, quality, triples
from simtide.session import ensure_checkpoint_dir, job_dir, read_table
from simtide.sources import closes as C
from simtide.sources import files, versioned

SEED = 42


def _loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_closes")


def _vectors(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The vector table, stored once, and its number of series.

    Triple and pair searches read the table from several join sides and take
    its size as a plan constant; storing it (one row per symbol) keeps the
    curation from running once per use.
    """
    ensure_checkpoint_dir(spark)
    vectors = C.series_vectors(_loads(spark, root)).checkpoint()
    return vectors, vectors.count()


def series_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One dense vector per symbol with its position and ticker."""
    vectors = C.series_vectors(_loads(spark, root))
    tickers = read_table(spark, root, "symbols").select("symbol_id", "ticker")
    return vectors.join(tickers, "symbol_id", "left").select(
        "symbol_id", "pos", "ticker", "vec", "n_null"
    )


def series_norms(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean norm of every series (NULL when an element is NULL)."""
    return C.series_vectors(_loads(spark, root)).select("symbol_id", "pos", "norm")


def _consecutive(spark: SparkSession, root: str) -> DataFrame:
    vectors = C.series_vectors(_loads(spark, root))
    a = vectors.select(F.col("pos").alias("p"), F.col("vec").alias("a"))
    b = vectors.select((F.col("pos") - 1).alias("p"), F.col("vec").alias("b"))
    return a.join(b, "p")


def consecutive_series_dot(spark: SparkSession, root: str) -> DataFrame:
    """Dot product of each series with the next one in symbol order."""
    return _consecutive(spark, root).select("p", V.dot("a", "b").alias("dot"))


def series_elementwise_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise minimum, maximum and mean of each series and the next."""
    return _consecutive(spark, root).select(
        "p",
        V.vector_min("a", "b").alias("v_min"),
        V.vector_max("a", "b").alias("v_max"),
        V.vector_avg("a", "b").alias("v_avg"),
    )


def _adjacent(spark: SparkSession, root: str, agg: str, **bounds) -> DataFrame:
    vectors, n = _vectors(spark, root)
    return triples.adjacent_triples(vectors, n, (agg,), **bounds).withColumnRenamed(f"cos_{agg}", "score")


def adjacent_triple_scores(spark: SparkSession, root: str, agg: str = "max") -> DataFrame:
    """Every adjacent triple scored by ``cos(x_i, agg(x_{i+1}, x_k))``."""
    return _adjacent(spark, root, agg)


def adjacent_triple_modes(spark: SparkSession, root: str) -> DataFrame:
    """Every adjacent triple scored with all three aggregates."""
    vectors, n = _vectors(spark, root)
    return triples.adjacent_triples(vectors, n, ("min", "max", "avg")).select(
        "ordinal", "i", "j", "k", "cos_min", "cos_max", "cos_avg"
    )


def triples_at_most(spark: SparkSession, root: str, tau: float = 0.2, agg: str = "max") -> DataFrame:
    """Adjacent triples whose score is at most ``tau`` (NULL scores are never kept)."""
    return _adjacent(spark, root, agg, at_most=tau)


def triples_at_least(spark: SparkSession, root: str, tau: float = 0.8, agg: str = "max") -> DataFrame:
    """Adjacent triples whose score is at least ``tau`` (NULL scores are never kept)."""
    return _adjacent(spark, root, agg, at_least=tau)


def full_triple_search(spark: SparkSession, root: str, tau: float = 0.8, agg: str = "max") -> DataFrame:
    """Every series against every unordered pair of series, kept when the score is at least ``tau``."""
    vectors, n = _vectors(spark, root)
    return triples.full_triples(vectors, n, agg, at_least=tau)


def keyed_uniform_series(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Two repeatable uniform columns per (symbol, trade date), keyed by content."""
    keys = _loads(spark, root).select("symbol_id", "trade_date").distinct()
    date_text = F.date_format("trade_date", "yyyy-MM-dd")
    return keys.select(
        "symbol_id",
        "trade_date",
        keyed_uniform(seed, "Q_2", F.col("symbol_id"), date_text).alias("q_2"),
        keyed_uniform(seed, "Q_3", F.col("symbol_id"), date_text).alias("q_3"),
    )


def built_series(loads: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Two uniform series ``Q_2`` and ``Q_3`` placed after the ``n`` symbols.

    Element ``t`` (0-based date position) is ``md5_uniform('<seed>:Q_<m>:<t>')``;
    the vectors have one element per trading date, so they are assembled by an
    aggregation over the calendar-bounded date index.
    """
    dates = C.date_index(loads)
    values = dates.select(
        "t",
        keyed_uniform(seed, "Q_2", F.col("t")).alias("q2"),
        keyed_uniform(seed, "Q_3", F.col("t")).alias("q3"),
    )
    arrays = values.agg(
        F.array_sort(F.collect_list(F.struct("t", "q2", "q3"))).alias("e")
    )
    q2 = arrays.select(
        F.lit(n).cast("bigint").alias("pos"), F.transform("e", lambda x: x["q2"]).alias("vec")
    )
    q3 = arrays.select(
        F.lit(n + 1).cast("bigint").alias("pos"), F.transform("e", lambda x: x["q3"]).alias("vec")
    )
    return q2.unionByName(q3).select(
        F.lit(None).cast("bigint").alias("symbol_id"),
        "pos",
        "vec",
        F.lit(0).cast("bigint").alias("n_null"),
        F.lit(True).alias("complete"),
        F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"),
    )


def cosine_triple_search(
    spark: SparkSession, root: str, agg: str = "max", tau: float = 0.8, seed: int = SEED
) -> DataFrame:
    """The whole triple search: price series plus two keyed uniform series.

    Adjacent triples over all ``n + 2`` positions are kept when
    ``cos(x_i, agg(x_{i+1}, x_k)) >= tau``; ``agg`` is ``max`` by default and
    ``min`` or ``avg`` on request.
    """
    loads = _loads(spark, root)
    vectors, n = _vectors(spark, root)
    vectors = vectors.select("symbol_id", "pos", "vec", "n_null", "complete", "norm")
    allv = vectors.unionByName(built_series(loads, n, seed)).checkpoint()
    return triples.adjacent_triples(allv, n + 2, (agg,), keep=("symbol_id",), at_least=tau).select(
        "ordinal", "i", "j", "k",
        F.col("symbol_id_i").alias("sym_i"),
        F.col("symbol_id_j").alias("sym_j"),
        F.col("symbol_id_k").alias("sym_k"),
        F.col(f"cos_{agg}").alias("score"),
    )


def series_pair_cosine_at_least(spark: SparkSession, root: str, tau: float = 0.95) -> DataFrame:
    """Similarity join of usable series: every pair with cosine at least ``tau``."""
    vectors, n = _vectors(spark, root)
    return neighbors.pairs_at_least(vectors, n, tau)


def series_nearest_neighbors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every usable series, the ``k`` most similar others by cosine."""
    vectors, n = _vectors(spark, root)
    return neighbors.nearest_neighbors(vectors, n, k)


def close_series_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: missing days, NULL/NaN closes, corrections, repeats and usability."""
    return quality.close_quality(_loads(spark, root))


def apply_close_loads(spark: SparkSession, table: str, loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into the curated close table at ``table`` and return the new version."""
    merged = quality.merge_closes(versioned.read_latest(spark, table), loads)
    version = versioned.write_next(merged, table)
    return spark.read.parquet(f"{table}/version={version}")


def close_revision_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the close loads into a fresh curated table keyed by (symbol_id, trade_date)."""
    return apply_close_loads(spark, job_dir(spark, "close_revision_merge"), _loads(spark, root))


def wide_closes(loads: DataFrame, names: dict[int, str]) -> DataFrame:
    """A row per trading date and a column per symbol id in ``names`` holding the latest close."""
    ids = sorted(names)
    wide = C.latest_closes(loads).groupBy("trade_date").pivot("symbol_id", ids).agg(F.first(C.clean_close()))
    return wide.toDF("trade_date", *(names[i] for i in ids))


def column_names(loads: DataFrame, symbols: DataFrame) -> dict[int, str]:
    """The ticker of every symbol in ``loads``, or ``symbol_<id>`` where it is missing or not unique.

    Column names that differ only in case are the same to Spark. There is one name per
    column of the wide file, whose header holds them all.
    """
    tickers = symbols.select("symbol_id", "ticker", F.lower("ticker").alias("folded"))
    named = loads.select("symbol_id").distinct().join(tickers, "symbol_id", "left")
    unique = named.groupBy("folded").agg(F.min("symbol_id").alias("symbol_id"), F.min("ticker").alias("ticker"), F.count("*").alias("n"))
    unique = unique.filter("n = 1 AND folded <> 'trade_date' AND folded NOT LIKE 'symbol_%'").select("symbol_id", "ticker")
    rows = named.select("symbol_id").join(unique, "symbol_id", "left").collect()
    return {r.symbol_id: r.ticker or f"symbol_{r.symbol_id}" for r in rows}


def close_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """Export closes as one wide CSV table (a row per date, a column per ticker).

    The part files, joined by name, are one file in date order.
    """
    loads = _loads(spark, root)
    out = job_dir(spark, "close_wide_export")
    wide_closes(loads, column_names(loads, read_table(spark, root, "symbols"))).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    files.write_whole_csv(rows, f"{out}/csv", ["trade_date"])
    return rows.orderBy("trade_date")


def series_kmeans_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Cluster usable series by shape with k-means on centred, unit-length vectors.

    Each series is shifted to mean 0 and scaled to norm 1, so clusters group
    series that move alike regardless of price level. Returns
    ``symbol_id, pos, cluster, distance`` (distance to the cluster centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vectors = C.series_vectors(_loads(spark, root)).filter(F.col("complete"))
    # Norm of the centred vector from the stored sums: |x - m|^2 = |x|^2 - d m^2.
    spread = F.sqrt(
        F.greatest(F.lit(0.0), F.col("norm") * F.col("norm") - F.size("vec") * F.col("mean") * F.col("mean"))
    )
    shaped = (
        vectors.withColumn("spread", spread)
        .filter(F.col("spread") > 0)
        .withColumn(
            "features",
            array_to_vector(F.transform("vec", lambda x: (x - F.col("mean")) / F.col("spread"))),
        )
    )
    n = shaped.count()
    if n < 2:
        # Nothing to separate: a lone series is its own cluster.
        return shaped.select(
            "symbol_id", "pos", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(shaped)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    assigned = model.transform(shaped).select(
        "symbol_id", "pos", F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("f"),
    )
    diff = F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "symbol_id", "pos", "cluster", F.sqrt(F.aggregate(diff, F.lit(0.0), lambda s, x: s + x)).alias("distance")
    )


def approx_series_neighbors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Approximate ``k`` nearest neighbours of every usable series (sorted SimHash candidates)."""
    vectors, n = _vectors(spark, root)
    return neighbors.approximate_neighbors(vectors, n, k)


def approx_cosine_triple_search(
    spark: SparkSession, root: str, agg: str = "max", tau: float = 0.8
) -> DataFrame:
    """Adjacent triples scoring at least ``tau``, with their score as the estimate.

    The scores are computed exactly, which satisfies any error allowance near the
    threshold.
    """
    return _adjacent(spark, root, agg, at_least=tau).withColumnRenamed("score", "score_est")
