"""Cosine similarity between whole series: similarity joins and nearest neighbours.

Only *usable* series take part: complete (no NULL element) with a non-zero
norm. Each is scaled to unit length once, so a pair's cosine is one dot product.
Pairs are enumerated by blocks that meet as matrices, and the top ``k`` per series
is chosen in two bounded steps: first within each block of candidate
neighbours, then over the few survivors per series. The approximate search
compares each series only with those near the same pivots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simtide.operators.blockjoin import all_blocks, block_size, met_blocks
from simtide.operators.triples import BLOCK, in_batches, read_block, series_blocks
from simtide.session import ensure_checkpoint_dir


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``symbol_id, pos, u``: usable series scaled to unit length."""
    return vectors.filter(F.col("complete") & (F.col("norm") > 0)).select(
        "symbol_id", "pos", F.transform("vec", lambda v: v / F.col("norm")).alias("u")
    )


def pairs_at_least(vectors: DataFrame, n: int, tau: float) -> DataFrame:
    """Similarity join: ``symbol_a < symbol_b, cosine`` for usable pairs with cosine at least ``tau``.

    Blocks of series meet as matrices. Cosines as close to ``tau`` as a matrix product may be off
    are summed up again in the order of the dates.
    """
    size = block_size(n, 2 * vectors.sparkSession.sparkContext.defaultParallelism, BLOCK)
    usable = vectors.filter(F.col("complete") & (F.col("norm") > 0))
    left, right = (series_blocks(usable, size, name, ("symbol_id",)) for name in "ab")
    met = met_blocks(right, F.col("b_block"), -(-n // size), left).filter("b_block >= a_block")
    schema = pa.schema([("symbol_a", pa.int64()), ("symbol_b", pa.int64()), ("cosine", pa.float64())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row in range(batch.num_rows):
                (at_a, _, units_a), (at_b, _, units_b) = (read_block(batch, row, name) for name in "ab")
                ids_a, ids_b = (batch.column(f"{name}_symbol_id")[row].values.to_numpy() for name in "ab")
                cosines = units_a @ units_b.T
                i, j = np.nonzero((cosines >= tau - ROUNDING) & (at_a[:, None] < at_b))
                found = cosines[i, j]
                close = np.flatnonzero(found < tau + ROUNDING)
                for part in np.array_split(close, len(close) // BLOCK + 1):
                    found[part] = np.cumsum(units_a[i[part]] * units_b[j[part]], axis=1)[:, -1]
                kept = found >= tau
                yield [ids_a[i[kept]], ids_b[j[kept]], found[kept]]

    return met.drop("a_block", "b_block").mapInArrow(lambda batches: in_batches(pairs(batches), schema), "symbol_a bigint, symbol_b bigint, cosine double")


# Pivots split the series into cells; their number grows with the square root of the table up to here.
MAX_PIVOTS = 1024
MIN_CELL, MAX_CELL = 64, 2048
# How many cosines a task holds at once, and how far a matrix product may be off.
TILE, ROUNDING = 1 << 17, 1e-9
FOUND = "symbol_id bigint, neighbor_id bigint, cosine double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in vectors])


def _cells(pivots: np.ndarray, first: int, last: int):
    """Every series with the numbers of its ``first`` to ``last`` nearest cells, as an array."""

    def assign(frames):
        for frame in frames:
            if len(frame):
                nearest = np.argsort(-(_matrix(frame["u"]) @ pivots.T), axis=1, kind="stable")[:, first:last]
                yield frame.assign(cells=list(nearest.astype(np.int32)))

    return assign


def _search(k: int):
    """The ``k`` most similar of a block of series for every series that asks, of equal ones the smaller ids.

    A matrix product finds who may be among them; the cosines of these few are then summed up in
    the order of the dates, so that equal series tie exactly.
    """

    def search(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found, cosines = [np.empty((0, 2), np.int64)], [np.empty(0)]
        if len(asking) and len(members):
            ids, units = members["symbol_id"].to_numpy(np.int64), _matrix(members["u"])
            step, kth = max(1, TILE // len(ids)), max(len(ids) - k, 0)
            for at in range(0, len(asking), step):
                own, vectors = asking["symbol_id"].to_numpy(np.int64)[at : at + step], _matrix(asking["u"].iloc[at : at + step])
                rough = vectors @ units.T
                rough[own[:, None] == ids] = -np.inf
                least = np.partition(rough, kth, axis=1)[:, [kth]]
                rows, columns = np.nonzero((rough >= least - ROUNDING) & (rough > -np.inf))
                exact = np.cumsum(vectors[rows] * units[columns], axis=1)[:, -1]
                order = np.lexsort((ids[columns], -exact, rows))
                rows, columns, exact = rows[order], columns[order], exact[order]
                first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                found.append(np.column_stack((own[rows[first]], ids[columns[first]])))
                cosines.append(exact[first])
        pairs = np.concatenate(found)
        return pd.DataFrame({"symbol_id": pairs[:, 0], "neighbor_id": pairs[:, 1], "cosine": np.concatenate(cosines)})

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("symbol_id").orderBy(F.col("cosine").desc(), "neighbor_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbors(vectors: DataFrame, n: int, k: int = 5) -> DataFrame:
    """``symbol_id, rank, neighbor_id, cosine``: the ``k`` most similar usable series.

    Blocks of series meet as matrices; each keeps its best, from which the best of all are taken.
    """
    units = unit_vectors(vectors).select("symbol_id", "pos", "u")
    asking, members = all_blocks(units, units, "pos", "pos", n, n, MAX_CELL)
    found = asking.groupBy("_lb", "_rb").cogroup(members.groupBy("_lb", "_rb")).applyInPandas(_search(k), FOUND)
    return _best(found, k).select("symbol_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "cosine")


def approximate_neighbors(
    vectors: DataFrame, n: int, k: int = 5, recall: float = 0.95, audited: int = 200, probes: int = 4, seed: int = 42
) -> DataFrame:
    """Approximate ``k`` nearest neighbours by cosine, with exact cosines for the pairs returned.

    Each series belongs to the cell of its nearest pivot, one of at most ``sqrt(n)`` series. It
    searches its ``probes`` nearest cells, then as many again, then twice as many, and so on, until
    a round no longer improves its neighbours. About ``audited`` series also search all cells; while
    less than ``recall`` of their true neighbours are found, all series go on to the next cells.
    Large cells are searched in parts, so no task holds more than a part and those who ask for it.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    units = unit_vectors(vectors).select("symbol_id", "u").checkpoint()
    n = units.count()
    if n == 0:
        return spark.createDataFrame([], "symbol_id bigint, neighbor_id bigint, rank int, cosine double")
    by_chance = F.xxhash64("symbol_id", F.lit(seed))
    n_pivots = min(math.isqrt(n), math.ceil(n / MIN_CELL), MAX_PIVOTS)
    pivots = _matrix(pd.Series([row["u"] for row in units.orderBy(by_chance).limit(n_pivots).collect()]))

    def in_cells(series: DataFrame, first: int, last: int) -> DataFrame:
        cells = series.select("symbol_id", "u").mapInPandas(_cells(pivots, first, last), "symbol_id bigint, u array<double>, cells array<int>")
        return cells.select("symbol_id", "u", F.explode("cells").alias("cell"))

    members = in_cells(units, 0, 1).checkpoint()
    parts = members.groupBy("cell").agg(F.ceil(F.count("*") / MAX_CELL).cast("int").alias("parts")).checkpoint()
    members = members.join(parts, "cell").select("cell", F.pmod(by_chance, "parts").cast("int").alias("part"), "symbol_id", "u").checkpoint()

    def search(series: DataFrame, first: int, last: int) -> DataFrame:
        asking = in_cells(series, first, last).join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        return asking.groupBy("cell", "part").cogroup(members.groupBy("cell", "part")).applyInPandas(_search(k), FOUND)

    sample = units.filter(F.pmod(by_chance, F.lit(n)) < audited)
    best, truth, asking, first, last = None, None, units, 0, probes
    while True:
        found = search(asking, first, last).withColumn("is_new", F.lit(True))
        if best is not None:
            found = best.select(*found.columns[:3], F.lit(False).alias("is_new")).unionByName(found)
        best = _best(found, k).checkpoint()
        first, last = last, 2 * last
        if first >= n_pivots:
            break
        improved = best.filter("is_new").select("symbol_id").distinct()
        asking = units.join(improved, "symbol_id", "left_semi")
        if improved.isEmpty():
            if truth is None:
                truth = _best(search(sample, 0, n_pivots), k).select("symbol_id", "neighbor_id").checkpoint()
            if truth.join(best.select("symbol_id", "neighbor_id"), ["symbol_id", "neighbor_id"]).count() >= recall * truth.count():
                break
            asking = units
    return best.select("symbol_id", "neighbor_id", F.col("rank").cast("int").alias("rank"), "cosine")
