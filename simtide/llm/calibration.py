"""Folds of labelled documents and isotonic calibration of raw scores to probabilities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT = 2  # never learned from
CALIBRATION = 3  # learned from, but only to turn raw scores into probabilities
BINS = 2000


def fold(doc_id: Column) -> Column:
    """0 to 3, from the CRC-32 of the id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def labelled(labels: DataFrame, label_col: str) -> DataFrame:
    """``doc_id, fold, label`` of the rows to learn from: one per document, the larger label if they differ."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .select("doc_id", F.col(label_col).cast("int").alias("label"), fold(F.col("doc_id")).alias("fold"))
        .filter(F.col("fold") != HELD_OUT)
        .groupBy("doc_id", "fold").agg(F.max("label").alias("label"))
    )


def isotonic(raw: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing probability of label 1 that fits the bins best.

    Neighbouring bins whose shares fall are pooled. Each pooled share counts half a
    positive and half a negative row more, so that no score is entirely certain.
    """
    blocks: list[list[float]] = []
    for x, p, n in sorted(zip(raw, positives, totals, strict=True)):
        blocks.append([x * n, p, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    if not blocks:
        return np.array([0.0]), np.array([0.5])
    x, p, n = np.array(blocks).T
    return x / n, np.maximum.accumulate((p + 0.5) / (n + 1))


def fit_calibration(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Calibrate ``raw`` against ``label``; only sums of at most :data:`BINS` bins reach the driver."""
    ends = scored.agg(F.min("raw"), F.max("raw")).first()
    if ends[0] is None:
        return isotonic(np.array([]), np.array([]), np.array([]))
    width = max((ends[1] - ends[0]) / BINS, 1e-12)
    bins: pd.DataFrame = (
        scored.groupBy(F.floor((F.col("raw") - F.lit(ends[0])) / F.lit(width)).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.sum("label").alias("p"), F.count("*").alias("n"))
        .toPandas()
    )
    return isotonic(bins["raw"].to_numpy(), bins["p"].to_numpy(float), bins["n"].to_numpy(float))


def calibrated(raw: np.ndarray, points: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Probabilities between the fitted points; beyond them a little slope keeps the order of raw scores."""
    x, y = points
    p = np.interp(raw, x, y)
    spread = np.arctan(raw - x.mean()) / np.pi  # within -0.5 .. 0.5
    return np.clip(p + 1e-4 * spread, 0.0, 1.0)
