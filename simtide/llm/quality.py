"""Document quality: a Gaussian-kernel ridge classifier over text statistics.

Random Fourier features turn the kernel into a linear model of fixed size. Every
task sums the normal equations of its rows, so the driver solves one small system
however many labelled documents there are, and isotonic regression on other labelled
documents turns the ridge score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.llm import calibration as cal
from simtide.llm.text_kernels import Powers, prefix_hashes, span_hashes, text_blocks, words
from simtide.session import ensure_checkpoint_dir, read_table

# Each byte counts towards one kind: lower and upper case letters, digits, spaces, line
# feeds, sentence marks, exclamation marks, bars, other ASCII, UTF-8 first and later bytes.
_KINDS = np.full(256, 8, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 0, 1, 2
_KINDS[[32, 9]], _KINDS[10] = 3, 4
_KINDS[[ord(c) for c in ".,;:'"]], _KINDS[[ord(c) for c in "!?"]], _KINDS[ord("|")] = 5, 6, 7
_KINDS[192:], _KINDS[128:192] = 9, 10
N_KINDS = 11
N_FEATURES = N_KINDS + 7


def block_features(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> np.ndarray:
    """One row of text statistics per document."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n) * N_KINDS, sizes)
    kinds = np.bincount(owner + _KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    starts, ends, doc = words(data, offsets)
    count = np.bincount(doc, minlength=n)
    capitals = np.bincount(doc, (_KINDS[data[starts]] == 1) & (_KINDS[data[np.minimum(starts + 1, ends - 1)]] == 1), minlength=n)
    odd_ends = np.bincount(doc, np.isin(_KINDS[data[ends - 1]], (6, 7, 8)), minlength=n)
    hashes = span_hashes(prefix_hashes(data, powers), starts, ends, powers)
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    bounds = np.searchsorted(doc, np.arange(n + 1))
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    distinct_pairs = np.array([len(np.unique(pairs[a : b - 1])) if b > a + 1 else 0 for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    some_words, some_bytes = np.maximum(count, 1), np.maximum(sizes, 1)
    return np.column_stack([
        np.sqrt(kinds / some_bytes[:, None]),
        np.log1p(count), np.log1p(np.bincount(doc, ends - starts, minlength=n) / some_words),
        capitals / some_words, odd_ends / some_words,
        distinct / some_words, distinct_pairs / np.maximum(count - 1, 1), count == 0,
    ])


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id, features`` (an array of doubles) of every document; a null text is empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for first, stop, data, offsets in text_blocks(batch.column(1)):
                values = block_features(data, offsets, powers)
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, N_FEATURES, dtype=np.int32), values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], lists], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text_col).cast("string")).mapInArrow(compute, "doc_id long, features array<double>")


@dataclass
class QualityModel:
    """Fitted parameters; their size does not depend on the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    points: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def expand(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.expand(features) @ self.weights


def fit(features: DataFrame, labels: DataFrame, n_waves: int = 384, gamma: float = 0.05, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn ``labels`` (``doc_id, fold, label``) from ``features``.

    Folds other than :data:`calibration.CALIBRATION` give the ridge weights, that one
    the calibration. Without labelled rows every document scores about one half.
    """
    ensure_checkpoint_dir(features.sparkSession)
    rows = features.join(labels, "doc_id").select("features", "fold", F.col("label").cast("double").alias("label")).checkpoint()

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, N_FEATURES))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["features"])
                total += [np.full(N_FEATURES, len(x)), x.sum(0), (x * x).sum(0)]
        yield pd.DataFrame({"part": [total.ravel().tolist()]})

    def summed(parts: DataFrame) -> np.ndarray:
        """Element-wise sums of one row per task, added up by position."""
        added = parts.select(F.posexplode("part").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).toPandas()
        return added.sort_values("i")["x"].to_numpy()

    sums = summed(rows.select("features").mapInPandas(moments, "part array<double>"))
    n, s, ss = sums.reshape(3, N_FEATURES) if len(sums) else np.zeros((3, N_FEATURES))
    mean = s / np.maximum(n, 1)
    scale = np.sqrt(np.maximum(ss / np.maximum(n, 1) - mean**2, 1e-6))
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, scale, rng.normal(scale=np.sqrt(2 * gamma), size=(N_FEATURES, n_waves)), rng.uniform(0, 2 * np.pi, n_waves), np.zeros(n_waves + 1)
    )

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = n_waves + 1
        left, right, count = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at : at + 4096]
                z = model.expand(np.stack(part["features"]))
                left += z.T @ z
                right += z.T @ part["label"].to_numpy()
                count += len(part)
        yield pd.DataFrame({"part": [np.concatenate([left.ravel(), right, [count]]).tolist()]})

    # One small matrix per task; a few tasks are enough for rows this short.
    learn = rows.filter(F.col("fold") != cal.CALIBRATION).select("features", "label")
    system = summed(learn.coalesce(max(1, min(64, learn.rdd.getNumPartitions()))).mapInPandas(equations, "part array<double>"))
    if len(system) and system[-1]:
        size = n_waves + 1
        left = system[: size * size].reshape(size, size) / system[-1]
        model.weights = np.linalg.solve(left + ridge * np.eye(size) / np.sqrt(system[-1] / 1000 + 1), system[size * size : -1] / system[-1])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"raw": model.raw(np.stack(batch["features"])), "label": batch["label"]})

    model.points = cal.fit_calibration(rows.filter(F.col("fold") == cal.CALIBRATION).select("features", "label").mapInPandas(score, "raw double, label double"))
    return model


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that a document is good."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at : at + 4096]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": cal.calibrated(model.raw(np.stack(part["features"])), model.points)})

    return features.mapInPandas(score, "doc_id long, score double")


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Learn quality from ``labels`` and score every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the fold that is never learned from. Labels of unknown
    documents are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = text_features(docs).checkpoint()
    model = fit(features, cal.labelled(labels, "quality"))
    return score_quality(features, model).select(
        "doc_id", (cal.fold(F.col("doc_id")) == cal.HELD_OUT).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` table."""
    return document_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
