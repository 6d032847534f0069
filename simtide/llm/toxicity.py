"""Toxicity from two Kneser-Ney language models, one per class.

The models predict the next letter from the four before it. Both interpolate their
own counts with one shared backoff distribution, made from the continuation counts of
both, so text that neither class has seen often scores the same under both.

Toxic documents consist mostly of ordinary words. So under the toxic hypothesis every
word comes from the toxic model with a small probability and else from the ordinary
one. A document's raw score is the difference of the two log-likelihoods per word.

Texts are folded to 27 symbols (the letters a to z and a mark for everything else), so
the counts of any corpus fit a table of 27**5 entries. That bounds what the driver gets
and what tasks are sent, while the counts themselves cover every labelled document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.llm import calibration as cal
from simtide.llm.text_kernels import text_blocks, words
from simtide.session import ensure_checkpoint_dir, read_table

SYMBOLS, ORDER = 27, 5
TABLE = SYMBOLS**ORDER
_FOLD = np.zeros(256, np.int32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(1, 27)
MAX_TRAINING_DOCS = 1_000_000


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the number of the five symbols ending there; documents start after blanks."""
    sizes = np.diff(offsets)
    at = np.arange(len(data)) + (ORDER - 1) * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    padded = np.zeros(len(data) + (ORDER - 1) * (len(sizes) + 1), np.int32)
    padded[at] = _FOLD[data]
    code = np.zeros(len(data), np.int32)
    for back in range(ORDER - 1, -1, -1):
        code *= SYMBOLS
        code += padded[at - back]
    return code


def training_sample(labels: DataFrame, max_docs: int) -> DataFrame:
    """All labelled documents to learn from, or an even sample by id if they are more than ``max_docs``."""
    n = labels.count()
    if n <= max_docs:
        return labels
    share = int(max_docs / n * (1 << 20))
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)


def count_grams(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Counts by class (ordinary, toxic) of all grams in the labelled documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, TABLE), np.int32)
        for batch in batches:
            label = np.asarray(batch.column(1))
            for first, stop, data, offsets in text_blocks(batch.column(0)):
                code = grams(data, offsets)
                toxic = np.repeat(label[first:stop] > 0, np.diff(offsets))
                for row, part in zip(totals, (code[~toxic], code[toxic]), strict=True):
                    found, n = np.unique(part, return_counts=True)
                    row[found] += n.astype(np.int32)
        seen = np.flatnonzero(totals.any(0))
        for at in range(0, len(seen), 1 << 16):
            part = seen[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), *(pa.array(row[part].astype(np.int64)) for row in totals)], ["gram", "ordinary", "toxic"]
            )

    # The sample's size is bounded by MAX_TRAINING_DOCS, so documents are picked without moving them.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(labels.select("doc_id", "label")), "doc_id")
    summed = (
        texts.select("text", "label").mapInArrow(count, "gram int, ordinary long, toxic long")
        .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toPandas()
    )
    counts = np.zeros((2, TABLE), np.float32)
    counts[0, summed["gram"]] = summed["ordinary"]
    counts[1, summed["gram"]] = summed["toxic"]
    return counts


def _interpolate(counts: np.ndarray, backoff: np.ndarray, discount: float) -> np.ndarray:
    """Kneser-Ney probabilities of the last symbol: discounted counts plus what that frees, spread by ``backoff``."""
    counts = counts.reshape(-1, SYMBOLS)
    total = counts.sum(1, keepdims=True)
    freed = discount * (counts > 0).sum(1, keepdims=True)
    lower = np.tile(backoff.reshape(-1, SYMBOLS), (len(counts) * SYMBOLS // backoff.size, 1))
    return np.where(total > 0, (np.maximum(counts - discount, 0) + freed * lower) / np.maximum(total, 1), lower)


def likelihood_ratios(counts: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """Log of toxic over ordinary probability for every gram, as half-precision floats."""
    seen = counts.any(0)
    backoff = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for order in range(1, ORDER):  # continuation counts: how many different beginnings a shorter gram has
        beginnings = seen.reshape(-1, SYMBOLS**order).sum(0, dtype=np.float32)
        backoff = _interpolate(beginnings, backoff, discount).ravel()
    ratios = np.empty((SYMBOLS, TABLE // SYMBOLS), np.float16)
    for first, by_class in enumerate(zip(*counts.reshape(2, SYMBOLS, -1), strict=True)):
        ordinary, toxic = (_interpolate(c, backoff, discount).ravel() for c in by_class)
        ratios[first] = np.log(toxic) - np.log(ordinary)
    return ratios.ravel()


def block_scores(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray, toxic_share: float) -> np.ndarray:
    """Per document, the log-likelihood ratio per word; zero without words."""
    sums = np.concatenate([[0.0], np.cumsum(ratios[grams(data, offsets)], dtype=np.float64)])
    starts, ends, doc = words(data, offsets)
    ends = np.minimum(ends + 1, offsets[doc + 1])  # with the blank that ends the word
    word = np.log1p(toxic_share * np.expm1(np.minimum(sums[ends] - sums[starts], 30)))
    n = len(offsets) - 1
    return np.bincount(doc, word, minlength=n) / np.maximum(np.bincount(doc, minlength=n), 1)


def likelihood_scores(docs: DataFrame, ratios: np.ndarray, toxic_share: float = 0.01) -> DataFrame:
    """``doc_id, raw``: see :func:`block_scores`."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_blocks(batch.column(1)):
                raw = block_scores(data, offsets, shared.value, toxic_share)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], pa.array(raw)], ["doc_id", "raw"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, raw double")


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Learn toxicity from ``labels`` and score every document: ``doc_id, held_out, score, predicted``.

    One learning fold calibrates the scores; the others are counted. A null or empty
    text gets the score of a text without evidence.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = training_sample(cal.labelled(labels, "toxic"), max_docs)
    ratios = likelihood_ratios(count_grams(docs, known.filter(F.col("fold") != cal.CALIBRATION)))
    raw = likelihood_scores(docs, ratios).checkpoint()
    points = cal.fit_calibration(raw.join(known.filter(F.col("fold") == cal.CALIBRATION), "doc_id").select("raw", "label"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": cal.calibrated(batch["raw"].to_numpy(), points)})

    return raw.mapInPandas(finish, "doc_id long, score double").select(
        "doc_id", (cal.fold(F.col("doc_id")) == cal.HELD_OUT).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` table."""
    return document_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
