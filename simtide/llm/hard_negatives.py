"""Hard negatives for contrastive training: rows of another label that score close to a positive.

An anchor's positives are its best-scoring other rows of the same label. For each positive,
the best rows of other labels that score at most as much, but at least a given share of it,
are its hard negatives.

Scores are computed block by block as matrix products. Scored pairs are then shuffled by anchor
and sorted by descending score and id, so that one pass over a partition finds everything:
a positive opens a window, and negatives go to all windows that they fall into until those are
full. Before the shuffle every block drops the pairs that can't be among the first of any
window, which needs the positives, so those are found by a first such shuffle.

Vectors are rounded down to multiples of ``1 / scale``, which makes scores integers and ties exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simtide.llm.row_streams import stream_rows
from simtide.operators.blockjoin import met_blocks
from simtide.session import job_dir

# Largest blocks, and how many scores a task holds at once.
ANCHOR_BLOCK, ROW_BLOCK, TILE = 4096, 8192, 1 << 21
# Scores are exact up to this size and held there beyond it.
MAX_SCORE = 1 << 47
NONE = np.iinfo(np.int64).min
BLOCK_SCHEMA = "labels_held array<long>, ids binary, labels binary, vectors binary, positives binary"
PAIR_SCHEMA = "anchor_id long, score long, is_negative boolean, vec_id long"
MINED_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of rows with an id, a label and finite components; of rows with one id, the least."""
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    least = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
    return least.select("vec_id", "row.*")


def _packed(rows: DataFrame, most: int, path: str) -> DataFrame:
    """Store ``rows`` (``vec_id, label, vector, positives``) as numbered blocks of vectors of one length, by label."""
    spark = rows.sparkSession
    size = max(1, min(most, math.ceil(rows.count() / (2 * spark.sparkContext.defaultParallelism))))

    def pack(found: Iterator[tuple]) -> Iterator[tuple]:
        def block(held: list[tuple]) -> tuple:
            ids, labels, vectors, positives = zip(*sorted(held))
            integers = (np.array(values, np.int64).tobytes() for values in (ids, labels, positives))
            return sorted(set(labels)), next(integers), next(integers), np.array(vectors, np.float64).tobytes(), next(integers)

        held: list[tuple] = []
        for row in found:
            if held and (len(held) == size or len(row[2]) != len(held[0][2])):
                yield block(held)
                held = []
            held.append(row)
        if held:
            yield block(held)

    ordered = rows.repartitionByRange("label", "vec_id").sortWithinPartitions(F.size("vector"), "label", "vec_id")
    stream_rows(ordered.select("vec_id", "label", "vector", "positives"), pack, BLOCK_SCHEMA).write.parquet(f"{path}/unnumbered")
    blocks = spark.read.parquet(f"{path}/unnumbered").withColumn("block", F.monotonically_increasing_id())
    blocks.write.parquet(f"{path}/blocks")
    return spark.read.parquet(f"{path}/blocks")


def _best(scores: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Where ``counts`` holds, the ``most`` highest of each row of ``scores``, of equal ones the first, as a mask."""
    width = scores.shape[1]
    # Score and place packed into one number, so that there are no ties.
    keys = np.where(counts, scores * width + (width - 1 - np.arange(width)), NONE)
    if width > most:
        counts = counts & (keys >= np.partition(keys, width - most, axis=1)[:, [width - most]])
    return counts


def _score_blocks(choose: Callable) -> Callable:
    """Score every anchor of a block against every row of another and keep the pairs that ``choose`` marks."""

    def score(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for *anchors, ids, labels, vectors in pairs:
            anchor_ids, anchor_labels, positives, ids, labels = (np.frombuffer(part, np.int64) for part in (*anchors[:2], anchors[3], ids, labels))
            first, second = (np.frombuffer(part).reshape(n, len(part) // 8 // n) for part, n in ((anchors[2], len(anchor_ids)), (vectors, len(ids))))
            if first.shape[1] != second.shape[1]:
                continue
            positives = positives.reshape(len(anchor_ids), -1)
            step = max(1, TILE // len(ids))
            for at in range(0, len(anchor_ids), step):
                own = slice(at, at + step)
                scores = np.clip(first[own] @ second.T, -MAX_SCORE, MAX_SCORE).astype(np.int64)
                kept, is_negative = choose(scores, anchor_labels[own, None] == labels, anchor_ids[own, None] == ids, positives[own])
                rows, columns = np.nonzero(kept)
                yield from zip(anchor_ids[own][rows].tolist(), scores[rows, columns].tolist(), [is_negative] * len(rows), ids[columns].tolist())

    return score


def _by_anchor(pairs: DataFrame) -> DataFrame:
    """Shuffle scored pairs by anchor, each anchor's in descending order of score, positives before negatives."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.col("score").desc(), "is_negative", "vec_id")


def _windows(most: int, percent: int) -> Callable:
    """Read pairs in the order of :func:`_by_anchor`; every positive opens a window that takes the negatives after it."""

    def mine(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for anchor_id, own in groupby(pairs, key=lambda pair: pair[0]):
            windows: list[list[int]] = []
            for _, score, is_negative, vec_id in own:
                if not is_negative:
                    windows.append([vec_id, score, 0])
                    continue
                windows = [w for w in windows if w[2] < most and 100 * score >= percent * w[1]]
                for window in windows:
                    window[2] += 1
                    yield anchor_id, window[0], window[2], vec_id, window[1], score

    return mine


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """The hard negatives of every anchor in ``embeddings`` (``vec_id, embedding, label``).

    An anchor's positives are its ``positives`` best other rows of the same label. Each gets the
    ``negatives`` best rows of other labels that score at least ``percent`` of it and no more than
    it. Higher inner products come first, of equal ones the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows
    without an id or label, or whose vector is null or holds null or non-finite components, take
    no part; vectors of different lengths have no score; repeated ids are one row, the least by
    label and vector; other columns are ignored. Without anchors or other rows nothing is returned.
    """
    spark = embeddings.sparkSession
    path = job_dir(spark, "hard_negatives")
    usable_vectors(embeddings, scale).write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    none = F.array().cast("array<long>").alias("positives")
    rows = _packed(vectors.select("*", none), ROW_BLOCK, f"{path}/rows").select(
        F.col("block").alias("row_block"), F.col("labels_held").alias("row_labels_held"), *(F.col(c).alias(f"row_{c}") for c in ("ids", "labels", "vectors"))
    )
    row_blocks = rows.count()

    def meeting(blocks: DataFrame) -> DataFrame:
        return met_blocks(rows, F.xxhash64("row_block"), row_blocks, blocks)

    anchors = vectors.filter(is_anchor)
    held = ("ids", "labels", "vectors", "positives", "row_ids", "row_labels", "row_vectors")

    def same_label(scores: np.ndarray, is_same: np.ndarray, is_self: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, bool]:
        return _best(scores, is_same & ~is_self, positives), False

    # Only blocks with a label in common can hold positives.
    first = _packed(anchors.select("*", none), ANCHOR_BLOCK, f"{path}/anchors")
    common = meeting(first).filter(F.arrays_overlap("labels_held", "row_labels_held"))
    ranked = _by_anchor(stream_rows(common.select(*held), _score_blocks(same_label), PAIR_SCHEMA))

    def take(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(pairs, key=lambda pair: pair[0]):
            yield from islice(own, positives)

    stream_rows(ranked, take, PAIR_SCHEMA).write.parquet(f"{path}/positives")
    found = spark.read.parquet(f"{path}/positives")

    def in_a_window(scores: np.ndarray, is_same: np.ndarray, _: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, bool]:
        kept = np.zeros(scores.shape, bool)
        for top in tops.T[:, :, None]:
            kept |= _best(scores, ~is_same & (scores <= top) & (100 * scores >= percent * top), negatives)
        return kept, True

    # Anchors with fewer positives repeat their first.
    tops = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("tops", i), F.get("tops", F.lit(0))))
    second = _packed(anchors.join(tops, "vec_id").select("vec_id", "label", "vector", padded.alias("positives")), ANCHOR_BLOCK, f"{path}/windows")
    candidates = stream_rows(meeting(second).select(*held), _score_blocks(in_a_window), PAIR_SCHEMA)
    return stream_rows(_by_anchor(found.unionByName(candidates)), _windows(negatives, percent), MINED_SCHEMA)
