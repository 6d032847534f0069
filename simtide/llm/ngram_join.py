"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact and uses adaptive multi-match prefixes. All shingles have one global
order, rare ones first, and documents meet at the first shingles of both. How many of them
a pair must share before it is verified follows from the sizes and the prefix lengths. A
document whose prefix reaches frequent shingles, and so would meet many candidates, takes
a longer prefix, which asks for correspondingly more shared shingles. Documents of about the
same size must share more than a document and a much smaller one, so for them a shorter part of
both prefixes will do.

Frequencies are estimated from a table of counters of fixed size that covers every
shingle of every document; they only set the order, never what is compared.

Large groups of copies do not become pairs:

* documents with equal shingle sets are one class, and only its representative is joined;
* each representative is first verified against one pivot that shares rare shingles with
  it, which links near copies as a star;
* after that, only pairs of representatives from different components are verified.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.llm.text_kernels import Powers, shingle_sets, text_blocks
from simtide.operators.graph import connected_components
from simtide.session import job_dir, read_table

WIDTH = 5
PERCENT = 80
SLOTS = 1 << 21
SLICE = 1 << 16
MAX_MATCHES = 4
STAR_TOKENS = 6


def frequency_levels(docs: DataFrame, width: int = WIDTH) -> np.ndarray:
    """Per counter slot 0 to 7: how many times its shingles exceed the average, in powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, totals = Powers(), np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                tokens = np.concatenate([np.empty(0, np.uint64), *shingle_sets(data, offsets, width, powers)])
                np.add.at(totals, (tokens & np.uint64(SLOTS - 1)).astype(np.int64), np.uint32(1))
        if totals.any():
            parts = totals.reshape(-1, SLICE)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["slice", "counts"])

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in parts:
            for i, counts in zip(rows["slice"], rows["counts"], strict=True):
                sums[i] = sums.get(i, np.zeros(SLICE, np.int64)) + np.frombuffer(counts, np.uint32)
        yield pd.DataFrame({"slice": list(sums), "counts": [c.tobytes() for c in sums.values()]})

    slices = docs.select(F.col("text").cast("string")).mapInArrow(count, "slice int, counts binary")
    totals = np.zeros((SLOTS // SLICE, SLICE), np.int64)
    for row in slices.repartition(SLOTS // SLICE, "slice").mapInPandas(add, "slice int, counts binary").toLocalIterator():
        totals[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    excess = totals.ravel() / (2 * totals.mean() + 8)
    return np.clip(np.floor(np.log2(np.maximum(excess, 0.5))) + 1, 0, 7).astype(np.uint8)


def set_prefixes(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """``doc_id, n, digest, prefix``: set size and digest, and the first shingles in the global order.

    The prefix is as long as it takes to share at least one shingle with every similar
    document, and longer by one for each frequency level that it reaches.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for first, stop, data, offsets in text_blocks(batch.column(1)):
                rows = []
                for tokens in shingle_sets(data, offsets, width, powers):
                    n = len(tokens)
                    if n == 0:
                        rows.append((0, None, None))
                        continue
                    level = shared.value[(tokens & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
                    overlap = -(-percent * n // 100)
                    key = np.sort((level << np.uint64(60)) | (tokens >> np.uint64(4)))[: n - overlap + MAX_MATCHES]
                    matches = min(1 + int(key[n - overlap] >> np.uint64(60)), MAX_MATCHES, overlap)
                    rows.append((n, hashlib.md5(tokens.tobytes()).digest(), key[: n - overlap + matches].view(np.int64)))
                n, digest, prefix = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:stop], pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))],
                    ["doc_id", "n", "digest", "prefix"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, n long, digest binary, prefix array<long>"
    )


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of document ids whose shingle sets are similar, by exact comparison of whole texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pa.compress((t or "").encode(), "zstd", asbytes=True) for t in batch.column(1).to_pylist()]
            sizes = [len((t or "").encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64())], ["id", "packed", "bytes"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, "id long, packed binary, bytes long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        kept: dict[int, np.ndarray] = {}

        def tokens(doc_id: int, packed: bytes, size: int) -> np.ndarray:
            if doc_id not in kept:
                if len(kept) > 64:
                    kept.clear()
                data = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True) if size else b"", np.uint8)
                kept[doc_id] = next(shingle_sets(data, np.array([0, size]), width, powers))
            return kept[doc_id]

        for batch in batches:
            found = []
            for a, b, pa_, sa, pb, sb in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x, y = tokens(b, pb, sb), tokens(a, pa_, sa)
                at = np.searchsorted(x, y)
                common = int((x[np.minimum(at, len(x) - 1)] == y).sum()) if len(x) else 0
                if common and 100 * common >= percent * (len(x) + len(y) - common):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    left = texts.select(F.col("id").alias("a"), F.col("packed").alias("packed_a"), F.col("bytes").alias("bytes_a"))
    right = texts.select(F.col("id").alias("b"), F.col("packed").alias("packed_b"), F.col("bytes").alias("bytes_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "packed_a", "bytes_a", "packed_b", "bytes_b").mapInArrow(compare, "a long, b long")


def star_pairs(sets: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each representative the one pivot that shares most of some of its prefix shingles.

    Shingles and neighbouring size classes group the documents; the smallest id of a group is its pivot.
    """
    size = F.floor(F.log("n") / F.log(F.lit(1.25)))
    few = F.slice(F.array_sort(F.transform("prefix", lambda t: F.xxhash64(t))), 1, STAR_TOKENS)
    slim = sets.select("doc_id", few.alias("few"), size.alias("size")).join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keys = slim.select("doc_id", F.explode("few").alias("token"), "size").select(
        "doc_id", F.explode(F.array(F.xxhash64("token", "size"), F.xxhash64("token", F.col("size") + 1))).alias("key")
    )
    pivots = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    return (
        keys.join(pivots, "key").filter("doc_id <> pivot")
        .groupBy("doc_id", "pivot").agg(F.count("*").alias("shared"))
        .groupBy("doc_id").agg(F.max(F.struct("shared", (-F.col("pivot")).alias("minus"))).alias("best"))
        .select(F.col("doc_id").alias("a"), (-F.col("best.minus")).alias("b"))
    )


def shared_postings(postings: DataFrame) -> DataFrame:
    """The rows of ``postings`` whose ``token`` occurs in more than one ``component``.

    Rows are read in token order as a stream; only a token's rows so far are held back.
    """
    names = postings.columns
    token_at, component_at = names.index("token"), names.index("component")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            if held is not None and held.num_rows:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            token = batch.column(token_at).to_numpy()
            stop = int(np.searchsorted(token, token[-1])) if len(token) else 0  # the last token may go on
            yield batch.slice(0, stop).filter(mixed(batch.slice(0, stop)))
            held = batch.slice(stop)
        if held is not None:
            yield held.filter(mixed(held))

    def mixed(batch: pa.RecordBatch) -> pa.Array:
        token, component = (batch.column(i).to_numpy() for i in (token_at, component_at))
        if not len(token):
            return pa.array([], pa.bool_())
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        several = np.minimum.reduceat(component, first) < np.maximum.reduceat(component, first)
        return pa.array(np.repeat(several, np.diff(np.append(first, len(token)))))

    return postings.repartition("token").sortWithinPartitions("token").mapInArrow(keep, postings.schema)


def cross_pairs(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share enough prefix shingles and are of similar size.

    ``components`` (``doc_id, component``) has the documents to pair.
    """
    spark = sets.sparkSession
    postings = (
        sets.select("doc_id", "n", "prefix").dropDuplicates(["doc_id"]).join(components, "doc_id")
        .select(F.posexplode("prefix").alias("at", "token"), "doc_id", "component", F.col("n").cast("int").alias("n"), (F.col("n") - F.size("prefix")).cast("int").alias("rest"))
    )
    path = f"{job_dir(spark, 'ngram')}/postings"
    # Similar documents are in the same size class or in neighbouring ones.
    size = F.floor(F.log("n") / math.log(1.01 * max(100 / percent, 1.25))).cast("int")
    shared_postings(postings).withColumn("size", size).write.parquet(path)
    shared = spark.read.parquet(path)
    # Similar sets share at least this part of the sum of their sizes.
    part = percent / (100 + percent)
    # A shingle counts for a pair only if it comes early enough in both prefixes: ``at < n - common + matches``.
    # ``reach`` has the terms of one side, so that whole components can be told apart by their smallest values.
    reach = F.col("at") - F.col("n") * (1 - part)
    # Components that meet at a shingle first, then their documents: no pair within a component is ever made.
    there = shared.groupBy("token", "size", "component").agg(F.min(reach).alias("reach"), F.min("n").alias("least"))
    larger = there.select("token", *(F.col(c).alias(f"{c}_a") for c in ("size", "component", "reach", "least")), F.col("size").alias("class"))
    smaller = there.select("token", *(F.col(c).alias(f"{c}_b") for c in ("size", "component", "reach", "least")), F.explode(F.array("size", F.col("size") + 1)).alias("class"))
    meet = (
        larger.join(smaller, ["token", "class"])
        .filter("component_a < component_b OR (component_a > component_b AND size_a > size_b)")
        .filter((F.col("reach_a") + F.col("least_b") * part <= MAX_MATCHES) & (F.col("reach_b") + F.col("least_a") * part <= MAX_MATCHES))
        .select("token", "size_a", "component_a", "size_b", "component_b", "least_b")
    )
    a, b = (shared.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "component", "doc_id", "n", "rest", "at"))) for side in "ab")
    common = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    # Shingles that two documents share outside both prefixes all come after the end of the prefix that
    # ends first, so there are at most as many as that document has left.
    needed = F.least(common - F.greatest("rest_a", "rest_b"), F.lit(MAX_MATCHES))
    return (
        meet.join(a, ["token", "size_a", "component_a"]).filter(F.col("at_a") - F.col("n_a") * (1 - part) + F.col("least_b") * part <= MAX_MATCHES)
        .join(b, ["token", "size_b", "component_b"])
        .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .filter((F.col("at_a") < F.col("n_a") - common + needed) & (F.col("at_b") < F.col("n_b") - common + needed))
        .groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), needed.alias("needed"))
        .agg(F.count("*").alias("shared")).filter("shared >= needed").select("a", "b")
    )


def linked_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id, text``) that similar shingle sets link.

    Returns ``doc_id, n_shingles, component_id`` for every row, with the smallest id
    that links reach. Words are runs without white space, A-Z in lower case. Fewer than
    ``width`` words are one shingle; a text without words, or a null one, links with
    nothing. Rows that repeat an id count as one document; a null id is never linked.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "ngram")
    set_prefixes(docs, frequency_levels(docs, width), width, percent).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    firsts = classes.filter("first IS NOT NULL").select(F.col("first").alias("doc_id")).distinct()

    verified(star_pairs(sets, firsts), docs, width, percent).write.parquet(f"{path}/links/step=1")
    stars = firsts.join(_components(spark.read.parquet(f"{path}/links/step=1")), "doc_id", "left")
    stars = stars.select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    verified(cross_pairs(sets, stars, percent), docs, width, percent).write.parquet(f"{path}/links/step=2")
    components = _components(spark.read.parquet(f"{path}/links")).withColumnRenamed("doc_id", "first")
    labels = classes.join(components, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    return sets.join(labels, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    return connected_components(nodes, edges, "doc_id").select("doc_id", "component")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link all ``documents`` whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return linked_documents(read_table(spark, root, "documents"))
