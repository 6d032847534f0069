"""Long passages that occur more than once in a corpus, found in suffix order.

A passage is repeated if a string of ``length`` bytes that covers it starts anywhere else
too. The suffixes of the corpus are sorted by their first ``length`` bytes. In that order,
the previous and next smaller positions give each suffix its longest previous factor, so it
has an earlier copy exactly if one of the two agrees with it over ``length`` bytes.

Only suffixes that can agree are sorted together:

* Every string of ``length`` bytes is assigned to the smallest hash of the short strings in
  it (its anchor). Equal strings have equal anchors. Neighbouring starts with one anchor are
  a run, described by two hashes, so no text is moved yet.
* Runs that equal another one as a whole are copies. Of each such group one run goes on.
* Runs that share their anchor with different ones are cut out and sorted, many anchors
  in one task. Anchors with very many different runs are spread over all tasks by hashes of the
  strings themselves instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.llm.text_kernels import Powers, mix, prefix_hashes, span_hashes, text_blocks
from simtide.session import job_dir, read_table
from simtide.sources.files import numbered_rows

LENGTH = 400
# Document ids up to this size are told apart as they are.
MAX_ID = 1 << 42
GRAM = 32
MANY_RUNS = 4096
SORTED_BYTES = 1 << 20


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """``(document, first start, last start, anchor hash, run hash)`` of the runs of a block."""
    gram = min(GRAM, length)
    width = length - gram + 1
    starts = len(data) - length + 1
    if starts < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    prefix = prefix_hashes(data, powers)
    grams = mix((prefix[gram:] - prefix[:-gram]) * powers.to(len(prefix))[1][: len(prefix) - gram])
    # Smallest hash in every window, the leftmost if equal: minima from both ends of fixed stretches.
    padded = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(grams)] = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:starts], left[width - 1 : width - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    start = np.flatnonzero(np.arange(starts) + length <= offsets[doc + 1])
    if not len(start):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    first = np.append(True, (np.diff(start) > 1) | (np.diff(anchor[start]) != 0) | (np.diff(doc[start]) != 0))
    low = start[first]
    high = start[np.append(np.flatnonzero(first)[1:] - 1, len(start) - 1)]
    owner = doc[low]
    return owner, low - offsets[owner], high - offsets[owner], grams[anchor[low]].view(np.int64), span_hashes(prefix, low, high + length, powers).view(np.int64)


def ascending(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the non-negative ``keys`` in ascending order, equal keys by position, and which equal the one before."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:  # key and position fit one number, and numbers sort fastest
        numbers = np.sort(keys << bits | np.arange(len(keys)))
        order, keys = numbers & ((1 << bits) - 1), numbers >> bits
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.append(False, keys[1:] == keys[:-1])[: len(keys)]


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which starts of ``pieces``, in position order, have an equal string of ``length`` bytes elsewhere, and earlier.

    Both arrays cover the concatenated pieces; starts too close to a piece's end are never marked.
    """
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    rank, size = data.astype(np.int64), 1
    while 2 * size < length:  # ranks by twice as many bytes, from the ranks of both halves
        following = np.zeros(len(rank), np.int64)
        following[:-size] = rank[size:] + 1
        rank = rank * (int(rank.max(initial=0)) + 2) + following
        if size > 1:
            order, same = ascending(rank)
            rank[order] = np.cumsum(~same)
        size *= 2
    ends = np.repeat(np.cumsum(sizes), sizes)
    valid = np.flatnonzero(np.arange(len(data)) + length <= ends)
    # The first and the last ``size`` bytes cover a string. Suffix order; equal strings by position.
    order, same = ascending(rank[valid] * (int(rank.max(initial=0)) + 1) + rank[valid + length - size])
    order, same = valid[order], same[1:]
    repeated, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated, later


def _spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of true values."""
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _packed(docs: DataFrame) -> DataFrame:
    """``uid, packed, bytes``: compressed texts, to be moved."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [(t or "").encode() for t in part.column(1).to_pylist()]
                packed = [pa.compress(t, "zstd", asbytes=True) for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary()), pa.array([len(t) for t in texts], pa.int64())], ["uid", "packed", "bytes"])

    return docs.select("uid", "text").mapInArrow(pack, "uid long, packed binary, bytes long")


def _unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def corpus_runs(docs: DataFrame, length: int) -> DataFrame:
    """``uid, low, high, anchor, run`` of all documents; see :func:`anchored_runs`."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            uids = np.asarray(batch.column(0))
            for first, _, data, offsets in text_blocks(batch.column(1)):
                doc, low, high, anchor, run = anchored_runs(data, offsets, length, powers)
                yield pa.RecordBatch.from_arrays([pa.array(uids[first + doc]), pa.array(low), pa.array(high), pa.array(anchor), pa.array(run)], ["uid", "low", "high", "anchor", "run"])

    return docs.select("uid", "text").mapInArrow(compute, "uid long, low long, high long, anchor long, run long")


def repeated_ranges(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``uid, low, high``: the starts of strings of ``length`` bytes to remove, as ranges."""
    spark = docs.sparkSession
    path = job_dir(spark, "repeats")
    corpus_runs(docs, length).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    place = F.struct("uid", "low")
    groups = runs.groupBy("anchor", "run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first(F.col("high") - F.col("low")).alias("more"))
    groups.select("anchor", "run", "first", "more", (F.col("first") != F.col("last")).alias("copied")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    copied = groups.filter("copied").select("anchor", "run", F.col("first").alias("group_first"))
    whole = runs.join(copied, ["anchor", "run"])
    if keep_first:
        whole = whole.filter(place != F.col("group_first"))
    whole = whole.select("uid", "low", "high")

    # Anchors with several different runs: one run of each kind is compared with the others.
    several = groups.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    mixed = groups.join(several, "anchor").select(
        F.col("first.uid").alias("uid"), F.struct(F.col("first.low").alias("low"), "more", "anchor", (F.col("kinds") > MANY_RUNS).alias("many")).alias("cut")
    )
    cuts = mixed.groupBy("uid").agg(F.collect_list("cut").alias("cuts"))
    fields = pa.schema([("uid", pa.int64()), ("low", pa.int64()), ("anchor", pa.int64()), ("piece", pa.binary()), ("strings", pa.list_(pa.int64()))])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            out, seen = [], set()
            for uid, packed, size, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if uid in seen:  # a repeated row
                    continue
                seen.add(uid)
                text = _unpacked(packed, size)
                for cut in cuts:
                    low, piece = cut["low"], text[cut["low"] : cut["low"] + cut["more"] + length]
                    if cut["many"]:
                        starts = np.arange(cut["more"] + 1)
                        hashes = span_hashes(prefix_hashes(np.frombuffer(piece, np.uint8), powers), starts, starts + length, powers)
                        out.append((uid, low, None, None, hashes.view(np.int64)))
                    else:
                        out.append((uid, low, cut["anchor"], piece, None))
                    if len(out) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), fields, strict=True)], schema=fields)
                        out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), fields, strict=True)], schema=fields)

    _packed(docs).join(cuts, "uid").mapInArrow(cut_out, "uid long, low long, anchor long, piece binary, strings array<long>").write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    total = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["uid", "low"]).sort_values(["uid", "low"])
        repeated, later = repeated_starts(list(rows["piece"]), length)
        low, high = _spans(later if keep_first else repeated)
        begins = np.concatenate([[0], np.cumsum(rows["piece"].map(len).to_numpy())])
        at = np.searchsorted(begins, low, side="right") - 1
        base = rows["low"].to_numpy()[at] - begins[at]
        return pd.DataFrame({"uid": rows["uid"].to_numpy()[at], "low": low + base, "high": high + base})

    part = F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-total // SORTED_BYTES))))
    in_order = pieces.filter("piece IS NOT NULL").select("uid", "low", "piece", part.alias("part")).groupBy("part").applyInPandas(sort, "uid long, low long, high long")
    strings = pieces.filter("strings IS NOT NULL").select("uid", F.col("low").alias("base"), F.posexplode("strings").alias("i", "string")).select("uid", (F.col("base") + F.col("i")).alias("low"), "string")
    again = strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last").select("string", "first")
    spread = strings.join(again, "string")
    if keep_first:
        spread = spread.filter(place != F.col("first"))
    return whole.unionByName(in_order).unionByName(spread.select("uid", "low", F.col("low").alias("high")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Cut repeated passages of at least ``length`` bytes out of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) per row.
    With ``keep_first`` the first copy of a passage stays, by document id and position;
    otherwise all copies go. Copies may overlap and lie in one document, and never cross
    documents. Null texts are empty. Rows that repeat an id and its text are one document.
    """
    if not docs.filter(~F.col("doc_id").between(-MAX_ID, MAX_ID)).isEmpty():
        # Such ids have no room for the bits added below, so their places in the order stand in for them.
        ids = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id")).distinct()
        numbers = numbered_rows(ids, ["id"], job_dir(docs.sparkSession, "document_ids"), "number")
        numbered = docs.join(numbers, F.col("doc_id") == F.col("id"), "left").select(F.col("number").alias("doc_id"), "text")
        cleaned = remove_repeats(numbered, length, keep_first)
        return cleaned.join(numbers, F.col("doc_id") == F.col("number"), "left").select(F.col("id").alias("doc_id"), *cleaned.columns[1:])
    text_hash = F.xxhash64("text")
    # Ordered by document id; the low bits tell apart texts with the same id, or without one.
    uid = F.coalesce(F.shiftleft("doc_id", 20), F.lit(-(1 << 62)) + F.pmod(text_hash, F.lit(1 << 60)) * 2) + F.pmod(text_hash, F.lit(1 << 20))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("uid", uid)
    ranges = repeated_ranges(docs, length, keep_first).groupBy("uid").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    fields = pa.schema([("uid", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                out = []
                for uid, packed, size, ranges in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns), strict=True):
                    text = np.frombuffer(_unpacked(packed, size), np.uint8)
                    change = np.zeros(size + 1, np.int64)
                    if ranges:
                        np.add.at(change, [r["low"] for r in ranges], 1)
                        np.add.at(change, [r["high"] + length for r in ranges], -1)
                    removed = np.cumsum(change[:-1]) > 0
                    out.append((uid, size, int(removed.sum()), len(_spans(removed)[0]), text[~removed].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), fields, strict=True)], schema=fields)

    joined = _packed(docs).join(ranges, "uid", "left")
    kept = joined.mapInArrow(cut, "uid long, n_bytes long, n_removed long, n_spans long, kept binary")
    doc_id = F.when(F.col("uid") >= -(1 << 61), F.shiftright("uid", 20))
    return kept.select(doc_id.alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without any passage of 400 bytes that also occurs elsewhere: sizes, digests and texts.

    Where a cut leaves part of a character, ``text`` has a replacement character.
    """
    kept = remove_repeats(read_table(spark, root, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
