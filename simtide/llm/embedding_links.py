"""Near-duplicate embeddings of the same label, found by neighbour descent.

Every vector keeps a short list of near vectors. The lists start from buckets of random
hyperplanes and get better by comparing neighbours with neighbours of neighbours. A list
full of linked vectors says nothing about what lies behind them, so every vector also
keeps its nearest vectors outside its component, the set that links reach so far; each
round draws new buckets and joins further components. In the end all vectors of a component
are compared in blocks. An audit compares some vectors with all others and asks for more
rounds while too many links are missing.

Equal vectors are one node with a weight. No step needs a whole label or bucket in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.operators.graph import connected_components
from simtide.session import job_dir, read_table

BLOCK = 1024
NEIGHBOURS = 10
TABLES = 2
PAIRS = "src long, dst long, cosine double"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit``: vectors scaled to length one in double precision, as bytes; null if unusable."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch.column(2).to_pylist():
                x = np.array([np.nan if v is None else v for v in values or [0.0]], np.float64)
                size = np.abs(x).max() if len(x) else 0.0
                usable = np.isfinite(size) and size > 0
                out.append((x / size / np.linalg.norm(x / size)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["vec_id", "label", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(scale, "vec_id long, label long, unit binary")


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _nearest(ids: np.ndarray, components: np.ndarray, cosines: np.ndarray, k: int) -> list[np.ndarray]:
    """For every row of a square matrix the ``k`` most similar others, and the ``k`` most similar of other components.

    Returns the columns of ``PAIRS``, in one direction and with repeats.
    """
    np.fill_diagonal(cosines, -2)
    k = min(k, len(ids) - 1)
    if k < 1:
        return [ids[:0], ids[:0], np.empty(0)]
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    pairs = [np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(cosines, near, 1).ravel()]
    own = components[:, None] == components
    joined = np.flatnonzero(own.sum(axis=1) > 1)
    if len(joined):
        outside = np.where(own[joined], -2, cosines[joined])
        near = np.argpartition(-outside, k - 1, axis=1)[:, :k]
        cosine = np.take_along_axis(outside, near, 1)
        row, place = np.nonzero(cosine > -2)
        more = [ids[joined[row]], ids[near[row, place]], cosine[row, place]]
        pairs = [np.concatenate(both) for both in zip(pairs, more, strict=True)]
    return pairs


def _frame(pairs: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(["src", "dst", "cosine"], pairs, strict=True))).drop_duplicates(["src", "dst"])


def bucket_neighbours(nodes: DataFrame, table: int, k: int) -> DataFrame:
    """The nearest vectors within a bucket of random hyperplanes, drawn anew for every ``table``: ``src, dst, cosine``."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            signs = np.zeros(len(rows), np.int64)
            sizes = rows["unit"].map(len)
            for size in sizes.unique():  # vectors of another length are never compared
                own = (sizes == size).to_numpy()
                planes = np.random.default_rng([table, size]).normal(size=(size // 8, 20))
                signs[own] = (_matrix(rows["unit"][own]) @ planes > 0) @ (1 << np.arange(20))
            yield rows.assign(signs=signs, size=sizes.to_numpy(np.int64))

    coded = nodes.mapInPandas(code, "id long, label long, unit binary, component long, signs long, size long")
    labels = coded.groupBy("label", "size").agg(F.ceil(F.log2(F.count("*") / (BLOCK / 2))).cast("int").alias("bits"))
    bucket = F.expr("signs & (shiftleft(1L, greatest(0, least(bits, 20))) - 1)")
    placed = coded.join(labels, ["label", "size"]).withColumn("bucket", bucket)
    counts = placed.groupBy("label", "size", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    keyed = placed.join(counts, ["label", "size", "bucket"]).withColumn("part", F.pmod(F.xxhash64("id", F.lit(table)), "parts"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(rows["unit"])
        return _frame(_nearest(rows["id"].to_numpy(), rows["component"].to_numpy(), x @ x.T, k))

    return keyed.select("label", "size", "bucket", "part", "id", "unit", "component").groupBy("label", "size", "bucket", "part").applyInPandas(compare, PAIRS)


def descend(nodes: DataFrame, lists: DataFrame, k: int, step: int) -> DataFrame:
    """Compare the vectors that a common neighbour brings together; new pairs ``src, dst, cosine``."""
    ends = lists.select(F.col("src").alias("via"), F.col("dst").alias("id")).unionByName(lists.select(F.col("dst").alias("via"), F.col("src").alias("id"))).distinct()
    # The neighbours of a vector that very many lists name are compared in several random groups, others at every step.
    groups = ends.groupBy("via").agg(F.ceil(F.count("*") / (8 * k)).alias("groups"))
    ends = ends.join(groups, "via").withColumn("group", F.pmod(F.xxhash64("id", "via", F.lit(step)), "groups"))
    parts = max(1, -(-nodes.count() * 2 * k // 20_000))
    met = ends.join(nodes.select("id", "unit", "component"), "id").select("via", "group", "id", "unit", "component", F.pmod(F.xxhash64("via", "group"), F.lit(parts)).alias("part"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["via", "group"])
        ids, components, x = rows["id"].to_numpy(), rows["component"].to_numpy(), _matrix(rows["unit"])
        key = rows[["via", "group"]].to_numpy()
        bounds = np.flatnonzero(np.append(np.append(True, (key[1:] != key[:-1]).any(axis=1)), True))
        out = [_nearest(ids[a:b], components[a:b], x[a:b] @ x[a:b].T, k // 2) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return _frame([np.concatenate(column) for column in zip(*out, strict=True)])

    return met.groupBy("part").applyInPandas(compare, PAIRS)


def best(pairs: DataFrame, components: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different neighbours of every ``src``, and the ``k`` best outside its component."""
    own, other = (components.select(F.col("id").alias(end), F.col("component").alias(name)) for end, name in (("src", "own"), ("dst", "other")))
    known = pairs.groupBy("src", "dst").agg(F.max("cosine").alias("cosine")).join(own, "src", "left").join(other, "dst", "left")
    entry = F.struct((-F.col("cosine")).alias("minus"), "dst")
    outside = F.when(F.coalesce(F.col("own") != F.col("other"), F.lit(True)), entry)
    near = F.array_union(*(F.slice(F.array_sort(F.collect_set(x)), 1, k) for x in (entry, outside)))
    return known.groupBy("src").agg(near.alias("near")).select("src", F.explode("near").alias("x")).select("src", "x.dst", (-F.col("x.minus")).alias("cosine"))


def linked_components(pairs: DataFrame, threshold: float) -> DataFrame:
    """``id, component`` of all vectors that have a link among ``pairs``."""
    links = pairs.filter(F.col("cosine") >= threshold).select("src", "dst").distinct()
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    return connected_components(ends, links, "id").select("id", "component")


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "id", "left").select("id", "label", "unit", F.coalesce("component", "id").alias("component"))


def enlarged_lists(members: DataFrame, threshold: float) -> DataFrame:
    """``id, others``: the weight of all vectors of the same component at least ``threshold`` similar.

    ``members`` (``id, component, weight, unit``) are compared block by block.
    """
    counts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(counts, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    columns = ["component", "id", "weight", "unit", "block"]
    pairs = placed.select(*columns, other).select(
        "component", "id", "weight", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") <= F.col("other")).alias("is_low")
    )
    parts = F.when(F.col("blocks") > 1, F.xxhash64("component", "low", "high")).otherwise(F.pmod(F.xxhash64("component"), F.lit(max(1, members.count() // BLOCK))))
    pairs = pairs.join(counts, "component").withColumn("part", parts)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), block in rows.groupby(["component", "low", "high"]):
            x, weight, is_low = _matrix(block["unit"]), block["weight"].to_numpy(), block["is_low"].to_numpy()
            linked = (x @ x.T) >= threshold
            np.fill_diagonal(linked, False)
            if low != high:  # pairs within either block belong to another task
                linked &= is_low[:, None] != is_low[None, :]
            out.append(pd.DataFrame({"id": block["id"], "others": linked @ weight}))
        return pd.concat(out)

    return pairs.groupBy("part").applyInPandas(compare, "id long, others long").groupBy("id").agg(F.sum("others").alias("others"))


def audited_recall(placed: DataFrame, threshold: float, enough: int = 200) -> float:
    """The share of a vector's links that lie within its component, on average over components.

    ``placed`` is ``id, label, unit, component``. Vectors in random order are compared with
    all others until ``enough`` of them have links, or all have been asked: the rarer links
    are, the more it takes to see that none is missing. Each component counts once, so
    a large one does not hide what small ones lose.
    """
    spark = placed.sparkSession
    total, asked, size, seen = placed.count(), 0, 512, []
    order = F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1 << 40)) / (1 << 40) * total
    while asked < total and len(seen) < enough:
        sample = placed.filter((order >= asked) & (order < asked + size)).toPandas()
        shared = spark.sparkContext.broadcast({key: rows for key, rows in sample.groupby(["label", sample["unit"].map(len)])})

        def compare(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for key, others in batch.groupby(["label", batch["unit"].map(len)]):
                    if key not in shared.value:
                        continue
                    rows = shared.value[key]
                    x, ids, components = _matrix(rows["unit"]), rows["id"].to_numpy()[:, None], rows["component"].to_numpy()[:, None]
                    for first in range(0, len(others), BLOCK):
                        block = others.iloc[first : first + BLOCK]
                        linked = (x @ _matrix(block["unit"]).T >= threshold) & (ids != block["id"].to_numpy())
                        found = linked & (components == block["component"].to_numpy())
                        counts = pd.DataFrame({"id": rows["id"], "component": rows["component"], "links": linked.sum(axis=1), "found": found.sum(axis=1)})
                        yield counts[counts["links"] > 0]

        counts = placed.mapInPandas(compare, "id long, component long, links long, found long").groupBy("id", "component")
        seen += counts.agg((F.sum("found") / F.sum("links")).alias("share")).select("component", "share").collect()
        asked, size = asked + size, min(2 * size, 8192)
    return float(pd.DataFrame(seen, columns=["component", "share"]).groupby("component")["share"].mean().mean()) if seen else 1.0


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, k: int = NEIGHBOURS, rounds: int = 2, recall: float = 0.97, max_rounds: int = 8) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id, embedding, label``) of equal labels by cosine.

    Returns ``vec_id, n_links, component_id, kept`` per row: how many others are linked
    directly, the smallest id that links reach, and whether this is that row. Vectors that
    are null, zero or hold null or non-finite components, and rows without a label or id,
    link with nothing. After ``rounds`` rounds of descent, more follow until the audit
    finds a share of ``recall``; if ``max_rounds`` do not reach it, this raises. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    path = job_dir(spark, "vectors")
    unit_vectors(vectors).write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units")
    usable = units.filter("unit IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL").withColumn("digest", F.sha2("unit", 256))
    usable.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("unit").alias("unit")).write.parquet(f"{path}/nodes")
    classes = spark.read.parquet(f"{path}/nodes")
    nodes = classes.select("id", "label", "unit")

    placed = nodes.withColumn("component", F.col("id"))
    first = bucket_neighbours(placed, 0, k)
    for table in range(1, TABLES):
        first = first.unionByName(bucket_neighbours(placed, table, k))
    first.write.parquet(f"{path}/pairs/step=0")
    for step in range(1, max_rounds + 1):
        seen = spark.read.parquet(f"{path}/pairs").select("src", "dst", "cosine")
        components = linked_components(seen, threshold)
        placed = with_components(nodes, components)
        met = descend(placed, best(seen, components, k), k, step).unionByName(bucket_neighbours(placed, TABLES - 1 + step, k))
        met.write.parquet(f"{path}/pairs/step={step}")
        if step < rounds:
            continue
        components = linked_components(spark.read.parquet(f"{path}/pairs"), threshold)
        reached = audited_recall(with_components(nodes, components), threshold)
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"{max_rounds} rounds found a share of {reached:.3f} of the links, not {recall}; allow more rounds or longer lists")
    members = classes.join(components, "id").select("id", "component", "weight", "unit")
    lists = components.join(enlarged_lists(members, threshold), "id", "left")
    found = classes.join(lists, "id", "left").select(
        "label", "digest", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    rows = units.withColumn("digest", F.sha2("unit", 256)).join(found, ["label", "digest"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links of all ``embeddings``."""
    return linked_vectors(read_table(spark, root, "embeddings"))
