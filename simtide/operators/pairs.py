"""Client-overlap scores between servers.

The score of servers ``a < b`` is the dot product of their request-count vectors,
``sum_p n(a, p) * n(b, p)``. It is computed as a self-join of the long count table
on the client address: each address has at most one row per server, so the join
on ``ip`` is never skewed (a shared proxy seen by ``s`` servers yields
``s(s-1)/2`` rows, bounded by the server domain), and the joined rows are summed
by a partial aggregation in the same stage, so only per-task pair sums are
shuffled. For a large server domain, :func:`blocked_pair_scores` keeps addresses
that very many servers see out of that join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simtide.operators.blockjoin import ordered_blocks
from simtide.session import ensure_checkpoint_dir

DEFAULT_THRESHOLD = 3000
# An address seen by more servers than this is scored in matrix blocks.
WIDE_ADDRESS = 1024
SERVER_BLOCK = 512
ADDRESS_SLICE = 4096


def _shared(counts: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``(sid_a, sid_b, ip, n_a, n_b)`` for every address shared by a pair ``a < b``.

    Both sides are the same plan, so Spark shuffles the count table once and
    reuses the exchange for the other side.
    """
    a, b = counts.alias("a"), counts.alias("b")
    cond = [F.col("a.ip") == F.col("b.ip"), F.col("a.sid") < F.col("b.sid")]
    cond += [F.col(f"a.{k}") == F.col(f"b.{k}") for k in extra_keys]
    return a.join(b, cond).select(
        *[F.col(f"a.{k}").alias(k) for k in extra_keys],
        F.col("a.ip").alias("ip"),
        F.col("a.sid").alias("sid_a"),
        F.col("a.n").alias("n_a"),
        F.col("b.sid").alias("sid_b"),
        F.col("b.n").alias("n_b"),
    )


def pair_scores(counts: DataFrame) -> DataFrame:
    """Exact score and number of shared addresses for every pair sharing a client."""
    return (
        _shared(counts)
        .groupBy("sid_a", "sid_b")
        .agg(
            F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias("score"),
            F.count("*").cast("bigint").alias("n_shared"),
        )
    )


def _multiply(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Scores and shared addresses of all servers ``sid_a < sid_b`` of two blocks, as one matrix product."""
    addresses = np.intersect1d(left["ip"], right["ip"])
    sides = []
    for rows, sid in ((left, "sid_a"), (right, "sid_b")):
        rows = rows[rows["ip"].isin(addresses)]
        servers, line = np.unique(rows[sid], return_inverse=True)
        matrix = np.zeros((len(servers), len(addresses)), np.int64)
        matrix[line, np.searchsorted(addresses, rows["ip"])] = rows["n"]
        sides.append((servers, matrix))
    (a, counts_a), (b, counts_b) = sides
    shared = (counts_a > 0).astype(np.float64) @ (counts_b > 0).astype(np.float64).T
    i, j = np.nonzero((shared > 0) & (a[:, None] < b[None, :]))
    return pd.DataFrame({"sid_a": a[i], "sid_b": b[j], "score": (counts_a @ counts_b.T)[i, j], "n_shared": shared[i, j].astype(np.int64)})


def blocked_pair_scores(counts: DataFrame, num_keys: int, wide: int = WIDE_ADDRESS, block: int = SERVER_BLOCK) -> DataFrame:
    """The rows of :func:`pair_scores` for servers ``0..num_keys-1``, when addresses may be seen by very many of them.

    An address seen by ``s`` servers makes ``s(s-1)/2`` rows in one task of a join. Those seen
    by more than ``wide`` servers are taken together instead: each task multiplies the counts of
    two blocks of servers for a slice of these addresses, and returns sums only. ``counts`` is
    read several times, so pass a stored table.
    """
    spread = counts.groupBy("ip").agg(F.count("*").alias("servers")).filter(F.col("servers") > wide).select("ip")
    slices = max(1, -(-spread.count() // ADDRESS_SLICE))
    heavy = counts.join(spread, "ip", "left_semi").withColumn("_slice", F.pmod(F.xxhash64("ip"), F.lit(slices)))
    # Aliases give both sides columns of their own, which the co-grouping needs.
    left, right = (heavy.select(F.col("sid").alias(sid), *(F.col(c).alias(c) for c in ("ip", "n", "_slice"))) for sid in ("sid_a", "sid_b"))
    left, right = ordered_blocks(left, right, "sid_a", "sid_b", num_keys, max_block=block)
    keys = ["_lb", "_rb", "_slice"]
    products = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_multiply, "sid_a int, sid_b int, score bigint, n_shared bigint")
    return (
        pair_scores(counts.join(spread, "ip", "left_anti")).unionByName(products)
        .groupBy("sid_a", "sid_b").agg(F.sum("score").alias("score"), F.sum("n_shared").alias("n_shared"))
    )


def score_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """How scores change when the counts ``new`` are added to ``earlier``: ``sid_a, sid_b, score``.

    A score is a sum of products, so it grows by new times earlier counts in both directions and
    new times new ones. ``earlier`` may hold several rows per server and address, which add up.
    """
    a, b = new.alias("a"), earlier.alias("b")
    crossed = a.join(b, (F.col("a.ip") == F.col("b.ip")) & (F.col("a.sid") != F.col("b.sid"))).select(
        F.least("a.sid", "b.sid").alias("sid_a"), F.greatest("a.sid", "b.sid").alias("sid_b"), (F.col("a.n") * F.col("b.n")).alias("product")
    )
    within = _shared(new).select("sid_a", "sid_b", (F.col("n_a") * F.col("n_b")).alias("product"))
    return crossed.unionByName(within).groupBy("sid_a", "sid_b").agg(F.sum("product").cast("bigint").alias("score"))


def folder_report(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Input rows and similar pairs per folder: ``folder, n_rows, n_similar, report``.

    ``counts`` is ``folder, sid, ip, n``, where rows that are no valid requests have a null ``sid``.
    """
    rows = counts.groupBy("folder").agg(F.sum("n").cast("bigint").alias("n_rows"))
    scores = _shared(counts.filter(F.col("sid").isNotNull()), ("folder",)).groupBy("folder", "sid_a", "sid_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("score"))
    similar = scores.filter(F.col("score") > threshold).groupBy("folder").agg(F.count("*").alias("n"))
    return rows.join(similar, "folder", "left").select("folder", "n_rows", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_similar")).withColumn(
        "report", F.format_string("%d, %d", "n_rows", "n_similar")
    )


def key_pairs(spark, num_keys: int) -> DataFrame:
    """Every unordered pair ``a < b`` of ``0..num_keys-1``, generated without a join."""
    return (
        spark.range(max(num_keys - 1, 0))
        .select(F.col("id").cast("int").alias("sid_a"))
        .select(
            "sid_a",
            F.explode(F.sequence(F.col("sid_a") + 1, F.lit(num_keys - 1))).alias("sid_b"),
        )
    )


def all_pair_scores(
    spark, counts: DataFrame, num_keys: int, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every pair of the domain with its score (0 when nothing is shared) and a flag.

    Scores are joined onto the generated pair grid.
    """
    scores = pair_scores(counts).select("sid_a", "sid_b", "score")
    return (
        key_pairs(spark, num_keys)
        .join(scores, ["sid_a", "sid_b"], "left")
        .select(
            "sid_a",
            "sid_b",
            F.coalesce("score", F.lit(0)).cast("bigint").alias("score"),
        )
        .withColumn("is_similar", (F.col("score") > threshold).cast("int"))
    )


def similar_pairs(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs whose exact score is strictly above ``threshold``."""
    return (
        pair_scores(counts)
        .filter(F.col("score") > threshold)
        .select("sid_a", "sid_b", "score")
    )


def pair_cosine(counts: DataFrame) -> DataFrame:
    """Cosine between request-count vectors of every pair sharing a client."""
    norms = counts.groupBy("sid").agg(
        F.sqrt(F.sum(F.col("n").cast("double") * F.col("n"))).alias("norm")
    )
    na = norms.select(F.col("sid").alias("sid_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("sid").alias("sid_b"), F.col("norm").alias("norm_b"))
    return (
        pair_scores(counts)
        .join(na, "sid_a")
        .join(nb, "sid_b")
        .select(
            "sid_a",
            "sid_b",
            (F.col("score") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"),
        )
    )


def pair_scores_as_written(counts: DataFrame, block_bits: int = 12) -> DataFrame:
    """Exact score next to the score of the early-stopping sorted merge.

    The early-stopping merge takes only the first ``max(|A|, |B|)`` addresses of the two
    servers' sorted union. Addresses are cut into blocks of ``2**block_bits``; running
    totals per pair tell which blocks lie wholly within that limit and count in full.
    Only in the one block per pair that crosses the limit are single addresses ranked.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.withColumn("block", F.shiftright("ip", block_bits)).checkpoint()
    so_far = Window.partitionBy("sid").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = counts.groupBy("sid", "block").agg(F.count("*").alias("held")).select(
        "sid", "block", "held", F.sum("held").over(so_far).alias("through"),
        F.sum("held").over(Window.partitionBy("sid")).alias("size"),
    )

    def of(table: DataFrame, side: str) -> DataFrame:
        keys = ("ip", "block")
        return table.select(*(F.col(c) if c in keys else F.col(c).alias(f"{c}_{side}") for c in table.columns))

    product = F.col("n_a") * F.col("n_b")
    pair = ("sid_a", "sid_b")
    common = (
        of(counts, "a").join(of(counts, "b"), ["ip", "block"]).filter("sid_a < sid_b")
        .groupBy(*pair, "block").agg(F.count("*").alias("shared"), F.sum(product).alias("product"))
        .join(of(blocks, "a"), ["sid_a", "block"]).join(of(blocks, "b"), ["sid_b", "block"])
    )
    so_far = Window.partitionBy(*pair).orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    shared_through = F.sum("shared").over(so_far)
    common = common.select(
        *pair, "block", "product",
        F.greatest("size_a", "size_b").alias("limit"),
        (F.col("through_a") + F.col("through_b") - shared_through).alias("last"),
        (F.col("through_a") - F.col("held_a") + F.col("through_b") - F.col("held_b") - shared_through + F.col("shared")).alias("before"),
    ).checkpoint()

    # The crossing blocks: rank their addresses in the union of both servers.
    crossing = common.filter("before < limit AND last > limit").select(*pair, "block", (F.col("limit") - F.col("before")).alias("room"))
    either = crossing.select(*pair, "block", "room", F.explode(F.array(*pair)).alias("sid")).join(counts, ["sid", "block"])
    union = either.groupBy(*pair, "room", "ip").agg(
        F.max(F.when(F.col("sid") == F.col("sid_a"), F.col("n"))).alias("n_a"),
        F.max(F.when(F.col("sid") == F.col("sid_b"), F.col("n"))).alias("n_b"),
    )
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("ip"))
    cut = union.withColumn("place", place).filter("place <= room").select(*pair, F.lit(0).alias("exact"), product.alias("bounded"))
    whole = common.select(*pair, F.col("product").alias("exact"), F.when(F.col("last") <= F.col("limit"), F.col("product")).alias("bounded"))
    return whole.unionByName(cut).groupBy(*pair).agg(
        F.sum("exact").cast("bigint").alias("exact"), F.coalesce(F.sum("bounded"), F.lit(0)).cast("bigint").alias("bounded")
    )


def overlap_report(n_rows: DataFrame, scores: DataFrame, score_col: str, threshold: int) -> DataFrame:
    """One row: input rows, pairs scoring strictly above ``threshold``, and the text report.

    The two single-row aggregates are stacked and folded by one more aggregate,
    so no join is needed.
    """
    similar = scores.agg(F.count_if(F.col(score_col) > threshold).alias("n_similar"))
    stacked = n_rows.select(
        F.col("n_rows").cast("bigint").alias("n_rows"), F.lit(None).cast("bigint").alias("n_similar")
    ).unionByName(
        similar.select(F.lit(None).cast("bigint").alias("n_rows"), F.col("n_similar").cast("bigint"))
    )
    return stacked.agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.max("n_similar"), F.lit(0)).cast("bigint").alias("n_similar"),
    ).withColumn("report", F.format_string("%d, %d", "n_rows", "n_similar"))


def daily_pair_scores(counts_by_day: DataFrame) -> DataFrame:
    """Per day, the score of every pair sharing a client that day."""
    return (
        _shared(counts_by_day, ("day",))
        .groupBy("day", "sid_a", "sid_b")
        .agg(F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias("score"))
    )
