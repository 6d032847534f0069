"""Approximate summaries with stated error bounds.

* :func:`distinct_clients` -- HyperLogLog++ (``approx_count_distinct``) per server.
* :func:`heavy_clients` -- addresses holding at least a fraction of a server's
  requests, from exact counts.
* :func:`sampled_pair_scores` -- pair dot products estimated from coordinated
  threshold samples, one bounded summary per server.
* :func:`misra_gries_merge` -- the mergeable frequent-items summary used by the
  streaming top-words job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtide.operators.pairs import key_pairs


def distinct_clients(valid: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Exact requests and estimated distinct clients per server.

    A HyperLogLog sketch of ``2 ** log2_registers`` registers: with 14, a relative standard
    deviation below 1%, and less for few clients, which the sketch lists one by one.
    """
    return valid.groupBy("sid").agg(
        F.count("*").cast("bigint").alias("n_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", log2_registers)).cast("bigint").alias("n_clients_est"),
    )


def heavy_clients(counts: DataFrame, fraction: float = 0.01) -> DataFrame:
    """``sid, ip, n_est`` for addresses holding at least ``fraction`` of a server's requests.

    ``counts`` has the requests ``n`` per server and address. They are summed in every task
    before the shuffle, so exact counts need no window and no group held whole.
    """
    totals = counts.groupBy("sid").agg(F.sum("n").alias("total"))
    least = F.lit(fraction) * F.col("total") - 1e-6  # a count at the very limit passes despite rounding
    return counts.join(totals, "sid").filter(F.col("n") >= least).select("sid", "ip", F.col("n").cast("bigint").alias("n_est"))


def _address_uniform(ip, seed: int):
    """A uniform ``[0, 1)`` value per address, shared by every server (coordination)."""
    bits = F.xxhash64(ip, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def sampled_pair_scores(
    spark, counts: DataFrame, num_keys: int, sample_size: int = 1 << 18, seed: int = 42
) -> DataFrame:
    """Estimate ``sum_p n(a,p) n(b,p)`` for every pair of the domain from per-server samples.

    Server ``a`` keeps address ``p`` with probability
    ``pi_a(p) = min(1, sample_size * n(a,p)^2 / |a|^2)`` using one uniform value per
    address shared by all servers, so ``p`` is in both samples with probability
    ``min(pi_a, pi_b)``. The estimate ``sum n_a n_b / min(pi_a, pi_b)`` over shared
    sampled addresses is unbiased with standard deviation at most
    ``sqrt(2 / sample_size) |a| |b|`` (0.0028 |a||b| for the default), so an
    error of 0.01 |a||b| is over three standard deviations away. A server keeps
    about ``sample_size`` addresses at most; when it has fewer, all are kept and
    its scores are exact.
    """
    norms = counts.groupBy("sid").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"))
    prob = F.least(F.lit(1.0), F.lit(float(sample_size)) * F.col("n") * F.col("n") / F.col("nn"))
    sample = (
        counts.join(F.broadcast(norms), "sid")  # one row per server
        .withColumn("pi", prob)
        .filter(_address_uniform(F.col("ip"), seed) < F.col("pi"))
        .select("sid", "ip", "n", "pi")
    )
    a = sample.select("ip", F.col("sid").alias("sid_a"), F.col("n").alias("n_a"), F.col("pi").alias("pi_a"))
    b = sample.select("ip", F.col("sid").alias("sid_b"), F.col("n").alias("n_b"), F.col("pi").alias("pi_b"))
    estimates = (
        a.join(b, "ip")
        .filter(F.col("sid_a") < F.col("sid_b"))
        .groupBy("sid_a", "sid_b")
        .agg(F.sum(F.col("n_a") * F.col("n_b") / F.least("pi_a", "pi_b")).alias("score_est"))
    )
    return key_pairs(spark, num_keys).join(F.broadcast(estimates), ["sid_a", "sid_b"], "left").select(
        "sid_a", "sid_b", F.coalesce("score_est", F.lit(0.0)).alias("score_est")
    )


def misra_gries_merge(summary: DataFrame | None, counts: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Fold exact ``word, n`` counts into a Misra-Gries summary of at most ``k`` counters.

    Counters are added, then the ``(k+1)``-th largest value is subtracted from all
    and non-positive counters are dropped. Each estimate undercounts by at most
    ``T / (k + 1)`` for ``T`` items seen in total. The ``k+1`` largest values are
    found with a distributed top-k; only that one number reaches the driver.
    Returns the new summary and the subtracted value.
    """
    combined = counts if summary is None else summary.unionByName(counts)
    merged = combined.groupBy("word").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.col("n").desc()).limit(k + 1).agg(
        F.count("*").alias("m"), F.min("n").alias("low")
    ).first()
    cut = int(top["low"]) if top["m"] > k else 0
    reduced = merged.select("word", (F.col("n") - cut).alias("n")).filter(F.col("n") > 0)
    return reduced, cut
