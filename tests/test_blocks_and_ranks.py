"""All-pairs block joins and bounded ranks against brute force."""

import functools
import math
import random

import pytest
from pyspark.sql import functions as F

from simtide.functions.ranking import ordered_rank
from simtide.operators import neighbors
from simtide.operators.blockjoin import all_pairs, ordered_pairs
from simtide.operators.pairs import blocked_pair_scores
from simtide.plans.server_similarity import server_pair_scores


@pytest.mark.parametrize("n,gap,block", [(1, 1, 4), (2, 1, 1), (17, 1, 3), (17, 2, 5), (40, 2, 64)])
def test_ordered_pairs(spark, n, gap, block):
    df = spark.range(n).select(F.col("id").alias("p"))
    got = ordered_pairs(df, df.select(F.col("p").alias("q")), "p", "q", n, gap, max_block=block)
    pairs = sorted((r.p, r.q) for r in got.collect())
    assert pairs == [(p, q) for p in range(n) for q in range(n) if q >= p + gap]


@pytest.mark.parametrize("nl,nr,block", [(5, 3, 2), (30, 7, 4), (1, 1, 8)])
def test_all_pairs(spark, nl, nr, block):
    left = spark.range(nl).select(F.col("id").alias("a"))
    right = spark.range(nr).select(F.col("id").alias("b"))
    got = sorted((r.a, r.b) for r in all_pairs(left, right, "a", "b", nl, nr, max_block=block).collect())
    assert got == [(a, b) for a in range(nl) for b in range(nr)]


def test_ordered_rank_equals_row_number(spark):
    rng = random.Random(5)
    rows = {(g, rng.randrange(-(2**31), 2**31)) for g in range(4) for _ in range(300)}
    rows |= {(9, k) for k in range(-20, 20)}  # a group spanning negative and positive keys
    df = spark.createDataFrame(sorted(rows), "g int, k long")
    got = {(r.g, r.k): r.rank for r in ordered_rank(df, ["g"], "k", block_bits=3).collect()}
    for g in {g for g, _ in rows}:
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("wide,block", [(0, 3), (6, 4), (1000, 4)])
def test_blocked_scores_equal_brute_force(spark, wide, block):
    rng = random.Random(11)
    counts = {(sid, ip): rng.randint(1, 2**28) for sid in range(20) for ip in range(-3, 12) if rng.random() < (ip + 4) / 16}
    df = spark.createDataFrame([(s, ip, n) for (s, ip), n in counts.items()], "sid int, ip int, n long")
    got = {(r.sid_a, r.sid_b): (r.score, r.n_shared) for r in blocked_pair_scores(df, 20, wide, block).collect()}
    want = {}
    for (a, ip), n in counts.items():
        for b in range(a + 1, 20):
            if (b, ip) in counts:
                score, shared = want.get((a, b), (0, 0))
                want[a, b] = (score + n * counts[b, ip], shared + 1)
    assert got == want
    assert blocked_pair_scores(df.limit(0), 20, wide, block).count() == 0


def test_an_address_on_very_many_servers_is_spread_over_tasks(spark):
    """One address on 3,000 servers: most pairs share it alone, and all are found."""
    df = spark.range(3000).select(F.col("id").cast("int").alias("sid"), F.lit(7).alias("ip"), (F.col("id") % 5 + 1).alias("n"))
    scores = blocked_pair_scores(df, 3000)
    found = scores.agg(F.count("*"), F.sum("score"), F.max("n_shared")).first()
    counts = [i % 5 + 1 for i in range(3000)]
    assert tuple(found) == (3000 * 2999 // 2, (sum(counts) ** 2 - sum(n * n for n in counts)) // 2, 1)


def test_pair_scores_of_a_large_domain(spark, small_root):
    """A larger domain admits more servers and leaves the scores of the others as they are."""
    many = server_pair_scores(spark, small_root, num_keys=2000)
    few = server_pair_scores(spark, small_root)
    assert many.schema.names == few.schema.names
    assert sorted(many.filter("sid_b < 100").collect()) == sorted(few.collect())


def test_similar_pairs_at_the_threshold(spark):
    """Made-up series, equal and scaled ones included, against sums in the order of the elements."""
    rng = random.Random(4)
    series = [[rng.choice((0.1, 0.3, 0.7)) for _ in range(3)] for _ in range(40)] + [[0.0] * 3, [1.0, None, 1.0]]
    norms = [None if None in v else math.sqrt(sum(x * x for x in v)) for v in series]
    rows = [(100 + p, p, v, norm is not None, norm) for p, (v, norm) in enumerate(zip(series, norms))]
    vectors = spark.createDataFrame(rows, "symbol_id bigint, pos bigint, vec array<double>, complete boolean, norm double")
    cosines = {}
    for a in range(40):
        for b in range(a + 1, 40):
            cosines[100 + a, 100 + b] = functools.reduce(lambda s, xy: s + xy[0] / norms[a] * (xy[1] / norms[b]), zip(series[a], series[b]), 0.0)
    tau = sorted(cosines.values())[len(cosines) // 2]
    got = {(r.symbol_a, r.symbol_b) for r in neighbors.pairs_at_least(vectors, len(rows), tau).collect()}
    assert got == {pair for pair, cosine in cosines.items() if cosine >= tau}
