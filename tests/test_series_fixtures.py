"""Vector functions, triple search and neighbours on small hand-built series."""

import datetime as dt
import math
import random

import pytest

from helpers import table
from simtide.operators import neighbors
from simtide.plans import series
from simtide.sources import closes as C

LOAD_SCHEMA = "symbol_id bigint, trade_date date, close double, volume bigint, revision int, loaded_at timestamp"
D0 = dt.date(2025, 6, 2)
T0 = dt.datetime(2025, 6, 2, 22, 0, 0)

# Four series over four dates; c3 = 2 * c0.
COLUMNS = {0: [3, 1, 4, 2], 1: [1, 2, 1, 6], 2: [3, 4, 1, 0], 3: [6, 2, 8, 4]}


def loads_for(columns, extra=()):
    rows = [
        (sid, D0 + dt.timedelta(days=t), float(v), 1, 1, T0)
        for sid, vals in columns.items()
        for t, v in enumerate(vals)
    ]
    return rows + list(extra)


def cos(x, y):
    return sum(a * b for a, b in zip(x, y)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))


def test_adjacent_triples_ordinals_and_scores(spark, scratch):
    table(spark, scratch, "daily_closes", loads_for(COLUMNS), LOAD_SCHEMA)
    got = {r.ordinal: r for r in series.adjacent_triple_modes(spark, scratch).collect()}
    assert sorted(got) == [0, 1, 2]
    assert (got[1].i, got[1].j, got[1].k) == (0, 1, 3)
    expected = {0: (0.670820, 0.672421, 0.723318), 1: (0.661724, 0.987541, 0.942881), 2: (0.329914, 0.617798, 0.569590)}
    for o, (mn, mx, av) in expected.items():
        assert (got[o].cos_min, got[o].cos_max, got[o].cos_avg) == pytest.approx((mn, mx, av), abs=1e-6)
    kept = series.triples_at_least(spark, scratch, tau=0.8).collect()
    assert [r.ordinal for r in kept] == [1]


def test_latest_revision_and_missing_dates(spark, scratch):
    extra = [
        (0, D0, 30.0, 1, 2, T0),  # a correction replaces the first close
        (0, D0, 30.0, 1, 2, T0),  # an identical repeated load
        (1, D0 + dt.timedelta(days=1), float("nan"), 1, 2, T0),
    ]
    cols = dict(COLUMNS)
    cols[2] = [3, 4, 1]  # one date missing
    table(spark, scratch, "daily_closes", loads_for(cols, extra), LOAD_SCHEMA)
    vectors = {r.symbol_id: r for r in C.series_vectors(spark.read.parquet(f"{scratch}/daily_closes.parquet")).collect()}
    assert vectors[0].vec == [30.0, 1.0, 4.0, 2.0]
    assert vectors[1].vec[1] is None and vectors[1].n_null == 1
    assert vectors[2].vec == [3.0, 4.0, 1.0, None]
    assert [vectors[s].pos for s in range(4)] == [0, 1, 2, 3]
    quality = {r.symbol_id: r for r in series.close_series_quality(spark, scratch).collect()}
    assert (quality[0].n_revised, quality[0].n_repeated, quality[0].usable) == (1, 1, True)
    assert (quality[1].n_nan, quality[1].usable) == (1, False)
    assert (quality[2].n_missing, quality[2].usable) == (1, False)


def test_merge_is_order_and_repeat_independent(spark, scratch):
    loads = spark.createDataFrame(
        [(1, D0, 1.0, 5, 1, T0), (1, D0, 2.0, 6, 3, T0), (1, D0, 1.5, 7, 2, T0), (2, D0, None, None, 1, T0)],
        LOAD_SCHEMA,
    )
    first, second = loads.filter("revision >= 2"), loads.filter("revision < 2")
    series.apply_close_loads(spark, f"{scratch}/t", second)
    series.apply_close_loads(spark, f"{scratch}/t", first)
    again = series.apply_close_loads(spark, f"{scratch}/t", loads)
    got = sorted((r.symbol_id, r.close, r.revision) for r in again.collect())
    assert got == [(1, 2.0, 3), (2, None, 1)]


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(11)
    vecs = {p: [rng.uniform(0.5, 1.5) for _ in range(8)] for p in range(30)}
    rows = [(100 + p, p, v, 0, True, math.sqrt(sum(x * x for x in v))) for p, v in vecs.items()]
    vectors = spark.createDataFrame(rows, "symbol_id bigint, pos bigint, vec array<double>, n_null bigint, complete boolean, norm double")
    got = {}
    for r in neighbors.nearest_neighbors(vectors, 30, 5).collect():
        got.setdefault(r.symbol_id, []).append((r.rank, r.neighbor_id))
    for p, v in vecs.items():
        ranked = sorted((q for q in vecs if q != p), key=lambda q: (-cos(v, vecs[q]), q))[:5]
        assert [nb for _, nb in sorted(got[100 + p])] == [100 + q for q in ranked]
    approx = neighbors.approximate_neighbors(vectors, 30, 5).collect()
    hits = sum(1 for r in approx if (r.neighbor_id - 100) in sorted((q for q in vecs if q != r.symbol_id - 100), key=lambda q: (-cos(vecs[r.symbol_id - 100], vecs[q]), q))[:5])
    assert hits / (30 * 5) >= 0.9


def test_approximate_neighbours_keep_their_recall_on_many_series(spark, monkeypatch):
    """Made-up prices that share a market movement; candidates are a small share of all pairs."""
    import numpy as np

    rng, n, days = np.random.default_rng(5), 4000, 60
    groups = rng.normal(0, 0.5, (40, days))[rng.integers(0, 40, n)]
    prices = np.abs(100 + 2 * np.cumsum(rng.normal(0, 1, days)) + np.cumsum(rng.normal(0, 1, (n, days)) + groups, axis=1)) + 1
    prices[3000:3100] = prices[0]  # copies tie
    norms = np.linalg.norm(prices, axis=1)
    rows = [(i, i, prices[i].tolist(), True, float(norms[i])) for i in range(n)]
    vectors = spark.createDataFrame(rows, "symbol_id bigint, pos bigint, vec array<double>, complete boolean, norm double").repartition(8)
    monkeypatch.setattr(neighbors, "MAX_CELL", 500)
    compared, search = spark.sparkContext.accumulator(0), neighbors._search

    def counted(k):
        plain = search(k)

        def run(asking, members):
            compared.add(len(asking) * len(members))
            return plain(asking, members)

        return run

    monkeypatch.setattr(neighbors, "_search", counted)
    found = {(r.symbol_id, r.neighbor_id) for r in neighbors.approximate_neighbors(vectors, n).collect()}
    units = prices / norms[:, None]
    cosines = units @ units.T
    np.fill_diagonal(cosines, -1)
    usual = [i for i in range(1, n) if not 3000 <= i < 3100]
    best = np.argsort(-cosines[usual], axis=1)[:, :5]
    assert np.mean([(i, j) in found for i, row in zip(usual, best.tolist()) for j in row]) >= 0.9
    assert {j for i, j in found if i == 3050} == {0, 3000, 3001, 3002, 3003}
    assert compared.value < 0.6 * n * n


def test_kmeans_groups_series_by_shape(spark, scratch):
    # Made-up prices: three rising series at different levels and three falling ones.
    up = {sid: [level * (1 + 0.1 * t) for t in range(6)] for sid, level in ((0, 1.0), (1, 50.0), (2, 7.0))}
    down = {sid: [level * (1 - 0.1 * t) for t in range(6)] for sid, level in ((3, 2.0), (4, 80.0), (5, 9.0))}
    table(spark, scratch, "daily_closes", loads_for({**up, **down}), LOAD_SCHEMA)
    got = {r.symbol_id: r.cluster for r in series.series_kmeans_clusters(spark, scratch, k=2).collect()}
    assert len(set(got.values())) == 2
    assert got[0] == got[1] == got[2] and got[3] == got[4] == got[5]
