"""Properties that hold for any input: bounds, invariances, skew and partitioning."""

import math
import random
from collections import Counter
from hypothesis import strategies as st
from simtide.operators import frequency, pairs, sketches

VEC = st.lists(st.floats(min_value=-100, max_value=100, allow_nan=False), min_size=3, max_size=3)


def brute_scores(rows):
    per = {}
    for s, ip in rows:
        per.setdefault(s, {}).setdefault(ip, 0)
        per[s][ip] += 1
    out = {}
    for a in per:
        for b in per:
            if a < b:
                shared = set(per[a]) & set(per[b])
                if shared:
                    out[(a, b)] = (sum(per[a][p] * per[b][p] for p in shared), len(shared))
    return out


def test_skewed_log_scores_match_brute_force_under_any_partitioning(spark):
    rng = random.Random(17)
    # A third of all requests go to server 7, and one proxy address is seen by every server.
    rows = [(7, rng.randrange(50)) for _ in range(900)]
    rows += [(rng.randrange(12), 999) for _ in range(600)]
    rows += [(rng.randrange(12), rng.randrange(80)) for _ in range(1200)]
    want = brute_scores(rows)
    df = spark.createDataFrame(rows, "sid int, ip int")
    for parts in (1, 7, 32):
        counts = frequency.request_counts(df.repartition(parts))
        got = {(r.sid_a, r.sid_b): (r.score, r.n_shared) for r in pairs.pair_scores(counts).collect()}
        assert got == want
        written = {(r.sid_a, r.sid_b): (r.exact, r.bounded) for r in pairs.pair_scores_as_written(counts).collect()}
        assert {k: v[0] for k, v in written.items()} == {k: v[0] for k, v in want.items()}
        assert all(0 <= b <= e for e, b in written.values())


def test_bounded_equals_exact_when_one_key_set_contains_the_other(spark):
    rows = [(0, ip) for ip in range(10) for _ in range(3)] + [(1, ip) for ip in (2, 5, 7)]
    counts = frequency.request_counts(spark.createDataFrame(rows, "sid int, ip int"))
    r = pairs.pair_scores_as_written(counts).first()
    assert r.exact == r.bounded == 9


def test_heavy_clients_are_those_at_the_limit_or_above(spark):
    rng = random.Random(11)
    rows = [(s, 7 if rng.random() < 0.3 else rng.randrange(100)) for s in (1, 2) for _ in range(900)]
    rows += [(3, ip) for ip in range(93) for _ in range(7)] + [(3, 500)] * 49  # 7 of 700 is exactly 1%
    df = spark.createDataFrame(rows, "sid int, ip int").repartition(5)
    got = {(r.sid, r.ip): r.n_est for r in sketches.heavy_clients(frequency.request_counts(df), 0.01).collect()}
    totals = Counter(s for s, _ in rows)
    assert got == {key: n for key, n in Counter(rows).items() if 100 * n >= totals[key[0]]}
