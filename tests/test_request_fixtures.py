"""Request-log parsing and pair scores on small hand-built logs."""

import datetime as dt
from collections import Counter

from helpers import table
from simtide.operators import frequency, pairs
from simtide.plans import server_similarity as srv
from simtide.sources import request_logs as rl

SCHEMA = "line_id bigint, log_file string, logged_at timestamp, ingested_at timestamp, line string"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def lines_table(spark, root, texts, copies=()):
    rows = [(i, "logs/a.csv", T0, T0, t) for i, t in enumerate(texts)]
    rows += [rows[i] for i in copies]
    table(spark, root, "request_lines", rows, SCHEMA)


def expand(counts):
    """One line per request from {sid: {ip: count}}."""
    return [f"{sid},{ip}" for sid, per in counts.items() for ip, n in per.items() for _ in range(n)]


# Server -> {client address: requests}. Pair (0, 1) shares only address 9, which
# the early-stopping merge never reaches.
LOG = {
    0: {1: 1, 3: 1, 9: 60},
    1: {2: 1, 4: 1, 9: 60},
    2: {9: 50},
    3: {9: 51},
    4: {7: 2},
}


def test_malformed_fields_become_null(spark, scratch):
    texts = ["0,1", "0,10.0.0.1", "x,2", "1,3232235777", "2", "3,4,5", "4, 5", "100,1", "", "+5,-1", "７,1"]
    lines_table(spark, scratch, texts)
    got = {r.line_id: (r.sid, r.ip) for r in srv.request_parse(spark, scratch).collect()}
    assert got == {
        0: (0, 1), 1: (0, None), 2: (None, 2), 3: (1, None), 4: (2, None), 5: (3, 4),
        6: (4, None), 7: (100, 1), 9: (5, -1), 10: (None, 1),
    }


def test_outcomes_in_order_and_copies_count_once(spark, scratch):
    texts = ["", "x,1", "100,1", "5,", "5,7", "5,-1"]
    lines_table(spark, scratch, texts, copies=(4, 4, 1))
    summary = {r.outcome: r.n_lines for r in srv.request_validation_summary(spark, scratch).collect()}
    assert summary == {"blank": 1, "bad_sid": 1, "sid_out_of_domain": 1, "bad_ip": 1, "valid": 2}
    reasons = {r.line_id: r.reason for r in srv.request_log_quarantine(spark, scratch).collect()}
    assert reasons == {0: "blank", 1: "bad_sid", 2: "sid_out_of_domain", 3: "bad_ip"}


def test_pair_scores_exact_and_as_written(spark, scratch):
    lines_table(spark, scratch, expand(LOG), copies=(0, 5))
    got = {(r.sid_a, r.sid_b): (r.exact, r.bounded) for r in srv.server_pair_scores_as_written(spark, scratch).collect()}
    assert got[(0, 1)] == (3600, 0)
    assert got[(0, 2)] == (3000, 3000) and got[(1, 2)] == (3000, 3000)
    assert got[(0, 3)] == (3060, 3060) and got[(1, 3)] == (3060, 3060)
    assert got[(2, 3)] == (2550, 2550)
    assert not any(4 in k for k in got)
    exact = srv.server_overlap_report(spark, scratch, num_keys=5).first()
    bounded = srv.server_overlap_report_as_written(spark, scratch, num_keys=5).first()
    assert (exact.report, bounded.report) == ("227, 3", "227, 2")
    # A larger domain adds only empty servers, which score 0.
    assert srv.server_overlap_report(spark, scratch, num_keys=6).first().report == "227, 3"


def test_all_pairs_grid_and_flags(spark, scratch):
    lines_table(spark, scratch, expand(LOG))
    rows = srv.server_pairs_all(spark, scratch, num_keys=6).collect()
    assert len(rows) == 15
    flags = {(r.sid_a, r.sid_b): (r.score, r.is_similar) for r in rows}
    assert flags[(0, 2)] == (3000, 0) and flags[(0, 3)] == (3060, 1) and flags[(4, 5)] == (0, 0)


def test_groups_link_through_similar_pairs(spark, scratch):
    lines_table(spark, scratch, expand(LOG))
    groups = {r.sid: (r.group_id, r.group_size) for r in srv.similar_server_groups(spark, scratch).collect()}
    assert groups == {0: (0, 3), 1: (0, 3), 3: (0, 3), 2: (2, 1), 4: (4, 1)}


def test_frequency_maps_and_lookup(spark):
    valid = spark.createDataFrame([(1, 5), (1, 5), (1, -1), (2, 9)], "sid int, ip int")
    counts = frequency.request_counts(valid)
    maps = {r.sid: r.ip_counts for r in frequency.frequency_maps(counts).collect()}
    assert maps == {1: {-1: 1, 5: 2}, 2: {9: 1}}
    stats = {r.sid: tuple(r) for r in frequency.map_lookup_stats(frequency.frequency_maps(counts)).collect()}
    assert stats[1] == (1, 2, 3, -1, 5, 1) and stats[2] == (2, 1, 1, 9, 9, None)
    ips = {r.sid: r.ips for r in frequency.sorted_addresses(counts).collect()}
    assert ips == {1: [-1, 5, 5], 2: [9]}


def test_bounded_never_exceeds_exact(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.randrange(6), rng.randrange(40)) for _ in range(600)]
    counts = frequency.request_counts(spark.createDataFrame(rows, "sid int, ip int"))
    got = pairs.pair_scores_as_written(counts, block_bits=2).collect()
    assert got and all(0 <= r.bounded <= r.exact for r in got)
    # Only the smallest addresses of both servers count, as many as the longer vector has.
    per = {}
    for s, ip in rows:
        per.setdefault(s, Counter())[ip] += 1
    for r in got:
        a, b = per[r.sid_a], per[r.sid_b]
        reached = sorted(a.keys() | b.keys())[: max(len(a), len(b))]
        assert r.bounded == sum(a[ip] * b[ip] for ip in reached)


def test_fields_with_line_ends_are_no_integers(spark):
    lines = spark.createDataFrame([("3,4",), ("3,4\r",), ("3\n,4",)], "line string")
    assert [(r.sid, r.ip) for r in rl.with_fields(lines).collect()] == [(3, 4), (3, None), (None, 4)]


def test_input_rows_ignore_blank_lines_and_copies(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (2, ""), (3, "0,1")], "line_id bigint, line string")
    assert rl.input_row_count(lines).first().n_rows == 2


def test_large_logs_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rl, "TASK_LINES", 10)
    lines = spark.range(200).selectExpr("id % 100 AS line_id", "concat(id % 5, ',', id % 100) AS line")
    parsed = rl.parsed_requests(lines)
    assert parsed.rdd.getNumPartitions() == 20
    assert parsed.count() == 100


def test_tasks_of_large_logs_are_not_merged_again(spark, monkeypatch):
    """Also where the session has more shuffle partitions than the log needs, which adaptive execution merges."""
    monkeypatch.setattr(rl, "TASK_LINES", 10)
    lines = spark.range(60).selectExpr("id % 30 AS line_id", "concat(id % 5, ',', id % 30) AS line")
    parsed = rl.parsed_requests(lines)
    assert parsed.rdd.getNumPartitions() == 6
    assert parsed.count() == 30
