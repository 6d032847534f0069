"""Streaming jobs: per-batch counts, restarts from the checkpoint, exactly-once output."""

import datetime as dt
import os
import time

from simtide.streaming import chat_streams as S
from simtide.streaming import request_streams as R
from simtide.streaming.top_words import run_top_words

CHAT = "msg_id bigint, channel string, sent_at timestamp, arrived_at timestamp, value string"
LINES = "line_id bigint, log_file string, logged_at timestamp, ingested_at timestamp, line string"
T0 = dt.datetime(2026, 3, 9, 0, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def drop_file(spark, folder, name, rows, schema):
    """Add one Parquet file to a stream source folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/tmp-{name}")
    part = [f for f in os.listdir(f"{folder}/tmp-{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/tmp-{name}/{part}", f"{folder}/{name}.parquet")
    time.sleep(0.05)


def counts(df, key):
    return {(r[key], r.word): r.n for r in df.collect()}


def test_batch_counts_reset_and_resume(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    drop_file(spark, src, "a", [
        (1, "#x", at(0), at(0.2), "a b a"),
        (2, "#x", at(0), at(0.4), "b  c"),
        (3, "#x", at(2), at(2.1), "a A"),
        (4, "#x", at(2), at(2.5), ""),
        (4, "#x", at(2), at(2.5), ""),  # a repeated delivery
    ], CHAT)
    got = counts(S.run_batch_word_count(spark, src, out), "batch_start")
    b0, b1 = at(0), at(2)
    assert got == {
        (b0, "a"): 2, (b0, "b"): 2, (b0, "c"): 1, (b0, ""): 1,
        (b1, "a"): 1, (b1, "A"): 1, (b1, ""): 1,
    }
    # New lines arrive, together with another copy of message 1: the restarted
    # job adds the new batch and counts nothing twice.
    drop_file(spark, src, "b", [(5, "#x", at(4), at(4.1), "c c"), (1, "#x", at(0), at(0.2), "a b a")], CHAT)
    again = counts(S.run_batch_word_count(spark, src, out), "batch_start")
    assert again == {**got, (at(4), "c"): 2}


def test_windows_use_event_time_and_late_cutoff(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    drop_file(spark, src, "a", [
        (1, "#x", at(1), at(1.5), "up"),
        (2, "#x", at(1.9), at(700), "up down"),  # arrives after its window closed + 10 minutes
        (3, "#x", None, at(3), "up"),
    ], CHAT)
    every = counts(S.run_window_word_count(spark, src, f"{scratch}/all"), "window_start")
    assert every == {(at(0), "up"): 2, (at(0), "down"): 1}
    cut = counts(S.run_window_word_count(spark, src, f"{scratch}/cut", cutoff_seconds=600), "window_start")
    assert cut == {(at(0), "up"): 1}
    late = spark.read.parquet(f"{scratch}/cut/late").collect()
    assert [(r.msg_id, r.late_us) for r in late] == [(2, 698_000_000)]
    # An arrival after the window's deadline has been seen, so it was emitted as final.
    closed = spark.read.parquet(f"{scratch}/cut/closed").collect()
    assert [(r.window_start, r.word, r.n) for r in closed] == [(at(0), "up", 1)]


def test_running_totals_and_ingest(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    drop_file(spark, src, "a", [(1, None, at(0), at(0.1), "a b"), (2, "#y", at(3), at(3.2), "a")], CHAT)
    drop_file(spark, src, "b", [(2, "#y", at(3), at(3.2), "a"), (3, "#y", at(5), at(5.5), "b")], CHAT)
    totals = {r.word: (r.n, r.last_batch_start) for r in S.run_running_totals(spark, src, f"{scratch}/t").collect()}
    assert totals == {"a": (2, at(2)), "b": (2, at(4))}
    landed = sorted(r.msg_id for r in S.run_ingest(spark, src, f"{scratch}/i").collect())
    assert landed == [1, 2, 3]


def test_streaming_overlap_matches_batch_scores(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    lines = [(i, "f", at(i), at(i), f"{i % 3},{i % 4}") for i in range(24)]
    drop_file(spark, src, "a", lines[:10], LINES)
    drop_file(spark, src, "b", lines[10:] + lines[:2], LINES)
    got = {(r.sid_a, r.sid_b): r.score for r in R.run_overlap(spark, src, f"{scratch}/o", max_files_per_trigger=1).collect()}
    per = {}
    for _, _, _, _, text in lines:
        s, ip = map(int, text.split(","))
        per.setdefault(s, {}).setdefault(ip, 0)
        per[s][ip] += 1
    want = {}
    for a in per:
        for b in per:
            if a < b:
                score = sum(per[a][p] * per[b].get(p, 0) for p in per[a])
                if score:
                    want[(a, b)] = score
    assert got == want


def test_top_words_summary_is_bounded(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    # Made-up messages: one frequent word and a long tail of distinct ones.
    rows = [(i, "#x", at(i), at(i), f"hot w{i} w{i + 1000}") for i in range(300)]
    drop_file(spark, src, "a", rows[:150], CHAT)
    drop_file(spark, src, "b", rows[150:], CHAT)
    got = {r.word: r.n_est for r in run_top_words(spark, src, f"{scratch}/tw", support=0.1, k=20).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 300) <= 900 / 21


def test_streamed_request_rate_equals_batch(spark, scratch):
    from helpers import table
    from simtide.plans import server_similarity as srv

    src = f"{scratch}/src"
    os.makedirs(src)
    lines = [(i, "f", at(60 * (i % 5) + i) if i % 7 else None, at(i), f"{i % 3},{i % 4}") for i in range(40)]
    drop_file(spark, src, "a", lines[:25], LINES)
    drop_file(spark, src, "b", lines[25:] + lines[:3], LINES)  # the last three are repeats
    streamed = R.run_request_rate(spark, src, f"{scratch}/rate")
    root = f"{scratch}/root"
    table(spark, root, "request_lines", lines, LINES)
    batch = srv.server_request_rate(spark, root)
    key = ("minute_start", "sid")
    assert sorted(map(tuple, streamed.orderBy(*key).collect())) == sorted(map(tuple, batch.orderBy(*key).collect()))


def test_request_ingest_resumes_without_losing_or_repeating(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/ingest"
    os.makedirs(src)
    lines = [(i, "f", at(i), at(i), text) for i, text in enumerate(["1,5", "2,x", "", "3,7", "150,1"])]
    drop_file(spark, src, "a", lines[:3], LINES)
    clean, quarantine = R.run_ingest(spark, src, out)
    assert sorted(r.line_id for r in clean.collect()) == [0]
    # More lines arrive, with repeated deliveries of lines already ingested.
    drop_file(spark, src, "b", lines[3:] + lines[:2], LINES)
    clean, quarantine = R.run_ingest(spark, src, out)
    assert sorted((r.line_id, r.sid, r.ip) for r in clean.collect()) == [(0, 1, 5), (3, 3, 7)]
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [
        (1, "bad_ip"), (2, "blank"), (4, "sid_out_of_domain")
    ]


def test_top_words_resume_from_checkpoint(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/tw"
    os.makedirs(src)
    # Made-up messages: "hot" in every message, a long tail of single words.
    rows = [(i, "#x", at(i), at(i), f"hot t{i}") for i in range(200)]
    drop_file(spark, src, "a", rows[:100], CHAT)
    first = {r.word: r.n_est for r in run_top_words(spark, src, out, support=0.2, k=10).collect()}
    drop_file(spark, src, "b", rows[100:] + rows[:5], CHAT)  # with repeated deliveries
    second = {r.word: r.n_est for r in run_top_words(spark, src, out, support=0.2, k=10).collect()}
    assert set(first) == set(second) == {"hot"}
    assert 100 - 200 / 11 <= first["hot"] <= 100
    assert 200 - 400 / 11 <= second["hot"] <= 200


def messages(rng, n):
    """Made-up messages over many hours, a few of them delivered twice and out of order."""
    words = ["abcde", "ABCDE", "AbCdE!", "zz", "", "a\tb", "up"]
    rows = [(i, "#x", at(rng.randrange(40_000)) if i % 9 else None, at(rng.randrange(9_000)), " ".join(rng.choices(words, k=rng.randrange(6)))) for i in range(n)]
    rows += rng.sample(rows, n // 5)
    rng.shuffle(rows)
    return rows


def test_results_do_not_depend_on_micro_batches(spark, scratch):
    import random

    rows = messages(random.Random(1), 200)
    for n in range(4):
        drop_file(spark, scratch, f"part{n}", rows[n::4], CHAT)
    listed = spark.createDataFrame([(1, "Abcde"), (2, "ZZ"), (3, "zz"), (4, ""), (5, "none")], "id bigint, name string")
    jobs = {
        "batches": S.run_batch_word_count,
        "windows": S.run_window_word_count,
        "cut": lambda *a, **b: S.run_window_word_count(*a, cutoff_seconds=600, **b),
        "keyword": lambda *a, **b: S.run_keyword_count(*a, keyword="BC", **b),
        "totals": S.run_running_totals,
        "ingest": S.run_ingest,
        "mentions": lambda *a, **b: S.run_mentions(*a, listed, **b),
    }
    source = f"{scratch}/*.parquet"
    for name, job in jobs.items():
        whole, split = (sorted(map(tuple, job(spark, source, f"{scratch}-{name}-{n}", max_files_per_trigger=n).collect()), key=str) for n in (None, 1))
        assert whole and whole == split, name
    previews = [sorted(map(tuple, S.batch_previews(spark, f"{scratch}-batches-{n}").collect())) for n in (None, 1)]
    assert previews[0] == previews[1] and max(p[1] for p in previews[0]) <= 10

    # Mentions against a plain count.
    names, plain = {"ABCDE": [1], "ZZ": [2, 3]}, {}
    for _, _, sent, _, text in set(rows):
        for word in set(text.upper().split(" ")) & set(names) if sent else ():
            for i in names[word]:
                n, m = plain.get((i, sent.replace(minute=0, second=0)), (0, 0))
                plain[i, sent.replace(minute=0, second=0)] = (n + text.upper().split(" ").count(word), m + 1)
    assert {(i, hour): (n, m) for i, hour, n, m in split} == plain


def test_old_messages_count_once_and_repeats_never(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    drop_file(spark, src, "a", [(1, "#x", at(0), at(90_000), "new")], CHAT)
    S.run_running_totals(spark, src, out)
    # A day-old message that was never read, and a repeat of the first one.
    drop_file(spark, src, "b", [(2, "#x", at(0), at(1), "old"), (1, "#x", at(0), at(90_000), "new")], CHAT)
    assert {r.word: r.n for r in S.run_running_totals(spark, src, out).collect()} == {"new": 1, "old": 1}
    assert not os.path.exists(f"{out}/checkpoint/state")  # nothing is kept as streaming state


def test_folder_report_from_text_files(spark, scratch):
    from simtide.sources import files

    os.makedirs(f"{scratch}/logs/a+b %2F/deep")
    # Made-up requests: servers 1 and 2 share address 5, 60 times each in the first folder.
    with open(f"{scratch}/logs/a+b %2F/one.csv", "w") as file:
        file.write("1,5\n2,5\r\n" * 60 + "\n x\n１,5\r7")
    with open(f"{scratch}/logs/a+b %2F/deep/two.csv", "w") as file:
        file.write("1,5\n2,5,9\n")
    want = [(f"file:{scratch}/logs/a+b %2F", 123, 1, "123, 1"), (f"file:{scratch}/logs/a+b %2F/deep", 2, 0, "2, 0")]
    found = R.run_folder_report(spark, f"{scratch}/logs", f"{scratch}/out", max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == want
    # A new file is added to the counts of its folder.
    with open(f"{scratch}/logs/a+b %2F/deep/three.csv", "w") as file:
        file.write("1,5\n2,5\n" * 59)
    found = R.run_folder_report(spark, f"{scratch}/logs", f"{scratch}/out")
    assert sorted(map(tuple, found.collect()))[1][1:] == (120, 1, "120, 1")
    # Folders written by name come back under that name.
    names = ["", "a/b", "2026-01-01", "007", "a+b=%2F é:"]
    files.write_folders(spark.createDataFrame([(n, "1,2\n3,4") for n in names], "folder string, value string"), f"{scratch}/named")
    back = files.folder_lines(spark.read, f"{scratch}/named").groupBy("folder").count().collect()
    assert {r["folder"]: r["count"] for r in back} == dict.fromkeys(names, 2)
