"""Quote-feed parsing against a plain Python reading of the same rules."""

import os
import random


from helpers import table
from simtide.plans import feeds
from simtide.sources import feeds as fd

SCHEMA = "file_name string, line_no bigint, line string"
HEADER = "exchange,ticker,trade_date,price,volume,comment"


def split_fields(line):
    """Commas split outside double quotes; quotes toggle and are dropped."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def test_split_matches_toggle_rule(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choice('ab,," ') for _ in range(rng.randrange(0, 14))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.v for r in df.select(fd.field_values("line").alias("v")).collect()]
    assert got == [split_fields(s) for s in lines]


def test_split_takes_thousands_of_quoted_fields(spark):
    line = ",".join(['"a,b"'] * 10_000)
    fields = spark.createDataFrame([(line,)], "line string").select(fd.field_values("line").alias("v")).first().v
    assert fields == ["a,b"] * 10_000


def test_typed_rows_and_quarantine(spark, scratch):
    rows = [
        ("q.txt", 1, HEADER),
        ("q.txt", 2, "NASDAQ,ABCDE,2025-06-24,312.23,1922,opening auction"),
        ("q.txt", 3, 'LSE,X,2025-08-20,"1,204.50",7719,"a, b"'),
        ("q.txt", 4, "NYSE,Y,2025-02-30,1e3,5,"),
        ("q.txt", 5, ""),
        ("q.txt", 6, "TSE,Z,2025-01-02, 12.5,7,x"),
        ("q.txt", 7, "TSE,Z,2025-01-02,12.5,,x"),
        ("q.txt", 8, "TSE,Z,2025-01-02,12.5,7"),
        ("q.txt", 8, "TSE,Z,2025-01-02,12.5,7"),
        ("q.txt", 9, "NYSE\tW,2025-01-02,1,2,NASDAQ extra,more"),  # the tab does not split
    ]
    table(spark, scratch, "feed_lines", rows, SCHEMA)
    typed = {r.line_no: r for r in feeds.feed_csv_load(spark, scratch).collect()}
    assert sorted(typed) == [2, 3, 4, 6, 7, 8, 9]
    assert (typed[2].price, typed[2].volume, str(typed[2].trade_date)) == (312.23, 1922, "2025-06-24")
    assert typed[3].price is None and typed[3].comment == "a, b"
    assert typed[4].trade_date is None and typed[4].price == 1000.0 and typed[4].comment is None
    assert typed[6].price is None and typed[7].volume is None and typed[8].comment is None
    reasons = {r.line_no: r.reason for r in feeds.feed_quarantine(spark, scratch).collect()}
    assert reasons == {3: "bad_price", 4: "bad_date", 6: "bad_price", 7: "bad_volume", 8: "field_count", 9: "bad_date"}
    profile = feeds.feed_file_profile(spark, scratch).first()
    assert tuple(profile)[1:] == (9, 1, 7, 1, 2, 9)
    assert feeds.feed_keyword_line_count(spark, scratch).first().n == 2


def test_head_export_writes_one_folder_per_file(spark, scratch):
    rows = [("f1", 1, HEADER)] + [("f1", i, f"NYSE,T{i},2025-01-02,1.0,{i},") for i in range(2, 9)]
    rows += [("f1", 9, "A,B,C,D,E,F,G"), ("f2", 1, HEADER), ("f2", 2, "LSE,Q")]
    table(spark, scratch, "feed_lines", rows, SCHEMA)
    head, rejected = feeds.head_rows(spark.read.parquet(f"{scratch}/feed_lines.parquet"), n=3)
    got = sorted((r.file_name, r.row_idx, r.ticker, r.volume) for r in head.collect())
    assert got == [("f1", 0, "T2", "2"), ("f1", 1, "T3", "3"), ("f1", 2, "T4", "4"), ("f2", 0, "Q", None)]
    assert [(r.file_name, r.line_no) for r in rejected.collect()] == [("f1", 9)]
    feeds.write_head_export(head, f"{scratch}/export")
    folders = sorted(d for d in os.listdir(f"{scratch}/export") if d.startswith("file_name="))
    assert folders == ["file_name=f1", "file_name=f2"]
    part = [f for f in os.listdir(f"{scratch}/export/file_name=f1") if f.endswith(".csv")][0]
    with open(f"{scratch}/export/file_name=f1/{part}") as fh:
        assert fh.readline().rstrip("\n") == ",exchange,ticker,trade_date,price,volume,comment"
