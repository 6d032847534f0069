"""Raw text and CSV files: the reader and writer functions on small made-up files."""

import os

import pytest
from pyspark.sql import functions as F

from simtide.functions.keyed_random import with_keyed_uniforms
from simtide.sources import closes, files


def write(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_lines_and_keyword(spark, scratch):
    path = f"{scratch}/ms.txt"
    write(path, ["NASDAQ,AAA,1.5", "NYSE,BBB,2.0", "nasdaq,CCC,3.0", "", "NASDAQ,NASDAQ,4.0"])
    lines = files.text_lines(spark, path)
    assert lines.count() == 5
    assert lines.filter(F.col("value").contains("NASDAQ")).count() == 2


def test_typed_csv_turns_unfit_fields_into_null(spark, scratch):
    path = f"{scratch}/stream.txt"
    write(path, ["0,1", "0,10.0.0.1", "x,2", "1,3232235777", "2", "3,4,5", "4, 5", "", "100,1"])
    rows = [tuple(r) for r in files.typed_csv(spark, path).collect()]
    assert rows == [(0, 1), (0, None), (None, 2), (1, None), (2, None), (3, 4), (4, None), (100, 1)]


def test_head_export_with_unnamed_index(spark, scratch):
    path = f"{scratch}/quotes.txt"
    write(path, ["name,price", "AAA,1.5", "BBB,", "CCC,3.5"])
    df = files.inferred_csv(spark, path)
    head = files.head_rows(df, 2, files.in_file_order(df))
    files.write_indexed_csv(head.coalesce(1), f"{scratch}/head")
    part = [f for f in os.listdir(f"{scratch}/head") if f.endswith(".csv")][0]
    with open(f"{scratch}/head/{part}") as fh:
        assert fh.read().splitlines() == [",name,price", "0,AAA,1.5", "1,BBB,"]


def test_columns_to_vectors_and_keyed_uniforms(spark):
    wide = spark.createDataFrame(
        [(2, 4.0, 1.0), (0, 3.0, 1.0), (1, 1.0, 2.0), (3, 2.0, 6.0)], "pos int, c0 double, c1 double"
    )
    vecs = {r.name: (r.id, r.vec) for r in closes.columns_to_vectors(wide, ["c0", "c1"], "pos").collect()}
    assert vecs == {"c0": (0, [3.0, 1.0, 4.0, 2.0]), "c1": (1, [1.0, 2.0, 1.0, 6.0])}
    a = with_keyed_uniforms(wide, ["pos"]).orderBy("pos").collect()
    b = with_keyed_uniforms(wide.repartition(3), ["pos"]).orderBy("pos").collect()
    assert a == b and all(0 <= r.Q_2 < 1 and 0 <= r.Q_3 < 1 for r in a)
    assert a[0].Q_2 == pytest.approx(int("0x" + __import__("hashlib").md5(b"42:Q_2:0").hexdigest()[:8], 16) / 2**32)


@pytest.mark.parametrize("partitions", [1, 7])
def test_part_files_are_one_numbered_file(spark, scratch, partitions):
    import csv
    import glob

    rows = [(n * 7 % 1000, f'a "{n}", b' if n % 3 else None, "" if n % 2 else " x ", n / 3) for n in range(1000)]
    table = spark.createDataFrame(rows, "`key.1` int, text string, row_idx string, price double").repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = files.numbered_rows(table, ["`key.1`"], f"{scratch}/rows", "n")
        files.write_whole_csv(numbered, f"{scratch}/csv", ["n"], index_col="n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{scratch}/csv/part-*"))
    assert len(parts) > 1
    found = list(csv.reader(line for part in parts for line in open(part, newline="")))
    assert found[0] == ["", "key.1", "text", "row_idx", "price"]
    assert [(int(n), int(k), t or None, r, float(p)) for n, k, t, r, p in found[1:]] == [(n, *row) for n, row in enumerate(sorted(rows, key=lambda row: row[0]))]
