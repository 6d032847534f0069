"""Web archives (WARC 1.0): write pages as records and read them back by verified chains.

Records are written with Spark's text writer: every record ends in a line feed,
so files of records need no separate container code, work on any Hadoop file
system and can be split between tasks when they are read.

A reader that starts in the middle of an archive can only look for the magic
``WARC/1.0`` line, which payloads may hold too. So tasks emit, for each magic
found, where its record would end, and pointer jumping from the start of each file
keeps the records that the chain really reaches:

1. each block of a file resolves its own candidates to the first offset outside it;
2. these exits are joined with themselves (doubling the distance each time), which
   takes about ``log2(blocks of the longest file)`` joins of slim rows;
3. each block marks the records reached from its one true entry.

A damaged record ends its file's chain; what follows it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtide.session import ensure_checkpoint_dir, job_dir, read_table

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as upper-case base32: four characters for each five hex digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _page_id(urn: Column) -> Column:
    return F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).cast("long")


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` to the folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id becomes a response and the others revisits that refer to
    it. Rows that repeat this id and payload are responses too. A null payload is
    empty; a null id or URL is left out of the record. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    # Ids and digests only, as a table: Spark then knows its size when it picks the join below.
    slim = rows.filter(F.col("bytes") >= min_revisit_bytes).select("id", "digest")
    first = slim.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1 AND first IS NOT NULL")
    revisits = f"{job_dir(spark, 'warc')}/revisits"
    slim.join(first, "digest").filter("id IS NULL OR id <> first").select("id", "digest", "first").distinct().write.parquet(revisits)
    known = spark.read.parquet(revisits).select(F.col("id").alias("r_id"), F.col("digest").alias("r_digest"), "first")
    rows = rows.join(known, F.col("id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left")

    safe_url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"),
    )
    is_revisit = F.col("first").isNotNull()
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("html"))
    head = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        F.coalesce(_header("WARC-Record-ID", _urn(F.col("id"))), F.lit("")),
        F.coalesce(_header("WARC-Refers-To", _urn(F.col("first"))), F.lit("")),
        F.lit(f"WARC-Date: {date}\r\n"),
        F.coalesce(_header("WARC-Target-URI", safe_url), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")), F.lit("\r\n"),
    )
    record = F.concat(head, F.col("http"), F.col("body"), F.lit(END[:-1]))  # the writer adds the last line feed
    rows.withColumn("http", http).withColumn("body", body).select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at every magic line: ``file, block, k, value`` in file order.

    ``k`` orders the pieces of a block (the part of a file that one task reads).
    """
    return (
        spark.read.option("lineSep", MAGIC).text(path)
        .select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("k"), F.col("value"),
        )
    )


def _field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _jump(starts: np.ndarray, nexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each candidate's successor among ``starts``, or ``len(starts)`` if it is outside."""
    at = np.searchsorted(starts, nexts)
    inside = (at < len(starts)) & (starts[np.minimum(at, len(starts) - 1)] == nexts)
    return np.where(inside, at, len(starts)), inside


def block_exits(rows: pd.DataFrame) -> pd.DataFrame:
    """Follow every candidate of one block to the first offset that is no candidate of it."""
    rows = rows.sort_values("start")
    starts, nexts = rows["start"].to_numpy(), rows["next"].to_numpy()
    to, _ = _jump(starts, nexts)
    exits, to = np.append(nexts, -1), np.append(to, len(starts))
    while (to[:-1] < len(starts)).any():  # successors lie further on, so this ends
        exits = np.where(to < len(starts), exits[to], exits)
        to = to[to]
    return pd.DataFrame({"file": rows["file"], "start": starts, "exit": exits[:-1]})


def block_chain(rows: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one block that its entry reaches."""
    rows = rows.sort_values("start")
    starts = rows["start"].to_numpy()
    to, _ = _jump(starts, rows["next"].to_numpy())
    reached = np.append(rows["entry"].to_numpy(), False)
    to = np.append(to, len(starts))
    while True:
        more = reached.copy()
        more[to[reached]] = True
        more[-1] = False
        if (more == reached).all():
            return rows.loc[reached[:-1], ["file", "block", "start", "next"]]
        reached, to = more, to[to]


def verified_records(candidates: DataFrame) -> DataFrame:
    """Keep the candidates ``file, block, start, next`` that the chain from offset 0 of their file reaches."""
    spark = candidates.sparkSession
    ensure_checkpoint_dir(spark)
    exits = candidates.groupBy("file", "block").applyInPandas(block_exits, "file string, start long, exit long").checkpoint()
    reached = exits.filter("start = 0").select("file", "start")
    step, known = exits, 0
    while True:
        found = step.join(reached, ["file", "start"]).select("file", F.col("exit").alias("start"))
        reached = reached.unionByName(found.join(exits, ["file", "start"], "left_semi")).distinct().checkpoint()
        now = reached.count()
        if now == known:
            break
        known = now
        onward = step.select("file", F.col("start").alias("exit"), F.col("exit").alias("further"))
        step = step.join(onward, ["file", "exit"]).select("file", "start", F.col("further").alias("exit")).checkpoint()
    entries = reached.withColumn("is_entry", F.lit(True))
    marked = candidates.join(entries, ["file", "start"], "left").select(
        "file", "block", "start", "next", F.coalesce("is_entry", F.lit(False)).alias("entry")
    )
    return marked.groupBy("file", "block").applyInPandas(block_chain, "file string, block long, start long, next long")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every verified record of the archives under ``path``.

    Returns ``file, start, record_type, record_id, refers_to, target_uri, payload_bytes,
    payload_digest``. The digest and length of a response are those of the bytes read;
    a revisit has them from its headers, as its payload is stored elsewhere. An empty
    archive gives no rows.
    """
    ensure_checkpoint_dir(spark)
    pieces = _pieces(spark, path)
    head = F.substring_index("value", END, 1)
    length = _field(head, "Content-Length").cast("long")
    head_bytes = F.octet_length(head) + len(END)
    body = F.expr(f"substring(CAST(value AS BINARY), CAST(octet_length(head) AS INT) + {len(END) + 1}, CAST(length AS INT))")
    http = F.substring_index(F.col("body").cast("string"), END, 1)
    payload = F.expr(f"substring(body, octet_length(http) + {len(END) + 1})")
    described = (
        pieces.withColumn("head", head).withColumn("length", length).withColumn("head_bytes", head_bytes)
        .withColumn("body", body).withColumn("http", http)
        .select(
            "file", "block", "k", "length", "head_bytes", (F.octet_length("value") + len(MAGIC)).alias("piece_bytes"),
            F.coalesce(F.octet_length("body") == F.col("length"), F.lit(False)).alias("whole"),
            F.lower(_field(F.col("head"), "WARC-Type")).alias("record_type"),
            _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
            _field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
            _field(F.col("head"), "WARC-Target-URI").alias("target_uri"),
            F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("told_digest"),
            _field(F.col("http"), "Content-Length").cast("long").alias("told_bytes"),
            F.octet_length(payload).cast("long").alias("own_bytes"), base32_sha1(payload).alias("own_digest"),
        )
        .checkpoint()
    )
    # The first piece of a file is what comes before its first magic line: nothing, in a sound archive.
    blocks = described.groupBy("file", "block").agg(F.sum("piece_bytes").alias("bytes"))
    base = F.sum("bytes").over(Window.partitionBy("file").orderBy("block")) - F.col("bytes")
    upto = F.sum("piece_bytes").over(Window.partitionBy("file", "block").orderBy("k")) - F.col("piece_bytes")
    placed = (
        described.join(blocks.select("file", "block", base.alias("base")), ["file", "block"])
        .withColumn("start", F.col("base") + upto - len(MAGIC))
        .withColumn("next", F.col("start") + len(MAGIC) + F.col("head_bytes") + F.col("length") + len(END))
    )
    candidates = placed.filter("start >= 0 AND next > start").select("file", "block", "start", "next")
    records = verified_records(candidates).select("file", "start").checkpoint()
    found = placed.join(records, ["file", "start"])
    split = _split_payloads(pieces, placed, records)
    found = found.join(split, ["file", "start"], "left")
    is_revisit = F.col("record_type") == "revisit"
    return found.select(
        "file", "start", "record_type", "record_id", "refers_to", "target_uri",
        F.when(is_revisit, F.col("told_bytes")).otherwise(F.coalesce("split_bytes", "own_bytes")).alias("payload_bytes"),
        F.when(is_revisit, F.col("told_digest")).otherwise(F.coalesce("split_digest", "own_digest")).alias("payload_digest"),
    )


def _split_payloads(pieces: DataFrame, placed: DataFrame, records: DataFrame) -> DataFrame:
    """Payload length and digest of the records that a magic inside their payload cut into pieces.

    Only these records' pieces are read again and gathered, one record at a time.
    """
    broken = placed.join(records, ["file", "start"]).filter(~F.col("whole")).select("file", "start", "next")
    # Stored first, as it is mostly small or empty: Spark then need not move the payloads for the next join.
    path = f"{job_dir(pieces.sparkSession, 'warc')}/parts"
    (
        placed.select("file", "block", "k", F.col("start").alias("at"))
        .join(broken.withColumnRenamed("file", "of"), (F.col("file") == F.col("of")) & F.col("at").between(F.col("start"), F.col("next") - 1))
        .select("file", "block", "k", "start", "next", "at")
        .write.parquet(path)
    )
    parts = pieces.sparkSession.read.parquet(path)
    gathered = (
        pieces.join(parts, ["file", "block", "k"])
        .groupBy("file", "start", "next")
        .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .withColumn("value", F.array_join("parts.value", MAGIC))
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import base64
        import hashlib

        for rows in batches:
            out = []
            for raw in rows["value"]:
                raw = bytes(raw)
                head, _, rest = raw.partition(END.encode())
                size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                payload = rest[:size].partition(END.encode())[2]
                out.append((len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()))
            yield rows[["file", "start"]].assign(split_bytes=[x[0] for x in out], split_digest=[x[1] for x in out])

    return gathered.select("file", "start", F.col("value").cast("binary").alias("value")).mapInPandas(
        measure, "file string, start long, split_bytes long, split_digest string"
    )


def page_archive_digests(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back: one row per page with payload size and digest."""
    path = f"{job_dir(spark, 'warc')}/archive"
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).select(
        _page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_id(F.col("refers_to")).alias("refers_to"),
    )
