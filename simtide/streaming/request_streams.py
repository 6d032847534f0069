"""Structured Streaming jobs over request log lines.

* :func:`run_ingest` lands new lines in a clean typed table and a quarantine
  table, each line once, resuming from its checkpoint.
* :func:`run_overlap` keeps the request counts in a table and publishes the
  server-pair overlap scores after every micro-batch.
* :func:`run_request_rate` counts requests per server and minute of event time.
* :func:`run_folder_report` reads text files instead of a table and reports per folder.

Repeated deliveries are identical rows, recognised by their ``line_id`` among those that
landed in the same hour; see :mod:`simtide.streaming.landed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.functions.timebuckets import floor_seconds
from simtide.operators import frequency, pairs
from simtide.sources import files, versioned
from simtide.sources import request_logs as rl
from simtide.streaming.landed import WriteBatch, run_new_rows
from simtide.streaming.runner import epoch_sink, read_epochs, run_available

INGEST_COLUMNS = ("line_id", "log_file", "logged_at", "ingested_at", "sid", "ip")
QUARANTINE_COLUMNS = ("line_id", "log_file", "line", "reason")


def run_lines(spark: SparkSession, source: str, out: str, write: WriteBatch, max_files_per_trigger: int | None = None) -> None:
    """Stream request lines through ``write``, each ``line_id`` once."""
    run_new_rows(spark, source, out, "line_id", "ingested_at", write, max_files_per_trigger)


def run_ingest(
    spark: SparkSession, source: str, out: str, num_keys: int = rl.DEFAULT_NUM_KEYS, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split arriving lines into ``out/clean`` and ``out/quarantine``; return both tables.

    Every micro-batch is parsed once (persisted for its two writes) and each
    output lands in its ``epoch=<batch_id>`` folder with overwrite, so a replayed
    batch replaces its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = rl.with_fields(batch).withColumn("outcome", rl.outcome(num_keys)).persist()
        try:
            parsed.filter(F.col("outcome") == "valid").select(*INGEST_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{out}/clean/epoch={batch_id}")
            parsed.filter(F.col("outcome") != "valid").select(
                "line_id", "log_file", "line", F.col("outcome").alias("reason")
            ).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={batch_id}")
        finally:
            parsed.unpersist()

    run_lines(spark, source, out, write, max_files_per_trigger)
    clean = read_epochs(
        spark, f"{out}/clean",
        "line_id bigint, log_file string, logged_at timestamp, ingested_at timestamp, sid int, ip int",
    ).select(*INGEST_COLUMNS)
    quarantine = read_epochs(
        spark, f"{out}/quarantine", "line_id bigint, log_file string, line string, reason string"
    ).select(*QUARANTINE_COLUMNS)
    return clean, quarantine


def run_overlap(
    spark: SparkSession,
    source: str,
    out: str,
    num_keys: int = rl.DEFAULT_NUM_KEYS,
    threshold: int = 3000,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep pair overlap scores current while request lines stream in.

    Each micro-batch adds its counts per server and address to a stored table, joins them
    with it to find how the scores change, and writes a new snapshot of the scores;
    snapshots hold one row per pair, bounded by the server domain. Returns the
    latest snapshot: ``sid_a, sid_b, score, is_similar``.
    """
    snapshots, counts = f"{out}/scores", f"{out}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = rl.with_fields(batch).filter(rl.is_valid(num_keys))
        frequency.request_counts(valid).write.mode("overwrite").parquet(f"{counts}/epoch={batch_id}")
        stored = session.read.parquet(counts)
        scores = pairs.score_changes(stored.filter(F.col("epoch") == batch_id), stored.filter(F.col("epoch") < batch_id))
        # The snapshot preceding this batch; a replayed batch rebuilds from the same one.
        prior = versioned.latest_version(session, snapshots, below=batch_id)
        if prior is not None:
            scores = session.read.parquet(f"{snapshots}/version={prior}").unionByName(scores)
        scores = scores.groupBy("sid_a", "sid_b").agg(F.sum("score").cast("bigint").alias("score"))
        scores.write.mode("overwrite").parquet(f"{snapshots}/version={batch_id}")

    run_lines(spark, source, out, publish, max_files_per_trigger)
    latest = versioned.read_latest(spark, snapshots)
    if latest is None:
        latest = spark.createDataFrame([], "sid_a int, sid_b int, score bigint")
    return latest.select("sid_a", "sid_b", "score", (F.col("score") > threshold).cast("int").alias("is_similar"))


def run_request_rate(
    spark: SparkSession, source: str, out: str, num_keys: int = rl.DEFAULT_NUM_KEYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests and distinct clients per server per minute of event time, from a stream.

    Each micro-batch writes its per-(minute, server, client) counts as an epoch;
    the final view merges them, so lines arriving hours late still land in the
    minute they were logged and the result equals the batch job's.
    """

    def counts(batch: DataFrame) -> DataFrame:
        valid = rl.with_fields(batch).filter(rl.is_valid(num_keys) & F.col("logged_at").isNotNull())
        timed = valid.withColumn("minute_start", floor_seconds("logged_at", 60))
        return timed.groupBy("minute_start", "sid", "ip").agg(F.count("*").alias("n"))

    run_lines(spark, source, out, epoch_sink(f"{out}/counts", counts), max_files_per_trigger)
    parts = read_epochs(spark, f"{out}/counts", "minute_start timestamp, sid int, ip int, n bigint")
    per_client = parts.groupBy("minute_start", "sid", "ip").agg(F.sum("n").alias("n"))
    return per_client.groupBy("minute_start", "sid").agg(
        F.sum("n").cast("bigint").alias("n"), F.count("*").cast("bigint").alias("n_clients")
    )


def folder_counts(lines: DataFrame, num_keys: int = rl.DEFAULT_NUM_KEYS) -> DataFrame:
    """Requests per folder, server and address (``folder, sid, ip, n``) of text lines (``folder, value``).

    Empty lines are no rows. Rows that are no valid request are counted together, without server.
    """
    parsed = rl.with_fields(lines.filter("value <> ''"), "value")
    valid = rl.is_valid(num_keys)
    return parsed.groupBy("folder", *(F.when(valid, F.col(c)).alias(c) for c in ("sid", "ip"))).agg(F.count("*").cast("bigint").alias("n"))


def run_folder_report(
    spark: SparkSession,
    path: str,
    out: str,
    num_keys: int = rl.DEFAULT_NUM_KEYS,
    threshold: int = pairs.DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The similarity report of every folder of request logs below ``path``, read as a stream of text lines.

    Equal lines are separate requests; every file is read once, and new files are added by the
    next run. Returns ``folder, n_rows, n_similar, report``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def counts(batch: DataFrame) -> DataFrame:
        return folder_counts(batch, num_keys)

    run_available(files.folder_lines(reader, path).writeStream.foreachBatch(epoch_sink(f"{out}/counts", counts)), f"{out}/checkpoint")
    parts = read_epochs(spark, f"{out}/counts", "folder string, sid int, ip int, n bigint")
    return pairs.folder_report(parts.groupBy("folder", "sid", "ip").agg(F.sum("n").alias("n")), threshold)
