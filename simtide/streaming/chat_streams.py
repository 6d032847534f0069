"""Structured Streaming jobs over the chat message stream.

Every job reads chat lines as a file stream, drops repeated deliveries of a message (copies
are identical rows) and resumes from its checkpoint after a stop. The ids that have landed
are a table split by arrival hour, so no state grows with the stream; see
:mod:`simtide.streaming.landed`.

Each micro-batch writes its partial result into parts of its own, replaced if it runs again,
and the final view sums the parts. A 2-second arrival batch that straddles two micro-batches
is therefore still counted exactly once, and the results don't depend on where they are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtide.functions.text import explode_words
from simtide.functions.timebuckets import floor_seconds
from simtide.sources import chat as C
from simtide.streaming.landed import WriteBatch, run_new_rows
from simtide.streaming.runner import epoch_sink, read_epochs


def run_messages(spark: SparkSession, source: str, out: str, write: WriteBatch, max_files_per_trigger: int | None = None) -> None:
    """Stream chat lines through ``write``, each message once."""
    run_new_rows(spark, source, out, "msg_id", "arrived_at", write, max_files_per_trigger)


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    """The counts ``n`` of all micro-batches, added up per key."""
    return parts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


def batch_word_counts(batch: DataFrame) -> DataFrame:
    """Word counts per arrival batch within one micro-batch."""
    words = explode_words(C.with_batch(batch), "value", ("batch_start",))
    return words.groupBy("batch_start", "word").agg(F.count("*").alias("n"))


def run_batch_word_count(
    spark: SparkSession, source: str, out: str, preview_rows: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count words independently within each 2-second arrival batch.

    Returns ``batch_start, word, n``; counts are never carried between batches. After each
    micro-batch :func:`batch_previews` holds the first ``preview_rows`` words of every arrival
    batch so far, in word order.
    """

    def preview(batch: DataFrame, batch_id: int) -> DataFrame:
        # An arrival batch that goes on from an earlier micro-batch gets its preview anew. The
        # range of times is a filter that the scan of the earlier counts can use.
        held = C.with_batch(batch).select("batch_start").distinct()
        first, last = held.agg(F.min("batch_start"), F.max("batch_start")).first()
        counts = batch.sparkSession.read.parquet(f"{out}/counts").filter(F.col("batch_start").between(first, last) & (F.col("epoch") <= batch_id))
        place = F.row_number().over(Window.partitionBy("batch_start").orderBy("word"))
        whole = _summed(counts.join(held, "batch_start", "left_semi"), "batch_start", "word")
        return whole.withColumn("place", place).filter(F.col("place") <= preview_rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        epoch_sink(f"{out}/counts", batch_word_counts)(batch, batch_id)
        epoch_sink(f"{out}/preview", lambda rows: preview(rows, batch_id))(batch, batch_id)

    run_messages(spark, source, out, write, max_files_per_trigger)
    return _summed(read_epochs(spark, f"{out}/counts", "batch_start timestamp, word string, n bigint"), "batch_start", "word")


def batch_previews(spark: SparkSession, out: str) -> DataFrame:
    """The latest preview of every arrival batch that :func:`run_batch_word_count` wrote under ``out``."""
    previews = read_epochs(spark, f"{out}/preview", "batch_start timestamp, word string, n bigint, place int, epoch bigint")
    latest = F.max("epoch").over(Window.partitionBy("batch_start"))
    return previews.withColumn("latest", latest).filter("epoch = latest").select("batch_start", "place", "word", "n")


def window_word_counts(batch: DataFrame, cutoff_seconds: int | None) -> DataFrame:
    windowed = C.with_window(batch.filter(F.col("sent_at").isNotNull()))
    if cutoff_seconds is not None:
        windowed = windowed.filter(C.on_time(C.BATCH_SECONDS, cutoff_seconds))
    words = explode_words(windowed, "value", ("window_start",))
    return words.groupBy("window_start", "word").agg(F.count("*").alias("n"))


def _write_closed_windows(out: str, batch: DataFrame, batch_id: int, cutoff_seconds: int) -> None:
    """Write the windows that can no longer change, once, to ``out/closed/epoch=<id>``.

    Messages arrive in order and a message counts only until its window's deadline (window end
    plus the cutoff), so a window is final as soon as an arrival later than its deadline has been
    seen. This batch closes the windows whose deadline lies between the latest arrival of earlier
    batches and its own, and reads only their counts.
    """
    spark = batch.sparkSession
    batch.agg(F.max(F.unix_micros("arrived_at")).alias("seen_us")).write.mode("overwrite").parquet(f"{out}/progress/epoch={batch_id}")
    seen = F.col("seen_us")
    row = spark.read.parquet(f"{out}/progress").filter(F.col("epoch") <= batch_id).agg(
        F.max(F.when(F.col("epoch") < batch_id, seen)).alias("before"), F.max(seen).alias("now")
    ).first()
    if row["now"] is None:
        return
    grace = F.expr(f"INTERVAL {C.BATCH_SECONDS + cutoff_seconds} SECONDS")
    # The limits are constants, so the scan skips the parts of other hours.
    closing = F.col("window_start") < F.timestamp_micros(F.lit(row["now"])) - grace
    if row["before"] is not None:
        closing = closing & (F.col("window_start") >= F.timestamp_micros(F.lit(row["before"])) - grace)
    counts = spark.read.parquet(f"{out}/counts").filter((F.col("epoch") <= batch_id) & closing)
    _summed(counts, "window_start", "word").write.mode("overwrite").parquet(f"{out}/closed/epoch={batch_id}")


def run_window_word_count(
    spark: SparkSession, source: str, out: str, cutoff_seconds: int | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count words per 2-second event-time window of ``sent_at``.

    With ``cutoff_seconds=None`` every message counts in its window however late
    it arrives; otherwise messages arriving more than ``cutoff_seconds`` after
    their window closed are dropped and written to ``out/late``, and each window
    is emitted to ``out/closed`` in the batch after which it can no longer
    change. Both rules depend only on the row, so a replay gives the same
    counts. Returns the counts of every window seen so far.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        epoch_sink(f"{out}/counts", lambda rows: window_word_counts(rows, cutoff_seconds))(batch, batch_id)
        if cutoff_seconds is not None:
            late = C.late_messages(batch, C.BATCH_SECONDS, cutoff_seconds)
            late.write.mode("overwrite").parquet(f"{out}/late/epoch={batch_id}")
            _write_closed_windows(out, batch, batch_id, cutoff_seconds)

    run_messages(spark, source, out, write, max_files_per_trigger)
    return _summed(read_epochs(spark, f"{out}/counts", "window_start timestamp, word string, n bigint"), "window_start", "word")


def run_keyword_count(
    spark: SparkSession, source: str, out: str, keyword: str = "NASDAQ", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages containing ``keyword`` per 2-second arrival batch (batches with a match only)."""

    def counts(batch: DataFrame) -> DataFrame:
        found = C.with_batch(batch.filter(F.col("value").contains(keyword)))
        return found.groupBy("batch_start").agg(F.count("*").alias("n"))

    run_messages(spark, source, out, epoch_sink(f"{out}/counts", counts), max_files_per_trigger)
    return _summed(read_epochs(spark, f"{out}/counts", "batch_start timestamp, n bigint"), "batch_start")


def run_running_totals(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative word counts, with the last arrival batch that each word was seen in.

    Every micro-batch writes what it adds; the view merges what there is, so it is current after each.
    """
    last = F.max("batch_start").alias("last_batch_start")

    def added(batch: DataFrame) -> DataFrame:
        return batch_word_counts(batch).groupBy("word").agg(F.sum("n").alias("n"), last)

    run_messages(spark, source, out, epoch_sink(f"{out}/totals", added), max_files_per_trigger)
    parts = read_epochs(spark, f"{out}/totals", "word string, n bigint, last_batch_start timestamp")
    return parts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"), F.max("last_batch_start").alias("last_batch_start"))


def run_ingest(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every message exactly once in a Parquet table at ``out/messages``."""

    def chosen(batch: DataFrame) -> DataFrame:
        return batch.select(*C.CHAT_COLUMNS)

    run_messages(spark, source, out, epoch_sink(f"{out}/messages", chosen), max_files_per_trigger)
    schema = "msg_id bigint, channel string, sent_at timestamp, arrived_at timestamp, value string"
    return read_epochs(spark, f"{out}/messages", schema).select(*C.CHAT_COLUMNS)


def ascii_upper(text: Column) -> Column:
    """``text`` with ``a`` to ``z`` in upper case and everything else as it is."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def mentions(batch: DataFrame, listed: DataFrame) -> DataFrame:
    """Words of one micro-batch that are on a list: ``id, hour_start, n_mentions, n_messages``.

    ``listed`` is ``id, name``; ASCII letters compare without case. Words that aren't listed are
    dropped before anything is grouped.
    """
    names = listed.filter("name <> ''").select("id", ascii_upper(F.col("name")).alias("word")).distinct()
    timed = batch.filter(F.col("sent_at").isNotNull()).withColumn("hour_start", floor_seconds("sent_at", 3600))
    words = explode_words(timed, "value", ("msg_id", "hour_start")).select("msg_id", "hour_start", ascii_upper(F.col("word")).alias("word"))
    per_message = words.join(names, "word").groupBy("id", "hour_start", "msg_id").agg(F.count("*").alias("n"))
    return per_message.groupBy("id", "hour_start").agg(F.sum("n").alias("n_mentions"), F.count("*").alias("n_messages"))


def run_mentions(spark: SparkSession, source: str, out: str, listed: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count per hour how often messages mention the names of a static list, while they stream in.

    Returns ``id, hour_start, n_mentions, n_messages``. Messages count in the hour they were sent,
    however late they arrive; a message lies in one micro-batch, so the parts can be added up.
    """

    run_messages(spark, source, out, epoch_sink(f"{out}/mentions", lambda batch: mentions(batch, listed)), max_files_per_trigger)
    parts = read_epochs(spark, f"{out}/mentions", "id bigint, hour_start timestamp, n_mentions bigint, n_messages bigint")
    return parts.groupBy("id", "hour_start").agg(*(F.sum(n).cast("bigint").alias(n) for n in ("n_mentions", "n_messages")))
