"""Chat jobs: tokens and word counts in batch, and the streaming word counts.

Batch jobs read the ``chat_lines`` table under ``root``. Streaming jobs read the
same table as a file stream and keep their checkpoint and outputs in a fresh
folder under the shared work folder; each returns its final result.
Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtide.functions.text import explode_words
from simtide.session import job_dir, read_table, table_path
from simtide.sources import chat as C
from simtide.streaming import chat_streams as S
from simtide.streaming.top_words import run_top_words

TOP_WORDS = 10
# Buckets of the first top-k step: each keeps at most k words per bucket and batch.
TOP_BUCKETS = 64

CHAT_WORDS_CTE = """
WITH msgs AS (SELECT DISTINCT ON (msg_id) * FROM chat_lines),
pieces AS (
    SELECT msg_id, sent_at, arrived_at, value,
           unnest(string_split(value, ' ')) AS word,
           generate_subscripts(string_split(value, ' '), 1) - 1 AS pos
    FROM msgs
)
"""

CHAT_TOKENS_SQL = CHAT_WORDS_CTE + "SELECT msg_id, pos::INTEGER AS pos, word FROM pieces"

CHAT_WORD_COUNT_SQL = CHAT_WORDS_CTE + "SELECT word, count(*) AS n FROM pieces GROUP BY word"

STREAM_BATCH_WORD_COUNT_SQL = CHAT_WORDS_CTE + """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 2000000) * 2) AS batch_start, word, count(*) AS n
FROM pieces GROUP BY 1, 2
"""

STREAM_BATCH_TOP_WORDS_SQL = CHAT_WORDS_CTE + """
, counts AS (
    SELECT to_timestamp(floor(epoch_us(arrived_at) / 2000000) * 2) AS batch_start, word, count(*) AS n
    FROM pieces GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS rank
    FROM counts
)
SELECT batch_start, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 10
"""

WINDOW_WORD_COUNT_SQL = CHAT_WORDS_CTE + """
SELECT to_timestamp(floor(epoch_us(sent_at) / 2000000) * 2) AS window_start, word, count(*) AS n
FROM pieces WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

WINDOW_WORD_COUNT_LATE_CUTOFF_SQL = CHAT_WORDS_CTE + """
SELECT to_timestamp(floor(epoch_us(sent_at) / 2000000) * 2) AS window_start, word, count(*) AS n
FROM pieces
WHERE sent_at IS NOT NULL
  AND epoch_us(arrived_at) <= floor(epoch_us(sent_at) / 2000000) * 2000000 + 602000000
GROUP BY 1, 2
"""

LATE_MESSAGE_REPORT_SQL = """
WITH msgs AS (SELECT DISTINCT ON (msg_id) * FROM chat_lines WHERE sent_at IS NOT NULL),
w AS (SELECT *, floor(epoch_us(sent_at) / 2000000)::BIGINT * 2000000 AS ws_us FROM msgs)
SELECT msg_id, channel, sent_at, arrived_at, make_timestamp(ws_us) AS window_start,
       epoch_us(arrived_at) - (ws_us + 2000000) AS late_us
FROM w WHERE epoch_us(arrived_at) > ws_us + 602000000
"""

STREAM_KEYWORD_COUNT_SQL = """
WITH msgs AS (SELECT DISTINCT ON (msg_id) * FROM chat_lines)
SELECT to_timestamp(floor(epoch_us(arrived_at) / 2000000) * 2) AS batch_start, count(*) AS n
FROM msgs WHERE contains(value, 'NASDAQ') GROUP BY 1
"""

RUNNING_WORD_TOTALS_SQL = CHAT_WORDS_CTE + """
SELECT word, count(*) AS n, max(to_timestamp(floor(epoch_us(arrived_at) / 2000000) * 2)) AS last_batch_start
FROM pieces GROUP BY word
"""

CHAT_STREAM_INGEST_SQL = """
SELECT DISTINCT ON (msg_id) msg_id, channel, sent_at, arrived_at, value FROM chat_lines
"""

TICKER_MENTIONS_SQL = CHAT_WORDS_CTE + """
, found AS (
    SELECT symbol_id, msg_id, to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AS hour_start, count(*) AS n
    FROM pieces JOIN (SELECT DISTINCT symbol_id, ticker FROM symbols) ON word <> ''
     AND translate(word, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       = translate(ticker, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT symbol_id, hour_start, sum(n)::BIGINT AS n_mentions, count(*) AS n_messages FROM found GROUP BY ALL
"""


def _chat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_lines")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return C.distinct_messages(_chat(spark, root).select(*C.CHAT_COLUMNS))


def chat_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence of every message: ``msg_id, pos, word``."""
    return explode_words(_messages(spark, root), "value", ("msg_id",))


def chat_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all messages (partial counts per task, then merged)."""
    words = explode_words(_messages(spark, root), "value")
    return words.groupBy("word").agg(F.count("*").cast("bigint").alias("n"))


def stream_batch_top_words(spark: SparkSession, root: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words of each 2-second arrival batch.

    Ties go to the smaller word in code-point order. The top ``k`` is taken in two
    bounded steps: within hash buckets of words, then over the survivors.
    """
    words = explode_words(C.with_batch(_messages(spark, root)), "value", ("batch_start",))
    counts = words.groupBy("batch_start", "word").agg(F.count("*").cast("bigint").alias("n"))
    # Strings compare as UTF-8 bytes, which orders them by code point.
    order = [F.col("n").desc(), F.col("word").asc()]
    ranked = counts.withColumn("_b", F.pmod(F.xxhash64("word"), F.lit(TOP_BUCKETS)))
    first = ranked.withColumn(
        "_r", F.row_number().over(Window.partitionBy("batch_start", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("batch_start").orderBy(*order)))
        .filter(F.col("rank") <= k)
        .select("batch_start", F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages dropped by the windowed count for arriving over 10 minutes after their window.

    Written to a table under the shared work folder and returned from there.
    """
    out = job_dir(spark, "late_message_report")
    C.late_messages(_messages(spark, root)).write.parquet(f"{out}/late")
    return spark.read.parquet(f"{out}/late")


def stream_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job: word counts within each 2-second arrival batch."""
    return S.run_batch_word_count(spark, table_path(root, "chat_lines"), job_dir(spark, "stream_batch_word_count"))


def window_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Streaming word counts per 2-second event-time window, late messages included."""
    return S.run_window_word_count(spark, table_path(root, "chat_lines"), job_dir(spark, "window_word_count"))


def window_word_count_late_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Streaming word counts per window, dropping messages over 10 minutes late."""
    return S.run_window_word_count(
        spark,
        table_path(root, "chat_lines"),
        job_dir(spark, "window_word_count_late_cutoff"),
        cutoff_seconds=C.LATE_CUTOFF_SECONDS,
    )


def stream_keyword_count(spark: SparkSession, root: str) -> DataFrame:
    """Streaming count of messages containing NASDAQ per 2-second arrival batch."""
    return S.run_keyword_count(spark, table_path(root, "chat_lines"), job_dir(spark, "stream_keyword_count"))


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming cumulative word totals with the last batch each word was seen in."""
    return S.run_running_totals(spark, table_path(root, "chat_lines"), job_dir(spark, "running_word_totals"))


def chat_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the chat stream in a table, exactly once per message."""
    return S.run_ingest(spark, table_path(root, "chat_lines"), job_dir(spark, "chat_stream_ingest"))


def ticker_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, how often each listed ticker is mentioned in the market chat, counted while messages stream in."""
    listed = read_table(spark, root, "symbols").select(F.col("symbol_id").alias("id"), F.col("ticker").alias("name"))
    found = S.run_mentions(spark, table_path(root, "chat_lines"), job_dir(spark, "ticker_mentions"), listed)
    return found.withColumnRenamed("id", "symbol_id")


def approx_top_words(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Frequent words of the whole chat stream from a bounded Misra-Gries summary."""
    return run_top_words(spark, table_path(root, "chat_lines"), job_dir(spark, "approx_top_words"), support)
