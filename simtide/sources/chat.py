"""Chat messages delivered as text lines.

A row is ``msg_id, channel, sent_at, arrived_at, value``; a message delivered
twice is two identical rows. The *arrival batch* of a message is ``arrived_at``
floored to 2 seconds from the epoch, and its *window* is ``sent_at`` floored
the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtide.functions.timebuckets import floor_seconds
from simtide.sources.request_logs import distinct_by

BATCH_SECONDS = 2
LATE_CUTOFF_SECONDS = 600
CHAT_COLUMNS = ("msg_id", "channel", "sent_at", "arrived_at", "value")


def distinct_messages(chat: DataFrame) -> DataFrame:
    """One row per ``msg_id`` (copies are identical rows)."""
    return distinct_by(chat, ["msg_id"])


def with_batch(chat: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    return chat.withColumn("batch_start", floor_seconds("arrived_at", seconds))


def with_window(chat: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``window_start`` from ``sent_at``; NULL when ``sent_at`` is NULL."""
    return chat.withColumn("window_start", floor_seconds("sent_at", seconds))


def on_time(seconds: int = BATCH_SECONDS, cutoff_seconds: int = LATE_CUTOFF_SECONDS):
    """Arrived no later than ``cutoff_seconds`` after its window closed."""
    deadline = F.timestamp_micros(
        F.unix_micros("window_start") + F.lit((seconds + cutoff_seconds) * 1_000_000)
    )
    return F.col("arrived_at") <= deadline


def late_messages(
    chat: DataFrame, seconds: int = BATCH_SECONDS, cutoff_seconds: int = LATE_CUTOFF_SECONDS
) -> DataFrame:
    """Messages arriving more than ``cutoff_seconds`` after their window closed.

    ``late_us`` is how many microseconds ``arrived_at`` exceeds the window's end.
    """
    windowed = with_window(chat.filter(F.col("sent_at").isNotNull()), seconds)
    window_end_us = F.unix_micros("window_start") + F.lit(seconds * 1_000_000)
    return (
        windowed.filter(~on_time(seconds, cutoff_seconds))
        .select(
            "msg_id", "channel", "sent_at", "arrived_at", "window_start",
            (F.unix_micros("arrived_at") - window_end_us).cast("bigint").alias("late_us"),
        )
    )
