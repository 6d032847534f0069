"""Time buckets measured from the epoch in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000
_US_PER_DAY = 86_400 * _US_PER_SECOND


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch, as a TIMESTAMP."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(seconds * _US_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(_US_PER_DAY)
    return F.date_from_unix_date(((micros - F.pmod(micros, step)) / step).cast("int"))
