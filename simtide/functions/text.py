"""Text helpers: words split at single spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by exactly one space character (U+0020); other white space
# does not separate them, and empty pieces are words too.
WORD_SEPARATOR = " "


def words(text: Column | str) -> Column:
    """All space-separated pieces of ``text``, empty pieces included (``'a  b '`` -> a, '', b, '')."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, WORD_SEPARATOR, -1)


def explode_words(df: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based INT) and ``word``."""
    return df.select(*keep, F.posexplode(words(text_col)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )
