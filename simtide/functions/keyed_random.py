"""Repeatable uniform values keyed by row content.

``rand(seed)`` depends on partitioning, so a rerun on a different cluster gives
different values. Here a value is derived from a key text instead: the first 8
hex digits of ``md5(text)`` read as an unsigned 32-bit integer and divided by
2^32, which lies in ``[0, 1)`` and is the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def md5_uniform(text: Column) -> Column:
    """Uniform ``[0, 1)`` value from the first 32 bits of ``md5(text)``."""
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / _TWO_32


def keyed_uniform(seed: int, name: str, *keys: Column) -> Column:
    """``md5_uniform('<seed>:<name>:<key1>:<key2>...')``."""
    return md5_uniform(F.concat_ws(":", F.lit(str(seed)), F.lit(name), *[k.cast("string") for k in keys]))


def with_keyed_uniforms(df, key_cols, names=("Q_2", "Q_3"), seed: int = 42):
    """Add (or replace) one repeatable uniform column per name, keyed by ``key_cols``.

    Value of column ``name`` in a row: ``md5_uniform('<seed>:<name>:<key1>:...')``,
    so the same row gets the same values under any partitioning or rerun.
    """
    keys = [F.col(c) for c in key_cols]
    return df.withColumns({name: keyed_uniform(seed, name, *keys) for name in names})
