"""Ordered ranks within groups whose size is unbounded.

``row_number().over(Window.partitionBy(g).orderBy(k))`` sorts a whole group in
one task, so a hot group (one server holding a third of all rows) becomes one
straggler. :func:`ordered_rank` computes the same 1-based rank in two bounded
steps:

1. Keys are cut into fixed-width blocks (``key >> block_bits``). Counting rows per
   ``(group, block)`` and running a prefix sum over blocks gives each block's
   offset; that window sees at most ``2**(key_bits - block_bits)`` rows per group.
2. Inside each ``(group, block)`` a ``row_number`` ranks at most
   ``2**block_bits`` distinct keys.

rank = offset of the block + position inside the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    rank_col: str = "rank",
    block_bits: int = 12,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of the row in ascending ``key_col`` order.

    Keys must be integers and distinct within a group (as after a group-by on
    ``group_cols + [key_col]``). Ties, if any, are broken arbitrarily.
    """
    group_cols = list(group_cols)
    blocked = df.withColumn("_blk", F.shiftright(F.col(key_col).cast("long"), block_bits))
    offsets = (
        blocked.groupBy(*group_cols, "_blk")
        .agg(F.count("*").alias("_cnt"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_cnt").over(
                    Window.partitionBy(*group_cols)
                    .orderBy("_blk")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_cnt")
    )
    within = blocked.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*group_cols, "_blk").orderBy(key_col))
    )
    return (
        within.join(offsets, [*group_cols, "_blk"])
        .withColumn(rank_col, (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_blk", "_off", "_pos")
    )
