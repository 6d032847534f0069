"""All-pairs enumeration as a block-partitioned equi-join.

Pairing every row of one table with every (later) row of another is a theta
join. Instead of a cartesian product or a broadcast nested loop, rows are cut
into blocks by their dense position: left rows are copied to each right block
they can pair with and right rows to each left block, then the copies meet in an
ordinary equi-join on ``(left block, right block)``. Every task pairs at most
``block_left * block_right`` rows, the data each task holds is bounded by two
blocks, and the number of tasks grows with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest block edge: a task pairs at most this many rows with as many others.
MAX_BLOCK = 2048
# How many blocks a group of :func:`met_blocks` holds at most while others pass by.
GROUP_BLOCKS = 32


def _parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def block_size(n: int, tasks: int, max_block: int = MAX_BLOCK) -> int:
    """Block edge for ``n`` positions so that about ``tasks`` block pairs exist."""
    n = max(n, 1)
    blocks = max(math.ceil(math.sqrt(2 * tasks)), math.ceil(n / max_block), 1)
    return max(1, math.ceil(n / blocks))


def ordered_blocks(
    left: DataFrame,
    right: DataFrame,
    lpos: str,
    rpos: str,
    n: int,
    min_gap: int = 1,
    max_block: int = MAX_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Left and right rows tagged with the block pairs ``(_lb, _rb)`` they take part in.

    Joining (or co-grouping) the two on ``(_lb, _rb)`` meets every pair with
    ``rpos >= lpos + min_gap`` in exactly one block pair (plus pairs to filter).
    """
    size = block_size(n, 2 * _parallelism(left), max_block)
    last = max(math.ceil(n / size) - 1, 0)
    first_right = F.floor((F.col(lpos) + min_gap) / size).cast("int")
    left_blocks = left.withColumn("_lb", F.floor(F.col(lpos) / size).cast("int")).withColumn(
        "_rb",
        F.explode(F.when(first_right <= last, F.sequence(first_right, F.lit(last)))),
    )
    right_blocks = right.withColumn("_rb", F.floor(F.col(rpos) / size).cast("int")).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.col("_rb")))
    )
    return left_blocks, right_blocks


def ordered_pairs(
    left: DataFrame,
    right: DataFrame,
    lpos: str,
    rpos: str,
    n: int,
    min_gap: int = 1,
    max_block: int = MAX_BLOCK,
) -> DataFrame:
    """Every ``(left, right)`` row pair with ``right.rpos >= left.lpos + min_gap``.

    Positions are dense integers in ``0..n-1``.
    """
    left_blocks, right_blocks = ordered_blocks(left, right, lpos, rpos, n, min_gap, max_block)
    return (
        left_blocks.join(right_blocks, ["_lb", "_rb"])
        .filter(F.col(rpos) >= F.col(lpos) + min_gap)
        .drop("_lb", "_rb")
    )


def all_blocks(
    left: DataFrame,
    right: DataFrame,
    lpos: str,
    rpos: str,
    n_left: int,
    n_right: int,
    max_block: int = MAX_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Left and right rows tagged with every block pair ``(_lb, _rb)`` they belong to.

    The smaller side is cut into as few blocks as ``max_block`` allows, since each
    of its blocks multiplies the copies of the larger side.
    """
    tasks = 2 * _parallelism(left)
    right_blocks_n = max(1, math.ceil(n_right / max_block))
    left_blocks_n = max(math.ceil(tasks / right_blocks_n), math.ceil(n_left / max_block), 1)
    lsize = max(1, math.ceil(max(n_left, 1) / left_blocks_n))
    rsize = max(1, math.ceil(max(n_right, 1) / right_blocks_n))
    l_last = max(math.ceil(n_left / lsize) - 1, 0)
    r_last = max(math.ceil(n_right / rsize) - 1, 0)
    lb = left.withColumn("_lb", F.floor(F.col(lpos) / lsize).cast("int")).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(r_last)))
    )
    rb = right.withColumn("_rb", F.floor(F.col(rpos) / rsize).cast("int")).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.lit(l_last)))
    )
    return lb, rb


def met_blocks(dealt: DataFrame, block: Column, count: int, *others: DataFrame) -> DataFrame:
    """Every row of ``dealt`` beside every row of each of ``others``, where rows are whole blocks of a table.

    The ``count`` rows of ``dealt`` go to groups by their number ``block``, and each group gets a
    copy of all others. There are only as many groups as the cluster needs, or as keep them
    small. The joins are sorted ones, as a broadcast would gather the copies on the driver.
    """
    groups = max(1, min(count, max(4 * _parallelism(dealt), math.ceil(count / GROUP_BLOCKS))))
    dealt = dealt.withColumn("_group", F.pmod(block, F.lit(groups)).cast("int")).repartition(groups, "_group")
    met = None
    for other in others:
        copies = other.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(groups, "_group").hint("merge")
        met = copies if met is None else met.join(copies, "_group")
    return met.join(dealt.hint("merge"), "_group").drop("_group")


def all_pairs(
    left: DataFrame,
    right: DataFrame,
    lpos: str,
    rpos: str,
    n_left: int,
    n_right: int,
    max_block: int = MAX_BLOCK,
) -> DataFrame:
    """Every ``(left, right)`` row pair; positions are dense in ``0..n_left-1`` / ``0..n_right-1``."""
    lb, rb = all_blocks(left, right, lpos, rpos, n_left, n_right, max_block)
    return lb.join(rb, ["_lb", "_rb"]).drop("_lb", "_rb")
