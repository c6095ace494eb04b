"""Join building blocks: size-checked broadcasts and a balanced all-pairs grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it is proven to hold at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows.  Beyond the bound the
    join falls back to a shuffle join, which adaptive execution may still
    turn into a broadcast once it has measured the side at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def grid_blocks(n_rows: int, block_rows: int) -> int:
    """Number of blocks so that one block holds about ``block_rows`` rows."""
    return max(1, math.ceil(n_rows / block_rows))


def grid_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_blocks: int,
    right_blocks: int,
) -> tuple[DataFrame, DataFrame]:
    """Tag both sides with a (left block, right block) cell key.

    Each left row gets a block by hashing ``key`` and is copied to every
    right block; each right row likewise.  An equi-join on the two block
    columns then meets every left row with every right row exactly once,
    spread evenly over ``left_blocks * right_blocks`` tasks, with each row
    shuffled only as many times as there are blocks on the other side.
    """
    lb = F.pmod(F.xxhash64(F.col(key)), F.lit(left_blocks)).cast("int")
    rb = F.pmod(F.xxhash64(F.col(key)), F.lit(right_blocks)).cast("int")
    left_tagged = left.withColumn("_bl", lb).withColumn(
        "_br", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1)))
    )
    right_tagged = right.withColumn("_br", rb).withColumn(
        "_bl", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1)))
    )
    return left_tagged, right_tagged
