"""A quick test for keys that may be among given ones, to drop most other rows before a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BITS = 27  # 16 MB: the filter never gets larger, it only lets more through


def maybe_among(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A condition that holds for every value in `keys`, and for one other value in 70 (more beyond eight million keys).

    Each key sets two bits of a table with sixteen bits for each key. The table is a single value that Spark works
    out first and hands to all tasks. `keys` should be a saved table, since it is read twice.
    """
    bits = min(MOST_BITS, max(6, (16 * keys.count()).bit_length()))

    def places(value: Column) -> list[Column]:
        first = F.xxhash64(value)
        return [F.shiftrightunsigned(first, 64 - bits), first.bitwiseAND((1 << bits) - 1)]

    word = F.col("place").bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), word)
    used = keys.select(F.explode(F.array(*places(F.col(key)))).alias("place"))
    used = used.groupBy(F.shiftright("place", 6).alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = keys.sparkSession.range(1 << (bits - 6)).join(used, "id", "left")
    table = every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("table"))
    table = table.select("table.bits").scalar()

    def test(value: Column) -> Column:
        first, second = (
            F.getbit(F.get(table, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
            for place in places(value)
        )
        return first & second

    return test
