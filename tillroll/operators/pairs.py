"""Co-purchase pair counts within groups (members or visits), weighted by repeats.

For a group with ``c(i)`` lines of item ``i``, the unordered pair ``a < b``
gains ``c(a) * c(b)`` and the pair ``(a, a)`` gains ``c(a) * (c(a) - 1) / 2``:
exactly the number of 2-combinations of the group's lines.  The formula runs
on per-(group, item) counts, so the work is quadratic only in a group's
distinct items, never in its lines.

A group with many distinct items (a shared house card) would put all its
pairs into one task; such groups are split by a salt on the left item and
the right side is replicated per salt, so each task handles at most about
``target_items`` left items of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import ITEM

TARGET_ITEMS_PER_TASK = 256


def group_item_counts(lines: DataFrame, by: Sequence[str], item_col: str = ITEM) -> DataFrame:
    """Lines per (group, non-null item)."""
    return (
        lines.filter(F.col(item_col).isNotNull())
        .groupBy(*by, F.col(item_col).alias("_item"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def pair_counts(
    lines: DataFrame,
    by: Sequence[str],
    item_col: str = ITEM,
    target_items: int = TARGET_ITEMS_PER_TASK,
) -> DataFrame:
    """``item_pair`` ('a,b' with a <= b) and ``n`` over all groups; only pairs with n > 0."""
    keys = list(by)
    counts = group_item_counts(lines, keys, item_col)
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    sized = counts.withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(size / F.lit(target_items))).cast("int")
    )
    left = sized.select(
        *[F.col(k).alias(f"_l_{k}") for k in keys],
        F.pmod(F.xxhash64("_item"), F.col("_salts")).cast("int").alias("_salt_l"),
        F.col("_item").alias("item_a"),
        F.col("_c").alias("c_a"),
    )
    right = sized.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt_r"),
        F.col("_item").alias("item_b"),
        F.col("_c").alias("c_b"),
    )
    cond = [left[f"_l_{k}"].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    cond += [left["_salt_l"] == right["_salt_r"], left["item_a"] <= right["item_b"]]
    # Both sides grow with the data, so the join stays a (salted) shuffle
    # join rather than a broadcast chosen from a size estimate.
    joined = left.join(right.hint("merge"), cond, "inner")
    # Integer arithmetic throughout: counts stay exact beyond 2**53.
    weight = F.when(
        F.col("item_a") == F.col("item_b"), F.expr("(c_a * (c_a - 1)) div 2")
    ).otherwise(F.col("c_a") * F.col("c_b"))
    totals = joined.groupBy("item_a", "item_b").agg(F.sum(weight).alias("n"))
    return totals.filter(F.col("n") > 0).select(
        F.concat_ws(",", "item_a", "item_b").alias("item_pair"), "n"
    )


def top_pairs(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the highest count, ties by label."""
    return pairs.orderBy(F.desc("n"), F.asc("item_pair")).limit(n)
