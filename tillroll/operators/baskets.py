"""Baskets: the distinct items of a visit or a member, and member histories.

A member's lines become sets of items where they are read, and the shuffle
carries those sets instead of every line, so a very large group (a shared house
card) costs each task the distinct items it holds, not its lines.  Visits are
small: their lines are brought together once, and the basket is built there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import DATE, ITEM, with_parsed_date

VISIT_KEYS = ("member_number", DATE)
MEMBER_KEYS = ("member_number",)


def baskets(
    lines: DataFrame,
    by: Sequence[str] = VISIT_KEYS,
    item_col: str = ITEM,
    out_col: str = "items",
) -> DataFrame:
    """One row per distinct group key (nulls are values of their own) with its sorted item set.

    Null items are left out, so a group whose items are all null gets an
    empty basket.  Items compare exactly and sort by code point.
    """
    return lines.groupBy(*by).agg(F.sort_array(F.collect_set(item_col)).alias(out_col))


def basket_size_counts(
    lines: DataFrame, by: Sequence[str] = VISIT_KEYS, item_col: str = ITEM
) -> DataFrame:
    """Number of baskets per basket size (distinct non-null items; all-null baskets are size 0).

    Sizes come from the distinct (group, item) table, so no item array is
    built and a very large group adds one row per distinct item only.
    """
    keys = list(by)
    sizes = (
        lines.select(*keys, item_col)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(item_col).cast("int").alias("basket_size"))
    )
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_visits"))


def by_visit(p: DataFrame) -> DataFrame:
    """Lines with their date parsed, those of a visit in one partition.

    A visit has few lines that repeat an item, so its basket is built where they meet, with no second shuffle.
    """
    return with_parsed_date(p).repartition(*VISIT_KEYS)


def visit_baskets(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Distinct items per (member_number, parsed purchase date)."""
    return baskets(by_visit(p), VISIT_KEYS, item_col)


def member_baskets(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Distinct items per member over the whole history."""
    return baskets(p, MEMBER_KEYS, item_col)


def member_item_counts(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Lines of each non-null item per member: a member's whole history without one long array."""
    lines = p.filter(F.col(item_col).isNotNull())
    return lines.groupBy("member_number", F.col(item_col).alias("item")).agg(F.count("*").alias("n"))


def member_history(p: DataFrame, item_col: str = ITEM, by: Sequence[str] = MEMBER_KEYS) -> DataFrame:
    """Every non-null item line of each member, repeats kept, sorted by code point.

    Lines are first counted per (member, item) with a map-side combine; the
    array is expanded from those counts only when the row is assembled.
    """
    keys = list(by)
    counts = (
        p.groupBy(*keys, item_col)
        .agg(F.count(item_col).alias("_n"))
        .filter(F.col(item_col).isNotNull() | (F.col("_n") == 0))
    )
    runs = F.when(
        F.col(item_col).isNotNull(), F.array_repeat(F.col(item_col), F.col("_n").cast("int"))
    ).otherwise(F.array().cast("array<string>"))
    grouped = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item_col), runs.alias("_run")))).alias("_runs")
    )
    return grouped.select(*keys, F.flatten(F.col("_runs._run")).alias("items"))
