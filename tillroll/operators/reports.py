"""Popularity, seasonality and calendar reports over purchase lines.

Each report is one grouped aggregate (partial aggregation runs map-side, so
only one row per group and task crosses the shuffle), optionally followed by
a distributed top-k (``orderBy().limit()`` plans as TakeOrderedAndProject)
or a per-group top-k (``row_number() <= k``, which Spark plans with a
partial WindowGroupLimit before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import SEASONS, parse_iso_date
from tillroll.operators.enrich import (
    DATE,
    ITEM,
    first_match_taxonomy,
    with_category,
    with_season,
    with_year_month,
)
from tillroll.operators.joins import checked_broadcast


def item_frequency(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Lines per item (null is one item), most frequent first, ties by item with null first."""
    return (
        p.groupBy(F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("item"))
    )


def top_items(p: DataFrame, n: int = 10, item_col: str = ITEM) -> DataFrame:
    """The ``n`` non-null items with the most lines, ties by item."""
    return (
        p.filter(F.col(item_col).isNotNull())
        .groupBy(F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("item"))
        .limit(n)
    )


def category_popularity(categorised: DataFrame) -> DataFrame:
    """Lines per category, most popular first, ties by category."""
    return (
        categorised.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("category"))
    )


def month_of_year_sales(p: DataFrame, date_col: str = DATE, item_col: str = ITEM) -> DataFrame:
    """Non-null items per month number of the parsed date, years merged; null month first."""
    return (
        p.groupBy(F.month(parse_iso_date(date_col)).alias("month"))
        .agg(F.count(item_col).alias("total_transactions"))
        .orderBy(F.asc_nulls_first("month"))
    )


def monthly_item_sales(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Lines per (year_month label, item); a null item is an item of its own."""
    return (
        with_year_month(p)
        .groupBy("year_month", F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("total_sales"))
    )


def season_item_sales(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Lines per (season, item); a null item is an item of its own."""
    return (
        with_season(p)
        .groupBy("season", F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def item_season_matrix(p: DataFrame, item_col: str = ITEM) -> DataFrame:
    """One row per item, one column of line counts per season, 0 where it didn't sell.

    Columns are fixed however many items there are. Items compare exactly, null being one item, so
    the cells sum to the number of lines.
    """
    counts = [F.count_if(F.col("season") == season).alias(season.lower()) for season in SEASONS]
    return with_season(p).groupBy(F.col(item_col).alias("item")).agg(*counts)


def season_share(p: DataFrame) -> DataFrame:
    """Lines per season and their percentage of all lines, rounded half up to one decimal.

    The window runs over the (at most four) season rows only.
    """
    per_season = with_season(p).groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return per_season.select(
        "season", "n", F.round(F.col("n") * 100.0 / total, 1).alias("pct")
    )


def season_category_sales(p: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Lines per (season, category)."""
    return (
        with_category(with_season(p), taxonomy)
        .groupBy("season", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_sales_trend(p: DataFrame) -> DataFrame:
    """Lines per exported (year, month), in time order with nulls first."""
    return (
        p.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def chronological(p: DataFrame) -> DataFrame:
    """All lines ordered by exported year, then month (nulls first); a range-partitioned sort.

    A hash of the line comes last, so that the lines of one month can be split over several tasks.
    """
    return p.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"), F.xxhash64(*p.columns))


def top_item_heatmap(p: DataFrame, n: int = 10, item_col: str = ITEM) -> DataFrame:
    """Monthly line counts of the ``n`` best-selling items; empty cells give no row.

    The top items are a bounded (``n`` rows) broadcast semi-join filter.
    """
    top = F.broadcast(top_items(p, n, item_col).select("item"))
    counts = monthly_item_sales(p.filter(F.col(item_col).isNotNull()), item_col)
    return counts.join(top, "item", "left_semi").select("item", "year_month", "total_sales")


def season_top_items(p: DataFrame, n: int = 10, item_col: str = ITEM) -> DataFrame:
    """The ``n`` best-selling non-null items of each season, ranked 1..n, ties by item."""
    counts = season_item_sales(p.filter(F.col(item_col).isNotNull()), item_col)
    w = Window.partitionBy("season").orderBy(F.desc("n"), F.asc("item"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("season", "rank", "item", "n")
    )


def uncategorised_items(p: DataFrame, taxonomy: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Non-null items with no taxonomy entry and their line counts, most lines first."""
    listed = checked_broadcast(first_match_taxonomy(taxonomy).select("_tax_item"))
    counts = (
        p.filter(F.col(item_col).isNotNull())
        .groupBy(F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(listed, counts["item"] == listed["_tax_item"], "left_anti").orderBy(
        F.desc("n"), F.asc("item")
    )


def section_sales(p: DataFrame, sections: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Lines of each (section, item) of the shelf plan; 0 for items nobody bought.

    Purchases are aggregated per item first and only plan items are kept
    (a broadcast semi-join on the bounded plan), so the final join is tiny.
    """
    plan = checked_broadcast(
        sections.select("section", F.explode("items").alias("item")).distinct()
    )
    plan_items = checked_broadcast(plan.select(F.col("item").alias("_plan_item")).distinct())
    counts = (
        p.join(plan_items, p[item_col] == plan_items["_plan_item"], "left_semi")
        .groupBy(F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        plan.join(counts, "item", "left")
        .select("section", "item", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def promotion_counts(labelled: DataFrame) -> DataFrame:
    """Lines per promotion label."""
    return labelled.groupBy("promotion").agg(F.count(F.lit(1)).alias("n"))
