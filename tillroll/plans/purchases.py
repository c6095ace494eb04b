"""Jobs over purchase lines: audits, labels and reports.

Every job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import categories, cleaning, enrich, layout, reports, trends
from tillroll.operators.enrich import ITEM
from tillroll.sources.tables import PURCHASE_COLUMNS, purchases_in, shelf_sections_in, taxonomy_in


def purchase_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with the date parsed and the month replaced by the parsed date's month."""
    return enrich.with_date_month(purchases_in(spark, tables))


def year_month_label(spark: SparkSession, tables: str) -> DataFrame:
    """Lines tagged with the unpadded year-month label of their parsed date."""
    return enrich.with_year_month(purchases_in(spark, tables))


def season_label(spark: SparkSession, tables: str) -> DataFrame:
    """Lines tagged with the season of their parsed date."""
    return enrich.with_season(purchases_in(spark, tables))


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with year, month, day and weekday recomputed from the parsed date."""
    return enrich.with_calendar(purchases_in(spark, tables))


def promotion_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with recomputed calendar columns and one calendar promotion each."""
    return enrich.with_promotion(enrich.with_calendar(purchases_in(spark, tables)))


def promotion_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per calendar promotion."""
    labelled = enrich.with_promotion(
        enrich.with_calendar(purchases_in(spark, tables).select("purchase_date"))
    )
    return reports.promotion_counts(labelled)


def purchase_null_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Lines holding a null in any column once the date text is parsed."""
    parsed = enrich.with_parsed_date(purchases_in(spark, tables))
    return enrich.rows_with_nulls(parsed, PURCHASE_COLUMNS)


def categorised_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with its first-match taxonomy category ('Other' by default)."""
    p = purchases_in(spark, tables)
    return enrich.with_category(p, taxonomy_in(spark, tables)).select(*PURCHASE_COLUMNS, "category")


def category_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per category, most popular first."""
    p = purchases_in(spark, tables).select(ITEM)
    return reports.category_popularity(enrich.with_category(p, taxonomy_in(spark, tables)))


def season_category_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (season, category)."""
    p = purchases_in(spark, tables).select("purchase_date", ITEM)
    return reports.season_category_sales(p, taxonomy_in(spark, tables))


def uncategorised_items(spark: SparkSession, tables: str) -> DataFrame:
    """Items with no taxonomy entry, with their line counts."""
    return reports.uncategorised_items(purchases_in(spark, tables), taxonomy_in(spark, tables))


def category_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """A category for every item, learned from other items' taxonomy entries."""
    lines = purchases_in(spark, tables).select("member_number", "purchase_date", ITEM)
    return categories.suggest_categories(enrich.with_parsed_date(lines), taxonomy_in(spark, tables))


def chronological_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """All lines in order of exported year and month."""
    return reports.chronological(purchases_in(spark, tables))


def item_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per item, most frequent first."""
    return reports.item_frequency(purchases_in(spark, tables))


def top_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten items with the most lines."""
    return reports.top_items(purchases_in(spark, tables), 10)


def month_of_year_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with an item per month number of the parsed date."""
    return reports.month_of_year_sales(purchases_in(spark, tables))


def monthly_item_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (year-month label, item)."""
    return reports.monthly_item_sales(purchases_in(spark, tables))


def season_item_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (season, item)."""
    return reports.season_item_sales(purchases_in(spark, tables))


def item_season_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts of every item in each season."""
    return reports.item_season_matrix(purchases_in(spark, tables))


def season_share(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and percentage of all lines per season."""
    return reports.season_share(purchases_in(spark, tables).select("purchase_date"))


def season_top_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-selling items of each season."""
    return reports.season_top_items(purchases_in(spark, tables), 10)


def top_item_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly line counts of the ten best-selling items."""
    return reports.top_item_heatmap(purchases_in(spark, tables), 10)


def monthly_sales_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per exported (year, month) in time order."""
    return reports.monthly_sales_trend(purchases_in(spark, tables).select("year", "month"))


def section_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The shelf plan flattened to (section, item)."""
    return layout.section_plan(shelf_sections_in(spark, tables))


def section_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each planned (section, item)."""
    return reports.section_sales(purchases_in(spark, tables), shelf_sections_in(spark, tables))


def clean_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Lines fit for basket analysis: one spelling per product, real dates, right calendar columns."""
    return cleaning.clean_purchases(purchases_in(spark, tables))


def unusable_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """The lines that `clean_purchases` leaves out, unchanged, each with its reason."""
    return cleaning.unusable_purchases(purchases_in(spark, tables))


def item_sales_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """The month in which each item's share of sales changed most abruptly."""
    return trends.item_sales_shifts(enrich.with_parsed_date(purchases_in(spark, tables).select("purchase_date", ITEM)))


def member_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each month's new members who buy in each later month."""
    lines = purchases_in(spark, tables).select("member_number", "purchase_date")
    return trends.member_retention(enrich.with_parsed_date(lines))
