"""Row-level enrichment and audits of purchase lines.

Every function here is a narrow transformation (no shuffle) except
``with_category``, which joins a reduced, size-checked taxonomy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    DEFAULT_PROMOTION,
    PROMOTION_RULES,
    parse_iso_date,
    promotion_label,
    season_of_month,
    year_month_label,
)
from tillroll.operators.joins import checked_broadcast

DATE = "purchase_date"
ITEM = "item_description"
DEFAULT_CATEGORY = "Other"


def with_parsed_date(df: DataFrame, col: str = DATE) -> DataFrame:
    """Replace the ``yyyy-MM-dd`` date text in ``col`` by a date (null if it does not parse)."""
    return df.withColumn(col, parse_iso_date(col))


def parsed_date(col: str = DATE):
    """The parsed date of ``col`` as an expression, leaving the text column as it is."""
    return parse_iso_date(col)


def with_date_month(df: DataFrame, col: str = DATE) -> DataFrame:
    """Parse the date and replace the exported month by the month of that date."""
    return with_parsed_date(df, col).withColumn("month", F.month(col))


def with_year_month(df: DataFrame, col: str = DATE, pad: bool = False) -> DataFrame:
    """Add ``year_month`` from the parsed date (``''`` when the date is null)."""
    return df.withColumn("year_month", year_month_label(parse_iso_date(col), pad=pad))


def with_season(df: DataFrame, col: str = DATE) -> DataFrame:
    """Add ``season`` from the month of the parsed date; null dates are Autumn."""
    return df.withColumn("season", season_of_month(F.month(parse_iso_date(col))))


def with_calendar(df: DataFrame, col: str = DATE, parse: bool = True) -> DataFrame:
    """Recompute ``year``, ``month``, ``day`` and ``day_of_week`` (1 = Sunday) from the date.

    The exported values are overwritten; all four are null for a null date.
    With ``parse=False`` the column is taken to be a date already.
    """
    if parse:
        df = with_parsed_date(df, col)
    d = F.col(col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "day_of_week": F.dayofweek(d),
        }
    )


def with_promotion(
    df: DataFrame,
    rules: Sequence[tuple[str, Sequence[int], str]] = PROMOTION_RULES,
    default: str = DEFAULT_PROMOTION,
) -> DataFrame:
    """Add ``promotion``: the first rule matching the row's calendar columns, else ``default``."""
    return df.withColumn("promotion", promotion_label(rules, default))


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows holding a null in any of ``cols`` (all columns by default). Nothing is removed."""
    cols = list(cols or df.columns)
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def first_match_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One (item_description, category) row per item: the entry with the smallest rank wins."""
    best = F.min(F.struct(F.col("category_rank"), F.col("category")))
    return (
        taxonomy.filter(F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(best.alias("_best"))
        .select(F.col(ITEM).alias("_tax_item"), F.col("_best.category").alias("category"))
    )


def with_category(
    df: DataFrame,
    taxonomy: DataFrame,
    item_col: str = ITEM,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Add ``category`` by exact match of ``item_col`` against the ordered taxonomy.

    The taxonomy is first reduced to one row per item (so a repeated or
    multi-category entry cannot duplicate purchase lines), then joined as a
    broadcast when its size is within bounds.  Unmatched and null items get
    ``default``.
    """
    first = checked_broadcast(first_match_taxonomy(taxonomy))
    joined = df.join(first, df[item_col] == first["_tax_item"], "left")
    return joined.withColumn("category", F.coalesce(F.col("category"), F.lit(default))).drop(
        "_tax_item"
    )
