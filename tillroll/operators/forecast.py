"""Monthly demand of each category, one year ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A year may at most double or halve the year before it.
GROWTH_LIMIT = 2.0


def monthly_category_lines(lines: DataFrame) -> DataFrame:
    """Dated lines per `category` and `month` (its first day): `n`. `purchase_date` must be a date."""
    dated = lines.where(F.col("purchase_date").isNotNull())
    return dated.groupBy("category", F.trunc("purchase_date", "month").alias("month")).agg(F.count("*").alias("n"))


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """`category`, `month` and `forecast` for the twelve months of `year`, learned from the months before it only.

    The past year's lines, growing as they last did, are spread over months by the season of all categories
    together, and over categories by their share of all lines. Single categories sell too little for a season
    of their own: pooling them forecasts better than repeating each one's past year.
    """
    past = monthly.where(F.year("month") < year)

    def lines_in(y: int):
        return F.sum(F.when(F.year("month") == y, F.col("n")).otherwise(0))

    total, last, before = past.agg(F.sum("n"), lines_in(year - 1), lines_in(year - 2)).first()
    growth = min(GROWTH_LIMIT, max(1 / GROWTH_LIMIT, last / before)) if last and before else 1.0
    expected = (last or 0) * growth
    months = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)), F.expr("INTERVAL 1 MONTH"))
    season = past.groupBy(F.month("month").alias("_month")).agg((F.sum("n") / F.lit(total)).alias("_season"))
    shares = past.groupBy("category").agg((F.sum("n") / F.lit(total)).alias("_share"))
    grid = shares.withColumn("month", F.explode(months)).withColumn("_month", F.month("month"))
    forecast = F.coalesce(F.col("_season"), F.lit(0.0)) * F.col("_share") * F.lit(expected)
    return grid.join(season, "_month", "left").select("category", "month", forecast.alias("forecast"))


def demand_forecast(monthly: DataFrame, test_year: int) -> DataFrame:
    """Forecasts for `test_year`, beside the `actual` lines, and for the year after it (`actual` null).

    Both come from the same method, each from the lines before its own year. Categories without a line before
    `test_year` are left out.
    """
    tested = forecast_year(monthly, test_year).join(monthly, ["category", "month"], "left")
    tested = tested.select("category", "month", "forecast", F.coalesce("n", F.lit(0)).cast("long").alias("actual"))
    known = monthly.where(F.year("month") < test_year).select("category").distinct()
    ahead = forecast_year(monthly, test_year + 1).join(known, "category", "left_semi")
    return tested.unionByName(ahead.withColumn("actual", F.lit(None).cast("long")))
