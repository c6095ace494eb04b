"""Changes over the months: when an item's share of sales shifted, and whether new members come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import DATE, ITEM
from tillroll.session import materialize


def _month(date: str = DATE) -> Column:
    return F.trunc(date, "month")


def item_sales_shifts(lines: DataFrame) -> DataFrame:
    """The month in which each item's share of all lines changed most abruptly.

    `lines` has a parsed date and an item; lines without either are ignored. Every month but the first is tried as the
    one from which the item sells at another rate: the score is the likelihood-ratio statistic of two shares against
    one. What all items share, such as a December peak, moves no share. Returns `item`, `month`, `share_before`,
    `share_after` and `score` (6 decimals) for the best month, the earliest on ties.
    """
    dated = lines.where(F.col(DATE).isNotNull() & F.col(ITEM).isNotNull())
    counts = materialize(dated.groupBy(F.col(ITEM).alias("item"), _month().alias("month")).agg(F.count("*").alias("n")))
    calendar = counts.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()  # a row for each month
    total, before, months = sum(m["n"] for m in calendar), 0, []
    for row in calendar:
        months.append(F.struct(F.lit(row["month"]).alias("month"), F.lit(before).cast("double").alias("all_before")))
        before += row["n"]
    if not months:
        months = [F.struct(F.lit(None).cast("date").alias("month"), F.lit(0.0).alias("all_before"))]

    tried = counts.select("item").distinct().select("item", F.inline(F.array(*months)))
    series = Window.partitionBy("item")
    so_far = series.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    tried = tried.join(counts, ["item", "month"], "left").select(
        "item", "month", "all_before", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("a"), F.sum("n").over(series).alias("t")
    )
    every, b, all_after = F.lit(float(total)), F.col("t") - F.col("a"), F.lit(float(total)) - F.col("all_before")

    def term(own: Column, lines_then: Column) -> Column:
        return F.when(own > 0, own * F.ln(own * every / (F.col("t") * lines_then))).otherwise(0.0)

    score = F.round(2 * (term(F.col("a"), F.col("all_before")) + term(b, all_after)), 6)
    tried = tried.where("all_before > 0").select(
        "item", "month", (F.col("a") / F.col("all_before")).alias("share_before"), (b / all_after).alias("share_after"), score.alias("score")
    )
    earliest = -F.unix_date("month")
    best = F.max_by(F.struct("month", "share_before", "share_after", "score"), F.struct("score", earliest.alias("earliest")))
    return tried.groupBy("item").agg(best.alias("best")).select("item", "best.*")


def member_retention(lines: DataFrame) -> DataFrame:
    """How many of the members who first bought in a month still buy in each later month.

    `lines` has a parsed date and a member number; lines without either are ignored. Returns `cohort` (first day of the
    month of a member's first line), `months_since`, `members` (in the cohort), `active` and `retention` for every month in
    which one of them bought.
    """
    months = lines.where(F.col(DATE).isNotNull() & F.col("member_number").isNotNull())
    months = months.select("member_number", _month().alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("member_number"))
    since = F.months_between("month", "cohort").cast("int")
    active = months.withColumn("cohort", first).groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("active"))
    members = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    rows = active.withColumn("members", members)
    return rows.select("cohort", "months_since", "members", "active", (F.col("active") / F.col("members")).alias("retention"))
