"""Column expressions for dates, seasons, year-month labels and promotions.

All are built-in Spark expressions, so they compile into whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits, dash, two digits, dash, two digits: nothing else parses.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Seasons by month number; any other month, null included, is Autumn.
SEASON_MONTHS = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
)
DEFAULT_SEASON = "Autumn"
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Calendar promotions in match order: (calendar field, values, label).
# day_of_week counts 1 = Sunday, so 6 and 7 are Friday and Saturday and 2 is
# Monday; the labels are kept as the promotions are named.
PROMOTION_RULES = (
    ("day", (1,), "1st Day Special: 5% Off"),
    ("month", (12,), "15% Christmas Discount"),
    ("month", (11,), "Black Friday Deal: 30% Off"),
    ("day_of_week", (6, 7), "Weekend Discount: 20%"),
    ("day_of_week", (2,), "Tuesday Special: 5% Off"),
)
DEFAULT_PROMOTION = "No Special Discount"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text; null for any other layout or an impossible day.

    The shape check rejects other layouts (``21-07-2015``, ``2015/07/21``,
    short fields); ``try_cast`` rejects impossible days such as
    ``2015-02-30`` without failing the job, in half the time of a date format.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_SHAPE), text.try_cast("date"))


def season_of_month(month: Column | str) -> Column:
    """Season name for a month number."""
    month = _col(month)
    expr = None
    for name, months in SEASON_MONTHS:
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_SEASON)


def year_month_label(date: Column | str, pad: bool = False) -> Column:
    """``'2015-3'`` style label of a date (``'2015-03'`` with ``pad``); ``''`` for null."""
    date = _col(date)
    if pad:
        return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(""))
    return F.concat_ws("-", F.year(date), F.month(date))


def promotion_label(
    rules: Sequence[tuple[str, Sequence[int], str]] = PROMOTION_RULES,
    default: str = DEFAULT_PROMOTION,
) -> Column:
    """One promotion label per row from its calendar columns, first match wins."""
    expr = None
    for field, values, label in rules:
        cond = F.col(field).isin(*values)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)
