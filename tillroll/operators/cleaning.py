"""Purchase lines made fit for basket analysis, and those that can't be, with the reason."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import parse_iso_date
from tillroll.operators.enrich import DATE, ITEM, with_calendar
from tillroll.operators.joins import checked_broadcast

# Unicode's White_Space characters.
_SPACES = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


@F.pandas_udf(T.StringType())
def _lower_composed(names: pd.Series) -> pd.Series:
    """Lower case in Unicode form NFC."""
    composed = (unicodedata.normalize("NFC", name).lower() for name in names)
    return pd.Series([unicodedata.normalize("NFC", name) for name in composed], dtype=object)


def any_date(text: str = DATE) -> Column:
    """Date of a text such as 2015-02-28, 28-02-2015 or 2015/02/28; null if it is no real day."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1")
    return parse_iso_date(F.regexp_replace(iso, r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"))


def _judged(purchases: DataFrame) -> DataFrame:
    """`purchases` with `_date`, `_name` and `_reason`, null for usable lines. Each spelling is cleaned once."""
    names = purchases.where(F.col(ITEM).isNotNull()).select(F.col(ITEM).alias("_spelling")).distinct()
    spaced = F.regexp_replace(_lower_composed("_spelling"), _SPACES, " ")
    names = checked_broadcast(names.select("_spelling", F.trim(spaced).alias("_name")))
    lines = purchases.join(names, F.col(ITEM) == F.col("_spelling"), "left").withColumn("_date", any_date())
    named = F.coalesce(F.col("_name").rlike(r"[\p{L}\p{Nd}]"), F.lit(False))
    reason = (
        F.when(F.col("member_number").isNull(), "no member").when(F.col("_date").isNull(), "no date").when(~named, "no item")
    )
    return lines.withColumn("_reason", reason)


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Usable lines with one spelling per product, a real date and the calendar columns of that date.

    Names become lower case in Unicode form NFC, with single spaces inside and none around. Repeated lines stay.
    Cleaning the result again changes nothing.
    """
    usable = _judged(purchases).where("_reason is null")
    dated = usable.withColumns({DATE: F.col("_date"), ITEM: F.col("_name")})
    return with_calendar(dated, parse=False).select(purchases.columns)


def unusable_purchases(purchases: DataFrame) -> DataFrame:
    """All other lines, unchanged, with the first `reason` that applies: no member, no date or no item."""
    return _judged(purchases).where("_reason is not null").select(*purchases.columns, F.col("_reason").alias("reason"))
