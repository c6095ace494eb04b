"""Do association rules still hold later?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bitsets import count_sets
from tillroll.operators.enrich import DATE
from tillroll.operators.mining import mine
from tillroll.session import materialize


def rule_backtest(visits: DataFrame, start: str, min_support: float, min_confidence: float) -> DataFrame:
    """Rules mined from the visits before the day `start`, with the same measures over the visits from then on.

    `visits` are visit baskets; those without a date are left out. One row per rule, also if it never occurs
    again: `later_baskets` counts later baskets with the antecedent, `later_confidence` and `later_lift` are null
    where they would divide by zero.
    """
    visits = materialize(visits.where(F.col(DATE).isNotNull()))
    early = F.col(DATE) < F.lit(start).cast("date")
    mined = mine(visits.where(early), min_support, min_confidence)
    later = visits.where(~early)
    total = later.count()
    counts = materialize(count_sets(later, mined.itemsets))

    def count_of(name: str, column: str) -> DataFrame:
        return counts.select(F.col("items").alias(name), F.col("n").alias(column))

    rules = mined.rules.withColumn("_both", F.array_sort(F.concat("antecedent", "consequent")))
    rules = rules.join(count_of("antecedent", "_x"), "antecedent", "left").join(count_of("consequent", "_y"), "consequent", "left")
    rules = rules.join(count_of("_both", "_xy"), "_both", "left").fillna(0, ["_x", "_y", "_xy"])
    confidence = F.try_divide("_xy", "_x")
    return rules.select(
        "antecedent", "consequent", "confidence", "lift", F.col("_x").alias("later_baskets"),
        confidence.alias("later_confidence"), F.try_divide(confidence * total, F.col("_y")).alias("later_lift"),
    )
