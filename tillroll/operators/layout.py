"""Store layout suggestions from frequent itemsets, rules and a shelf plan.

The ranked lists are distributed top-k selections (``orderBy().limit(k)``);
the windows that number and pair them run over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTRAL = "Central Placement"
CHECKOUTS = "Near Checkouts"
NEIGHBOURS = "Near Each Other"
CORNERS = "Low Priority Corners"


def itemset_label(items_col: str = "items"):
    """Sorted items joined with ','."""
    return F.array_join(F.array_sort(F.col(items_col)), ",")


def itemset_priority(itemsets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ('high') and ``k`` least ('low') frequent itemsets, ties by label.

    Result: ``priority``, ``rank`` (1..k), ``itemset`` (label), ``freq``.
    """
    labelled = itemsets.select(itemset_label().alias("itemset"), F.col("freq"))
    high = labelled.orderBy(F.desc("freq"), F.asc("itemset")).limit(k)
    low = labelled.orderBy(F.asc("freq"), F.asc("itemset")).limit(k)
    high_w = Window.orderBy(F.desc("freq"), F.asc("itemset"))
    low_w = Window.orderBy(F.asc("freq"), F.asc("itemset"))
    return high.select(
        F.lit("high").alias("priority"),
        F.row_number().over(high_w).alias("rank"),
        "itemset",
        "freq",
    ).unionByName(
        low.select(
            F.lit("low").alias("priority"),
            F.row_number().over(low_w).alias("rank"),
            "itemset",
            "freq",
        )
    )


def priority_placement(priority: DataFrame) -> DataFrame:
    """The i-th high itemset beside the i-th low one: ``rank``, ``high_priority``, ``low_priority``."""
    high = priority.filter(F.col("priority") == "high").select(
        "rank", F.col("itemset").alias("high_priority")
    )
    low = priority.filter(F.col("priority") == "low").select(
        "rank", F.col("itemset").alias("low_priority")
    )
    return high.join(low, "rank").select("rank", "high_priority", "low_priority")


def layout_suggestions(priority: DataFrame, central: int = 5) -> DataFrame:
    """Sections for the ranked itemsets: ``section``, ``rank``, ``item``.

    High ranks up to ``central`` go to the central aisle, the rest near the
    checkouts; each high itemset is also paired with the next one to sit
    near each other; every low itemset goes to the low-priority corners.
    """
    high = priority.filter(F.col("priority") == "high")
    low = priority.filter(F.col("priority") == "low")
    placed = high.select(
        F.when(F.col("rank") <= central, F.lit(CENTRAL)).otherwise(F.lit(CHECKOUTS)).alias(
            "section"
        ),
        "rank",
        F.col("itemset").alias("item"),
    )
    nxt = F.lead("itemset").over(Window.orderBy("rank"))
    pairs = (
        high.select("rank", "itemset", nxt.alias("_next"))
        .filter(F.col("_next").isNotNull())
        .select(
            F.lit(NEIGHBOURS).alias("section"),
            "rank",
            F.concat_ws(" + ", "itemset", "_next").alias("item"),
        )
    )
    corners = low.select(F.lit(CORNERS).alias("section"), "rank", F.col("itemset").alias("item"))
    return placed.unionByName(pairs).unionByName(corners)


def section_plan(sections: DataFrame) -> DataFrame:
    """One (section, item) row per element of each section's item list."""
    return sections.select("section", F.explode("items").alias("item"))


def rule_recommendations(rules: DataFrame) -> DataFrame:
    """Rules as 'bought -> recommended' pairs without metrics."""
    return rules.select(
        F.col("antecedent").alias("item_bought"), F.col("consequent").alias("recommended_item")
    )
