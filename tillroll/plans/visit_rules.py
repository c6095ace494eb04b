"""The main job: which products are bought together in one visit?

Builds visit baskets, reports the items found in the most baskets, mines
frequent itemsets and association rules (support 0.003, confidence 0.05),
reports the rule count (warning when there are none) and returns the rules.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as bk
from tillroll.operators import mining
from tillroll.operators.enrich import ITEM
from tillroll.plans.baskets import VISIT_CONFIDENCE, VISIT_SUPPORT, top_basket_items
from tillroll.session import materialize
from tillroll.sources.tables import purchases_in

log = logging.getLogger(__name__)

TOP_BASKET_ITEMS = 20


@dataclass
class VisitRules:
    """The main job's outputs."""

    baskets: DataFrame
    top_items: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    rule_count: DataFrame


def build_visit_rules(
    purchases: DataFrame,
    min_support: float = VISIT_SUPPORT,
    min_confidence: float = VISIT_CONFIDENCE,
    top_n: int = TOP_BASKET_ITEMS,
) -> VisitRules:
    """Mine visit baskets once; baskets and rules are materialised for their several readers."""
    baskets = materialize(
        bk.visit_baskets(purchases.select("member_number", "purchase_date", ITEM))
    )
    mined = mining.mine(baskets, min_support, min_confidence)
    rules = materialize(mined.rules)
    return VisitRules(
        baskets=baskets,
        top_items=top_basket_items(baskets, top_n),
        itemsets=mined.itemsets,
        rules=rules,
        rule_count=mining.rule_count(rules),
    )


def report(result: VisitRules) -> int:
    """Log the top basket items and the rule count; warn when no rule was found."""
    for row in result.top_items.collect():
        log.info("in %d baskets: %s", row["n_baskets"], row["item"])
    n = result.rule_count.collect()[0]["n_rules"]
    if n == 0:
        log.warning("no association rules at these thresholds; lower the support or confidence")
    else:
        log.info("%d association rules", n)
    return n


def visit_rules_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rules of visit baskets (antecedent, consequent, confidence, lift, support)."""
    result = build_visit_rules(purchases_in(spark, tables))
    report(result)
    return result.rules
