"""Store-layout jobs: ranked member itemsets, placements, sections and rule suggestions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as bk
from tillroll.operators import layout, mining
from tillroll.operators.enrich import ITEM
from tillroll.plans.baskets import MEMBER_CONFIDENCE, MEMBER_SUPPORT
from tillroll.session import materialize
from tillroll.sources.tables import purchases_in, shelf_sections_in

PRIORITY_K = 10
CENTRAL_RANKS = 5


@dataclass
class StoreLayout:
    """Everything the store-layout job delivers."""

    itemsets: DataFrame
    rules: DataFrame
    priority: DataFrame
    placement: DataFrame
    layout: DataFrame
    rule_recommendations: DataFrame
    section_plan: DataFrame


def build_store_layout(
    purchases: DataFrame,
    sections: DataFrame,
    min_support: float = MEMBER_SUPPORT,
    min_confidence: float = MEMBER_CONFIDENCE,
    k: int = PRIORITY_K,
    central: int = CENTRAL_RANKS,
) -> StoreLayout:
    """Mine member baskets once and derive every layout table from the result.

    The itemsets are materialised (checkpointed when a shared checkpoint
    folder is configured) so the several rankings do not each re-run the
    mining.
    """
    baskets = materialize(bk.member_baskets(purchases.select("member_number", ITEM)))
    mined = mining.mine(baskets, min_support, min_confidence)
    itemsets = materialize(mined.itemsets)
    priority = materialize(layout.itemset_priority(itemsets, k))
    return StoreLayout(
        itemsets=itemsets,
        rules=mined.rules,
        priority=priority,
        placement=layout.priority_placement(priority),
        layout=layout.layout_suggestions(priority, central),
        rule_recommendations=layout.rule_recommendations(mined.rules),
        section_plan=layout.section_plan(sections),
    )


def _member_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    baskets = materialize(bk.member_baskets(purchases_in(spark, tables).select("member_number", ITEM)))
    return mining.mine(baskets, MEMBER_SUPPORT, MEMBER_CONFIDENCE).itemsets


def store_layout_report(spark: SparkSession, tables: str) -> DataFrame:
    """Section suggestions (section, rank, item) for the most and least frequent member itemsets."""
    report = build_store_layout(purchases_in(spark, tables), shelf_sections_in(spark, tables))
    return report.layout


def deliver_store_layout(spark: SparkSession, tables: str, out: str) -> None:
    """Write the layout and what it rests on under `out`, all from one mining run.

    Folders: `layout`, `placement` (high and low itemset of each rank), `rule_recommendations` and `section_plan`.
    """
    report = build_store_layout(purchases_in(spark, tables), shelf_sections_in(spark, tables))
    for name in ("layout", "placement", "rule_recommendations", "section_plan"):
        getattr(report, name).write.parquet(f"{out.rstrip('/')}/{name}")


def itemset_priority(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most and ten least frequent member itemsets."""
    return layout.itemset_priority(_member_itemsets(spark, tables), PRIORITY_K)


def priority_placement(spark: SparkSession, tables: str) -> DataFrame:
    """The i-th most frequent member itemset beside the i-th least frequent one."""
    priority = materialize(layout.itemset_priority(_member_itemsets(spark, tables), PRIORITY_K))
    return layout.priority_placement(priority)


def rule_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Member rules as bought-to-recommended pairs."""
    baskets = materialize(bk.member_baskets(purchases_in(spark, tables).select("member_number", ITEM)))
    rules = mining.mine(baskets, MEMBER_SUPPORT, MEMBER_CONFIDENCE).rules
    return layout.rule_recommendations(rules)
