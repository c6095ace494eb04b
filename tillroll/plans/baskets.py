"""Jobs over baskets: baskets, co-purchase pairs, frequent itemsets and rules.

Thresholds default to the library's standard settings: visit baskets are
mined at support 0.003 and confidence 0.05, whole-history member baskets
at support 0.01 and confidence 0.3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import SEASONS
from tillroll.operators import baskets as bk
from tillroll.operators import backtest, completion, enrich, mining, pairs, sequences, significance
from tillroll.operators.enrich import ITEM
from tillroll.session import materialize
from tillroll.sources.tables import purchases_in, taxonomy_in

VISIT_SUPPORT = 0.003
VISIT_CONFIDENCE = 0.05
MEMBER_SUPPORT = 0.01
MEMBER_CONFIDENCE = 0.3


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return purchases_in(spark, tables).select("member_number", "purchase_date", ITEM)


def visit_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct items per (member, parsed date)."""
    return bk.visit_baskets(_lines(spark, tables))


def member_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct items per member over the whole history."""
    return bk.member_baskets(_lines(spark, tables))


def member_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every item line per member, repeats kept."""
    return bk.member_history(_lines(spark, tables))


def member_item_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each member bought each item."""
    return bk.member_item_counts(_lines(spark, tables))


def next_visit_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rules from an item of one visit to an item of the same member's next visit."""
    return sequences.next_visit_rules(_lines(spark, tables), VISIT_SUPPORT, VISIT_CONFIDENCE)


def rule_backtest(spark: SparkSession, tables: str, start: str = "2016-01-01") -> DataFrame:
    """Visit rules from before `start`, and how they did since."""
    return backtest.rule_backtest(bk.visit_baskets(_lines(spark, tables)), start, VISIT_SUPPORT, VISIT_CONFIDENCE)


def item_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Repeat-weighted item pair counts within each member's whole history."""
    return pairs.pair_counts(_lines(spark, tables), bk.MEMBER_KEYS)


def top_item_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The ten item pairs most often bought by the same member."""
    return pairs.top_pairs(item_pair_counts(spark, tables), 10)


def visit_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Repeat-weighted item pair counts within each visit."""
    return pairs.pair_counts(enrich.with_parsed_date(_lines(spark, tables)), bk.VISIT_KEYS)


def basket_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of visits per basket size, the first look at basket depth before picking a support."""
    return bk.basket_size_counts(enrich.with_parsed_date(_lines(spark, tables)), bk.VISIT_KEYS)


def basket_item_frequency(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The ``n`` items found in the most visit baskets, ties by item."""
    return top_basket_items(bk.visit_baskets(_lines(spark, tables)), n)


def top_basket_items(baskets: DataFrame, n: int = 20) -> DataFrame:
    """Items in the most baskets: ``item``, ``n_baskets``."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .orderBy(F.desc("n_baskets"), F.asc("item"))
        .limit(n)
    )


def _visit_mining(spark: SparkSession, tables: str) -> mining.MiningResult:
    baskets = materialize(bk.visit_baskets(_lines(spark, tables)))
    return mining.mine(baskets, VISIT_SUPPORT, VISIT_CONFIDENCE)


def _member_mining(spark: SparkSession, tables: str) -> mining.MiningResult:
    baskets = materialize(bk.member_baskets(_lines(spark, tables)))
    return mining.mine(baskets, MEMBER_SUPPORT, MEMBER_CONFIDENCE)


def visit_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent itemsets of visit baskets at support 0.003."""
    return _visit_mining(spark, tables).itemsets


def visit_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Association rules of visit baskets at support 0.003, confidence 0.05."""
    return _visit_mining(spark, tables).rules


def rule_lift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Visit rules with lift above 1 (items bought together more often than by chance).

    Sorted by lift, highest first, ties by antecedent then consequent.
    """
    return mining.rules_above_lift(visit_rules(spark, tables), 1.0)


def significant_visit_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Visit rules that chance doesn't explain, at a false discovery rate of 5%."""
    baskets = materialize(bk.visit_baskets(_lines(spark, tables)))
    itemsets = mining.mine(baskets, VISIT_SUPPORT, VISIT_CONFIDENCE).itemsets
    return significance.significant_rules(itemsets, baskets.count(), VISIT_CONFIDENCE)


def rule_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of visit-basket rules."""
    return mining.rule_count(visit_rules(spark, tables))


def member_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent itemsets of whole-history member baskets at support 0.01."""
    return _member_mining(spark, tables).itemsets


def member_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Association rules of member baskets at support 0.01, confidence 0.3."""
    return _member_mining(spark, tables).rules


def category_visit_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rules between taxonomy categories bought in the same visit."""
    lines = enrich.with_category(
        enrich.with_parsed_date(_lines(spark, tables)), taxonomy_in(spark, tables)
    )
    baskets = materialize(bk.baskets(lines, bk.VISIT_KEYS, item_col="category"))
    return mining.mine(baskets, VISIT_SUPPORT, VISIT_CONFIDENCE).rules


def season_visit_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Visit-basket rules mined separately within each season."""
    lines = enrich.with_season(_lines(spark, tables))
    baskets = bk.baskets(bk.by_visit(lines), ("season", *bk.VISIT_KEYS))
    return mining.mine_by_group(baskets, "season", SEASONS, VISIT_SUPPORT, VISIT_CONFIDENCE)


def member_rule_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Per member, items suggested by member rules whose antecedents the member bought."""
    lines = _lines(spark, tables)
    owned = materialize(
        lines.filter(F.col(ITEM).isNotNull()).select("member_number", ITEM).distinct()
    )
    baskets = materialize(bk.member_baskets(lines))
    rules = mining.mine(baskets, MEMBER_SUPPORT, MEMBER_CONFIDENCE).rules
    return mining.rule_suggestions(owned, rules)


def basket_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Two suggestions for every basket since 2016 without one of its items, learned from the visits before."""
    return completion.complete_baskets(bk.visit_baskets(_lines(spark, tables)), "2016-01-01")
