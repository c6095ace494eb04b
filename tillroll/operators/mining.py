"""Frequent itemsets and association rules.

Semantics, for N baskets (empty baskets count toward N):

- an itemset X is frequent when freq(X) >= ceil(min_support * N);
- a rule X -> y has a non-empty X, one consequent item y not in X, X+y
  frequent and confidence = freq(X+y) / freq(X) >= min_confidence;
- support = freq(X+y) / N and lift = confidence / (freq(y) / N).

Itemsets are counted level by level over baskets kept as bits (see
``bitsets``), so no basket set is ever collected.  Item order inside result
arrays is fixed by sorting them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bitsets import apply_rules, frequent_sets
from tillroll.operators.enrich import ITEM
from tillroll.session import materialize


@dataclass
class MiningResult:
    """Frequent itemsets (items, freq) and rules (antecedent, consequent, confidence, lift, support)."""

    itemsets: DataFrame
    rules: DataFrame


def rule_counts(itemsets: DataFrame) -> DataFrame:
    """Every rule X -> y within a frequent itemset, with the baskets of both (`n_both`), of X and of y.

    Each itemset of two or more items yields one rule per item y, with
    antecedent X = itemset without y; both X and {y} are frequent (every
    subset of a frequent itemset is), so equi-joins on the sorted item
    arrays fetch their counts.
    """
    cand = itemsets.filter(F.size("items") >= 2).select(
        "items", F.col("freq").alias("n_both"), F.explode("items").alias("item")
    )
    cand = cand.select(F.array_remove("items", F.col("item")).alias("antecedent"), "item", "n_both")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    single = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), F.col("freq").alias("n_item")
    )
    return cand.join(ante, "antecedent").join(single, "item")


def rules_from_itemsets(
    itemsets: DataFrame, n_baskets: int | Column, min_confidence: float
) -> DataFrame:
    """Association rules X -> y from frequent itemsets (items sorted, freq) of ``n_baskets`` baskets.

    ``n_baskets`` may be an expression over the columns of `rule_counts`.
    """
    n = (n_baskets if isinstance(n_baskets, Column) else F.lit(n_baskets)).cast("double")
    conf = F.col("n_both") / F.col("n_antecedent")
    return (
        rule_counts(itemsets)
        .filter(conf >= F.lit(min_confidence))
        .select(
            "antecedent",
            F.array("item").alias("consequent"),
            conf.alias("confidence"),
            (conf / (F.col("n_item") / n)).alias("lift"),
            (F.col("n_both") / n).alias("support"),
        )
    )


def mine(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    items_col: str = "items",
) -> MiningResult:
    """Mine ``baskets[items_col]`` (arrays of distinct items); null baskets are left out.

    The itemsets are mined once and materialised; the rules are derived
    from them with joins, so reading both never repeats the mining.
    """
    baskets = baskets.select(items_col).filter(F.col(items_col).isNotNull())
    n_baskets = baskets.count()
    least = max(1, math.ceil(min_support * n_baskets))
    itemsets = materialize(frequent_sets(baskets, least, items_col))
    rules = rules_from_itemsets(itemsets, n_baskets, min_confidence)
    return MiningResult(itemsets, rules)


def frequent_itemsets(
    baskets: DataFrame, min_support: float = 0.003, items_col: str = "items"
) -> DataFrame:
    """Frequent itemsets of any length: ``items`` (sorted), ``freq``."""
    return mine(baskets, min_support, 1.0, items_col).itemsets


def association_rules(
    baskets: DataFrame,
    min_support: float = 0.003,
    min_confidence: float = 0.05,
    items_col: str = "items",
) -> DataFrame:
    """Association rules with confidence, lift and support."""
    return mine(baskets, min_support, min_confidence, items_col).rules


def rule_count(rules: DataFrame) -> DataFrame:
    """One row: the number of rules (zero is a valid answer)."""
    return rules.agg(F.count(F.lit(1)).alias("n_rules"))


def rules_above_lift(rules: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Rules with lift above ``min_lift``, highest lift first, ties by antecedent then consequent.

    The order is a distributed range sort, so no task holds every rule.
    """
    return rules.filter(F.col("lift") > F.lit(float(min_lift))).orderBy(
        F.desc("lift"), F.asc("antecedent"), F.asc("consequent")
    )


def mine_by_group(
    baskets: DataFrame,
    group_col: str,
    groups: Sequence[str],
    min_support: float,
    min_confidence: float,
    items_col: str = "items",
) -> DataFrame:
    """Rules mined separately within each value of ``group_col``, each with its own N, in one fit.

    ``groups`` is the (small, fixed) list of group values, such as the four
    seasons.  Every item carries a letter for its group, so itemsets never mix
    groups.  The fit uses the lowest of the groups' thresholds; each group's own
    threshold is applied to its itemsets afterwards.
    """
    letters = {group: chr(ord("A") + i) for i, group in enumerate(groups)}
    letter = F.create_map(*(F.lit(x) for pair in letters.items() for x in pair))[F.col(group_col)]
    source = baskets.where(letter.isNotNull()).select(letter.alias("_group"), items_col)
    source = materialize(
        source.select("_group", F.transform(items_col, lambda item: F.concat("_group", item)).alias(items_col))
    )
    sizes = {row["_group"]: row["n"] for row in source.groupBy("_group").agg(F.count("*").alias("n")).collect()}
    sizes = sizes or {"A": 1}
    lowest = min(math.ceil(min_support * n) for n in sizes.values())
    # Half a basket below the lowest threshold, which is rounded up again when mining.
    itemsets = mine(source, (lowest - 0.5) / sum(sizes.values()), 1.0, items_col).itemsets
    numbers = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))
    least = F.ceil(F.lit(min_support) * numbers[F.substring(F.col("items")[0], 1, 1)].cast("double"))
    rules = rules_from_itemsets(
        itemsets.where(F.col("freq") >= least), numbers[F.substring("item", 1, 1)], min_confidence
    )
    names = F.create_map(*(F.lit(x) for group, own in letters.items() for x in (own, group)))

    def plain(column: str) -> Column:
        return F.transform(column, lambda item: F.substring(item, 2, 1 << 30)).alias(column)

    group = names[F.substring(F.col("consequent")[0], 1, 1)].alias(group_col)
    return rules.select(group, plain("antecedent"), plain("consequent"), "confidence", "lift", "support")


def held_items(member_items: DataFrame, member_col: str = "_m", item_col: str = "_x") -> DataFrame:
    """One row per member (a null member is one member) with the array of its distinct items.

    ``member_items`` holds one row per distinct (member, item), so an array
    is bounded by the number of distinct items, however many lines the
    member has.
    """
    return member_items.groupBy(member_col).agg(F.collect_list(item_col).alias("_held"))


def rule_suggestions(
    member_items: DataFrame,
    rules: DataFrame,
    member_col: str = "member_number",
    item_col: str = ITEM,
) -> DataFrame:
    """Per member, items y of rules X -> y with X inside the member's items and y not.

    ``member_items`` holds one row per distinct (member, item).
    ``confidence`` is the best confidence among the applying rules.  A null
    member is one member.  Rules are applied next to the member's item array,
    so only those arrays are shuffled.
    """
    held = held_items(member_items, member_col, item_col)
    return apply_rules(held, rules, member_col, "_held")
