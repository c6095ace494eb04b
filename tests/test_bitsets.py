"""Itemsets on bits against plain counting."""

from __future__ import annotations

import random
from itertools import combinations

from tillroll.operators import bitsets
from tillroll.operators.mining import mine, rule_suggestions

ITEMS = ["", "crème", "milk, 1 l", *"abcdefgh"]


def _baskets(seed: int, n: int = 700) -> list[list[str]]:
    draw = random.Random(seed)
    return [sorted(draw.sample(ITEMS, draw.choice([0, 1, 2, 3, 3, 7]))) for _ in range(n)]


def _plain(baskets: list[list[str]], least: int) -> dict[tuple, int]:
    counts = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for chosen in combinations(basket, size):
                counts[chosen] = counts.get(chosen, 0) + 1
    return {chosen: n for chosen, n in counts.items() if n >= least}


def test_itemsets_of_all_lengths_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(bitsets, "BLOCK_BASKETS", 128)
    baskets = _baskets(1)
    table = spark.createDataFrame([(b,) for b in baskets] + [(None,)], "items array<string>").repartition(3)
    found = bitsets.frequent_sets(table, 20).collect()
    assert {tuple(row["items"]): row.freq for row in found} == _plain(baskets, 20) and max(len(row["items"]) for row in found) > 3
    assert bitsets.frequent_sets(table, 1000).count() == 0


def test_a_basket_of_every_item_costs_no_more_than_others(spark):
    # Growing trees of a thousand items in one basket would list half a million pairs for it.
    many = [f"item {n:04}" for n in range(1000)]
    table = spark.createDataFrame([(many,)] + [([many[n], many[n + 1]],) for n in range(0, 40, 2)] * 3, "items array<string>")
    found = {tuple(row["items"]): row.freq for row in mine(table, 0.05, 0.5).itemsets.collect()}
    assert len(found) == 60 and set(found.values()) == {4}


def test_counts_of_given_itemsets(spark):
    baskets, wanted = _baskets(2), [["a"], ["crème", "a"], ["", "b", "c"], ["a", "unknown"]]
    table = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    found = bitsets.count_sets(table, spark.createDataFrame([(w,) for w in wanted], "items array<string>")).collect()
    expected = {tuple(sorted(w)): sum(set(w) <= set(b) for b in baskets) for w in wanted[:3]}
    assert {tuple(row["items"]): row.n for row in found} == expected
    assert bitsets.count_sets(table, spark.createDataFrame([], "items array<string>")).count() == 0


def test_suggestions_take_the_surest_rule(spark):
    owned = {None: {"a", "b"}, 1: {"a"}, 2: {"b", "c"}, 3: {"d"}}
    rules = [(["a"], ["c"], 0.4), (["a", "b"], ["c"], 0.9), (["b"], ["c"], 0.5), (["b", "c"], ["a"], 0.3), (["c"], ["a"], 0.7)]
    lines = spark.createDataFrame([(m, i) for m, own in owned.items() for i in own], "member_number long, item_description string")
    found = rule_suggestions(lines, spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, "c", 0.9), (1, "c", 0.4), (2, "a", 0.7)], key=str)
