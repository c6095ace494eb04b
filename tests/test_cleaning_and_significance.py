"""Cleaned purchase lines, and tests of rules against exact chances. All lines are made up."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest

from tillroll.operators import mining
from tillroll.operators.cleaning import clean_purchases, unusable_purchases
from tillroll.operators.significance import log10_tail, significant_rules
from tillroll.operators.trends import item_sales_shifts, member_retention
from tillroll.sources.tables import PURCHASE_SCHEMA


def test_spellings_meet_and_unusable_lines_are_set_aside(spark):
    usable = [
        (1, "2015-02-28", "Café  Crème"), (1, "28-02-2015", " CAFÉ CRÈME "), (1, "2015/02/28", "café \tcrème\n"),
        (2, "2016-02-29", "7 UP"), (2, "2016-02-29", "7 up"), (3, "2015-01-01", "緑茶"), (3, "2015-01-01", "İ"),
    ]
    aside = [
        (None, "2015-02-28", "tea", "no member"), (1, "2015-02-30", "tea", "no date"), (1, "31-04-2015", "tea", "no date"),
        (1, "02/28/2015", "tea", "no date"), (1, "2015-02-28\n", "tea", "no date"), (1, None, "tea", "no date"),
        (1, "2015-02-28", None, "no item"), (1, "2015-02-28", " ? ", "no item"), (1, "2015-02-28", "", "no item"),
    ]
    lines = [(m, d, i, 1999, None, 9, 9) for m, d, i in usable + [a[:3] for a in aside]]
    purchases = spark.createDataFrame(lines, PURCHASE_SCHEMA)
    cleaned = clean_purchases(purchases)
    rows = Counter(map(tuple, cleaned.collect()))
    day, leap, first = date(2015, 2, 28), date(2016, 2, 29), date(2015, 1, 1)
    assert rows == {
        (1, day, "café crème", 2015, 2, 28, 7): 3, (2, leap, "7 up", 2016, 2, 29, 2): 2,
        (3, first, "緑茶", 2015, 1, 1, 5): 1, (3, first, "i̇", 2015, 1, 1, 5): 1,
    }
    assert Counter(map(tuple, clean_purchases(cleaned).collect())) == rows
    left = unusable_purchases(purchases).collect()
    assert sorted(map(str, left)) == sorted(map(str, spark.createDataFrame(
        [(*line, reason) for line, (*_, reason) in zip(lines[len(usable):], aside)], unusable_purchases(purchases).schema).collect()))


@pytest.mark.parametrize("case", [(50, 20, 10, 7), (50, 20, 10, 0), (400, 300, 200, 149), (900, 30, 30, 30), (5, 5, 3, 3)])
def test_chances_are_exact(case):
    total, marked, drawn, found = case
    ways = sum(math.comb(marked, k) * math.comb(total - marked, drawn - k) for k in range(found, min(marked, drawn) + 1))
    exact = Fraction(ways, math.comb(total, drawn))
    assert log10_tail(*case) == pytest.approx(math.log10(exact.numerator) - math.log10(exact.denominator), abs=1e-9)


def test_chances_of_large_tables_are_finite():
    # Drawing half of 10^8 where one in a hundred is expected: Chernoff's bound is 10^(-7.01 * 10^7).
    assert -1e8 < log10_tail(10**10, 10**8, 10**8, 5 * 10**7) < -7.01e7
    # Log-factorials of 10^10 are near 2 * 10^11, of which doubles keep four decimals.
    assert log10_tail(10**10, 10**8, 10**8, 10**5) == pytest.approx(0, abs=1e-4)


def test_coincidences_are_no_rules(spark):
    rng = random.Random(3)
    items = [f"item {i}" for i in range(20)]
    baskets = [rng.sample(items, 4) for _ in range(3000)]

    def tested(rows: list[list[str]]) -> set[tuple]:
        df = spark.createDataFrame([(sorted(set(r)),) for r in rows], "items array<string>")
        itemsets = mining.mine(df, 0.003, 0.05).itemsets
        return {(tuple(r.antecedent), r.consequent[0]) for r in significant_rules(itemsets, len(rows), 0.05).collect()}

    assert len(tested(baskets)) <= 2
    planted = [[*b, "bread", "butter"] if i % 20 == 0 else b for i, b in enumerate(baskets)]
    assert {(("bread",), "butter"), (("butter",), "bread")} <= tested(planted)


def test_season_rules_of_empty_and_small_groups(spark):
    rows = [("a", ["x", "y"])] * 3 + [("a", [])] + [("b", ["x", "z"])] * 40 + [("other", ["x", "y"])]
    df = spark.createDataFrame(rows, "season string, items array<string>")
    rules = mining.mine_by_group(df, "season", ["a", "b", "c"], 0.5, 0.1).collect()
    assert {(r.season, *r.antecedent, *r.consequent, r.support) for r in rules} == {
        ("a", "x", "y", 0.75), ("a", "y", "x", 0.75), ("b", "x", "z", 1.0), ("b", "z", "x", 1.0),
    }
    assert mining.mine_by_group(df.limit(0), "season", ["a", "b"], 0.5, 0.1).count() == 0


def test_shifts_and_retention_without_lines(spark):
    lines = spark.createDataFrame([(1, None, "tea"), (None, date(2015, 1, 5), None)], "member_number long, purchase_date date, item_description string")
    assert item_sales_shifts(lines).count() == member_retention(lines).count() == 0
    one_month = spark.createDataFrame([(1, date(2015, 1, 5), "tea")], lines.schema)
    assert item_sales_shifts(one_month).count() == 0 and member_retention(one_month).count() == 1
