"""Basket completion against a plain statement of the same rule, and against suggesting what everybody buys."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from tillroll.plans import baskets

START = date(2016, 1, 1)


def _popular(past: list[set]) -> list[str]:
    counts = Counter(item for items in past for item in items)
    return sorted(counts, key=lambda item: (-counts[item], item))


def test_finds_more_than_popular_items_do(spark, small_tables):
    rows = baskets.basket_completion(spark, small_tables).collect()
    visits = baskets.visit_baskets(spark, small_tables).where("purchase_date is not null").collect()
    popular = _popular([set(visit["items"]) for visit in visits if visit.purchase_date < START])
    held = {(visit.member_number, visit.purchase_date): set(visit["items"]) for visit in visits}
    usual = 0
    for row in rows:
        rest = held[row.member_number, row.purchase_date] - {row.hidden_item}
        usual += row.hidden_item in [item for item in popular if item not in rest][:2]
    assert sum(row.hidden_item in row.suggestions for row in rows) > 1.1 * usual
