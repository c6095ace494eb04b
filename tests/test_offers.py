"""Live offers: late lines, files delivered again, restarts, and ties. Items and rules are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import date
from tillroll.streaming import offers

RULES = [
    (["bread"], ["butter"], 0.6),
    (["bread"], ["jam"], 0.4),
    (["bread", "butter"], ["jam"], 0.9),
    (["tea"], ["milk"], 0.3),
    (["tea"], ["lemon"], 0.3),
    (["tea"], ["sugar"], 0.3),
    (["jam", "tea"], ["scones"], 0.8),
]
DAY = date(2017, 1, 2)


def _expected(lines: list[tuple]) -> set[tuple]:
    baskets: dict[tuple, set] = {}
    for member, day, item in lines:
        baskets.setdefault((member, day), set()).update({item} - {None})
    found = set()
    for visit, basket in baskets.items():
        best: dict[str, float] = {}
        for antecedent, (item,), confidence in RULES:
            if basket.issuperset(antecedent) and item not in basket:
                best[item] = max(best.get(item, 0), confidence)
        ranked = sorted(best.items(), key=lambda offer: (-offer[1], offer[0]))[:2]
        found |= {(*visit, rank, *offer) for rank, offer in enumerate(ranked, 1)}
    return found


def test_no_rules_no_offers(spark):
    visits = spark.createDataFrame([(1, DAY, ["tea"]), (2, DAY, [])], "member_number long, purchase_date date, items array<string>")
    rules = spark.createDataFrame([], "antecedent array<string>, consequent array<string>, confidence double")
    assert [r.offers for r in offers.basket_offers(visits, offers.filed_rules(rules)).collect()] == [[], []]
