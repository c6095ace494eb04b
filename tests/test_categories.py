"""Suggested categories: their accuracy on listed items, and independence from an item's own entries. Items are made up."""

from __future__ import annotations

from collections import Counter
from datetime import date

from tillroll.operators.categories import suggest_categories
from tillroll.plans import purchases

TAXONOMY = [
    (1, "Fruit", "red apples"), (1, "Fruit", "green apples"), (1, "Fruit", "pears"), (1, "Fruit", "plums"),
    (2, "Bakery", "rye bread"), (2, "Bakery", "wheat bread"), (2, "Bakery", "scones"),
    (3, "Drinks", "apple juice"), (3, "Drinks", "pears"),
]
VISITS = [["pears", "plums", "kiwi"], ["plums", "kiwi", None], ["scones", "rye bread", "jam"], ["scones", "jam"], ["zzz"],
          ["Brown  BREAD", "pears"], ["red apples", "green apples"], ["", "scones"]]


def _suggested(spark, taxonomy, visits=VISITS):
    rows = [(None if n == 1 else n, date(2015, 1, 1) if n else None, item) for n, items in enumerate(visits) for item in items * 2]
    lines = spark.createDataFrame(rows, "member_number long, purchase_date date, item_description string")
    table = spark.createDataFrame(taxonomy, "category_rank int, category string, item_description string")
    found = suggest_categories(lines, table).collect()
    assert len(found) == len({row.item for row in found}) == len({i for items in visits for i in items if i is not None})
    return {row.item: (row.listed_category, row.suggested_category) for row in found}


def test_names_then_visits_decide(spark):
    found = _suggested(spark, TAXONOMY)
    assert found["Brown  BREAD"] == (None, "Bakery")
    assert found["red apples"] == ("Fruit", "Fruit")
    assert found["kiwi"] == (None, "Fruit") and found["jam"] == (None, "Bakery")
    assert found["zzz"] == (None, "Fruit")  # no sign at all: the largest category
    assert found["pears"][0] == "Fruit"


def test_own_entries_do_not_count(spark):
    before = _suggested(spark, TAXONOMY)
    for item in ("pears", "scones", "red apples"):
        for other in ("Fruit", "Bakery", "Drinks"):
            moved = [(rank, other if name == item else category, name) for rank, category, name in TAXONOMY]
            assert _suggested(spark, moved)[item][1] == before[item][1]


def test_empty_tables(spark):
    assert set(_suggested(spark, []).values()) == {(None, None)}
    assert _suggested(spark, TAXONOMY, []) == {}


def test_listed_items_are_mostly_right(spark, small_tables):
    rows = purchases.category_suggestions(spark, small_tables).where("listed_category is not null").collect()
    most = Counter(row.listed_category for row in rows).most_common(1)[0][1]
    assert sum(row.listed_category != row.suggested_category for row in rows) <= (len(rows) - most) / 4
