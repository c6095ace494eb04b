"""Small hand-built purchase tables with the awkward cases spelled out."""

from __future__ import annotations

from tillroll.sources.tables import PURCHASE_SCHEMA, TAXONOMY_SCHEMA

# Fourteen purchase lines: repeats, a Friday, Saturday, Sunday, Monday and
# Tuesday, day 1 against December, November against Monday, a null date,
# a null item and an item no taxonomy lists.  The exported calendar columns
# are deliberately wrong (zeros) to show that jobs recompute them.
EDGE_LINES = [
    (1, "2015-03-01", "whole milk"),
    (1, "2015-03-01", "whole milk"),
    (1, "2015-03-01", "pip fruit"),
    (1, "2015-03-06", "yogurt"),
    (2, "2015-12-01", "whole milk"),
    (2, "2015-12-01", "yogurt"),
    (2, "2015-12-05", "frozen vegetables"),
    (3, "2015-11-02", "citrus fruit"),
    (3, "2015-11-02", "pip fruit"),
    (3, "2015-06-08", "berries"),
    (4, "2015-06-09", "whole milk"),
    (4, "2015-06-14", "napkins"),
    (5, None, "soda"),
    (5, "2014-03-08", None),
]

# Expected per line, in order: category, season, promotion.
EDGE_EXPECTED = [
    ("Dairy", "Spring", "1st Day Special: 5% Off"),
    ("Dairy", "Spring", "1st Day Special: 5% Off"),
    ("Fruits", "Spring", "1st Day Special: 5% Off"),
    ("Dairy", "Spring", "Weekend Discount: 20%"),
    ("Dairy", "Winter", "1st Day Special: 5% Off"),
    ("Dairy", "Winter", "1st Day Special: 5% Off"),
    ("Vegetables", "Winter", "15% Christmas Discount"),
    ("Fruits", "Autumn", "Black Friday Deal: 30% Off"),
    ("Fruits", "Autumn", "Black Friday Deal: 30% Off"),
    ("Fruits", "Summer", "Tuesday Special: 5% Off"),
    ("Dairy", "Summer", "No Special Discount"),
    ("Other", "Summer", "No Special Discount"),
    ("Beverages", "Autumn", "No Special Discount"),
    ("Other", "Spring", "Weekend Discount: 20%"),
]

# A small ordered taxonomy: frozen vegetables is listed under two
# categories (the lower rank wins) and one entry appears twice.
EDGE_TAXONOMY = [
    (1, "Fruits", "berries"),
    (1, "Fruits", "citrus fruit"),
    (1, "Fruits", "pip fruit"),
    (2, "Vegetables", "frozen vegetables"),
    (3, "Dairy", "whole milk"),
    (3, "Dairy", "yogurt"),
    (3, "Dairy", "yogurt"),
    (4, "Beverages", "soda"),
    (11, "Frozen", "frozen vegetables"),
]


def edge_purchases(spark):
    rows = [(m, d, i, 0, 0, 0, 0) for m, d, i in EDGE_LINES]
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def edge_taxonomy(spark):
    return spark.createDataFrame(EDGE_TAXONOMY, TAXONOMY_SCHEMA)


# Five baskets with a hand-computed answer at support 0.4, confidence 0.7.
MINING_BASKETS = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b"], ["a", "b", "c", "d"]]
MINING_ITEMSETS = {
    ("a",): 4, ("b",): 4, ("c",): 3, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 2, ("a", "b", "c"): 2,
}
MINING_RULES = {
    (("a",), "b"): (0.75, 0.9375, 0.6),
    (("a",), "c"): (0.75, 1.25, 0.6),
    (("b",), "a"): (0.75, 0.9375, 0.6),
    (("c",), "a"): (1.0, 1.25, 0.6),
    (("b", "c"), "a"): (1.0, 1.25, 0.4),
}
