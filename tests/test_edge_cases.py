"""Hand-built purchase lines with each awkward case, checked against stated answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fixtures import (
    EDGE_EXPECTED,
    EDGE_LINES,
    MINING_BASKETS,
    MINING_ITEMSETS,
    MINING_RULES,
    edge_purchases,
    edge_taxonomy,
)
from tillroll.functions.calendar import PROMOTION_RULES
from tillroll.operators import baskets as bk
from tillroll.operators import enrich, layout, mining, pairs, reports


def _with_index(df):
    return df.withColumn("_i", F.monotonically_increasing_id())


def test_category_season_promotion_per_line(spark):
    p = edge_purchases(spark).coalesce(1)
    p = _with_index(p)
    labelled = enrich.with_promotion(enrich.with_calendar(enrich.with_season(p)))
    labelled = enrich.with_category(labelled, edge_taxonomy(spark))
    got = [
        (r["category"], r["season"], r["promotion"])
        for r in labelled.orderBy("_i").collect()
    ]
    assert got == EDGE_EXPECTED


def test_calendar_columns_are_recomputed(spark):
    rows = enrich.with_calendar(edge_purchases(spark)).collect()
    friday = [r for r in rows if r["item_description"] == "yogurt" and r["member_number"] == 1][0]
    assert (friday["year"], friday["month"], friday["day"], friday["day_of_week"]) == (2015, 3, 6, 6)
    null_date = [r for r in rows if r["item_description"] == "soda"][0]
    assert null_date["year"] is None and null_date["day_of_week"] is None


def test_bad_date_text_parses_to_null(spark):
    texts = ["2015-07-21", "21-07-2015", "2015/07/21", "2015-02-30", "0000-00-00", "n/a",
             "2015-7-21", " 2015-07-21", "2016-02-29", None]
    df = spark.createDataFrame([(t,) for t in texts], "purchase_date string")
    got = [r[0] for r in enrich.with_parsed_date(df).collect()]
    assert [d.isoformat() if d else None for d in got] == [
        "2015-07-21", None, None, None, None, None, None, None, "2016-02-29", None
    ]


def test_year_month_label_unpadded_and_empty_for_null(spark):
    df = enrich.with_year_month(edge_purchases(spark))
    labels = Counter(r["year_month"] for r in df.collect())
    assert labels["2015-3"] == 4 and labels["2015-12"] == 3 and labels[""] == 1


def test_null_audit_reports_the_two_rows_with_nulls(spark):
    parsed = enrich.with_parsed_date(edge_purchases(spark))
    rows = enrich.rows_with_nulls(parsed).collect()
    assert sorted(r["member_number"] for r in rows) == [5, 5]


def test_visit_baskets_include_an_empty_basket(spark):
    rows = bk.visit_baskets(edge_purchases(spark)).collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r["items"] == []) == 1


def test_line_and_basket_frequency_differ_for_repeats(spark):
    p = edge_purchases(spark)
    lines = {r["item"]: r["n"] for r in reports.item_frequency(p).collect()}
    assert lines["whole milk"] == 4
    baskets = bk.visit_baskets(p).select(F.explode("items").alias("item"))
    n = baskets.filter(F.col("item") == "whole milk").count()
    assert n == 3


def test_month_of_year_counts_non_null_items(spark):
    got = {r["month"]: r["total_transactions"] for r in reports.month_of_year_sales(edge_purchases(spark)).collect()}
    assert got == {3: 4, 6: 3, 11: 2, 12: 3, None: 1}


def test_member_pair_counts(spark):
    got = {r["item_pair"]: r["n"] for r in pairs.pair_counts(edge_purchases(spark), ["member_number"]).collect()}
    assert len(got) == 10
    assert got["whole milk,yogurt"] == 3
    assert got["pip fruit,whole milk"] == 2
    assert got["whole milk,whole milk"] == 1
    assert sorted(got.values()).count(1) == 8


def test_taxonomy_first_match_and_duplicates(spark):
    cats = enrich.with_category(edge_purchases(spark), edge_taxonomy(spark))
    assert cats.count() == len(EDGE_LINES)
    frozen = cats.filter(F.col("item_description") == "frozen vegetables").collect()
    assert [r["category"] for r in frozen] == ["Vegetables"]


def test_promotion_rules_are_a_parameter(spark):
    # Days counted as named: Saturday, Sunday, Tuesday.
    named = [r if r[0] != "day_of_week" else None for r in PROMOTION_RULES]
    rules = [r for r in named if r] + [
        ("day_of_week", (7, 1), "Weekend Discount: 20%"),
        ("day_of_week", (3,), "Tuesday Special: 5% Off"),
    ]
    df = enrich.with_promotion(enrich.with_calendar(edge_purchases(spark)), rules)
    got = {r["purchase_date"].isoformat(): r["promotion"] for r in df.collect() if r["purchase_date"]}
    assert got["2015-06-09"] == "Tuesday Special: 5% Off"
    assert got["2015-03-06"] == "No Special Discount"


def test_mining_small_baskets(spark):
    b = spark.createDataFrame([(x,) for x in MINING_BASKETS], "items array<string>")
    result = mining.mine(b, 0.4, 0.7)
    itemsets = {tuple(r["items"]): r["freq"] for r in result.itemsets.collect()}
    assert itemsets == MINING_ITEMSETS
    rules = {
        (tuple(r["antecedent"]), r["consequent"][0]): (
            round(r["confidence"], 6), round(r["lift"], 6), round(r["support"], 6)
        )
        for r in result.rules.collect()
    }
    assert rules == MINING_RULES


def test_rule_count_zero_is_a_row(spark):
    b = spark.createDataFrame([(["a"],), (["b"],)], "items array<string>")
    rules = mining.mine(b, 0.9, 0.5).rules
    assert mining.rule_count(rules).collect()[0]["n_rules"] == 0


def test_layout_from_few_itemsets(spark):
    itemsets = spark.createDataFrame(
        [(["a"], 5), (["b"], 4), (["a", "b"], 3)], "items array<string>, freq long"
    )
    pri = layout.itemset_priority(itemsets, 10)
    rows = {(r["priority"], r["rank"]): r["itemset"] for r in pri.collect()}
    assert rows == {
        ("high", 1): "a", ("high", 2): "b", ("high", 3): "a,b",
        ("low", 1): "a,b", ("low", 2): "b", ("low", 3): "a",
    }
    sections = layout.layout_suggestions(pri, 2).collect()
    by_section = Counter(r["section"] for r in sections)
    assert by_section == {
        "Central Placement": 2, "Near Checkouts": 1, "Near Each Other": 2, "Low Priority Corners": 3,
    }
    near = sorted(r["item"] for r in sections if r["section"] == "Near Each Other")
    assert near == ["a + b", "b + a,b"]


def test_layout_of_nothing_is_empty(spark):
    itemsets = spark.createDataFrame([], "items array<string>, freq long")
    pri = layout.itemset_priority(itemsets, 10)
    assert pri.count() == 0
    assert layout.priority_placement(pri).count() == 0
    assert layout.layout_suggestions(pri).count() == 0


def test_rule_suggestions_small(spark):
    owned = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "a"), (None, "b"), (None, "c")],
        "member_number long, item_description string",
    )
    rules = spark.createDataFrame(
        [(["a"], ["c"], 0.5), (["a", "b"], ["c"], 0.9), (["b"], ["a"], 0.4), (["c"], ["b"], 0.3)],
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    got = {(r["member_number"], r["item"]): r["confidence"] for r in mining.rule_suggestions(owned, rules).collect()}
    assert got == {(1, "c"): 0.9, (2, "c"): 0.5, (None, "a"): 0.4}


def test_basket_size_counts(spark):
    # Made-up lines: a repeated item, an all-null visit, a null member and a null date.
    rows = [
        (1, "2015-01-02", "milk"),
        (1, "2015-01-02", "milk"),
        (1, "2015-01-02", "bread"),
        (1, "2015-01-03", None),
        (None, "2015-01-02", "milk"),
        (None, "2015-01-02", "eggs"),
        (2, None, "milk"),
        (2, "bad-date", "eggs"),
        (3, "2015-02-01", "soda"),
    ]
    lines = spark.createDataFrame(rows, "member_number long, purchase_date string, item_description string")
    got = {
        r["basket_size"]: r["n_visits"]
        for r in bk.basket_size_counts(enrich.with_parsed_date(lines)).collect()
    }
    # Member 2's null date and unparsable date are one visit (both parse to null).
    assert got == {2: 3, 0: 1, 1: 1}


def test_rule_lift_report_keeps_lift_above_one_sorted(spark):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.5, 1.5, 0.1), (["b"], ["a"], 0.4, 0.8, 0.1), (["a"], ["c"], 0.5, 1.5, 0.1),
         (["c"], ["a"], 0.3, 1.0, 0.1), (["b"], ["c"], 0.9, 2.0, 0.1)],
        "antecedent array<string>, consequent array<string>, confidence double, lift double, support double",
    )
    got = [
        (r["antecedent"], r["consequent"])
        for r in mining.rules_above_lift(rules).collect()
    ]
    assert got == [(["b"], ["c"]), (["a"], ["b"]), (["a"], ["c"])]
