"""Every job with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from reference import compare
from tillroll.jobs import JOBS
from tillroll.plans import reference_sql_names

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, small_tables, name):
    ok, msg = compare(JOBS[name](spark, small_tables), name, small_tables)
    assert ok, msg


# The odd copy holds extra nulls, repeated rows and repeated keys.
ODD_NAMES = [
    "purchase_dates", "calendar_features", "promotion_label_counts", "purchase_null_audit",
    "categorised_purchases", "category_popularity", "uncategorised_items", "item_frequency",
    "top_items", "month_of_year_sales", "season_share", "season_top_items", "visit_baskets",
    "member_baskets", "member_history", "item_pair_counts", "visit_pair_counts",
    "basket_item_frequency", "item_tokens", "visit_rules_report", "member_itemsets",
    "section_sales", "section_plan", "monthly_sales_trend", "top_item_heatmap",
    "basket_size_distribution", "rule_lift_report", "rule_backtest",
    "season_visit_rules", "item_sales_shifts", "member_retention",
]
