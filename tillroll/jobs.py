"""Every named batch job, by name, for the command line."""

from __future__ import annotations

from tillroll.plans import baskets, layout, planning, purchases, recommend, visit_rules

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (
            purchases,
            (
                "purchase_dates", "year_month_label", "season_label", "calendar_features",
                "promotion_labels", "promotion_label_counts", "purchase_null_audit",
                "categorised_purchases", "category_popularity", "season_category_sales",
                "uncategorised_items", "chronological_purchases", "item_frequency", "top_items",
                "month_of_year_sales", "monthly_item_sales", "season_item_sales",
                "item_season_matrix", "season_share", "season_top_items", "top_item_heatmap",
                "monthly_sales_trend", "section_plan", "section_sales",
                "clean_purchases", "unusable_purchases", "item_sales_shifts", "member_retention",
                "category_suggestions",
            ),
        ),
        (
            baskets,
            (
                "visit_baskets", "member_baskets", "member_history", "member_item_counts", "next_visit_rules",
                "item_pair_counts",
                "top_item_pairs", "visit_pair_counts", "basket_item_frequency", "visit_itemsets",
                "visit_rules", "rule_count", "member_itemsets", "member_rules",
                "category_visit_rules", "season_visit_rules", "member_rule_suggestions",
                "basket_size_distribution", "rule_lift_report", "rule_backtest",
                "significant_visit_rules", "basket_completion",
            ),
        ),
        (
            recommend,
            (
                "item_tokens", "item_term_frequency", "item_tfidf", "item_candidate_pairs",
                "item_similarity", "item_similarity_first_component", "similar_items_top_k",
                "content_recommendation_report", "member_recommendations",
            ),
        ),
        (
            layout,
            ("store_layout_report", "itemset_priority", "priority_placement", "rule_recommendations"),
        ),
        (planning, ("category_demand_forecast", "member_segments", "segment_profiles")),
        (visit_rules, ("visit_rules_report",)),
    )
    for name in names
}
