"""Physical plans: no Python row evaluation, pruned scans, no line-level Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillroll.jobs import JOBS


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["item_pair_counts", "visit_baskets", "category_popularity", "top_item_heatmap",
     "promotion_label_counts", "season_top_items", "item_frequency", "section_sales"],
)
def test_no_python_evaluation_or_cartesian(spark, small_tables, name):
    plan = plan_text(JOBS[name](spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = plan_text(JOBS["promotion_label_counts"](spark, small_tables))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("purchase_date" in s and "item_description" not in s for s in schemas)


def test_top_k_is_not_a_full_sort(spark, small_tables):
    plan = plan_text(JOBS["top_items"](spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_season_top_items_limits_before_the_shuffle(spark, small_tables):
    plan = plan_text(JOBS["season_top_items"](spark, small_tables))
    assert "WindowGroupLimit" in plan
