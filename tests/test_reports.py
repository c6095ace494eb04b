"""Row order, season matrix, layout delivery."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reference import duckdb_rows
from tillroll.jobs import JOBS
from tillroll.operators import reports
from tillroll.plans import reference_sql
from tillroll.plans.layout import deliver_store_layout
from tillroll.sources.tables import purchases_in

ORDERED = {
    "item_frequency": "n DESC, item NULLS FIRST",
    "top_items": "n DESC, item",
    "category_popularity": "n DESC, category",
    "uncategorised_items": "n DESC, item",
    "basket_item_frequency": "n_baskets DESC, item",
    "monthly_sales_trend": "year NULLS FIRST, month NULLS FIRST",
}


@pytest.mark.parametrize("name", ORDERED)
def test_row_order(spark, small_tables, name):
    df = JOBS[name](spark, small_tables)
    _, rows = duckdb_rows(f"SELECT * FROM ({reference_sql(name).rstrip().rstrip(';')}) ORDER BY {ORDERED[name]}", small_tables)
    assert [tuple(r) for r in df.collect()] == rows


def test_months_are_in_order_and_split_over_tasks(spark, small_tables):
    df = reports.chronological(purchases_in(spark, small_tables))
    months = [(r.year or 0, r.month or 0) for r in df.select("year", "month").collect()]
    assert months == sorted(months)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        one = reports.chronological(purchases_in(spark, small_tables).where("year = 2015 and month = 12"))
        assert one.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_season_matrix_tells_case_and_null_apart(spark):
    rows = [("2015-01-02", "Milk"), ("2015-07-02", "milk"), ("2015-07-03", "milk"), (None, None)]
    p = spark.createDataFrame(rows, "purchase_date string, item_description string")
    got = {r[0]: tuple(r)[1:] for r in reports.item_season_matrix(p).collect()}
    assert got == {"Milk": (1, 0, 0, 0), "milk": (0, 0, 2, 0), None: (0, 0, 0, 1)}


def test_store_layout_delivers_all_tables(spark, small_tables):
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "out")
    deliver_store_layout(spark, small_tables, out)
    for name in ("layout", "placement", "rule_recommendations", "section_plan"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
