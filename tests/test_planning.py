"""Demand forecasts and member segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from tillroll.operators.forecast import demand_forecast
from tillroll.plans.purchases import categorised_purchases

MONTHLY = "category string, month date, n long"


def _labelled(spark, tables):
    lines = categorised_purchases(spark, tables)
    return lines.withColumn("purchase_date", F.try_to_date("purchase_date", "yyyy-MM-dd"))


def test_forecast_looks_at_no_later_line(spark):
    past = [("a", date(2014, 1, 1), 4), ("a", date(2015, 1, 1), 6), ("b", date(2014, 5, 1), 2)]
    later = [("a", date(2016, 1, 1), 99), ("new", date(2016, 2, 1), 7), ("b", date(2017, 1, 1), 5)]

    def tested(rows):
        out = demand_forecast(spark.createDataFrame(rows, MONTHLY), 2016).where("year(month) = 2016").collect()
        return {(r.category, r.month): r.forecast for r in out}

    assert tested(past) == tested(past + later) and len(tested(past)) == 24
    assert abs(sum(tested(past).values()) - 6.0) < 1e-9  # the past year's lines; growth of 6 / 6
    assert demand_forecast(spark.createDataFrame([], MONTHLY), 2016).count() == 0
    only_new = demand_forecast(spark.createDataFrame(later, MONTHLY), 2016)
    assert only_new.count() == 0
