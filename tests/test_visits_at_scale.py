"""Visit jobs move and keep little: their work is done where a visit's lines meet."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from tillroll.functions.calendar import parse_iso_date
from tillroll.operators import baskets, sequences

LINES = "member_number long, purchase_date string, item_description string"


def test_visit_baskets_are_built_with_one_shuffle(spark):
    lines = spark.createDataFrame([(1, "2015-01-01", "soda"), (1, "2015-01-01", "soda"), (None, "x", None)], LINES)
    visits = baskets.visit_baskets(lines)
    plan = StringIO()
    with redirect_stdout(plan):
        visits.explain()
    assert plan.getvalue().count("Exchange") == 1
    assert sorted(row["items"] for row in visits.collect()) == [[], ["soda"]]


def test_a_member_s_lines_are_sets_before_the_shuffle(spark):
    lines = spark.createDataFrame([(1, "x", "tea"), (1, "y", "tea"), (1, "y", "jam"), (2, "x", None), (None, "x", "tea")], LINES)
    members = baskets.member_baskets(lines)
    plan = StringIO()
    with redirect_stdout(plan):
        members.explain()
    assert plan.getvalue().count("Exchange") == 1 and "partial_collect_set" in plan.getvalue()
    assert sorted(row["items"] for row in members.collect()) == [[], ["jam", "tea"], ["tea"]]


def test_dates_with_white_space_are_no_dates(spark):
    texts = ["2015-02-28", "2015-02-28\n", " 2015-02-28", "2015-02-30", "2015/02/28", None]
    dates = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_iso_date("text")).collect()
    assert [date is not None for (date,) in dates] == [True, False, False, False, False, False]


def test_next_visit_rules_keep_pairs_of_items_and_not_lines(spark, monkeypatch):
    # Made-up cards: each buys tea, then tea and jam twice over, then nothing known, then jam.
    days = [("2015-01-01", ["tea"]), ("2015-01-02", ["tea", "jam", "jam"]), ("2015-01-03", [None]), ("2015-01-04", ["jam"])]
    lines = [(member, day, item) for member in range(50) for day, items in days for item in items]
    lines += [(None, "2015-01-01", "tea"), (1, "no date", "tea"), (1, "2015-01-05", "rare")]
    kept = []
    keep = sequences.materialize
    monkeypatch.setattr(sequences, "materialize", lambda rows: kept.append(keep(rows)) or kept[-1])
    rules = sequences.next_visit_rules(spark.createDataFrame(lines, LINES), 0.1, 0.05).collect()
    found = {(r["item"], r["next_item"]): (r["n"], round(r["confidence"], 9), round(r["lift"], 9)) for r in rules}
    # 151 steps; 100 begin with tea and 51 with jam; 50 lead to tea and 100 to jam.
    assert found == {("tea", "tea"): (50, 0.5, 1.51), ("tea", "jam"): (50, 0.5, 0.755)}
    assert kept and max(rows.count() for rows in kept) <= 9
