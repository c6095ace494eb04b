"""Pair counts equal brute-force enumeration of line pairs, whatever the salting."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import pairs

ITEMS = ["a", "b", "B", "c ", "é", "é"]


def brute_force(rows):
    by_group = {}
    for g, item in rows:
        if item is not None:
            by_group.setdefault(g, []).append(item)
    counts = Counter()
    for items in by_group.values():
        for x, y in combinations(items, 2):
            lo, hi = sorted((x, y))
            counts[f"{lo},{hi}"] += 1
    return dict(counts)


rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(ITEMS + [None])),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, target=st.sampled_from([1, 2, 256]))
def test_pair_counts_equal_brute_force(spark, rows, target):
    df = spark.createDataFrame(rows, "member_number long, item_description string")
    got = {r["item_pair"]: r["n"] for r in pairs.pair_counts(df, ["member_number"], target_items=target).collect()}
    assert got == brute_force(rows)
