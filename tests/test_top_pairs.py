"""Live top pairs against exact counts: restarts, repeated batches, a busy member and a small summary. Items are made up."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter
from itertools import combinations
from tillroll.streaming import top_pairs


def _exact(lines: list[tuple]) -> Counter:
    members: dict = {}
    for member, item in lines:
        if item is not None:
            members.setdefault(member, []).append(item)
    return Counter(tuple(sorted(pair)) for items in members.values() for pair in combinations(items, 2))


def _found(spark, root: str, top: int = 10) -> list[tuple]:
    return [(tuple(row.item_pair.split(",")), row.n) for row in top_pairs.read_top_pairs(spark, root + "/sink", top).orderBy("rank").collect()]


def test_busy_members_are_split_without_loss(spark):
    rows = [(None, f"{n:02}", n % 3, n % 2) for n in range(20)] + [(7, "x", 2, 0), (7, "y", 0, 3)]
    counts = spark.createDataFrame(rows, "member_number long, item string, before long, new long")
    before = _exact([(m, item) for m, item, old, _ in rows for _ in range(old)])
    after = _exact([(m, item) for m, item, old, new in rows for _ in range(old + new)])
    for target in (3, 256):
        found = {(r.item_a, r.item_b): r.n for r in top_pairs.pair_gains(counts, target).collect()}
        assert found == dict(after - before)
