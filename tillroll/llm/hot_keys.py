"""Joins on a key that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000  # a key is hot if it has more than one row in this many; there can't be more hot keys than that


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """`rows` left-joined with `facts`, which has one row for each `key` and how many `rows` have it in `count`.

    The facts of hot keys, at most `HOT_KEYS` rows whatever the size of the table, are broadcast, so their rows stay where
    they are. All others are shuffled, and no task gets a large share of them. A null key has no facts. `rows` should be
    a saved table, since it is read twice. `count` is left out of the result.
    """
    total = rows.where(F.col(key).isNotNull()).count()
    hot = F.col(count) * HOT_KEYS > total
    few = facts.where(hot).drop(count)
    spread = rows.join(F.broadcast(few), key)
    rest = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return spread.unionByName(rest.join(facts.where(~hot).drop(count), key, "left").select(spread.columns))
