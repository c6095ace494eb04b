"""Association rules that chance doesn't explain: exact tests with control of the false discovery rate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.mining import rule_counts
from tillroll.session import materialize


def log10_tail(total: int, marked: int, drawn: int, found: int) -> float:
    """Decimal logarithm of the chance that `drawn` of `total` baskets hold at least `found` of the `marked` ones.

    Adds up the hypergeometric distribution from `found` on, leaving out terms too small to count, so the work
    grows with its spread and not with its range.
    """
    last = min(marked, drawn)
    spread = math.sqrt(drawn * (marked / total) * (1 - marked / total)) + 1
    mean = drawn * marked / total
    first = max(found, drawn + marked - total, int(mean - 40 * spread))
    last = min(last, max(first, int(mean)) + int(40 * spread) + 40)

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    start = choose(marked, first) + choose(total - marked, drawn - first) - choose(total, drawn)
    k = np.arange(first, last, dtype=float)
    steps = np.log((marked - k) * (drawn - k)) - np.log((k + 1) * (total - marked - drawn + k + 1))
    terms = np.concatenate(([0.0], np.cumsum(steps)))
    top = terms.max()
    return min(0.0, (start + top + math.log(np.exp(terms - top).sum())) / math.log(10))


@F.pandas_udf(T.DoubleType())
def _log10_p(total: pd.Series, marked: pd.Series, drawn: pd.Series, found: pd.Series) -> pd.Series:
    return pd.Series([log10_tail(*map(int, row)) for row in zip(total, marked, drawn, found)], dtype=float)


def significant_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float, rate: float = 0.05) -> DataFrame:
    """Rules whose items meet more often than chance allows, at most a share `rate` of them by coincidence.

    `itemsets` are all frequent itemsets of `n_baskets` baskets. A rule X -> y is tested against drawing the baskets of y at
    random. All pairs of a frequent X and a frequent y outside it count as tests (Benjamini-Hochberg), whether or not
    they became rules. Returns `antecedent`, `consequent`, `lift` and `log10_p`.
    """
    sizes = itemsets.agg(F.count("*"), F.count_if(F.size("items") == 1), F.sum(F.size("items"))).first()
    tests = sizes[0] * sizes[1] - (sizes[2] or 0)
    counts = rule_counts(itemsets).where(F.col("n_both") / F.col("n_antecedent") >= min_confidence)
    n = F.lit(n_baskets)
    lift = F.col("n_both") * n.cast("double") / (F.col("n_antecedent") * F.col("n_item"))
    chance = _log10_p(n, F.col("n_antecedent"), F.col("n_item"), F.col("n_both"))
    rules = materialize(
        counts.select("antecedent", F.array("item").alias("consequent"), lift.alias("lift"), chance.alias("log10_p"))
    )
    # The largest k for which at least k rules reach the k-th threshold: k falls until that holds.
    kept, before = rules.count(), None
    while kept and kept != before:
        limit = math.log10(rate * kept / tests)
        before, kept = kept, rules.where(F.col("log10_p") <= limit).count()
    return rules.where(F.col("log10_p") <= limit) if kept else rules.limit(0)
