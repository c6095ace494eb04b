"""Groups of linked nodes: union-find inside tasks, joined across tasks by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved


class UnionFind:
    """Disjoint sets of the numbers 0 to n-1; a set's root is its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _contract(links: DataFrame) -> DataFrame:
    """One pass over links (a > b): neighbours move to the lowest node seen next to them."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.union(links).distinct()
    low = _lowest_neighbour(large)
    moved = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def group_links(links: DataFrame) -> DataFrame:
    """`(node, root)` for every linked node; the root is the smallest node of its group.

    `links` has two columns of one orderable type, in any direction; repeats and self-links are
    harmless. Each pass is saved; the passes grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, before = saved(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before or not now[0]:
            break
        before, links = now, saved(_contract(links), "links")
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root"))
    )
