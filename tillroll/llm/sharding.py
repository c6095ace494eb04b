"""Shards by a hierarchical weighted hash tree: a document descends from region to rack to shard.

At each level the document draws a number for every branch, exponentially distributed with the branch's weight as its
rate, and follows the smallest. A branch is thus chosen in proportion to its weight, and a draw depends on nothing but
the document's id and the branch. If the weight of one shard changes, documents move only between its region and others,
its rack and others in the region, or itself and others in the rack; everything else stays where it is.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.store import saved

BUCKET_ROWS = 50_000  # rows numbered by one task at a time, about


class Shard(NamedTuple):
    region: str
    rack: str
    weight: float = 1.0


def even_shards(count: int, rack: int = 4, region: int = 8) -> list[Shard]:
    """`count` equal shards, in racks of 4 and regions of 8.

    A shard that opens a new region takes documents only into itself, for no other region changes its weight.
    """
    return [Shard(f"region {i // region}", f"rack {i // rack}") for i in range(count)]


def _choose(key: str, branches: dict[tuple, float]) -> Column:
    """The branch with the smallest draw, ties to the first; a branch without weight is never chosen."""
    draws = []
    for place, (branch, weight) in enumerate(branches.items()):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit("/".join(map(str, branch))), F.col(key)), 12)
            draw = -F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(weight))
            draws.append(F.struct(draw.alias("draw"), F.lit(place).alias("place"), F.lit(branch[-1]).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def with_shard(docs: DataFrame, shards: list[Shard], name: str = "shard", key: str = "doc_id") -> DataFrame:
    """`docs` with the number of each row's shard: its place in `shards`, at least one of which has weight.

    Rows with equal `key` share a shard; so do all rows with a null one.
    """
    levels: list[dict[tuple, dict[tuple, float]]] = [{}, {}, {}]
    for number, shard in enumerate(shards):
        if shard.weight > 0:
            path = (shard.region, shard.rack, number)
            for depth, level in enumerate(levels):
                branches = level.setdefault(path[:depth], {})
                branches[path[: depth + 1]] = branches.get(path[: depth + 1], 0.0) + shard.weight
    own = [f"_{name}_region", f"_{name}_rack", name]
    for depth, level in enumerate(levels):
        chosen = F.lit(None)
        for above, branches in level.items():
            here = F.lit(True)
            for column, branch in zip(own, above):
                here &= F.col(column) == branch
            chosen = F.when(here, _choose(key, branches)).otherwise(chosen)
        docs = docs.withColumn(own[depth], chosen)
    return docs.drop(*own[:2])


def with_slots(rows: DataFrame, group: str, copies: str) -> DataFrame:
    """Number the rows of each `group` from 0 without gaps, each standing for `copies` equal rows, which are written out.

    Rows are numbered in hashed buckets of bounded size, and each bucket starts where the one before it ends, so no task
    holds a whole group. The numbers depend on the rows alone, not on how they are stored.
    """
    columns = [c for c in rows.columns if c != copies]
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    sizes = rows.groupBy(group, "_bucket").agg(F.sum(copies).alias("_size"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_first", F.coalesce(F.sum(copies).over(inside), F.lit(0))).join(starts, [group, "_bucket"])
    first = F.col("_start") + F.col("_first")
    # Copies are written out in steps, so that no array grows with their number.
    steps = placed.select(*columns, first.alias("_from"), (first + F.col(copies) - 1).alias("_to"))
    steps = steps.select(*columns, "_to", F.explode(F.expr("sequence(_from, _to, 10000L)")).alias("_from"))
    return steps.select(*columns, F.explode(F.expr("sequence(_from, least(_to, _from + 9999))")).alias("slot"))


def shard_documents(docs: DataFrame, shards: list[Shard], grown: list[Shard]) -> DataFrame:
    """Shard of every document by its id, its slot there, and its shard in a second, grown set of shards.

    Reads `doc_id` and `text`. Returns `doc_id`, `size` (UTF-8 bytes of the text and 1; a null text has none),
    `text_crc32`, `law` (`key`: id and shards alone decide), `shard`, `slot` (0, 1, ... in each shard) and
    `grown_shard`, one row per input row. Rows that repeat an id share its shard and have slots of their own; a null id
    is an id like any other. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    rows = saved(with_shard(with_shard(rows, shards), grown, "grown_shard"), "shards")
    columns = ["doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"]
    return with_slots(rows, "shard", "copies").select(*columns)
