"""Mixing sources to target sizes by Pareto order sampling.

A source's target is a number of times its size. The whole part of that is whole copies of all its
documents. The rest is a fixed-size sample: every document draws a uniform number U, and those with
the smallest (U / (1 - U)) / (P / (1 - P)) are taken, P being the inclusion probability, until
their words fill the rest of the target. The odds P / (1 - P) are in proportion to a document's words,
so that the sample prefers whole articles to scraps.

A source's order is cut by sums over fixed ranges of that ratio, so that only the few documents around the
cut are ever ordered together, however large the source is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.store import saved

RANGES = 4096
NEAR_CUT = 500  # documents around the cut that may be passed over so that the sum fits


def word_count(text: str = "text") -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Targets of sources: `share` of all sizes split by weight, none above `most` times its source.

    What a source can't take is shared again among the others by weight. `sizes` has `source` and
    `source_size`, `weights` has `source` and `weight`; null is a source of its own.
    """
    table = saved(
        sizes.alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
        .select("s.source", "source_size", "weight", (F.col("source_size") * most).alias("cap")),
        "sources",
    )
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = F.col("cap") <= F.col("weight") * level
        taken, open_weight = table.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        before, level = level, max(level, (share * total - (taken or 0)) / open_weight)
    return table.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in order where they still fit the gap; one more if that comes nearer."""
    rows = rows.sort_values(["ratio", "doc_id", "draw"])
    gap, taken, skipped = rows["gap"].iloc[0], [], []
    for at, size in zip(rows.index, rows["size"]):
        fits = size <= gap
        gap -= size if fits else 0
        (taken if fits else skipped).append(at)
    if skipped and rows["size"][skipped].min() < 2 * gap:
        taken.append(rows["size"][skipped].idxmin())
    return rows.loc[taken, ["source", "doc_id", "draw"]]


def _draw(seed: int) -> Column:
    """A row's random number, the same in every run; with the id, it also tells rows with other texts or sources apart."""
    return F.xxhash64(F.lit(seed), "doc_id", F.struct("source"), "text")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """How often each document goes into a mix of its sources.

    `docs` has `doc_id`, `source` and `text`; `weights` has `source` and `weight`. See
    `source_targets` for the targets. Returns one row per input row: `doc_id`, `draw` (a hash of id,
    source and text, the same in every run), `size` (words), `source_size`, `target`, `copies` and `taken`
    (words, copies counted). Null or empty texts have size 0 and are taken only as whole copies. Rows equal in id, source and text share
    their draw, and are taken or left together.
    A source without words has target 0.
    """
    sized = saved(docs.select("doc_id", "source", word_count().alias("size"), _draw(seed).alias("draw")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    part = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(part)).withColumn("odds", (part - F.col("whole")) / (1 - part + F.col("whole")))
    means = sized.where("size > 0").groupBy(F.col("source").alias("own_source")).agg(F.avg("size").alias("mean_size"))
    targets = targets.join(means, F.col("source").eqNullSafe(F.col("own_source")), "left").drop("own_source")
    targets = saved(targets, "targets").withColumnRenamed("source", "own_source")

    uniform = (F.shiftrightunsigned("draw", 11).cast("double") + 0.5) / float(1 << 53)
    odds = F.col("odds") * F.col("size") / F.col("mean_size")
    ratio = F.when(odds > 0, uniform / (1 - uniform) / odds)
    ordered = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("own_source")))
        .drop("own_source")
        .withColumn("ratio", ratio)
        .withColumn("range", F.floor(F.col("ratio") / (1 + F.col("ratio")) * RANGES))
    )
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    upto = Window.partitionBy("source").orderBy("range")
    ranges = (
        ordered.where("range is not null")
        .groupBy("source", "range")
        .agg(F.sum("size").alias("own"), F.count("*").alias("n"), F.first(rest).alias("rest"))
        .select("source", "range", "n", "own", "rest", F.sum("own").over(upto).alias("sum"))
    )
    inside = F.col("sum") <= F.col("rest")
    before = F.coalesce(F.sum(F.when(~inside, F.col("n"))).over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("source", "range", inside.alias("inside"), before.alias("before"), "rest", "own")
    gap = F.col("rest") - F.coalesce(F.sum(F.when(F.col("inside"), F.col("own"))).over(Window.partitionBy("source")), F.lit(0))
    ranges = saved(
        ranges.select(
            F.col("source").alias("own_source"), F.col("range").alias("own_range"), "inside",
            (~F.col("inside") & (F.col("before") < NEAR_CUT)).alias("near"), gap.alias("gap"),
        ),
        "ranges",
    )

    same = F.col("source").eqNullSafe(F.col("own_source")) & (F.col("range") == F.col("own_range"))
    placed = ordered.join(ranges, same, "left").drop("own_source", "own_range")
    near = placed.where("near").groupBy("source", "doc_id", "draw", "ratio", "gap").agg(F.sum("size").alias("size"))
    picked = near.groupBy("source").applyInPandas(
        _fit, sized.select("source", "doc_id", "draw").schema
    ).select(F.col("doc_id").alias("own_id"), F.col("draw").alias("own_draw"), F.lit(1).alias("picked"))
    fits = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("draw") == F.col("own_draw"))
    extra = F.when(F.coalesce("inside", F.lit(False)) | F.col("picked").isNotNull(), 1).otherwise(0)
    copies = (F.col("whole") + extra).cast("long")
    return placed.join(picked, fits, "left").select(
        "doc_id", "draw", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources of `docs` in code point order, null last, repeating the given ones."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().select("source", F.get(table, place % len(weights)).alias("weight"))


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """`docs` as the mix takes them: each row as often as `mix` says, with its columns unchanged."""
    copies = mix(docs, weights, share, most, seed).where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("own_id"), F.col("draw").alias("own_draw"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (_draw(seed) == F.col("own_draw"))
    repeated = docs.join(copies, same).withColumn("own_draw", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*(docs[c] for c in docs.columns))
