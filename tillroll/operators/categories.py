"""Suggested categories for items that the taxonomy doesn't list, learned from those that it does.

Names come first: an item takes the category whose listed items have the most similar names, by shared words and letter
runs, rare ones weighing more. Where no listed name is similar enough, the item takes the category that it shares visits
with more often than chance has it. An item's own taxonomy entries never count towards its suggestion, so how well the
suggestions do can be read off the listed items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import VISIT_KEYS
from tillroll.operators.enrich import ITEM, first_match_taxonomy
from tillroll.operators.joins import checked_broadcast
from tillroll.session import materialize

# Names decide where the cubed similarities of a category's items add up to this.
LEAST_NAME_SCORE = 0.02


def name_parts(item: str) -> Column:
    """Distinct words of a name and its runs of 3 to 5 letters, whatever its case and spacing."""
    plain = F.trim(F.regexp_replace(F.lower(item), r"\s+", " "))
    words = F.transform(F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{N}]+)")), lambda word: F.concat(F.lit("="), word))
    spaced = F.concat(F.lit(" "), plain, F.lit(" "))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(spaced))
        return F.filter(F.transform(starts, lambda at: F.substr(spaced, at, F.lit(n))), lambda run: F.length(run) == n)

    return F.array_distinct(F.concat(words, runs(3), runs(4), runs(5)))


def _name_scores(items: DataFrame, listed: DataFrame) -> DataFrame:
    """`item`, `category`, `by_name`: cubed cosines of the item's name with those of the category's other items, summed."""
    known = listed.select("listed", "category", F.explode(name_parts("listed")).alias("part"))
    total = F.lit(listed.count()).cast("double")
    weights = known.groupBy("part").agg((F.log(total / F.count("*")) ** 2).alias("weight"))
    known = materialize(known.join(weights, "part"))
    lengths = known.groupBy("listed").agg(F.sqrt(F.sum("weight")).alias("listed_length"))
    parts = items.select("item", F.explode(name_parts("item")).alias("part"))
    pairs = (
        parts.join(checked_broadcast(known), "part")
        .groupBy("item", "listed", "category")
        .agg(F.sum("weight").alias("shared"))
        .join(checked_broadcast(lengths), "listed")
    )
    own = parts.join(checked_broadcast(weights), "part").groupBy("item").agg(F.sqrt(F.sum("weight")).alias("length"))
    cosine = F.try_divide("shared", F.col("length") * F.col("listed_length"))
    others = pairs.where("item <> listed").join(own, "item")
    return others.groupBy("item", "category").agg(F.sum(cosine**3).alias("by_name"))


def _visit_scores(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """`item`, `category`, `by_visit`: how far the category's items in the item's visits exceed what chance has there.

    Both are counted without the item itself.
    """
    keys = list(VISIT_KEYS)
    bought = lines.where(F.col(ITEM).isNotNull()).select(*keys, F.col(ITEM).alias("item")).distinct()
    bought = materialize(bought.join(checked_broadcast(listed), F.col("item") == F.col("listed"), "left").drop("listed"))
    held = bought.where("category is not null").groupBy(*keys, "category").agg(F.count("*").alias("n"))
    held = held.select(*(F.col(key).alias(f"_{key}") for key in keys), F.col("category").alias("near"), "n")
    together = F.lit(True)
    for key in keys:
        together = together & F.col(key).eqNullSafe(F.col(f"_{key}"))
    own = F.coalesce(F.col("category") == F.col("near"), F.lit(False)).cast("int")
    near = bought.join(held, together).groupBy("item", "near").agg(F.sum(F.col("n") - own).alias("n"))
    sizes = checked_broadcast(bought.where("category is not null").groupBy("category").agg(F.count("*").alias("size")))
    all_near = near.groupBy("item").agg(F.sum("n").alias("item_n"))
    itself = bought.where("category is not null").groupBy("item", "category").agg(F.count("*").alias("itself"))
    sized = near.join(sizes, F.col("near") == sizes["category"]).drop("category").join(all_near, "item")
    sized = sized.join(itself, "item", "left").where(F.col("n") > 0)
    total = bought.where("category is not null").count()
    chance = (F.col("size") - F.when(F.col("category") == F.col("near"), F.col("itself")).otherwise(0)) / (
        F.lit(total) - F.coalesce("itself", F.lit(0))
    )
    expected = F.col("item_n") * chance
    return sized.select("item", F.col("near").alias("category"), ((F.col("n") - expected) / F.sqrt(expected + 1)).alias("by_visit"))


def _largest_category(listed: DataFrame) -> Column:
    """The category with the most listed items besides the row's own, which `listed_category` counts in."""
    sizes = listed.groupBy("category").agg(F.count("*").alias("n"))
    top = sizes.orderBy(F.desc("n"), "category").limit(2).collect()  # one item moves no other category to the top
    if not top:
        return F.lit(None).cast("string")
    own = F.coalesce(F.col("listed_category"), F.lit(""))
    ranked = [F.struct((own == c.category).cast("int") - c.n, F.lit(c.category).alias("category")) for c in top]
    return F.array_min(F.array(*ranked))["category"]


def suggest_categories(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """`item`, `listed_category` and `suggested_category` of every distinct non-null item of purchase `lines`.

    `lines` have a parsed date. Ties go to the first category by code point. An item without any sign, such as a name of
    its own that is never bought with others, gets the category with the most other listed items. The suggestion is null
    only if the taxonomy is empty.
    """
    first = first_match_taxonomy(taxonomy)
    listed = materialize(first.select(F.col("_tax_item").alias("listed"), "category"))
    items = materialize(lines.where(F.col(ITEM).isNotNull()).select(F.col(ITEM).alias("item")).distinct())
    names = _name_scores(items, listed).where(F.col("by_name") >= LEAST_NAME_SCORE)
    visits = _visit_scores(lines, listed)

    def best(scores: DataFrame, score: str, name: str) -> DataFrame:
        order = F.struct((-F.col(score)).alias("order"), "category")
        return scores.groupBy("item").agg(F.min(order)["category"].alias(name))

    known = items.join(checked_broadcast(listed), F.col("item") == F.col("listed"), "left").drop("listed")
    known = known.withColumnRenamed("category", "listed_category")
    found = known.join(best(names, "by_name", "_name"), "item", "left").join(best(visits, "by_visit", "_visit"), "item", "left")
    return found.select("item", "listed_category", F.coalesce("_name", "_visit", _largest_category(listed)).alias("suggested_category"))
