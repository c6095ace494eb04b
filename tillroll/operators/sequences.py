"""What members buy from one visit to the next."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import DATE, ITEM, with_parsed_date
from tillroll.session import materialize


def next_visit_rules(p: DataFrame, min_support: float, min_confidence: float, item_col: str = ITEM) -> DataFrame:
    """Pairs (item, next_item): bought in one visit, and in the same member's following visit.

    A step is a visit with the member's next one by date. `n` counts steps that hold the pair,
    `confidence` is their share of the steps that begin with the item, and `lift` compares that with how common
    the next item is. Lines without a member or a date are left out; equal items make repeat purchases.

    Only items frequent enough for a rule are paired, each as a number, and a visit meets the next one as a whole: a
    shared card costs at most what its days and these items allow.
    """
    often = p.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("item")).agg(F.count("*").alias("lines"))
    lines = with_parsed_date(p).where(F.col("member_number").isNotNull() & F.col(DATE).isNotNull())
    lines = lines.select("member_number", F.col(DATE).alias("visit"), F.col(item_col).alias("item"))
    visits_of = lines.groupBy("member_number").agg(F.count_distinct("visit").alias("visits"))
    total = visits_of.agg(F.sum(F.col("visits") - 1)).first()[0] or 0
    least = math.ceil(min_support * total)
    often = sorted(row["item"] for row in often.where(F.col("lines") >= least).collect())
    names = p.sparkSession.createDataFrame(list(enumerate(often, 1)), "code int, item string")

    # Every visit holds the code 0 once, so pairs with it count the steps that hold the other item.
    coded = lines.join(F.broadcast(names), "item", "left").select("member_number", "visit", "code")
    visits = coded.repartition("member_number", "visit").distinct().groupBy("member_number", "visit")
    visits = visits.agg(F.concat(F.collect_list("code"), F.array(F.lit(0))).alias("codes"))
    following = F.lead("codes").over(Window.partitionBy("member_number").orderBy("visit"))
    steps = visits.select("codes", following.alias("next_codes")).where("next_codes is not null")
    pairs = steps.select(F.explode("codes").alias("code"), "next_codes").select("code", F.explode("next_codes").alias("next_code"))
    pairs = materialize(pairs.groupBy("code", "next_code").agg(F.count("*").alias("n")))

    first = pairs.where("next_code = 0").select("code", F.col("n").alias("n_first"))
    second = pairs.where("code = 0").select("next_code", F.col("n").alias("n_second"))
    rules = pairs.where((F.col("n") >= least) & (F.col("code") > 0) & (F.col("next_code") > 0)).join(first, "code").join(second, "next_code")
    rules = rules.join(names, "code").join(names.select(F.col("code").alias("next_code"), F.col("item").alias("next_item")), "next_code")
    confidence = F.col("n") / F.col("n_first")
    return rules.where(confidence >= min_confidence).select(
        "item", "next_item", "n", confidence.alias("confidence"), (confidence * total / F.col("n_second")).alias("lift")
    )
