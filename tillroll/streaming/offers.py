"""Live offers: what mined rules suggest for each visit, kept up to date as till files land.

The stream keeps the set of items of every visit in its state store, so a late line joins its visit, however many files
later it comes, and a line that is delivered again changes nothing. Each micro-batch looks only at the visits that it
touched: every item of a basket fetches the rules filed under it, and those whose antecedent the basket holds suggest
their item. State grows with the number of visits; on a cluster, keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.baskets import VISIT_KEYS
from tillroll.operators.enrich import ITEM
from tillroll.operators.joins import checked_broadcast
from tillroll.session import materialize
from tillroll.streaming.feed import read_purchase_stream


def filed_rules(rules: DataFrame) -> DataFrame:
    """Rules filed under one item of their antecedent, that which the fewest antecedents hold.

    A basket then fetches few rules that don't fit it, even if most rules are about one popular item.
    """
    parts = rules.select("antecedent", F.explode("antecedent").alias("_filed"))
    uses = parts.groupBy("_filed").agg(F.count("*").alias("_uses"))
    rarest = parts.join(uses, "_filed").groupBy("antecedent").agg(F.min(F.struct("_uses", "_filed"))["_filed"].alias("_filed"))
    return rules.join(rarest, "antecedent").select("_filed", "antecedent", F.col("consequent")[0].alias("_item"), "confidence")


def basket_offers(visits: DataFrame, rules: DataFrame, top: int = 2) -> DataFrame:
    """The `top` items that rules suggest most strongly for each visit, as an array `offers` of (item, confidence).

    `visits` has the visit keys and a set `items`; `rules` come from `filed_rules`. An item the basket holds is never offered.
    The highest confidence of an item's rules counts, ties go to the smaller item. Visits without suggestions have an
    empty array.
    """
    asked = visits.select(*VISIT_KEYS, "items", F.explode_outer("items").alias("_own"))
    fits = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("_item"))
    found = asked.join(rules, (F.col("_own") == F.col("_filed")) & fits, "left")
    found = found.groupBy(*VISIT_KEYS, "_item").agg(F.max("confidence").alias("_confidence"))
    ranked = F.when(F.col("_item").isNotNull(), F.struct((-F.col("_confidence")).alias("order"), F.col("_item").alias("item")))
    best = F.slice(F.array_sort(F.collect_list(ranked)), 1, top)
    offers = F.transform(best, lambda o: F.struct(o["item"].alias("item"), (-o["order"]).alias("confidence")))
    return found.groupBy(*VISIT_KEYS).agg(offers.alias("offers"))


OFFERS_SCHEMA = "member_number bigint, purchase_date date, offers array<struct<item: string, confidence: double>>, batch_id bigint"


def start_basket_offers(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    rules: DataFrame,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    top: int = 2,
) -> StreamingQuery:
    """Append the offers of every visit that new files touch to ``sink``; `read_offers` gives the current ones.

    ``rules`` are association rules (antecedent, consequent, confidence). A restart on the same ``checkpoint`` goes on
    with all baskets known; with other rules, visits touched from then on follow the new ones.
    """
    filed = checked_broadcast(materialize(filed_rules(rules)))
    spark.createDataFrame([], OFFERS_SCHEMA).write.mode("append").parquet(sink)  # readable before the first offer
    feed = read_purchase_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    visits = feed.groupBy(*VISIT_KEYS).agg(F.collect_set(ITEM).alias("items"))

    def append_offers(touched: DataFrame, batch_id: int) -> None:
        offers = basket_offers(touched, filed, top).withColumn("batch_id", F.lit(batch_id).cast("long"))
        offers.write.mode("append").parquet(sink)

    writer = visits.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append_offers)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_offers(spark: SparkSession, sink: str) -> DataFrame:
    """Current offers, one row per visit and rank: those of the last batch that touched the visit.

    A batch that was written twice after a failure gives the same offers twice, which changes nothing.
    """
    updates = spark.read.schema(OFFERS_SCHEMA).parquet(sink)
    latest = updates.groupBy(*VISIT_KEYS).agg(F.max_by("offers", "batch_id").alias("offers"))
    placed = latest.select(*VISIT_KEYS, F.posexplode("offers").alias("place", "offer"))
    return placed.select(*VISIT_KEYS, (F.col("place") + 1).alias("rank"), "offer.item", "offer.confidence")
