"""Jobs over item descriptions: tokens, TF-IDF vectors, similarity and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import similarity as sim
from tillroll.operators.enrich import ITEM
from tillroll.session import materialize
from tillroll.sources.tables import purchases_in

# Sample purchase of the content-based recommendation report.
SAMPLE_PURCHASE = ("baby spinach", "greek yogurt")
TOP_N = 2


def _items(spark: SparkSession, tables: str) -> DataFrame:
    return purchases_in(spark, tables).select(ITEM)


def item_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every distinct item description."""
    return sim.item_tokens(_items(spark, tables))


def item_term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Hashed term counts of every distinct item description."""
    return sim.item_term_frequency(_items(spark, tables))


def item_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Line-weighted TF-IDF vectors of every distinct item description."""
    return sim.item_vectors(_items(spark, tables))


def item_candidate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every ordered pair of two different items."""
    return sim.candidate_pairs(sim.distinct_items(_items(spark, tables)))


def item_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Dot-product similarity of every ordered pair of different items."""
    return sim.item_similarity(sim.item_vectors(_items(spark, tables)), mode="dot")


def item_similarity_first_component(spark: SparkSession, tables: str) -> DataFrame:
    """Product of the bucket-0 weights of every ordered pair of different items."""
    return sim.item_similarity(sim.item_vectors(_items(spark, tables)), mode="first_component")


def similar_items_top_k(spark: SparkSession, tables: str, k: int = TOP_N) -> DataFrame:
    """The ``k`` most similar other items of every item."""
    return sim.similar_items(sim.item_vectors(_items(spark, tables)), k)


def content_recommendation_report(
    spark: SparkSession,
    tables: str,
    purchased: Sequence[str] = SAMPLE_PURCHASE,
    top_n: int = TOP_N,
) -> DataFrame:
    """The ``top_n`` items whose descriptions best match a purchase."""
    vectors = sim.item_vectors(_items(spark, tables))
    return sim.recommend_items(vectors, purchased, top_n)


def member_recommendations(spark: SparkSession, tables: str, top_n: int = TOP_N) -> DataFrame:
    """Per member, the ``top_n`` items whose descriptions best match what they bought."""
    lines = purchases_in(spark, tables).select("member_number", ITEM)
    vectors = sim.item_vectors(lines)
    neighbours = materialize(sim.similar_items(vectors, top_n))
    owned = (
        lines.filter(F.col(ITEM).isNotNull())
        .select("member_number", F.col(ITEM).alias("item"))
        .distinct()
    )
    return sim.member_recommendations(owned, neighbours, top_n)
