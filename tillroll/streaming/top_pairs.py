"""Live ranking of the item pairs that members buy most often, within a stated error.

Each micro-batch adds its lines to a log of (member, item) counts and works out how much the pairs of the members it
touched gain. The gains go into a summary of at most `kept` pairs. When more come together, the count of the first pair
that no longer fits is taken off all of them. Each unit taken off one pair is taken off `kept` others too, so over the
stream's whole life a count falls short by at most (all pairs' true counts) / (`kept` + 1), however the files were split
into batches. Counts are never too high.

Both tables are append-only, and a batch reads only what earlier batches wrote. A batch that is repeated after a failure
writes the same rows again, which readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.enrich import ITEM
from tillroll.operators.pairs import TARGET_ITEMS_PER_TASK
from tillroll.streaming.feed import read_purchase_stream

KEPT_PAIRS = 4000  # counts fall short by at most a 4001st of all pairs' counts: 0.025%
COUNTS_SCHEMA = "member_number bigint, item string, n bigint, batch_id bigint"
PAIRS_SCHEMA = "item_a string, item_b string, n bigint, batch_id bigint"


def pair_gains(counts: DataFrame, target_items: int = TARGET_ITEMS_PER_TASK) -> DataFrame:
    """How much each pair `item_a` <= `item_b` gains (`n`) when members' counts grow.

    `counts` has one row per `member_number` (null is one member) and `item`, with the lines `before` and the `new` ones.
    With c lines of either item, a pair counts c(a) * c(b) for a member, and an item with itself c * (c - 1) / 2. Only
    items with new lines look for partners; a member with many of them is split over tasks.
    """
    grown = F.count_if(F.col("new") > 0).over(Window.partitionBy("member_number"))
    sized = counts.withColumn("tasks", F.ceil(grown / F.lit(target_items)).cast("int"))
    left = sized.where("new > 0").select(
        F.col("member_number").alias("member"), F.col("item").alias("grown"), F.col("before").alias("grown_before"),
        F.col("new").alias("gain"), F.pmod(F.xxhash64("item"), F.col("tasks")).cast("int").alias("task"),
    )
    right = sized.where("tasks > 0").withColumn("task_r", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    met = left.join(right.hint("merge"), F.col("member").eqNullSafe(F.col("member_number")) & (F.col("task") == F.col("task_r")))
    # Where both items grew, they meet twice: once with the partner's count before, once with that after.
    gained = (
        F.when(F.col("grown") < F.col("item"), F.col("gain") * (F.col("before") + F.col("new")))
        .when(F.col("grown") > F.col("item"), F.col("gain") * F.col("before"))
        .otherwise(F.expr("gain * grown_before + (gain * (gain - 1)) div 2"))
    )
    pairs = met.select(F.least("grown", "item").alias("item_a"), F.greatest("grown", "item").alias("item_b"), gained.alias("n"))
    return pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("n")).where("n > 0")


def summarised(pairs: DataFrame, kept: int) -> DataFrame:
    """The `kept` pairs with the highest sums of `n`, less that of the next one."""
    order = (F.desc("n"), F.asc("item_a"), F.asc("item_b"))
    top = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("n")).orderBy(*order).limit(kept + 1)
    place = F.row_number().over(Window.orderBy(*order))  # over kept + 1 rows
    excess = F.coalesce(F.max(F.when(F.col("place") > kept, F.col("n"))).over(Window.partitionBy()), F.lit(0))
    return top.withColumn("place", place).withColumn("n", F.col("n") - excess).where(F.col("place") <= kept).drop("place")


def _latest(updates: DataFrame) -> DataFrame:
    """Pairs of the last batch in `updates`."""
    last = updates.agg(F.max("batch_id")).first()[0]
    return updates.where(F.col("batch_id") == F.lit(last)).distinct()


def start_top_pairs(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kept: int = KEPT_PAIRS,
) -> StreamingQuery:
    """Keep the summary under ``sink`` current; `read_top_pairs` ranks it.

    Lines without an item are left out, every other line counts, also if it is delivered again. A restart on the same
    ``checkpoint`` and ``sink`` goes on where the last run stopped.
    """
    log, summary = f"{sink}/counts", f"{sink}/pairs"
    for path, schema in ((log, COUNTS_SCHEMA), (summary, PAIRS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)  # readable before the first batch
    feed = read_purchase_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    lines = feed.where(F.col(ITEM).isNotNull()).select("member_number", F.col(ITEM).alias("item"))

    def add(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(batch_id).cast("long")
        counted = batch.groupBy("member_number", "item").agg(F.count("*").alias("n"))
        counted.withColumn("batch_id", own).write.mode("append").parquet(log)
        known = spark.read.schema(COUNTS_SCHEMA).parquet(log).where(F.col("batch_id") <= own)
        touched = known.where(F.col("batch_id") == own).select(F.col("member_number").alias("touched")).distinct()
        known = known.join(touched, F.col("member_number").eqNullSafe(F.col("touched")), "left_semi").distinct()
        is_new = F.col("batch_id") == own
        counts = known.groupBy("member_number", "item").agg(
            F.sum(F.when(is_new, 0).otherwise(F.col("n"))).alias("before"), F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("new")
        )
        earlier = _latest(spark.read.schema(PAIRS_SCHEMA).parquet(summary).where(F.col("batch_id") < own)).drop("batch_id")
        merged = summarised(earlier.unionByName(pair_gains(counts)), kept)
        merged.withColumn("batch_id", own).write.mode("append").parquet(summary)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_top_pairs(spark: SparkSession, sink: str, top: int = 10) -> DataFrame:
    """The `top` pairs as `rank`, `item_pair` ('a,b' with a <= b) and `n`, the count found; ties by the items' order."""
    pairs = _latest(spark.read.schema(PAIRS_SCHEMA).parquet(f"{sink}/pairs"))
    order = (F.desc("n"), F.asc("item_a"), F.asc("item_b"))
    best = pairs.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return best.select("rank", F.concat_ws(",", "item_a", "item_b").alias("item_pair"), "n")
