"""Benchmark passages in documents: SimHash windows, multi-index Hamming search, exact check.

Everything is built from Spark SQL functions. Texts become lower-cased words without punctuation,
and runs of five words.

1. Runs that some benchmark item has too are found in one pass over the texts. Each lays a window of
   the item's size over the document, so that the shared run stands where the item has it. A window
   without any shared run can't be similar to an item, so nothing is lost here.
2. Every window and item gets a 64-bit SimHash fingerprint of its runs, weighted by their number.
3. Fingerprints are cut into 8 bytes. Two that differ in at most 15 bits agree in some byte up to one
   bit, so looking up each byte and its 8 neighbours finds every pair within that radius.
4. Candidates are confirmed by the exact weighted similarity of their runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.membership import maybe_among
from tillroll.llm.rows import row_key
from tillroll.llm.store import saved
from tillroll.operators.joins import checked_broadcast

RUN_WORDS = 5
RADIUS = 15
_WINDOW = ["doc", "first", "size"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _run(words: str, at: str) -> Column:
    return F.xxhash64(*(F.get(F.col(words), F.col(at) + j) for j in range(RUN_WORDS)))


def _runs(texts: DataFrame, *keys: str) -> DataFrame:
    """One row for each run of five words in `words`: the keys, its place `at`, and its hash `run`."""
    last = F.size("words") - RUN_WORDS
    places = F.when(last >= 0, F.sequence(F.lit(0), last))  # null: explode_outer gives one row with a null place
    placed = texts.select(*keys, "words", F.explode_outer(places).alias("at"))
    return placed.select(*keys, "words", "at", _run("words", "at").alias("run")).where("at is not null")


def _fingerprints(runs: DataFrame, *keys: str) -> DataFrame:
    """SimHash of each key's runs: a bit is set if most runs, counted as often as they occur, have it."""
    sums = [F.sum(F.shiftright("run", b).bitwiseAND(1)).alias(f"b{b}") for b in range(64)]
    bits = [F.when(F.col(f"b{b}") * 2 > F.col("n"), F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)]
    value = F.lit(0).cast("long")
    for bit in bits:
        value = value.bitwiseOR(F.coalesce(bit, F.lit(0)).cast("long"))
    return runs.groupBy(*keys).agg(F.count("*").alias("n"), *sums).select(*keys, "n", value.alias("print"))


def _byte(number: int) -> Column:
    return F.shiftright("print", 8 * number).bitwiseAND(255).cast("int")


def _passages(docs: DataFrame, benchmark: DataFrame, percent: int) -> DataFrame:
    """`doc`, `item` (see `row_key`) and `similarity` of every window that is similar to an item."""
    items = benchmark.select(row_key("item_id").alias("item"), _words(F.col("text")).alias("words")).distinct()
    item_runs = saved(_runs(items, "item").drop("words"), "items")
    item_prints = _fingerprints(item_runs, "item").withColumnRenamed("n", "item_n")
    layouts = item_runs.join(item_prints.select("item", "item_n"), "item")
    layouts = layouts.select("run", F.col("at").alias("offset"), F.col("item_n").cast("int").alias("size")).distinct()

    # Documents' runs leave their words behind, and all but a few that no item has are dropped before the join.
    texts = docs.select(row_key("doc_id").alias("doc"), _words(F.col("text")).alias("words"))
    shared = _runs(texts, "doc").select("doc", "at", "run").where(maybe_among(item_runs, "run")(F.col("run")))
    first = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    laid = saved(shared.join(layouts, "run").select("doc", first.alias("first"), "size").distinct(), "laid")
    # Only the texts of documents with windows are read into them.
    texts = texts.where(maybe_among(laid, "doc")(F.col("doc")))
    inside = F.slice("words", F.col("first") + 1, F.col("size") + RUN_WORDS - 1).alias("words")
    windows = laid.join(texts.distinct(), "doc").select(*_WINDOW, inside)
    window_runs = saved(_runs(windows, *_WINDOW).select(*_WINDOW, "run"), "windows")
    prints = saved(_fingerprints(window_runs, *_WINDOW), "prints")

    near = [F.struct(F.lit(k).alias("part"), _byte(k).alias("value")) for k in range(8)]
    flips = F.array(F.lit(0), *(F.lit(1 << b) for b in range(8)))
    probes = item_prints.select("item", "item_n", F.col("print").alias("item_print"), F.explode(F.array(*near)).alias("b"))
    probes = probes.select("item", "item_n", "item_print", "b.part", "b.value", F.explode(flips).alias("flip"))
    probes = probes.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    candidates = (
        prints.select(*_WINDOW, "n", "print", F.explode(F.array(*near)).alias("b"))
        .select(*_WINDOW, "n", "print", "b.part", "b.value")
        .join(checked_broadcast(probes), ["part", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*_WINDOW, "n", "item", "item_n")
        .distinct()
    )

    counted = window_runs.groupBy(*_WINDOW, "run").agg(F.count("*").alias("here"))
    wanted = item_runs.groupBy("item", "run").agg(F.count("*").alias("there"))
    common = (
        candidates.join(counted, _WINDOW)
        .join(checked_broadcast(wanted), ["item", "run"])
        .groupBy(*_WINDOW, "item", "n", "item_n")
        .agg(F.sum(F.least("here", "there")).alias("common"))
    )
    union = F.col("n") + F.col("item_n") - F.col("common")
    similar = common.where(100 * F.col("common") >= percent * union)
    return similar.select("doc", "item", (F.col("common") / union).alias("similarity"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item, with the items they hold.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`; other columns are ignored.
    Similar: the runs of five words in the passage and the item, counted as often as they occur,
    overlap by `percent` or more (sum of the smaller counts over sum of the larger). Returns
    `doc_id`, `item_id` and `similarity`, the best of the document's passages. Texts under five
    words, empty or null have no runs: such documents hold nothing, such items are in no document.
    Repeated documents and items give one row for each pair of ids; an id with several texts holds,
    or is held, where one of them does.
    """
    found = _passages(docs, benchmark, percent)
    return found.groupBy("doc.doc_id", "item.item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` without the rows whose text holds a passage similar to a benchmark item."""
    found = _passages(docs, benchmark, percent).select(F.col("doc").alias("own_key")).distinct()
    return docs.join(found, row_key() == F.col("own_key"), "left_anti")
