"""Frequent itemsets, counted level by level over baskets kept as bits.

Every item that can be in a frequent itemset has one row of bits in a block of baskets, one bit for each basket. The bits
that are set in all rows of an itemset are the block's baskets that hold it. Itemsets of k + 1 items are tried only where
two frequent ones of k items differ in their last item, so each level takes one pass over the blocks, and a pass costs
(itemsets tried) x (baskets / 8) bytes of plain reading, however long the baskets are.

The itemsets themselves are known to Spark's driver, like a model. Their number depends on the threshold, not on how many
baskets there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

BLOCK_BASKETS = 1 << 16
BLOCK_CELLS = 1 << 26  # items x baskets of a block, at most: a block of many items takes fewer baskets
_ALL = np.uint64(2**64 - 1)


def _bits(items: np.ndarray, baskets: np.ndarray, n_items: int, n_baskets: int) -> np.ndarray:
    """Rows of bits, one for each item: bit b is set if basket b holds it."""
    cells = np.zeros((n_items, -(-n_baskets // 64) * 64), bool)
    cells[items, baskets] = True
    return np.packbits(cells, axis=1).view(np.uint64)


def _known_items(lists: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places in `known` of the items in `lists`, and the lists they are in."""
    code = pc.index_in(pc.list_flatten(lists), known)
    held = pc.is_valid(code).to_numpy(zero_copy_only=False)
    return code.drop_null().to_numpy(), pc.list_parent_indices(lists).to_numpy()[held]


def _as_blocks(names: list[str], fewest: int):
    """Packs baskets into blocks: a row of bits for each of `names`. Baskets with less than `fewest` of them are left out."""
    known = pa.array(names, pa.string())
    most = max(64, min(BLOCK_BASKETS, BLOCK_CELLS // len(names)) // 64 * 64)

    def packed(items: np.ndarray, baskets: np.ndarray, count: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_bits(items, baskets, len(names), count).tobytes()], pa.binary())], ["bits"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            lists = batch.column(0)
            items, baskets = _known_items(lists, known)
            kept = np.bincount(baskets, minlength=len(lists)) >= fewest
            items, baskets = items[kept[baskets]], (np.cumsum(kept) - 1)[baskets[kept[baskets]]]
            done, size = 0, int(kept.sum())
            while done < size:
                take = min(size - done, most - count)
                low, high = np.searchsorted(baskets, (done, done + take))
                held.append((items[low:high], baskets[low:high] - done + count))
                done, count = done + take, count + take
                if count == most:
                    yield packed(*map(np.concatenate, zip(*held)), count)
                    held, count = [], 0
        if count:
            yield packed(*map(np.concatenate, zip(*held)), count)

    return pack


def _longer(sets: np.ndarray) -> np.ndarray:
    """Itemsets to try next: each of the sorted `sets` with the last item of every later one that differs only there."""
    n = len(sets)
    begins = np.append(True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1))
    ends = np.append(np.flatnonzero(begins)[1:], n)[np.cumsum(begins) - 1]
    partners = ends - np.arange(n) - 1
    first = np.repeat(np.arange(n), partners)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    return np.column_stack((sets[first], sets[second, -1]))


def _counter(tried: np.ndarray, n_items: int):
    """Counts the baskets that hold each of the itemsets `tried`, as rows (itemset, n)."""
    begins = np.flatnonzero(np.append(True, (tried[1:, :-1] != tried[:-1, :-1]).any(axis=1)))
    ends = np.append(begins[1:], len(tried))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tried), np.int64)
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer(), np.uint64).reshape(n_items, -1)
                for low, high in zip(begins, ends):
                    shared = np.bitwise_and.reduce(rows[tried[low, :-1]], axis=0, initial=_ALL)
                    total[low:high] += np.bitwise_count(rows[tried[low:high, -1]] & shared).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["itemset", "n"])

    return count


def frequent_sets(baskets: DataFrame, least: int, items_col: str = "items") -> DataFrame:
    """Every itemset that at least `least` baskets hold: `items`, sorted by code point, and `freq`.

    Null baskets and null items are left out.
    """
    single = baskets.select(F.explode(F.array_distinct(items_col)).alias("item")).where("item is not null")
    single = single.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()
    single.sort(key=lambda row: (row["n"], row["item"]))  # rare items first: fewer itemsets to try
    names = [row["item"] for row in single]
    sets, counts = np.arange(len(names))[:, None], np.array([row["n"] for row in single], np.int64)
    levels = [(sets, counts)]
    blocks = None
    while len(tried := _longer(sets) if len(sets) else sets):
        if blocks is None:
            packed = baskets.where(F.size(items_col) > 1).select(items_col).mapInArrow(_as_blocks(names, 2), "bits binary")
            blocks = materialize(packed)
        found = blocks.mapInArrow(_counter(tried, len(names)), "itemset bigint, n bigint")
        found = found.groupBy("itemset").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow().sort_by("itemset")
        sets, counts = tried[found["itemset"].to_numpy()], found["n"].to_numpy()
        levels.append((sets, counts))
    if blocks is not None:
        blocks.unpersist()
    return _as_rows(baskets.sparkSession, names, levels, "freq")


def count_sets(baskets: DataFrame, itemsets: DataFrame, items_col: str = "items") -> DataFrame:
    """How many of `baskets` hold each of `itemsets` (`items`, without repeats): `items`, `n`. Those in no basket have no row."""
    wanted = itemsets.select("items").distinct().toArrow()["items"].combine_chunks()
    names = pc.unique(pc.list_flatten(wanted)).to_pylist()
    found = []
    blocks = materialize(baskets.select(items_col).mapInArrow(_as_blocks(names, 1), "bits binary")) if names else None
    codes, of_set = _known_items(wanted, pa.array(names, pa.string()))
    codes, sizes = codes[np.lexsort((codes, of_set))], np.bincount(of_set, minlength=len(wanted))
    begins = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        sets = codes[begins[sizes == size][:, None] + np.arange(size)]
        sets = sets[np.lexsort(sets.T[::-1])]
        n = blocks.mapInArrow(_counter(sets, len(names)), "itemset bigint, n bigint").groupBy("itemset").agg(F.sum("n").alias("n")).toArrow()
        found.append((sets[n["itemset"].to_numpy()], n["n"].to_numpy()))
    if blocks is not None:
        blocks.unpersist()
    return _as_rows(baskets.sparkSession, names, found, "n")


def _as_rows(spark: SparkSession, names: list[str], found: list[tuple[np.ndarray, np.ndarray]], count: str) -> DataFrame:
    """`items`, sorted by code point, and their `count`, of itemsets given as places in `names`."""
    known, tables = pa.array(names, pa.string()), [pa.table({"items": pa.array([], pa.list_(pa.string())), count: pa.array([], pa.int64())})]
    for sets, n in found:
        items = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * sets.shape[1], known.take(pa.array(sets.ravel())))
        tables.append(pa.table({"items": items, count: pa.array(n, pa.int64())}))
    rows = spark.createDataFrame(pa.concat_tables(tables), f"items array<string>, {count} bigint")
    return rows.select(F.array_sort("items").alias("items"), count)


def apply_rules(held: DataFrame, rules: DataFrame, member_col: str, items_col: str = "items") -> DataFrame:
    """What `rules` suggest to each row of `held`: `member_col`, `item` and the best `confidence` among its rules.

    A rule (`antecedent`, `consequent`, `confidence`) applies where the row's items hold all its antecedent and not its
    consequent. Each task tries every rule on its own rows, the surest rule of an item first.
    """
    rules = rules.select("antecedent", F.col("consequent")[0].alias("item"), "confidence").collect()
    rules.sort(key=lambda rule: (rule["item"], -rule["confidence"]))
    names = sorted({item for rule in rules for item in (*rule["antecedent"], rule["item"])})
    place = {item: n for n, item in enumerate(names)}
    coded = [(place[rule["item"]], np.array([place[item] for item in rule["antecedent"]]), rule["confidence"]) for rule in rules]

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            bits = _bits(*_known_items(batch.column(1), known), len(names), len(batch))
            last, left, found = None, None, []
            for item, antecedent, confidence in coded:
                if item != last:
                    last, left = item, ~bits[item]
                hit = np.bitwise_and.reduce(bits[antecedent], axis=0) & left
                if hit.any():
                    left = left ^ hit
                    rows = np.flatnonzero(np.unpackbits(hit.view(np.uint8)))
                    found.append((rows, np.full(len(rows), item), np.full(len(rows), confidence)))
            if found:
                rows, items, confidence = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), known.take(pa.array(items)), pa.array(confidence)], [member_col, "item", "confidence"]
                )

    schema = T.StructType([held.schema[member_col], T.StructField("item", T.StringType()), T.StructField("confidence", T.DoubleType())])
    return held.select(member_col, items_col).mapInArrow(suggest, schema)
