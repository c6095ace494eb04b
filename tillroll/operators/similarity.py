"""Item descriptions as hashed TF-IDF vectors, item-to-item similarity and recommendations.

Text features use MLlib's JVM transformers: ``Tokenizer`` (lowercase, split
at single white-space characters, trailing empty tokens dropped) and
``HashingTF`` (MurmurHash3 x86 32-bit, seed 42, over UTF-8 bytes, bucket =
non-negative remainder).  They run once per *distinct* item, not per line.

Document frequency is counted over purchase lines, as if every line were a
document: df(b) = sum of the line counts of the items with a token in bucket
b, D = number of lines with an item, idf(b) = ln((D + 1) / (df(b) + 1)).
Only per-item line counts cross the shuffle; the resulting ``num_features``
idf weights are the model (the same state an MLlib ``IDFModel`` holds).

Similarity is the dot product of unnormalised vectors.  All-pairs outputs
come from a balanced block grid (see ``joins.grid_sides``).  Top-k
neighbours never materialise all pairs: each grid cell multiplies its two
blocks as dense matrices and keeps only the best k per left item, and a
final per-item ranking merges the cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.enrich import ITEM
from tillroll.operators.joins import checked_broadcast, grid_blocks, grid_sides
from tillroll.session import materialize

NUM_FEATURES = 100
# Scores equal after rounding to this many decimals are ties, broken by item.
TIE_DECIMALS = 9
BLOCK_ROWS = 1024


def item_line_counts(lines: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Distinct non-null items with their line counts: ``item``, ``n``."""
    return (
        lines.filter(F.col(item_col).isNotNull())
        .groupBy(F.col(item_col).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_items(lines: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Distinct non-null items as one ``item`` column."""
    return lines.filter(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item")).distinct()


def with_tokens(df: DataFrame, input_col: str = "item", output_col: str = "tokens") -> DataFrame:
    """Lowercase ``input_col`` and split it at single white-space characters."""
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def with_term_frequency(
    df: DataFrame,
    tokens_col: str = "tokens",
    output_col: str = "tf",
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Dense ``array<double>`` of hashed token counts (colliding tokens add up)."""
    hashed = HashingTF(inputCol=tokens_col, outputCol="_tf_vec", numFeatures=num_features)
    return (
        hashed.transform(df)
        .withColumn(output_col, vector_to_array("_tf_vec", "float64"))
        .drop("_tf_vec")
    )


def item_tokens(lines: DataFrame, item_col: str = ITEM) -> DataFrame:
    """One row per distinct non-null item with its tokens."""
    return with_tokens(distinct_items(lines, item_col)).select("item", "tokens")


def item_term_frequency(
    lines: DataFrame, item_col: str = ITEM, num_features: int = NUM_FEATURES
) -> DataFrame:
    """One row per distinct non-null item with its hashed term counts ``tf``."""
    tokens = with_tokens(distinct_items(lines, item_col))
    return with_term_frequency(tokens, num_features=num_features).select("item", "tf")


def line_weighted_idf(counted_tf: DataFrame, num_features: int = NUM_FEATURES) -> list[float]:
    """idf weights from (item, n, tf) rows, counting documents as purchase lines.

    Returns ``num_features`` floats; only one small aggregate reaches the
    driver.
    """
    per_bucket = (
        counted_tf.select("n", F.posexplode("tf").alias("b", "v"))
        .filter(F.col("v") > 0)
        .groupBy("b")
        .agg(F.sum("n").alias("df"))
    )
    total = counted_tf.agg(F.sum("n").alias("d"))
    docs = total.collect()[0]["d"] or 0
    df_by_bucket = {r["b"]: r["df"] for r in per_bucket.collect()}
    return [
        math.log((docs + 1.0) / (df_by_bucket.get(b, 0) + 1.0)) for b in range(num_features)
    ]


def item_vectors(
    lines: DataFrame, item_col: str = ITEM, num_features: int = NUM_FEATURES
) -> DataFrame:
    """One row per distinct non-null item with its TF-IDF ``features`` (dense, unnormalised)."""
    counted = with_term_frequency(
        with_tokens(item_line_counts(lines, item_col)), num_features=num_features
    ).select("item", "n", "tf")
    counted = materialize(counted)
    idf = line_weighted_idf(counted, num_features)
    idf_col = F.array(*[F.lit(float(v)) for v in idf])
    return counted.select(
        "item", F.zip_with("tf", idf_col, lambda t, w: t * w).alias("features")
    )


def _grid(left: DataFrame, right: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    lb = grid_blocks(left.count(), block_rows)
    rb = grid_blocks(right.count(), block_rows)
    return grid_sides(left, right, "item", lb, rb)


def candidate_pairs(items: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every ordered pair of different items: ``item_a``, ``item_b`` (k*(k-1) rows)."""
    items = materialize(items.select("item"))
    left, right = _grid(items, items, block_rows)
    a = left.select("_bl", "_br", F.col("item").alias("item_a"))
    b = right.select("_bl", "_br", F.col("item").alias("item_b"))
    return a.join(b, ["_bl", "_br"]).filter(F.col("item_a") != F.col("item_b")).select(
        "item_a", "item_b"
    )


def _vector_pairs(vectors: DataFrame, block_rows: int) -> DataFrame:
    vectors = materialize(vectors.select("item", "features"))
    left, right = _grid(vectors, vectors, block_rows)
    a = left.select("_bl", "_br", F.col("item").alias("item_a"), F.col("features").alias("fa"))
    b = right.select("_bl", "_br", F.col("item").alias("item_b"), F.col("features").alias("fb"))
    return a.join(b, ["_bl", "_br"]).filter(F.col("item_a") != F.col("item_b"))


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("item_a", T.StringType()),
        T.StructField("item_b", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _cells(left: DataFrame, right: DataFrame, fn, schema: T.StructType, block_rows: int) -> DataFrame:
    """Run ``fn(left_block, right_block)`` on every cell of the block grid."""
    left = materialize(left.select("item", "features"))
    right = materialize(right.select("item", "features"))
    lt, rt = _grid(left, right, block_rows)
    # The right side's columns are renamed: cogrouping a DataFrame with
    # itself would otherwise hand the function the right side's keys only.
    lt = lt.select("_bl", "_br", "item", "features")
    rt = rt.select(
        "_bl", "_br", F.col("item").alias("r_item"), F.col("features").alias("r_features")
    )
    return lt.groupBy("_bl", "_br").cogroup(rt.groupBy("_bl", "_br")).applyInPandas(fn, schema)


def _matrices(left: pd.DataFrame, right: pd.DataFrame):
    lm = np.vstack(left["features"].to_numpy()).astype(np.float64)
    rm = np.vstack(right["r_features"].to_numpy()).astype(np.float64)
    return lm, rm, left["item"].to_numpy(), right["r_item"].to_numpy()


def _block_dot_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Cell function: the dot product of every (left, right) pair of different items."""
    if left.empty or right.empty:
        return pd.DataFrame({"item_a": [], "item_b": [], "similarity": []})
    lm, rm, li, ri = _matrices(left, right)
    scores = lm @ rm.T
    rows, cols = np.nonzero(li[:, None] != ri[None, :])
    return pd.DataFrame({"item_a": li[rows], "item_b": ri[cols], "similarity": scores[rows, cols]})


def item_similarity(
    vectors: DataFrame, mode: str = "dot", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Score of every ordered pair of different items, zero scores included.

    ``mode="dot"``: dot product of the TF-IDF vectors, computed per grid
    cell as one dense matrix product (Spark's array lambdas are
    interpreted, a BLAS product is not).
    ``mode="first_component"``: product of the two bucket-0 weights only,
    a plain column expression on the grid join.
    """
    if mode == "dot":
        return _cells(vectors, vectors, _block_dot_pairs, PAIR_SCHEMA, block_rows)
    if mode == "first_component":
        pairs = _vector_pairs(vectors, block_rows)
        score = F.col("fa")[0] * F.col("fb")[0]
        return pairs.select("item_a", "item_b", score.alias("similarity"))
    raise ValueError(f"unknown similarity mode {mode!r}")


NEIGHBOUR_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("similar_item", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


# Left rows scored at once inside a grid cell: bounds the score matrix to
# CHUNK_ROWS x (right block rows) doubles whatever the block size.
CHUNK_ROWS = 512


def _block_top_k(k: int, decimals: int):
    """Cell function: the best ``k`` right items for every left item of one grid cell."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"item": [], "similar_item": [], "similarity": []})
        right = right.sort_values("r_item", kind="stable").reset_index(drop=True)
        lm, rm, left_items, right_items = _matrices(left, right)
        parts = []
        for lo in range(0, len(left_items), CHUNK_ROWS):
            chunk = left_items[lo : lo + CHUNK_ROWS]
            scores = lm[lo : lo + CHUNK_ROWS] @ rm.T
            same = chunk[:, None] == right_items[None, :]
            keyed = np.round(scores, decimals)
            keyed[same] = -np.inf
            # Right items are sorted by name, so a stable sort on the
            # negated rounded score breaks ties by name.
            order = np.argsort(-keyed, axis=1, kind="stable")[:, :k]
            rows = np.repeat(np.arange(len(chunk)), order.shape[1])
            cols = order.ravel()
            keep = ~same[rows, cols]
            rows, cols = rows[keep], cols[keep]
            parts.append(
                pd.DataFrame(
                    {
                        "item": chunk[rows],
                        "similar_item": right_items[cols],
                        "similarity": scores[rows, cols],
                    }
                )
            )
        return pd.concat(parts, ignore_index=True)

    return run


def top_k_neighbours(
    left: DataFrame,
    right: DataFrame,
    k: int = 2,
    block_rows: int = BLOCK_ROWS,
    decimals: int = TIE_DECIMALS,
) -> DataFrame:
    """For every left item, the ``k`` right items (other than itself) with the highest dot product.

    Ties (equal after rounding to ``decimals``) go to the smaller item.
    Zero scores count, so an item has fewer than ``k`` neighbours only when
    fewer other items exist.  Result: ``item``, ``rank``, ``similar_item``,
    ``similarity``.
    """
    cells = _cells(left, right, _block_top_k(k, decimals), NEIGHBOUR_SCHEMA, block_rows)
    w = Window.partitionBy("item").orderBy(
        F.desc(F.round("similarity", decimals)), F.asc("similar_item")
    )
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("item", "rank", "similar_item", "similarity")
    )


def similar_items(vectors: DataFrame, k: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar other items of every item."""
    return top_k_neighbours(vectors, vectors, k, block_rows)


def recommend_items(
    vectors: DataFrame,
    purchased: Iterable[str],
    top_n: int = 2,
    block_rows: int = BLOCK_ROWS,
    decimals: int = TIE_DECIMALS,
) -> DataFrame:
    """The ``top_n`` items most similar to any purchased item: ``item``, ``similarity``.

    A candidate's score is its best similarity to a purchased item other
    than itself; purchased items may be recommended.  Only the purchased
    items' rows of the similarity matrix are computed: a top item of the
    whole list is always among the ``top_n`` neighbours of the purchased
    item it scores best against.
    """
    spark = vectors.sparkSession
    wanted = spark.createDataFrame([(p,) for p in purchased], "item string").distinct()
    left = vectors.join(F.broadcast(wanted), "item", "left_semi")
    near = top_k_neighbours(left, vectors, top_n, block_rows, decimals)
    best = near.groupBy(F.col("similar_item").alias("item")).agg(
        F.max("similarity").alias("similarity")
    )
    return best.orderBy(F.desc(F.round("similarity", decimals)), F.asc("item")).limit(top_n)


def member_recommendations(
    member_items: DataFrame,
    neighbours: DataFrame,
    top_n: int = 2,
    member_col: str = "member_number",
    decimals: int = TIE_DECIMALS,
) -> DataFrame:
    """Per member, the ``top_n`` items best matching anything the member bought.

    ``member_items`` holds distinct (member, item) rows; ``neighbours`` the
    ``top_n`` nearest items of every item.  A member's top items are always
    among the neighbours of the items bought, so the join touches only
    ``top_n`` rows per bought item.  Items are dealt by member first, so the
    neighbours are joined and ranked without being shuffled.
    """
    tasks = int(member_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cands = member_items.select(F.col(member_col).alias("_m"), "item").repartition(tasks, "_m").join(
        checked_broadcast(neighbours.select("item", "similar_item", "similarity")), "item"
    )
    best = cands.groupBy("_m", "similar_item").agg(F.max("similarity").alias("similarity"))
    w = Window.partitionBy("_m").orderBy(
        F.desc(F.round("similarity", decimals)), F.asc("similar_item")
    )
    return (
        best.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top_n)
        .select(
            F.col("_m").alias(member_col),
            "rank",
            F.col("similar_item").alias("item"),
            "similarity",
        )
    )
