"""Nearest vectors by multi-index hashing of learned binary codes.

A code is the signs of a vector's principal components after a rotation that brings them close to the
corners of a cube. It is cut into four 16-bit substrings, each with an index of its own. Codes within
Hamming radius r of a query's agree with it in some substring up to r // 4 bits, so probing the four
indexes that far retrieves all of them. What they hold is ranked by cosine on the original vectors.

The radius comes from the sample that the codes are learned from: it takes in nearly all true neighbours
there. Vectors and queries meet in a grid of blocks, so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import grid_blocks

SAMPLE = 6000  # vectors that the codes are learned from, at most
CAUGHT = 0.985  # share of the sample's true neighbours within the radius
INDEX_ROWS, QUERY_ROWS = 8192, 1024
_PARTS, _PART_BITS = 4, 16
_BITS = _PARTS * _PART_BITS


@dataclass
class Codes:
    """Projection whose signs are the code's bits, and the radius to search."""

    centre: np.ndarray
    projection: np.ndarray
    radius: int

    def parts(self, unit: np.ndarray) -> np.ndarray:
        """Four 16-bit substrings of each row's code."""
        bits = np.packbits((unit - self.centre) @ self.projection > 0, axis=1)
        return bits.view(">u2").astype(np.uint16)


def learn_codes(vectors: np.ndarray, neighbours: int, seed: int = 3) -> Codes:
    """Fit the rotation and the radius on sample rows."""
    rng = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    _, _, axes = np.linalg.svd(unit - centre, full_matrices=False)
    axes = axes[:_BITS].T
    if axes.shape[1] < _BITS:  # fewer components than bits: more directions among them
        axes = np.concatenate((axes, axes @ rng.normal(size=(axes.shape[1], _BITS - axes.shape[1]))), axis=1)
    spread = (unit - centre) @ axes
    rotation = np.linalg.qr(rng.normal(size=(_BITS, _BITS)))[0]
    for _ in range(20):
        left, _, right = np.linalg.svd(np.sign(spread @ rotation).T @ spread)
        rotation = (left @ right).T
    codes = Codes(centre, axes @ rotation, _BITS)
    parts = codes.parts(unit)
    near = []
    for row in rng.permutation(len(unit))[:300]:
        cosine = unit @ unit[row]
        cosine[row] = -2
        best = np.argsort(-cosine)[: min(neighbours, len(unit) - 1)]
        near += np.bitwise_count(parts[best] ^ parts[row]).sum(axis=1).tolist()
    codes.radius = int(np.ceil(np.quantile(near, CAUGHT))) if near else _BITS
    return codes


def _cell_search(codes: dict[int, Codes], k: int):
    def search(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"].to_numpy()
        ids = cell["vec_id"].to_numpy()
        width = len(cell["vector"][0])
        vectors = cell["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        own, held, size = ids[~is_query], vectors[~is_query], norms[~is_query]
        out: list[tuple[int, int, float]] = []
        code = codes.get(width)
        if code and len(own):
            parts = code.parts(held / size[:, None])
            index = [np.unique(parts[:, p], return_inverse=True) for p in range(_PARTS)]
        for query, vector, norm in zip(ids[is_query].tolist(), vectors[is_query], norms[is_query]):
            found = own != query
            if code and len(own):
                wanted = code.parts((vector / norm)[None])[0]
                hit = np.zeros(len(own), bool)
                for p, (values, bucket) in enumerate(index):
                    hit |= (np.bitwise_count(values ^ wanted[p]) <= code.radius // _PARTS)[bucket]
                hit[hit] = np.bitwise_count(parts[hit] ^ wanted).sum(axis=1) <= code.radius
                # Fewer than k within the radius: every row of the block is ranked instead.
                found = found & hit if (found & hit).sum() >= k else found
            rows = np.flatnonzero(found)
            if len(rows) > k:
                rough = held[rows] @ vector / size[rows]
                least = np.partition(rough, len(rough) - k)[len(rough) - k]
                rows = rows[rough >= least - 1e-9 * norm]
            cosine = (held[rows] * vector).sum(axis=1) / (size[rows] * norm)
            best = np.lexsort((own[rows], -cosine))[:k]
            out += [(query, i, c) for i, c in zip(own[rows][best].tolist(), cosine[best].tolist())]
        columns = list(zip(*out)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    return search


def _usable(vector: str) -> Column:
    """Not null or zero, without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """The `k` nearest other vectors found for each query, by cosine.

    `vectors` has `vec_id` and `embedding`; the rows for which `is_query` holds are the queries, all others and they
    themselves are candidates. Returns `query_id`, `rank` from 1, `vec_id` and `score`, nearest first, ties to the
    smaller id. Vectors that are null, zero or hold null or non-finite components take no part, and vectors of
    different lengths never meet. Rows that repeat an id with the same vector count once. At most `sample` vectors, picked by hash, fit
    the codes; all are indexed. An empty table gives no rows.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")
    ).where(_usable("vector"))
    drawn = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    by_width: dict[int, list] = {}
    for vector in drawn["vector"].to_pylist():
        by_width.setdefault(len(vector), []).append(vector)
    codes = {w: learn_codes(np.array(v), k) for w, v in by_width.items() if len(v) > 10 * k}
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = grid_blocks(total, INDEX_ROWS), grid_blocks(queries, QUERY_ROWS)

    def cells(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        side = side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    columns = ["vec_id", "vector", "is_query", "across", "down"]
    held = cells(rows.withColumn("is_query", F.lit(False)), "across", across, "down", down).select(columns)
    asked = cells(rows.where("is_query"), "down", down, "across", across).select(columns)
    found = (
        held.union(asked)
        .groupBy("across", "down", F.size("vector").alias("width"))
        .applyInArrow(_cell_search(codes, k), "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
