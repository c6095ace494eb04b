"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is exact, on integers. Vectors are kept in blocks as dictionary codes: every dimension of a block has a
sorted list of the different integers in it, and each vector holds places in these lists. To compare a block with a
codebook, the squared differences of every listed integer to all entries are tabulated once per dimension; a part's
distances are then gathers from these tables and additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.hot_keys import join_facts
from tillroll.llm.store import saved

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 1 << 24  # integers beyond this take no part: their distances could leave the exact range
_BLOCK = 8192


def _blocks(width: int):
    """Rows as blocks: the ids, the labels, each dimension's list of different integers, and places in these lists."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _BLOCK):
                ids, labels, vectors = (c.slice(first, _BLOCK) for c in batch.columns)
                integers = np.floor(SCALE * vectors.flatten().to_numpy().astype(float)).astype(np.int64).reshape(-1, width)
                lists = [np.unique(column, return_inverse=True) for column in integers.T]
                places = np.stack([place for _, place in lists]).astype(np.uint16)
                ends = np.cumsum([len(values) for values, _ in lists])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), labels),
                        pa.array([np.concatenate([values for values, _ in lists])], pa.list_(pa.int64())),
                        pa.array([ends], pa.list_(pa.int64())),
                        pa.array([places.tobytes()], pa.binary()),
                    ],
                    ["ids", "labels", "integers", "ends", "places"],
                )

    return pack


def _nearest(integers: np.ndarray, ends: np.ndarray, places: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part of a block, and its squared distance; ties go to the lower entry.

    `books` holds all codebooks as (parts, entries, dimensions of a part).
    """
    parts, entries, size = books.shape
    lists = np.split(integers, ends[:-1])
    reach = int(max(integers.max(), books.max()) - min(integers.min(), books.min()))
    kind = np.int32 if size * reach**2 < 1 << 31 else np.int64
    near, error = [], []
    for part in range(parts):
        distance = np.zeros((places.shape[1], entries), kind)
        for place in range(size):
            d = part * size + place
            table = ((lists[d][:, None] - books[part, :, place]) ** 2).astype(kind)
            distance += table[places[d]]
        near.append(distance.argmin(axis=1))
        error.append(np.take_along_axis(distance, near[-1][:, None], axis=1)[:, 0].astype(np.int64))
    return np.stack(near), np.stack(error)


def _read(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    for row in range(len(batch)):
        ids, labels, integers, ends = (batch.column(c)[row].values for c in range(4))
        places = np.frombuffer(batch.column(4)[row].as_buffer(), np.uint16).reshape(width, -1)
        yield ids, labels, (integers.to_numpy(), ends.to_numpy(), places)


def _totals(books: np.ndarray):
    """Number and sum of the vector parts nearest to each entry, added up over a task's blocks."""
    parts, entries, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
        for batch in batches:
            for _, _, block in _read(batch, parts * size):
                near, _ = _nearest(*block, books)
                lists = np.split(block[0], block[1][:-1])
                for part in range(parts):
                    count[part * entries : (part + 1) * entries] += np.bincount(near[part], minlength=entries)
                    for place in range(size):
                        values = lists[part * size + place][block[2][part * size + place]]
                        # Doubles add up a block's integers exactly: they stay below 2^24 * 2^13.
                        added = np.bincount(near[part], values, entries).astype(np.int64)
                        total[part * entries : (part + 1) * entries, place] += added
        used = np.flatnonzero(np.repeat(count, size))
        columns = used, np.repeat(count, size)[used], total.ravel()[used]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "n", "total"])

    return add_up


def _codes(books: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, block in _read(batch, books.shape[0] * books.shape[2]):
                near, error = _nearest(*block, books)
                codes = [row.tobytes().hex() for row in near.T.astype(np.uint8)]
                columns = [ids, labels, pa.array(codes, pa.string()), pa.array(error.sum(axis=0), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return encode


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Replace every vector by the numbers of its parts' nearest codebook entries.

    A component x counts as the integer floor(1024 * x), and a vector is cut into `parts` equal parts. The codebook of a
    part starts with that part of the first `entries` (256 at most) vectors by `vec_id`. Each round moves every entry to
    the mean, rounded down, of the parts nearest to it; an entry that is nearest to none stays.

    `vectors` has `vec_id`, `embedding` and `label`. Returns `vec_id`, `code` (two hex digits for each part), `error` (squared
    distance of the vector from its entries), `label_error` (the sum over all vectors with that label, null being one)
    and `codebooks_sha256` (of all final components, by part, entry and place). Vectors take no part if they are null or empty,
    hold null, non-finite or huge components (16,384 or more), can't be cut evenly, or aren't as long as the vector with the
    smallest id. Repeated rows count each time; where ids are equal, vectors decide the order, and a null id comes first.
    An empty table gives no rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    rows = vectors.select("vec_id", F.struct("label").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(usable & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    width = rows.agg(F.min(F.struct("vec_id", "vector")).alias("least")).select(F.size("least.vector")).first()[0]
    rows = rows.where(F.size("vector") == width)
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).toArrow()["vector"].to_pylist()
    if not first:
        width, first = parts, [[0.0] * parts]
    books = np.floor(SCALE * np.array(first)).astype(np.int64)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    ids, labels = (T.ArrayType(rows.schema[c].dataType) for c in ("vec_id", "label"))
    longs = T.ArrayType(T.LongType())
    fields = {"ids": ids, "labels": labels, "integers": longs, "ends": longs, "places": T.BinaryType()}
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    blocks = saved(rows.mapInArrow(_blocks(width), schema), "vectors")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_totals(books), "place long, n long, total long").groupBy("place")
        moved = sums.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        place, n, total = (moved[c].to_numpy() for c in ("place", "n", "total"))
        books = books.copy()
        books.reshape(-1)[place] = total // n

    schema = T.StructType(
        [rows.schema["vec_id"], rows.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    )
    coded = saved(blocks.mapInArrow(_codes(books), schema), "codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = join_facts(coded, sums, "label", "n")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
