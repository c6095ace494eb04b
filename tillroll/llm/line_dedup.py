"""Removal of passages that repeat across documents, found as content-defined chunks of lines.

A rolling hash over each line and the one before decides whether a chunk ends there. So boundaries move with
the text: a passage is cut alike wherever it stands. A line of `PASSAGE_WORDS` words is a passage by itself and always a
chunk of its own. Such lines and chunks of several lines are compared byte by byte across all documents, and only
the first of equal ones stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES = 2  # mean length of a chunk
PASSAGE_WORDS = 50


def line_chunks(text: str) -> list[list[str]]:
    """The lines of a text in chunks; joined again by line ends they give the text."""
    chunks, own, before = [], [], 0
    for line in text.split("\n"):
        long = len(line) >= 2 * PASSAGE_WORDS - 1 and len(line.split()) >= PASSAGE_WORDS
        if long and own:
            chunks.append(own)
            own = []
        own.append(line)
        here = crc32(line.encode())
        if long or (here ^ before * 31) * 0x9E3779B1 % (1 << 32) >> 8 < (1 << 24) / LINES:
            chunks.append(own)
            own = []
        before = here
    return [*chunks, own] if own else chunks


def _is_passage(lines: list[str]) -> bool:
    """Several lines, or one long one."""
    return len(lines) > 1 or sum(len(line.split()) for line in lines) >= PASSAGE_WORDS


def compared_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Number of each chunk, and what must repeat for it to go.

    That is the chunk itself. For a short line alone it is the line with a digest of the next line that isn't blank.
    """
    chunks, below = line_chunks(text), ""
    found = []
    for place in range(len(chunks) - 1, -1, -1):
        solid = [line for line in chunks[place] if line.strip()]
        if _is_passage(solid):
            found.append((place, "\n".join(chunks[place])))
        elif solid and below:
            found.append((place, "\n".join([*chunks[place], blake2b(below.encode(), digest_size=16).hexdigest()])))
        below = solid[0] if solid else below
    return reversed(found)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part, rows, places, chunks = batch.slice(low, 256), [], [], []
            for row, text in enumerate(part.column(2)):
                for place, chunk in compared_chunks(text.as_py() or ""):
                    rows.append(row)
                    places.append(place)
                    chunks.append(chunk)
            keys = [part.column(c).take(pa.array(rows, pa.int64())) for c in (0, 1)]
            names = [blake2b(c.encode(), digest_size=16).digest() for c in chunks]
            columns = [*keys, pa.array(places, pa.int64()), pa.array(names, pa.binary()), pa.array(chunks, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "place", "name", "chunk"])


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            dropped, lines = set(places or ()), 0
            if dropped:
                chunks = line_chunks(text)
                lines = sum(len(c) for i, c in enumerate(chunks) if i in dropped)
                text = "\n".join(line for i, c in enumerate(chunks) if i not in dropped for line in c)
            texts.append(text)
            removed.append(lines)
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "removed_lines"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` without repeated passages, and `removed_lines`; one row per input row.

    The first copy stays: that in the smallest doc_id, and there the first. Null texts stay null, and texts
    without a repeated passage stay as they are. A document made of repeated passages alone is left with an
    empty text. Rows equal in id and text count as one document. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("version", T.LongType()),
            T.StructField("place", T.LongType()),
            T.StructField("name", T.BinaryType()),
            T.StructField("chunk", T.StringType()),
        ]
    )
    chunks = texts.mapInArrow(_chunks, schema)
    at = F.struct("doc_id", "version", "place")
    repeated = chunks.groupBy("name", "chunk").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    # Chunks that share a name but not their bytes, should that ever happen, stay.
    repeated = repeated.groupBy("name").agg(F.count("*").alias("n"), F.first("first").alias("first"), F.first("last").alias("last"))
    repeated = repeated.where("n = 1 and first != last").select("name", "first")
    dropped = (
        texts.mapInArrow(_chunks, schema)
        .drop("chunk")
        .join(repeated, "name")
        .where(at != F.col("first"))
        .groupBy(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version"))
        .agg(F.collect_set("place").alias("places"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    out = T.StructType([docs.schema["doc_id"], T.StructField("text", T.StringType()), T.StructField("removed_lines", T.LongType())])
    return texts.join(dropped, same, "left").select("doc_id", "text", "places").mapInArrow(_rewrite, out)
