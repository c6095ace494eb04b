"""Token-id files: documents' ids in ascending doc_id order, Huffman-coded in independent blocks.

A folder holds two Parquet tables, so that any store Spark can write to will do:

* ``code``: `id`, `bits` - lengths of the canonical Huffman code, from the counts of all ids,
* ``blocks``: `part`, `block` (their order), `doc_ids`, `sizes` (ids of each document), `n_ids`,
  `offsets` (bit offset of every 256th id) and `stream` (the packed codes).

A block can be decoded on its own, and from any of its checkpoints on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.huffman import Code, code_lengths
from tillroll.llm.store import saved
from tillroll.llm.subwords import encoder
from tillroll.llm.words import pieces

PIECE_BYTES = 1 << 20
BLOCK_IDS = 1 << 18


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where that is enough, then a mark of the width."""
    small = not len(ids) or int(ids.max()) < 1 << 16
    return ids.astype("<u2" if small else "<u4").tobytes() + (b"\2" if small else b"\4")


def _wide(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if raw[-1] == 2 else "<u4", (len(raw) - 1) // raw[-1])


def _encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1), PIECE_BYTES):
                ids, bounds = encoder(tokenizer).encode(texts)
                packed = [_narrow(np.append(ids[a:b], np.uint32(end_id))) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(packed, pa.binary())], ["doc_id", "ids"]
                )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch.column(0):
            own = np.bincount(_wide(row.as_py()))
            if len(own) > len(total):
                total = np.pad(total, (0, len(own) - len(total)))
            total[: len(own)] += own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, end each with `end_id`, and write the ids to the new folder `path`.

    Texts are encoded as the `tokenizers` library does without added special tokens; `tokenizer` is
    a file that every executor can read. Documents are written in ascending doc_id order, null ids
    first; rows with the same id stay separate documents, next to each other. A null or empty text
    is a document of the end id alone; an empty table gives a folder without blocks.
    """
    encoded = saved(_encode(docs, tokenizer, end_id), "ids")
    counts = encoded.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.orderBy("id").toPandas()  # a row for each vocabulary entry at most
    lengths = code_lengths(table["n"].to_numpy())
    code = Code(table["id"].to_numpy(), lengths) if len(table) else None
    spark = docs.sparkSession
    rows = [(int(i), int(n)) for i, n in zip(table["id"], lengths)]
    spark.createDataFrame(rows, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("part", T.LongType()),
            T.StructField("block", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(id_type)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("n_ids", T.LongType()),
            T.StructField("offsets", T.ArrayType(T.LongType())),
            T.StructField("stream", T.BinaryType()),
        ]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, names, own, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(own)
            stream, offsets = code.pack(ids)
            kinds = [pa.int64(), pa.int64(), pa.list_(name_type), pa.list_(pa.int64()), pa.int64()]
            kinds += [pa.list_(pa.int64()), pa.binary()]
            values = [part, number, names, [len(x) for x in own], len(ids), offsets.tolist(), stream]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], schema.names)

        for batch in batches:
            name_type = batch.column(0).type
            for name, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                own.append(_wide(raw.as_py()))
                held += len(own[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    number, names, own, held = number + 1, [], [], 0
        if own:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
    ordered.mapInArrow(blocks, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder written by `write_token_files`.

    Columns: `doc_id`, `start` (number of ids of all documents before it), `n_tokens` (its own, with
    the end id) and `ids` (little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    table = spark.read.parquet(f"{path}/code").toPandas()
    code = Code(table["id"].to_numpy(), table["bits"].to_numpy()) if len(table) else None

    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("own"))
    parts = parts.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("part", "block", "n_ids").withColumn("within", within).join(parts, "part")
    starts = starts.select("part", "block", (F.col("part_start") + F.col("within")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, sizes, n, offsets, stream, first = (c[row] for c in batch.columns)
                ids = code.unpack(stream.as_py(), offsets.values.to_numpy(), n.as_py())
                size = sizes.values.to_numpy()
                ends = np.cumsum(size)
                raw, cuts = ids.tobytes(), (4 * np.append(0, ends)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        names.values,
                        pa.array(first.as_py() + ends - size),
                        pa.array(size),
                        pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    columns = ["doc_ids", "sizes", "n_ids", "offsets", "stream", "first"]
    return blocks.join(starts, ["part", "block"]).select(columns).mapInArrow(decode, schema)
