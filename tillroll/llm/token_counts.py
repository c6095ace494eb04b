"""Token counts of whole texts by the whole-token shortcut."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.subwords import encoder
from tillroll.llm.words import pieces

PIECE_BYTES = 1 << 20


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size of every whole text in UTF-8 bytes and in tokens, and whether it has more than `limit`.

    `tokenizer` is the path of a `tokenizers` file that every executor can read. Counts equal the
    library's, without added special tokens. Pre-tokens that are proven to encode alone as one
    token are only looked up; the rest are merged once each. Reads `doc_id` and `text`; one row per
    input row, repeated ids and texts included. A null or empty text has 0 bytes and 0 tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1), PIECE_BYTES):
                _, bounds = encoder(tokenizer).encode(texts)
                columns = [batch.column(0).slice(first, len(texts)), pa.compute.binary_length(texts), np.diff(bounds)]
                yield pa.RecordBatch.from_arrays([columns[0], *map(_longs, columns[1:])], schema.names)

    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )
    return docs.select("doc_id", "text").mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def _longs(values) -> pa.Array:
    return values.cast(pa.int64()) if isinstance(values, pa.Array) else pa.array(values, pa.int64())
