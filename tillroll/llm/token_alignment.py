"""How the tokens of two tokenizers match, text by text and over the whole corpus.

1. Texts are shuffled whole, so that equal ones meet; each different text is tokenised and aligned once.
2. Texts are handled in blocks of a few MB. A block lists the pairs of ids that its texts link, with the number of
   documents that hold each pair: a text counts as often as it occurs.
3. The lists are added up over the corpus, and every block gets the totals of its own pairs back.
4. The measures of each text are joined to all documents that have it.

Within a block, chunks of text between single spaces are aligned once each. No token of either tokenizer reaches over such
a space: the first begins a new token there by its split pattern, and the second has no piece with a space behind
another character, which is checked when it is loaded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.hot_keys import join_facts
from tillroll.llm.store import saved
from tillroll.llm.subwords import _byte_letters
from tillroll.llm.words import pieces

BLOCK_BYTES = 1 << 21
_CALL = 10_000
# A space between a character other than a space and a printable ASCII, Latin, Greek or Cyrillic one. Bytes that end in 0x81
# may be U+2581, which stands for a space in pieces.
_CUT = re.compile(rb"(?<=[^ \x81]) (?=[!-~\xc3-\xdf])")


class Aligned(NamedTuple):
    """Aligned chunks. All but `good` and `groups` are for the good ones only: what a bad one has is empty."""

    good: np.ndarray  # whether the tokens' bytes are those of the chunk
    numbers: np.ndarray  # tokens of A, tokens of B, groups and links of each chunk
    groups: list[str]  # ids of each chunk's groups, with a semicolon behind each group
    links: np.ndarray  # linked pairs of all chunks in turn, A's id in the upper half


class Aligner:
    """Aligns a byte-level BPE file of `tokenizers` (A) with a `sentencepiece` model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        vocabulary = self.a.get_vocab()
        if self.a.normalizer or not vocabulary.keys() >= {*_byte_letters()}:
            raise ValueError(f"{path_a} can't spell every text byte by byte")
        size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        size_a[[*vocabulary.values()]] = [*map(len, vocabulary)]  # one letter for each byte
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode())
            if re.search("[^\u2581]\u2581", piece):
                raise ValueError(f"{path_b} has a piece that reaches over a space: {piece}")
        self.sizes = size_a, np.array([*map(len, self.bytes_b)])
        # How an id is written inside a group and at the end of its half.
        self.written = [f"{i}{mark}" for sizes, marks in zip(self.sizes, (",|", ",;")) for mark in marks for i in range(len(sizes))]

    def align(self, chunks: list[bytes]) -> Aligned:
        """Tokens of different chunks, each with a space before it."""
        texts = [chunk.decode() for chunk in chunks]
        # Many chunks a call: the library spends more on a call than on a chunk. Where tokens end tells them apart again.
        joined = (" " + " ".join(texts[i : i + _CALL]) for i in range(0, len(texts), _CALL))
        a = np.fromiter(chain.from_iterable(self.a.encode_batch_fast([t], add_special_tokens=False)[0].ids for t in joined), np.int64)
        found_b = self.b.encode(texts, num_threads=1)
        b = np.fromiter(chain.from_iterable(found_b), np.int64)
        own_size = np.array([len(chunk) + 1 for chunk in chunks], np.int64)
        n_a = np.diff(np.searchsorted(np.cumsum(self.sizes[0][a]), np.cumsum(own_size), "right"), prepend=0)
        n_b = np.fromiter(map(len, found_b), np.int64, len(chunks))

        size = _sums(self.sizes[1][b], np.cumsum(n_b))
        spelled, ends = b"".join([self.bytes_b[i] for i in b.tolist()]), np.cumsum(size).tolist()
        own = (spelled[first:last] for first, last in zip([0, *ends], ends))
        good = np.fromiter((x == b" " + chunk for x, chunk in zip(own, chunks)), bool, len(chunks))
        a, b, count = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)], np.stack((n_a, n_b)) * good

        # All chunks as one run of bytes: where tokens end, where both sides do, and where either does.
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        chunk_end = np.cumsum(own_size * good)
        last_a, last_b = _member(end_a, end_b), _member(end_b, end_a)
        both, either = end_a[last_a], np.sort(np.concatenate((end_a, end_b[~last_b])))
        links = a[np.searchsorted(end_a, either)] << 32 | b[np.searchsorted(end_b, either)]
        numbers = [np.diff(np.searchsorted(ends, chunk_end, "right"), prepend=0) for ends in (both, either)]

        # In writing, a group's tokens of A stand before those of B.
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        ids = np.empty(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + len(self.sizes[0]) * last_a
        ids[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * len(self.sizes[0]) + len(self.sizes[1]) * last_b
        written, ends = [self.written[i] for i in ids.tolist()], np.cumsum(count.sum(axis=0)).tolist()
        groups = ["".join(written[first:last]) for first, last in zip([0, *ends], ends)]
        return Aligned(good, np.stack((*count, *numbers)), groups, links)


def _member(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of the sorted `values` is one of the sorted `others`."""
    return np.searchsorted(others, values, "right") > np.searchsorted(others, values)


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


_TEXT = pa.struct(
    {"key": pa.binary(), **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), pa.int64()), "groups_sha256": pa.string()}
)
_BLOCK = pa.schema(
    {
        "block": pa.binary(),
        "texts": pa.list_(_TEXT),
        "n": pa.list_(pa.int64()),
        "a": pa.list_(pa.int32()),
        "b": pa.list_(pa.int32()),
        "documents": pa.list_(pa.int64()),
        **dict.fromkeys(("chunks", "n_chunks", "links", "n_links"), pa.binary()),
    }
)
_MEASURES = pa.schema([*_TEXT, *(pa.field(name, pa.int64()) for name in ("n", "n_best", "count_sum"))])


def _packed(values: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs; the first byte says how many."""
    kind = np.min_scalar_type(values.max(initial=0))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    data = data.as_buffer()
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _align_block(texts: list[str], copies: np.ndarray, aligner: Aligner) -> dict:
    """One row of _BLOCK. `chunks` numbers the chunks of all texts in turn, `links` the pairs of all numbered chunks;
    `n_chunks` and `n_links` say how many belong to each."""
    cut = [_CUT.split(text.encode()) for text in texts]
    number: dict[bytes, int] = {}
    chunks = np.array([number.setdefault(chunk, len(number)) for own in cut for chunk in own], np.int32)
    size = np.array([len(own) for own in cut])
    found = aligner.align(list(number))
    bad = _sums(~found.good[chunks], np.cumsum(size)) > 0
    chunks, size = chunks[np.repeat(~bad, size)], size * ~bad
    chunk_ends = np.cumsum(size)

    names = ("n_a", "n_b", "n_groups", "n_links")
    measures = zip(*(_sums(n[chunks], chunk_ends).tolist() for n in found.numbers))
    rows, first = [], 0
    for text, last, own in zip(texts, chunk_ends.tolist(), measures):
        groups = "".join([found.groups[c] for c in chunks[first:last].tolist()])[:-1]
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        rows.append({"key": sha256(text.encode()).digest(), **dict(zip(names, own)), "groups_sha256": digest})
        first = last

    # Documents that hold each pair: a text counts once for a pair, times its copies.
    pairs, links = np.unique(found.links, return_inverse=True)
    n_links = found.numbers[3]
    link_ends = np.cumsum(n_links)
    n = n_links[chunks]
    held = links[np.repeat((link_ends - n_links)[chunks] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    held = np.sort(np.repeat(np.repeat(np.arange(len(texts)), size), n) * len(pairs) + held)
    held = held[np.diff(held, prepend=-1) > 0]
    documents = np.zeros(len(pairs), np.int64)
    np.add.at(documents, held % max(len(pairs), 1), copies[held // max(len(pairs), 1)])
    return {
        "block": rows[0]["key"],
        "texts": rows,
        "n": copies,
        "a": pairs >> 32,
        "b": pairs & 0xFFFFFFFF,
        "documents": documents,
        "chunks": _packed(chunks),
        "n_chunks": _packed(size),
        "links": _packed(links),
        "n_links": _packed(n_links),
    }


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each run of `values`; runs follow one another and may be empty."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends]
    return np.diff(total, prepend=0)


def _measure(block: pa.Table) -> pa.Table:
    """Measures of a block's texts, from the corpus-wide counts of its pairs."""
    row = {name: block[name][0] for name in block.column_names}
    chunks, n_chunks, links, n_links = (_unpacked(row[name]) for name in ("chunks", "n_chunks", "links", "n_links"))
    totals = row["totals"].values
    measures = []
    for value in ("best", "total"):
        of_chunks = _sums(totals.field(value).to_numpy(zero_copy_only=False).astype(np.int64)[links], np.cumsum(n_links))
        measures.append(pa.array(_sums(of_chunks[chunks], np.cumsum(n_chunks))))
    return pa.Table.from_arrays([*row["texts"].values.flatten(), row["n"].values, *measures], schema=_MEASURES)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Match the tokens of tokenizer file A and model B in every document.

    Both encode the text behind one space. Where a token of A and one of B end at the same byte, a group of tokens ends;
    tokens whose bytes overlap are linked. A pair of ids counts for every document that links it.

    Reads `doc_id` and `text`. Returns one row per input row: `doc_id`, the numbers of tokens `n_a` and `n_b`, `n_groups` and
    `n_links`, `n_best` (links whose pair counts as much as any with that id of A), `count_sum` (counts of all links) and
    `groups_sha256` of the groups' ids, as in `a1,a2|b1;a3|b2,b3`. Null and empty texts, and those that the tokens of A or B
    don't spell exactly, have no tokens: all numbers are 0 and `groups_sha256` is empty. Repeated rows count each time. An
    empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(0), BLOCK_BYTES):
                copies = batch.column(1).slice(first, len(texts)).to_numpy()
                yield pa.RecordBatch.from_pylist([_align_block(texts.to_pylist(), copies, _aligner(path_a, path_b))], _BLOCK)

    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("n"))
    blocks = saved(texts.mapInArrow(align, from_arrow_schema(_BLOCK)), "aligned")

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.*")
    totals = saved(pairs.groupBy("a", "b").agg(F.sum("documents").alias("total")), "pairs")
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "a").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    found = pairs.join(totals, ["a", "b"]).groupBy("block")
    found = found.agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("totals"))
    measured = blocks.drop("a", "b", "documents").join(found, "block").groupBy("block")
    measures = saved(measured.applyInArrow(_measure, from_arrow_schema(_MEASURES)), "measures")

    keys = saved(docs.select("doc_id", F.when(F.col("text") != "", F.unhex(F.sha2("text", 256))).alias("key")), "keys")
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return join_facts(keys, measures, "key", "n").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
