"""Token ids and counts against the tokenizers library, and exact round trips of the file format."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.huffman import LONGEST, Code, code_lengths
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_files import read_token_files, write_token_files

# Made-up texts that a tokenizer could trip over.
TEXTS = [
    None, "", "  \n", "Hello World", "I'M don't 'S", "<|endoftext|>x <|startoftext|> <|ENDOFTEXT|>", "É e\u0301 ÀÉ ß ẞ İ Σς",
    "\x1c\x1d a\x85b a\xa0b", "日本語 123 1²½", "x" * 3000, "\u200b👩‍👩‍👧", "×÷ Ã× ÿŸ", "a1b22c,,..d", "the the the", "a\u3000b",
]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, "Hello World", 0), (3, "another text", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def test_counts_equal_the_library(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    want = sorted(
        (r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "", add_special_tokens=False).ids), n > 5)
        for r in docs.collect()
    )
    assert sorted(map(tuple, count_tokens(docs, tokenizer, 5).collect())) == want
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_files_give_back_all_ids(spark, docs, tokenizer, monkeypatch):
    monkeypatch.setattr("tillroll.llm.token_files.BLOCK_IDS", 20)
    library = Tokenizer.from_file(tokenizer)
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    write_token_files(docs, path, tokenizer, 2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    start = 0
    texts: dict[int, list] = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append([*library.encode(r.text or "", add_special_tokens=False).ids, 2])
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in texts[r.doc_id] and (r.start, r.n_tokens) == (start, len(ids))
        texts[r.doc_id].remove(ids)
        start += len(ids)
    assert zlib.crc32(rows[0].ids) == zlib.crc32(np.array([2], "<u4").tobytes())


def test_empty_table_gives_no_documents(spark, docs, tokenizer):
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    write_token_files(docs.limit(0), path, tokenizer, 2)
    assert read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 3, 1000])
def test_code_round_trip_and_length(kinds):
    rng = np.random.default_rng(kinds)
    ids = np.minimum(rng.zipf(1.2, 5000), kinds).astype("<u4")
    used, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts)
    assert lengths.max() <= LONGEST and (2.0 ** -lengths).sum() <= 1
    code = Code(used, lengths)
    stream, offsets = code.pack(ids)
    assert (code.unpack(stream, offsets, len(ids)) == ids).all()
    share = counts / counts.sum()
    assert (share * lengths).sum() <= max(1, -(share * np.log2(share)).sum() + 1)


def test_lengths_stay_within_the_limit():
    counts = np.array([2**i for i in range(30)])
    lengths = code_lengths(counts, 8)
    assert lengths.max() == 8 and (2.0 ** -lengths).sum() == 1
