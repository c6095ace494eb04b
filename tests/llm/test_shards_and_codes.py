"""Sharding, vector codes and tokenizer alignment, against plain statements of the same results."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm.hot_keys import join_facts
from tillroll.llm.sharding import Shard, even_shards, shard_documents, with_shard
from tillroll.llm.token_alignment import align_tokenizers
from tillroll.llm.vector_codes import compress_vectors

# Made-up texts with what tokenizers trip over.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b c", "a \n b", "a\n b", "a\t b", "a  b", "a  b", "é é ñandú É",
    "it's we'll 'tis 'S", "x<|endoftext|>y <|endoftext|> z", "<s> </s> <unk> <0x41>", "with ▁ mark", "with▁mark word",
    "▁", "日本語 の 文 章", "日本語の文章", "नमस्ते दुनिया", "\U0001f600 \U0001f600‍\U0001f469", "café au", "1234567 12 3,456.78", "--- *** ___",
    "nul\0byte and more", "　 wide spaces   x", "Привет мир Ünïcode", "the cat sat on the mat", "the cat sat on the mat", "a" * 9000,
    "word " * 3000,
]


def test_alignment_equals_whole_text_alignment(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in letters)}
    byte = {c: b for b, c in letters.items()}

    def ends(tokens: list[bytes]) -> list[tuple[int, int]]:
        spans, at = [], 0
        for token in tokens:
            spans.append((at, at + len(token)))
            at += len(token)
        return spans

    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choices(["the", "Möwe", "x9", "naïve", "qzx", "of", "\n", ""], k=30)) for _ in range(40)]
    docs = list(enumerate(texts)) + [(3, "the cat sat on the mat"), (None, "a b")]
    links, shape = [], []
    for _, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, map(second.id_to_piece, b))
        ]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            links.append([])
            shape.append((0, 0, 0, ""))
            continue
        span_a, span_b = ends(bytes_a), ends(bytes_b)
        own, low = [], 0
        for i, (start, end) in zip(a, span_a):
            while span_b[low][1] <= start:
                low += 1
            at = low
            while at < len(b) and span_b[at][0] < end:
                own.append((i, b[at]))
                at += 1
        links.append(own)
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in span_a} & {e for _, e in span_b}):
            first_i, first_j = i, j
            while i < len(a) and span_a[i][1] <= end:
                i += 1
            while j < len(b) and span_b[j][1] <= end:
                j += 1
            groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
        shape.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, key int").repartition(3)
    assert Counter(map(tuple, align_tokenizers(df, *paths).collect())) == Counter(
        (i, a, b, n, len(own), sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own), digest)
        for (i, _), (a, b, n, digest), own in zip(docs, shape, links)
    )
    assert align_tokenizers(df.limit(0), *paths).count() == 0


def _compressed(rows: list[tuple], parts: int, entries: int, rounds: int) -> Counter:
    """Codes and errors in plain Python integers."""
    vectors = [[int(1024 * x // 1) for x in v] for _, v, _ in sorted(rows, key=lambda r: r[:2])]
    size = len(vectors[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in vectors]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(p: int, own: list[int]) -> tuple[int, int]:
        return min((sum((x - y) ** 2 for x, y in zip(own, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut:
                members[nearest(p, c[p])[1]].append(c[p])
            for e, own in members.items():
                books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    found, labels = [], Counter()
    for (i, _, label), c in zip(sorted(rows, key=lambda r: r[:2]), cut):
        near = [nearest(p, own) for p, own in enumerate(c)]
        error = sum(d for d, _ in near)
        labels[label] += error
        found.append((i, label, "".join(f"{e:02x}" for _, e in near), error))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return Counter((i, code, error, labels[label], digest) for i, label, code, error in found)


@pytest.mark.parametrize("scale", [0.3, 900.0])
def test_codes_equal_plain_integers(spark, scale):
    rng = random.Random(8)
    good = [(i, [rng.gauss(0, scale) for _ in range(8)], rng.choice([1, 2, None])) for i in range(90)]
    good += [good[3], (5, [0.0] * 8, 1), (91, list(good[7][1]), None)]
    nan, inf = float("nan"), float("inf")
    bad = [(-9, None, 1), (200, [], 1), (201, [nan] * 8, 1), (202, [inf] + [0.0] * 7, None), (203, [None] + [0.0] * 7, 1), (204, [1.0] * 4, 2)]
    df = spark.createDataFrame([(*r, "x") for r in good + bad], "vec_id long, embedding array<double>, label int, code string")
    assert Counter(map(tuple, compress_vectors(df.repartition(4), entries=16).collect())) == _compressed(good, 4, 16, 4)
    assert compress_vectors(df.limit(0)).count() == 0


def test_shards_follow_ids_and_weights(spark):
    docs = [(i, f"text {i}" if i % 7 else None) for i in range(6000)] + [(1, "text 1")] * 2500 + [(None, "")] * 3 + [(2, "é")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, shard int").repartition(7)
    rows = shard_documents(df, even_shards(16), even_shards(17)).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    once = Counter(dict((r.doc_id, r.shard) for r in rows).values())
    assert all(290 < n < 460 for n in once.values())
    assert shard_documents(df.limit(0), even_shards(16), even_shards(17)).count() == 0


def test_only_changed_subtrees_exchange_documents(spark):
    shards = [Shard(f"region {i // 6}", f"rack {i // 3}", 1 + i % 3) for i in range(12)]
    heavier = [s._replace(weight=4 * s.weight) if i == 4 else s for i, s in enumerate(shards)]
    rows = spark.range(30000).withColumnRenamed("id", "doc_id")
    rows = with_shard(with_shard(with_shard(rows, shards), heavier, "after"), [s._replace(weight=float(i == 2)) for i, s in enumerate(shards)], "only").collect()
    assert {r.only for r in rows} == {2}
    share = Counter(r.shard for r in rows)
    assert all(abs(share[i] / 30000 - s.weight / 24) < 0.01 for i, s in enumerate(shards))
    moved = {(r.shard, r.after) for r in rows if r.shard != r.after}
    assert moved and all(after // 6 == 0 for _, after in moved)  # the region with the heavier shard only gains
    assert all(after // 3 == 1 for before, after in moved if before // 6 == 0)  # inside it, so does the rack
    assert all(after == 4 for before, after in moved if before // 3 == 1)


def test_hot_keys_are_joined_like_others(spark):
    keys = [(i, i if i > 20_000 else i % 5) for i in range(20_100)] + [(-1, None)]
    rows = spark.createDataFrame(keys, "id long, k int")
    facts = rows.where("k is not null and k != 1").groupBy("k").count().selectExpr("k", "count as n", "k * 2 as fact")
    found = {(r.id, r.fact) for r in join_facts(rows, facts, "k", "n").collect()}
    assert found == {(r.id, None if r.k in (None, 1) else 2 * r.k) for r in rows.collect()}
