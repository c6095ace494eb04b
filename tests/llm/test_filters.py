"""Benchmark passages, toxicity, URL verdicts and mixing. All texts and URLs are made up."""

from __future__ import annotations

import contextlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated, find_benchmark_passages
from tillroll.llm.mixing import cycled_weights, mix, mixed
from tillroll.llm.toxicity import THRESHOLD, drop_toxic, labelled_words, toxicity
from tillroll.llm.url_filter import judge_urls


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(n))


def test_benchmark_passages_are_found(spark):
    rng = random.Random(1)
    items = [_words(rng, n) for n in (5, 12, 25, 60)]

    def text(middle: str) -> str:
        return f"{_words(rng, 30)} {middle} {_words(rng, 30)}"

    longer = items[3].split()
    docs = [
        (0, text(items[1])), (1, text(items[2].upper().replace(" ", ", "))), (2, items[0]), (3, text("")), (4, None), (5, ""),
        (6, text(" ".join([*longer[:30], "edited", *longer[31:]]))),  # 51 of 61 runs in common
        (7, text(" ".join(longer[:30]))), (8, text(items[1]) + items[2]), (8, text(items[1]) + items[2]),
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_passages(df, bench).collect()}
    assert set(found) == {(0, 1), (1, 2), (2, 0), (6, 3), (8, 1), (8, 2)}
    assert found[0, 1] == 1.0 and 0.8 <= found[6, 3] < 1
    kept = drop_contaminated(df, bench)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 7]
    assert find_benchmark_passages(df.limit(0), bench).count() == find_benchmark_passages(df, bench.limit(0)).count() == 0


def _run_counts(text: str | None) -> Counter:
    words = [w for w in re.split(r"[^a-z0-9]+", (text or "").lower()) if w]
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_benchmark_passages_equal_brute_force(spark, broadcasts, monkeypatch):
    """Every window of an item's size is compared with the item. Copies are exact or have one word of 60 changed."""
    rng = random.Random(12)
    items = [(i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 60)))) for i in range(12)]
    docs = [(i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 150)))) for i in range(24)]
    for i in range(0, 24, 2):
        words = items[i // 2][1].split()
        if i % 4 and len(words) > 50:
            words[len(words) // 2] = "z"
        docs[i] = i, f"{docs[i][1]} {' '.join(words)}, {docs[i + 1][1]}"
    docs.append((99, docs[4][1] + " x" * 50_000))
    want = set()
    for item, text in items:
        own, size = _run_counts(text), len(text.split())
        for doc, other in docs if own else []:
            words = [w for w in re.split(r"[^a-z0-9]+", other.lower()) if w]
            starts = range(max(1, len(words) - size + 1)) if doc != 99 else range(300)
            windows = (_run_counts(" ".join(words[s : s + size])) for s in starts)
            if any(10 * (own & w).total() >= 8 * (own | w).total() for w in windows):
                want.add((doc, item))
    if not broadcasts:
        monkeypatch.setattr("tillroll.llm.decontamination.checked_broadcast", lambda df: df)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
        found = find_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(want) > 10 and {(r.doc_id, r.item_id) for r in found} == want


def test_repeated_items_and_items_with_several_texts_are_found(spark):
    rng = random.Random(6)
    one, two, three, four = (_words(rng, n) for n in (30, 20, 40, 25))
    bench = [(1, one), (1, one), (2, two), (2, three), (None, four)]
    docs = [(i, f"{_words(rng, 30)} {text} {_words(rng, 30)}") for i, text in enumerate([one, two, three, four, "nothing"])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(bench, "item_id long, text string")
    found = sorted(tuple(r) for r in find_benchmark_passages(df, items).collect())
    assert found == [(0, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (3, None, 1.0)]
    assert [r.doc_id for r in drop_contaminated(df, items).collect()] == [4]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    bad = ["grumbo", "snarkle", "vexling", "blortch"]  # stand-ins for insults
    rows = []
    for i in range(500):
        words, toxic = _words(rng, rng.randint(5, 60)).split(), i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(77777, 1), (900, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity(df.select("doc_id", "text", F.lit("x").alias("toxic")), labels).collect()}
    assert len(scored) == 502 and all(0 <= r.score <= 1 and r.predicted == (r.score >= THRESHOLD) for r in scored.values())
    held = [(scored[i].predicted, t) for i, _, t in rows if scored[i].held_out]
    assert len(held) > 80 and sum(p == t for p, t in held) >= 0.95 * len(held)
    assert scored[900].score == scored[901].score < THRESHOLD
    assert drop_toxic(df, labels).columns == df.columns
    assert toxicity(df, labels.limit(0)).count() == 502 and toxicity(df.limit(0), labels).count() == 0


def test_toxicity_learns_from_few_labels(spark):
    rng = random.Random(8)
    bad = "grumbo snarkle vexling"  # stand-ins for insults
    docs = [(i, f"{_words(rng, 10)} {bad if i % 2 else _words(rng, 3)} {_words(rng, 10)}") for i in range(60)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(16)], "doc_id long, toxic int")
    kept = [r.doc_id % 2 for r in drop_toxic(df, labels).collect()]
    assert kept.count(0) >= 27 and kept.count(1) <= 3


def test_toxicity_learns_from_every_label(spark):
    """One stand-in for an insult occurs only in the sixth of the texts whose ids have the highest hashes."""
    rng = random.Random(4)
    ids = [r.id for r in spark.range(10_000).orderBy(F.xxhash64("id")).collect()]
    docs = [(i, f"{_words(rng, 4)} {('grumbo' if n < 8_400 else 'snarkle') if i % 2 else _words(rng, 1)}") for n, i in enumerate(ids)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    scored = toxicity(df, df.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))).where("held_out")
    rare = [r.predicted for r in scored.join(df, "doc_id").where("text like '%snarkle'").collect()]
    assert len(rare) > 100 and sum(rare) >= 0.95 * len(rare)


def test_toxicity_shuffles_only_words_of_labelled_texts(spark):
    df = spark.createDataFrame([(i, f"word{i} and more") for i in range(500)], "doc_id long, text string").union(
        spark.createDataFrame([(3, "three again"), (None, "no id")], "doc_id long, text string")
    )
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 1), (900, 1), (None, 1)], "doc_id long, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with many labels
    try:
        rows, plan = labelled_words(df, labels, 3), io.StringIO()
        with contextlib.redirect_stdout(plan):
            rows.explain(mode="formatted")
        assert sorted(r.toxic for r in rows.collect()) == [0, 1, 1, 1] and rows.rdd.getNumPartitions() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput [^\n]*", plan.getvalue())
    assert sum("words#" in columns for columns in shuffled) == 1 and not any("text#" in columns for columns in shuffled)


def test_rows_are_dropped_by_id_and_text(spark):
    rng = random.Random(9)
    item, bad = _words(rng, 20), "grumbo snarkle vexling"  # stand-ins for insults
    leak, clean, toxic = f"{_words(rng, 9)} {item}", _words(rng, 29), f"{_words(rng, 9)} {bad} {_words(rng, 9)}"
    rows = [(1000, leak), (1000, clean), (None, leak), (None, clean), (1001, toxic), (1001, clean), (None, toxic)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = [tuple(r) for r in drop_contaminated(df, bench).collect()]
    assert sorted(left, key=str) == sorted((r for r in rows if r[1] != leak), key=str)
    known = [(i, f"{_words(rng, 10)} {bad if i % 2 else _words(rng, 3)} {_words(rng, 10)}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    left = drop_toxic(df.union(spark.createDataFrame(known, df.schema)), labels).where("doc_id is null or doc_id >= 1000")
    assert sorted(map(tuple, left.collect()), key=str) == sorted((r for r in rows if r[1] != toxic), key=str)


def test_url_rules_and_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    cases = {
        "https://EXAMPLE.net/en/1?x#y": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/": ("a.example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
        "x://example.com/de/?a://b": ("example.com", "/de/", "example.com/de/", "block"),
        "ftp://net": ("net", "", None, None), "http://q.org?/fr/": ("q.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    many = [f"http://h{i}.net/{i}" for i in range(30)] + [f"http://h{i}.org/fr/{i}" for i in range(30)]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, *many])], "page_id long, url string, host string")
    rows = {r.page_id: r for r in judge_urls(df, rules).collect()}
    assert len(rows) == len(cases) + 60
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict or verdict is None and rows[i].verdict in ("allow", "block")
    assert judge_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(df, {}).collect()} == {"allow"}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    sizes = {"b": 400, "a": 300, None: 50, "c": 200}
    docs = [(s, _words(rng, rng.randint(1, 80))) for s, n in sizes.items() for _ in range(n)] + [("a", None), ("a", ""), ("empty", "")]
    df = spark.createDataFrame([(i, s, t, 7) for i, (s, t) in enumerate(docs)], "doc_id long, source string, text string, size int")
    rows = mix(df, cycled_weights(df)).collect()
    total = sum(len((t or "").split()) for _, t in docs)
    assert len(rows) == len(docs) and max(r.copies for r in rows) <= 2
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
    again = {r.doc_id: r.copies for r in mix(df.repartition(7), cycled_weights(df)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    out = mixed(df, cycled_weights(df))
    assert out.columns == df.columns and out.count() == sum(r.copies for r in rows)
    assert mix(df.limit(0), cycled_weights(df)).count() == 0


def test_rows_repeated_under_several_sources_are_mixed_apart(spark):
    rng = random.Random(9)
    docs = [(i, rng.choice("abc"), _words(rng, rng.randint(1, 40))) for i in range(150)]
    docs += [(i, source, text) for i, _, text in docs[:60] for source in ("a", "b", None)] + docs[100:110] * 2
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mix(df, cycled_weights(df)).collect()
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert Counter((r.doc_id, r.source) for r in mixed(df, cycled_weights(df)).collect()) == +sum(
        (Counter({(r.doc_id, r.source): r.copies}) for r in rows), Counter()
    )


def test_longer_documents_are_likelier_in_the_mix(spark):
    docs = [(i, "a", "word " * (100 if i % 2 else 10)) for i in range(2000)]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mix(df, cycled_weights(df), share=0.5).collect()
    long, short = (sum(r.copies for r in rows if r.size == size) / 1000 for size in (100, 10))
    assert long > short + 0.2 > 0.2
    assert abs(sum(r.taken for r in rows) - rows[0].target) <= 10
