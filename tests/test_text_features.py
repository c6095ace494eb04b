"""Tokens, hashed term counts, TF-IDF, similarity and recommendations against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import textref
from tillroll.operators import similarity as sim
from tillroll.plans import recommend
from tillroll.sources.tables import PURCHASE_SCHEMA, purchases_in

# Bucket numbers of a few words under HashingTF with 100 features.
KNOWN_BUCKETS = {
    "blue": 68, "cold": 20, "hot": 93, "large": 22, "new": 85, "old": 83, "red": 52, "small": 22,
    "anvil": 44, "bolt": 90, "gear": 95, "gizmo": 42, "plate": 25, "ring": 46, "rod": 82, "widget": 69,
}

# Made-up item texts with awkward spellings: case, inner, leading and
# trailing spaces, a tab, white space only, accents, CJK and punctuation.
ODD_ITEMS = [
    "greek yogurt", "Greek Yogurt", "GREEK YOGURT", " greek yogurt", "greek  yogurt",
    "greek yogurt ", "baby spinach", "baby\tspinach", "   ", "crème fraîche", "matcha 抹茶 powder",
    "chickpeas (tin)", "fish & chips", "100% juice", "a,b", "baby wipes", "spinach",
]


def odd_purchases(spark):
    rows = []
    for i, item in enumerate(ODD_ITEMS):
        for _ in range(1 + i % 3):
            rows.append((i % 5, "2015-01-0%d" % (1 + i % 9), item, 2015, 1, 1, 1))
    rows.append((9, "2015-01-01", None, 2015, 1, 1, 1))
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def lines_of(df):
    return [r[0] for r in df.select("item_description").collect()]


def test_python_hash_matches_known_buckets():
    assert {w: textref.bucket(w) for w in KNOWN_BUCKETS} == KNOWN_BUCKETS


def test_tokens_and_term_frequency(spark):
    p = odd_purchases(spark)
    got = {r["item"]: list(r["tokens"]) for r in sim.item_tokens(p).collect()}
    assert got == {item: textref.tokens(item) for item in ODD_ITEMS}
    assert got["   "] == [] and got[" greek yogurt"] == ["", "greek", "yogurt"]
    assert got["chickpeas (tin)"] == ["chickpeas", "(tin)"]
    tf = {r["item"]: list(r["tf"]) for r in sim.item_term_frequency(p).collect()}
    assert tf == {item: textref.term_frequency(item) for item in ODD_ITEMS}


def test_tfidf_counts_lines(spark):
    p = odd_purchases(spark)
    expected = textref.tfidf(lines_of(p))
    got = {r["item"]: np.array(r["features"]) for r in sim.item_vectors(p).collect()}
    assert set(got) == set(expected)
    for item, vec in expected.items():
        np.testing.assert_allclose(got[item], vec, rtol=1e-12, atol=1e-12)


def test_similarity_all_pairs(spark):
    p = odd_purchases(spark)
    vectors = textref.tfidf(lines_of(p))
    for mode in ("dot", "first_component"):
        rows = sim.item_similarity(sim.item_vectors(p), mode=mode, block_rows=4).collect()
        assert len(rows) == len(vectors) * (len(vectors) - 1)
        for r in rows:
            a, b = vectors[r["item_a"]], vectors[r["item_b"]]
            want = float(a @ b) if mode == "dot" else float(a[0] * b[0])
            assert r["similarity"] == pytest.approx(want, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_top_k_neighbours(spark, block_rows):
    p = odd_purchases(spark)
    vectors = textref.tfidf(lines_of(p))
    want = textref.top_k(vectors, 2)
    got = {}
    for r in sim.similar_items(sim.item_vectors(p), 2, block_rows).collect():
        got.setdefault(r["item"], []).append((r["rank"], r["similar_item"], r["similarity"]))
    assert set(got) == set(want)
    for item, ranks in got.items():
        ranks.sort()
        assert [x[1] for x in ranks] == [b for b, _ in want[item]], item
        assert [x[2] for x in ranks] == pytest.approx([s for _, s in want[item]], abs=1e-9)


def test_recommend_items(spark):
    p = odd_purchases(spark)
    vectors = textref.tfidf(lines_of(p))
    bought = ["baby spinach", "greek yogurt"]
    scores = {}
    for a in bought:
        for b, vb in vectors.items():
            if b != a:
                scores[b] = max(scores.get(b, float("-inf")), float(vectors[a] @ vb))
    want = textref.ranked(scores, 2)
    got = [(r["item"], r["similarity"]) for r in sim.recommend_items(sim.item_vectors(p), bought, 2).collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want], abs=1e-9)


def test_member_recommendations_small(spark):
    p = odd_purchases(spark)
    vectors = textref.tfidf(lines_of(p))
    owned = {}
    for r in p.collect():
        if r["item_description"] is not None:
            owned.setdefault(r["member_number"], set()).add(r["item_description"])
    neighbours = sim.similar_items(sim.item_vectors(p), 2)
    member_items = p.filter(F.col("item_description").isNotNull()).select(
        "member_number", F.col("item_description").alias("item")
    ).distinct()
    got = {}
    for r in sim.member_recommendations(member_items, neighbours, 2).collect():
        got.setdefault(r["member_number"], []).append((r["rank"], r["item"]))
    for m, items in owned.items():
        scores = {}
        for a in items:
            for b, vb in vectors.items():
                if b != a:
                    scores[b] = max(scores.get(b, float("-inf")), float(vectors[a] @ vb))
        assert [x[1] for x in sorted(got[m])] == [b for b, _ in textref.ranked(scores, 2)], m


def test_jobs_on_real_table(spark, small_tables):
    lines = lines_of(purchases_in(spark, small_tables))
    vectors = textref.tfidf(lines)
    got = {r["item"]: np.array(r["features"]) for r in recommend.item_tfidf(spark, small_tables).collect()}
    assert set(got) == set(vectors)
    for item, vec in vectors.items():
        np.testing.assert_allclose(got[item], vec, rtol=1e-12, atol=1e-12)
    want = textref.top_k(vectors, 2)
    top = {}
    for r in recommend.similar_items_top_k(spark, small_tables).collect():
        top.setdefault(r["item"], []).append((r["rank"], r["similar_item"]))
    assert {a: [b for _, b in sorted(v)] for a, v in top.items()} == {
        a: [b for b, _ in v] for a, v in want.items()
    }
    report = recommend.content_recommendation_report(spark, small_tables).collect()
    assert len(report) == 2


def test_member_recommendations_shuffle_only_what_members_bought(spark):
    bought = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], "member_number long, item string")
    near = spark.createDataFrame([("a", "b", 0.5), ("b", "c", 0.7)], "item string, similar_item string, similarity double")
    found = sim.member_recommendations(bought, near, 2)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(row) for row in found.collect()} == {(1, 1, "c", 0.7), (1, 2, "b", 0.5), (None, 1, "b", 0.5)}
