"""Main text of made-up pages, and recall of the vector search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.html_text import extract_text, main_text, trained_model
from tillroll.llm.page_blocks import leaf_blocks
from tillroll.llm.sample_pages import labelled_pages
from tillroll.llm.vector_search import nearest_vectors


def test_labels_of_unseen_pages():
    model, wrong, blocks = trained_model(), 0, 0
    for html in labelled_pages(100, seed=99):
        page = leaf_blocks(html)
        blocks += len(page)
        wrong += sum(b.text.lstrip("© ").startswith("M") != main for b, main in zip(page, model.main_blocks(page)))
    assert wrong <= 0.01 * blocks


def test_paragraphs_in_plain_divs():
    # A made-up page without paragraph tags.
    body = "<div>The plan goes ahead next year, most members said.</div><div>They meet again in May.</div><div>The end</div>"
    html = f"<div id=menu><a href=1>Home</a> | <a href=2>About</a></div><div id=content>{body}</div><div id=footer>Contact</div>"
    text = "The plan goes ahead next year, most members said.\nThey meet again in May.\nThe end"
    assert main_text(html, trained_model()) == text


def test_page_text(spark):
    article = "<article><h1>A  title</h1><p>First\n line &amp; &eacute;<br>more &lt;b&gt;.<p><b>Short<script>var x='<p>'</script></b></article>"
    html = f"<html><title>t</title><nav><ul><li><a href='/'>Home</a></ul></nav>{article}<div class=comments><p>Nice one!</p></div><footer>&copy; me</footer>"
    rows = [(1, "u", html, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<!-- <p>x</p>", 5), (1, "u", html, 5), (5, "u", "<a href='" * 500, 5)]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int"))
    found = sorted((r.page_id, r.text, r.n_chars) for r in out.collect())
    text = "A title\nFirst line & é more <b>.\nShort"
    assert found[:4] == [(1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0)] and found[4] == (4, "", 0)
    assert out.limit(0).count() == 0


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[100:140] = vectors[0]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [0.0] * 32), (9100, [1.0, None]), (9150, [float("nan")] * 32), (9200, [1.0, 2.0]), (9201, [2.0, 1.0]), (9250, [])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found: dict[int, list] = {}
    for r in sorted(nearest_vectors(df, F.col("vec_id") % 50 == 0).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    size = np.sqrt((exact * exact).sum(axis=1))
    hits = 0
    for query in range(0, 3000, 50):
        cosine = (exact * exact[query]).sum(axis=1) / (size * size[query])
        cosine[query] = -2
        best = np.lexsort((np.arange(3000), -cosine))[:5]
        hits += len({i for i, _ in found[query]} & set(best.tolist()))
        assert all(s == cosine[i] for i, s in found[query])
    assert hits >= 0.9 * 300
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104]
    assert [i for i, _ in found[9200]] == [9201] and not {9000, 9050, 9100, 9150, 9250} & set(found)
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
