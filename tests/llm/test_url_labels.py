"""URLs judged by labelled examples. All URLs are made up: spam has many digits and parameters, whatever its domain."""

from __future__ import annotations

import random

from tillroll.llm.url_filter import judge_urls


def _url(draw: random.Random, spam: bool) -> str:
    # Three quarters of `shop` are spam and a quarter of `club`, so the ending alone is right three times in four.
    ending = "shop" if (draw.random() < 0.75) == spam else "club"
    words = ["news", "garden", "recipes", "travel", "music"]
    if spam:
        return f"http://{draw.choice(words)}.site.{ending}/{draw.randrange(10**9)}?id={draw.randrange(10**6)}&ref={draw.randrange(99)}"
    return f"http://{draw.choice(words)}.site.{ending}/{draw.choice(words)}/{draw.choice(words)}-{draw.randrange(99)}"


def test_held_out_urls_are_judged_by_more_than_their_ending(spark):
    draw = random.Random(6)
    rows = [(n, _url(draw, n % 2 == 1), n % 2) for n in range(900)]
    examples = spark.createDataFrame([(url, blocked) for _, url, blocked in rows[:600]] + [(None, 1), ("http://a.b/", None)], "url string, blocked int")
    pages = spark.createDataFrame([(n, url) for n, url, _ in rows[600:]], "page_id long, url string")
    found = {row.page_id: row.verdict for row in judge_urls(pages, {}, examples=examples).collect()}
    right = sum((found[n] == "block") == bool(blocked) for n, _, blocked in rows[600:])
    by_ending = sum((".shop/" in url) == bool(blocked) for _, url, blocked in rows[600:])
    assert by_ending < 250 and right > 285
