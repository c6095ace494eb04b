"""Labelled training pages, made up from common page layouts.

The texts are invented words, so that a model learns from layout and form, not from vocabulary.
"""

from __future__ import annotations

import random

# What surrounds the main text: made-up furniture, {s} a sentence, {w} a few words, {a} some links.
FURNITURE = (
    '<nav><ul>{a}</ul></nav>',
    '<ul class="menu">{a}</ul>',
    '<div id="navigation">{a}</div>',
    '<header><h1>{w}</h1><p>{s}</p></header>',
    '<div class="header top-bar"><p>{w}</p></div>',
    '<div class="breadcrumbs">{a}</div>',
    '<div class="ad">{s}</div>',
    '<div class="ads banner"><p>{s}</p><p>{w}</p></div>',
    '<div class="sponsored promo"><h3>{w}</h3><p>{s}</p></div>',
    '<div class="advert advertisement">{s} {s}</div>',
    '<aside><h2>{w}</h2><p>{s}</p></aside>',
    '<div class="sidebar widget"><h3>{w}</h3><p>{s}</p><ul>{a}</ul></div>',
    '<div class="cookie-notice consent"><p>{s}</p><button>{w}</button></div>',
    '<div id="notice" role="alert">{s}</div>',
    '<div class="popup modal"><p>{s}</p></div>',
    '<form action="/subscribe"><label>{w}</label><p>{s}</p><button>{w}</button></form>',
    '<div class="newsletter signup"><h3>{w}</h3><p>{s}</p></div>',
    '<div class="related"><h3>{w}</h3><ul>{a}</ul></div>',
    '<div class="share social">{a}</div>',
)
COMMENTS = (
    '<section id="comments"><h2>{w}</h2><div class="comment"><p>{s}</p></div><div class="comment"><p>{s} {s}</p></div></section>',
    '<div class="comment-list replies"><p>{s}</p><p>{s}</p><p>{w}</p></div>',
    '<div class="discussion responses"><article class="comment"><p>{s}</p></article></div>',
)
FOOTERS = (
    '<footer>&copy; {w} &middot; {s}</footer>',
    '<div class="footer"><p>&copy; {w}</p>{a}</div>',
    '<div id="copyright legal">&copy; {w} {s}</div>',
)
MAIN = (
    '<article>|</article>', '<main>|</main>', '<main><article class="post">|</article></main>', '<div class="content">|</div>',
    '<div id="main" role="main">|</div>', '<div class="article-body text">|</div>', '<div class="post entry story">|</div>',
    '<section>|</section>', '<div>|</div>',
)
TEXT = ("<p>{s}</p>", "<p>{s} {s} {s}</p>", "<p>{w}.</p>", "<p><b>{w}<br>", "<h2>{w}</h2>", "<ul><li>{s}</li><li>{w}</li></ul>",
        "<blockquote>{s}</blockquote>", "<p>{s} <a href='/x'>{w}</a> {s}</p>", "<table><tr><td>{w}</td><td>{s}</td></tr></table>", "<pre>{w}</pre>",
        "<div>{s}</div>", "<div>{s} {s} {s}</div>")


def labelled_pages(number: int = 500, seed: int = 1) -> list[str]:
    """HTML pages whose every leaf block tells its label.

    The first letter of a block (behind a copyright sign) is M for main text and B for anything else.
    """
    rng = random.Random(seed)

    def words(mark: str, low: int, high: int) -> str:
        text = ["".join(rng.choices("aeiounrstl", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join([mark + text[0], *text[1:]])

    def fill(pattern: str, mark: str) -> str:
        links = "".join(f'<li><a href="/{i}">{words(mark, 1, 3)}</a></li>' for i in range(rng.randint(2, 7)))
        while "{s}" in pattern:
            pattern = pattern.replace("{s}", words(mark, 6, 40) + rng.choice(".!?"), 1)
        while "{w}" in pattern:
            pattern = pattern.replace("{w}", words(mark, 1, 6), 1)
        return pattern.replace("{a}", links)

    pages = []
    for _ in range(number):
        before, after = rng.choices(FURNITURE, k=rng.randint(1, 4)), rng.choices(FURNITURE, k=rng.randint(0, 3))
        opened, closed = rng.choice(MAIN).split("|")
        main = ["<h1>{w}</h1>"] * (rng.random() < 0.8) + rng.choices(TEXT, weights=(6, 6, 3, 1, 2, 1, 1, 2, 1, 1, 1, 1), k=rng.randint(1, 14))
        inner = [fill(x, "M") for x in main]
        if rng.random() < 0.3:
            inner.insert(rng.randint(1, len(inner)), fill(rng.choice(FURNITURE[6:]), "B"))
        comments = [fill(rng.choice(COMMENTS), "B")] if rng.random() < 0.4 else []
        if comments and rng.random() < 0.4:
            inner, comments = inner + comments, []
        body = [fill(x, "B") for x in before] + [opened, *inner, closed if rng.random() < 0.9 else ""]
        body += comments + [fill(x, "B") for x in after] + [fill(rng.choice(FOOTERS), "B")]
        pages.append(f"<html><head><title>{words('B', 2, 8)}</title></head><body>{''.join(body)}</body></html>")
    return pages
