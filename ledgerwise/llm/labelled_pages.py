"""Labelled web pages that the main-text model is trained on.

The pages are made up for training. Each puts common page furniture around an article in one
of the usual ways to mark up either, and says for every block of text whether it belongs to
the article.
"""

from __future__ import annotations

import random

#: Ways to mark up the article, and each kind of block that isn't part of it: tag and attributes.
#: One article in eight stands directly in the page's body.
ARTICLE = ["article", "main", "div class=article-body", "div class=post-content", "div id=content", "section class=story", "div class=entry-content", "div class=text", "div"]
FURNITURE = {
    "menu": ["nav", "div class=menu", "ul class=navigation", "div id=nav", "div class=breadcrumb"],
    "header": ["header", "div class=header", "div id=masthead", "div class=site-header", "div class=banner"],
    "footer": ["footer", "div class=footer", "div id=footer", "div class=copyright"],
    "sidebar": ["aside", "div class=sidebar", "div id=sidebar", "div class=related", "div class=widget", "section class=recommended"],
    "notice": ["div class=notice", "div class=cookie-consent", "div class=alert", "div role=dialog", "div class=newsletter"],
    "advert": ["div class=ad", "div class=advert", "div class=ads", "div class=sponsored", "div class=promo", "ins class=adsbygoogle"],
    "form": ["form", "form class=search", "form id=login", "form class=subscribe"],
    "comments": ["div class=comments", "section id=comments", "article class=comment", "div id=disqus", "ol class=comment-list", "div class=replies"],
}
SYLLABLES = "ka lo mi ne ru ta vo si pe da hu len mar tis gor wen".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most)))


def _part(rng: random.Random, kind: str, bare: bool = False) -> list[tuple[str, bool | None]]:
    """Markup of a part with a mark (None: markup only) for each piece."""
    where = rng.choice(ARTICLE if kind == "article" else FURNITURE[kind])
    inside: list[tuple[str, bool | None]] = []
    if kind == "article":
        for n in range(rng.choice([0, 1, 2, 4, 8, 15])):
            tag = rng.choices(["p", "h2", "li", "blockquote", "pre"], [12, 2, 2, 1, 1])[0]
            text = _words(rng, 1, 90) + rng.choice([".", ".", "?", ""])
            inside += [(f"<{tag}>", None), (text, True), (f"</{tag}>", None)]
        inside = [("<h1>", None), (_words(rng, 1, 12), True), ("</h1>", None), *inside]
        if bare:  # no element around it, perhaps not even paragraphs
            text = _words(rng, 8, 90) + "."
            inside = rng.choice([[(text, True), ("<hr>", None)], [(text, True), ("<hr>", None), *inside], inside])
        if rng.random() < 0.2:  # furniture in the middle of the article
            inside += _part(rng, rng.choice(["advert", "form", "sidebar", "comments"]))
    elif kind == "menu" or rng.random() < 0.3:
        for _ in range(rng.randint(2, 8)):
            inside += [("<li><a href=x>", None), (_words(rng, 1, 3), False), ("</a></li>", None)]
    else:
        for _ in range(rng.choice([1, 1, 2, 4])):
            tag = rng.choice(["", "p", "div", "h3"])
            text = rng.choice(["", "", "© "] if kind == "footer" else [""]) + _words(rng, 1, 60 if kind == "comments" else 25) + rng.choice([".", ""])
            inside += [(f"<{tag}>" if tag else "<div>", None), (text, False), (f"</{tag}>" if tag else "</div>", None)]
    return inside if bare else [(f"<{where}>", None), *inside, (f"</{where.split()[0]}>", None)]


def labelled_pages(count: int = 600, seed: int = 11) -> list[tuple[str, list[bool]]]:
    """``count`` pages, each with a label per block of text: part of the article or not."""
    pages = []
    for n in range(count):
        rng = random.Random(seed * 100_003 + n)
        before = rng.sample(["menu", "header", "notice", "advert", "form", "sidebar"], rng.randint(0, 4))
        after = rng.sample(["comments", "sidebar", "advert", "notice", "form", "footer"], rng.randint(0, 4))
        pieces = [piece for kind in (*before, "article", *after) for piece in _part(rng, kind, bare=kind == "article" and n % 8 == 0)]
        pages.append(("<html><body>" + "".join(piece for piece, _ in pieces) + "</body></html>", [mark for _, mark in pieces if mark is not None]))
    return pages
