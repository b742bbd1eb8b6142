"""Main text of web pages by a conditional random field over their blocks.

A page is read as a sequence of blocks: stretches of text between block-level tags. Each
block has features of its ancestors' tags, classes and ids and of its text. A linear-chain
CRF, trained on labelled pages, gives the most likely sequence of labels (article or not) by
Viterbi, so that neighbours support each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.llm.labelled_pages import labelled_pages

MARKUP = re.compile(
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)|<!--|<[!?][^>]*>", re.S
)
COMMENT_END = re.compile(r"--\s*+>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
#: Tags whose content is no text of the page.
UNSEEN = frozenset("script style template noscript title head svg textarea select iframe object".split())
#: Tags that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    text: str
    linked: int
    above: tuple[str, ...]


def blocks(html: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, at, size = 0, 0, len(html)
    last = html.rfind(">") + 1  # no tag ends later, so none is looked for

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, tuple(name for _, names in stack for name in names)))
        parts.clear()
        linked = 0

    while at < size:
        tag = MARKUP.search(html, at, last)
        piece = html[at : tag.start()] if tag else html[at:].partition("<!--")[0]
        if piece:
            parts.append(piece)
            if any(name == "a" for name, _ in stack):
                linked += len(piece)
        if not tag:
            break
        at = tag.end()
        if tag[0] == "<!--":
            end = COMMENT_END.search(html, at)
            at = end.end() if end else size
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name == "svg" and tag[3].endswith("/>"):
            continue  # closes itself, which the other unseen tags can't
        elif name in UNSEEN and name != "head":
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
        elif name not in VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or name not in INLINE and stack and stack[-1][0] in ("p", *INLINE):
                # a paragraph or item that was left open ends here, with what is open in it
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] in ("p", name):
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE:
                        break
            names = [word for found_in in NAMES.finditer(tag[3]) for word in re.findall(r"[a-z]+", (found_in[1] or found_in[2] or found_in[3] or "").lower())]
            stack.append((name, (name, *("." + word for word in names))))
    close()
    return found


def place_features(above: tuple[str, ...]) -> list[str]:
    """Names of the features that a block has from the elements around it."""
    return ["any", *sorted({"in " + name for name in above})]


def text_features(block: Block) -> list[str]:
    """Names of the features of a block's text."""
    text = block.text
    share = min(4, round(4 * block.linked / len(text)))
    return [f"words {min(text.count(' ') + 1, 64).bit_length()}", f"links {share}", f"ends {text[-1] in '.?!:…'}", f"rights {'©' in text[:40]}"]


@dataclass
class BlockModel:
    """Weights of each feature for the two labels, and of each label after another."""

    weights: dict[str, tuple[float, float]]
    follow: list[list[float]]

    def _score(self, names: list[str]) -> tuple[float, float]:
        known = [self.weights[name] for name in names if name in self.weights]
        return sum(x for x, _ in known), sum(y for _, y in known)

    def label(self, page: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (stay, enter), (leave, keep) = self.follow
        places: dict[tuple[str, ...], tuple[float, float]] = {}
        other, main, back = 0.0, 0.0, []
        for n, block in enumerate(page):
            if block.above not in places:
                places[block.above] = self._score(place_features(block.above))
            place, text = places[block.above], self._score(text_features(block))
            if n:
                back.append((main + leave > other + stay, main + keep > other + enter))
                other, main = max(other + stay, main + leave), max(other + enter, main + keep)
            other, main = other + place[0] + text[0], main + place[1] + text[1]
        labels = [main > other] if page else []
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        page = blocks(html or "")
        return "\n\n".join(block.text for block, main in zip(page, self.label(page)) if main)


def train(pages: list[tuple[str, list[bool]]], epochs: int = 150, rate: float = 0.1, decay: float = 1e-3) -> BlockModel:
    """Fit the field to pages with a label for each block, by gradient ascent on the likelihood."""
    read = [([place_features(b.above) + text_features(b) for b in blocks(html)], marks) for html, marks in pages]
    read = [(page, marks) for page, marks in read if page and len(page) == len(marks)]
    number: dict[str, int] = {}
    longest = max(len(marks) for _, marks in read)
    row, column, gold = [], [], np.full((len(read), longest), -1)
    for p, (page, marks) in enumerate(read):
        gold[p, : len(marks)] = marks
        for t, names in enumerate(page):
            row += [p * longest + t] * len(names)
            column += [number.setdefault(name, len(number)) for name in names]
    row, column, on = np.array(row), np.array(column), gold >= 0
    weights, follow = np.zeros((len(number), 2)), np.zeros((2, 2))
    squares, follow_squares = np.full_like(weights, 1e-8), np.full_like(follow, 1e-8)
    truth = np.eye(2)[gold.clip(0)] * on[..., None]
    pairs = np.einsum("pti,ptj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(epochs):
        score = np.stack([np.bincount(row, weights[column, y], gold.size) for y in (0, 1)], 1).reshape(*gold.shape, 2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + follow, axis=1)
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(follow + (score[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(on[:, t + 1, None], after, 0.0)
        joint = ahead + behind
        chance = np.exp(joint - np.logaddexp.reduce(joint, axis=2, keepdims=True)) * on[..., None]
        steps = ahead[:, :-1, :, None] + follow + (score + behind)[:, 1:, None]
        steps = np.exp(steps - np.logaddexp.reduce(steps.reshape(*steps.shape[:2], 4), axis=2)[..., None, None]) * on[:, 1:, None, None]
        wrong = (truth - chance).reshape(-1, 2)
        slope = np.stack([np.bincount(column, wrong[row, y], len(number)) for y in (0, 1)], 1) - decay * len(read) * weights
        turn = pairs - steps.sum((0, 1)) - decay * len(read) * follow
        squares += slope**2
        follow_squares += turn**2
        weights += rate * 5 * slope / np.sqrt(squares)
        follow += rate * 5 * turn / np.sqrt(follow_squares)
    return BlockModel({name: tuple(weights[n].tolist()) for name, n in number.items()}, follow.tolist())


def main_text(html: Column, model: BlockModel | None = None) -> Column:
    """The article of each page, its blocks parted by an empty line; empty for a null page."""
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([model.main_text(page) for page in batch], dtype="object")

    return extract(html)
