"""Main text of web pages by a recurrent block labeller.

A page is read as its sequence of text blocks.  Each block becomes a vector of
hashed names of the elements around it, hashed words and a few measures, and a
bidirectional LSTM labels every block with the whole page as context.

The network is small and trained on demand, from pages that are made up of the
parts web pages have: menus, headers, notices, adverts, forms, sidebars,
comments and footers around and inside an article.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import lru_cache
from html import escape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from farewatch.llm.html_blocks import Block, blocks_of
from farewatch.llm.tables import small_batches

_NAMES, _WORDS, _MEASURES = 512, 32, 5
WIDTH = _NAMES + _WORDS + _MEASURES
HIDDEN = 12
#: Pages labelled together; they are padded to the longest.
_GROUP = 128
#: Blocks of a page whose measures are held at once.
_BLOCKS = 4096


@lru_cache(1 << 16)
def _slot(name: str) -> int:
    return crc32(name.encode()) % _NAMES


def _measures_of(blocks: list[Block]) -> np.ndarray:
    """The part of each block's vector that doesn't come from the elements around it."""
    rows = np.empty((len(blocks), _WORDS + _MEASURES), np.float32)
    for row, block in zip(rows, blocks):
        words = block.text.split()
        hashed = np.fromiter((crc32(w.encode("utf-8", "replace")) % _WORDS for w in words), np.int64, len(words))
        row[:_WORDS] = np.bincount(hashed, minlength=_WORDS) / len(words)
        row[_WORDS:] = (1, np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?:;", len(words) < 4)
    return rows


def vectors_of(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    for row, block in zip(rows, blocks):
        row[[_slot(name) for name in block.path]] = 1
    rows[:, _NAMES:] = _measures_of(blocks)
    return rows


class Labeller:
    """Bidirectional LSTM over padded pages, with its gradients."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        near = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {"into": near(2, WIDTH, 4 * HIDDEN), "again": near(2, HIDDEN, 4 * HIDDEN),
                        "out": near(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def forward(self, pages: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
        """Log odds of each block (pages by blocks), and what the gradients need."""
        kept: list = []
        odds, states, there = self._read([pages @ into for into in self.weights["into"]], lengths, kept)
        return odds, [states, kept, there]

    def label(self, pages: list[list[Block]]) -> np.ndarray:
        """Log odds as :meth:`forward` gives them, without a vector for each block or anything kept for gradients."""
        lengths = np.array([len(blocks) for blocks in pages])
        sums = np.zeros((2, len(pages), max(1, lengths.max()), 4 * HIDDEN), np.float32)
        names, others = np.split(self.weights["into"], [_NAMES], axis=1)
        for page, blocks in enumerate(pages):
            for start in range(0, len(blocks), _BLOCKS):
                some = blocks[start:start + _BLOCKS]
                paths: dict[frozenset[str], int] = {}
                path = [paths.setdefault(block.path, len(paths)) for block in some]
                around = np.stack([names[:, list({_slot(name) for name in p})].sum(axis=1) for p in paths], axis=1)
                sums[:, page, start:start + len(some)] = around[:, path] + _measures_of(some) @ others
        return self._read(sums, lengths)[0]

    def _read(self, sums_of: Sequence[np.ndarray], lengths: np.ndarray, kept: list | None = None
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read pages both ways, given what each block adds to the gates."""
        count, longest, _ = sums_of[0].shape
        there = (np.arange(longest) < lengths[:, None]).astype(np.float32)[:, :, None]
        states = np.zeros((count, longest, 2 * HIDDEN), np.float32)
        for way, into in enumerate(sums_of):
            hidden = cell = np.zeros((count, HIDDEN), np.float32)
            steps = range(longest) if way == 0 else range(longest - 1, -1, -1)
            for at in steps:
                sums = into[:, at] + hidden @ self.weights["again"][way]
                gates = 1 / (1 + np.exp(-np.clip(sums[:, :3 * HIDDEN], -30, 30)))
                new = np.tanh(sums[:, 3 * HIDDEN:])
                entry, forget, leave = np.split(gates, 3, axis=1)
                before, last = cell, hidden
                cell = (forget * cell + entry * new) * there[:, at]
                hidden = leave * np.tanh(cell)
                states[:, at, way * HIDDEN:(way + 1) * HIDDEN] = hidden
                if kept is not None:
                    kept.append((way, at, entry, forget, leave, new, before, last, cell))
        odds = (states @ self.weights["out"])[:, :, 0] + self.weights["bias"]
        return odds, states, there

    def gradients(self, pages: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all blocks."""
        odds, (states, kept, there) = self.forward(pages, lengths)
        error = (1 / (1 + np.exp(-odds)) - labels) * there[:, :, 0] / lengths.sum()
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        found["out"] = np.einsum("pbh,pb->h", states, error)[:, None]
        found["bias"][:] = error.sum()
        down = error[:, :, None] * self.weights["out"][:, 0]
        sums = np.zeros((2, *pages.shape[:2], 4 * HIDDEN), np.float32)
        back_hidden = back_cell = np.zeros((len(pages), HIDDEN), np.float32)
        previous = 1
        for way, at, entry, forget, leave, new, before, last, cell in reversed(kept):
            if way != previous:
                back_hidden = back_cell = np.zeros_like(back_hidden)
                previous = way
            back_hidden = back_hidden + down[:, at, way * HIDDEN:(way + 1) * HIDDEN]
            curved = np.tanh(cell)
            back_cell = (back_cell + back_hidden * leave * (1 - curved ** 2)) * there[:, at]
            own = np.concatenate([back_cell * new * entry * (1 - entry), back_cell * before * forget * (1 - forget),
                                  back_hidden * curved * leave * (1 - leave), back_cell * entry * (1 - new ** 2)], axis=1)
            sums[way, :, at] = own
            found["again"][way] += last.T @ own
            back_hidden = own @ self.weights["again"][way].T
            back_cell = back_cell * forget
        flat = pages.reshape(-1, WIDTH)
        for way in (0, 1):
            found["into"][way] = flat.T @ sums[way].reshape(-1, 4 * HIDDEN)
        return found


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    pages = np.zeros((len(rows), max(1, lengths.max()), WIDTH), np.float32)
    for page, own in zip(pages, rows):
        page[:len(own)] = own
    return pages, lengths


_ARTICLE = ["content", "post", "entry", "story", "article body", "article-content", "post-body", "main-text", "page-content",
            "entry-content", "text", "prose", "blog-post"]
_OTHERS = {
    "nav": ["nav", "menu", "navbar", "navigation", "breadcrumbs", "main-menu", "topnav", "tabs", "pagination", "toc"],
    "header": ["header", "masthead", "site-header", "top-bar", "branding", "logo", "page-header"],
    "aside": ["sidebar", "side", "widget", "related", "recommended", "popular", "trending", "tags", "author-box",
              "right-column", "more-stories", "read-more", "rail"],
    "div": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "sponsor", "ad-slot", "teaser",
            "cookie", "cookie-banner", "cookie-notice", "notice", "consent", "gdpr", "popup", "modal", "alert", "paywall",
            "share", "social", "social-buttons", "newsletter", "subscribe", "signup", "login", "disclaimer"],
    "form": ["search", "form", "signup-form", "contact", "feedback"],
    "section": ["comments", "comment", "comment-list", "responses", "replies", "discussion", "reader-comments", "disqus",
                "comment-body"],
    "footer": ["footer", "site-footer", "copyright", "legal", "bottom", "colophon", "credits", "foot"],
}


def made_up_page(draw: random.Random) -> tuple[str, set[str]]:
    """A page, and the texts of the blocks that are its article."""
    letters, main = "".join(draw.sample("abcdefghijklmnopqrstuvwxyzäéñßжяди", 14)), set()
    word = lambda: "".join(draw.choices(letters, k=draw.randint(1, 9))) + draw.choice([""] * 9 + [",", "!!", "%%%", " |"])

    def text(least: int, most: int) -> str:
        return (" ".join(word() for _ in range(draw.randint(least, most))) + draw.choice([".", ".", ""])).capitalize()

    def own(tag: str, least: int = 1, most: int = 60) -> str:
        said = " ".join(text(least, most).split())
        main.add(said)
        return f"<{tag}>{escape(said)}" + draw.choice([f"</{tag}>"] * 9 + [""] * (tag == "p"))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{escape(text(1, 5))}</a></li>' for _ in range(n)) + "</ul>"

    def other(tag: str) -> str:
        name, plain = draw.choice(_OTHERS[tag]), draw.random() < 0.4 and tag not in ("div",)
        inner = {"nav": lambda: links(draw.randint(2, 9)), "form": lambda: f"<label>{text(1, 4)}</label><button>{text(1, 2)}</button>",
                 "section": lambda: "".join(f"<div class=comment><b>{text(1, 2)}</b><p>{text(1, 60)}</p></div>"
                                            for _ in range(draw.randint(1, 6)))}
        body = inner.get(tag, lambda: draw.choice([
            lambda: text(1, 30), lambda: f"<p>{text(1, 50)}</p>", lambda: f"<h3>{text(1, 4)}</h3>" + links(3),
            lambda: f"&copy; {text(1, 12)}", lambda: f"<p>{text(3, 40)}</p><p>{text(3, 40)}</p>"])())()
        if plain and tag != "section":
            return f"<{tag}>{body}</{tag}>"
        tag = draw.choice([tag, "div", "div", "section" if tag != "form" else "form"])
        return f'<{tag} {draw.choice(["class", "class", "id"])}="{name}">{body}</{tag}>'

    def article() -> str:
        parts = [own("h1", 1, 12)] if draw.random() < 0.8 else []
        for _ in range(draw.choice([1, 2, 4, 8, 16])):
            parts.append(draw.choice([
                lambda: own("p"), lambda: own("p"), lambda: own("p", 1, 4), lambda: own("h2", 1, 8), lambda: own("blockquote"),
                lambda: "<ul>" + own("li", 1, 20) + own("li", 1, 20) + "</ul>", lambda: own("pre", 1, 20),
                lambda: "<table><tr>" + own("td", 1, 5) + own("td", 1, 5) + "</tr></table>"])())
            if draw.random() < 0.12:
                parts.append(other(draw.choice(["div", "div", "aside", "form"])))
        if not main:
            parts.append(own("p"))
        opening, closing = draw.choice([("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"),
                                        ("<main><article>", "</article></main>"), (None, "</div>")])
        return (opening or f'<div {draw.choice(["class", "id"])}="{draw.choice(_ARTICLE)}">') + "".join(parts) + closing

    some = lambda *tags: "".join(other(tag) for tag in tags if draw.random() < 0.6)
    body = some("div", "header", "nav", "div", "form", "aside") + article() + some("section", "aside", "div", "nav", "footer")
    if draw.random() < 0.4:
        body = f'<div class="{draw.choice(["wrapper", "container", "page", "site", "layout row", "app"])}">{body}</div>'
    return f"<html><head><title>{text(1, 9)}</title></head><body>{body}</body></html>", main


@lru_cache(1)
def trained(pages: int = 2500, rounds: int = 5, seed: int = 7) -> Labeller:
    """Train the labeller; the same arguments always give the same network."""
    draw, model, rows = random.Random(seed), Labeller(), []
    for _ in range(pages):
        html, main = made_up_page(draw)
        blocks = blocks_of(html)
        rows.append((vectors_of(blocks), np.array([b.text in main for b in blocks], np.float32)))
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second, step = {k: np.zeros_like(w) for k, w in model.weights.items()}, 0
    for turn in range(rounds):
        draw.shuffle(rows)
        for start in range(0, len(rows), 32):
            some, step = rows[start:start + 32], step + 1
            x, lengths = _padded([r[0] for r in some])
            y = np.zeros(x.shape[:2], np.float32)
            for row, (_, own) in zip(y, some):
                row[:len(own)] = own
            # Adam, with a rate that falls to a tenth.
            rate = 0.01 * 0.1 ** (step / (rounds * len(rows) / 32))
            for name, slope in model.gradients(x, y, lengths).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
                model.weights[name] = (model.weights[name] * (1 - 1e-4) - rate * move).astype(np.float32)
    return model


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    """Main text of each page: its article's blocks joined by single spaces."""
    found = [""] * len(pages)
    blocks = [blocks_of(html) for html in pages]
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        # Pages of about equal length, so that little is padding.
        longest = len(blocks[order[-1]])
        own = order[-max(1, min(_GROUP, 20_000 // longest)):]
        del order[-len(own):]
        odds = model.label([blocks[i] for i in own])
        for i, row in zip(own, odds):
            found[i] = " ".join(block.text for block, value in zip(blocks[i], row) if value > 0)
    return found


def main_text(html: Column, model: Labeller | None = None) -> Column:
    """Column with the main text of a column of pages; empty for null, empty and textless ones."""
    small_batches()
    model = model or trained()

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        parts = [main_texts(list(pages.iloc[i:i + 1024]), model) for i in range(0, len(pages), 1024)]
        return pd.Series([t for part in parts for t in part], dtype=object)
    return text(html)
