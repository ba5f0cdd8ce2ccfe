"""Main text of web pages by a recurrent labeller of text blocks.

A page is read as its sequence of leaf text blocks. Each block is a vector of
its hashed tag path (names, classes and ids), hashed words and a few shares; a
bidirectional LSTM reads the whole sequence and marks every block as article
or not. It is trained on pages put together from blocks of real pages inside
varied layouts, whose labels are thus known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    # What is never closed runs to the end of the page, so no part of it is read again.
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:"[^"]*+"|'[^']*+'|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements inside running text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Names of inline elements whose text is no part of the sentence around them.
ADVERT = frozenset("ad ads advert advertisement sponsored promo".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the next one of their kind closes.
IMPLIED = frozenset("p li dt dd tr td th option".split())
# Elements that may start in a page's head besides those that are skipped whole; any other ends it.
HEAD = frozenset("title meta link base basefont bgsound noframes".split())

PATH, WORDS, HIDDEN = 48, 16, 16
WIDTH = PATH + WORDS + 3


def _named(attributes: str) -> list[str]:
    """The words of an element's classes, id and role."""
    return re.findall("[a-z]+", " ".join(filter(None, (v for x in NAMES.findall(attributes) for v in x))).lower())


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(tag path, text, share of linked characters) of every leaf block of the body, in page order.

    An advert in an inline element is a block of its own, which comes before the one around it.
    """
    found, stack, text, linked, links = [], [], [], 0, 0
    # The names of an open inline advert, how many elements of its kind are open, and the text before it.
    advert, depth, before = (), 0, ([], 0)

    def close_advert() -> None:
        nonlocal advert, linked
        close_block()
        advert = ()
        text[:], linked = before

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            if stack and stack[-1][0] == "head":
                # Text of its own ends a head, too.
                stack.pop()
            if not (stack and stack[-1][0] == "title" or any(name == "head" for name, _ in stack)):
                path = (*(name for _, names in stack for name in names), *advert)
                found.append((path, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    at = 0
    for m in TOKEN.finditer(page):
        piece = page[at : m.start()]
        text.append(piece)
        linked += len(piece) if links else 0
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if advert and name == advert[0]:
                depth += -1 if m[2] else 1
                if not depth:
                    close_advert()
            elif not advert and m[4] and name not in VOID and not ADVERT.isdisjoint(words := _named(m[4])):
                advert, depth, before = (name, *words), 1, (text[:], linked)
                text.clear()
                linked = 0
            links = max(0, links + (-1 if m[2] else 1)) if name == "a" else links
            text.append("\n" if name == "br" else "")
            continue
        if advert:
            close_advert()
        close_block()
        links = 0
        if m[2]:
            level = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if level is not None:
                del stack[level:]
            continue
        if name == "body" or stack and stack[-1][0] == "head" and name not in HEAD:
            # The end tag of a head may be left out.
            level = next((i for i, (open_name, _) in enumerate(stack) if open_name == "head"), len(stack))
            del stack[level:]
        if name not in VOID:
            if stack and name in IMPLIED and stack[-1][0] == name:
                stack.pop()
            stack.append((name, (name, *_named(m[4]))))
    text.append(page[at:])
    if advert:
        close_advert()
    close_block()
    return found


@lru_cache(100_000)
def _direction(token: str, width: int) -> np.ndarray:
    """A fixed random direction for a token, from its checksum."""
    return np.random.default_rng(zlib.crc32(token.encode())).standard_normal(width) / np.sqrt(width) * 2


def vectors(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row of inputs per block."""
    out = np.zeros((len(found), WIDTH))
    for row, (path, text, linked) in zip(out, found):
        for token in set(path):
            row[:PATH] += _direction(token, PATH)
        words = text.split(" ")
        row[PATH : PATH + WORDS] = np.bincount([zlib.crc32(w.encode()) % WORDS for w in words], minlength=WORDS) / len(words)
        row[-3:] = linked, min(len(text), 1000) / 1000, text[-1] in ".!?"
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one logistic output per step, in numpy."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.p = {
            **{f"w{d}": rng.standard_normal((WIDTH + HIDDEN + 1, 4 * HIDDEN)) / np.sqrt(WIDTH) for d in (0, 1)},
            "o": rng.standard_normal(2 * HIDDEN + 1) / np.sqrt(HIDDEN),
        }

    def _read(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, learn: bool) -> tuple[np.ndarray, list]:
        """States after every step of time-major ``x``; steps beyond a sequence keep its state.

        What each step computed is kept only to ``learn`` from it.
        """
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, trace = np.empty((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)):
            z = np.concatenate([x[t], h, np.ones((len(h), 1))], axis=1)
            i, f, o, g = np.split(z @ w, 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
            new = f * c + i * g
            live = mask[t][:, None]
            if learn:
                trace.append((z, i, f, o, g, c, np.tanh(new), live))
            h, c = np.where(live, o * np.tanh(new), h), np.where(live, new, c)
            states[t] = h
        return states, trace

    def _back(self, trace: list, slopes: np.ndarray, w: np.ndarray) -> np.ndarray:
        total, dh, dc = np.zeros_like(w), 0.0, 0.0
        for (z, i, f, o, g, c, tanh, live), s in zip(reversed(trace), slopes[::-1]):
            dh = dh + s
            up = dc + dh * o * (1 - tanh**2)
            gates = [up * g * i * (1 - i), up * c * f * (1 - f), dh * tanh * o * (1 - o), up * i * (1 - g**2)]
            dz = np.concatenate(gates, axis=1) * live
            total += z.T @ dz
            dh = np.where(live, (dz @ w.T)[:, WIDTH:-1], dh)
            dc = np.where(live, up * f, dc)
        return total

    def _both(self, pages: list[np.ndarray], learn: bool = False) -> tuple:
        steps = max(len(p) for p in pages)
        x, mask = np.zeros((steps, len(pages), WIDTH)), np.zeros((steps, len(pages)), bool)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, True
        ahead, one = self._read(x, mask, self.p["w0"], learn)
        behind, two = self._read(x[::-1], mask[::-1], self.p["w1"], learn)
        states = np.concatenate([ahead, behind[::-1], np.ones((*mask.shape, 1))], axis=2)
        return states, mask, one, two

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every block of every page the probability that it belongs to the article."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # The longest pages left, fewer at a time the longer they are.
            n = max(1, min(64, 20_000 // len(pages[order[-1]])))
            part, order = order[-n:], order[:-n]
            states = self._both([pages[i] for i in part])[0]
            p = _sigmoid(states @ self.p["o"])
            for column, i in enumerate(part):
                out[i] = p[: len(pages[i]), column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, rate: float = 0.01) -> None:
        """Gradient descent with Adam's step sizes, over batches of 32 pages."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        rng = np.random.default_rng(2)
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for k in range(0, len(order), 32):
                part = order[k : k + 32]
                states, mask, one, two = self._both([pages[i] for i in part], learn=True)
                wanted = np.zeros(mask.shape)
                for column, i in enumerate(part):
                    wanted[: len(labels[i]), column] = labels[i]
                miss = (_sigmoid(states @ self.p["o"]) - wanted) * mask / mask.sum()
                slopes = miss[:, :, None] * self.p["o"]
                gradient = {
                    "o": np.einsum("tb,tbh->h", miss, states),
                    "w0": self._back(one, slopes[:, :, :HIDDEN], self.p["w0"]),
                    "w1": self._back(two, slopes[::-1, :, HIDDEN:-1], self.p["w1"]),
                }
                step += 1
                for name, g in gradient.items():
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.01 * (g**2 - second[name])
                    scale = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8
                    self.p[name] -= rate * first[name] / (1 - 0.9**step) / scale


# Containers for made-up layouts: what surrounds articles and what holds them.
AROUND = (
    "nav;header;footer;aside;form;div menu;div sidebar;div notice;div cookie banner;div ad;div advert;div ads sponsored;"
    "div promo;section comments;div comment;ol comment list;div comments area;div related links;div newsletter signup;"
    "div breadcrumb;ul menu nav;div footer;div header top;div social share;div widget;div alert notice;dialog;"
    "div user comments;div reply;div navigation;div site header;div copyright;div login form;div popup;menu"
).split(";")
WITHIN = (
    "article;main;div content;div article body;div post;section article;main content;div entry content;div text;div story"
).split(";")


def made_up_pages(texts: list[str], n: int, seed: int = 4) -> tuple[list[list], list[np.ndarray]]:
    """``n`` sequences of blocks with known labels, laid out at random around and within an article."""
    rng = np.random.default_rng(seed)
    pages, labels = [], []
    for _ in range(n):
        page, marks = [], []

        def part(container: str, inner: tuple[str, ...], count: int, mark: int) -> None:
            frame = ("html", "body", *(("div", "wrapper") if rng.random() < 0.3 else ()), *container.split())
            for _ in range(count):
                tag = inner[rng.integers(len(inner))]
                text = texts[rng.integers(len(texts))]
                short = rng.random() < (0.3 if mark else 0.6)
                text = " ".join(text.split()[: rng.integers(1, 12)]) if short else text
                page.append(((*frame, *tag.split()), text, float(not mark and rng.random() < 0.5)))
                marks.append(mark)

        around = lambda: part(AROUND[rng.integers(len(AROUND))], ("p", "ul li", "", "div", "span", "h3"), rng.integers(1, 7), 0)
        for _ in range(rng.integers(0, 4)):
            around()
        body = WITHIN[rng.integers(len(WITHIN))]
        part(body, ("h1",), int(rng.random() < 0.8), 1)
        part(body, ("p", "p", "p", "h2", "ul li", "blockquote", "", "pre", "table tr td"), rng.integers(1, 15), 1)
        if rng.random() < 0.4:
            # Foreign matter inside the article's own container.
            part(f"{body} {AROUND[rng.integers(len(AROUND))]}", ("p", "li", ""), rng.integers(1, 4), 0)
            part(body, ("p",), rng.integers(0, 4), 1)
        for _ in range(rng.integers(0, 4)):
            around()
        pages.append(page)
        labels.append(np.array(marks, float))
    return pages, labels


def train(pages: DataFrame, sample: int = 100, layouts: int = 1500) -> Labeller:
    """Fit to ``layouts`` made-up pages with texts from at most ``sample`` real ones."""
    rows = pages.select("html").where("html is not null").orderBy(F.xxhash64("html")).limit(sample)
    texts = [text for row in rows.collect() for _, text, _ in blocks(row["html"])] or ["text"]
    made, labels = made_up_pages(texts, layouts)
    labeller = Labeller()
    labeller.fit([vectors(p) for p in made], labels)
    return labeller


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """(``page_id``, ``url``, ``text``): the article of every page, its blocks joined by blank lines.

    White space within a block is one space. Null and empty pages, and pages
    without an article, have an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                found = [blocks(page or "") for page in part.column(2).to_pylist()]
                marks = labeller.label([vectors(f) for f in found])
                texts = ["\n\n".join(b[1] for b, p in zip(f, m) if p > 0.5) for f, m in zip(found, marks)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts)], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    page_id = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {page_id}, url string, text string")
