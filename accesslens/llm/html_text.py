"""Main text of web pages, chosen block by block by a recurrent network.

A page is read as the sequence of its text blocks. Each block is described by the
elements that enclose it, with their class names, and by its words, both hashed into
learned vectors. A bidirectional LSTM then labels every block as article or not, with
the whole page as context. The network is trained on pages made up by this
module in many layouts, which takes about 20 seconds, and is the same in every run.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style noscript template svg title textarea select iframe object".split())
# An element that starts closes an open one of these, up to the given enclosing elements.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_PATHS, _WORDS, _WIDTH, _HIDDEN_UNITS = 4096, 4096, 12, 20
_TOKEN = re.compile(r"[^\W_]+")
_MARK = "data-article"  # marks the article in training pages
# Innermost enclosing elements that describe a block; pages nest far less deeply unless tags are left open.
_DEPTH = 100
# Pages read together share one matrix, padded to the longest: at most this many blocks, or one page.
_CELLS = 50_000
_CHARS = 4_000_000


# Comments and declarations, tags with quoted attributes, tags with a quote that never ends, and text.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# The text of these elements ends at their own end tag only.
_RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> list[str]:
    """Class names, id and role in the attributes of a tag."""
    return _TOKEN.findall(" ".join(_NAMES.findall(attributes)).lower())


class _Blocks:
    """Text blocks of a page: text, enclosing elements and class names, length of link text, training label."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, list[str], int, bool]] = []
        self._open: list[tuple[str, list[str], bool | None]] = []
        self._tags: Counter[str] = Counter()  # of the open elements
        self._text: list[str] = []
        self._links = self._unseen = self._anchors = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            near = self._open[-_DEPTH:]
            path = [token for _, tokens, _ in near for token in tokens]
            mark = next((mark for _, _, mark in reversed(near) if mark is not None), False)
            self.blocks.append((text, path, self._links, mark))
        self._text, self._links = [], 0

    def _pop(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open[-1][0]
            if tag not in _INLINE:
                self._end_block()
            self._open.pop()
            self._tags[tag] -= 1
            self._unseen -= tag in _HIDDEN
            self._anchors -= tag == "a"

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self._tags[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] in within:
                return
            if self._open[depth][0] in tags:
                return self._pop(depth)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
            if tag in _CLOSES:
                self._close(*_CLOSES[tag])
            if tag == "body":
                self._pop(0)
            self._end_block()
        elif tag in ("br", "img"):
            self._text.append(" ")
        if tag in _VOID:
            return
        mark = f"{_MARK}=1" in attributes if _MARK in attributes else None
        self._open.append((tag, [f"<{tag}", *_names(attributes)], mark))
        self._tags[tag] += 1
        self._unseen += tag in _HIDDEN
        self._anchors += tag == "a"

    def _end(self, tag: str) -> None:
        if not self._tags[tag]:
            return
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                return self._pop(depth)

    def read(self, html: str) -> list[tuple[str, list[str], int, bool]]:
        at = 0
        while found := _MARKUP.match(html, at):
            at = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if tag is None:
                data = found[0]
                if not self._unseen and not data.startswith(("<!", "<?")):
                    self._text.append(unescape(data) if "&" in data else data)
                    self._links += len(data) if self._anchors else 0
            elif closing:
                self._end(tag.lower())
            else:
                tag = tag.lower()
                self._start(tag, attributes)
                if tag in _RAW:
                    end = _RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        self._pop(0)
        self._end_block()
        return self.blocks


def _slots(names: Iterable[str], size: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, map(str.encode, names)), np.int64) % size


@lru_cache(maxsize=10_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    return _slots(path, _PATHS)


def _described(block: tuple[str, list[str], int, bool]) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Slots of the enclosing elements and of the words, and the size, link share and ending of a block."""
    text, path, links, _ = block
    words = set(_TOKEN.findall(text.lower()))
    shape = [np.log1p(len(text)) / 8, min(1.0, links / len(text)), float(text[-1] in ".!?…:\"'”»)")]
    return _path_slots(tuple(path)), _slots(words, _WORDS), shape


def _groups(sizes: Iterable[tuple[int, int]], most: int, cells: int) -> Iterator[list[int]]:
    """Consecutive items, given as number and size, in groups of at most ``most`` whose count times largest size fits ``cells``."""
    group: list[int] = []
    largest = 0
    for n, size in sizes:
        if group and (len(group) == most or (len(group) + 1) * max(largest, size) > cells):
            yield group
            group, largest = [], 0
        group.append(n)
        largest = max(largest, size)
    if group:
        yield group


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Vectors of hashed names and words, an LSTM for each direction, and one output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs, units = 2 * _WIDTH + 3, _HIDDEN_UNITS
        self.weights = {"path": np.zeros((_PATHS, _WIDTH)), "word": np.zeros((_WORDS, _WIDTH)), "bias": np.zeros(1)}
        self.weights["out"] = rng.normal(0, 0.3, 2 * units)
        for way in ("forth", "back"):
            self.weights[way] = rng.normal(0, 0.25, (inputs + units + 1, 4 * units))
            self.weights[way][-1, units : 2 * units] = 1  # remembers at first

    def _inputs(self, pages: list[list[tuple]]) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Inputs by step and page, which steps exist, and the slots behind them."""
        steps = max(map(len, pages))
        x, exists, slots = np.zeros((steps, len(pages), 2 * _WIDTH + 3)), np.zeros((steps, len(pages), 1)), []
        for n, page in enumerate(pages):
            for step, (path, words, shape) in enumerate(page):
                x[step, n, :_WIDTH] = self.weights["path"][path].sum(0)
                x[step, n, _WIDTH:-3] = self.weights["word"][words].sum(0) / max(1, len(words)) ** 0.5
                x[step, n, -3:] = shape
                exists[step, n] = 1
                slots.append((step, n, path, words))
        return x, exists, slots

    def _run(self, way: str, x: np.ndarray, exists: np.ndarray, trace: list | None = None) -> np.ndarray:
        units, weights = _HIDDEN_UNITS, self.weights[way]
        h, c = np.zeros((x.shape[1], units)), np.zeros((x.shape[1], units))
        out = np.zeros((*x.shape[:2], units))
        order = range(len(x)) if way == "forth" else range(len(x) - 1, -1, -1)
        ones = np.ones((x.shape[1], 1))
        for step in order:
            given = np.hstack([x[step], h, ones])
            gates = given @ weights
            keep, forget, show = (_sigmoid(gates[:, n * units : (n + 1) * units]) for n in range(3))
            new = np.tanh(gates[:, 3 * units :])
            cell = forget * c + keep * new
            if trace is not None:
                trace.append((step, given, keep, forget, show, new, c, cell))
            h = exists[step] * show * np.tanh(cell) + (1 - exists[step]) * h
            c = exists[step] * cell + (1 - exists[step]) * c
            out[step] = h
        return out

    def label(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """For each page, how likely each of its blocks belongs to the article."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((n for n, page in enumerate(pages) if page), key=lambda n: len(pages[n]))
        for group in _groups(((n, len(pages[n])) for n in order), 64, _CELLS):
            x, exists, _ = self._inputs([pages[n] for n in group])
            state = np.concatenate([self._run("forth", x, exists), self._run("back", x, exists)], axis=2)
            likely = _sigmoid(state @ self.weights["out"] + self.weights["bias"])
            for column, n in enumerate(group):
                out[n] = likely[: len(pages[n]), column]
        return out

    def _slopes(self, pages: list[list[tuple]], labels: list[list[bool]]) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, back through both directions."""
        units = _HIDDEN_UNITS
        x, exists, slots = self._inputs(pages)
        traces: dict[str, list] = {"forth": [], "back": []}
        state = np.concatenate([self._run(way, x, exists, traces[way]) for way in traces], axis=2)
        wanted = np.zeros(x.shape[:2])
        for n, page in enumerate(labels):
            wanted[: len(page), n] = page
        error = (_sigmoid(state @ self.weights["out"] + self.weights["bias"]) - wanted) * exists[..., 0] / exists.sum()
        slopes = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        slopes["out"], slopes["bias"] = np.tensordot(error, state, 2), error.sum(keepdims=True).reshape(1)
        to_x = np.zeros_like(x)
        for n, way in enumerate(traces):
            from_out = error[..., None] * self.weights["out"][n * units : (n + 1) * units]
            dh, dc = np.zeros((x.shape[1], units)), np.zeros((x.shape[1], units))
            for step, given, keep, forget, show, new, before, cell in reversed(traces[way]):
                dh = dh + from_out[step]
                on, squashed = exists[step], np.tanh(cell)
                dcell = on * (dc + dh * show * (1 - squashed**2))
                gates = np.hstack(
                    [
                        dcell * new * keep * (1 - keep),
                        dcell * before * forget * (1 - forget),
                        on * dh * squashed * show * (1 - show),
                        dcell * keep * (1 - new**2),
                    ]
                )
                slopes[way] += given.T @ gates
                back = gates @ self.weights[way].T
                to_x[step] += back[:, : x.shape[2]]
                dh = back[:, x.shape[2] : -1] + (1 - on) * dh
                dc = dcell * forget + (1 - on) * dc
        for step, n, path, words in slots:
            np.add.at(slopes["path"], path, to_x[step, n, :_WIDTH])
            np.add.at(slopes["word"], words, to_x[step, n, _WIDTH:-3] / max(1, len(words)) ** 0.5)
        return slopes

    def fit(self, pages: list[list[tuple]], labels: list[list[bool]], rounds: int = 8, step: float = 0.02) -> None:
        mean, spread = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        rng, n = np.random.default_rng(1), 0
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), 16):
                n += 1
                group = order[start : start + 16]
                for name, slope in self._slopes([pages[i] for i in group], [labels[i] for i in group]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                    size = step / (np.sqrt(spread[name] / (1 - 0.99**n)) + 1e-6)
                    self.weights[name] -= size * mean[name] / (1 - 0.9**n)


# Layouts of the training pages: elements and class names around articles and around everything else.
_ARTICLE = (
    "article", "main", "article class=post", "div class=content", "div class='post content'", "div class=article-body",
    "div class=entry-content", "div id=story", "section class=text", "div role=main", "div id=main", "div", "td",
)
_OTHER = (
    "nav", "header", "footer", "aside", "form", "div class=menu", "div class=navbar", "div class=nav", "div class=sidebar",
    "div id=sidebar", "div class=widget", "div class=footer", "div id=footer", "div class=header", "div id=header", "div class=ad",
    "div class=ads", "div class=advert", "div class=advertisement", "div class=banner", "div class=promo", "div class=sponsored",
    "div class=cookie-notice", "div class=cookie", "div class=consent", "div class=notice", "div class=alert",
    "div class=newsletter", "div class=subscribe", "div class=related", "div class=share", "div class=social",
    "section class=comments", "div id=comments", "div class=comment", "div class=breadcrumb", "div class=popup",
    "div class=login", "div class=search", "div class=copyright", "div",
)
_INSIDE = (
    "aside", "div class=ad", "div class=advert", "div class=related", "div class=share", "div class=promo", "form",
    "div class=newsletter", "section class=comments", "div class=comments", "div class=comment", "div class=notice",
)
_PHRASES = (
    "home about contact", "log in", "sign up for our newsletter", "subscribe now", "all rights reserved", "copyright ©",
    "we use cookies to improve your experience accept", "privacy policy terms of use", "share this on", "read more",
    "related articles", "advertisement", "sponsored", "leave a comment", "reply", "posted a comment", "search", "menu", "next previous",
)


def training_page(rng: np.random.Generator) -> str:
    """A made-up page; elements marked ``data-article`` tell the article from what surrounds or interrupts it."""
    pick = lambda options: options[rng.integers(len(options))]
    parts = ("the", "an", "er", "in", "on", "re", "st", "la", "de", "ü", "é", "ción", "ung", "ment", "qu", "os", "th", "be", "li", "ka")

    def words(most: int) -> str:
        made = ["".join(pick(parts) for _ in range(rng.integers(1, 5))) for _ in range(rng.integers(1, most + 1))]
        return (" ".join(made)).capitalize() + pick((".", ".", ".", "", "!", "?"))

    def wrapped(opening: str, article: bool, inner: str) -> str:
        tag = opening.split()[0]
        return f"<{opening} {_MARK}={int(article)}>{inner}</{tag}>"

    def other(options: tuple) -> str:
        kind = rng.integers(4)
        text = lambda: pick(_PHRASES) if rng.random() < 0.4 else words(12)
        if kind == 0:
            inner = "<ul>" + "".join(f"<li><a href=/>{text()}</a></li>" for _ in range(rng.integers(1, 8))) + "</ul>"
        elif kind == 1:
            inner = "".join(f"<p>{text()}</p>" for _ in range(rng.integers(1, 4)))
        else:
            inner = text() if kind == 2 else f"<h3>{words(4)}</h3><p>{words(40)}</p>"
        return wrapped(pick(options), False, inner)

    body = [f"<h1>{words(8)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, pick((4, 9, 9, 9, 60)))):
        kind = rng.random()
        if kind < 0.75:
            body.append(f"<p>{pick(_PHRASES) if rng.random() < 0.06 else words(pick((2, 15, 60)))}</p>")
        elif kind < 0.85:
            body.append(f"<h2>{words(5)}</h2>" + pick(("", f"<blockquote>{words(20)}</blockquote>", f"<pre>{words(9)}</pre>")))
        elif kind < 0.92:
            body.append("<ul>" + "".join(f"<li>{words(12)}</li>" for _ in range(3)) + "</ul>")
        else:
            body.append(other(_INSIDE))
    around = [[other(_OTHER) for _ in range(rng.integers(0, 4))] for _ in range(2)]
    return "<body>" + "".join([*around[0], wrapped(pick(_ARTICLE), True, "".join(body)), *around[1]])


@lru_cache(maxsize=1)
def trained(pages: int = 700) -> Labeller:
    """The network after training on made-up pages; the same in every run."""
    rng, labeller = np.random.default_rng(2), Labeller()
    blocks = [_Blocks().read(training_page(rng)) for _ in range(pages)]
    labeller.fit([[_described(b) for b in page] for page in blocks], [[b[3] for b in page] for page in blocks])
    return labeller


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    """Article text of each page: its blocks in order, joined by line breaks; empty for a null."""
    blocks = [_Blocks().read(html or "") for html in pages]
    likely = labeller.label([[_described(block) for block in page] for page in blocks])
    return [
        "\n".join(block[0] for block, p in zip(page, chances, strict=True) if p >= 0.5)
        for page, chances in zip(blocks, likely, strict=True)
    ]


def with_main_text(spark: SparkSession, df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``df`` with the main text of its whole ``html`` column in ``into``, replacing a column of that name.

    White space inside a block becomes one space. A page without an article, an
    empty one and a null give an empty text.
    Long pages are read in small groups or alone, so memory follows the longest page.
    """
    shared = spark.sparkContext.broadcast(trained())

    @F.pandas_udf(T.StringType())
    def extract(pages: pd.Series) -> pd.Series:
        texts: list[str] = []
        for group in _groups(enumerate(len(page or "") for page in pages), 256, _CHARS):
            texts += main_texts(pages.iloc[group].tolist(), shared.value)
        return pd.Series(texts, dtype=object)

    return df.withColumn(into, extract(F.col(html)))
