"""Main text of web pages by a recurrent labeller of their blocks.

A page is read as the sequence of its text blocks.  Each block is described by its
tag path and by hashed words, and a bidirectional LSTM, in numpy, decides for every
block whether it is main text, with the whole page as context.

Pages come without labels.  The labeller therefore learns from page layouts that are
put together from known kinds of sections, with texts taken from stored pages.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Words, in_parts

PATH_SIZE, WORD_SIZE, TRAITS = 160, 8, 4
FEATURES = PATH_SIZE + WORD_SIZE + TRAITS

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the same group, whose end tag may be left out.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

Block = tuple[str, str, float]  # tag path, text, share of the text in links


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order: character references decoded, white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    end, linked, in_link = 0, 0, False
    page = page or ""

    def close_block() -> None:
        nonlocal parts, linked
        text = "".join(parts)
        if text and (text := " ".join((html.unescape(text) if "&" in text else text).split())):
            found.append((" ".join(path for _, path in stack), text, min(1.0, linked / len(text))))
        parts, linked = [], 0

    for match in _MARKUP.finditer(page):
        if match.start() > end:
            parts.append(page[end : match.start()])
            linked += in_link * (match.start() - end)
        end = match.end()
        tag = (match[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not match[2]
        if not tag or tag in INLINE or tag == "br":
            continue
        close_block()
        if match[2]:
            if any(tag == name for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in EMPTY:
            in_link = False
            if stack and (stack[-1][0] == "p" or stack[-1][0] in SIBLINGS.get(tag, ())):
                stack.pop()
            names = "".join(f".{part.lower()}" for m in _NAMES.finditer(match[4]) for part in _NAME_PARTS.findall(m[1] or m[2] or m[3] or "")) if match[4] else ""
            stack.append((tag, tag + names))
    parts.append(page[end:])
    close_block()
    return found


def path_vector(path: str) -> np.ndarray:
    """Hashed names of the path's elements and classes; the last element counts apart."""
    out = np.zeros(PATH_SIZE, np.float32)
    elements = path.split(" ")
    for element in elements:
        tag, *names = element.split(".")
        for name in ("<" + tag, *(n.rstrip("s") for n in names)):
            out[zlib.crc32(name.encode()) % PATH_SIZE] = 1
    out[zlib.crc32(b"last " + elements[-1].split(".")[0].encode()) % PATH_SIZE] += 1
    return out


def block_features(found: list[Block], known: dict[str, np.ndarray]) -> np.ndarray:
    """A row of features per block; ``known`` keeps the vectors of paths seen before."""
    for path, _, _ in found:
        if path not in known:
            known[path] = path_vector(path)
    words = Words([text for _, text, _ in found])
    count = np.diff(words.first).astype(np.float32)
    bucket = (words.word_hashes() % np.uint64(WORD_SIZE)).astype(np.int64)
    bag = np.bincount(words.text * WORD_SIZE + bucket, minlength=len(found) * WORD_SIZE).reshape(-1, WORD_SIZE)
    traits = np.stack([np.log1p(count) / 4, count < 4, [link for _, _, link in found], np.ones(len(found))], axis=1)
    return np.concatenate([np.stack([known[path] for path, _, _ in found]), bag / np.maximum(count, 1)[:, None], traits], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction of the LSTM over ``x`` (step, page, feature): its outputs, and what the gradient needs."""
    steps, pages, _ = x.shape
    size = u.shape[0]
    given = x @ w
    h, c, out, kept = np.zeros((pages, size), x.dtype), np.zeros((pages, size), x.dtype), np.empty((steps, pages, size), x.dtype), []
    for t in range(steps):
        z = given[t] + h @ u
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        kept.append((h, c, i, f, o, new))
        c = f * c + i * new
        h = o * np.tanh(c)
        out[t] = h
    return out, kept


def _back(x: np.ndarray, u: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``w`` and ``u``, given those of the outputs."""
    d_z, d_u = np.empty((len(x), x.shape[1], u.shape[1])), np.zeros(u.shape)
    d_h = d_c = 0
    for t in reversed(range(len(x))):
        h, c, i, f, o, new = kept[t]
        squashed = np.tanh(f * c + i * new)
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z[t] = np.concatenate([d_c * new * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=1)
        d_u += h.T @ d_z[t]
        d_h, d_c = d_z[t] @ u.T, d_c * f
    return np.tensordot(x, d_z, ([0, 1], [0, 1])), d_u


@dataclass
class BlockLabeller:
    """Weights of both directions and of the decision on their outputs."""

    w_forth: np.ndarray
    u_forth: np.ndarray
    w_back: np.ndarray
    u_back: np.ndarray
    decide: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator, size: int = 12) -> "BlockLabeller":
        draw = lambda *shape: rng.normal(0, 0.3 / np.sqrt(shape[0] / 12), shape).astype(np.float32)
        return cls(draw(FEATURES, 4 * size), draw(size, 4 * size), draw(FEATURES, 4 * size), draw(size, 4 * size), np.zeros(2 * size + 1, np.float32))

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side (step, page, feature), the order that turns each around, and which steps it has."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), FEATURES), np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i] = page
        step = np.arange(len(x))[:, None]
        return x, np.where(step < sizes, sizes - 1 - step, step), step < sizes

    def _outputs(self, x: np.ndarray, turn: np.ndarray) -> tuple:
        around = np.take_along_axis(x, turn[:, :, None], 0)
        forth, kept_forth = _run(x, self.w_forth, self.u_forth)
        back, kept_back = _run(around, self.w_back, self.u_back)
        both = np.concatenate([forth, np.take_along_axis(back, turn[:, :, None], 0), np.ones((*x.shape[:2], 1), x.dtype)], axis=2)
        return both, around, kept_forth, kept_back

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, how likely each block is main text; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            batch = [order.pop()]
            while order and len(batch) < max(1, 20_000 // len(pages[batch[0]])):
                batch.append(order.pop())
            x, turn, _ = self.padded([pages[i] for i in batch])
            p = _sigmoid(self._outputs(x, turn)[0] @ self.decide)
            for column, i in enumerate(batch):
                out[i] = p[: len(pages[i]), column]
        return out

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of the mean logistic loss per block, in the order of the fields."""
        x, turn, there = self.padded(pages)
        y = np.zeros(there.shape)
        for i, label in enumerate(labels):
            y[: len(label), i] = label
        both, around, kept_forth, kept_back = self._outputs(x, turn)
        error = (_sigmoid(both @ self.decide) - y) * there / there.sum()
        size = self.u_forth.shape[0]
        d_forth = error[:, :, None] * self.decide[:size]
        d_back = np.take_along_axis(error[:, :, None] * self.decide[size:-1], turn[:, :, None], 0)
        return [*_back(x, self.u_forth, kept_forth, d_forth), *_back(around, self.u_back, kept_back, d_back), np.tensordot(error, both, ([0, 1], [0, 1]))]

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: its main blocks in order, one per line."""
        out, known = [], {}
        for start in range(0, len(pages), 200):
            found = [blocks(page) for page in pages[start : start + 200]]
            every = [block for page in found for block in page]
            features = np.split(block_features(every, known), np.cumsum([len(page) for page in found])[:-1]) if every else [np.zeros((0, FEATURES))] * len(found)
            for page, p in zip(found, self.probabilities(features)):
                out.append("\n".join(text for (_, text, _), likely in zip(page, p) if likely >= 0.5))
        return out


#: Sections of a page as tag paths.  The bar separates what may stand in for another.
MAIN = "article|main|main article|div.content|div.main.content article|div.article.body|div.post|div.entry.content|section.story|div.page div.text|div.post article.entry|div.main|article section|div"
MAIN_BLOCKS = "p|p|p|p|p|p|h1|h2|h3|ul li|ol li|blockquote p|blockquote|table tr td|pre|dl dd|figure figcaption|div"
OTHER = {
    "before": "header h1|header p|header div|div.header p|div.site.header div|div.masthead|div.top.bar|nav ul li|nav ul li|nav ul li|nav a|nav|div.menu ul li|ul.nav li|div.navigation a|div.breadcrumb",
    "anywhere": "div.ad|div.ad|div.ad p|div.advert|div.advertisement p|div.sponsored|aside.promo p|div.banner|div.cookie.notice p|div.notice|div.alert|div.consent p|div.newsletter p|form p|form label|form div|form button|button|aside p|aside h2|aside ul li|div.share|div.social ul li|div.related ul li|div.popup",
    "after": "aside p|aside div|div.sidebar p|div.sidebar ul li|div.widget ul li|div.recommended|section.comment p|div.comment p|div.comment div.comment p|div.comment h3|ol.comment.list li.comment p|ul.comment li|div.discussion p|div.replies p|div.review p|footer|footer|footer p|footer ul li|div.footer p|div.copyright|div.legal p",
}


#: Elements whose names tell what they hold; unfamiliar pages have others in their place.
TELLING = frozenset("article main section nav header footer aside".split())


def _without_names(rng: np.random.Generator, path: str) -> str:
    """``path`` as a page would have it that names its elements after nothing in particular."""
    elements = []
    for element in path.split(" "):
        tag, *names = element.split(".")
        letters = "".join(map(chr, rng.integers(97, 123, rng.integers(1, 5))))
        elements.append(("div" if tag in TELLING else tag) + (f".{letters}" if names and rng.random() < 0.5 else ""))
    return " ".join(elements)


def compose(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A made-up page of known sections, and which of its blocks are main text.

    One in four pages has no telling names.  There, main blocks are mostly long and others
    short or linked, so that length, links and position have to be learned as well.
    """
    page, labels = _sections(rng, texts)
    if rng.random() < 0.75:
        return page, labels
    known: dict[str, str] = {}
    plain = []
    for (path, text, linked), main in zip(page, labels):
        if main and rng.random() < 0.85:
            text = max([text, *(texts[i] for i in rng.integers(len(texts), size=4))], key=len)
        elif not main:
            text = " ".join(text.split()[: rng.integers(1, 16)])
        plain.append((known.setdefault(path, _without_names(rng, path)), text, linked if main or rng.random() < 0.6 else 1.0))
    return plain, labels


def _sections(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    pick = lambda options: options.split("|")[rng.integers(options.count("|") + 1)]
    text = lambda: texts[rng.integers(len(texts))]
    page: list[Block] = [("html head title", text(), 0.0)] if rng.random() < 0.9 else []
    labels = [0] * len(page)
    outer = ("html body" if page else "div") + ("", "", " div", " div.wrapper", " div.container")[rng.integers(5)]

    def other(where: str, inside: str) -> None:
        path = f"{inside} {pick(OTHER[where])}"
        for _ in range(rng.integers(1, 8) if path.endswith(("li", "comment p")) else 1):
            page.append((path, " ".join(text().split()[: rng.integers(1, 5)]) if "li" in path or rng.random() < 0.3 else text(), float("li" in path and rng.random() < 0.8)))
            labels.append(0)

    for _ in range(rng.integers(0, 4)):
        other(("before", "before", "anywhere")[rng.integers(3)], outer)
    if rng.random() < 0.95:
        inside = f"{outer} {pick(MAIN)}" if rng.random() < 0.95 else outer
        for _ in range(rng.integers(1, 14)):
            if rng.random() < 0.1:
                other("anywhere", inside)
            page.append((f"{inside} {pick(MAIN_BLOCKS)}" if rng.random() < 0.93 else inside, text(), float(rng.random() < 0.05)))
            labels.append(1)
        if rng.random() < 0.15:
            other("after", inside)
    for _ in range(rng.integers(0, 4)):
        other(("after", "after", "anywhere")[rng.integers(3)], outer)
    if not page:
        page, labels = [(outer, text(), 0.0)], [1]
    return page, np.array(labels, float)


def fit(texts: list[str], steps: int = 1200, batch: int = 24, seed: int = 3) -> BlockLabeller:
    """Learn from composed pages whose blocks have the given texts."""
    rng = np.random.default_rng(seed)
    model, known = BlockLabeller.new(rng), {}
    texts = [t for t in texts if t.strip()] or ["Some words in a row.", "Word"]
    moments = [(np.zeros(w.shape), np.zeros(w.shape)) for w in vars(model).values()]
    for step in range(steps):
        pages, labels = zip(*(compose(rng, texts) for _ in range(batch)))
        features = block_features([block for page in pages for block in page], known)
        grads = model.gradients(np.split(features, np.cumsum([len(page) for page in pages])[:-1]), list(labels))
        rate = 0.02 * (1 - step / steps) + 1e-4
        for (name, weights), grad, (m, s) in zip(list(vars(model).items()), grads, moments):
            m += 0.1 * (grad - m)
            s += 0.01 * (grad * grad - s)
            setattr(model, name, (weights - rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.99 ** (step + 1))) + 1e-8)).astype(np.float32))
    return model


def train(pages: DataFrame, column: str = "html", rows: int = 100) -> BlockLabeller:
    """Fit with the texts of at most ``rows`` different stored pages.

    Pages are chosen by their hashes alone, so only the chosen ones leave their tasks.
    """
    hashed = pages.where(F.col(column).isNotNull()).select(F.xxhash64(column).alias("hash"), F.col(column).alias("html"))
    chosen = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(rows).collect()]
    sample = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    return fit([text for page in sample for _, text, _ in blocks(page.html)])


def main_text(model: BlockLabeller, column: str | Column) -> Column:
    """The main text of each whole page; empty for null pages and pages without any."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([text for part in in_parts(pages) for text in model.extract(part)], pa.string())

    return extracted(column)
