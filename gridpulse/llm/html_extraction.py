"""Main-text extraction: a linear-chain conditional random field over a page's text blocks.

A page is cut into its leaf blocks, the runs of text between block-level tags, in page order.  Each block
gets features of its ancestors (tags, and words in their classes and ids) and of its text (length,
links, punctuation).  The field scores every labelling of the chain, and Viterbi picks the best: a
block is main text or not, and neighbours tend to agree.

The field is trained on labelled pages: pages whose markup names the article, sampled from the table up
to a documented bound, and the layouts below.  Half of the sampled pages are trained on
without that markup, so that pages without it are told by their other features.

A missing, empty or text-free page gives an empty text.  Repeated pages are extracted each on its own row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import read_table

TRAIN_PAGES = 200            # labelled pages sampled from a table at most
TRAIN_CHARS = 50_000         # longer pages are left out of that sample
EPOCHS = 200

SKIPPED = {"template", "svg", "object", "select", "canvas"}
# Elements whose content is no markup: only their own end tag closes them.  None is part of a page's text.
RAW = {"script", "style", "noscript", "noframes", "iframe", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Tags whose opening closes an open tag of the same group, as in lists without end tags.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select"}

# Words in tags, classes, ids and roles that tell what a part of a page is for.
HINTS = {
    "main": "article main content post entry story body maincontent articlebody entrytext",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination pager toolbar tabs toc",
    "header": "header masthead banner topbar logo branding",
    "footer": "footer copyright colophon legal bottom",
    "side": "aside sidebar side related recommended widget widgets trending popular complementary rail more",
    "notice": "notice cookie cookies consent gdpr alert popup modal newsletter subscribe signup overlay paywall dialog",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner-ad dfp outbrain taboola",
    "form": "form search login fieldset contact button",
    "comment": "comment comments reply replies disqus respond discussion commentlist reader",
    "share": "share social sharing follow byline tags meta",
}
_HINT = {word: name for name, words in HINTS.items() for word in words.split()}
_TEXT_TAGS = ["p", "h1", "h2", "h3", "li", "td", "pre", "blockquote", "div", "button"]
FEATURES = ([f"in {name}" for name in HINTS] + [f"tag {t}" for t in _TEXT_TAGS]
            + ["any", "short", "long", "links", "stop", "rights", "first", "last"])
_COLUMN = {name: i for i, name in enumerate(FEATURES)}

# A quote opens a value only right behind its equals sign, and a tag left open ends with the page, as in browsers.  No part
# of the pattern gives back what it took, so a page is read once from front to back.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>"
                    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|$)", re.S)
_RAW_END = {name: re.compile(rf"</{'(?:title|head)' if name == 'title' else name}(?=[\s/>])[^>]*>", re.I) for name in RAW}
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block:
    """One run of text with the tags and hints that stand above it."""

    __slots__ = ("text", "tag", "hints", "linked")

    def __init__(self, text: str, tag: str, hints: frozenset, linked: int):
        self.text, self.tag, self.hints, self.linked = text, tag, hints, linked


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page in page order, white space joined and references decoded.

    A head needs no end tag: all it may hold is without text, so any text behind it is the body's.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset]] = []          # open block-level tags with the hints down to them
    parts: list[str] = []
    linked, link_depth, at, skip = 0, 0, 0, None

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                tag, hints = stack[-1] if stack else ("", frozenset())
                blocks.append(Block(text, tag, hints, linked))
            parts.clear()
        linked = 0

    while m := _TOKEN.search(page, at):
        if skip is None and m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * bool(link_depth)
        at = m.end()
        name = (m[2] or "").lower()
        if name in RAW:
            if not m[1] and not m[3].endswith("/"):
                end = _RAW_END[name].search(page, at)
                # A title left open ends with the head or at the next tag, anything else with the page.
                at = end.end() if end else page.find("<", at) if name == "title" and "<" in page[at:] else len(page)
            continue
        if skip is not None:
            if m[1] and name == skip:
                skip = None
            continue
        if not name:
            continue
        if name in SKIPPED:
            if not m[1] and not m[3].endswith("/"):
                skip = name
            continue
        if name in INLINE:
            if name == "a":
                link_depth = 0 if m[1] else 1
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        link_depth = 0
        if name in VOID:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            stack.pop()                              # a new block ends an open paragraph or heading
        for i in range(len(stack) - 1, -1, -1) if name in CLOSES else ():
            if stack[i][0] in SCOPES:
                break
            if stack[i][0] in CLOSES[name]:
                del stack[i:]
                break
        words = [name, *re.findall(r"[a-z]+", " ".join(filter(None, (x for g in _NAMES.findall(m[3]) for x in g))).lower())]
        own = {_HINT[w] for w in words if w in _HINT} if name not in ("html", "head", "body") else set()
        stack.append((name, (stack[-1][1] if stack else frozenset()) | own))
    if skip is None:
        parts.append(page[at:])
    flush()
    return blocks


def block_features(blocks: list[Block], hidden: Iterable[str] = ()) -> np.ndarray:
    """A row of features per block; hints named in ``hidden`` are left out."""
    x = np.zeros((len(blocks), len(FEATURES)))
    for row, b in zip(x, blocks):
        for hint in b.hints:
            if hint not in hidden:
                row[_COLUMN[f"in {hint}"]] = 1
        if b.tag in _TEXT_TAGS:
            row[_COLUMN[f"tag {b.tag}"]] = 1
        row[_COLUMN["any"]] = 1
        row[_COLUMN["short"]] = len(b.text) < 25
        row[_COLUMN["long"]] = len(b.text) > 120
        row[_COLUMN["links"]] = b.linked > 0.5 * len(b.text)
        row[_COLUMN["stop"]] = b.text[-1] in ".!?:\"'”»"
        row[_COLUMN["rights"]] = "\N{COPYRIGHT SIGN}" in b.text
    if len(x):
        x[0, _COLUMN["first"]] = x[-1, _COLUMN["last"]] = 1
    return x


def _layouts() -> list[tuple[str, list[int]]]:
    """Labelled page layouts: article pages around every kind of surrounding part, with and without landmarks."""
    text = "A sentence of the article that is long enough to read as running text, with a comma and a full stop. "
    pages = []
    surround = [("nav", "menu", "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul>", 2),
                ("header", "masthead", "<p>The Daily Page</p>", 1), ("div", "breadcrumb", "<a href='/'>Home</a>", 1),
                ("aside", "sidebar", f"<h3>Related</h3><p>{text}</p>", 2), ("div", "related", f"<p>{text}</p>", 1),
                ("div", "cookie-notice", f"<p>{text}</p><button>Accept</button>", 2), ("div", "ad", f"<p>{text}</p>", 1),
                ("div", "advert", text, 1), ("div", "sponsored", text, 1), ("form", "newsletter", f"<p>{text}</p>", 1),
                ("section", "comments", f"<h3>Comments</h3><p>{text * 2}</p><p>Nice.</p>", 3),
                ("div", "comment", f"<p>{text}</p>", 1), ("ul", "share", "<li>Share</li><li>Post</li>", 2),
                ("form", "search", "<p>Search</p>", 1), ("div", "popup", text, 1),
                ("footer", "footer", "<p>&copy; 2020 Daily Page</p>", 1), ("div", "footer", f"&copy; Page. {text}", 1)]
    for i, (tag, name, inner, n) in enumerate(surround):
        part = f"<{tag} class='{name}'>{inner}</{tag}>"
        for outer, css in (("article", "post"), ("main", ""), ("div", "content"), ("div", "x1")):
            body = f"<h1>A title</h1><p>{text * 2}</p><p>Short.</p><ul><li>One item</li></ul><p>{text}</p>"
            inside = "<div>" + body + "</div>"
            for page, labels in ((f"{part}<{outer} class='{css}'>{inside}</{outer}>", [0] * n + [1] * 5),
                                 (f"<{outer} class='{css}'>{inside}</{outer}>{part}", [1] * 5 + [0] * n),
                                 (f"<{outer} class='{css}'>{inside}{part}<p>{text}</p></{outer}>", [1] * 5 + [0] * n + [1])):
                pages.append((page, labels))
    return pages


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_field(pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(features, 2)`` and transitions ``(2, 2)`` that maximise the labellings' likelihood.

    Pages of equal length are handled together; the gradient is the difference between observed
    and expected feature counts from the forward and backward recursions.
    """
    by_length: dict[int, list] = {}
    for x, y in pages:
        if len(y):
            by_length.setdefault(len(y), []).append((x, y))
    groups = [(np.stack([x for x, _ in g]), np.stack([y for _, y in g])) for g in by_length.values()]
    total = sum(y.size for _, y in groups)
    w, a = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    memory = [np.full_like(w, 1e-8), np.full_like(a, 1e-8)]
    for _ in range(epochs):
        gw, ga = -decay * w * total, -decay * a * total
        for x, y in groups:
            scores, n = x @ w, y.shape[1]
            alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
            alpha[:, 0] = scores[:, 0]
            for t in range(1, n):
                alpha[:, t] = scores[:, t] + _log_sum(alpha[:, t - 1, :, None] + a, 1)
            for t in range(n - 2, -1, -1):
                beta[:, t] = _log_sum(a + (scores[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
            whole = _log_sum(alpha[:, -1], 1)
            gw += np.einsum("btf,btk->fk", x, np.eye(2)[y] - np.exp(alpha + beta - whole[:, None, None]))
            if n > 1:
                pair = np.exp(alpha[:, :-1, :, None] + a + (scores + beta)[:, 1:, None, :] - whole[:, None, None, None])
                ga += np.einsum("bti,btj->ij", np.eye(2)[y[:, :-1]], np.eye(2)[y[:, 1:]]) - pair.sum((0, 1))
        for weights, gradient, past in ((w, gw, memory[0]), (a, ga, memory[1])):
            past += (gradient / total) ** 2
            weights += 0.5 * gradient / total / np.sqrt(past)
    return w, a


def best_labels(x: np.ndarray, w: np.ndarray, a: np.ndarray) -> np.ndarray:
    """The likeliest labelling of one page's blocks (Viterbi)."""
    scores = x @ w
    back = np.zeros(scores.shape, int)
    for t in range(1, len(scores)):
        step = scores[t - 1][:, None] + a
        back[t] = step.argmax(0)
        scores[t] += step.max(0)
    labels = np.zeros(len(scores), int)
    if len(scores):
        labels[-1] = scores[-1].argmax()
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = back[t, labels[t]]
    return labels


def landmark_labels(blocks: list[Block]) -> np.ndarray | None:
    """Labels that the page's own markup gives: main text lies in the article and in no other named part."""
    labels = np.array([int("main" in b.hints and len(b.hints) == 1) for b in blocks])
    return labels if labels.any() and not labels.all() else None


def fit_extractor(pages: DataFrame, html_column: str = "html", sample: int = TRAIN_PAGES) -> Callable[[str | None], str]:
    """A function from a page to its main text, trained on at most ``sample`` self-labelled pages and the layouts."""
    page = F.col(html_column).cast("string")
    chosen = (pages.select(page.alias("page")).where(F.char_length("page").between(1, TRAIN_CHARS))
              .select("page", F.xxhash64("page").alias("h")).orderBy("h", "page").limit(sample))
    labelled = []
    for i, row in enumerate(chosen.collect()):
        blocks = leaf_blocks(row["page"])
        labels = landmark_labels(blocks)
        if labels is not None:
            labelled.append((block_features(blocks, ("main",) if i % 2 else ()), labels))
    labelled += [(block_features(leaf_blocks(p)), np.array(y)) for p, y in _layouts()]
    w, a = train_field(labelled)

    def extract(page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        return "\n".join(b.text for b, y in zip(blocks, best_labels(block_features(blocks), w, a)) if y)

    return extract


def main_text(html_column: Column, extract: Callable[[str | None], str]) -> Column:
    """The main text of each page; empty if it has none."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py()) for p in pages], pa.string())

    texts.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(texts, "string")(html_column.cast("string"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit_extractor(pages)).alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
