"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines of text, one per block element. Menus, adverts, forms and
other parts that the page itself marks as such leave no lines, so that the text around
them stays together. Text lengths summed over a sliding window of lines then rise
steeply where the main text begins, the surge, and fall to nothing where it ends, the dive.
"""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: Weight of a window of lines that is running text: about one sentence.
SURGE = 60
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"|</?[a-z!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("aside button dialog footer form head menu nav".split())
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Words in a class, id or role that mark a part as no main text.
MARKS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promoted promotion related reply replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget widgets".split()
)
#: Words of classes that tell how a page is laid out or what state it is in, not what a part is.
STATES = frozenset("closed disabled enabled has hidden is layout no off on open page single site template with without wrap wrapper".split())
WHOLE = frozenset(["html", "body", "article", "main"])


def _marked(rest: str) -> bool:
    for name in " ".join(NAMED.findall(rest)).replace('"', " ").replace("'", " ").split():
        words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if words & MARKS and not words & STATES:
            return True
    return False


def text_lines(html: str, spared: Container[int] = (), parts_dropped: dict[int, int] | None = None) -> list[tuple[str, int, int]]:
    """(text, characters outside links, level) of the page's lines.

    The level is 2 in an article, 1 in a main element and 0 elsewhere. ``parts_dropped`` is
    filled with where each dropped part begins and how much it holds; parts that begin at a
    ``spared`` place are kept.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    plain = at = links = articles = mains = 0
    dropped, depth, begun = "", 0, 0

    def flush() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, min(plain, len(text)), 2 if articles else 1 if mains else 0))
        parts.clear()
        plain = 0

    for tag in TAG.finditer(html):
        if not dropped and tag.start() > at:
            parts.append(html[at : tag.start()])
            plain += 0 if links else tag.start() - at
        elif dropped and parts_dropped is not None:
            parts_dropped[begun] = parts_dropped.get(begun, 0) + len(html[at : tag.start()].strip())
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closing = bool(tag["end"])
        if dropped:
            if name == dropped:
                depth += -1 if closing else 1
            # an article never stands in a menu or advert: the page left that open
            if depth == 0 or name in WHOLE and (closing or not _marked(tag["rest"])) or dropped == "p" and name in BLOCKS:
                dropped = ""
            if dropped or name not in WHOLE:
                continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if name == "a":
            links = 0 if closing else 1
        step = -1 if closing else 1
        if not closing and name not in VOID:
            header = name == "header" and not articles
            if tag.start() not in spared and (header or name in DROPPED or name not in ("html", "body", "main") and _marked(tag["rest"])):
                flush()
                dropped, depth, begun = name, 1, tag.start()
                continue
        articles = max(0, articles + step * (name == "article"))
        mains = max(0, mains + step * (name == "main"))
    if not dropped and at < len(html):
        parts.append(html[at:])
        plain += 0 if links else len(html) - at
    flush()
    return lines


def main_text(html: str | None) -> str:
    """Main text of a page, its blocks joined by line feeds; empty for a null or blank page.

    A line weighs what it holds outside of links, and nothing if most of it is links. In
    an article or main element links count as text, and lines weigh three times and twice
    as much. A stretch of lines ends in a dive, where a whole window weighs nothing. It is
    kept whole if it has a surge, a window as heavy as running text, however long the
    others are. A page without any surge keeps all its stretches. If the parts dropped from a
    page leave neither a surge nor an article, the largest of them held the text, such as a
    form around the whole page, and is read after all.
    """
    html = html or ""
    spared: set[int] = set()
    while True:
        parts: dict[int, int] = {}
        lines = text_lines(html, spared, parts)
        weight = np.array([(1 + level) * len(text) if level else plain * (2 * plain > len(text)) for text, plain, level in lines] or [0])
        window = np.convolve(weight, np.ones(WINDOW, int))[: len(weight) + WINDOW - 1]
        largest = max(parts, key=parts.get, default=None)
        if window.max() >= SURGE or any(level for *_, level in lines) or largest is None or parts[largest] < SURGE:
            break
        spared.add(largest)
    if not lines:
        return ""
    edge = np.flatnonzero(np.diff(np.r_[0, window > 0, 0].astype(int)))
    stretches = [(a, b - WINDOW + 1) for a, b in zip(edge[::2], edge[1::2])]
    surges = [(a, b) for a, b in stretches if window[a : b + WINDOW - 1].max() >= SURGE]
    return "\n".join(x[0] for a, b in surges or stretches for x in lines[a:b])


def extracted(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """The rows of ``pages`` with their main text. An earlier column ``out_col`` is replaced."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in html], dtype=object)

    return pages.withColumn(out_col, extract(F.col(html_col)))
