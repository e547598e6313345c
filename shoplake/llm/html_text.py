"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of a page becomes one line, and what is plainly not content
(menus, adverts, scripts and the like) leaves empty lines. The length of text in a window sliding
over the lines surges where the article begins and dives to nothing where it ends; the text between
is kept.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.tables import read_table

# Lines in a window, and the text in one at which an article can begin.
WINDOW = 3
SURGE_CHARS = 80

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""", re.S)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
# Elements that hold no article text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "canvas", "object", "menu", "dialog"}
# Names in class, id or role that mark such elements.
ASIDE_MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Of these, the ones that also mark an element as the last part of a longer name, as in site-footer.
ASIDE_ENDINGS = {"ads", "advert", "banner", "breadcrumbs", "comments", "footer", "menu", "modal", "nav", "navbar", "navigation", "popup", "sidebar", "widget"}
# Parts of names that tell a state, as in has-sidebar and comments-open.
STATES = {"closed", "disabled", "enabled", "has", "hidden", "hide", "is", "no", "not", "off", "on", "open", "show", "with", "without"}
# Names of elements that hold the article, whatever longer names they also have.
CONTENT = {"article", "content", "entry", "main", "page", "post", "story"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "td"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end where the next of their kind begins.
UNNESTED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
CONTAINERS = {"div", "section", "table", "ul", "ol", "body"}


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in {"html", "body", "main"} or "=" not in attributes:
        return False
    names = {n for m in MARK.findall(attributes) for n in m.lower().strip("\"'").split()}
    if names & ASIDE_MARKS or "header" in names and not in_article:
        return True
    if names & CONTENT or name in PARAGRAPHS:
        return False
    parts = [re.findall(r"[a-z]+", n) for n in names]
    parts = [p for p in parts if p and not STATES.intersection(p)]
    return any(p[0] in ASIDE_MARKS or p[-1] in ASIDE_ENDINGS or "header" in p and not in_article for p in parts)


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The lines of a page and how much text outside links each has; elements that hold no article leave empty lines.

    Where a page marks its article, lines outside it are empty too.
    """
    lines: list[str] = []
    weights: list[int] = []
    marked: list[bool] = []
    parts: list[str] = []
    weight = 0
    at = link = article = depth = 0
    skipped, unclosed = "", False

    def end_line(blank: int = 0) -> None:
        nonlocal weight
        line = " ".join(unescape("".join(parts)).split())
        if line:
            lines.append(line)
            weights.append(weight)
            marked.append(article > 0)
        lines.extend([""] * blank)
        weights.extend([0] * blank)
        marked.extend([False] * blank)
        parts.clear()
        weight = 0

    def add(text: str) -> None:
        nonlocal weight
        parts.append(text)
        if not link:
            weight += len(text.strip())

    while tag := TAG.search(html, at):
        if not skipped and tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipped:
            if unclosed and name in {"article", "main", "body"} and not closing:
                skipped = ""
            elif name == skipped:
                depth += -1 if closing or name in UNNESTED else 1
                if not depth:
                    skipped = ""
                    if closing or not _is_aside(name, tag[3], article > 0):
                        continue
                else:
                    continue
            elif closing and skipped in UNNESTED and name in CONTAINERS:
                skipped = ""
            else:
                continue
        if not closing and name not in VOID and _is_aside(name, tag[3], article > 0):
            if name in INLINE:
                parts.append(" ")
            else:
                end_line(0 if article else 1)
            skipped, depth = name, 1
            unclosed = not re.compile(rf"</{name}\b", re.I).search(html, at)
            continue
        if name == "a":
            link = 0 if closing else 1
        if name in {"article", "main"}:
            # A heading may stand between the two tags.
            end_line(WINDOW if closing or not article else 0)
            article = max(0, article + (-1 if closing else 1))
            link = 0
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_line(1 if name in CONTAINERS and not article else 0)
    if not skipped and at < len(html):
        add(html[at:])
    end_line()
    if any(marked):
        lines = [line if own else "" for line, own in zip(lines, marked, strict=True)]
        weights = [weight if own else 0 for weight, own in zip(weights, marked, strict=True)]
    return lines, weights


def main_text(html: str | None) -> str:
    """The article of a page in one line; empty for null, empty or textless pages. Repeated pages give equal texts.

    If no window reaches the surge, as on pages with very little text, the longest run of lines is kept.
    """
    lines, weights = page_lines(html or "")
    if not lines:
        return ""
    windows = np.convolve(np.concatenate([weights, np.zeros(WINDOW - 1, dtype=int)]), np.ones(WINDOW, dtype=int), "valid")
    # Runs of windows that hold text: each begins after a dive and ends at the next.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], windows > 0, [0]])))
    runs = [(begin, end) for begin, end in edges.reshape(-1, 2)]
    if not runs:
        return ""
    surged = [r for r in runs if windows[r[0] : r[1]].max() >= SURGE_CHARS]
    kept = surged or [max(runs, key=lambda r: sum(weights[r[0] : r[1]]))]
    return " ".join(line for begin, end in kept for line in lines[begin:end] if line)


@F.pandas_udf(T.StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page with its length in code points."""
    pages = read_table(spark, base_dir, "pages")
    texts = pages.select("page_id", "url", extract_text(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
