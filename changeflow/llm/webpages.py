"""The main text of web pages: the contiguous region whose words outweigh its tags most."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import without
from changeflow.sources.tables import read_table

_PIECE = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|select|svg|iframe|title|head)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
_HEAD = re.compile(r"<head\b.*?(?:</head\s*>|(?=<body\b))", re.S | re.I)
#: Elements whose borders separate blocks of text.
_BLOCKS = frozenset("address article aside blockquote body br button dd details dialog div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words of class, id and role attributes, that mark what is not the article.
_ASIDE = frozenset("nav footer aside form menu button dialog".split())
_ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                         "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply respond share sharing sidebar "
                         "social sponsor sponsored subscribe toolbar widget".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_OPTIONAL_END = frozenset("p li dd dt option tr td th".split())
_ENDS_PARAGRAPH = _BLOCKS - {"br", "button"}


def _names(attributes: str) -> set[str]:
    found = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return set(re.split(r"[^a-z0-9]+", found))


def pieces(html: str) -> Iterator[tuple[str, str, bool, bool, int]]:
    """Yield (tag, text, in_article, aside, worth) for each tag (text empty) and each stretch of text (tag empty).

    `worth` is what a word counts or how often a tag's cost does. What stands within one text cannot part it, so tags and
    asides are worth nothing in an article element (`main` if the page has none) and in paragraphs and, on pages
    that name no article, in elements from their first paragraph or stretch of plain text on. Elsewhere tags and words in asides
    count against a region, and words in links, as in menus, do not count.
    """
    html = _HEAD.sub("", html, count=1)
    named = next((m for m in ("article", "main") if re.search(rf"<{m}[\s>]", html, re.I)), None)
    stack: list[list] = [["", False, False]]
    asides = articles = at = 0

    def stretch(text: str) -> tuple[str, str, bool, bool, int]:
        top = stack[-1]
        if asides:
            return "", text, articles > 0, True, 0 if top[2] else -1
        link = not top[2] and any(e[0] == "a" for e in stack)
        if not named and not link and len(text.split()) >= 5:
            top[2] = True
        return "", text, articles > 0, False, 0 if link else 1

    for m in _PIECE.finditer(html):
        if m.start() > at:
            yield stretch(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, before = m[3].lower(), asides
        if m[2]:
            if any(t == tag for t, _, _ in stack):
                while True:
                    t, aside, _ = stack.pop()
                    asides -= aside
                    articles -= t in ("article", "main")
                    if t == tag:
                        break
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag in _OPTIONAL_END and stack[-1][0] == tag or stack[-1][0] == "p" and tag in _ENDS_PARAGRAPH:
                asides -= stack.pop()[1]
            aside = tag in _ASIDE or tag == "header" and not articles or bool(m[4].strip() and _names(m[4]) & _ASIDE_NAMES)
            asides += aside
            articles += tag in ("article", "main")
            parent = stack[-1]
            if tag == "p" and not asides and not named:
                parent[2] = True
            inherited = parent[2] and (aside or parent[0] not in ("", "html", "body") or tag not in ("div", "section"))
            stack.append([tag, aside, inherited or not asides and tag in ("p", named)])
            yield tag, "", articles > 0, asides > 0, -(not parent[2])
            continue
        yield tag, "", articles > 0, max(before, asides) > 0, -(not stack[-1][2])
    if at < len(html):
        yield stretch(html[at:])


def learn_weights(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """What each tag costs, from at most `sample` pages whose own markup names the article.

    A tag costs as many words as stand on average around it outside articles for each time it stands inside one,
    so that a tag of the page's frame breaks a region and a paragraph's hardly does. Tags in menus, adverts and other asides teach nothing:
    articles have links and lists too.
    """
    marked = pages.select("html").where(F.lower("html").rlike("<(article|main)[ >]"))
    inside, outside = Counter(), Counter()
    for row in marked.limit(sample).toLocalIterator():
        for tag, _, in_article, aside, _ in pieces(row[0]):
            if tag and not aside:
                (inside if in_article else outside)[tag] += 1
    return {t: 0.2 + 20.0 * outside[t] / (outside[t] + 20 * inside[t]) for t in inside | outside}


def main_text(html: str, weights: dict[str, float], default: float = 2.0) -> str:
    """The text of the best region: words count 1, tags cost their weight and words in asides 1, but nothing within an article.

    One scan keeps the best sum that ends here. Stretches of asides inside the region are left out.
    """
    parts, best, total, begin, region = [], 0.0, 0.0, 0, (0, 0)
    for tag, text, _, aside, worth in pieces(html):
        if tag:
            total += worth * weights.get(tag, default)
            if tag in _BLOCKS:
                parts.append(" ")
        else:
            total += worth * len(text.split())
            parts.append("" if aside else unescape(text))
        if total <= 0:
            total, begin = 0.0, len(parts)
        elif total > best:
            best, region = total, (begin, len(parts))
    return " ".join("".join(parts[slice(*region)]).split())


def with_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add `text`, the article of each page in `html`, and `n_chars`, its length in code points.

    Character references are decoded, white space becomes one space and blocks are joined by one.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    of readers are left out. Null or empty pages, and pages without an article, give an empty text.
    Columns of these names in the input are replaced.
    """
    weights = learn_weights(pages) if weights is None else weights
    kept = without(pages, ["text", "n_chars"])
    others = [c for c in kept.columns if c != "html"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                texts = [main_text(h.as_py() or "", weights) for h in part.column("html")]
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in others} | {
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return kept.mapInArrow(extract, f"{schema + ', ' if schema else ''}text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    return with_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
