"""Extracting the main text of web pages as a best-scoring region.

A page is a row of words and tags. Words score positive and tags negative,
and one linear scan finds the contiguous region with the highest sum. The
weights come from pages that mark their article themselves: a tag costs more,
the more often it stands outside the article, so paragraphs hang together and
page furniture breaks the region off. Parts that are never main text, such as
menus, forms and scripts, are left out before and inside the region.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.sources.tables import table_path

# Every alternative ends by the end of the text at the latest, so a page is read once.
_ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that mark the article.
MARKERS = frozenset({"article", "main"})
#: Elements whose text is never main text; a header counts only outside the article.
FURNITURE = frozenset({"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"})
#: Words of class, id and role that say the same of any element.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form masthead menu modal nav "
    "navbar navigation newsletter notice popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: The ones that hold readers' comments, where even an article is none.
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Used for tags that no labelled page has, and where there are no such pages.
WORD_WEIGHT, TAG_WEIGHT = 1.0, -0.5
#: A tag inside the article costs next to nothing, so short paragraphs stay.
LEAST_COST, MOST_COST = 0.001, 50.0


class Part(NamedTuple):
    """A piece of the page: a tag (its name, with "/" if it closes) or text."""

    tag: str
    text: str
    in_article: bool
    furniture: bool


def _own_names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    named = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return set(re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))


def _is_furniture(name: str, names: set[str], in_article: bool) -> bool:
    if name in FURNITURE:
        return name != "header" or not in_article
    if name in ("html", "body"):
        return False
    return not names.isdisjoint(COMMENT_NAMES if name in MARKERS else FURNITURE_NAMES)


def _ends_implicitly(skipped: str, name: str, closes: bool, lists: int) -> bool:
    """Whether a tag ends an open paragraph or list item that has no end tag.
    ``lists`` are the lists opened inside it."""
    if skipped == "p":
        return name != "p" and closes and name not in INLINE or not closes and name not in INLINE | VOID
    return skipped == "li" and not lists and (name == "li" and not closes or name in ("ul", "ol") and closes)


def parse_page(page: str | None) -> list[Part]:
    """The page's tags and texts. Scripts, styles and comments are gone; unclosed
    page furniture ends where HTML ends it, or where the article begins."""
    page = page or ""
    parts: list[Part] = []
    article = depth = lists = at = 0
    skipped, comments = "", False
    # No tag ends beyond the last ">"; what stands there is text.
    for found in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if found.start() > at:
            parts.append(Part("", page[at : found.start()], article > 0, depth > 0))
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        closes = bool(found["close"])
        if depth:
            if _ends_implicitly(skipped, name, closes, lists):
                depth = 0
            elif name == skipped and name not in VOID:
                depth += -1 if closes else 1
            elif name in MARKERS and not closes and not comments or name == "body":
                depth = 0
            elif name in ("ul", "ol"):
                lists += -1 if closes else 1
            if depth or closes and name == skipped:
                parts.append(Part("/" * closes + name, "", article > 0, True))
                continue
        names = set() if closes or name in VOID else _own_names(found["attributes"])
        if not closes and name not in VOID and _is_furniture(name, names, article > 0):
            skipped, depth, lists, comments = name, 1, 0, not names.isdisjoint(COMMENT_NAMES)
        elif name in MARKERS:
            article = max(0, article + (-1 if closes else 1))
            parts.append(Part("/" * closes + name, "", article > 1 - closes, False))
            continue
        parts.append(Part("/" * closes + name, "", article > 0, depth > 0))
    if at < len(page):
        parts.append(Part("", page[at:], article > 0, depth > 0))
    return parts


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of words ("") and tags from the ``pages`` (html) that mark their
    article: the log odds of standing inside it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for page in batch["html"].to_pylist():
                parts = parse_page(page)
                if any(p.in_article and p.text for p in parts):
                    for p in parts:
                        if not p.furniture:
                            seen[p.in_article][p.tag] += len(p.text.split()) if p.text else 1
        tags = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict(
            {"tag": pa.array(tags, pa.string()), "outside": pa.array([seen[0][t] for t in tags], pa.int64()), "inside": pa.array([seen[1][t] for t in tags], pa.int64())}
        )

    counted = (
        pages.select("html")
        .mapInArrow(count, "tag string, outside bigint, inside bigint")
        .groupBy("tag")
        .agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
        .orderBy(F.desc(F.col("outside") + F.col("inside")), "tag")
        .limit(1000)  # rarer tags have the default weight
    )
    weights = {}
    for row in counted.collect():
        odds = float(np.log((row.inside + 0.5) / (row.outside + 0.5)))
        if row.tag == "":
            weights[""] = min(max(odds, 0.1), WORD_WEIGHT)
        else:
            # Tags that only stand outside weigh as much as many words.
            weights[row.tag] = -LEAST_COST if odds > 0 else max(-MOST_COST, 5 * odds - LEAST_COST)
    return weights


def best_region(parts: list[Part], weights: Mapping[str, float]) -> tuple[int, int]:
    """First and end of the parts with the highest sum, in one scan."""
    word = weights.get("", WORD_WEIGHT)
    best = total = 0.0
    region, first = (0, 0), 0
    for k, part in enumerate(parts):
        if part.furniture:
            continue
        total += word * len(part.text.split()) if part.text else weights.get(part.tag, TAG_WEIGHT)
        if total <= 0:
            total, first = 0.0, k + 1
        elif total > best:
            best, region = total, (first, k + 1)
    return region


def main_text(page: str | None, weights: Mapping[str, float]) -> str:
    """The text of the best region: character references decoded, white space
    and the ends of blocks turned into one space."""
    parts = parse_page(page)
    first, end = best_region(parts, weights)
    out = []
    for part in parts[first:end]:
        if part.text:
            if not part.furniture:
                out.append(html.unescape(part.text))
        elif part.tag.lstrip("/") not in INLINE:
            out.append(" ")
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with ``text``, the main text, in place of a column
    of that name. A page without html or without text gets an empty one."""
    weights = learn_weights(pages)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) for page in pages.to_pylist()], pa.string())

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
