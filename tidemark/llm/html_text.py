"""Extracts the main text of web pages by the distribution of text over lines.

Markup becomes line breaks. The text lengths of neighbouring lines are summed;
the article begins where the sums surge and ends where they dive, and every line
between belongs to it. Elements that say themselves that they are no article
(menus, adverts, comments) count as empty lines, unless most of the page's text
turns out to be inside: some pages are one large form, or name their layout by
its sidebar. Where a page marks an article, it is looked for there first, unless
a text of its size stands outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!\[CDATA\[|\]\]>", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
#: Parts of class names, ids and roles by which pages mark what is no article.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_COMMENT_NAMES = re.compile("comment|disqus", re.I)
#: Elements whose end tag may be missing: the tags that open the next one, and the elements around them.
_OPTIONAL_END = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
    "td": ("td th tr tbody tfoot", "table"), "th": ("td th tr tbody tfoot", "table"), "tr": ("tr tbody tfoot", "table"),
}


@dataclass
class _Skipped:
    """An element left out: where it starts, and how much text it has outside links so far."""

    name: str
    start: int
    comments: bool
    size: int = 0
    depth: int = 1
    inner: int = 0

    def ends_before(self, name: str, closing: bool) -> bool:
        """Whether the element has ended where another tag stands, though its end tag is missing."""
        if self.name == "p":
            return bool(name) and name != "p" and name not in _INLINE or name == "p" and not closing
        siblings, parents = (names.split() for names in _OPTIONAL_END.get(self.name, ("", "")))
        if name in parents:
            self.inner += -1 if closing else 1
            return self.inner < 0
        return not self.inner and name in siblings and not closing


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    for value in _NAMED.findall(attributes):
        for part in value.strip("\"'").lower().split():
            words = re.findall("[a-z]+", part) or [""]
            first, last = words[0], words[-1]
            if first in _ASIDE_NAMES or last in _ASIDE_NAMES and first not in ("has", "with", "no", "without"):
                return True
            if not in_article and "header" in (first, last):
                return True
    return False


def text_lines(page: str, searched: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int, int]], list[_Skipped]]:
    """Lines of text between block elements, and the elements left out.

    Of each line: the text, how much of it links, and the number of the marked
    article around it, or 0. Elements that start at the places ``searched`` are
    not left out, whatever they say.
    """
    lines, parts, left_out = [], [], []
    skipped, article, articles, link, linked, last = None, 0, 0, False, 0, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        lines.append((text, min(linked, len(text)), articles if article else 0))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if not skipped and tag.start() > last:
            parts.append(page[last : tag.start()])
            linked += (tag.start() - last) * link
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if skipped:
            if not link:
                skipped.size += len(page[last : tag.start()].strip())
            last = tag.end()
            if name == "a":
                link = not closing
            if not skipped.ends_before(name, bool(closing)):
                if name == skipped.name and not attributes.endswith("/"):
                    skipped.depth += -1 if closing else 1
                    skipped = skipped if skipped.depth else None
                continue
            skipped = None
        last = tag.end()
        if name == "a":
            link = not closing
        elif name == "br":
            parts.append(" ")
        if name in _INLINE and not (attributes and _is_aside(name, attributes, article > 0)):
            continue
        if not name:
            continue
        end_line()
        if name in ("article", "main"):
            articles += not article and not closing
            article = max(0, article + (-1 if closing else 1))
        if not closing and name not in _VOID and tag.start() not in searched and _is_aside(name, attributes, article > 0):
            skipped = _Skipped(name, tag.start(), bool(_COMMENT_NAMES.search(attributes)))
            left_out.append(skipped)
    if not skipped:
        parts.append(page[last:])
    end_line()
    return lines, left_out


def _own(line: tuple[str, int, int]) -> int:
    """Characters of a line outside links."""
    return len(line[0]) - line[1]


def _stretches(lines: list[tuple[str, int, int]], reach: int, surge: int, marked: bool = False) -> list[list[tuple[str, int, int]]]:
    """The lines from each surge to its dive.

    Low lines between two high ones stay, however many they are. Only links that
    outweigh the text before or after them, as menus do, part two stretches.
    """
    own = [_own(line) for line in lines]
    sums = [sum(own[max(0, i - reach) : i + reach + 1]) for i in range(len(lines))]
    least = 1 if marked else max(1, min(surge, max(sums, default=0) / 4))
    high = [i for i, (_, linked, _) in enumerate(lines) if sums[i] >= least and (marked or 2 * own[i] > linked)]
    text, links = ([0, *accumulate(v)] for v in (own, (linked for _, linked, _ in lines)))
    parted = [(a, b) for a, b in pairwise(high) if links[b] - links[a + 1] > min(text[a + 1], text[-1] - text[b])]
    starts, ends = high[:1] + [b for _, b in parted], [a for a, _ in parted] + high[-1:]
    return [lines[a : b + 1] for a, b in zip(starts, ends, strict=True)]


def main_text(page: str | None, reach: int = 2, surge: int = 80) -> str:
    """All lines between surges and dives of the text lengths, summed over ``reach`` lines to either side.

    A surge takes ``surge`` characters outside links, or a quarter of the page's
    largest sum if that is less; any text at all in a marked article. Marks count
    unless a stretch outside them has half the text of the longest marked article.
    Then the whole page is searched, without marked cards: those that link
    and have less than ``surge`` characters besides.

    An element left out is searched after all if it has four times the text of
    all the rest; readers' comments, only if the rest has next to none. Beside a
    marked article it must be longer than any notice.
    """
    page, searched = _RAW.sub(" ", page or ""), frozenset()
    while True:
        found, left_out = text_lines(page, searched)
        lines = [line for line in found if line[0]]
        rest = sum(map(_own, lines))
        least = 10 * surge if any(line[2] for line in lines) else surge
        larger = [s for s in left_out if s.size >= least and rest < (surge if s.comments else s.size / 4)]
        if not larger:
            break
        searched |= {max(larger, key=lambda s: s.size).start}
    own, links = Counter(), Counter()
    for line in lines:
        own[line[2]] += _own(line)
        links[line[2]] += line[1]
    longest = max((n for article, n in own.items() if article), default=0)
    outside = _stretches([line for line in lines if not line[2]], reach, surge)
    marked = longest > 2 * max((sum(map(_own, stretch)) for stretch in outside), default=0)
    if marked:
        lines = [line for line in lines if line[2]]
    else:
        lines = [line for line in lines if not line[2] or not links[line[2]] or own[line[2]] >= surge]
    return "\n".join(text for stretch in _stretches(lines, reach, surge, marked) for text, _, _ in stretch)


def extract_main_text(pages: DataFrame, source: str = "html", name: str = "text") -> DataFrame:
    """Adds the main text of each whole page; empty for null, empty and textless pages.

    White space inside a block is one space, blocks are joined by a line break,
    character references are decoded. All other columns and rows stay; a column
    called ``name`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in column:
            yield values.map(main_text)

    return pages.withColumn(name, extract(F.coalesce(source, F.lit(""))))


def page_texts(spark, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
