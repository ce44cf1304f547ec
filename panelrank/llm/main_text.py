"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass labels the blocks
that are clear by themselves: blocks made of links are boilerplate, long blocks with
many stop words are text.  The second pass gives each other block the label of its
nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from have he in is it not of on or that the this to was were which with you "
    "auch auf das dem den der des die ein eine für ich im in ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle en est et il la le les ne par pas plus pour que qui sur un une "
    "al como con del el ella es esta la las lo los más no para pero por que se su una y".split()
)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW_TAGS = frozenset("script style textarea title noscript template iframe svg math object audio video canvas xmp".split())
_SIDE_TAGS = frozenset("nav footer aside form menu dialog button select fieldset".split())
_SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|disqus|footer|gdpr|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommended|"
    r"related|replies|reply|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget|"
    r"complementary|contentinfo|dialog)(?=$|[\s_-])",
    re.I,
)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_ARTICLE = re.compile(r"<(?:article|main)(?=[\s/>])", re.I)
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    """Text of a block, the share of it inside links, and whether an article element holds it."""

    text: str
    link_density: float
    in_article: bool


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, a footer, an advert, a form, comments or hidden."""
    if tag in _SIDE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes.strip() or tag in ("html", "body"):
        return False
    names = " ".join("".join(m) for m in _NAMED.findall(attributes))
    sides = {name.lower() for name in _SIDE_NAMES.findall(names)}
    if in_article:
        sides.discard("header")  # an article's own header holds its title
    return bool(sides or _HIDDEN.search(attributes))


def _article_wrappers(page: str) -> set[int]:
    """Where the contents of the forms and plain containers around the page's first article begin."""
    article = _ARTICLE.search(page)
    if not article:
        return set()
    opened: dict[str, list[int]] = {"form": [], "div": [], "section": []}
    for found in _TOKEN.finditer(page, 0, article.start()):
        starts = opened.get((found[2] or found[5] or "").lower())
        if starts is None:
            continue
        if not (found[1] or found[4]):
            starts.append(found.end())
        elif starts:
            starts.pop()
    return {start for starts in opened.values() for start in starts}


def page_blocks(page: str) -> Iterator[Block]:
    """The non-empty blocks of a page outside scripts, styles and side elements, in page order.

    A form or a plain container around the page's first article is never a side element,
    whatever its name.
    """
    parts: list[str] = []
    linked = article = anchor = side_depth = at = 0
    side = ""  # the element being left out
    end = len(page)
    wrappers = _article_wrappers(page)

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(text, min(1.0, linked / len(text)), article > 0)
        parts.clear()
        linked = 0

    while at < end:
        found = _TOKEN.search(page, at)
        if not side and (piece := page[at : found.start() if found else end]):
            parts.append(piece)
            linked += len(piece) * (anchor > 0)
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(found[1] or found[4]), found[3] or found[6] or ""
        if tag in _RAW_TAGS and not closing and not attributes.endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else end
            continue
        if side:
            if side == "p" and tag in _BLOCK_TAGS:
                side = ""  # a paragraph ends where the next block begins
            else:
                side_depth += (tag == side) * (-1 if closing else 1)
                if side_depth == 0:
                    side = ""
                continue
        if tag in _BLOCK_TAGS:
            yield from block()
            anchor = 0
        elif tag == "br":
            parts.append(" ")
        if closing:
            anchor -= tag == "a" and anchor > 0
            article -= tag in ("article", "main") and article > 0
        elif tag not in _VOID_TAGS:
            if _is_side(tag, attributes, article > 0) and (at not in wrappers or _HIDDEN.search(attributes)):
                side, side_depth = tag, 1
                continue
            anchor += tag == "a"
            article += tag in ("article", "main")
    yield from block()


def classify(block: Block, long: int = 70, stop_density: float = 0.15, link_density: float = 0.4) -> bool | None:
    """First pass: True for text, False for boilerplate, None if the block doesn't tell by itself."""
    if block.link_density > link_density or block.text.startswith("©"):
        return False
    if len(block.text) < long:
        return None
    words = _WORD.findall(block.text.lower())
    return True if words and sum(w in STOP_WORDS for w in words) >= stop_density * len(words) else None


def extract_text(page: str | None) -> str:
    """The page's main text, one line for each block; ``''`` for null or if there is none.

    If the page has an article element, only blocks in it count.  Undecided blocks take
    the label of the nearest decided block, text if two are equally near.  If no block
    is decided, blocks in an article are text and others are not.
    """
    blocks = list(page_blocks(page or ""))
    if in_article := [b for b in blocks if b.in_article]:
        blocks = in_article
    labels = [classify(b) for b in blocks]
    default = bool(in_article) and not any(x is not None for x in labels)
    far = len(blocks) + 1
    before, seen = [], (far, default)
    for label in labels:
        seen = (0, label) if label is not None else (seen[0] + 1, seen[1])
        before.append(seen)
    kept, seen = [], (far, default)
    for block, label, (distance, other) in zip(reversed(blocks), reversed(labels), reversed(before), strict=True):
        seen = (0, label) if label is not None else (seen[0] + 1, seen[1])
        if other if distance < seen[0] else seen[1] or distance == seen[0] and other:
            kept.append(block.text)
    return "\n".join(reversed(kept))


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """``extract_text`` of a column of html."""
    return pages.map(extract_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (page_id, url, html).

    ``text`` is empty for pages that are null, empty or without main text.
    """
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
