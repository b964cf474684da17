"""Main text of web pages, found by markup and by differencing with the nearest page.

Pages of one host are laid out alike, so what a page shares with the page of the nearest URL
path is layout. Pages are sorted by host and path; each page's lines are aligned with those
of the neighbour whose path has the longer beginning in common (longest common subsequence),
and shared lines are deleted. Neighbouring articles may repeat each other too, in whole or
in passages, so lines inside an element that marks the article are not up for deletion; if a
page marks its article, only that is main text. On other pages a shared line stays where the
element around it also holds lines that the neighbour lacks. Elements that are layout by their name or
class (menus, headers outside of the article, footers, side bars, notices, adverts, forms,
comments) go in any case.

A text block ends where a block element begins or ends. Its white space is turned into
single spaces and its character references are decoded. A page without text, or with null
html, gives an empty text. Neighbouring copies of one page count as one, so they are compared
with other content and get the same text. A page at the edge of a task's share of URLs is
compared with its neighbour inside that share, so such a page can keep or lose shared lines by how many tasks
there are; the only page of its host is judged by markup alone.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Elements whose content is not text, comments and declarations; tags; text.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|title|template|noscript|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_MARKS = re.compile(r"<(article|main)\b", re.IGNORECASE)
# Elements inside a line of text; every other element ends a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr acronym".split())
# Elements that have no closing tag, or whose tags say nothing about their text.
UNPAIRED = set("area base br col embed hr img input link meta param source track wbr html head body colgroup".split())
# Elements that may lack a closing tag, and the ones whose beginning ends them. A paragraph
# is ended by every block.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "rt": {"rt", "rp"}, "rp": {"rt", "rp"},
    "option": {"option", "optgroup"}, "optgroup": {"optgroup"}, "td": {"td", "th", "tr", "thead", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "thead", "tbody", "tfoot"}, "tr": {"tr", "thead", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "tfoot": {"tbody"},
}
LAYOUT = set("nav header footer aside button select dialog menu label legend".split())
ARTICLE = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Class names, ids and roles that say an element is layout, and words that may go with them.
LAYOUT_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie "
    "cookies disqus footer form gdpr header login menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

PLAIN_NAMES = set("area bar block bottom box button buttons container global icons links list main posts section site slot top unit wrapper".split())


def _names_layout(name: str) -> bool:
    """Whether a whole name does: "site-footer", but not "has-sidebar"."""
    words = set(re.split(r"[^a-z]+", name)) - {""} - PLAIN_NAMES
    return bool(words) and words <= LAYOUT_NAMES


def _is_layout(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LAYOUT and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("main", "form") or (in_article and tag in HEADINGS):
        return False
    names = " ".join(chain.from_iterable(_NAMES.findall(attributes))).lower().split()
    return any(_names_layout(name) and not (in_article and name == "header") for name in names)


def text_blocks(page: str) -> list[tuple[str, bool, int]]:
    """The page's blocks of text in order, without layout elements, each with whether it
    lies inside a marked article and with the number of the element that holds it (0: the
    page itself; paragraphs, list items and the like belong to what is around them)."""
    blocks: list[tuple[str, bool, int]] = []
    forms: list[int] = []  # for each block the form around it
    line: list[str] = []
    # Open elements: name, and what held around them: layout, article, holder and form.
    path: list[tuple[str, bool, bool, int, int]] = []
    hidden, inside, holder, form, elements = False, False, 0, 0, 0
    # A page's main element, or its only article, shows even inside an element of layout.
    opened = Counter(tag.lower() for tag in _MARKS.findall(page))
    marked = "main" if opened["main"] else "article" if opened["article"] == 1 else None

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append((text, inside, holder))
            forms.append(form)

    at = 0
    for token in _TOKENS.finditer(page):
        if not hidden:
            line.append(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2), token.group(3), token.group(4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            line.append(" ")
        if tag not in INLINE:
            end_block()
        if tag in UNPAIRED:
            continue
        if not closing:
            while tag not in INLINE:
                last = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] not in INLINE), None)
                if last is None or not (path[last][0] == "p" or tag in ENDED_BY.get(path[last][0], ())):
                    break
                _, hidden, inside, holder, form = path[last]
                del path[last:]
            path.append((tag, hidden, inside, holder, form))
            elements += 1
            hidden = (hidden and tag != marked) or _is_layout(tag, attributes, inside)
            inside = inside or tag in ARTICLE
            form = 0 if tag == marked else form or elements if tag == "form" else form
            if tag not in INLINE and tag not in HEADINGS and tag != "p" and tag not in ENDED_BY:
                holder = elements
        elif any(element[0] == tag for element in path):
            while True:
                open_tag, hidden, inside, holder, form = path.pop()
                if open_tag == tag:
                    break
    if not hidden:
        line.append(page[at:])
    end_block()
    # A form is layout unless most of the page's text is in it, as on pages that are one form.
    size = Counter()
    for (text, _, _), form in zip(blocks, forms):
        size[form] += len(text)
    return [block for block, form in zip(blocks, forms) if not form or 2 * size[form] > size.total()]


def common_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence of the two lists."""
    places = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    ends: list[int] = []  # least end in ``other`` of a common subsequence of each length
    chains: list[tuple] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            length = bisect_left(ends, j)
            link = (i, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[length], chains[length] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(blocks: list[tuple[str, bool, int]], neighbour: list[tuple[str, bool, int]]) -> str:
    """The marked article, or what the neighbour lacks. A shared line stays if the element
    that holds it also holds lines of this page alone: an article may quote another one."""
    article = [text for text, inside, _ in blocks if inside]
    if not article:
        shared = common_lines([text for text, _, _ in blocks], [text for text, inside, _ in neighbour if not inside])
        own = {holder for i, (_, _, holder) in enumerate(blocks) if i not in shared} - {0}
        article = [text for i, (text, _, holder) in enumerate(blocks) if i not in shared or holder in own]
    return "\n\n".join(article)


def _same_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def extract_texts(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` as ``(page_id, url, text)``."""
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    keyed = pages.select(
        "page_id", "url", "html",
        F.lower(F.regexp_extract(address, r"//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"//[^/?#]*(.*)", 1).alias("path"),
    )
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, 200):
                    for row in zip(*(column.to_pylist() for column in batch.slice(start, 200).columns)):
                        yield *row[:2], text_blocks(row[2] or ""), *row[3:]

        def distinct() -> Iterator[tuple]:
            """Blocks, host, first and last path, and the (id, url) of each copy."""
            copies, blocks, host, first, last = [], None, None, None, None
            for page_id, url, own, own_host, path in parsed():
                if copies and (own, own_host) != (blocks, host):
                    yield blocks, host, first, last, copies
                    copies = []
                if not copies:
                    blocks, host, first = own, own_host, path
                last = path
                copies.append((page_id, url))
            if copies:
                yield blocks, host, first, last, copies

        done, before, page = [], None, None
        for after in chain(distinct(), [None]):
            if page:
                blocks, host, first, last, copies = page
                near = [(_same_start(before[3], first), before[0])] if before and before[1] == host else []
                near += [(_same_start(last, after[2]), after[0])] if after and after[1] == host else []
                text = main_text(blocks, max(near, key=lambda n: n[0], default=(0, []))[1])
                for page_id, url in copies:
                    done.append((page_id, url, text))
                    if len(done) == 1000:
                        yield batch_of(done)
                        done = []
            before, page = page, after
        if done:
            yield batch_of(done)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (id_arrow, pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["page_id", "url", "text"])

    id_arrow = pa.int64() if id_type == "bigint" else pa.string()
    in_order = keyed.repartitionByRange("host", "path", "url", "page_id").sortWithinPartitions("host", "path", "url", "page_id")
    return in_order.mapInArrow(extract, f"page_id {id_type}, url string, text string")


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_texts(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
