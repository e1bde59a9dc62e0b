"""Main text of web pages: markup first, nearest-URL page differencing for the rest.

Elements that are menus, page headers, footers, sidebars, notices, adverts, forms or reader
comments by their name, role, class or id are left out, as are scripts and styles. Inside an
article a class or id counts only as a whole, since "related-work" may be a chapter. Where a
page marks its article (``article`` or ``main``), its text is the result, complete.

A page without such marks is compared with its neighbours by URL path on the same host.
Their text lines are aligned by longest common subsequence, and shared lines, which belong
to the site and not to the page, are deleted. If nothing would be left the pages are
copies, and the text stays.

Character references are decoded, white space within a block becomes one space, and blocks
are joined by an empty line. A null page is an empty one and gives an empty text; broken
markup is read as far as it goes. Repeated rows are extracted each, other columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, written
from marquee.llm.words import slices

LEFT_OUT = frozenset("nav aside footer form dialog head title button select iframe object svg menu".split())
LEFT_OUT_MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer footer gdpr menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that add nothing to a mark in a compound name.
NEUTRAL_WORDS = frozenset(
    "area articles bar block box button buttons container form icons inner links list panel posts reader readers section "
    "slot user users wrap wrapper".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose end tag may be missing: tags of the same or a lower level end them.
LEVELS = {"tbody": 0, "thead": 0, "tfoot": 0, "tr": 1, "td": 2, "th": 2, "li": 3, "dt": 3, "dd": 3, "p": 4}
LISTS = ("table", "ul", "ol", "menu", "dl")
CONTAINERS = (BLOCKS | {"aside", "dialog", "menu"}) - LEVELS.keys()

_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?P<raw>script|style|noscript|template|textarea)\b(?:.*?</(?P=raw)\s*>|.*)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<fields>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>""", re.S | re.I)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MARK_WORDS = re.compile(r"[a-z]+")

_LINES = "page_id long, url string, text string, host string, path string, lines array<string>"


def _is_left_out(name: str, fields: str, in_article: bool) -> bool:
    if name in LEFT_OUT or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main") and "comment" not in fields:
        return False
    for field, value in _MARKS.findall(fields) if fields else ():
        if in_article and field.lower() != "role":
            if _is_whole_mark(name, field.lower(), value.lower()):
                return True
            continue
        words = set(_MARK_WORDS.findall(value.lower()))
        if words & (LEFT_OUT_ROLES if field.lower() == "role" else LEFT_OUT_MARKS):
            return True
    return False


def _is_whole_mark(name: str, field: str, value: str) -> bool:
    """Whether a class or id as a whole names something to leave out; ids of one word or of headings are link targets."""
    if field == "id" and name in ("section", "h1", "h2", "h3", "h4", "h5", "h6"):
        return False
    for one in value.strip("\"'").split():
        words = _MARK_WORDS.findall(one)
        if len(words) > (field == "id") and LEFT_OUT_MARKS.intersection(words) and LEFT_OUT_MARKS.union(NEUTRAL_WORDS).issuperset(words):
            return True
    return False


def _ends_without_tag(element: str, opened: Counter, name: str, is_end: bool) -> bool:
    """Whether a tag ends an open element whose own end tag may be missing; ``opened`` counts containers inside it."""
    if element == "head":
        return name in ("head", "body", "html") if is_end else name not in ("head", "title")
    if name in LEVELS:
        nested = any(opened[other] for other in (LISTS if LEVELS[element] > 2 else LISTS[:1]))
        return not nested and LEVELS[name] <= LEVELS[element]
    if name not in CONTAINERS:
        return False
    if is_end and opened[name]:
        opened[name] -= 1
        return False
    if not is_end and element != "p":
        opened[name] += 1
        return False
    return True


def text_blocks(page: str) -> tuple[list[str], bool]:
    """The page's blocks of text without what markup rules out, and whether they are a marked article."""
    every, marked, parts = [], [], []
    skipping, depth, article, at = "", 0, 0, 0
    opened: Counter = Counter()

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            every.append(text)
            if article:
                marked.append(text)

    for token in _TOKEN.finditer(page):
        if not skipping:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name or name in VOID and name != "hr":
            if name == "br" and not skipping:
                parts.append(" ")
            continue
        if skipping in LEVELS or skipping == "head":
            if not _ends_without_tag(skipping, opened, name, bool(token["end"])):
                continue
            own_end = token["end"] and name == skipping
            skipping = ""
            if own_end:
                continue
        elif skipping:
            if name == skipping:
                depth += -1 if token["end"] else 1
                if not depth:
                    skipping = ""
            continue
        if name in BLOCKS or name in LEFT_OUT:
            close()
        if token["end"]:
            article = max(0, article - (name in ("article", "main")))
        elif not token["fields"].endswith("/") and _is_left_out(name, token["fields"], article > 0):
            skipping, depth = name, 1
            opened.clear()
        elif name in ("article", "main"):
            article += 1
    if not skipping:
        parts.append(page[at:])
    close()
    return (marked, True) if marked else (every, False)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of the lines of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            rows = []
            for url, page in zip(part.column("url").to_pylist(), part.column("html").to_pylist()):
                blocks, sure = text_blocks(page or "")
                try:
                    place = urlsplit(url or "")
                    host, path = place.netloc.lower(), place.path
                except ValueError:
                    host, path = "", url
                rows.append(("\n\n".join(blocks), None, None, None) if sure or not blocks else (None, host, path, blocks))
            texts, hosts, paths, lines = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(hosts, pa.string()),
                 pa.array(paths, pa.string()), pa.array(lines, pa.list_(pa.string()))],
                names=[field.split()[0] for field in _LINES.split(", ")])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the lines that each page shares with the page before or after it in a sorted partition."""

    def finish(page: dict, shared: set[int]) -> pa.RecordBatch:
        own = [line for k, line in enumerate(page["lines"]) if k not in shared] or page["lines"]
        return pa.RecordBatch.from_pylist([{"page_id": page["page_id"], "url": page["url"], "text": "\n\n".join(own)}],
                                          schema=pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]))

    last, shared = None, set()
    for batch in batches:
        done = []
        for k in range(len(batch)):
            page = batch.slice(k, 1).to_pylist()[0]
            again: set[int] = set()
            if last is not None:
                if last["host"] == page["host"] and last["lines"] != page["lines"]:
                    shared |= shared_lines(last["lines"], page["lines"])
                    again = shared_lines(page["lines"], last["lines"])
                done.append(finish(last, shared))
            last, shared = page, again
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if last is not None:
        yield finish(last, shared)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from ``page_id, url, html``."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    read = written(rows.mapInArrow(_read_pages, _LINES), "page_lines")
    compared = (read.filter("lines is not null").repartitionByRange("host", "path", "page_id")
                .sortWithinPartitions("host", "path", "page_id").drop("text")
                .mapInArrow(_difference, "page_id long, url string, text string"))
    texts = read.filter("lines is null").select("page_id", "url", "text").union(compared)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_texts(load(spark, data_dir, "pages"))
