"""Main text of web pages, found by agreement among the pages of a host.

Every page gives its vote to the path of the smallest container that holds its whole main text, written as tags
and classes without numbers. Spark counts the votes of a host, and all its pages are then
read again from the winning path, so that a page with little text of its own is still cut where the others are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.session import persist_table, ship_package
from tessera.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<[!?/][^>]*+>""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_WORDS = lambda text: frozenset(text.split())

#: Elements whose text is read as it stands up to their end tag; none of it is part of a page's text.
RAW = _WORDS("script style textarea title iframe noframes noembed xmp")
#: Elements that are never part of the main text.
APART = _WORDS("head nav footer aside button select dialog menu template noscript svg math object audio video canvas")
#: Elements without an end tag: nothing is inside them.
EMPTY = _WORDS("area base br col embed hr img input link meta param source track wbr")
#: Elements that can hold the main text, and others that begin a block.
CONTAINERS = _WORDS("body main article section div td center")
BLOCKS = CONTAINERS | _WORDS(
    "html header address blockquote dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre summary table tbody tfoot thead th tr ul caption"
)
#: An element that opens ends an open one of these, if nothing from the second set lies between.
CLOSES = {
    "li": (_WORDS("li"), _WORDS("ul ol menu")), "dt": (_WORDS("dt dd"), _WORDS("dl")), "dd": (_WORDS("dt dd"), _WORDS("dl")),
    "tr": (_WORDS("tr td th"), _WORDS("table")), "td": (_WORDS("td th"), _WORDS("table tr")), "th": (_WORDS("td th"), _WORDS("table tr")),
    "body": (_WORDS("head"), _WORDS("")),
}
#: Words in classes, ids and roles that mark menus, notices, adverts, forms, comments and the like.
MARKS = _WORDS(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login search share sharing "
    "social related recommended pagination pager toolbar widget complementary contentinfo"
)
TALK = _WORDS("comment comments respond disqus reply replies")
#: Words that follow a mark without changing what it says, and those before a mark that make it describe a layout.
_TRAILING = _WORDS(
    "box boxes wrapper wrap container area section block list item items inner outer bar button buttons link links form posts articles stories media "
    "icons slot zone unit panel column col content body text top bottom left right primary secondary main"
)
_DESCRIBES = _WORDS("has have with no without hide show")
#: Share of a page's unlinked text from which a marked element or a form is the page's wrapper.
MOST = 0.8
#: Share of a page's unlinked text that its main container holds at least, and below which a host's path doesn't fit a page.
NEARLY_ALL, LITTLE = 0.8, 0.05


def _path_part(tag: str, names: dict[str, str]) -> str:
    classes = [re.sub(r"[0-9]+", "", c) for c in names.get("class", "").lower().split()]
    return ".".join([tag, *sorted({c for c in classes if c})])


def _marked(names: dict[str, str]) -> str:
    """The mark that a class, id or role of an element names as a whole or in its main part; empty if none does."""
    for name in " ".join(names.values()).lower().split():
        words = _WORD.findall(name)
        while len(words) > 1 and words[-1] in _TRAILING:
            words.pop()
        if words and words[0] not in _DESCRIBES and (words[-1] in MARKS or words[-1] in TALK):
            return words[-1]
    return ""


def _unlinked(text: str, linked: int) -> int:
    return max(0, len(text) - 2 * linked)


def _kept(blocks: list[tuple[str, int, int, int]], parts: list[list]) -> list[tuple[str, int, int]]:
    """The blocks outside marked elements and forms, except those that wrap the page's main text."""
    sizes = [0] * len(parts)
    for text, linked, _, part in blocks:
        sizes[part] += _unlinked(text, linked)
    for i in range(len(parts) - 1, 0, -1):
        sizes[parts[i][0]] += sizes[i]
        if parts[i][0] and not parts[i][1]:
            parts[parts[i][0]][2] |= parts[i][2]
            parts[parts[i][0]][3] |= parts[i][3]
    has_article = parts[0][2]
    keep = [True] * len(parts)
    for i, (parent, talk, article, main) in enumerate(parts[1:], 1):
        most = sizes[i] >= (1 if talk else MOST) * sizes[0] > 0
        keep[i] = keep[parent] and (main or not has_article and (most or article and not talk))
    return [(text, linked, inside) for text, linked, inside, part in blocks if keep[part]]


def read_page(html: str) -> tuple[list[tuple[str, int]], list[tuple[str, int, int]]]:
    """The containers of a page, as (path, parent), and its blocks of text outside parts that are set apart,
    as (text, characters in links, container)."""
    containers, blocks = [("", -1)], []
    #: Marked elements and forms: the one around, whether it holds comments, an article outside inner ones, a main element.
    parts: list[list] = [[0, False, False, False]]
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # open block elements: tag, container, set apart, part
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block():
        nonlocal linked
        if text:
            found = " ".join(unescape("".join(text)).split())
            if found and not stack[-1][2]:
                blocks.append((found, linked, stack[-1][1], stack[-1][3]))
            text.clear()
        linked = 0

    def close(depth: int):
        end_block()
        del stack[depth:]

    while True:
        m = _TAG.search(html, at)
        piece = html[at : m.start()] if m else html[at:]
        if piece and not stack[-1][2]:
            text.append(piece)
            linked += len(piece) * in_link
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag == "a":
                in_link = False
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth == len(stack) - 1 and tag not in BLOCKS and stack[depth][1:] == stack[depth - 1][1:]:
                stack.pop()  # an inner element that changed nothing
            elif depth and (tag in BLOCKS or tag in APART or not any(s[0] in BLOCKS for s in stack[depth + 1 :])):
                close(depth)
            elif tag in BLOCKS:
                end_block()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = True
        if tag in EMPTY and tag != "hr":
            continue
        names = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(m[3])} if "=" in m[3] else {}
        in_article = any(s[0] == "article" for s in stack)
        apart = tag in APART or tag == "header" and not in_article
        mark = _marked(names) if names and tag not in ("html", "body", "article", "main") and not apart else ""
        marked = not apart and (tag == "form" or mark != "")
        if tag in BLOCKS or apart or marked:
            if tag in CLOSES:
                closed, bounds = CLOSES[tag]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in bounds:
                        break
                    if stack[i][0] in closed:
                        close(i)
            elif stack[-1][0] == "p" and tag in BLOCKS:
                close(len(stack) - 1)
            if tag in BLOCKS:
                end_block()
            if tag == "hr" or m[3].endswith("/") and tag not in BLOCKS:
                continue
            inside = stack[-1][1]
            if tag in CONTAINERS and tag != "body":
                containers.append((f"{containers[inside][0]}/{_path_part(tag, names)}", inside))
                inside = len(containers) - 1
            if tag in APART or marked:
                end_block()
            part, hidden = stack[-1][3], stack[-1][2] or apart
            if marked and not hidden:
                parts.append([part, mark in TALK, False, False])
                part = len(parts) - 1
            elif tag in ("article", "main") and not hidden:
                parts[part][2] = True
                parts[part][3] |= tag == "main"
            stack.append((tag, inside, hidden, part))
        elif not m[3].endswith("/") and any(s[0] == tag for s in stack):
            stack.append((tag, *stack[-1][1:]))  # so that its end tag doesn't close the one around it
    end_block()
    return containers, _kept(blocks, parts)


def _main_container(containers: list[tuple[str, int]], blocks: list[tuple[str, int, int]]) -> tuple[int, list[int]]:
    """The smallest container with nearly all unlinked text and what belongs to it, and the unlinked text in each.

    The article around it belongs to it, or the main element, and so does text beside it in the container around, as
    titles and leads often stand there. Text beside it in the page's body only does if it stands before it.
    """
    held, direct, first = [0] * len(containers), [0] * len(containers), [len(blocks)] * len(containers)
    early = len(blocks)  # the first unlinked block that stands in the body itself
    for k, (text, linked, inside) in enumerate(blocks):
        size = _unlinked(text, linked)
        direct[inside] += size
        first[inside] = min(first[inside], k)
        if size and not inside:
            early = min(early, k)
    for i in range(len(containers) - 1, -1, -1):
        held[i] += direct[i]
        if i:
            parent = containers[i][1]
            held[parent] += held[i]
            first[parent] = min(first[parent], first[i])
    best = max((i for i, size in enumerate(held) if size >= NEARLY_ALL * held[0] > 0), default=0)
    around, above = [], best
    while above > 0:
        around.append(above)
        above = containers[above][1]
    of = lambda tag: [i for i in reversed(around) if containers[i][0].rsplit("/", 1)[-1].split(".")[0] == tag]
    semantic = [i for i in of("main") if direct[i]] + of("article") + of("main")
    if semantic:
        return semantic[0], held
    for i in around:
        parent = containers[i][1]
        if direct[parent] if parent else early < first[i]:
            best = parent
    return best, held


def best_path(html: str) -> tuple[str, float]:
    """Path of the container that holds a page's main text, and the length of its text without links."""
    containers, blocks = read_page(html)
    best, held = _main_container(containers, blocks)
    return containers[best][0], float(held[best])


def text_at(html: str, path: str | None) -> str:
    """The text of all containers at ``path``; of the page's own main one if those hold little or none of its text."""
    containers, blocks = read_page(html)

    def within(path: str | None) -> list[tuple[str, int, int]]:
        inside = [False] * len(containers)
        for i, (own, parent) in enumerate(containers):
            inside[i] = own == path or parent >= 0 and inside[parent]
        return [block for block in blocks if inside[block[2]]]

    found = within(path)
    size = lambda some: sum(_unlinked(text, linked) for text, linked, _ in some)
    if not found or size(found) < LITTLE * size(blocks):
        found = within(containers[_main_container(containers, blocks)[0]][0])
    return " ".join(text for text, _, _ in found)


def host_of(url: str) -> Column:
    """The host of a URL column in lower case without ``www.``; empty if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.coalesce(host, F.lit("")), r"^www\.", "")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Blocks are joined by a space, white space within them is one space. Pages without a host vote together.
    Null and empty pages have an empty text. Repeated pages come back each; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("host", host_of("url"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            best = [(host, *best_path(h)) for host, h in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()) if h]
            hosts, paths, scores = zip(*best) if best else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(scores, pa.float64())], ["host", "path", "score"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, score double").where("score > 0")
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    winners = votes.groupBy("host").agg(F.max(F.struct("pages", "score", "path")).alias("w")).select("host", "w.path")
    winners = persist_table(winners, "host-paths")

    joined = rows.join(winners, "host", "left").select("page_id", "url", "html", "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [text_at(h, p) if h else "" for h, p in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(read, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages and its length."""
    found = extract_main_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
