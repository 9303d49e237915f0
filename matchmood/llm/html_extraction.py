"""Main text of web pages by wrapper induction.

Pages of one host mostly come from one template.  Each page's tree is aligned with one reference page of its host by
simple tree matching, which finds the largest common tree that keeps order and ancestry.  A place of the tree whose text
is the same on nearly all pages belongs to the template; places whose text varies are slots for content.  If a page
marks its article, only the slots in it count.  Menus, adverts, forms, comments and the like vary from page to page too,
so they are known by their elements and class names; such a name says nothing about an element that wraps the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import inf

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't text.
HIDDEN = "script style noscript template svg iframe object title"
#: Elements that start a new block of text.
BLOCKS = frozenset("""html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul button
    textarea""".split())
#: Elements that never hold main text.
ASIDE = frozenset("nav aside footer form menu dialog button select textarea option".split())
#: Words in class, id or role that mark a block as something other than main text.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say where such a block is or what it is made of. A name with any other word ("related-work") names a subject.
PART_NAMES = frozenset("""area articles aside bar block body bottom box button buttons card center column container content count entry fixed float
    footer form global header heading heads inline inner item items label large left link links list main message module more nested new outer
    page panel post posts primary right row secondary section signup site slot small sticky stories text thread title top unit user wrap wrapper zone""".split())
#: An element is closed by the start of the next one of these.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
MARKUP = re.compile(rf"<!--.*?(?:-->|$)|<({'|'.join(HIDDEN.split())})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)>", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)
HIDDEN_MARK = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
#: Deeper elements count as part of the element at this depth.
DEEPEST = 60
#: A place is judged on at least so many pages that have it; a text on so large a share of them belongs to the template.
LEAST_PAGES, CONSTANT = 5, 0.9
#: Reference pages that may be broadcast, in bytes of html; beyond it they are joined by a shuffle.
BROADCAST_BYTES = 64_000_000


class Node:
    """A block of a page: its element, where it is, and its text blocks and children in order."""

    __slots__ = ("tag", "path", "aside", "named", "main", "items", "shape", "weight")

    def __init__(self, tag: str, path: str, aside: bool, named: bool, main: bool):
        self.tag, self.path, self.aside, self.named, self.main, self.items = tag, path, aside, named, main, []


@lru_cache(maxsize=10_000)
def names_aside(name: str) -> bool:
    """Whether a class, id or role marks something other than main text."""
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
    return bool(words & ASIDE_NAMES) and words <= ASIDE_NAMES | PART_NAMES


def parse(html: str) -> Node:
    """The tree of blocks of a page, however its elements are closed."""
    stack = [Node("", "", False, False, False)]
    opened: Counter = Counter()
    article = False
    text: list[str] = []

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                stack[-1].items.append(block)

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if m[2]:
            while opened[tag]:
                opened[closed := stack.pop().tag] -= 1
                if closed == tag:
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag in CLOSED_BY and tag in CLOSED_BY[stack[-1].tag]:
            opened[stack.pop().tag] -= 1
        names = " ".join(filter(None, (g for found in NAMES.findall(m[4]) for g in found))) if m[4] else ""
        above = stack[-1]
        main = above.main or tag in ("article", "main")
        aside = above.aside or tag in ASIDE or tag == "header" and not main or bool(m[4] and HIDDEN_MARK.search(m[4]))
        named = bool(names) and any(map(names_aside, names.split()))
        shown = tag not in ("html", "body")
        deep = len(stack) > DEEPEST
        path = above.path if deep else f"{above.path}/{tag}{'.' + re.sub('[0-9]+', '0', names) if names else ''}"
        node = Node(tag, path, aside and shown, named and shown, main)
        if tag == "hr":
            continue
        if deep:
            node.items = above.items
        else:
            above.items.append(node)
        stack.append(node)
        opened[tag] += 1
        if not aside and (tag == "main" or tag == "article" and not article):
            article = True  # later ones may be comments or teasers, which names tell apart
            for wrapper in stack:
                wrapper.named = False
    text.append(html[at:])
    end_block()
    return stack[0]


def blocks(node: Node, template: set[str], least: float) -> list[tuple[Node, str]]:
    """The text blocks of a tree that aren't in the template, in page order, each with the node that holds it.

    Elements named like something other than main text only count if they hold more than ``least`` characters.
    """
    found = []
    fixed = node.aside or bool(template) and place(node) in template
    for item in node.items:
        if isinstance(item, str):
            if not fixed:
                found.append((node, item))
        else:
            inner = blocks(item, template, least)
            if not item.named or sum(len(text) for _, text in inner) > least:
                found += inner
    return found


def own_text(node: Node) -> str:
    return " ".join(x for x in node.items if isinstance(x, str))


def place(node: Node) -> str:
    """A node's path and the checksum of its own text."""
    return f"{node.path} {xxhash.xxh64_hexdigest(own_text(node))}"


def measure(node: Node) -> None:
    """Note the shape of a node's tree (a checksum of its elements) and how many nodes it has."""
    inner = [x for x in node.items if not isinstance(x, str)]
    for x in inner:
        measure(x)
    node.shape = xxhash.xxh64_intdigest(f"{node.tag} {[x.shape for x in inner]}")
    node.weight = 1 + sum(x.weight for x in inner)


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the size of the largest common tree of two nodes of the same element, and its pairs.

    Equal trees at the start and end of both pages' blocks are paired at once, which is never worse than another pairing.
    What is left is compared by shape, each two shapes once, so long tables of like rows cost little.
    """
    measure(a)
    measure(b)
    sizes: dict[tuple[int, int], int] = {}

    def common(x: Node, y: Node) -> int:
        if x.tag != y.tag:
            return 0
        if x.shape == y.shape:
            return x.weight
        if (x.shape, y.shape) not in sizes:
            sizes[x.shape, y.shape] = 1 + sum(common(*pair) for pair in matched(x, y))
        return sizes[x.shape, y.shape]

    def matched(x: Node, y: Node) -> list[tuple[Node, Node]]:
        """The best pairs of children, last ones first."""
        first, second = ([c for c in n.items if not isinstance(c, str)] for n in (x, y))
        last = []
        while first and second and first[-1].shape == second[-1].shape:
            last.append((first.pop(), second.pop()))
        start = 0
        while start < min(len(first), len(second)) and first[start].shape == second[start].shape:
            start += 1
        begin, first, second = list(zip(first[:start], second[:start])), first[start:], second[start:]
        best = [[0] * (len(second) + 1)]
        for c in first:
            above, row = best[-1], [0]
            known: dict[int, int] = {}
            for j, d in enumerate(second):
                if (size := known.get(d.shape)) is None:
                    size = known[d.shape] = common(c, d)
                row.append(max(above[j + 1], row[j], above[j] + size if size else 0))
            best.append(row)
        i, j = len(first), len(second)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                last.append((first[i], second[j]))
        return last + begin[::-1]

    pairs, waiting = [], [(a, b)]
    while waiting:
        pairs.append(waiting.pop())
        waiting += matched(*pairs[-1])[::-1]
    return 1 + sum(common(*pair) for pair in matched(a, b)), pairs


def main_text(page: Node, template: set[str]) -> str:
    """What varies on a page's host, in its article if it marks one; blocks are joined by one space.

    An article of which nothing varies is a text that the host repeats, and stays whole.
    """
    article = [(node, text) for node, text in blocks(page, set(), inf) if node.main]
    if article:
        return " ".join([text for node, text in article if place(node) not in template] or [text for _, text in article])
    half = sum(len(text) for _, text in blocks(page, template, -1)) / 2
    return " ".join(text for _, text in blocks(page, template, half))


@lru_cache(maxsize=1000)
def parse_reference(html: str) -> Node:
    return parse(html)


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, url and text, the main text.

    Null, empty and unreadable pages give an empty text.  Pages without a host share one template.  Repeated rows are
    extracted each.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))
    given = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"), host.alias("host"))
    filled = given.where("html != ''")
    chosen = filled.groupBy("host").agg(F.min(F.struct(F.xxhash64("html").alias("by"), "html")).alias("first")).select("host", F.col("first.html").alias("reference"))
    small = (chosen.agg(F.sum(F.octet_length("reference"))).first()[0] or 0) <= BROADCAST_BYTES
    sized = F.broadcast if small else (lambda df: df)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for host, page, reference in zip(*(batch[c].to_pylist() for c in ("host", "html", "reference"))):
                if page == reference:
                    continue  # copies of one page don't tell its template from its content
                seen = set()
                for own, other in align(parse(page), parse_reference(reference))[1]:
                    if not own.aside and (text := own_text(own)):
                        seen.add((host, own.path, None))
                        if text == own_text(other):
                            seen.add((host, own.path, xxhash.xxh64_hexdigest(text)))
                counts.update(seen)
            rows = [{"host": host, "path": path, "constant": digest, "n": n} for (host, path, digest), n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"host": pa.string(), "path": pa.string(), "constant": pa.string(), "n": pa.int64()}))

    aligned = filled.join(sized(chosen), "host").mapInArrow(compare, "host string, path string, constant string, n long")
    texts = aligned.groupBy("host", "path", "constant").agg(F.sum("n").alias("n"))
    places = texts.groupBy("host", "path").agg(F.sum(F.when(F.col("constant").isNull(), F.col("n"))).alias("pages"),
                                               F.collect_list(F.when(F.col("constant").isNotNull(), F.struct("constant", "n"))).alias("equal"))
    constant = places.where(F.col("pages") >= LEAST_PAGES).select("host", "path", "pages", F.inline("equal")).where(F.col("n") >= CONSTANT * F.col("pages"))
    templates = constant.groupBy("host").agg(F.collect_list(F.concat_ws(" ", "path", "constant")).alias("template"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(page), set(template or ())) for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in given.schema}
    return given.join(sized(templates), "host", "left").select("page_id", "url", "html", "template").mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
