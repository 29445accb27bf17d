"""Main text of web pages, by wrappers learned from the pages of each host."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.operators.joins import broadcast_if_small
from rentflow.sources.tables import read_table

# Most hosts whose wrappers are sent to every task; more are joined by a shuffle.
BROADCAST_HOSTS = 50_000

# Elements whose text belongs to the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the main text.
DROPPED = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object option select template textarea title".split())
# Words in class, id and role that mark such elements.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies reply respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# An open element of the first kind ends where one of the second begins.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    """A block element: its kind, blocks of text and child elements in page order."""

    __slots__ = ("tag", "kind", "dropped", "items")

    def __init__(self, tag: str, kind: str, dropped: bool):
        self.tag, self.kind, self.dropped, self.items = tag, kind, dropped, []


def _describe(tag: str, attributes: str, inside: set[str]) -> tuple[str, bool]:
    """The element's kind, which is its tag and names, and whether it is no part of the main text."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    marked = not MARKS.isdisjoint(re.split(r"[^a-z]+", names)) if names else False
    page_header = tag == "header" and not inside & {"article", "main"}
    return f"{tag}.{re.sub(r'[0-9]+', '', names)}", tag in DROPPED or page_header or (marked and tag not in ("html", "body", "article", "main"))


def parse(page: str) -> Node:
    """The tree of block elements of a page, however its tags are nested or left open."""
    root = Node("", "", False)
    stack, inline, text, at = [root], [], [], 0

    def end_block() -> None:
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            stack[-1].items.append(found)

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE and not (inline or "=" in token[4]):
            continue
        if tag in INLINE:  # matters only where its names mark it as no main text
            if not token[2] and _describe(tag, token[4], set())[1]:
                end_block()
                inline.append(Node(tag, tag, True))
                stack[-1].items.append(inline[-1])
                stack.append(inline[-1])
            elif token[2] and stack[-1] is inline[-1] and tag == stack[-1].tag:
                end_block()
                stack.pop()
                inline.pop()
            continue
        end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag in _ENDS and tag in _ENDS[stack[-1].tag]:
                stack.pop()
            node = Node(tag, *_describe(tag, token[4], {n.tag for n in stack}))
            stack[-1].items.append(node)
            stack.append(node)
        inline = [n for n in inline if n in stack]
    text.append(page[at:])
    end_block()
    return root


def _blocks(node: Node, template: frozenset[int] = frozenset()) -> Iterator[str]:
    """Blocks of text below ``node`` in page order, without dropped elements and the own text of ``template`` nodes (ids)."""
    waiting = [node]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            yield item
        elif not item.dropped:
            waiting.extend(i for i in reversed(item.items) if isinstance(i, Node) or id(item) not in template)


def _outline(node: Node, depth: int = 0) -> tuple[tuple, list[list[Node]]]:
    """The tree's shape (kind, children) and the nodes behind each of its parts, in preorder.

    Neighbours of the same kind, such as paragraphs, are one part with the children of all.  Dropped elements
    and what is nested very deeply are left out.
    """

    def walk(nodes: list[Node], depth: int) -> tuple:
        behind.append(nodes)
        runs: list[list[Node]] = []
        for child in (c for n in nodes for c in n.items if isinstance(c, Node) and not c.dropped) if depth < 40 else ():
            if runs and runs[-1][0].kind == child.kind:
                runs[-1].append(child)
            else:
                runs.append([child])
        return nodes[0].kind, tuple(walk(run, depth + 1) for run in runs)

    behind: list[list[Node]] = []
    return walk([node], depth), behind


def _count(shape: tuple) -> int:
    return 1 + sum(map(_count, shape[1]))


@lru_cache(maxsize=4096)
def match(a: tuple, b: tuple) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of parts of ``a`` and ``b`` that keeps kinds, parents and order.

    Parts are numbered in preorder.
    """
    if a[0] != b[0]:
        return {}
    best = [[{} for _ in range(len(b[1]) + 1)] for _ in range(len(a[1]) + 1)]
    from_a = 1
    for i, x in enumerate(a[1], 1):
        from_b = 1
        for j, y in enumerate(b[1], 1):
            pairs = match(x, y)
            taken = best[i - 1][j - 1] | {from_a + p: from_b + q for p, q in pairs.items()} if pairs else {}
            best[i][j] = max(taken, best[i - 1][j], best[i][j - 1], key=len)
            from_b += _count(y)
        from_a += _count(x)
    return {0: 0} | best[-1][-1]


def _region(shape: tuple, varying: set[int]) -> tuple[int, tuple]:
    """The smallest part of ``shape`` that holds all ``varying`` parts; everything if there are none."""
    at, here = 0, shape
    while varying:
        first, inner = at + 1, None
        for child in here[1]:
            size = _count(child)
            if all(first <= v < first + size for v in varying):
                inner = (first, child)
            first += size
        if at in varying or inner is None or not inner[1][1]:
            break
        at, here = inner
    return at, here


def _host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, shape, template): the parts of one page of each host whose text is no main text.

    Every page is aligned with that page.  Parts whose text varies are content, and the smallest part around
    all content is the region.  Parts outside it are template if different pages have the same text there.
    What only one page has, or no part of that page matches, is not known to be template.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, prints = [], []
            for page in batch.column("html").to_pylist():
                shape, behind = _outline(parse(page or ""))
                shapes.append(repr(shape))
                own = ("\n".join(i for n in nodes for i in n.items if isinstance(i, str)) for nodes in behind)
                prints.append([zlib.crc32(t.encode("utf-8", "replace")) if t else None for t in own])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(shapes, pa.string()), pa.array(prints, pa.list_(pa.int64()))], ["host", "shape", "prints"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[tuple, list[int]] = {}
            for host, shape, model, prints in zip(*(batch.column(c).to_pylist() for c in ("host", "shape", "model", "prints")), strict=True):
                page = zlib.crc32(f"{shape}{prints}".encode("utf-8", "replace"))
                for at, to in match(_shape(shape), _shape(model)).items():
                    if prints[at] is not None:
                        seen = out.setdefault((host, model, to), [prints[at], prints[at], page, page])
                        seen[:] = min(seen[0], prints[at]), max(seen[1], prints[at]), min(seen[2], page), max(seen[3], page)
            rows = [[*key, *seen] for key, seen in out.items()]
            types = (pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4)
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 7, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["host", "model", "part", "lo", "hi", "first_page", "last_page"])

    def outside(shape, varying, same):
        first, here = _region(_shape(shape), set(varying))
        return [part for part in same if not first <= part < first + _count(here)]

    outlines = pages.select(_host().alias("host"), "html").mapInArrow(outline, "host STRING, shape STRING, prints ARRAY<BIGINT>")
    outlines = staged(outlines, "page-outlines")
    models = outlines.groupBy("host").agg(F.max("shape").alias("model"))
    parts = outlines.join(models, "host").mapInArrow(aligned, "host STRING, model STRING, part INT, lo BIGINT, hi BIGINT, first_page BIGINT, last_page BIGINT")
    parts = parts.groupBy("host", "model", "part").agg(*(f(c).alias(c) for f, c in ((F.min, "lo"), (F.max, "hi"), (F.min, "first_page"), (F.max, "last_page"))))
    varying = F.collect_list(F.when(F.col("lo") < F.col("hi"), F.col("part")))
    same = F.collect_list(F.when((F.col("lo") == F.col("hi")) & (F.col("first_page") < F.col("last_page")), F.col("part")))
    return parts.groupBy("host", "model").agg(varying.alias("varying"), same.alias("same")).select(
        "host", F.col("model").alias("shape"), F.udf(outside, "array<int>")("model", "varying", "same").alias("template")
    )


@lru_cache(maxsize=4096)
def _shape(text: str) -> tuple:
    from ast import literal_eval

    return literal_eval(text)


def _main_text(page: str, shape: str | None, template: list[int] | None) -> str:
    root = parse(page)
    found: list[str] = []
    if shape and template:
        own, behind = _outline(root)
        parts = set(template)
        found = [*_blocks(root, frozenset(id(n) for at, to in match(own, _shape(shape)).items() if to in parts for n in behind[at]))]
    return " ".join(found or _blocks(root))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html): the article, without what surrounds it.

    Text that the host's pages repeat outside the region of their main text is left out.  Nothing is if a host has
    one page, or all its pages are alike.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and comments are left out by their elements and names.  Character references are decoded, white space in
    a block becomes one space, and blocks are joined by one space.

    A null or empty page has an empty text.  Pages without a url count as one host.  Repeated rows are
    returned as often as they occur.  Other columns are ignored.
    """
    wrappers = broadcast_if_small(staged(learn_wrappers(pages), "wrappers"), BROADCAST_HOSTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("html", "shape", "template")), strict=True)
            found = pa.array([_main_text(page or "", shape, template) for page, shape, template in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), found], ["page_id", "url", "text"])

    joined = pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host", "left")
    return joined.select("page_id", "url", "html", "shape", "template").mapInArrow(run, "page_id BIGINT, url STRING, text STRING")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
