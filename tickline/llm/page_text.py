"""The main text of web pages, by templates that pages of one host share.

Pages are read as tokens: elements, known by their path, and blocks of text.
Tokens that occur equally often on every page of a group, so with the same
occurrence vector, come from the same piece of a template.  A vector is kept as a
sum of hashes over pages, which Spark combines before any shuffle, so that a host
may have any number of pages.  An equivalence class is valid if it spans enough
different pages and has elements to hold it in place.

Text in a valid class is part of the template.  Its containers that occur once a
page nest into each other and hold the slots that pages fill themselves.  The
innermost one with most of the running text, links not counted, is the slot of the
article.  A host may have several layouts; each has its own classes and slot.
Menus, adverts and the like inside the slot are left out by their names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.tables import stored

#: A class needs so many different pages of its host; smaller hosts have no template.
LEAST_PAGES = 5
#: The share of its pages' running text that the article's slot holds at least.
MAIN_SHARE = 0.6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that end the current block of text, and those without an end tag.
_BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_CONTAINERS = set("article body div main section table tbody td tr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in names of elements, whose text is not part of an article.
_ASIDE = set("aside button dialog footer form head menu nav".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


class _Element:
    __slots__ = ("tag", "path", "place", "container", "unnamed", "main", "aside", "link", "title")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
        self.tag, self.unnamed = tag, {}
        self.path = f"{parent.path if parent else ''}/{tag}.{names}" if tag in _BLOCKS else parent.path if parent else ""
        self.main = bool(parent and parent.main) or tag in ("article", "main")
        self.link = bool(parent and parent.link) or tag == "a"
        self.title = bool(parent and parent.title) or tag == "h1"
        heading = tag == "header" and not self.main
        # names of a whole page or article, such as "with-sidebar", tell nothing about its text
        named = tag not in ("html", "body", "article", "main") and not _ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", names.lower()))
        self.aside = bool(parent and parent.aside) or tag in _ASIDE or heading or named
        # an article is a slot as a whole, so containers inside it are none
        self.container, self.place = parent and parent.container, parent.place if parent else ""
        if parent and tag in _CONTAINERS and not parent.main:
            if not names:  # told apart by their order
                parent.unnamed[tag] = names = parent.unnamed.get(tag, 0) + 1
            self.container, self.place = (self, parent.container), f"{self.place}/{tag}.{names}"

    def containers(self) -> Iterator[_Element]:
        """The containers around this element, from the innermost on."""
        around = self.container
        while around:
            yield around[0]
            around = around[1]


def read_blocks(page: str) -> list[tuple[_Element, str, int]]:
    """The blocks of text of a page: the element each lies in, its text with single spaces, and its characters outside links."""
    top = _Element("", "", None)
    stack, blocks, parts, linked = [top], [], [], 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1], text, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        raw, closing, tag, attributes, text = token.groups()
        if text:
            parts.append(text)
            linked += len(text) if stack[-1].link else 0
        elif tag:
            tag = tag.lower()
            if tag in _BLOCKS:
                finish()
            elif tag == "br":
                parts.append(" ")
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in _EMPTY:
                if tag in _BLOCKS and any(e.tag == "p" for e in stack[-8:]):  # a paragraph ends where the next block begins
                    del stack[max(k for k, e in enumerate(stack) if e.tag == "p") :]
                stack.append(_Element(tag, attributes, stack[-1]))
    finish()
    return blocks


def _token(element: _Element, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{element.path}\n{text}") - (1 << 63)


def _place(container: _Element) -> int:
    return xxhash.xxh64_intdigest(container.place) - (1 << 63)


def _page_tokens(content: str) -> Iterator[tuple[int, str, int, int, int]]:
    """The tokens of a page: hash, kind, occurrences, and for containers the running text inside and on the page."""
    seen: dict[tuple[int, str], int] = {}
    inside: dict[_Element, int] = {}
    total = 0
    for element, text, running in read_blocks(content):
        for token in ((_token(element), "element"), (_token(element, text), "text")):
            seen[token] = seen.get(token, 0) + 1
        running = 0 if element.aside else running
        total += running
        for container in element.containers():
            inside[container] = inside.get(container, 0) + running
    yield from ((token, kind, n, 0, 0) for (token, kind), n in seen.items())
    places: dict[int, list[int]] = {}
    for container, running in inside.items():
        places.setdefault(_place(container), []).append(running)
    yield from ((place, "container", len(all_running), sum(all_running), total) for place, all_running in places.items())


def host_templates(pages: DataFrame, page: str = "html") -> DataFrame:
    """``host``, ``template`` (tokens of the texts its pages share) and ``slots`` (containers around articles); ``pages`` has ``host``."""
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.int64()), ("kind", pa.string()), ("n", pa.int32()), ("inside", pa.int64()), ("total", pa.int64())])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, content in zip(batch.column("host").to_pylist(), batch.column(page).to_pylist()):
                key = xxhash.xxh64_intdigest(content) - (1 << 63)
                rows += [(host, key, *token) for token in _page_tokens(content)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(schema), schema.types)], schema=schema)

    # copies of a page say nothing about what its host repeats
    found = pages.select("host", page).where(F.col(page).isNotNull()).mapInArrow(tokens, "host string, page long, token long, kind string, n int, inside long, total long")
    seen = found.dropDuplicates(["host", "page", "token", "kind"])
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector")
    main = (F.max("n") == 1) & (F.sum("inside") >= MAIN_SHARE * F.sum("total")) & (F.sum("total") > 0)
    shared = seen.groupBy("host", "token", "kind").agg(F.count("*").alias("pages"), vector, main.alias("main")).where(F.col("pages") >= LEAST_PAGES)
    shared = stored(shared, "shared_tokens")  # used twice, and small beside the pages
    sizes = shared.groupBy("host").agg(F.max("pages").alias("all"))
    texts = F.collect_list(F.when(F.col("kind") == "text", F.col("token"))).alias("texts")
    slots = F.collect_list(F.when((F.col("kind") == "container") & F.col("main"), F.col("token"))).alias("slots")
    classes = shared.groupBy("host", "pages", "vector").agg(texts, slots, F.count_if(F.col("kind") != "text").alias("elements"))
    # a text is part of the template only if it is nearly as frequent as the commonest token; a layout may be that of fewer pages
    valid = classes.where("elements > 0").join(sizes, "host").withColumn("texts", F.when(F.col("pages") >= 0.9 * F.col("all"), F.col("texts")).otherwise(F.array().cast("array<bigint>")))
    nested = valid.groupBy("host").agg(*(F.flatten(F.collect_list(c)).alias(name) for c, name in (("texts", "template"), ("slots", "slots"))))
    return nested.where((F.size("template") > 0) | (F.size("slots") > 0))


def main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each page instead of its markup; every row stays.

    The text is what fills the article's slot in the template of the page's host,
    with the page's own title.  If the slot marks an article, only that counts, as it
    does for pages without a template.  Blocks are joined by two line ends.  A null
    page, or one without such text, gives an empty text.  Pages with a null or invalid
    address form one host.
    """
    hosted = pages.drop("host", "template", "slots", *({"text"} - {page})).withColumn("host", F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.lit("")))
    # stored, so that Spark knows its size and need not shuffle the pages if it is small
    joined = hosted.join(stored(host_templates(hosted, page), "templates"), "host", "left").drop("host")
    names = [c for c in joined.columns if c not in (page, "template", "slots")]

    def extract(content: str | None, template: list[int] | None, slots: list[int] | None) -> str:
        known, places = set(template or ()), set(slots or ())
        own = [(e, t) for e, t, _ in read_blocks(content or "") if not e.aside and not (known and _token(e, t) in known)]
        if places:
            around = {c for e, _ in own for c in e.containers()}
            slot = max((c for c in around if _place(c) in places), key=lambda c: c.place.count("/"), default=None)
            own = [(e, t) for e, t in own if slot in e.containers() or (e.title and not slot.main)] if slot else own
        main = any(e.main for e, _ in own)
        return "\n\n".join(t for e, t in own if e.main or not main)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(*x) for x in zip(*(batch.column(c).to_pylist() for c in (page, "template", "slots")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, "text"])

    return joined.mapInArrow(run, ", ".join([*(f"`{n}` {joined.schema[n].dataType.simpleString()}" for n in names), "text string"]))
