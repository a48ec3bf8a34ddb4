"""Main text of web pages, by the container that most pages of a host agree on.

Pages of one host share their layout, but on a single page a long menu or a
lively comment section can outweigh a short article. So each page scores its
containers, the host's pages vote on the path of tags and classes that leads to
the best one, and every page is then read along the winning path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotope.session import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>]|["'])*?)(?:>|\Z)""", re.S
)
#: One attribute after the other, so that names and words inside a value are passed over with it.
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav header footer aside form button select option dialog menu script style textarea title noscript iframe template svg math canvas object audio video".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar toolbar".split())
#: Words of a class or id that mark what is not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer header hidden menu modal nav navbar navigation newsletter notice pagination popup promo related replies responses"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that mark what readers wrote, which may well be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus replies responses".split())
#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li"
    " main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can be the container of the main text.
CONTAINERS = frozenset("article body center div main section table td".split())
#: An element that opens ends an open one of these.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Weight of a container by its tag, as authors mark the article themselves.
TAG_WEIGHT = {"article": 2.0, "main": 1.5, "body": 0.5}
WORDS = re.compile(r"[^\W\d_]+")


class Container(NamedTuple):
    path: str
    start: int
    end: int
    score: float


class Page(NamedTuple):
    """Text blocks in page order, and the containers as ranges of them."""

    blocks: list[str]
    containers: list[Container]


class Element(NamedTuple):
    """An open element."""

    tag: str
    path: str
    first_block: int
    #: It or one around it is beside the article for certain.
    aside: bool
    #: Number of the innermost element around it whose name says it is beside the article.
    named: int


class Names(NamedTuple):
    """The words in a class and id: those of ``ASIDE_WORDS``, and whether there are others."""

    aside: frozenset[str]
    others: bool


class Named:
    """An element that is beside the article by its class or id.

    A wrapper may be named after the sidebar it has, or lacks. So the name only
    counts if the element doesn't hold the article itself. How much text it holds
    tells nothing where the name has no other word, or where readers wrote it.
    """

    def __init__(self, around: int, names: Names):
        self.around, self.comments, self.mixed = around, not COMMENT_WORDS.isdisjoint(names.aside), names.others
        self.size = 0
        self.holds_main = False


def _read_tag(tag: str, attributes: str) -> tuple[bool, Names, str]:
    """Whether an element is beside the article for certain, the words in its class
    and id, and its name in a path."""
    if not attributes.strip():
        return tag in ASIDE, Names(frozenset(), False), tag
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    aside = tag in ASIDE or "hidden" in found or found.get("aria-hidden", "").lower() == "true" or found.get("role", "").lower() in ASIDE_ROLES
    words = set(WORDS.findall(f"{found.get('class', '')} {found.get('id', '')}".lower()))
    names = Names(ASIDE_WORDS & words, bool(words - ASIDE_WORDS))
    # Numbers in classes differ from page to page; without them the paths of a host's pages agree.
    general = ".".join(sorted({re.sub(r"[-_]*\d+", "", c) for c in found.get("class", "").lower().split()} - {""}))
    return aside, names, f"{tag}.{general}" if general else tag


def read_page(text: str) -> Page:
    """Read the markup leniently, as browsers do, without what is beside the article."""
    blocks: list[str] = []
    unlinked: list[int] = []
    owners: list[int] = []
    parts: list[str] = []
    ranges: list[tuple[str, str, int, int]] = []
    named: list[Named] = []
    #: Unlinked text and innermost named element of each article.
    articles: list[tuple[int, int]] = []
    stack = [Element("", ">body", 0, False, -1)]
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            block = " ".join(html.unescape("".join(parts)).split())
            if block:
                blocks.append(block)
                unlinked.append(len(block) - min(linked, len(block)))
                owners.append(stack[-1].named)
            parts.clear()
        linked = 0

    def close() -> None:
        element = stack[-1]
        if element.tag in BLOCKS:
            end_block()
        stack.pop()
        if element.tag in CONTAINERS and not element.aside and len(blocks) > element.first_block:
            ranges.append((element.tag, element.path, element.first_block, len(blocks)))
            if element.tag == "article":
                articles.append((sum(unlinked[element.first_block :]), element.named))

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1].aside:
            parts.append(piece)
            if any(x.tag == "a" for x in stack[-3:]):
                linked += len(piece)

    at = 0
    while m := TOKEN.search(text, at):
        add(text[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if any(x.tag == tag for x in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            elif tag in BLOCKS:
                end_block()
            continue
        if tag in BLOCKS or tag in ASIDE:
            while stack[-1].tag in ENDS.get(tag, ()):
                close()
            if not stack[-1].aside:
                end_block()
        if tag in VOID:
            continue
        aside, names, name = _read_tag(tag, m[3])
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(text, at)
            at = end.end() if end else len(text)
            continue
        if not m[3].endswith("/") or tag in BLOCKS:
            around = stack[-1]
            inside = around.named
            if tag == "main" and not around.aside:
                _mark_main(named, inside)
            if names.aside and tag in BLOCKS:
                # The page's own frame and article are never beside it; an article inside comments may be one.
                if tag not in ("html", "body", "main", "article") or tag == "article" and inside >= 0 and COMMENT_WORDS & names.aside:
                    named.append(Named(inside, names))
                    inside = len(named) - 1
            elif names.aside:
                aside = True
            # Both tags may be left out, so they make no difference to a path.
            path = around.path if tag in ("html", "body") else f"{around.path}>{name}"
            stack.append(Element(tag, path, len(blocks), around.aside or aside, inside))
    add(text[at:])
    while len(stack) > 1:
        close()
    end_block()
    return _without_named(blocks, unlinked, owners, ranges, named, articles)


def _mark_main(named: list[Named], inside: int) -> None:
    while inside >= 0:
        named[inside].holds_main = True
        inside = named[inside].around


def _without_named(blocks: list[str], unlinked: list[int], owners: list[int], ranges: list, named: list[Named], articles: list) -> Page:
    """Leave out the elements that are beside the article by name, unless they hold
    it: a ``main`` element, the page's longest article, or most of its text."""
    total = 0
    for size, owner in zip(unlinked, owners):
        by_readers = False
        around = owner
        while around >= 0:
            named[around].size += size
            by_readers |= named[around].comments
            around = named[around].around
        total += 0 if by_readers else size
    own = [(size, -i) for i, (size, inside) in enumerate(articles) if not _in_comments(named, inside)]
    if own:
        _mark_main(named, articles[-max(own)[1]][1])
    dropped: list[bool] = []
    for element in named:
        holds = element.holds_main or element.mixed and not element.comments and 2 * element.size > total
        dropped.append(not holds or element.around >= 0 and dropped[element.around])
    kept = [owner < 0 or not dropped[owner] for owner in owners]
    before = [0, *accumulate(kept)]
    free = [0, *accumulate(size if keep else 0 for size, keep in zip(unlinked, kept))]
    sizes = [0, *accumulate(len(block) if keep else 0 for block, keep in zip(blocks, kept))]
    containers = []
    for tag, path, first, last in ranges:
        if before[last] > before[first]:
            size, link = sizes[last] - sizes[first], sizes[last] - sizes[first] - free[last] + free[first]
            containers.append(Container(path, before[first], before[last], (size - 2 * link) * TAG_WEIGHT.get(tag, 1.0)))
    return Page([block for block, keep in zip(blocks, kept) if keep], containers)


def _in_comments(named: list[Named], inside: int) -> bool:
    while inside >= 0:
        if named[inside].comments:
            return True
        inside = named[inside].around
    return False


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its best containers, with scores from 1 for the best downwards."""
    for batch in batches:
        hosts, paths, scores = [], [], []
        for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own: dict[str, float] = {}
            for c in read_page(text or "").containers:
                own[c.path] = max(own.get(c.path, 0.0), c.score)
            top = max(own.values(), default=0.0)
            for path, score in own.items():
                if score > 0.5 * top:
                    hosts.append(host)
                    paths.append(path)
                    scores.append(score / top)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(scores, pa.float64())], names=["host", "path", "score"])


def main_text(text: str, paths: list[str]) -> str:
    """The page's text along the first of ``paths`` that it has, otherwise that of
    its own best container, and without any container all of its text."""
    page = read_page(text)
    chosen: list[Container] = []
    for path in paths:
        chosen = [c for c in page.containers if c.path == path]
        if chosen:
            break
    if not chosen and page.containers:
        chosen = [max(page.containers, key=lambda c: (c.score, -c.start))]
    if not chosen:
        return " ".join(page.blocks)
    inside = sorted({i for c in chosen for i in range(c.start, c.end)})
    return " ".join(page.blocks[i] for i in inside)


def host_paths(pages: DataFrame, keep: int = 3) -> DataFrame:
    """The ``keep`` best container paths of each host, best first, as ``paths``.

    Takes ``host`` and ``html``. Each task adds up the votes of its own pages
    first, so a host with very many pages is no burden.
    """
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, score double")
    # Rounded sums don't depend on the order in which tasks end.
    sums = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path"))
    best = sums.withColumn("place", place).where(F.col("place") <= keep)
    return best.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Takes ``page_id``, ``url`` and ``html``. Returns per input row ``page_id``,
    ``url``, ``text`` and ``n_chars``. White space inside a block is one space,
    and blocks are joined by one space. A page without text, or with a NULL
    ``html``, gives the empty text. Pages without a readable URL form a host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    paths = stored(host_paths(named), "host_paths")
    joined = named.join(paths, "host", "left").select("page_id", "url", "html", "paths")
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", p or []) for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            arrays = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text", "n_chars"])

    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
