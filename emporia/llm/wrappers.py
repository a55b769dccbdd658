"""Main text of web pages by wrapper induction.

Pages of one host come from the same template.  Their DOM trees are aligned
by simple tree matching, which merges them into a wrapper: per node, how many
pages have it, how much text it holds outside links, and whether the text is
the same on nearly all pages.  Constant nodes are template.  The content
region is the smallest container that holds most of the varying text of the
*host*, so it is found even on a page whose article is one short sentence.

Wrappers merge like sums: every task folds its pages into one wrapper per
host, and only those meet by host.  A host with a third of all pages sends as
many rows as any other.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.scratch import saved

# Elements that only style the text of the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template iframe svg math head title textarea select button object".split())
# Elements that end where the next of the listed ones begins.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
        "hr main menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option"]),
}
CONTAINERS = frozenset("html body div article main section center table tbody tr td form".split())
# Elements, and words of class, id and role, that never hold the article.
ASIDE = frozenset("nav footer aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead menu nav navbar navigation newsletter notice popup promo related search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Elements around whole pages or articles, and words that tell what such an element has or lacks.
PAGE = frozenset("html body main article".split())
STATE_WORDS = frozenset("has no with without".split())

MAX_DEPTH = 150
BROADCAST_BYTES = 32_000_000  # Larger wrapper tables are joined by a shuffle.

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>?|</?[a-zA-Z][^>]*$""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """A position in one page or in the merged pages of a host.  Siblings of
    equal name are one node, as lists and paragraphs repeat."""

    __slots__ = ("name", "children", "pages", "chars", "same", "votes", "text")

    def __init__(self, name: str, pages: int = 1, chars: int = 0, same: int = 0, votes: int = 0):
        self.name, self.pages, self.chars = name, pages, chars
        self.same, self.votes = same, votes  # Majority text (as a hash) and its lead over all others.
        self.children: list[Node] = []
        self.text = 0

    def pack(self) -> list:
        return [self.name, self.pages, self.chars, self.same, self.votes, [c.pack() for c in self.children]]

    @classmethod
    def unpack(cls, packed: list) -> Node:
        node = cls(*packed[:5])
        node.children = [cls.unpack(c) for c in packed[5]]
        return node


def is_aside(name: str, inside_article: bool = False) -> bool:
    tag, _, rest = name.partition(" ")
    return tag in ASIDE or (tag == "header" and not inside_article) or not ASIDE_WORDS.isdisjoint(rest.split())


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page and its text blocks in page order.  Forgives missing
    end tags, stray ones and a cut-off end."""
    root = Node("")
    path, tags = [root], [""]
    blocks: list[tuple[Node, str]] = []
    pieces: list[str] = []
    linked = link = 0
    at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            node = path[-1]
            node.chars += max(0, len(text) - linked)
            node.text = hash_text(node.text, text)
            blocks.append((node, text))
        linked = 0

    while at < len(page):
        found = TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            pieces.append(text)
            if link:
                linked += len(text)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link = not closing
            continue
        end_block()
        if closing:
            if tag in tags:
                while tags.pop() != tag:
                    path.pop()
                path.pop()
            link = 0
            continue
        if tag in HIDDEN:
            if tag != "head":
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        while tag in CLOSED_BY.get(tags[-1], ()):
            tags.pop()
            path.pop()
        words = " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)) if attributes else ""
        name = f"{tag} {' '.join(re.findall('[a-z]+', words.lower()))}" if words else tag
        node = next((c for c in path[-1].children if c.name == name), None)
        if len(path) > MAX_DEPTH:  # Deeper elements count as part of this one.
            node = path[-1]
        elif node is None:
            node = Node(name)
            path[-1].children.append(node)
        path.append(node)
        tags.append(tag)
    end_block()
    return root, blocks


def hash_text(before: int, text: str) -> int:
    """Hash of a node's blocks one after another; the same in every worker."""
    from xxhash import xxh32_intdigest

    return xxh32_intdigest(text, before)


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-preserving match of equal
    nodes whose parents match, as its size and pairs."""
    if a.name != b.name:
        return 0, []
    row: list[tuple[int, tuple]] = [(0, ())] * (len(b.children) + 1)
    for child in a.children:
        new = [row[0]]
        for k, other in enumerate(b.children):
            size, pairs = match(child, other)
            best = max(row[k + 1], new[k], key=lambda x: x[0])
            if size and row[k][0] + size > best[0]:
                best = (row[k][0] + size, (row[k][1], pairs))
            new.append(best)
        row = new
    pairs, chain = [(a, b)], row[-1][1]
    while chain:
        pairs.extend(chain[1])
        chain = chain[0]
    return row[-1][0] + 1, pairs


def merge(wrapper: Node, other: Node) -> None:
    """Fold a page or another wrapper of the same host into ``wrapper``."""
    partner = {id(b): a for a, b in match(wrapper, other)[1]}

    def fold(node: Node) -> None:
        own = partner[id(node)]
        if own.same == node.same:
            own.votes += node.votes
        elif node.votes > own.votes:
            own.same, own.votes = node.same, node.votes - own.votes
        else:
            own.votes -= node.votes
        own.pages += node.pages
        own.chars += node.chars
        place = 0
        for child in node.children:
            if id(child) in partner:
                fold(child)
                place = next(k for k, c in enumerate(own.children) if c is partner[id(child)]) + 1
            else:
                own.children.insert(place, child)
                place += 1

    fold(other)


def page_votes(node: Node) -> Node:
    """Let every node of a parsed page vote for its own text."""
    node.same, node.votes = node.text, 1 if node.text else 0
    for child in node.children:
        page_votes(child)
    return node


def constant(node: Node) -> bool:
    """Whether nearly all of several pages have the same text here."""
    return node.pages > 2 and node.votes >= 0.8 * node.pages


def varying(node: Node, inside: bool, path: tuple, frames: set[tuple]) -> int:
    """Length of the text that differs between pages, without asides."""
    if path not in frames and is_aside(node.name, inside):
        return 0
    inside = inside or node.name.split(" ")[0] in ("article", "main")
    below = sum(varying(c, inside, (*path, c.name), frames) for c in node.children)
    return (0 if constant(node) else node.chars) + below


def article_frames(wrapper: Node) -> set[tuple]:
    """Paths of elements that are named like asides but hold the article, such
    as a body of class ``has-sidebar`` or a form around the page.

    These hold more of the varying text than all that is outside of asides.
    Comments may be longer than the article, so an element other than a form
    counts only where no varying text is left outside of asides.  Banners and
    search forms of a page without article are told by what is in them.
    """
    frames: set[tuple] = set()

    def asides(node: Node, inside: bool, path: tuple) -> Iterator[tuple[int, tuple]]:
        if path not in frames and is_aside(node.name, inside):
            tag, *words = node.name.split(" ")
            if tag == "form" and ASIDE_WORDS.isdisjoint(words):
                frame = node.pages > 2 or holds(node, {"p", "h1", "main", "article"})
            else:
                frame = not left and (tag in PAGE or not STATE_WORDS.isdisjoint(words) or holds(node, {"h1", "main"}))
            if frame:
                size = varying(node, inside, path, frames | {path})
                yield size or (0 if left else whole(node)), path
            return
        inside = inside or node.name.split(" ")[0] in ("article", "main")
        for child in node.children:
            yield from asides(child, inside, (*path, child.name))

    def holds(node: Node, tags: set[str]) -> bool:
        return any(c.name.split(" ")[0] in tags or holds(c, tags) for c in node.children)

    def whole(node: Node) -> int:
        return (0 if constant(node) else node.chars) + sum(map(whole, node.children))

    while True:
        left = varying(wrapper, False, (), frames)
        size, path = max(asides(wrapper, False, ()), default=(0, ()))
        if size <= left:
            return frames
        frames.add(path)


def content_region(wrapper: Node, frames: set[tuple]) -> list[str]:
    """Names from the root to the container of most of the varying text."""
    path, node, inside = [], wrapper, False
    while True:
        inside = inside or node.name.split(" ")[0] in ("article", "main")
        total = varying(node, inside, tuple(path), frames)
        sizes = [varying(c, inside, (*path, c.name), frames) for c in node.children]
        best = node.children[sizes.index(max(sizes))] if sizes else None
        if not total or best is None or best.name.split(" ")[0] not in CONTAINERS or max(sizes) < 0.8 * total:
            return path
        path.append(best.name)
        node = best


def main_text(page: str | None, wrapper: Node | None) -> str:
    """Text blocks of the content region, one per line, without template nodes.

    A page without the region of its host's wrapper is judged by itself.
    """
    root, blocks = parse(page or "")
    for known in (wrapper, page_votes(root)):
        if known is None:
            continue
        region, inside = root, False
        frames = article_frames(known)
        path = content_region(known, frames)
        for name in path:
            region = next((c for c in region.children if c.name == name), None)
            if region is None:
                break
            inside = inside or name.split(" ")[0] in ("article", "main")
        if region is None:
            continue
        fixed = {id(b) for a, b in match(known, root)[1] if constant(a)} if known is not root else set()
        kept: set[int] = set()

        def keep(node: Node, inside: bool, path: tuple) -> None:
            if id(node) not in fixed:
                kept.add(id(node))
            inside = inside or node.name.split(" ")[0] in ("article", "main")
            for child in node.children:
                below = (*path, child.name)
                if below in frames or not is_aside(child.name, inside):
                    keep(child, inside, below)

        keep(region, inside, tuple(path))
        text = "\n".join(text for node, text in blocks if id(node) in kept)
        if text:
            return text
    return ""


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host over all its pages (host, html): (host, wrapper)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                tree = page_votes(parse(page or "")[0])
                if host in hosts:
                    merge(hosts[host], tree)
                else:
                    hosts[host] = tree
        packed = [json.dumps(w.pack()) for w in hosts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(packed, pa.string())], names=["host", "wrapper"])

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Node.unpack(json.loads(w)) for w in rows["wrapper"])
        for other in others:
            merge(first, other)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(first.pack())]})

    schema = "host string, wrapper string"
    return pages.select("host", "html").mapInArrow(fold, schema).groupBy("host").applyInPandas(unite, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Text is the article: blocks in page order joined by a line feed, white
    space within a block as one space, character references decoded.  Null or
    empty pages, and pages without text outside menus and the like, give an
    empty text.  Pages without a host share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).withColumn("host", host)
    wrappers = saved(induce_wrappers(rows), "wrappers")
    if (wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0) <= BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Node] = {}
        for batch in batches:
            texts = []
            for page, name, packed in zip(*(batch.column(c).to_pylist() for c in ("html", "host", "wrapper"))):
                if packed and name not in known:
                    known[name] = Node.unpack(json.loads(packed))
                texts.append(main_text(page, known.get(name)))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    schema = rows.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.join(wrappers, "host", "left").mapInArrow(extract, schema)


def run_extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
