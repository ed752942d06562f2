"""Main text of web pages by wrapper induction over the pages of a host.

Pages of a host that share their outermost elements have one layout. The trees of a
layout's pages are aligned with its most common tree by simple tree matching. Text that
nearly all pages hold at a node of that tree, or at one path of elements anywhere in the
host, is the template. The main text of a page is what varies, leaving out menus, adverts
and the like; articles that vary are kept whole.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.llm.text_arrays import slices
from paymatch.sources.tables import write_and_reload

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+>"
    r"|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTES = re.compile(r"\b(class|id|role|hidden|aria-hidden|style|itemprop)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.IGNORECASE)

# Elements that start a new block of text; others, such as links, run within one.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table "
    "tbody td tfoot th thead title tr ul".split()
)
EMPTY = frozenset(["hr"])
# Their end tag may be missing: the next of the same kind, or for p any block, ends them.
IMPLIED_END = frozenset("p li dt dd tr td th option".split())
ARTICLES = frozenset(["article", "main"])
# Elements, roles and words in class or id that mark what is not part of an article.
ASIDE_TAGS = frozenset("nav footer aside form head menu dialog button select search".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "masthead footer sidebar widget cookie cookies consent notice popup modal newsletter subscribe signup share sharing social "
    "related recommended comment comments disqus replies respond".split()
)
# Words that may stand beside them in a name ('share-buttons'); any other makes it a name of
# its own, such as 'social-policy' or 'has-sidebar'.
PART_WORDS = frozenset(
    "area bar block body box button buttons container content form group icons inner item items left link links list main "
    "module panel post posts right section site slot title top bottom unit wrap wrapper page primary secondary global reader "
    "user article story stories more by on the for us email inline".split()
)
# Their id is the target of a link, not the name of a part of the page.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre".split())
# Text is a template where at least this share of the pages with its place hold it.
TEMPLATE_SHARE = 0.8


# Elements as (parent, label), parents first; number 0 is the whole page. Neighbours of one
# label are one element, so lists and runs of paragraphs align whatever their lengths.
Tree = list[tuple[int, int]]


class Place(NamedTuple):
    path: int
    node: int = 0  # number of the element in the page's tree
    aside: bool = False
    unit: int = 0  # number of the outermost article around it, or else of the main element; 0 outside
    in_article: bool = False
    named: bool = False  # an element around it has a name as of an aside, outside any article


def _hash(path: int, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8, salt=path.to_bytes(8, "big", signed=True)).digest(), "big", signed=True)


@lru_cache(maxsize=1 << 16)
def _path(parent: int, tag: str, classes: str) -> int:
    """Path of an element. Numbers in class names tell pages apart, not layouts; so do all classes of the body."""
    words = "" if tag in ("html", "body") else " ".join(sorted(re.sub(r"\d+", "", classes).split()))
    return _hash(parent, f"{tag} {words}")


def _is_name_of_aside(value: str) -> bool:
    """Whether one of the names in a class or id is made of words for asides and their parts."""
    for name in value.split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PART_WORDS:
            return True
    return False


def _has_name_of_aside(tag: str, attributes: list[tuple[str, str]]) -> bool:
    """Classes of the whole page tell its state ('comments-open') and never count."""
    if tag in ("html", "body"):
        return False
    return any(n == "class" or (n == "id" and tag not in TEXT_TAGS) for n, v in attributes if n in ("class", "id") and _is_name_of_aside(v))


def _is_aside(tag: str, attributes: list[tuple[str, str]], in_article: bool) -> bool:
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if name == "role" and value in ASIDE_ROLES:
            return True
    return False


def parse(page: str) -> tuple[Tree, list[tuple[Place, str]]]:
    """The page's tree, and all blocks of text in page order, each with its place."""
    place = Place(0)
    tree: Tree = [(-1, 0)]
    newest = {}  # the last child of each element
    units = 0
    open_tags: list[tuple[str, Place]] = []
    blocks: list[tuple[Place, str]] = []
    held: list[str] = []

    def close() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                blocks.append((place, text))

    for token in TOKENS.finditer(page):
        if token["text"]:
            held.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        if token["end"]:
            for at in range(len(open_tags) - 1, -1, -1):
                if open_tags[at][0] == tag:
                    place = open_tags[at][1]
                    del open_tags[at:]
                    break
            continue
        if tag in EMPTY:
            continue
        if open_tags and open_tags[-1][0] in IMPLIED_END and open_tags[-1][0] in ("p", tag):
            place = open_tags.pop()[1]
        open_tags.append((tag, place))
        attributes = [(n.lower(), v.strip("\"'").lower()) for n, v in ATTRIBUTES.findall(token["attributes"])] if token["attributes"] else []
        unit, in_article = place.unit, place.in_article or tag == "article"
        if (tag == "article" and not place.in_article) or (tag == "main" and not unit):
            units += 1
            unit = units
        named = _has_name_of_aside(tag, attributes)
        aside = place.aside or _is_aside(tag, attributes, unit > 0) or (named and place.unit > 0)
        classes = next((v for n, v in attributes if n == "class"), "")
        label, node = _path(0, tag, classes), newest.get(place.node)
        if node is None or tree[node][1] != label:
            node = newest[place.node] = len(tree)
            tree.append((place.node, label))
        place = Place(_path(place.path, tag, classes), node, aside, unit, in_article, place.named or (named and not place.unit))
    close()
    # If all articles are within elements so named, the first of them is the page's own.
    articles = [p for p, _ in blocks if p.unit and not p.aside]
    own = articles[0].unit if articles and all(p.named for p in articles) else -1
    return tree, [(p._replace(aside=p.aside or (p.named and p.unit != own)), text) for p, text in blocks]


def layout_of(tree: Tree) -> int:
    """Hash of the labels of the outermost elements within the body."""
    outer, labels = {0}, set()
    for node, (parent, label) in enumerate(tree[1:], 1):
        if parent in outer:
            if label in (_path(0, "html", ""), _path(0, "body", "")):
                outer.add(node)
            else:
                labels.add(label)
    return _hash(0, " ".join(map(str, sorted(labels))))


def _children(tree: Tree) -> list[list[int]]:
    found: list[list[int]] = [[] for _ in tree]
    for node, (parent, _) in enumerate(tree[1:], 1):
        found[parent].append(node)
    return found


def align(tree: Tree, other: Tree) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of equal labels that keeps parents and order."""
    if tree == other:
        return {node: node for node in range(len(tree))}
    below, below_other = _children(tree), _children(other)
    pairs = [(0, 0)]
    for a, b in pairs:  # grows by the pairs of their children
        pairs.extend((x, y) for x in below[a] for y in below_other[b] if tree[x][1] == other[y][1])
    size: dict[tuple[int, int], int] = {}

    def best(a: int, b: int) -> list[list[int]]:
        """Most nodes matched below a and b, by how many children of each take part."""
        rows = [[0] * (len(below_other[b]) + 1)]
        for x in below[a]:
            above, row = rows[-1], [0]
            for k, y in enumerate(below_other[b]):
                row.append(max(row[k], above[k + 1], above[k] + size.get((x, y), 0)))
            rows.append(row)
        return rows

    for a, b in reversed(pairs):
        size[a, b] = 1 + best(a, b)[-1][-1]
    matched = [(0, 0)]
    for a, b in matched:
        rows, i, k = best(a, b), len(below[a]), len(below_other[b])
        while i and k:
            if rows[i][k] == rows[i - 1][k]:
                i -= 1
            elif rows[i][k] == rows[i][k - 1]:
                k -= 1
            else:
                i, k = i - 1, k - 1
                matched.append((below[a][i], below_other[b][k]))
    return dict(matched)


def _slots(tree: Tree, wrapper: str) -> dict[int, int]:
    """For each element that has a counterpart in the wrapper, that node's own hash."""
    key = _hash(0, wrapper)
    nodes = align(tree, [tuple(node) for node in json.loads(wrapper)])
    return {node: _hash(key, str(slot)) for node, slot in nodes.items()}


def main_text(tree: Tree, blocks: list[tuple[Place, str]], wrapper: str, template: frozenset[int]) -> str:
    """The page's own blocks, joined by empty lines; ``template`` has hashes of its host's text."""
    blocks = [(place, text) for place, text in blocks if not place.aside]
    slots = _slots(tree, wrapper) if template else {}
    own = [template.isdisjoint(_hash(at, text) for at in (place.path, slots.get(place.node)) if at is not None) for place, text in blocks]
    units = {place.unit for place, _ in blocks if place.unit}
    if units:
        # Copies of an article repeat its text, so one that varies anywhere is kept whole, and all are if none does.
        units = {place.unit for (place, _), new in zip(blocks, own) if new and place.unit} or units
        own = [place.unit in units for place, _ in blocks]
    return "\n\n".join(text for (_, text), kept in zip(blocks, own) if kept)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's layout and tree, and its blocks of text in compressed form."""
    for whole in batches:
        for batch in slices(whole, "html"):
            layouts, trees, packed = [], [], []
            for page in batch.column("html").to_pylist():
                tree, blocks = parse(page or "")
                layouts.append(layout_of(tree))
                trees.append(json.dumps(tree))
                packed.append(zlib.compress(json.dumps(blocks).encode(), 1))
            found = [pa.array(layouts, pa.int64()), pa.array(trees, pa.string()), pa.array(packed, pa.binary())]
            names = ["page_id", "url", "host", "page"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *found], [*names, "layout", "tree", "packed"])


def _unpack(tree: str, packed: bytes) -> tuple[Tree, list[tuple[Place, str]]]:
    return [tuple(node) for node in json.loads(tree)], [(Place(*place), text) for place, text in json.loads(zlib.decompress(packed))]


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of each page, and what text they hold; a place itself has no text."""
    for whole in batches:
        for batch in slices(whole, "packed"):
            found = []
            for packed, tree, wrapper in zip(*(batch.column(c).to_pylist() for c in ("packed", "tree", "wrapper"))):
                nodes, blocks = _unpack(tree, packed)
                slots = _slots(nodes, wrapper)
                held = {(at, text) for place, text in blocks if not place.aside for at in (place.path, slots.get(place.node)) if at is not None}
                found.append([{"path": p, "text": t} for p, t in {(p, None) for p, _ in held} | {(p, _hash(p, t)) for p, t in held}])
            held = pa.array(found, pa.list_(pa.struct([("path", pa.int64()), ("text", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("page"), held], ["host", "page", "held"])


def layout_wrappers(pages: DataFrame) -> DataFrame:
    """The most common tree of each layout: host, layout and wrapper."""
    trees = pages.groupBy("host", "layout", "tree").agg(F.count("*").alias("n"))
    return trees.groupBy("host", "layout").agg(F.max(F.struct("n", "tree"))["tree"].alias("wrapper"))


def host_templates(pages: DataFrame) -> DataFrame:
    """Hashes of the template text of each host that has any: host and template."""
    outlines = pages.mapInArrow(_outline, "host string, page long, held array<struct<path: long, text: long>>")
    held = outlines.dropDuplicates(["host", "page"]).select("host", F.inline("held"))
    counts = held.groupBy("host", "path", "text").agg(F.count("*").alias("n"))
    # Text of a single page is no template, and most text is such.
    counts = write_and_reload(counts.where("n > 1"), "page-places")
    places = counts.where("text IS NULL").select("host", "path", F.col("n").alias("pages"))
    common = counts.where("text IS NOT NULL").join(places, ["host", "path"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("text").alias("template"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "packed"):
            columns = (batch.column(c).to_pylist() for c in ("tree", "packed", "wrapper", "template"))
            texts = [main_text(*_unpack(tree, packed), wrapper, frozenset(template or ())) for tree, packed, wrapper, template in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Needs columns page_id, url and html; others are ignored. Character references are
    decoded, white space within a block becomes one space and blocks are joined by an
    empty line. A null or empty page, or one without content, has an empty text. Pages
    without a host form one group; a host's only page, or pages that are all equal, show
    no variation and have no template. Repeated rows are all returned.

    Each page is parsed once. Places and text are counted over all different pages of a
    host, partially aggregated. Wrappers and templates are written before pages are joined
    with them, so that a host may hold any share of all pages: its pages are then split
    over tasks.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page")
    )
    read = pages.mapInArrow(_read, "page_id long, url string, host string, page long, layout long, tree string, packed binary")
    read = write_and_reload(read, "page-trees")
    read = read.join(write_and_reload(layout_wrappers(read), "page-wrappers"), ["host", "layout"])
    templates = write_and_reload(host_templates(read), "page-templates")
    return read.join(templates, "host", "left").mapInArrow(_extract, "page_id long, url string, text string")
