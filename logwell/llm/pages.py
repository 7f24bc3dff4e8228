"""Main text of web pages, found by aligning the pages of a host with each other."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.llm.common import stored

SAMPLE_PAGES = 6
DEEPEST = 200
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul""".split())
# Elements that never belong to an article.
UNSEEN = frozenset("head script style noscript template iframe button select textarea svg".split())
ASIDES = frozenset("nav footer aside".split())
# Class, id or role words that tell what a section beside or below an article is for, and words that turn them around.
ROLES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
disclaimer footer menu nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar
social sponsor sponsored subscribe toolbar widget""".split())
# Elements of which a page has one or few, known by their tag alone, and those that make up the frame of a page.
LANDMARKS = frozenset(("html", "body", "main", "article"))
FRAME_LEVELS = 3
FRAME_PARTS = re.compile(r"<!--|-->|<(/?)(div|section|main|article|script|style)\b([^>]*)", re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SECTIONS = frozenset("div section ul ol".split())
TURNED = ("no", "not", "has", "with", "without")
# Lists and tables are read whole: their constant rows and headings give the others their meaning.
WHOLE = frozenset("p table ul ol dl".split())
# Text counts as template if so many different articles have it; pages that differ less than this share hold one article.
TEMPLATE_PAGES, SAME_ARTICLE = 3, 0.1
CLOSED_BY = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}}


def element_key(tag: str, names: str) -> str:
    """Tag with the class and id names; names with digits often number the page and are left out."""
    known = () if tag in LANDMARKS else sorted({n for n in names.lower().split() if not re.search(r"\d", n)})
    return ".".join((tag, *known))


class Node:
    __slots__ = ("tag", "roles", "key", "children", "holds", "_text")

    def __init__(self, tag: str, roles: frozenset = frozenset(), names: str = ""):
        self.tag, self.roles, self.key, self.children = tag, roles, element_key(tag, names), []
        self.holds, self._text = set(), None

    @property
    def text(self) -> str:
        if self._text is None:
            parts = (c if isinstance(c, str) else "" if c.tag in UNSEEN else f" {c.text} " if c.tag in BLOCKS else c.text
                     for c in self.children)
            self._text = " ".join("".join(parts).split()) if self.tag in BLOCKS else "".join(parts)
        return self._text

    @property
    def mark(self) -> int:
        """Stands for the element's key and text."""
        data = f"{self.key}\n{' '.join(self.text.split())}".encode("utf-8", "replace")
        return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)

    def has_blocks(self) -> bool:
        return self.tag not in WHOLE and any(isinstance(c, Node) and c.tag in BLOCKS and c.tag != "br" for c in self.children)

    def steps(self) -> list[tuple[str, Node]]:
        """Child elements, each with its key and, from the second of a key on, its number."""
        seen, out = Counter(), []
        for child in self.children:
            if isinstance(child, Node):
                out.append((f"{child.key}[{seen[child.key]}]" if seen[child.key] else child.key, child))
                seen[child.key] += 1
        return out

    def is_furniture(self, inside: bool) -> bool:
        return (self.tag in UNSEEN or self.tag in ASIDES or self.tag == "form" and not self.holds
                or self.tag == "header" and not inside and "h1" not in self.holds)

    def is_named_part(self) -> bool:
        return self.tag in SECTIONS and bool(self.roles & ROLES) and not self.holds & {"h1", "main"}


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, forgiving what is left open or closed twice.

    Elements below ``DEEPEST`` levels have no nodes of their own: their text
    stands in the element at that level, with their edges as white space.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        self.open = [self.root]
        self.deeper: list[str] = []
        self.tags_deeper: Counter = Counter()

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # no known section: a comment up to the next bracket
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if len(self.open) >= DEEPEST and tag not in UNSEEN:
            if tag in BLOCKS:
                self.handle_data("\n")
            if tag not in VOID:
                self.deeper.append(tag)
                self.tags_deeper[tag] += 1
            return
        while tag in CLOSED_BY.get(self.open[-1].tag, ()):
            self.open.pop()
        if tag in BLOCKS and any(n.tag == "p" for n in self.open) and tag != "br":
            while self.open.pop().tag != "p":
                pass
        words = [re.findall(r"[a-z]+", w) for k, v in attrs if k in ("class", "id", "role") for w in (v or "").lower().split()]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id"))
        node = Node(tag, frozenset(w for name in words if name and name[0] not in TURNED for w in name), names)
        if tag in LANDMARKS or tag == "h1":
            for around in self.open:
                around.holds.add(tag)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.tags_deeper[tag]:
            closed = None
            while closed != tag:
                closed = self.deeper.pop()
                self.tags_deeper[closed] -= 1
            if tag in BLOCKS:
                self.handle_data("\n")
        elif any(n.tag == tag for n in self.open[1:]):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def page_frame(html: str | None) -> str:
    """Mark of a page's layout: its outer containers, each with the names of those around it."""
    frame, around, skipped = set(), [], None
    for part in FRAME_PARTS.finditer(html or ""):
        tag = (part[2] or part[0]).lower()
        if skipped:
            skipped = None if tag == skipped and (part[1] or tag == "-->") else skipped
        elif tag in ("<!--", "script", "style"):
            skipped = None if part[1] else "-->" if tag == "<!--" else tag
        elif tag == "-->":
            continue
        elif not part[1]:
            around.append((tag, element_key(tag, " ".join("".join(n) for n in NAMES.findall(part[3])))))
            if len(around) <= FRAME_LEVELS and not any(t in LANDMARKS for t, _ in around[:-1]):
                frame.add(" ".join(key for _, key in around))
        elif any(t == tag for t, _ in around):
            while around.pop()[0] != tag:
                pass
    return hashlib.blake2b("\n".join(sorted(frame)).encode("utf-8", "replace"), digest_size=16).hexdigest()


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Children of two elements paired by simple tree matching: most equal elements, in order; equal texts count double."""
    left, right = ([c for c in n.children if isinstance(c, Node)] for n in (a, b))
    gain = [[(x.key == y.key) * (1 + (x.text == y.text)) for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left)):
        for j in range(len(right)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if gain[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + gain[i - 1][j - 1]:
            pairs.append((left[i - 1], right[j - 1]))
            i, j = i - 1, j - 1
        elif best[i - 1][j] >= best[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def _size(node: Node) -> int:
    return sum(len(c.strip()) if isinstance(c, str) else 0 if c.is_furniture(True) else _size(c) for c in node.children)


def varying_text(a: Node, b: Node) -> int:
    """Characters of ``a`` that the aligned place of ``b`` does not repeat; furniture counts nothing."""
    same = {c.strip() for c in b.children if isinstance(c, str)}
    total = sum(len(c.strip()) for c in a.children if isinstance(c, str) and c.strip() not in same)
    partners = {id(x): y for x, y in match_trees(a, b)}
    for child in a.children:
        if isinstance(child, Node) and not child.is_furniture(True):
            total += varying_text(child, partners[id(child)]) if id(child) in partners else _size(child)
    return total


def content_slot(pages: list[Node]) -> list[str]:
    """Steps from the page to the smallest element that holds all varying text of pages with one layout.

    The path ends where text varies outside a child too, or where the child's
    place differs between the pages.
    """
    path, group = [], pages
    while len(group) > 1:
        first, others = group[0], group[1:]
        total = sum(varying_text(first, o) + varying_text(o, first) for o in others)
        pairs = [{id(x): y for x, y in match_trees(first, o)} for o in others]
        for step, child in first.steps():
            partners = [p[id(child)] for p in pairs if id(child) in p]
            if (total and child.tag in BLOCKS - {"p"} and not child.is_furniture(bool(path)) and len(partners) == len(others)
                    and sum(varying_text(child, p) + varying_text(p, child) for p in partners) == total
                    and all(any(s == step and c is p for s, c in o.steps()) for o, p in zip(others, partners))):
                path.append(step)
                group = [child, *partners]
                break
        else:
            break
    return path


def _named_parts(node: Node, inside: bool) -> list[tuple[Node, bool]]:
    """Outermost elements with a telling name, and whether each stands where articles do."""
    out = []
    for child in node.children:
        if isinstance(child, Node) and not child.is_furniture(True):
            out += [(child, inside)] if child.is_named_part() else _named_parts(child, inside or child.tag in ("article", "main"))
    return out


def side_parts(pages: list[Node]) -> set[str]:
    """Keys of named sections that the pages repeat, such as adverts and comments.

    A section that stands where articles do and holds most of the text is the
    article, whatever its name.
    """
    on, size = Counter(), Counter()
    for page in pages:
        parts = _named_parts(page, not page.holds & {"article", "main"})
        on.update({part.key for part, _ in parts})
        for part, inside in parts:
            size[part.key] += _size(part) if inside else 0
    total = sum(map(_size, pages))
    return {key for key, n in on.items() if n >= min(2, len(pages)) and 2 * size[key] <= total}


def without_parts(node: Node, parts: set[str] | None) -> Node:
    """The element without the named sections in ``parts``, or without any if that is None."""
    node.children = [c if isinstance(c, str) else without_parts(c, parts) for c in node.children
                     if isinstance(c, str) or not (c.is_named_part() and (parts is None or c.key in parts))]
    return node


def template_marks(pages: list[Node]) -> set[int]:
    """Marks of the blocks whose text is the same at the aligned place of every page."""
    different: list[Node] = []
    for page in pages:
        if all(varying_text(page, d) > SAME_ARTICLE * _size(page) for d in different):
            different.append(page)
    marks: set[int] = set()

    def compare(first: Node, others: list[Node]) -> None:
        pairs = [{id(x): y for x, y in match_trees(first, o)} for o in others]
        for _, child in first.steps() if first.has_blocks() else ():
            partners = [p[id(child)] for p in pairs if id(child) in p]
            if len(partners) == len(others):
                if all(p.text == child.text for p in partners):
                    marks.add(child.mark)
                else:
                    compare(child, partners)

    if len(different) >= TEMPLATE_PAGES:
        compare(different[0], different[1:])
    return marks


def learn(pages: list[Node]) -> tuple[list[str], list[str], list[int]]:
    """Content slot, named side parts and template blocks of pages with one layout."""
    parts = side_parts(pages)
    pages = [without_parts(page, parts) for page in pages]
    return content_slot(pages), sorted(parts), sorted(template_marks(pages))


def main_text(html: str | None, slot: list[str] | None = None, parts: list[str] | None = None,
              template: list[int] | None = None) -> str:
    """The article's text: blocks in page order joined by one space, white space inside a block made one space.

    Reads the layout's content slot, or as far towards it as the page has its
    elements. Without a slot it reads the only article, else the main element, else
    the whole page. Named sections in ``parts`` and blocks in ``template`` are left
    out. Null and empty pages have no text.
    """
    root = without_parts(parse_page(html), None if parts is None else set(parts))
    known = frozenset(template or ())
    place = root
    for step in slot or ():
        found = dict(place.steps()).get(step)
        if found is None:
            break
        place = found
    if not slot:
        articles = _outermost(root, "article")
        place = articles[0] if len(articles) == 1 else next(iter(_outermost(root, "main")), root)
    out: list[str] = []

    def walk(node: Node, inside: bool) -> None:
        blocks = bool(known) and node.has_blocks()
        for child in node.children:
            if isinstance(child, str):
                out.append(child)
            elif not child.is_furniture(inside) and not (blocks and child.mark in known):
                edge = "\n" if child.tag in BLOCKS else ""
                out.append(edge)
                walk(child, inside or child.tag in ("article", "main"))
                out.append(edge)

    walk(place, place.tag in ("article", "main"))
    return " ".join("".join(out).split())


def _outermost(node: Node, tag: str) -> list[Node]:
    inner = [c for c in node.children if isinstance(c, Node) and not c.is_furniture(True)]
    return [found for c in inner for found in ([c] if c.tag == tag else _outermost(c, tag))]


def host_column(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z]+://([^/?#]*)", 1)), F.lit(""))


def layout_column(html: str = "html"):
    def frames(pages: pd.Series) -> pd.Series:
        return pages.map(page_frame)

    return F.pandas_udf(frames, "string")(html)


def learn_wrappers(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """(host, layout, slot, parts, template) per layout of a host, from up to ``sample_pages`` of its pages with different html."""
    keys = ["host", "layout"]
    order = Window.partitionBy(*keys).orderBy("mark")
    sample = pages.where("html IS NOT NULL").select(
        host_column().alias("host"), layout_column("html").alias("layout"), "html", F.xxhash64("html").alias("mark"))
    ranks = sample.select(*keys, "mark").distinct().withColumn("rank", F.row_number().over(order))
    chosen = sample.join(ranks.where(F.col("rank") <= sample_pages), [*keys, "mark"]).dropDuplicates([*keys, "mark"])

    def induce(group: pd.DataFrame) -> pd.DataFrame:
        trees = [parse_page(h) for h in group.sort_values("mark")["html"]]
        slot, parts, template = learn(trees)
        return group[keys].iloc[:1].assign(slot=[slot], parts=[parts], template=[template])

    return chosen.groupBy(*keys).applyInPandas(
        induce, "host string, layout string, slot array<string>, parts array<string>, template array<long>")


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A host's pages of one layout are aligned as trees: what stays the same is the
    template, the element that holds all varying text is where the articles stand,
    and every page of the layout is read from there. Blocks inside it that all aligned
    pages repeat are left out, as are menus, forms, and sections named as adverts or
    comments that other pages have too. Null urls share one host; repeated rows each give a row; other columns are
    not read; an empty table gives an empty result.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series, slot: pd.Series, parts: pd.Series, template: pd.Series) -> pd.Series:
        learned = ([None if x is None else list(x) for x in row] for row in zip(slot, parts, template))
        return pd.Series([main_text(h, *row) for h, row in zip(html, learned)], dtype=object)

    wrappers = stored(learn_wrappers(pages), "wrappers")
    joined = pages.select("page_id", "url", "html", host_column().alias("host"), layout_column("html").alias("layout")).join(
        wrappers, ["host", "layout"], "left")
    return joined.select("page_id", "url", text("html", "slot", "parts", "template").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
