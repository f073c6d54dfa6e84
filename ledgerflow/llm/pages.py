"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned by simple tree
matching, which pairs nodes of equal label in order, level by level, so that
most nodes are paired. The aligned tree records for every node on how many
pages it occurs and whether its text stays the same. Nodes with constant text
are template, nodes with varying text are slots for content.

Templates of a host are learned in parts: each task aligns the pages of a host
it happens to read, and the parts are aligned with each other, so a host may
hold any share of the pages. Repeated siblings are one node of the template,
which keeps it small however long pages are.

Slots also vary where they hold menus, adverts or comments; elements whose tag,
role, class or id says so are left out, as is everything that is not shown.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Elements that are never part of an article's text.
SKIPPED = frozenset("head script style noscript template nav header footer aside form menu dialog button select "
                    "textarea iframe object svg canvas audio video map".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu form".split())
# Parts of class names that mark menus, notices, adverts and comments.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|"
    r"side-?bar|aside|widgets?|cookies?|consent|gdpr|notices?|notification|alert|popup|modal|overlay|newsletter|"
    r"subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|comments?|replies|respond|"
    r"disqus|pagination|pager|copyright|legal|hidden)(?:$|[\s_-])", re.IGNORECASE)
# Classes of adverts and comments within an article; other names say nothing there.
NOT_OF_ARTICLE = re.compile(r"(?:^|\s)(?:ads?|advert|advertisement|sponsored|comments?|replies|respond|disqus)(?:$|\s)", re.IGNORECASE)
# Class names and ids of parts whose articles are comments or teasers, not the page's own.
OTHER_ARTICLES = re.compile(r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|side-?bar|widgets?|related|recommended|"
                            r"comments?|replies|respond|disqus)(?:$|[\s_-])")
# Elements that may stand in a head; any other ends it.
IN_HEAD = frozenset("head title base link meta style script noscript template".split())
# Elements closed by the start of another: those that a new one of the kind ends.
ENDS = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
        "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
        "option": frozenset(["option"])}
CONTAINERS = frozenset("ul ol dl table div section article main body blockquote".split())

# A node is template if its text is the same on this share of at least so many pages.
CONSTANT = 0.8
PAGES = 5
# Blocks nested deeper than this belong to the block around them.
DEPTH = 100
# Children of a template node beyond which rare ones are dropped; hosts a task holds at a time.
WIDTH = 100
HOSTS = 2000


class Node:
    __slots__ = ("label", "names", "skipped", "by_name", "tag", "parts", "in_article")

    def __init__(self, tag: str, attributes: dict[str, str | None], in_article: bool = False):
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        self.tag, self.names, self.label = tag, names.lower(), f"{tag}.{names.lower()}" if names else tag
        self.skipped = (tag in SKIPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true"
                        or (attributes.get("role") or "").lower() in SKIPPED_ROLES)
        self.in_article = in_article or tag in ("article", "main")
        marks = NOT_OF_ARTICLE if in_article else SKIPPED_NAMES
        self.by_name = (not self.skipped and tag not in ("html", "body", "article", "main")
                        and bool(marks.search(attributes.get("class") or "")))
        self.skipped |= self.by_name
        self.parts: list[Node | str] = []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in IN_HEAD and tag != "html":
            self._end_head()
        if tag in ("html", "body"):
            return
        ended = ENDS.get(tag)
        if ended or tag not in INLINE and tag not in VOID:
            # A block ends an open paragraph; list items and cells end their like.
            ended = ended or ENDS["p"]
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in ended:
                    del self.open[i:]
                    break
                if self.open[i].tag in CONTAINERS:
                    break
        node = Node(tag, dict(attributes), self.open[-1].in_article)
        self.open[-1].parts.append(node)
        if tag in ("article", "main") and not any(OTHER_ARTICLES.search(n.names) for n in self.open):
            # What holds the page's article is shown, whatever its name.
            for around in self.open:
                around.skipped &= not around.by_name
        if tag not in VOID:
            self.open.append(node)

    def _end_head(self) -> None:
        # The end tag of a head may be omitted.
        if len(self.open) > 1 and self.open[1].tag == "head" and not any(n.tag in ("title", "template") for n in self.open):
            del self.open[1:]

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            # An end tag of a phrase does not close the block around it.
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._end_head()
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """DOM tree of a page; missing end tags are supplied."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def shown(node: Node) -> tuple[str, list]:
    """A block as its label and its parts in order: texts and nested blocks.

    Phrases belong to the text around them, white space is made single, and
    skipped elements are left out.
    """
    def end_text(parts: list, run: list[str]) -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            parts.append(text)

    # A stack of its own, since pages may nest deeper than Python calls.
    top: list = []
    around = [(iter(node.parts), top, [], 0, True)]
    while around:
        items, parts, run, depth, own = around[-1]
        for item in items:
            if isinstance(item, str):
                run.append(item)
            elif item.skipped:
                continue
            elif item.tag in INLINE:
                around.append((iter(item.parts), parts, run, depth, False))
                break
            elif item.tag in VOID:
                run.append(" ")
            else:
                end_text(parts, run)
                inner = parts
                if depth < DEPTH:
                    parts.append((item.label, inner := []))
                around.append((iter(item.parts), inner, [], depth + 1, True))
                break
        else:
            around.pop()
            if own:
                end_text(parts, run)
    return node.label, top


# A template node is [label, pages, text, lead, children]: on how many pages it
# occurs, its most frequent own text, and how many more pages have that text
# than another one.
def page_template(block: tuple[str, list]) -> list:
    """Template of a single page; siblings of equal label are one node."""
    texts, children = [], {}
    for part in block[1]:
        if isinstance(part, str):
            texts.append(part)
        else:
            own = page_template(part)
            known = children.get(own[0])
            if known is None:
                children[own[0]] = own
            else:
                # Merging keeps one text of each child, so the digest covers those of the repeated node.
                known[2] = _digest(known[2] + own[2] + (json.dumps(own[4]) if own[4] else ""))
                known[4] = align(known, own)[4]
                for child in known[4]:
                    child[1] = child[3] = 1
    return [block[0], 1, _digest("\n".join(texts)), 1, list(children.values())]


def _digest(text: str) -> str:
    if len(text) <= 24:
        return text
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=12).hexdigest()


def _match(first: list, second: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of nodes: how many nodes can be paired, and the pairs of the lists."""
    m, n = len(first), len(second)
    most = [[0] * (n + 1) for _ in range(m + 1)]
    for i in range(m - 1, -1, -1):
        for j in range(n - 1, -1, -1):
            best = max(most[i + 1][j], most[i][j + 1])
            if first[i][0] == second[j][0]:
                own = 1 + (_match(first[i][4], second[j][4])[0] if first[i][4] and second[j][4] else 0)
                best = max(best, own + most[i + 1][j + 1])
            most[i][j] = best
    pairs, i, j = [], 0, 0
    while i < m and j < n:
        if most[i][j] == most[i + 1][j]:
            i += 1
        elif most[i][j] == most[i][j + 1]:
            j += 1
        else:
            pairs.append((i, j))
            i, j = i + 1, j + 1
    return most[0][0], pairs


def align(first: list, second: list) -> list:
    """Merge two templates whose roots have the same label."""
    label, pages, text, lead, children = first
    if text == second[2]:
        lead += second[3]
    elif lead >= second[3]:
        lead -= second[3]
    else:
        text, lead = second[2], second[3] - lead
    pages += second[1]
    merged, i, j = [], 0, 0
    for a, b in [*_match(children, second[4])[1], (len(children), len(second[4]))]:
        merged += children[i:a] + second[4][j:b]
        if a < len(children):
            merged.append(align(children[a], second[4][b]))
        i, j = a + 1, b + 1
    if len(merged) > WIDTH:
        # Nodes this rare cannot be constant; they would let a template grow with its pages.
        merged = [c for c in merged if c[1] * WIDTH > pages]
    return [label, pages, text, lead, merged]


def _varies(node: list) -> bool:
    return not _constant(node) or any(_varies(c) for c in node[4])


def _constant(node: list) -> bool:
    return node[1] >= PAGES and node[3] >= (2 * CONSTANT - 1) * node[1]


def _same(own: list, known: list) -> bool:
    """Whether a page has the template's most frequent text in a node and all below it."""
    if own[2] != known[2]:
        return False
    pairs = _match(own[4], known[4])[1]
    return len(pairs) == len(own[4]) and all(_same(own[4][i], known[4][j]) for i, j in pairs)


def extract(block: tuple[str, list], template: list | None) -> list[str]:
    """Texts of a page in order, without those that are the template's constant text beside varying parts."""
    pairs: dict[str, list] = {}
    differ: set[int] = set()
    if template is not None:
        own = page_template(block)
        matched = _match(own[4], template[4])[1]
        pairs = {own[4][i][0]: template[4][j] for i, j in matched}
        differ = {id(template[4][j]) for i, j in matched if not _same(own[4][i], template[4][j])}
    varying = {id(c) for c in pairs.values() if _varies(c)}
    out = []
    for part in block[1]:
        if isinstance(part, str):
            out.append(part)
            continue
        known = pairs.get(part[0])
        if known is None or id(known) in varying or id(known) in differ or not varying:
            out += extract(part, known)
    return out


def _articles(block: tuple[str, list]) -> list[tuple[str, list]]:
    """Outermost elements that a page declares as its article or main part."""
    if block[0].split(".")[0] in ("article", "main"):
        return [block]
    return [a for part in block[1] if not isinstance(part, str) for a in _articles(part)]


def main_text(html: str | None, template: list | None) -> str:
    """Article text of a page, its blocks joined by one space."""
    if not html:
        return ""
    page = shown(parse(html))
    declared = _articles(page)
    if declared:
        # The page says itself what its article is, so constant parts of it belong to it.
        return " ".join(text for article in declared for text in extract(article, None))
    return " ".join(extract(page, template))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, list] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            own = page_template(shown(parse(html.as_py())))
            known[host] = align(known[host], own) if host in known else own
            if len(known) >= HOSTS:
                yield _as_rows(known)
                known = {}
    yield _as_rows(known)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, merged = None, None
    for batch in batches:
        for host, template in zip(batch.column("host").to_pylist(), batch.column("template").to_pylist()):
            if host != now and now is not None:
                yield _as_rows({now: merged})
            merged = align(merged, json.loads(template)) if host == now else json.loads(template)
            now = host
    if now is not None:
        yield _as_rows({now: merged})


def _as_rows(known: dict[str, list]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(known), pa.string()),
                            pa.array([json.dumps(t) for t in known.values()], pa.string())], ["host", "template"])


def learn_templates(pages: DataFrame) -> DataFrame:
    """One row per host with its template; ``pages`` has host and html."""
    schema = "host string, template string"
    parts = pages.where("html is not null and host is not null").mapInArrow(_learn, schema)
    # First merge a host's parts in several tasks, then their results.
    salted = parts.withColumn("salt", F.pmod(F.xxhash64("template"), F.lit(32)))
    some = salted.repartition("host", "salt").sortWithinPartitions("host", "salt").select("host", "template")
    return (some.mapInArrow(_merge, schema).repartition("host").sortWithinPartitions("host")
            .mapInArrow(_merge, schema)).checkpoint()


@F.arrow_udf(StringType())
def _main_text(html: pa.Array, template: pa.Array) -> pa.Array:
    read: dict[str | None, list | None] = {None: None}
    out = []
    for page, raw in zip(html, template.to_pylist()):
        if raw not in read:
            read[raw] = json.loads(raw)
        out.append(main_text(page.as_py(), read[raw]))
    return pa.array(out, pa.string())


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add ``text`` (the article of each page) and ``n_chars`` (its code points) to ``pages``.

    A page that declares an article or main element has its text from there.
    A null page is empty and an empty page has an empty text. Pages without a
    host, and hosts of fewer than five pages, are read without a template.
    Columns named text or n_chars are replaced.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col(url_column), r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    templates = learn_templates(pages.select(host.alias("host"), F.col(html_column).alias("html")))
    templates = templates.select(F.col("host").alias("_template_host"), F.col("template").alias("_template"))
    joined = pages.join(templates, host == F.col("_template_host"), "left")
    text = joined.withColumn("text", _main_text(F.col(html_column), F.col("_template")))
    return text.withColumn("n_chars", F.length("text").cast("long")).drop("_template_host", "_template")
