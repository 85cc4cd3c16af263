"""Main text of web pages, by wrappers inferred from pages of one host.

The pages of a host are token streams from one or a few templates. Their
common template is inferred as a union-free regular expression: streams are
aligned block by block; a run of blocks that repeats becomes a repeated group,
a block that only some pages have becomes optional, and text that differs
becomes a slot, while text that stays the same belongs to the template. Partial
wrappers are inferred per batch and then merged per host, so no task holds the
pages of a whole host.

The wrapper tells where the article is: in the innermost element that holds the
headline's slot and most of the text in slots. A page's main text is what it has
there, without the parts that tags or names tell to be menus, forms, adverts or
reader comments. A heading that all articles of a host share stays, as it lies
within. Where fewer than ``EVIDENCE`` different pages of a host are known, or a
page lacks that element, the main text is all that tags and names don't exclude.

Defined results for odd input: null or empty html gives an empty text; a null
url belongs to a host of its own; unclosed or stray tags are repaired; repeated
rows are extracted each; an empty table gives an empty result.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.joins import join_small
from churnlake.operators.ordering import scratch_table

# A tag's attributes. Outside quotes they hold no "<", so that a tag that is never
# closed costs no more than the way to the next one.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
#: Most characters that a title with markup in it may have.
TITLE_CHARS = 1000
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>script|style|noscript|template|svg|iframe|textarea|select)\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<title\b{_ATTRIBUTES}>(?:[^<]*+</title\s*>|.{{0,{TITLE_CHARS}}}?</title\s*>|[^<]*)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attrs>{_ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NOT_LETTERS = re.compile(r"[^a-z]+")
#: Tags that run within a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img input ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br del".split()
)
#: Tags that an opening tag of the same group ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Tags that open no element. The head is one, as its end tag may be left out; what it holds is hidden by itself.
VOID = frozenset("head hr meta link base col embed source track area param".split())
#: Parts of a page that are not the article, by tag and by whole names in class, id or role.
OUTSIDE_TAGS = frozenset("nav footer aside form button dialog menu".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar widget footer header masthead comment comments disqus replies cookie cookies consent notice notices alert "
    "popup modal newsletter subscribe signup login search share sharing social related recommended pagination pager".split()
)
#: Words that with one of the above still name such a part: "top-menu", "comment-list".
PLACES = "top bottom left right main site page global primary secondary".split()
PARTS = "list box bar area block links buttons form items posts articles".split()
OUTSIDE_NAMES = OUTSIDE_WORDS.union(
    (f"{a}-{b}" for a in PLACES for b in OUTSIDE_WORDS), (f"{a}-{b}" for a in OUTSIDE_WORDS for b in [*PARTS, *OUTSIDE_WORDS])
)
#: Tags whose elements hold a single block of text or a part of a list or table.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th figure figcaption address".split())
HEADLINES = ("h1", "h2", "h3")
#: Different pages that must show a part of a host's wrapper before it counts.
EVIDENCE = 5


class Element:
    """An element of a page: its tag, and its label, which adds its names."""

    __slots__ = ("tag", "label")

    def __init__(self, tag: str, names: str):
        self.tag, self.label = tag, f"{tag} {names.replace('/', '-')}".strip()


def blocks(html: str) -> Iterator[tuple[tuple[Element, ...], str]]:
    """(path, text) of every block of text in page order; the path holds the
    elements around the block, from the outermost on."""
    path: list[Element] = []
    parts: list[str] = []

    def flush():
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(path), text

    for m in TOKEN.finditer(html):
        if m["text"] is not None:
            parts.append(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag in ("br", "img", "input"):
                parts.append(" ")
            continue
        yield from flush()
        open_tags = [e.tag for e in path]
        if m["close"]:
            if tag in open_tags:
                del path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        if open_tags and open_tags[-1] == "p":
            path.pop()
            open_tags.pop()
        while open_tags and open_tags[-1] in ENDED_BY.get(tag, ()):
            path.pop()
            open_tags.pop()
        if tag not in VOID:
            names = " ".join(filter(None, (g for found in NAMES.findall(m["attrs"]) for g in found))).lower()
            path.append(Element(tag, names))
    yield from flush()


def label_of(path: tuple[Element, ...]) -> str:
    return "/".join(e.label for e in path)


@lru_cache(4096)
def named_outside(label: str, in_article: bool) -> bool:
    """Whether an element's names say that it is not the article. A header
    within the article belongs to it."""
    names = {NOT_LETTERS.sub("-", name).strip("-") for name in label.split()[1:]} & OUTSIDE_NAMES
    return any(not (in_article and name.endswith("header")) for name in names)


def around_article(page: list[tuple[tuple[Element, ...], str]]) -> set[Element]:
    """The page's article and main element with all elements around them: the
    longest of each, but an article with less than half of the main element's
    text is a part of the page like a reader's comment."""
    size: dict[Element, int] = {}
    paths: dict[Element, tuple[Element, ...]] = {}
    for path, text in page:
        for depth, e in enumerate(path, 1):
            if e.tag in ("article", "main"):
                size[e] = size.get(e, 0) + len(text)
                paths[e] = path[:depth]
    longest = {tag: max((e for e in size if e.tag == tag), key=size.get, default=None) for tag in ("article", "main")}
    article, main = longest["article"], longest["main"]
    if article and main and 2 * size[article] < size[main]:
        article = None
    return {*paths.get(article, ()), *paths.get(main, ())}


def outside(path: tuple[Element, ...], around: set[Element] = frozenset(), in_article: bool = False) -> bool:
    """Whether a block lies in a part of the page that is not the article.
    Names of the elements in ``around`` don't count."""
    for e in path:
        if e.tag in OUTSIDE_TAGS or (e.tag == "header" and not in_article):
            return True
        if e.tag not in ("html", "body") and e not in around and named_outside(e.label, in_article):
            return True
        in_article |= e.tag in ("article", "main")
    return False


# A wrapper is a list of items [label, optional, repeated, text, pages, chars]: the
# path of a block, whether some pages lack it, whether it repeats, its text's
# hash while all pages agree (else null, a slot), a few of the pages that show it,
# and the length of its text on all pages.


def _join(a: list, b: list) -> list:
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] if a[3] == b[3] else None, sorted({*a[4], *b[4]})[:EVIDENCE], a[5] + b[5]]


def fold(items: list[list]) -> list[list]:
    """Turn runs that repeat, of one to three blocks, into repeated groups."""
    for width in (1, 2, 3):
        out: list[list] = []
        at = 0
        while at < len(items):
            group, after = items[at : at + width], at + width
            labels = [x[0] for x in group]
            while [x[0] for x in items[after : after + width]] == labels:
                group = [_join(g, x) for g, x in zip(group, items[after : after + width])]
                after += width
            if after > at + width:
                out += [[label, optional, True, *rest] for label, optional, _, *rest in group]
                at = after
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def align(a: list[list], b: list[list]) -> list[list]:
    """One wrapper for both: blocks that match are joined; on a mismatch the
    nearer block that both have ends the optional part."""
    out: list[list] = []
    i = j = 0
    later_a: dict[str, list[int]] = {}
    later_b: dict[str, list[int]] = {}
    for later, items in ((later_a, a), (later_b, b)):
        for k in range(len(items) - 1, -1, -1):
            later.setdefault(items[k][0], []).append(k)

    def following(later: dict[str, list[int]], label: str, at: int) -> int | None:
        places = later.get(label, [])
        while places and places[-1] < at:
            places.pop()
        return places[-1] if places else None

    while i < len(a) and j < len(b):
        if a[i][0] == b[j][0]:
            out.append(_join(a[i], b[j]))
            i, j = i + 1, j + 1
            continue
        in_b, in_a = following(later_b, a[i][0], j), following(later_a, b[j][0], i)
        if in_a is not None and (in_b is None or in_a - i <= in_b - j):
            out.append([a[i][0], True, *a[i][2:]])
            i += 1
        else:
            out.append([b[j][0], True, *b[j][2:]])
            j += 1
    out += [[x[0], True, *x[2:]] for x in [*a[i:], *b[j:]]]
    return fold(out)


def wrapper_of(html: str) -> list[list]:
    """The wrapper of a single page."""
    page = xxhash.xxh32_intdigest(html)
    return fold([[label_of(path), False, False, xxhash.xxh64_hexdigest(text), [page], len(text)] for path, text in blocks(html)])


def template_text(wrapper: list[list]) -> dict[str, str]:
    """Path and text hash of blocks that hold the same text on every page,
    where enough different pages show it."""
    return {label: text for label, _, _, text, pages, _ in wrapper if text and len(pages) >= EVIDENCE}


def article_place(wrapper: list[list]) -> tuple[str, str | None] | None:
    """The paths of the element that holds the article and of its headline, told
    by the wrapper's slots. None if too few different pages show any."""
    slots = [(label, chars) for label, _, _, text, pages, chars in wrapper if text is None and len(pages) >= EVIDENCE]
    # Named parts like long reader comments don't compete, unless all is in one.
    # A header does, as it may hold the headline.
    elements = lambda label: tuple(Element(*e.partition(" ")[::2]) for e in label.split("/"))
    slots = [s for s in slots if not outside(elements(s[0]), in_article=True)] or slots
    headings = [(label.rsplit("/", 1)[-1].split()[0], at, label) for at, (label, _) in enumerate(slots)]
    headline = min((h for h in headings if h[0] in HEADLINES), default=(None,) * 3)[2]
    total = sum(chars for _, chars in slots)
    place: list[str] = []
    while True:
        within: dict[str, int] = {}
        for label, chars in slots:
            path = label.split("/")
            if path[: len(place)] == place and len(path) > len(place):
                within[path[len(place)]] = within.get(path[len(place)], 0) + chars
        most = max(within, key=within.get, default=None)
        if most is None or 2 * within[most] <= total or most.split()[0] in TEXT_TAGS:
            break
        if headline and headline.split("/")[: len(place) + 1] != [*place, most]:
            break
        place.append(most)
    return ("/".join(place), headline) if place else None


def in_place(page: list[tuple[tuple[Element, ...], str]], place: str, headline: str | None) -> list[str]:
    """The article's blocks on a page: those in the elements at ``place`` that
    have a headline, or else in the longest one. Empty if the page has none."""
    depth = place.count("/") + 1
    found: dict[Element, list[tuple[tuple[Element, ...], str]]] = {}
    for path, text in page:
        if len(path) >= depth and label_of(path[:depth]) == place:
            found.setdefault(path[depth - 1], []).append((path, text))
    chosen = [part for part in found.values() if any(label_of(path) == headline for path, _ in part)]
    chosen = chosen or sorted(found.values(), key=lambda part: -sum(len(text) for _, text in part))[:1]
    # The headline's own header belongs to the article, that of a whole site doesn't.
    tags = {e.split()[0] for e in place.split("/")} | {"main" for e in (headline or "").split("/")[depth:] if e.startswith("header")}
    inside = not tags.isdisjoint(("article", "main"))
    return [text for part in chosen for path, text in part if not outside(path[depth:], in_article=inside)]


def article_region(own: list[tuple[Element, ...]]) -> Element | None:
    """The innermost element around all blocks that are a page's own text; what
    holds a single block, like a paragraph, is no region. None: the whole page."""
    region = None
    shortest = min(own, key=len, default=())
    for depth, e in enumerate(shortest):
        if e.tag in TEXT_TAGS or any(path[depth] is not e for path in own):
            break
        region = e
    return region


def main_text(html: str, template: dict[str, str], place: tuple[str, str | None] | None = None) -> str:
    """The blocks of the article, with two line feeds between them."""
    page = list(blocks(html))
    if place:
        article = in_place(page, *place)
        if article:
            return "\n\n".join(article)
    around = around_article(page)
    page = [(path, text) for path, text in page if not outside(path, around)]
    if template:
        constant = [template.get(label_of(path)) == xxhash.xxh64_hexdigest(text) for path, text in page]
        inside = [any(e.tag in ("article", "main") for e in path) for path, _ in page]
        if any(constant) and not any(inside):
            region = article_region([path for (path, _), same in zip(page, constant) if not same])
            inside = [region is None or region in path for path, _ in page]
        page = [block for block, same, within in zip(page, constant, inside) if within or not same]
    return "\n\n".join(text for _, text in page)


def compiled_wrapper(wrapper: list[list]) -> str | None:
    """What extraction needs of a wrapper, as JSON; null if that is nothing."""
    template, place = template_text(wrapper), article_place(wrapper)
    return json.dumps([template, place]) if template or place else None


def host_templates(pages: DataFrame, salt: int = 64) -> DataFrame:
    """(host, template) from ``pages`` (host, html). Batches give partial
    wrappers; those of a host are merged in up to ``salt`` groups, then in one."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str | None, list] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                mine = wrapper_of(html.as_py() or "")
                wrappers[host] = align(wrappers[host], mine) if host in wrappers else mine
            yield rows(wrappers)
            wrappers = {}

    def rows(wrappers: dict) -> pa.RecordBatch:
        texts = [json.dumps(w) for w in wrappers.values()]
        part = pa.array([xxhash.xxh32_intdigest(t) % salt for t in texts], pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), part, pa.array(texts, pa.string())], ["host", "part", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        whole: list | None = None
        for text in sorted(table["wrapper"].to_pylist()):
            whole = json.loads(text) if whole is None else align(whole, json.loads(text))
        return table.slice(0, 1).set_column(2, "wrapper", pa.array([json.dumps(whole)]))

    schema = "host string, part int, wrapper string"
    some = pages.select("host", "html").mapInArrow(infer, schema).groupBy("host", "part").applyInArrow(merge, schema)
    whole = some.groupBy("host").applyInArrow(merge, schema)
    compile_all = F.arrow_udf(
        lambda w: pa.array([compiled_wrapper(json.loads(x)) for x in w.to_pylist()], pa.string()), "string"
    )
    return scratch_table(whole.select("host", compile_all("wrapper").alias("template")), "templates")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in column ``out``, which
    replaces a column already called so."""
    host = F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    keyed = pages.withColumn("__host", host)
    templates = host_templates(keyed.select(F.col("__host").alias("host"), F.col(html).cast("string").alias("html")))
    useful = templates.where("template IS NOT NULL").withColumnRenamed("host", "__host").withColumnRenamed("template", "__template")

    def extract(texts: pa.Array, templates: pa.Array) -> pa.Array:
        known = {t: json.loads(t) for t in templates.unique().to_pylist() if t}
        return pa.array([main_text(x.as_py() or "", *known.get(t.as_py(), ({},))) for x, t in zip(texts, templates)], pa.string())

    joined = join_small(keyed, useful, "__host", how="left", size=F.length("__template"))
    return joined.withColumn(out, F.arrow_udf(extract, "string")(F.col(html).cast("string"), "__template")).select(
        *[F.col(f"`{c}`") for c in pages.columns if c != out], out
    )
