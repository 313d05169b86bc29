"""Main text of web pages by tag-path ratios.

Every run of text between block tags is a node with a root-to-leaf tag path. Unlinked text and
punctuation are summed per path and divided by its nodes: prose paths score high, menus and
captions low. The lowest element around the prose is the container; everything in it stays, so
headings, lists, code and short paragraphs of an article are kept. Elsewhere only prose stays.

Elements and class names that by convention hold no article text (menus, notices, adverts,
forms) are left out, except on pages where most text lies under such a name: there the name
says nothing. Comments are left out unless the page has nothing else.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.3  # of the page's mean score; paths from there on are prose
MOST_LINKED = 0.8  # share of a path's text inside links
LONG = 200  # characters; a longer block is no more prose than one of this length
AROUND = 0.95  # of the prose lies in the container; a stray notice does not widen it
MOST_NAMED = 0.8  # of the page's text; a name over as much says nothing
ARTICLE_SHARE = 0.2  # of the page's text; an article element with as much is no teaser

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^<>"'])*+|[^>]*)>""", re.S | re.I)
DEEPEST = 64  # open elements; those further down count as neighbours, as in browsers
_UNCLOSED = re.compile(r"<!--(?!.*-->\Z).*|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b(?!.*</\1\s*>\Z).*", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

# Elements that do not start a new line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# Elements and words of class, id and role that hold no article text.
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form head menu nav".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split())
# Names that never hold an article, however much of a short page is under them.
FIRM_NAMES = frozenset(f"<{tag}>" for tag in ("button", "dialog", "footer", "menu", "nav"))
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# One block of an article, however long, and not the article.
BLOCKS = HEADINGS | frozenset("blockquote dd dl dt figure li ol p pre ul".split())
# An open element of the same group ends where another one starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}


@dataclass(frozen=True)
class _Element:
    tag: str
    number: int  # from the top of the page
    names: frozenset[str]  # of this element, that by convention hold no article text
    in_article: bool


@dataclass
class _Node:
    elements: tuple[_Element, ...]
    text: str
    linked: int  # characters in links
    path: tuple[str, ...]
    within: frozenset[int]  # numbers of the elements

    @property
    def plain(self) -> int:
        return len(self.text) - self.linked


def _aside_names(tag: str, attributes: str, inside_article: bool) -> frozenset[str]:
    if tag in ASIDE_TAGS or (tag == "header" and not inside_article):
        return frozenset([f"<{tag}>"])
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return frozenset()
    # A block of text is named by whole words only: a paragraph may well be about market-share.
    words = str.split if tag in BLOCKS else _WORDS.findall
    return ASIDE_WORDS.intersection(w for m in _NAMES.finditer(attributes) for w in words((m[1] or m[2] or m[3] or "").lower()))


def _nodes(page: str) -> list[_Node]:
    """Every text node of the page."""
    found, parts = [], []
    stack = [_Element("", 0, frozenset(), False)]
    linked = links = number = at = 0

    def end_node() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(_Node(tuple(stack), text, min(linked, len(text)), tuple(e.tag for e in stack),
                               frozenset(e.number for e in stack)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            if links:
                linked += len(text)

    last = page.rfind(">") + 1  # no tag ends after it, so none is looked for
    for token in _TOKEN.finditer(page, 0, last):
        add(page[at : token.start()])
        at = token.end()
        if at == last and _UNCLOSED.fullmatch(token[0]):
            at = len(page)
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if token[2] else 1
            continue
        end_node()
        if token[2]:
            place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if place:
                del stack[place:]
        elif tag not in VOID:
            if stack[-1].tag == "p":
                stack.pop()
            closes = SIBLINGS.get(tag, ())
            while stack[-1].tag in closes:
                stack.pop()
            number += 1
            if len(stack) > DEEPEST:
                stack.pop()
            inside = stack[-1].in_article
            stack.append(_Element(tag, number, _aside_names(tag, token[4], inside), inside or tag in ("article", "main")))
    add(page[at:])
    end_node()
    return found


def _without_asides(nodes: list[_Node]) -> list[_Node]:
    """Nodes under no name that holds no article text; all nodes if there are no others."""
    names = [frozenset().union(*(e.names for e in n.elements)) for n in nodes]
    own = [(n, named) for n, named in zip(nodes, names) if not named & COMMENT_WORDS]
    whole = sum(n.plain for n, _ in own)
    articles = Counter()
    for n, _ in own:
        articles.update({e.number: n.plain for e in n.elements if e.tag == "article"})
    article, held = max(articles.items(), key=lambda a: a[1], default=(0, 0))
    if held < ARTICLE_SHARE * whole:
        article, held = 0, whole
    under, inner = Counter(), Counter()  # text under each name: of the page, and of the article by names inside it
    for n, named in own:
        under.update(dict.fromkeys(named, n.plain))
        if article in n.within:
            inner.update(dict.fromkeys(frozenset().union(*(e.names for e in n.elements if e.number >= article)), n.plain))
    empty = {name for name in under if under[name] > MOST_NAMED * whole or 2 * inner[name] > held} - FIRM_NAMES
    kept = [n for n, named in own if named <= empty or (
        article and article in n.within and all(e.names <= empty for e in n.elements if e.number >= article))]
    return kept or [n for n, _ in own] or nodes


def _container(nodes: list[_Node], prose: list[_Node]) -> int:
    """The lowest element around the prose that is more than one block or one of several sections."""
    held, blocks = Counter(), Counter()
    for n in prose:
        held.update({e.number: min(n.plain, LONG) for e in n.elements})
    for n in nodes:
        blocks.update(e.number for e in n.elements)
    # Elements are numbered from the top, so the last one that holds enough is the lowest.
    lowest = max(e for e, n in held.items() if n >= AROUND * held[0])
    line = next(n.elements for n in prose if lowest in n.within)
    at = next(k for k, e in enumerate(line) if e.number == lowest)
    while at and (blocks[line[at].number] < 2 or any(e.tag in BLOCKS for e in line[: at + 1])):
        at -= 1

    def has_sections(at: int) -> bool:
        """Whether elements beside this one, of the same tag, have a heading and prose as well."""
        def beside(some: list[_Node]) -> set[int]:
            return {n.elements[at].number for n in some if len(n.elements) > at and n.elements[at - 1] == line[at - 1]
                    and n.elements[at].tag == line[at].tag and n.elements[at] != line[at]}
        return bool(beside(prose) & beside([n for n in nodes if n.elements[-1].tag in HEADINGS]))

    while at and has_sections(at):
        at -= 1
    return line[at].number


def main_text(page: str | None) -> str:
    """The article text of a page, one block per line; empty when there is none."""
    nodes = _without_asides(_nodes(page or ""))
    if not nodes:
        return ""
    paths: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0, 0, 0])
    for n in nodes:
        part = min(1.0, LONG / len(n.text))
        for k, x in enumerate((1, n.plain * part, len(_PUNCTUATION.findall(n.text)) * part, len(n.text), n.linked)):
            paths[n.path][k] += x
    score = {path: length / count * (1 + marks / count) ** 0.5 for path, (count, length, marks, _, _) in paths.items()}
    weight = sum(t[1] for t in paths.values())
    level = sum(score[path] * t[1] for path, t in paths.items()) / weight if weight else 0.0
    prose = [n for n in nodes if score[n.path] >= THRESHOLD * level and paths[n.path][4] <= MOST_LINKED * paths[n.path][3]]
    if not prose:
        return ""
    container = _container(nodes, prose)
    chosen = {id(n) for n in prose}
    kept, begun = [], False
    for n in nodes:
        inside = container in n.within
        # Links before any heading or other text of the container are a menu.
        begun = begun or (inside and (n.elements[-1].tag in HEADINGS or n.linked <= MOST_LINKED * len(n.text)))
        if id(n) in chosen or (inside and begun):
            kept.append(n.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    ``pages`` has page_id, url and html; other columns are ignored. A null or empty html
    gives an empty text. Rows are independent, so nulls and repeats in other columns stay.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
