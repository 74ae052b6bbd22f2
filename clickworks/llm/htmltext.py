"""Main text of web pages, found by scoring the tree of elements.

Paragraphs give points for length and commas to the elements around them, which are
discounted by the share of their text that is in links. The best element and those of its
siblings that read like it are kept. Elements marked as page furniture are left out, unless
the page's text turns out to be inside them. A page is read in one pass over its tags, with a stack
of open elements, so unclosed elements and very deep nesting are harmless.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from clickworks.llm.tables import map_batches, texts_of

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)|<[!?][^>]*+>", re.DOTALL)
#: The end of a tag, or an attribute's name with the quote that opens its value or the value itself.
_ATTRIBUTE = re.compile(r"""[\s/]*+(?:(>)|([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:(["'])|([^\s>]*+)))?+)""")

#: Elements whose content is code or data and never text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "canvas", "object"}
#: Elements that are page furniture, unless they hold the page's text.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "br", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that end when one of the given elements begins inside them.
CLOSED_BY = {
    "p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
#: Words in class, id or role that mark furniture.
UNLIKELY = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|combx|comments?|complementary|contentinfo|cookies?|consent|"
    r"disqus|disclaimer|foot|footer|gdpr|header|hidden|masthead|menu|modal|nav\w*|newsletter|notice|outbrain|pager|"
    r"pagination|popup|promo\w*|related|replies|respond|rss|share|sharing|shoutbox|sidebar|signup|skyscraper|social|"
    r"sponsor\w*|subscribe|tags|toolbar|widget|navigation|search|alert|reply|taboola)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Names that describe an article or a wrapper rather than say what it is, such as "category-social" or "has-sidebar".
DESCRIBING = re.compile(r"(?<!\S)(?:category|tag|type|format|status|has|with|without|no)-\S+", re.IGNORECASE)
#: Names of an article's own head.
OWN_HEAD = re.compile(r"\S*header\S*", re.IGNORECASE)

#: Weight of the points of marked elements. Layout words also mark wrappers of whole pages;
#: what is named for other text rarely holds the article. Comments and adverts, however many,
#: count only on pages that have no other text.
LAYOUT_WEIGHT, OTHER_TEXT_WEIGHT, FOREIGN_TEXT_WEIGHT = 0.75, 0.1, 1e-9
FOREIGN_TEXT = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|combx|comments?|disqus|outbrain|replies|reply|respond|shoutbox|sponsor\w*|taboola)(?:$|[\s_-])",
    re.IGNORECASE,
)
LAYOUT = re.compile(
    r"(?:^|[\s_-])(?:breadcrumbs?|foot|footer|header|masthead|menu|nav\w*|search|sidebar|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE
)


def _read_tag(html: str, at: int) -> tuple[int, str]:
    """Where the tag whose name ends at `at` ends, and its class, id and role; -1 if it never ends.

    A quote that never closes is an ordinary character, so that its tag ends at the next ">".
    """
    named = []
    while found := _ATTRIBUTE.match(html, at):
        at = found.end()
        if found[1]:
            return at, " ".join(named)
        value = found[4]
        if found[3]:
            close = html.find(found[3], at)
            if close < 0:
                return html.find(">", at) + 1 or -1, " ".join(named)
            value, at = (at, close), close + 1
        if value and found[2].lower() in ("class", "id", "role"):
            named.append(value if found[4] else html[slice(*value)])
    return -1, ""


class _Element:
    __slots__ = ("tag", "parent", "score", "chars", "linked", "mark", "weight", "order")

    def __init__(self, tag: str, parent: "_Element | None", weight: float, order: int):
        """`weight` is under 1 for furniture; `mark` is the nearest such element, from this one upwards."""
        self.tag, self.parent, self.order = tag, parent, order
        self.mark = self if weight < 1 else parent and parent.mark
        self.weight = min(weight, parent.weight) if parent else weight
        self.score = self.chars = self.linked = 0.0


def _weight(tag: str, named: str, in_article: bool) -> float:
    """1, or less if the element's tag or names mark it as furniture."""
    if tag in FURNITURE:
        return LAYOUT_WEIGHT if tag == "form" else OTHER_TEXT_WEIGHT
    named = DESCRIBING.sub("", named)
    if in_article:
        named = OWN_HEAD.sub("", named)
    if tag not in ("html", "body", "article", "main") and named and UNLIKELY.search(named):
        if FOREIGN_TEXT.search(named):
            return FOREIGN_TEXT_WEIGHT
        return LAYOUT_WEIGHT if LAYOUT.search(named) else OTHER_TEXT_WEIGHT
    return LAYOUT_WEIGHT if tag == "header" and not in_article else 1.0


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, linked / len(text)))


def _joined(pieces: list[tuple[_Element, str, bool]]) -> tuple[_Element, str, int] | None:
    """Container, text and number of characters in links of a block; None if it has no text."""
    text = " ".join(unescape("".join(piece for _, piece, _ in pieces)).split())
    if not text:
        return None
    owner = pieces[0][0]
    while owner.parent and owner.tag not in BLOCKS:
        owner = owner.parent
    return owner, text, sum(len(piece) for _, piece, in_link in pieces if in_link)


def _visible(blocks: list[list[tuple[_Element, str, bool]]]) -> list[tuple[_Element, str, int]]:
    """The blocks without what is in furniture.

    Text is counted for the nearest marked element around it. If one of them has more
    points than the text outside of all, it and the marked elements around it are no furniture.
    """
    points: dict[_Element | None, float] = {None: 0.0}
    for pieces in blocks:
        for mark in {top.mark: None for top, _, _ in pieces}:
            found = _joined([p for p in pieces if p[0].mark is mark])
            if found and (len(found[1]) >= 25 or found[0].tag == "p"):
                points[mark] = points.get(mark, 0.0) + _points(*found[1:]) * (mark.weight if mark else 1)
    shown = {None}
    mark = max(points, key=points.get)
    while mark:
        shown.add(mark)
        mark = mark.parent.mark
    kept = ([p for p in pieces if p[0].mark in shown] for pieces in blocks)
    return [found for pieces in kept if pieces and (found := _joined(pieces))]


def _blocks(html: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """Elements in page order, and the visible blocks: container, text and number of its characters in links."""
    root = _Element("", None, 1.0, 0)
    stack, elements, blocks = [root], [root], []
    open_tags: dict[str, int] = {}
    parts: list[tuple[_Element, str, bool]] = []
    at = 0

    def flush() -> None:
        if parts:
            blocks.append(parts.copy())
            parts.clear()

    def pop() -> None:
        open_tags[stack.pop().tag] -= 1

    last_tag = html.rfind(">") + 1
    quotes = True
    while at < len(html):
        found = _TOKEN.search(html, at, last_tag) if at < last_tag else None
        stop = found.start() if found else len(html)
        if stop > at:
            parts.append((stack[-1], html[at:stop], bool(open_tags.get("a"))))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        end, named = _read_tag(html, at) if quotes else (-1, "")
        if end < 0:
            # The tag never ends outside quotes: from here on they do not count, so that no text is read twice.
            quotes, end = False, html.find(">", at) + 1
        at = end
        if tag in BLOCKS:
            flush()
        if found[1]:
            if open_tags.get(tag):
                while stack[-1].tag != tag:
                    pop()
                pop()
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].tag, ()):
            pop()
        if tag in CLOSED_BY["p"] and open_tags.get("p"):
            # A paragraph also ends when formatting inside it was left open.
            while open_tags["p"]:
                pop()
        if tag in VOID or html[at - 2] == "/" and tag not in BLOCKS:
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
            continue
        element = _Element(tag, stack[-1], _weight(tag, named, bool(open_tags.get("article"))), len(elements))
        stack.append(element)
        elements.append(element)
        open_tags[tag] = open_tags.get(tag, 0) + 1
    flush()
    return elements, _visible(blocks)


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, joined by line ends; empty if the page has none.

    Character references are decoded and white space inside a block becomes one space.
    """
    elements, blocks = _blocks(html or "")
    if not blocks:
        return ""
    for owner, text, linked in blocks:
        holder = owner.parent if owner.tag in ("p", "pre", "td", "li", "blockquote") and owner.parent else owner
        points = _points(text, linked)
        if len(text) >= 25 or owner.tag == "p":
            holder.score += points
            if holder.parent:
                holder.parent.score += points / 2
        owner.chars += len(text)
        owner.linked += min(linked, len(text))
    for element in reversed(elements):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    worth = lambda e: e.score * (1 - e.linked / e.chars) if e.chars else 0.0
    best = max(elements, key=lambda e: (worth(e), e.tag in ("article", "main"), -e.order))
    if worth(best) <= 0:
        best = elements[0]
    around = best
    while around.parent:
        # An article spread over sections is one article.
        around = around.parent
        if around.tag in ("article", "main"):
            best = around
            break
    kept, least = {best}, max(10.0, worth(best) / 5)
    if best.tag not in ("article", "main"):
        for element in elements:
            if element.parent is best.parent and element is not best and element.chars:
                reads = element.tag in ("p", "h1", "h2", "h3") and element.linked < 0.25 * element.chars
                if worth(element) >= least or reads:
                    kept.add(element)
    inside: dict[_Element, bool] = {}
    for element in elements:
        inside[element] = element in kept or element.parent is not None and inside[element.parent]
    loose = best.parent is not None and best.tag not in ("article", "main")
    return "\n".join(
        text for owner, text, linked in blocks if inside[owner] or loose and owner is best.parent and 2 * linked < len(text)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; n_chars counts the code points of the text.

    A null, empty or text-free page gives an empty text. Each row is handled alone, so
    repeated rows give repeated results.
    """

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html) for html in texts_of(batch, "html")]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id bigint, url string, text string, n_chars bigint")
