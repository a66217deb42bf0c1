"""Extract a page's visible text blocks and their enclosing elements using the standard library HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that a start tag implicitly closes, innermost first. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects integer strings with thousands of digits, and no code point is that large.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. `names` holds its class, id and role. Only the root has no `parent`."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    is_hidden: bool = False
    is_link: bool = False


@dataclass
class Block:
    """A run of text in a block-level `container`. `holder` is the inline element wrapping all of it, if any."""

    text: str
    link_share: float
    container: Element
    holder: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (parents first) and non-blank blocks in document order. Tolerates malformed markup."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def tree_distance(a: Element, b: Element) -> int:
    """Return the number of edges between two elements."""
    distance = 0
    while a is not b:
        a, b, distance = (
            (a.parent, b, distance + 1)
            if a.depth >= b.depth
            else (a, b.parent, distance + 1)
        )
    return distance


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [Element("root")], []
        self._current, self._containers, self._open = (
            self.elements[0],
            self.elements[:1],
            Counter(),
        )
        self._pieces = []
        self._holders = set()
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row separate paragraphs.
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS and not (
            self._current.is_hidden and self._current.tag not in _BLOCK_TAGS
        ):
            self.end_block()
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._containers[-1].tag == end_tag:
                    self.handle_endtag(end_tag)
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                if not element.is_hidden:
                    self.end_block()
                self._containers.pop()
            self._current = element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._current.is_hidden:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._holders.add(self._current)
            self._linked += len(data.strip()) * self._current.is_link
            self._after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; some versions of the base class raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._holders:
            text = " ".join("".join(self._pieces).split())
            container = self._containers[-1]
            holder = next(iter(self._holders)) if len(self._holders) == 1 else container
            if text:
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), container, holder)
                )
        self._pieces, self._holders, self._linked = [], set(), 0

    def _enter(self, tag: str, attributes: dict) -> None:
        parent = self._current
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._current = Element(
            tag, names, parent, parent.depth + 1, parent.is_hidden or is_hidden, is_link
        )
        self.elements.append(self._current)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._containers.append(self._current)
