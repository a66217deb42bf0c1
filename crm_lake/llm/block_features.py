"""Features for classifying each block of a page as main content or boilerplate."""

import math
import re
from collections import Counter

from crm_lake.llm.html_blocks import Block, Element

MARKUP_FEATURES = ("constant", "in_furniture", "in_article", "in_story", "is_headline")
TEXT_FEATURES = ("length", "link_share", "ends_sentence", "sounds_like_notice")

# Tags and class, id and role tokens that usually indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "rail recommended related replies reply search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags teaser toolbar topbar widget".split()
)
# Class and id tokens that usually indicate main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes that describe a page's features or topic rather than the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOTICE = re.compile(
    r"©|cookie|all rights reserved|privacy policy|subscribe|sign up|log in|advertisement|sponsored"
)
_NOTICE_CHARACTERS = 300
_PARAGRAPH_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_TYPICAL_BLOCK_LENGTH = 120


def block_features(
    elements: list[Element], blocks: list[Block]
) -> list[tuple[float, ...]]:
    """Return each block's feature vector: MARKUP_FEATURES followed by TEXT_FEATURES."""
    h1_ancestors = _with_ancestors(
        block.container for block in blocks if block.container.tag == "h1"
    )
    boilerplate = _find_boilerplate(elements, blocks, h1_ancestors)
    content_root = _find_content_root(
        elements,
        [block for block in blocks if block.holder not in boilerplate],
        h1_ancestors,
    )
    content_elements = _select_subtrees(
        elements, lambda element: element is content_root
    )
    article_elements = _select_subtrees(
        elements, lambda element: element.tag in ("article", "main")
    )
    return [
        (
            1.0,
            block.holder in boilerplate,
            block.container in article_elements,
            block.container in content_elements,
            block.container.tag == "h1",
            min(1.0, max(-2.5, math.log(len(block.text) / _TYPICAL_BLOCK_LENGTH))),
            block.link_share,
            block.text[-1] in ".!?…。",
            len(block.text) < _NOTICE_CHARACTERS
            and _NOTICE.search(block.text.lower()) is not None,
        )
        for block in blocks
    ]


def _tokenize_names(element: Element) -> set[str]:
    if not element.names or element.tag in ("html", "body"):
        return set()
    return {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", element.names))
    }


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _subtree_text_lengths(elements: list[Element], blocks: list[Block]) -> Counter:
    totals = Counter()
    for block in blocks:
        totals[block.container] += _non_link_length(block)
    for element in reversed(elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _with_ancestors(elements) -> set[Element]:
    """Return the elements and their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _select_subtrees(elements: list[Element], predicate) -> set[Element]:
    """Return the elements matching `predicate` and their descendants."""
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_boilerplate(
    elements: list[Element], blocks: list[Block], h1_ancestors: set[Element]
) -> set[Element]:
    """Find boilerplate subtrees, excluding wrappers of the whole article and the header containing its headline."""
    text_lengths = _subtree_text_lengths(elements, blocks)
    main_ancestors = _with_ancestors(
        element for element in elements if element.tag == "main"
    )
    article_elements = _select_subtrees(
        elements, lambda element: element.tag == "article"
    )

    def is_boilerplate(element: Element) -> bool:
        if not element.names and element.tag not in _BOILERPLATE_TAGS:
            return False
        words = _tokenize_names(element)
        markers = words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
        if element in h1_ancestors and markers == {"header"}:
            return not (element in article_elements or words & _CONTENT_WORDS)
        is_wrapper = element in main_ancestors or (
            element in h1_ancestors
            and 2 * text_lengths[element] > text_lengths[elements[0]]
        )
        return bool(markers) and not is_wrapper

    return _select_subtrees(elements, is_boilerplate)


def _find_content_root(
    elements: list[Element], blocks: list[Block], h1_ancestors: set[Element]
) -> Element | None:
    """Find the closest container of the most non-link text, expanded to its article or matching sibling sections."""
    scores = Counter()
    for block in blocks:
        parent = (
            block.container.parent
            if block.container.tag in _PARAGRAPH_TAGS
            else block.container
        )
        scores[parent] += _non_link_length(block)
        scores[parent.parent or parent] += _non_link_length(block) / 2

    def score_candidate(element: Element) -> float:
        has_content_hint = element.tag in ("article", "main") or bool(
            _tokenize_names(element) & _CONTENT_WORDS
        )
        return (
            scores[element]
            * (1 + (element in h1_ancestors))
            * (1 + has_content_hint / 2)
            * (1 + 3 * (element.tag == "article"))
        )

    if (best := max(scores, key=score_candidate, default=None)) is None:
        return None
    if articles := [
        element for element in _with_ancestors([best]) if element.tag == "article"
    ]:
        return max(articles, key=lambda element: element.depth)
    text_lengths = _subtree_text_lengths(elements, blocks)
    matching_siblings = (
        node
        for node in elements
        if (node.parent, node.tag, node.names) == (best.parent, best.tag, best.names)
    )
    is_section = (
        best not in h1_ancestors
        and sum(text_lengths[node] for node in matching_siblings)
        > 1.2 * text_lengths[best]
    )
    return (
        best.parent
        if is_section or best.tag in ("ul", "ol", "dl", "blockquote")
        else best
    )
