"""Parse HTML into a flat list of tag and text tokens, flagging boilerplate and main content."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

WORD, LINK_WORD = "#word", "#link"

# Inline elements do not end a text block, and void elements have no closing tag.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer dialog button select label template svg object video audio".split()
)
_BOILERPLATE_HINTS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead "
    "footer foot contentinfo copyright sidebar side aside complementary widget related "
    "recommended share sharing social notice cookie cookies consent gdpr alert popup modal dialog "
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo newsletter "
    "subscribe signup login search comment comments reply replies respond discussion".split()
)
_CONTENT_HINTS = frozenset("main article post entry story content".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """An HTML tag or text node.

    Attributes:
        kind: the tag name, prefixed with a slash for a closing tag; or ``WORD`` or ``LINK_WORD``.
        count: the word count of a text node; 1 for a tag.
        text: its contribution to the page text. A tag contributes a space if it ends a block.
    """

    kind: str
    count: int
    text: str


class ParsedPage(NamedTuple):
    """A page's tokens, their boilerplate mask, and the span its markup marks as content, if any.

    ``is_titled_article`` is true if the marked span is an ``<article>`` with a title, which implies
    that it is self-contained.
    """

    tokens: list[Token]
    is_furniture: list[bool]
    marked: range | None
    is_titled_article: bool = False


@dataclass
class _Element:
    name: str
    role: str | None
    start: int
    end: int = 0


def parse_page(html: str) -> ParsedPage:
    """Parse any string as HTML in linear time. Scripts and styles are skipped."""
    tokens, elements = _tokenize_html(html)
    by_role: dict[str | None, list[_Element]] = {}
    for element in elements:
        by_role.setdefault(element.role, []).append(element)

    def get_elements(*roles: str) -> list[_Element]:
        return [element for role in roles for element in by_role.get(role, ())]

    prefix_sums = _PagePrefixSums(tokens, [False] * len(tokens))
    likely_boilerplate = (
        element
        for element in get_elements("suspect")
        if not prefix_sums.is_wrapper(element)
    )
    always_boilerplate = _build_coverage_mask(
        [*get_elements("furniture"), *likely_boilerplate], len(tokens)
    )
    in_header = _build_coverage_mask(get_elements("header"), len(tokens))
    is_boilerplate = [
        always or header
        for always, header in zip(always_boilerplate, in_header, strict=True)
    ]

    candidates = [
        element
        for element in get_elements("content")
        if not is_boilerplate[element.start]
    ]
    content = _PagePrefixSums(tokens, is_boilerplate).main_of(candidates)
    if content is None:
        return ParsedPage(tokens, is_boilerplate, None)
    # The title is part of the article even when it is nested in a header.
    in_title = _build_coverage_mask(get_elements("title"), len(tokens))
    for i in (marked := range(content.start, content.end)):
        is_boilerplate[i] = always_boilerplate[i] or (in_header[i] and not in_title[i])
    has_title = any(in_title[i] and not is_boilerplate[i] for i in marked)
    return ParsedPage(
        tokens, is_boilerplate, marked, content.name == "article" and has_title
    )


class _PagePrefixSums:
    """Prefix sums of a page's token counts, for counting an element's contents in constant time."""

    def __init__(self, tokens: list[Token], ignored: list[bool]) -> None:
        self._before = {
            kind: list(
                accumulate(
                    (
                        token.count if token.kind == kind and not skip else 0
                        for token, skip in zip(tokens, ignored, strict=True)
                    ),
                    initial=0,
                )
            )
            for kind in (WORD, "h1", "main")
        }

    def is_wrapper(self, element: _Element) -> bool:
        """Return whether a suspected boilerplate element is actually a wrapper for the whole page."""
        has_title = self._held(element, "h1") > 0
        return self._held(element, "main") > 0 or (
            has_title and self._has_most_words(element)
        )

    def main_of(self, candidates: list[_Element]) -> _Element | None:
        """Return the sole article, else the smallest candidate with most words, preferring titled ones."""
        non_empty = [element for element in candidates if self._held(element, WORD)]
        articles = [element for element in non_empty if element.name == "article"]
        titled_articles = [element for element in articles if self._held(element, "h1")]
        if len(preferred := titled_articles or articles) == 1:
            return preferred[0]
        return min(
            filter(self._has_most_words, non_empty),
            key=lambda element: (
                not self._held(element, "h1"),
                element.end - element.start,
            ),
            default=None,
        )

    def _has_most_words(self, element: _Element) -> bool:
        return 2 * self._held(element, WORD) > self._before[WORD][-1]

    def _held(self, element: _Element, kind: str) -> int:
        return self._before[kind][element.end] - self._before[kind][element.start]


def _tokenize_html(html: str) -> tuple[list[Token], list[_Element]]:
    """Return the tokens and the elements that have a role. Unclosed elements end with their parent."""
    tokens: list[Token] = []
    role_elements: list[_Element] = []
    stack = [_Element("", None, 0)]
    depth = Counter({"": 1})

    def add_text(raw: str) -> None:
        text = unescape(_truncate_char_references(raw))
        tokens.append(Token(LINK_WORD if depth["a"] else WORD, len(text.split()), text))

    def close_element(name: str) -> None:
        while depth[name]:
            element = stack.pop()
            element.end = len(tokens)
            depth[element.name] -= 1
            if element.name == name:
                return

    pos = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            add_text(html[pos : match.start()])
        pos = match.end()
        _, slash, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        is_opening = (
            not slash
            and name not in _VOID_TAGS
            and not attributes.endswith(('"/', " /"))
        )
        if is_opening and name not in _INLINE_TAGS:
            close_element("p")
        if is_opening and name == stack[-1].name and name in _SIBLING_CLOSED_TAGS:
            close_element(name)
        tokens.append(Token(slash + name, 1, "" if name in _INLINE_TAGS else " "))
        if slash:
            close_element(name)
        elif is_opening and attributes != "/":
            stack.append(
                element := _Element(
                    name, _classify_element(name, attributes), len(tokens) - 1
                )
            )
            depth[name] += 1
            if element.role:
                role_elements.append(element)
    add_text(html[pos:])
    close_element("")
    return tokens, role_elements


def _truncate_char_references(text: str) -> str:
    """Truncate decimal character references to eight digits, already beyond any valid code point.

    Python refuses to parse integers with thousands of digits.
    """
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text


def _classify_element(name: str, attributes: str) -> str | None:
    if name in _BOILERPLATE_TAGS:
        return "furniture"
    hints: set[str] = set()
    if attributes and name not in ("html", "body", "main"):
        attrs = {
            key.lower(): value for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return "furniture"
        hint_text = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        hints = {
            hint.lower()
            for hint in _HINT_WORD_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", hint_text)
            )
        }
    if name == "h1":
        return "title"
    if name == "form" or not hints.isdisjoint(_BOILERPLATE_HINTS):
        return "suspect"
    if name == "header" or "header" in hints:
        return "header"
    return (
        "content"
        if name in _CONTENT_HINTS or not hints.isdisjoint(_CONTENT_HINTS)
        else None
    )


def _build_coverage_mask(elements: Iterable[_Element], length: int) -> list[bool]:
    deltas = [0] * (length + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
