"""HTML tokenizer that parses a page into tag and text tokens, along with their enclosing elements.

Parsing runs in linear time and tolerates unclosed, unmatched and truncated tags.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags grouped by layout and nesting rules.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Inline elements that may contain block-level elements.
WIDGET_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)

IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Number of characters counted as one word in writing systems without spaces.
LONG_WORD_LENGTH = 12


class Element:
    """An HTML element with content statistics. ``block`` is the nearest block-level ancestor, or the element itself.

    ``names`` holds the lowercase words of its id, each class and its role. ``declares`` is ``article`` or ``main``
    if its tag name or role marks it as one.
    """

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", number: int
    ):
        values = (
            {
                key.lower(): "".join(value)
                for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
            }
            if attributes
            else {}
        )
        identifiers = (
            " ".join(values.get(key, "") for key in ("id", "class", "role")).split()
            if values
            else ()
        )
        self.name = tag
        self.parent = parent
        self.number = number
        self.names = [
            [word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(identifier)]
            for identifier in identifiers
        ]
        self.declares = next(
            (role for role in ("main", "article") if role in (tag, values.get("role"))),
            None,
        )
        self.is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).lower().replace(" ", "")
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.in_link = (
            tag == "a" and "href" in values or bool(parent and parent.in_link)
        )
        self.in_article = self.declares == "article" or bool(
            parent and parent.in_article
        )
        self.words = self.link_words = self.links = 0
        self.has_headline, self.has_main, self.has_breaks = (
            tag == "h1",
            self.declares == "main",
            False,
        )
        self.has_paragraph = tag == "p"

    @property
    def prose_words(self) -> int:
        return self.words - self.link_words

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Token(NamedTuple):
    """A tag or text token. ``kind`` is e.g. ``<p`` or ``</p`` for tags, and ``link`` or the block's tag name for text."""

    kind: str
    element: Element
    text: str | None = None
    words: int = 0


class Page:
    """A parsed page, with its tokens and elements in document order."""

    def __init__(self, html: str | None):
        self.elements = [Element("html", "", None, 0)]
        self.tokens: list[Token] = []
        self._parse(html or "")
        self._add_up()

    def _parse(self, html: str) -> None:
        current, open_tags = self.elements[0], Counter()

        def close_current() -> None:
            nonlocal current
            self.tokens.append(Token(f"</{current.name}", current))
            open_tags[current.name] -= 1
            current = current.parent

        def close_through(element: Element) -> None:
            while current is not element.parent:
                close_current()

        for text, _, slash, tag, attributes in zip_longest(
            *[iter(MARKUP_PATTERN.split(html))] * 5
        ):
            if text:
                self._add_text(unescape(text), current)
            if not tag:
                continue
            tag = tag.lower()
            if slash and open_tags[tag]:
                while current.name != tag:
                    close_current()
                close_current()
            elif not slash or tag in ("p", "br"):
                if _is_implicitly_closed_by(current, tag):
                    close_through(current.block)
                ignore_attributes = (
                    tag in HEADING_TAGS
                    or tag in ("html", "body")
                    or open_tags["pre"]
                    or open_tags["code"]
                )
                element = Element(
                    tag,
                    "" if ignore_attributes else attributes,
                    current,
                    len(self.elements),
                )
                self.elements.append(element)
                self.tokens.append(Token(f"<{tag}", element))
                current.block.has_breaks |= tag == "br" or tag in BLOCK_TAGS
                if (
                    tag not in VOID_TAGS
                    and not slash
                    and not f" {attributes}".endswith(('"/', "'/", " /"))
                ):
                    current = element
                    open_tags[tag] += 1

    def _add_text(self, text: str, element: Element) -> None:
        parts = text.split()
        n_words = max(len(parts), len("".join(parts)) // LONG_WORD_LENGTH)
        self.tokens.append(
            Token(
                "link" if element.in_link else element.block.name,
                element,
                text,
                n_words,
            )
        )
        if n_words > 1 or any(map(str.isalnum, text)):
            element.words += n_words
            element.link_words += n_words * element.in_link

    def _add_up(self) -> None:
        for element in reversed(self.elements[1:]):
            parent = element.parent
            parent.words += element.words
            parent.link_words += element.link_words
            parent.links += element.links + (element.name == "a")
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main
            parent.has_paragraph |= element.has_paragraph


def _is_implicitly_closed_by(current: Element, tag: str) -> bool:
    """Return whether a start tag implicitly closes the open block, as a new paragraph or list item does."""
    if (
        current.name in WIDGET_TAGS
        or current.is_hidden
        and current is not current.block
    ):
        return False
    is_text_only = current.block.name == "p" or current.block.name in HEADING_TAGS
    return (
        is_text_only
        and tag in BLOCK_TAGS
        or current.block.name in CLOSED_BY_SIBLING.get(tag, ())
    )


def blocks(
    tokens: list[Token], excluded: Container[Element] = ()
) -> list[tuple[str, range]]:
    """Return the whitespace-normalized text and token index range of each block outside the ``excluded`` elements.

    A block ends at any block-level tag or at two consecutive line breaks.
    """
    text_blocks = []
    parts = []
    start = 0
    after_break = False
    for index, token in enumerate([*tokens, None]):
        if token and token.text is not None:
            if token.element not in excluded:
                parts.append(token.text)
            after_break &= not token.words
        elif token and token.kind == "<br" and not after_break:
            parts.append(" ")
            after_break = True
        elif (
            not token
            or token.kind == "<br"
            or token.element.name in BLOCK_TAGS
            and token.element.parent not in excluded
        ):
            if text := " ".join("".join(parts).split()):
                text_blocks.append((text, range(start, index)))
            parts, start, after_break = [], index + 1, False
    return text_blocks
