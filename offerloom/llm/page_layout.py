"""Detect a page's likely article and boilerplate elements, and assign each token to a zone.

Boilerplate detection combines several features. An element's tag, the words in its names, its links and its prose all
contribute log-odds, so that a section named "side-effects" is kept while a container named "side" is dropped.
"""

from collections import Counter
from collections.abc import Container, Iterator, Mapping

from offerloom.llm.html_tokens import HEADING_TAGS, WIDGET_TAGS, Element, Page, Token

# Tags, and words in an id, class or role, that suggest boilerplate. The ambiguous words also occur in articles.
BOILERPLATE_TAGS = WIDGET_TAGS | {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
BOILERPLATE_WORDS = (
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo sidebar signup sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
AMBIGUOUS_BOILERPLATE_WORDS = "dialog foot header recommended related replies reply respond search share sharing side social".split()
ARTICLE_WORDS = frozenset("article entry post story".split())
# A class like "has-sidebar" or "comments-open" describes the page rather than the element itself.
MODIFIERS = frozenset("category has no tag with without".split())
STATES = frozenset({"open", "closed", "enabled"})

# Prior log-odds of each feature. An element is boilerplate if their sum exceeds the threshold.
PRIOR_ODDS = {
    "hidden": 99.0,
    **{f"<{name}": 20.0 for name in BOILERPLATE_TAGS},
    **{
        f"{prefix} {word}": 10.0
        for word in BOILERPLATE_WORDS
        for prefix in ("called", "mentions")
    },
    **{
        f"{prefix} {word}": log_odds
        for word in AMBIGUOUS_BOILERPLATE_WORDS
        for prefix, log_odds in (("called", 8.0), ("mentions", 4.0))
    },
    "mostly links": 8.0,
    "paragraphs": -4.0,
    "section": -2.0,
    "table part": -6.0,
    "in a sentence": -9.0,
}
BOILERPLATE_THRESHOLD = 3.0

CONTAINER_TAGS = frozenset("article body center div form html main td".split())
TABLE_PART_TAGS = frozenset("caption tfoot th thead tr".split())
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8
HEADLINE_BONUS = 3
ARTICLE_LENGTH = 60


def extract_boilerplate_features(element: Element) -> set[str]:
    """Return the features that may indicate an element is boilerplate."""
    names = [
        words
        for words in element.names
        if words and words[0] not in MODIFIERS and words[-1] not in STATES
    ]
    features = {
        f"{'mentions' if words[1:] else 'called'} {word}"
        for words in names
        for word in words
    }
    if element.name in BOILERPLATE_TAGS:
        features.add(f"<{element.name}")
    if element.in_article or any(ARTICLE_WORDS.intersection(words) for words in names):
        features -= {"<header", "called header", "mentions header"}
    if element.is_hidden:
        features.add("hidden")
    if _is_mostly_links(element):
        features.add("mostly links")
    return features


def _is_mostly_links(element: Element) -> bool:
    """Check for several links with high link density, or a div with only link text. Prose paragraphs don't count."""
    if (
        element.declares
        or element.has_headline
        or element.has_paragraph
        and element.prose_words
    ):
        return False
    if element.links >= MENU_LINKS:
        return (
            element.link_words >= MENU_LINK_SHARE * element.words
            and element.name not in ("html", "body")
        )
    return element.name == "div" and element.link_words == element.words > 0


def _iter_prose_features(element: Element) -> Iterator[str]:
    if element.has_paragraph and element.prose_words > element.link_words:
        yield "paragraphs"
    if element.name == "section":
        yield "section"
    if element.name in TABLE_PART_TAGS and element.prose_words:
        yield "table part"
    if element.block.name == "p" and element.block.prose_words > element.prose_words:
        yield "in a sentence"


class Layout:
    """A page and its boilerplate elements (``furniture``), classified with the given feature log-odds."""

    def __init__(self, page: Page, log_odds: Mapping[str, float] = PRIOR_ODDS):
        def is_likely_boilerplate(element: Element) -> bool:
            features = extract_boilerplate_features(element)
            return (
                bool(features)
                and sum(
                    log_odds.get(feature, 0)
                    for feature in (*features, *_iter_prose_features(element))
                )
                > BOILERPLATE_THRESHOLD
            )

        self.page = page
        candidates = {
            element
            for element in page.elements
            if is_likely_boilerplate(element) and not self._wraps_article(element)
        }
        self.furniture = self._within(candidates)
        if misclassified := self._lost_article():
            self.furniture = self._within(
                candidates.difference(misclassified.lineage())
            )

    def _within(self, roots: Container[Element]) -> set[Element]:
        subtree_elements = set()
        for element in self.page.elements:
            if element in roots or element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _wraps_article(self, element: Element) -> bool:
        words = element.prose_words
        total_words = self.page.elements[0].prose_words
        if (
            element.has_headline
            and (words >= ARTICLE_LENGTH or 2 * words > total_words)
            and element.name != "header"
        ):
            return True
        return (
            element.has_main
            or element.name == "form"
            and words == total_words >= ARTICLE_LENGTH
        )

    def _lost_article(self) -> Element | None:
        """Find a title or declared article classified as boilerplate by names alone, if no other article is plausible.

        Its container must hold far more prose than the remaining content, and be a titled, declared article or come first.
        """
        if not self.furniture or any(
            element.declares == "article" for element in self._declared()
        ):
            return None
        content_tokens = self._readable()
        content_words = sum(token.words for token in content_tokens)
        first_prose = next(
            (x.element.number for x in content_tokens if x.kind not in HEADING_TAGS),
            len(self.page.elements),
        )
        containers: dict[Element, Element | None] = {}
        for element in sorted(self.furniture, key=lambda element: element.number):
            is_definite_boilerplate = (
                element.name in BOILERPLATE_TAGS
                and not element.in_article
                or element.is_hidden
            )
            container = containers[element] = (
                None
                if is_definite_boilerplate
                else containers.get(element.parent, element)
            )
            signals = (
                element.name in ("h1", "h2"),
                element.in_article,
                container and container.number < first_prose,
            )
            if (
                container
                and container.prose_words > 2 * content_words
                and sum(signals) >= 2
            ):
                return element
        return None

    def _readable(self) -> list[Token]:
        return [
            x
            for x in self.page.tokens
            if x.words and x.kind != "link" and x.element not in self.furniture
        ]

    def _declared(self) -> list[Element]:
        return [
            x
            for x in self.page.elements
            if x.declares and x.words and x not in self.furniture
        ]

    def densest(self) -> Element:
        """Return the container whose own paragraphs have the most words, preferring one near the headline."""
        containers = {}
        for element in self.page.elements:
            is_paragraph = element.name in ("div", "td") and not element.has_breaks
            is_container = element.name in CONTAINER_TAGS and not is_paragraph
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        word_counts, headline = Counter(), None
        for token in self._readable():
            word_counts[containers[token.element]] += token.words
            headline = headline or (
                containers[token.element] if token.kind == "h1" else None
            )

        def score(element: Element) -> int:
            return word_counts[element] * (
                HEADLINE_BONUS
                if headline and headline in (element, element.parent)
                else 1
            )

        return max(word_counts, key=score, default=self.page.elements[0])

    def marked(self) -> Element | None:
        """Return the element that the markup declares as the article or main content, if any."""
        declared = self._declared()
        articles = [element for element in declared if element.declares == "article"]
        for candidates in (
            [element for element in articles if element.has_headline],
            articles,
        ):
            if len(candidates) == 1:
                return candidates[0]
        return (
            next((x for x in self.densest().lineage() if x.declares), None)
            if declared
            else None
        )

    def zones(self, marked: Element | None) -> list[str]:
        """Return each token's zone: ``marked`` or ``unmarked``, or ``dense`` or ``sparse`` if no element is marked.

        Boilerplate is ``inset`` inside the main element and ``chrome`` outside. That element's own tags count as outside.
        """
        main_element, inner, outer = (
            (marked, "marked", "unmarked")
            if marked
            else (self.densest(), "dense", "sparse")
        )
        zone = {None: outer}
        for element in self.page.elements:
            is_inside = element is main_element or zone[element.parent] in (
                inner,
                "inset",
            )
            if element in self.furniture:
                zone[element] = "inset" if is_inside else "chrome"
            else:
                zone[element] = inner if is_inside else outer
        return [
            outer if x.element is main_element and x.text is None else zone[x.element]
            for x in self.page.tokens
        ]
