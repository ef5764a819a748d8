"""Article text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often similar tokens fall within the article on labelled
pages. The same pages are used to learn which tags and names indicate boilerplate. One linear scan finds the token span
with the highest total score, and any boilerplate inside that span is excluded from the text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit

from offerloom.llm.frames import sample_per_class
from offerloom.llm.html_tokens import BLOCK_TAGS, Page, blocks
from offerloom.llm.page_layout import PRIOR_ODDS, Layout, extract_boilerplate_features
from offerloom.llm.words import map_chunks

MAX_TRAINING_PAGES = 2_000
# Penalty for a tag that never occurs within an article, relative to the score of a word that always does.
TAG_COST = 3.25
MIN_WEIGHT = 1e-4
# Prior probability that a token in each zone is content, and the prior's strength as a pseudo-count of tokens.
ZONE_PRIORS = {
    "marked": 0.99,
    "inset": 0.99,
    "dense": 0.95,
    "sparse": 0.1,
    "unmarked": 0.0,
    "chrome": 0.0,
}
PRIOR_TOKENS = 20
# A boilerplate feature's log-odds are updated once it appears on this many pages. The update is capped so that labels
# alone never make it outweigh paragraphs of prose.
CLUE = "clue"
FEWEST_CLUE_PAGES = 10
LARGEST_SHIFT = 6.0
ARTICLE_MARKUP_PATTERN = re.compile(
    r"""(?i)(</?)(?:article|main)(?=[\s/>])|(\srole\s*=\s*["']?)(?:article|main)\b"""
)
KNOWN_TAGS = BLOCK_TAGS | {"a", "b", "br", "em", "i", "img", "span", "strong"}
TOKEN_KINDS = frozenset(
    start + name for name in KNOWN_TAGS for start in ("", "<", "</")
) | {"link"}


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total token counts per zone and token kind, plus the log-odds of each boilerplate feature.

    The defaults are the priors.
    """

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    clue_odds: Mapping[str, float] = field(default_factory=PRIOR_ODDS.copy)

    def weight(self, zone: str, kind: str) -> float:
        """Return the score of a tag, or the per-word score of a text token."""
        article_count, total_count = self.counts.get((zone, kind), (0, 0))
        is_headline = zone == "sparse" and kind.lstrip("</") == "h1"
        prior = ZONE_PRIORS["dense" if is_headline else zone]
        content_prob = (article_count + PRIOR_TOKENS * prior) / (
            total_count + PRIOR_TOKENS
        )
        return (
            -TAG_COST * max(1 - content_prob, MIN_WEIGHT)
            if kind.startswith("<")
            else max(content_prob, MIN_WEIGHT)
        )

    def article(self, html: str | None) -> str:
        """Return the text of the page's highest-scoring token span."""
        page = Page(html)
        layout = Layout(page, self.clue_odds)
        features = [
            (zone, token.kind)
            for token, zone in zip(page.tokens, layout.zones(layout.marked()))
        ]
        weights = {
            (zone, kind): self.weight(zone, _normalise_kind(kind))
            for zone, kind in set(features)
        }
        counts = (1 if token.text is None else token.words for token in page.tokens)
        best_span = find_max_subarray(
            weights[feature] * count for feature, count in zip(features, counts)
        )
        return "\n\n".join(
            text for text, _ in blocks(page.tokens[best_span], layout.furniture)
        )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the highest positive sum, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_total:
            best_span, best_total = slice(start, i + 1), total
    return best_span


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Sample up to ``max_pages`` pages and return ``html`` with a ``main_text`` label derived from article markup.

    These weak labels substitute for hand labelling, and are null for pages without such markup. The markup is removed
    from ``html`` to prevent label leakage, so that the model generalises to pages that lack it.
    """

    def extract_marked_text(html: str | None) -> str | None:
        layout = Layout(Page(html))
        if not (marked := layout.marked()):
            return None
        article_tokens = [
            token
            for token, zone in zip(layout.page.tokens, layout.zones(marked))
            if zone in ("marked", "inset")
        ]
        return "\n\n".join(text for text, _ in blocks(article_tokens, layout.furniture))

    def strip_article_markup(html: str | None) -> str | None:
        return html and ARTICLE_MARKUP_PATTERN.sub(r"\1\2div", html)

    sampled_ids = sample_per_class(
        pages.select("page_id", lit(0).alias("any")), "page_id", "any", max_pages
    )
    sampled_pages = pages.select("page_id", "html").join(
        broadcast(sampled_ids), "page_id", "left_semi"
    )
    return sampled_pages.select(
        _map_pages(strip_article_markup)("html"),
        _map_pages(extract_marked_text)("html"),
    ).toDF("html", "main_text")


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit weights by counting tokens and boilerplate features inside and outside the article.

    ``main_text`` holds one block per line, and pages where it is null or empty are skipped. Tokens on a page with
    article markup are counted twice: once using the markup and once ignoring it.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for html, main_text in (
            pair for batch in batches for pair in zip(batch["html"], batch["main_text"])
        ):
            if main_text.as_py():
                page = Page(html.as_py())
                layout, labelled_blocks = Layout(page), {
                    " ".join(line.split()) for line in main_text.as_py().splitlines()
                }
                counts.update(
                    (CLUE, *feature_label)
                    for feature_label in _label_features(
                        layout, labelled_blocks
                    ).items()
                )
                for marked in {layout.marked(), None}:
                    zones = layout.zones(marked)
                    article_span = _find_article_span(layout, zones, labelled_blocks)
                    counts.update(
                        (zone, _normalise_kind(token.kind), i in article_span)
                        for i, (token, zone) in enumerate(zip(page.tokens, zones))
                    )
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                ["zone", "kind", "within", "n"],
            )

    partial_counts = labelled_pages.select("html", "main_text").mapInArrow(
        count_features, "zone string, kind string, within boolean, n long"
    )
    totals = partial_counts.groupBy("zone", "kind").agg(
        expr("sum(if(within, n, 0))"), F.sum("n").alias("seen")
    )
    token_counts, log_odds = {}, dict(PRIOR_ODDS)
    for zone, kind, article_count, total_count in totals.filter(
        f"zone != '{CLUE}' OR seen >= {FEWEST_CLUE_PAGES}"
    ).collect():
        if zone == CLUE:
            shift = math.log((total_count - article_count + 1) / (article_count + 1))
            log_odds[kind] = log_odds.get(kind, 0) + max(
                -LARGEST_SHIFT, min(shift, LARGEST_SHIFT)
            )
        else:
            token_counts[zone, kind] = article_count, total_count
    return TokenWeights(token_counts, log_odds)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's article.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. Null,
    empty and boilerplate-only pages produce an empty string. Each row is processed in full and independently. If
    several spans have the same score, the first is used.
    """
    return pages.withColumn("text", _map_pages(weights.article)("html")).drop("html")


def _normalise_kind(kind: str) -> str:
    """Map unknown token kinds to a fallback kind, so that custom tags cannot grow the model without bound."""
    return (
        kind if kind in TOKEN_KINDS else "<other" if kind.startswith("<") else "other"
    )


def _label_features(layout: Layout, labelled_blocks: set[str]) -> dict[str, bool]:
    """Map each boilerplate feature on a page to whether any element with that feature contains labelled text."""
    tokens = layout.page.tokens
    spans = (
        span
        for text, span in blocks(tokens, layout.furniture)
        if text in labelled_blocks
    )
    content_elements = {
        tokens[i].element for span in spans for i in span if tokens[i].words
    } - layout.furniture
    # Labelled paragraphs count as content even if the priors classified them as boilerplate.
    spans = (span for text, span in blocks(tokens) if text in labelled_blocks)
    content_elements.update(
        tokens[i].element for span in spans for i in span if tokens[i].kind == "p"
    )
    labels = {}
    for element in reversed(layout.page.elements):
        if element in content_elements:
            content_elements.add(element.parent)
        for feature in extract_boilerplate_features(element) if element.words else ():
            labels[feature] = labels.get(feature, False) or element in content_elements
    return labels


def _find_article_span(
    layout: Layout, zones: list[str], labelled_blocks: set[str]
) -> range:
    """Return the token range that best matches the labelled text, including its opening and closing tags."""
    page = layout.page
    page_blocks = blocks(page.tokens, layout.furniture)
    matched_blocks = page_blocks[
        find_max_subarray(
            len(text) if text in labelled_blocks else -len(text)
            for text, _ in page_blocks
        )
    ]
    if not matched_blocks:
        return range(0)
    text_indices = [
        i
        for i in range(matched_blocks[0][1].start, matched_blocks[-1][1].stop)
        if page.tokens[i].words
    ]
    first, last = text_indices[0], text_indices[-1]

    def can_extend_to(index: int, zone: str, boundary_prefix: str) -> bool:
        token = page.tokens[index]
        return (
            not token.words
            and zones[index] == zone
            and token.kind != boundary_prefix + token.element.block.name
        )

    while first > 0 and can_extend_to(first - 1, zones[first], "</"):
        first -= 1
    while last + 1 < len(zones) and can_extend_to(last + 1, zones[last], "<"):
        last += 1
    return range(first, last + 1)


def _map_pages(func):
    @arrow_udf("string")
    def apply(pages: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(map(func, chunk.to_pylist()), pa.string()), pages
        )

    return apply
