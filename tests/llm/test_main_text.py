"""Test article extraction on synthetic page layouts, and the maximum subarray search against brute force."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm.html_tokens import Page, blocks
from offerloom.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from offerloom.llm.page_layout import Layout
from tests.llm.made_up import generate_text, table, with_conflicting_columns, words

PAGES_SCHEMA = "page_id bigint, html string"
HTML_FRAGMENTS = '< > </ <p> </p> <br> </br> <b> </b> <li> <h1> <article> </html> <nav> <a = " <!-- a &'.split()
LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><div class="cookie-bar"><p>{notice}</p></div><main>
        <article><header><h1>{title}</h1></header>{first}<div class="ad">{advert}</div>{rest}<footer>{site}</footer>
        </article><section id="comments"><article><p>{comment}</p></article></section></main>
        <aside><p>{notice}</aside>""",
    "named": """<body class="has-sidebar"><div id="menu">{menu}</div><div class="layout-with-sidebar"><div class="post">
        <h1>{title}</h1><div class="body">{first}<form><label>{advert}</label></form>{rest}</div></div>
        <div class="comment-list"><p>{comment}</p></div><div class="sidebar"><p>{notice}</p></div></div>""",
    "anonymous": """<div class="q1">{menu}</div><div class="q2"><p>{notice}</p></div><div class="q3"><h1>{title}</h1>
        {first}{menu}{rest}</div><div class="q4"><div><b><a href="/u">{site}</a></b><p>{advert}</p></div>
        <div><b><a href="/u">{site}</a></b><p>{notice}</p></div></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}</tr><tr><td>{notice}</table>""",
    "unclosed": """<div class="ad">{advert}</div><article><h1>{title}</h1>{first}<b>{rest}</article>
        <div><p>{comment}""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    title, *paragraphs = [
        generate_text(count, 10 * seed + n)
        for n, count in enumerate([7, 2, 60, 1, 35, 1])
    ]
    html = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="\n".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        menu="<ul>"
        + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(6, 1))
        + "</ul>",
        site=generate_text(3, 2),
        notice=generate_text(25, 3),
        advert=generate_text(12, 4),
        comment=generate_text(300, 5),
    )
    return html, "\n\n".join([title, *paragraphs])


def extract_texts(spark, pages: list, weights: TokenWeights) -> list[str]:
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, enumerate(pages), PAGES_SCHEMA)), weights
    )
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for start in range(len(scores) + 1)
        for stop in range(len(scores) + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -5, 1, 1]) == slice(0, 1)


@pytest.mark.parametrize(
    "html, text",
    [
        *(
            (f'<section id="{name}"><p>Kept.</p></section>', "Kept.")
            for name in ("side-effects", "related-work")
        ),
        (
            '<section id="binary-search"><h2>Kept</h2><ul><li>too</ul></section>',
            "Kept\n\ntoo",
        ),
        ('<table><tr class="header"><th>Dose</th></tr></table>', "Dose"),
        (
            '<p>One <span class="search-term">marked</span> word.</p>',
            "One marked word.",
        ),
        (
            "<p>See <a href=a>a b c</a>, <a href=b>d e f</a> and <a href=c>g h i</a>.</p>",
            "See a b c, d e f and g h i.",
        ),
        *(
            (f'<div class="{name}"><p>Gone.</p></div>', "")
            for name in ("cookieNotice", "adSlot", "userComments")
        ),
        (
            '<div class="share-buttons">Share</div><ul><li><a href=a>a</a><li><a href=b>b</a><li><a href=c>c</ul>',
            "",
        ),
    ],
)
def test_boilerplate_detection_weighs_attributes_and_links_against_content(html, text):
    page = f"<article><h1>Title</h1><p>{generate_text(40, 1)}</p>{html}<p>{generate_text(40, 2)}</p></article>"
    assert TokenWeights().article(page) == "\n\n".join(
        filter(None, ["Title", generate_text(40, 1), text, generate_text(40, 2)])
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        '<article class="post comments-open">{}</article>',
        '<article class="sponsored">{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article><aside>More</aside></div>',
        '<div class="content-sidebar-wrap"><div>{}</div><div class="sidebar"><h2>More</h2></div></div>',
    ],
)
def test_extracts_article_from_wrapper_with_boilerplate_class_name(wrapper):
    article = wrapper.format(f"<h2>Title</h2><p>{generate_text(40, 1)}</p>")
    page = f'<header><h1>Site</h1></header>{article}<div id="comments"><h2>Comments</h2><p>{generate_text(300, 2)}</p></div>'
    assert TokenWeights().article(page) == f"Title\n\n{generate_text(40, 1)}"


def test_learns_boilerplate_classes_from_markup_without_label_leakage(spark):
    def build_page(seed: int, extra_html: str = "") -> str:
        return f'<div class="werbung">{generate_text(9, seed)}</div><article><p>one {seed}</p>{extra_html}<p>two</p></article>'

    weights = fit_token_weights(
        label_by_markup(
            table(spark, ((n, build_page(n)) for n in range(60)), PAGES_SCHEMA)
        )
    )
    unseen_page = build_page(99, '<div class="werbung">buy now</div>')
    assert (
        weights.article(unseen_page)
        == "one 99\n\ntwo"
        != TokenWeights().article(unseen_page)
    )
    assert not any(zone == "marked" for zone, _ in weights.counts)


@pytest.mark.parametrize("labels", ["none", "markup", "hand"])
def test_extracts_full_articles_without_boilerplate_from_unseen_pages(spark, labels):
    train_pages = [
        generate_page(layout, seed) for layout in LAYOUTS for seed in range(10, 40)
    ]
    labelled_df = table(
        spark,
        ((n, *page) for n, page in enumerate(train_pages)),
        f"{PAGES_SCHEMA}, main_text string",
    )
    labelled_df = {
        "none": labelled_df.limit(0),
        "markup": label_by_markup(labelled_df),
        "hand": labelled_df,
    }[labels]
    pages, articles = zip(*(generate_page(layout, 100) for layout in LAYOUTS))
    assert extract_texts(spark, pages, fit_token_weights(labelled_df)) == list(articles)


def test_trained_weights_remove_boilerplate_missed_by_heuristics(spark):
    def build_page(seed):
        return (
            f"<article><p>{generate_text(30, seed)}</p><hr><h6>{generate_text(9, 1_000 + seed)}</h6></article>",
            generate_text(30, seed),
        )

    weights = fit_token_weights(
        table(spark, map(build_page, range(1, 200)), "html string, main_text string")
    )
    assert (
        weights.weight("marked", "p")
        > weights.weight("marked", "h6")
        > 0
        > weights.weight("marked", "<p")
    )
    html, article = build_page(500)
    assert (
        extract_texts(spark, [html], weights)
        == [article]
        != extract_texts(spark, [html], TokenWeights())
    )


def test_handles_markup_entities_whitespace_and_edge_cases(spark):
    paragraphs = [generate_text(20, seed) for seed in range(5_000)]
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>only a menu</a></nav>": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<title>t</title><script>x = '</p>a'</script><style>p{}</style><p>a<!-- b -->c</p>": "ac",
        '<P title="a>b">Fish &amp;\n\t chips&#33; &lt;b&gt; &amp;lt;</P>': "Fish & chips! <b> &lt;",
        "<p>un<b>bro</b>ken <a href=/x>link</a> <svg><text>icon</text></svg>line<br>on</p>": "unbroken link line on",
        f"<form><p>{generate_text(70, 1)}<div><a href=/x>buy</a></div><p>end</form>": f"{generate_text(70, 1)}\n\nend",
        "<div>one<br> <br>two</div>": "one\n\ntwo",
        "<article><p>a<ul><li>b<li>c</ul><p hidden>x<p>cut off <a hre": "a\n\nb\n\nc\n\ncut off",
        "<div>" * 20_000 + "deep": "deep",
        "".join(f"<p>{text}" for text in paragraphs): "\n\n".join(paragraphs),
    }
    assert (
        extract_texts(spark, [*cases, *cases], TokenWeights()) == [*cases.values()] * 2
    )
    assert extract_texts(spark, [], TokenWeights()) == []


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    page = Page("".join(fragments))
    layout = Layout(page)
    assert len(layout.zones(layout.marked())) == len(page.tokens)
    assert all(text for text, _ in blocks(page.tokens))
