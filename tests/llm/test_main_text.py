"""Tests for main text extraction. All pages are synthetic."""

import math

import pytest
from pyspark.sql.functions import lit

from scanlake.llm import main_text
from scanlake.llm.html_blocks import ParsedPage
from scanlake.llm.main_text import extract_main_text
from tests.llm.corpus import generate_prose, with_conflicting_columns, generate_words
from tests.support import create_df, collect_sorted_rows

BOILERPLATE_TEXT = generate_prose(1, 300)
# Page layouts with and without semantic tags and class names.
SITE_TEMPLATES = {
    "long-template": "<div class=a>{template}</div><div class=b><h1>{title}</h1>{body}</div>",
    "unnamed": "<div><h1>Site</h1>{links}</div><div><h2>{title}</h2>{body}</div><div>{ad}</div>",
    "tables": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>{template} {n}</table>",
    "inset": "<div><h1>{title}</h1><div class=x>{template}</div>{body}<p>Read us daily.</div>",
    "split": "<div class=t><h1>{title}</h1></div><div class=u>{body}</div><div class=v>{ad}</div>",
    "talk": "<div class=p><h1>{title}</h1>{body}</div><div class=q><p>{talk}</p></div>",
    "semantic": "<header><h1>Site</h1></header><main><article><header><h1><a href=/>{title}</a>"
    "</h1></header>{body}<aside>{ad}</aside>{links}<section id=comments>{talk}</section></article>"
    "</main><div class=cookieBanner>{ad}</div><form>{ad}</form><footer>{ad}</footer>",
    "wrapped": "<form><nav>{links}</nav><div class='page sidebar-left'><h1>{title}</h1>{body}"
    "<p hidden>{ad}</p></div></form>",
}


def create_pages_df(spark, rows):
    return create_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )


def make_page(site, page_id):
    """Return a page row and its expected article text."""
    title = generate_prose(100 + page_id, 6)
    paragraphs = [
        generate_prose(1000 * k + page_id, 30) for k in range(1, 3 + page_id % 3)
    ]
    html = SITE_TEMPLATES[site].format(
        n=page_id,
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
        template=BOILERPLATE_TEXT,
        links="<ul>"
        + "".join(f"<li><a href=/{w}>{w}</a>" for w in generate_words(page_id, 40))
        + "</ul>",
        ad=generate_prose(9000 + page_id, 8),
        talk=generate_prose(8000 + page_id, 200),
    )
    return (page_id, f"https://{site}.example.test/{page_id}", html), " ".join(
        [title, *paragraphs]
    )


def test_extracts_articles_from_every_layout(spark):
    pages = [
        make_page(site, 10 * k + n)
        for k, site in enumerate(SITE_TEMPLATES)
        for n in range(6)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_pages_df(spark, [row for row, _ in pages]))
    )
    assert actual == [(n, url, text) for (n, url, _), text in pages]


def test_detects_boilerplate_only_across_pages_of_same_host(spark):
    pages = [make_page("inset", n) for n in range(4)]
    rows = [
        (n, url.upper() if n else "http://alone.test/", html)
        for (n, url, html), _ in pages
    ]
    other_host_text, *same_host_texts = (
        text
        for *_, text in collect_sorted_rows(
            extract_main_text(create_pages_df(spark, rows))
        )
    )
    assert BOILERPLATE_TEXT in other_host_text and same_host_texts == [
        text for _, text in pages[1:]
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages = (
        [make_page("semantic", 1)] * 30
        + [make_page("semantic", 2)]
        + [make_page("wrapped", 3)] * 5
    )
    result_df = extract_main_text(create_pages_df(spark, [row for row, _ in pages]))
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (row[0], text) for row, text in pages
    ]


def test_importance_scores_match_style_and_content_entropies(spark, monkeypatch):
    captured_inputs = []
    original_style_tree = main_text.style_tree
    monkeypatch.setattr(
        main_text,
        "style_tree",
        lambda df: captured_inputs.append(df) or original_style_tree(df),
    )
    html_pages = ["<p>same", "<p>same<p>same", "<p>same<p>unlike", "<pre>only</pre>"]
    extract_main_text(
        create_pages_df(spark, [(1, "http://a.test", html) for html in html_pages])
    )
    style_entropy = -sum(p * math.log(p, 4) for p in (3 / 4, 1 / 4))
    content_importance = (4 * (1 - math.log(3, 4)) + 6) / 10
    actual = collect_sorted_rows(
        original_style_tree(captured_inputs[0]), "own_size", "content", "presentation"
    )
    assert actual == [
        pytest.approx(row, abs=1e-6)
        for row in [(0, 0, style_entropy), (4, 1, 0), (22 / 3, content_importance, 0)]
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#x41;&nbsp;&bogus; 1 < 2",
            ["<p> &amp; A &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>"</SCRIPT ><style>p{}</style>a<!-- <p>x -->b',
            ["ab"],
        ),
        ("<p title='>' data-x=\"<p>\">a</div></span>b</p>c", ["ab", "c"]),
        ("<h1>a</h2>b<hr>c<p class=", ["a", "b", "c"]),
        ("a<script>never closed", ["a"]),
        ("a<span class=sidebar>b<h1>c</h1></span>d", ["a", "b", "c", "d"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(8),
)
def test_parses_markup_leniently(markup, blocks):
    assert [block.text for block in ParsedPage(markup).blocks] == blocks


def test_removes_inline_boilerplate_without_altering_surrounding_text(spark):
    cases = {
        "See the map<svg><text>icon</text></svg>, then un<span hidden>x</span>fold it.": (
            "See the map, then unfold it."
        ),
        "Copy<button>copy<svg></svg></button>: done<span class=ad>never closed": "Copy: done",
        "First.</p><div role=alert>Our terms have changed.</div><p class=status>Last.": (
            "First. Last."
        ),
    }
    rows = [
        (n, f"http://{n}.test", f"<article><p>{html}") for n, html in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == list(enumerate(cases.values()))


def test_handles_large_templates_and_many_sibling_nodes(spark):
    def encode_as_letters(number):
        return str(number).translate(str.maketrans("0123456789", "ghijklmnop"))

    template = "".join(f"<p>{encode_as_letters(n)}" for n in range(30_000))
    articles = [
        [
            f"own {encode_as_letters(n)} {encode_as_letters(page_id)} " * 9
            for n in range(3000)
        ]
        for page_id in range(3)
    ]
    rows = [
        (page_id, "http://a.test", "<article><p>" + "<p>".join(article) + template)
        for page_id, article in enumerate(articles)
    ]
    siblings = [encode_as_letters(n) for n in range(10_000, 40_000)]
    rows.append(
        (
            3,
            "http://b.test",
            "".join(f"<div class={name}>{name}</div>" for name in siblings),
        )
    )
    actual = collect_sorted_rows(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    expected = [*("".join(article).strip() for article in articles), " ".join(siblings)]
    assert [text == expected[page_id] for page_id, text in actual] == [True] * 4


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(5, 200_000)
    cases = [
        ((None, None, None), ""),
        ((1, "", ""), ""),
        (
            (
                2,
                "http://a.test",
                "<nav>menu</nav><article> </article><footer>end</footer>",
            ),
            "",
        ),
        ((3, "no host", "bare 🙂 text"), "bare 🙂 text"),
        ((3, "no host", "bare 🙂 text"), "bare 🙂 text"),
        ((4, "http://b.test", f"<p>{long_text}"), long_text),
        ((5, "http://c.test", "<div>" * 5000 + "deep" + "<a href='" * 50_000), "deep"),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [row for row, _ in cases])
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "parsed", "layout", "nodes"], lit(1))
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in cases
    ]
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
