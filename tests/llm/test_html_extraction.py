"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.html_blocks import Page
from panelcast.llm.html_extraction import (
    extract_main_text,
    build_page_outlines,
    build_site_style_tree,
)
from panelcast.sources.outputs import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.sessions import with_large_plans

PAGES_SCHEMA = "page_id long, url string, html string"
# A template with no semantic markup to distinguish content from boilerplate.
NON_SEMANTIC_HTML_TEMPLATE = """<div><b>Example Gazette</b> all the news</div><table><tr><td>Home<br>Sport<br>{weather}
    <td><h1>{title}</h1>{body}<div>Write to our editors.</div></table><div>All rights reserved.</div>"""
SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head>
    <body class="comments-open"><div class="page has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav>
    <div id="cookieBanner">We use cookies</div><main><article><header><h1>Fish &amp; chips</h1></header>
    <p>One <b>bo</b>ld&#33;<br>Two\n\t<a href="/x" title="a>b">linked</a> 1 < 2<!-- <p>old --><p hidden>Unseen</p>
    <div class="ad">Buy</div><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><form><label>Mail</label>Sign up</form>
    <footer>Tags</footer></article><section class="comments"><article><p>First!</p></article></section></main>
    <aside>More</aside><div>Stray line</div><footer>&copy; Site</footer>"""
TAG_SOUP_TOKENS = '< > </ <p> </p> <li> <td> <tr> <div> </div> <b> </b> <!-- <script = " & &# 9 x'.split()


def generate_site_pages(host, n_pages, rng):
    """Yield (url, html, expected_text) for pages built from the non-semantic template."""
    for page_number in range(n_pages):
        title, lines = generate_prose(rng, 4), generate_prose(
            rng, rng.randint(5, 80)
        ).split("\n")
        body = "".join(f"<p>{line}" for line in lines)
        html = NON_SEMANTIC_HTML_TEMPLATE.format(
            weather=["Sun", "Rain"][page_number % 2 if n_pages > 10 else 0],
            title=title,
            body=body,
        )
        yield f"https://{host}/{page_number}", html, " ".join([title, *lines])


def assert_extracted(spark, cases):
    pages_df = create_small_table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df.repartition(3)))
    assert_rows_equal(
        result_df,
        [
            (page_id, url, text, len(text))
            for page_id, (url, _, text) in enumerate(cases)
        ],
    )


def test_entropy_alone_removes_boilerplate_despite_duplicate_pages(spark):
    rng = random.Random(0)
    large_site_pages = list(generate_site_pages("large.example", 60, rng))
    assert_extracted(
        with_large_plans(spark),
        [
            *large_site_pages,
            *large_site_pages[:1] * 30,
            *generate_site_pages("small.example", 2, rng),
        ],
    )


def test_falls_back_to_semantic_markup_and_handles_edge_case_pages(spark):
    long_page_lines = generate_prose(random.Random(1), 100_000).split("\n")
    article_text = "Fish & chips One bold! Two linked 1 < 2 a b c d"
    cases = [
        ("http://alone.example/", SEMANTIC_HTML, article_text),
        (None, SEMANTIC_HTML, article_text),
    ]
    cases += [("http://same.example/", SEMANTIC_HTML, article_text)] * 20
    cases += [("http://plain.example/", "<div>Only this</div>", "Only this")] * 20
    cases += [
        (None, None, ""),
        ("", "", ""),
        ("no url", "bare  text", "bare text"),
        (None, "<nav>Menu</nav>", ""),
    ]
    cases += [
        (None, "<p>cut <a href='x", "cut"),
        (None, "<div>" * 5000 + "deep", "deep"),
    ]
    form_wrapped_html = '<form><div>Menu</div><article>Te<i class="ad">Buy</i>xt<article>Reply</article></article></form>'
    cases += [(None, form_wrapped_html, "Text")]
    cases += [
        (
            "http://long.example/",
            "".join(f"<p>{line}</p>" for line in long_page_lines),
            " ".join(long_page_lines),
        )
    ]
    assert_extracted(spark, cases)


def test_site_style_tree_scores_boilerplate_low_and_articles_high(table):
    pages_df = table(
        PAGES_SCHEMA,
        *[
            (page_id, *case[:2])
            for page_id, case in enumerate(
                generate_site_pages("a.example", 40, random.Random(2))
            )
        ],
    )
    nodes = {
        row.label: row
        for row in build_site_style_tree(build_page_outlines(pages_df)).collect()
    }
    article, footer = nodes["td[2]"], nodes["div[2]"]
    assert article.parent == nodes["table[1]"].node and article.pages == 40
    assert (
        article.content == pytest.approx(1)
        and article.presentation > 0.3
        and article.importance > 0.8
    )
    assert (footer.content, footer.presentation) == pytest.approx(
        (0, 0)
    ) and footer.importance < 0.01


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(table):
    rows = [(None, None, "<p>a"), (1, None, "<p>b"), (1, None, "<p>b")]
    assert_rows_equal(
        extract_main_text(table(PAGES_SCHEMA, *rows)),
        [(page_id, None, html[-1], 1) for page_id, _, html in rows],
    )
    assert extract_main_text(table(PAGES_SCHEMA)).isEmpty()


@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
@settings(deadline=None, database=None)
def test_parses_arbitrary_malformed_html(tokens):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in Page("".join(tokens)).blocks
    )


def test_overlong_character_reference_decodes_to_replacement_character():
    assert Page(f"&#{'9' * 5000};").blocks[0].text == "\N{REPLACEMENT CHARACTER}"
