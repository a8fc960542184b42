"""Tests for main text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokework.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import table
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = (
    "The new dock, the city's largest, opened on Monday, and riders filled it by noon."
)
SECOND_PARAGRAPH = (
    "Two more will follow in spring, says the operator, if the winter stays mild."
)
BOILERPLATE_TEXT = (
    "Well, well, well, I said so, again and again, but nobody, really nobody, listens. "
    * 5
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav><ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul></nav>",
        f"<header><p>{BOILERPLATE_TEXT}</p></header>",
        f"<footer>{BOILERPLATE_TEXT}</footer>",
        f"<aside><p>{BOILERPLATE_TEXT}</p></aside>",
        f"<div class='left sideBar'><p>{BOILERPLATE_TEXT}</p></div>",
        f"<div class='widget'><div class='content'><p>{BOILERPLATE_TEXT[:80]}</p></div></div>",
        f"<div><h3>3 Comments</h3><p>{BOILERPLATE_TEXT}</p></div>",
        f"<div id='cookie-notice'>{BOILERPLATE_TEXT}</div>",
        f"<div class='ad'>{BOILERPLATE_TEXT}</div>",
        f"<form><p>{BOILERPLATE_TEXT}</p><input name='q'><button>Go</button></form>",
        f"<section id='comments'><article><p>{BOILERPLATE_TEXT}</p></article></section>",
        f"<div style='display: none'>{BOILERPLATE_TEXT}</div><!-- {BOILERPLATE_TEXT} -->",
        "<script>var end = '</p>';</script><style>p { margin: 0 }</style>",
        f"<div><a href='/1'>{BOILERPLATE_TEXT}</a> | <a href='/2'>{BOILERPLATE_TEXT}</a></div>",
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, container):
    page = f"<body>{furniture}<{container}><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{container}>"
    assert main_text(page + furniture) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_scoring_finds_article_and_continuation_without_semantic_markup():
    page = f"<div><div>Sign in</div><div>{ARTICLE_HTML * 3}</div><div>Share</div><div>{ARTICLE_HTML}</div></div>"
    text = main_text(f"<div>Welcome</div>{page}<div>Imprint</div>")
    assert text == "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 4)


def test_drops_low_scoring_dissimilar_sibling_and_keeps_page_wide_form():
    page = f"<form><div class='c1'>{ARTICLE_HTML * 3}</div><div class='c2'>{ARTICLE_HTML}</div></form>"
    assert main_text(page) == "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3)


def test_keeps_short_section_next_to_long_section():
    page = f"<main><section>{ARTICLE_HTML * 30}</section><section>The<br> <br>end</section></main>"
    assert main_text(page) == "\n\n".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 30 + ["The", "end"]
    )


def test_keeps_article_inside_wrapper_with_boilerplate_class():
    page = f"<div class='sidebar-left'><div class='post tag-social'>{ARTICLE_HTML}</div></div>"
    assert (
        main_text(f"{page}<div>Help</div>")
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_preserves_block_order_decodes_entities_and_trims_whitespace():
    page = """<head><title>Site</title><body class="has-sidebar"><form><main><article>
        <header><h1> Caf&eacute; &amp; <i>bi</i>kes </h1><p>By someone</p></header>
        <p><b>open\n\t tag<br>next<br><p>A <a href="/x">link</a> &#8212; &lt;p&gt;
        <ul><li>one<li>two</ul>loose<table><tr><td>a<td>b</table></article></main></form>"""
    blocks = [
        "Café & bikes",
        "open tag next",
        "A link — <p>",
        "one",
        "two",
        "loose",
        "a",
        "b",
    ]
    assert main_text(page) == "\n\n".join(blocks)


def test_handles_deeply_nested_long_and_truncated_pages():
    assert main_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000) == "\n\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert main_text(f"<![odd]><p>{FIRST_PARAGRAPH}<a href='/cut") == FIRST_PARAGRAPH
    assert main_text("<b><p>crossed</b> tags</p>") == "crossed tags"
    assert main_text("<p>1 < 2 &am") == "1 < 2 &am"


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[]-? x", "p", "<p>", "</p>", "<li>", "<a ", "<script>"]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows_and_overwrites_text_column(spark):
    rows = [(1, ARTICLE_HTML, "old")] * 2 + [
        (2, None, None),
        (3, "", ""),
        (None, "<nav>x", ""),
    ]
    pages_df = table(spark, "page_id long, html string, text string", rows)
    article_text = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    results = collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")
    assert results == [
        (1, article_text),
        (1, article_text),
        (2, ""),
        (3, ""),
        (None, ""),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
