import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.html_extraction import main_text, with_main_text
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns

# All pages, notices and reader comments in this module are synthetic.
LONG_SENTENCE = "The council met on Monday, and after a long debate, it agreed to mend the old bridge."
ARTICLE_HTML = f"<h1>Bridge</h1><p>{LONG_SENTENCE}<p>Yes.</p><ul><li>One<li>Two</ul><p>{LONG_SENTENCE} <a href=/x>More</a>"
ARTICLE_TEXT = f"Bridge\n{LONG_SENTENCE}\nYes.\nOne\nTwo\n{LONG_SENTENCE} More"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/a'>Another story, which you may also like.</a></li>" * 9
    + "</ul>"
)
COMMENT_HTML = (
    "<p>I read this twice, and I still cannot agree with a word of it, honestly.</p>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
        f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>",
        f"<div id=cookieNotice>{COMMENT_HTML}</div><div class='post has-sidebar'>{ARTICLE_HTML}"
        f"<div class=ad-slot>{COMMENT_HTML}</div><form>{COMMENT_HTML}</form></div>"
        f"<section id=comments>{f'<article>{COMMENT_HTML}</article>' * 30}</section>",
        f"<div class=a>{LINKS_HTML}</div><div class=b><div class=c>{ARTICLE_HTML}</div>"
        f"<div class=d>{f'<div>{COMMENT_HTML}</div>' * 3}</div></div><div class=e>All rights ours.</div>",
        f"<table><tr><td class=l>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td class=f>Written by us.</table>",
        f"<form><div class=layout-sidebar><div>{ARTICLE_HTML}</div><div class=side>Hi.</div></div></form>",
        f"<title>T</title><style>p{{}}</style>{ARTICLE_HTML}<script>x='</p><p>no'</script><!-- <p>no -->"
        f"<div hidden>{COMMENT_HTML}</div><p style='display: none'>No.</p><button>Like</button>",
        f"<div><h1>Site</h1><a href=/>Home</a></div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML}</div><div>Bye.",
        f"<div class=header>Site, news.</div><article>{ARTICLE_HTML}<article>{COMMENT_HTML}</article></article>",
        f"<div><header>{ARTICLE_HTML.replace('</h1>', '</h1></header><div><div>')}</div></div></div>Bye.",
    ],
    ids="tags names ratios table wrapped flat nameless nested deep".split(),
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE_HTML}</article><div class=a>{COMMENT_HTML * 40}</div>",
        f"<div class=a>{COMMENT_HTML * 40}</div><div role=main>{ARTICLE_HTML}</div>",
        f"<main><article>{ARTICLE_HTML}</article>{f'<article>{COMMENT_HTML * 4}</article>' * 40}</main>",
        f"<div class='post comments-open'>{ARTICLE_HTML}</div><div id=comments>{COMMENT_HTML * 40}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Kommentare (40)</h3>{COMMENT_HTML * 40}</div>",
        f"<article>{ARTICLE_HTML}<div><h2>40 comments</h2>{f'<div>{COMMENT_HTML}</div>' * 40}</div></article>",
    ],
    ids="article role siblings named headed inside".split(),
)
def test_extracts_article_when_comments_dominate_page(page):
    assert main_text(page) == ARTICLE_TEXT


def test_keeps_short_sibling_of_long_section():
    page = f"<div><h1>Title</h1><section>{f'<p>{LONG_SENTENCE}' * 6}</section><section class=z><p>End."
    assert main_text(page) == "\n".join(["Title", *[LONG_SENTENCE] * 6, "End."])


def test_removes_inline_ads_hidden_text_and_labels():
    page = (
        "<p>One <span class='top ad'>Buy <span>it</span> now</span><span class=lead>two</span>"
        "<i hidden>no</i><label>Mail <input></label>.<ins class=ad>Never closed<p>Three."
    )
    assert main_text(page) == "One two.\nThree."


def test_extracts_full_article_regardless_of_nesting():
    page = (
        f"<article><header><h1><a href=/>Title</a></h1></header><div class=body><section><p>{LONG_SENTENCE}"
        "</section><blockquote><p>Quote</blockquote></div><table><tr><td>1<td>2</table></article>"
    )
    assert main_text(page) == f"Title\n{LONG_SENTENCE}\nQuote\n1\n2"


def test_extracts_text_separated_only_by_br_tags():
    page = f"<table><tr><td class=a>Our site.<td class=b>{LONG_SENTENCE}<br><br>Yes.<tr><td>Bye.</table>"
    assert main_text(page) == f"{LONG_SENTENCE}\nYes."


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p title="a > b"> x &lt;b&gt;\n&amp;amp;&nbsp;&#233; <b>bo<i>ld</b>er 1 < 2<br>next'
    assert main_text(page) == "x <b> &amp; é bolder 1 < 2\nnext"
    assert main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


@given(
    st.lists(
        st.sampled_from("< > / <p <div <td <a <svg <!-- = \" ' x &# class=ad".split())
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    for markup in ("".join(fragments), " ".join(fragments), ">".join(fragments)):
        assert all(
            line and line == line.strip() for line in main_text(markup).splitlines()
        )


def test_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("plain text", "plain text"),
        (
            f"<nav>{LINKS_HTML}</nav><div class=ad>{COMMENT_HTML}</div><article></article>",
            "",
        ),
        (
            "<div class=a><p>Tie one.</div><div class=b><p>Tie two.</div>",
            "Tie one.\nTie two.",
        ),
        ("<div>" * 30_000 + "deep" + "</span></p>" * 30_000, "deep"),
        ("<p>kept<svg>" + "<a b='" * 30_000, "kept"),
        (f"<p>{LONG_SENTENCE}" * 30_000, "\n".join([LONG_SENTENCE] * 30_000)),
    ] * 2
    pages = with_conflicting_columns(
        table(spark, cases, "html string, expected string"), "text"
    )
    assert all(row.text == row.expected for row in with_main_text(pages).collect())
    assert with_main_text(pages.limit(0)).isEmpty()


def test_query_matches_article_element_text_on_sample_data(spark, medium_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = queries.read_table(spark, medium_data, "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert_same_rows(queries.page_main_text(spark, medium_data), expected)
