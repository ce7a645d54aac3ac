"""Tests for article extraction, using synthetic pages with notices, ads and comments."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aquatally.llm.extraction import extract_article_text
from aquatally.llm.queries import page_texts, read_table
from tests.llm.support import generate_sentence
from tests.support import collect_sorted_rows, get_sample_data_dir

FIRST, SECOND, THIRD, OTHER = (
    f"{generate_sentence(seed, 25)} {generate_sentence(-seed, 20)}"
    for seed in range(1, 5)
)
ARTICLE_HTML = f"<p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><ul><li>One<li>Two</ul><blockquote>Said.</blockquote><p>{THIRD}</p>"
ARTICLE_TEXT = f"Title {FIRST} Part {SECOND} One Two Said. {THIRD}"
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(30))

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>Our motto.</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Title</h1></header>{ARTICLE_HTML}<aside>{OTHER}</aside><footer>Filed.</footer>
        </article></main>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section><footer>{OTHER}</footer>""",
    "class names": f"""<div class="cookieNotice"><p>{OTHER}</p></div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><div class="text">{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div></div></div>
        <div id="sidebar"><p>{OTHER * 5}</p></div></div><div class="comment-list"><p>{OTHER * 9}</p></div>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="qz">We use cookies.</div>
        <div class="k"><h1>Title</h1>{ARTICLE_HTML}</div><div class="w"><h3>About</h3><p>{OTHER}</p></div><div>© Us</div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><p>{OTHER}</p><p>Follow us.</p></div></div><div><p>Imprint.</p></div>""",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{ARTICLE_HTML}<tr><td>Contact us.</table>",
    "a form around all": f"""<form><div class="sidebar-layout"><main><h1>Title</h1>{ARTICLE_HTML}
        <form><p>{OTHER}</p><button>Send</button></form></main></div></form>""",
    "a lead beside the title": f"""<div><h1>Title</h1><p>{FIRST}</p><div class="a"><h2>Part</h2><p>{SECOND}</p>
        <ul><li>One<li>Two</ul><blockquote>Said.</blockquote><p>{THIRD}</p></div></div><div>Imprint.</div>""",
    "teasers": f"""<article><h1>Title</h1><section>{ARTICLE_HTML}</section><ul class="more">{LINKS}</ul></article>
        <div><article><h2>Next</h2><p>A teaser.</p></article></div><div><p>{OTHER * 9}</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Title - Site</title><style>p{}</style><script>var end = "</p><p>Code.";</script></head>'
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


COMMENTS = {
    "each in a box": f'<div class="c"><div><a href="/">A reader</a></div><p>{generate_sentence(9, 12)}</p></div>'
    * 40,
    "in a list": f"<ol>{f'<li><div>A reader</div><p>{generate_sentence(9, 12)}' * 40}</ol>",
    "as bare paragraphs": f"<p>{OTHER}</p>" * 3,
    "under a caption": f"<h3>40 Comments:</h3>{f'<p>{OTHER}</p>' * 40}",
}


@pytest.mark.parametrize("kind", COMMENTS)
def test_excludes_unlabelled_comments_longer_than_article(kind):
    page = f"<title>News | Site</title><div><h2>News</h2><p>{FIRST}</p></div><div>{COMMENTS[kind]}</div>"
    assert extract_article_text(page) == f"News {FIRST}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (
            "<nav>Home</nav><footer>All rights reserved.</footer><!-- <p>Gone.</p> -->",
            "",
        ),
        ("Bare text, no tags", "Bare text, no tags"),
        (
            "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;&nbsp;un<b>bro</b>ken<br>line </p>",
            "a&b <p> é😀 unbroken line",
        ),
        (
            "<p><b>Unclosed.<br><p>Second.</i></div></p>Stray.",
            "Unclosed. Second. Stray.",
        ),
        (
            '<p>With <a href="/">a link</a> in.<p hidden>No.<p style="display: none">No.',
            "With a link in.",
        ),
        (
            "<div><svg><text>Drawn</div><p>Read.</p><![if old]><script>never closed",
            "Read.",
        ),
        ("<div>" * 20_000 + "Deep.", "Deep."),
    ],
    ids=range(8),
)
def test_handles_edge_case_markup(page, text):
    assert extract_article_text(page) == text


def test_long_page_is_not_truncated():
    paragraphs = [f"Paragraph {i}." for i in range(30_000)]
    assert extract_article_text(
        "".join(f"<div><p>{text}</p></div>" for text in paragraphs)
    ) == " ".join(paragraphs)


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <title> </title> <form> <main> <a> <svg> </body> <![ <! &# < é".split()


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_query_extracts_article_from_every_sample_page(spark):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_table(spark, get_sample_data_dir("sf0.01"), "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(page_texts(spark, get_sample_data_dir("sf0.01")))
        == expected
    )
