"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crewledger.llm.html_text import extract_main_text, main_text, page_texts

FIRST_PARAGRAPH = " ".join(
    ["The river rose all night and the town woke to water in its streets."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["By noon the pumps were running and the first shops had opened again."] * 3
)
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nIt rained.\n{SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>It rained.</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8))
COMMENT_TEXT = (
    "I live two streets away and have never seen anything like it in all my years."
)
COMMENTS = f'<div><a href="/u">reader</a><p>{COMMENT_TEXT}</p></div>' * 4
COOKIE_NOTICE = "We store small files on your device to improve this site."

LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Flood</h1></header>{BODY}<aside>{COMMENT_TEXT}</aside>
        <ul>{LINKS}</ul></article><section>{COMMENTS}</section></main><footer>{COOKIE_NOTICE}</footer>""",
    "named divs": f"""<div class="cookie-bar">{COOKIE_NOTICE}</div><div class="page has-sidebar">
        <div id="story"><h1>Flood</h1><div class="text">{BODY}<div class="adSlot">{COOKIE_NOTICE}</div>
        </div></div><div id="comments">{COMMENTS * 9}</div><div id="sidebar">{FIRST_PARAGRAPH}</div></div>""",
    "nameless divs": f"""<div><ul>{LINKS}</ul></div><div>{COOKIE_NOTICE}</div>
        <div><div><h1>Flood</h1>{BODY}</div><div>{COMMENTS}</div></div><div>{COOKIE_NOTICE}</div>""",
    "long thread": f"""<div>{COOKIE_NOTICE}</div><div><h2>Flood</h2><div>{BODY}</div>
        <div><h2>Your say</h2>{COMMENTS * 4}</div></div>""",
    "misleading classes": f"""<div class="sidebar-layout"><div><div class="entry-header"><h1>Flood
        </h1></div>{BODY}</div></div><div class="comments">{COMMENTS * 3}</div>""",
    "split": f"""<ul>{LINKS}</ul><div><h1>Flood</h1><div class="part"><p>{FIRST_PARAGRAPH}<p>It rained.</div>
        <div><a href="/buy">{COOKIE_NOTICE}</a></div><div class="part"><p>{SECOND_PARAGRAPH}</div></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h2>Flood</h2>{BODY}<tr><td>{COOKIE_NOTICE}</table>",
    "one big form": f"""<form><ul>{LINKS}</ul><div><h1>Flood</h1>{BODY}</div></form>
        <form><p>{COOKIE_NOTICE}</p><input name="mail"></form>""",
    "sibling articles": f"""<main><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></article>
        <article><p>It rained.</p></article><article><p>{SECOND_PARAGRAPH}</p></article></main>""",
    "headline outside": f"<h1>Flood</h1><main><div><div><article>{BODY}</article></div></div>",
    "linked headline": f'<article><h1><a href="/flood">Flood</a></h1><div>{BODY}</div></article>',
    "long lead outside": f"""<ul>{LINKS}</ul><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div>
        <article><p>It rained.</p><p>{SECOND_PARAGRAPH}</p></article></div>""",
    "nested comments": f"<article><h1>Flood</h1>{BODY}<div>{COMMENTS}</div></article>",
    "unlinked comments": f"""<article><h1>Flood</h1><div>{BODY}</div>
        <div>{f"<div><b>reader</b><p>{COMMENT_TEXT}</p></div>" * 4}</div></article>""",
    "long nested thread": f"""<ul>{LINKS}</ul><article><h1>Flood</h1><div>{BODY}</div>
        <section><h2>Your say</h2>{COMMENTS * 9}</section></article>""",
    "sharing enabled": f"""<ul>{LINKS}</ul><article><h1>Flood</h1>
        <div class="entry-content share-enabled">{BODY}</div></article>""",
    "sidebar on the right": f"""<ul>{LINKS}</ul><div class="content sidebar-right"><h2>Flood</h2>
        {BODY}</div><div class="sidebar"><h2>More</h2><p>{COMMENT_TEXT}</p></div>""",
    "notices in paragraphs": f"""<div><p>{COOKIE_NOTICE}</p></div><ul>{LINKS}</ul><div><h1>Flood</h1>{BODY}
        </div><div><h3>About us</h3><p>{COMMENT_TEXT}</p></div><div><p>© The Gazette</p></div>""",
    "named advert": f"""<div role="navigation">{COMMENT_TEXT}</div><article><h1>Flood</h1>{BODY}
        <div class="ad"><p>{COOKIE_NOTICE}</p></div><p class="share">Pass it on</p></article>""",
    "bare": f"<h1>Flood</h1>{BODY}<p hidden>{COOKIE_NOTICE}</p><p style='display: none'>{COOKIE_NOTICE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = "<head><title>Gazette</title><style>p{}</style><script>x='</p><p>y'</script></head>"

    assert main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize("name", ["discussion", "related-work", "side-effects"])
def test_keeps_section_with_boilerplate_like_id(name):
    section = f'<section id="{name}"><h2>Later</h2><p>{COMMENT_TEXT}</p></section>'

    text = main_text(
        f"<ul>{LINKS}</ul><article><h1>Flood</h1>{BODY}{section}</article>"
    )

    assert text == f"{ARTICLE}\nLater\n{COMMENT_TEXT}"


def test_class_filter_skips_tables_and_code():
    table = '<table><tr class="header"><th>Depth</th></tr><tr><td>2 m</td></tr></table>'
    code = '<pre>pump() <span class="comment"># all night</span></pre>'

    text = main_text(f"<article><h1>Flood</h1>{BODY}{table}{code}</article>")

    assert text == f"{ARTICLE}\nDepth\n2 m\npump() # all night"


def test_density_tie_selects_first_container():
    first, second = (
        f'<div class="{name}">{name} text</div>' for name in ("east", "west")
    )

    assert main_text(f"<ul>{LINKS}</ul><ul><li>{first}<li>{second}</ul>") == "east text"


def test_keeps_short_lead_before_article_element():
    page = f"<div><h1>Flood</h1><p>A wet night.</p><article>{BODY}</article></div>"

    assert main_text(page) == ARTICLE.replace("Flood", "Flood\nA wet night.")


@pytest.mark.parametrize("labels", [("", ""), (' class="opening"', ' class="rest"')])
@pytest.mark.parametrize("block", ["<p>{}</p>", "<div>{}</div>", "{}<br>"])
@pytest.mark.parametrize("n_more", [1, 5, 30])
def test_merges_article_containers_with_missing_or_different_classes(
    labels, block, n_more
):
    paragraph = block.format(FIRST_PARAGRAPH)
    page = f"""<ul>{LINKS}</ul><div{labels[0]}><h1>Flood</h1>{paragraph * 5}</div>
        <div{labels[1]}>{paragraph * n_more}</div><div>{COMMENTS}</div><div>{COOKIE_NOTICE}</div>"""

    assert main_text(page) == "\n".join(["Flood", *[FIRST_PARAGRAPH] * (5 + n_more)])


@pytest.mark.parametrize("tag", ["div", "article"])
def test_keeps_continuation_with_shorter_paragraphs(tag):
    rest = "<p>It rained.</p>" * 5
    page = (
        f"<{tag}><div><h1>Flood</h1>{BODY}</div><h3>Later</h3><div>{rest}</div></{tag}>"
    )

    assert main_text(page) == ARTICLE + "\nLater" + "\nIt rained." * 5


def test_sections_and_lists_with_leading_links_are_not_treated_as_comments():
    section = f'<section><h2><a href="/mill">The mill</a></h2>{BODY}</section>'
    item = '<li><a href="/map">The map</a> shows the streets that are closed.</li>'
    page = f"<article><h1>Flood</h1>{BODY}<div>{section * 2}</div><ul>{item * 2}</ul></article>"

    expected_items = ["The map shows the streets that are closed."] * 2
    assert main_text(page) == "\n".join(
        [ARTICLE, *[ARTICLE.replace("Flood", "The mill")] * 2, *expected_items]
    )


def test_handles_html_entities_whitespace_and_block_elements():
    page = "<article> a&amp;b\n <b>c</b>d&nbsp;&#233;<!-- no --><br>e<p>f <a href=x>g</a></p>h"

    assert main_text(page) == "a&b cd é\ne\nf g\nh"
    assert main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p><b>line" * 20_000) == "\n".join(["line"] * 20_000)


@given(
    st.lists(
        st.sampled_from("< > </ <![ <!-- & &# p a li h1 div nav article x =".split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "<nav>menu</nav>"), (3, "plain"), (3, "plain")]
    schema = "page_id long, html string, text int"
    pages = spark.createDataFrame([(*row, 0) for row in rows], schema)

    extracted = extract_main_text(pages.coalesce(1))

    assert extracted.collect() == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    expected = []
    for page in spark.read.parquet(f"{input_dir}/pages.parquet").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))

    assert sorted(page_texts(spark, input_dir).collect()) == sorted(expected)


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark, data_dir):
    pages = [
        page.html
        for page in spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet").collect()
    ]
    stripped = [
        re.sub(r"(</?)(article|footer|nav)>", r"\1div>", page) for page in pages
    ]
    stripped = [re.sub(' class="[^"]*"', "", page) for page in stripped]

    mismatches = [
        text
        for text, page in zip(map(main_text, pages), stripped)
        if main_text(page) != text
    ]

    # Text density cannot identify an article that is no longer than the surrounding boilerplate.
    assert len(mismatches) < 0.005 * len(pages) and all(
        len(text) < 200 for text in mismatches
    )
