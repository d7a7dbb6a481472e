"""Tests for article extraction on handwritten HTML pages."""

import pytest

from tests.llm.corpora import with_clashing_columns
from textscore.llm.main_text import extract_main_text, extract_article_text
from textscore.operators.frames import create_small_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town was cut off. Nobody was hurt."
SECOND_PARAGRAPH = (
    "Crews worked until noon; the bridge, they said, will open again on Friday."
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>" + "<li><a href='/x'>Another story, worth reading, too.</a>" * 9 + "</ul>"
)
COMMENT_HTML = "<p>Well, I must say, that is what I always thought. Really, it is.</p>"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML * 9}</footer>",
        f"<div class=a1>{LINK_LIST_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><p>All rights reserved.</p></div>",
        f"<div class=w><div class=b2>{ARTICLE_HTML}</div><div class=k>{f'<div class=q>{COMMENT_HTML}</div>' * 12}</div></div>",
        f"<main><article>{ARTICLE_HTML}<section id=comments>{COMMENT_HTML * 20}</section></article><aside>{COMMENT_HTML}</aside></main>",
        f"<div class=cookieBanner>{COMMENT_HTML * 9}</div><div class='post tag-cookies'>{ARTICLE_HTML}<form>{COMMENT_HTML}</form></div>",
        f"<form><div class='layout sidebar-left'><div>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</div></div></form>",
        f"<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}<div class=ad>Buy!</div><p>{SECOND_PARAGRAPH}</div></article>",
        f"<div><h1>Flood</h1><div class=text><p>{FIRST_PARAGRAPH}</p><p hidden>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>{LINK_LIST_HTML}</div></div>",
        f"<table><tr><td class=l>{LINK_LIST_HTML}<td class=m>{ARTICLE_HTML}<tr><td class=r>Contact us.</table>",
        f"<title>T</title><script>a = '<p>x</p>'</script><style>p{{}}</style><!-- <p>no</p> --><![odd]>{ARTICLE_HTML}</i>",
        f"<div id=top><h2>Site</h2></div><nav>{LINK_LIST_HTML}</nav><div>{ARTICLE_HTML.replace('<h1>', '<h1 id=flood-alert>')}</div>",
        f"<div class=site-header><h1>Site</h1><p>News, daily.</p></div><div class=c1>{ARTICLE_HTML}</div><div>{COMMENT_HTML}</div>",
        f"<div class=c>{ARTICLE_HTML}<div class=k><h3>4 voices</h3>{f'<div class=q><b>al</b>{COMMENT_HTML}</div>' * 4}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h3>4 voices</h3>{f'<article>{COMMENT_HTML * 3}</article>' * 4}</section></article>",
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div><p>All rights reserved, always.</p></div>",
        f"<div class=m><div class=ti>Flood</div><div class=p>{FIRST_PARAGRAPH}</div><div class=p>{SECOND_PARAGRAPH}</div></div>Imprint",
        f"<div class=t>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div><div class=u>Imprint</div>",
    ],
)
def test_extracts_article_across_layouts(html):
    assert (
        extract_article_text(f"<!DOCTYPE html><html><body>{html}</body></html>")
        == EXPECTED_TEXT
    )


def test_preserves_short_blocks_and_inline_text_in_article():
    body = "<h2>Next</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote><p>No</p></blockquote>"
    inline = "<p> Fish&nbsp;&amp;\n\t<b>ch</b>ips, <a href=/>see</a> &#8364;5 &lt;b&gt;</p><p><a href=/>Source</a></p>"
    lines = extract_article_text(
        f"<div class=b>{ARTICLE_HTML}{body}{inline}</div><div>Imprint</div>"
    ).split("\n")
    assert lines[3:] == [
        "Next",
        "one",
        "two",
        "3",
        "4",
        "No",
        "Fish & chips, see €5 <b>",
        "Source",
    ]


def test_preserves_lead_paragraph_between_headline_and_body():
    html = f"<div class=w><h1>Flood</h1><div class=l><p>In short</p></div><div class=r>{f'<p>{FIRST_PARAGRAPH}' * 5}</div></div>"
    assert extract_article_text(html).split("\n") == [
        "Flood",
        "In short",
        *[FIRST_PARAGRAPH] * 5,
    ]


def test_prefers_article_tag_over_longer_surrounding_text():
    assert (
        extract_article_text(
            f"<article><h1>Flood</h1><p>Over</p></article><div class=z>{COMMENT_HTML * 2}</div>"
        )
        == "Flood\nOver"
    )


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<": "<",
        f"<nav>{LINK_LIST_HTML}</nav><footer>{COMMENT_HTML}</footer>": "",
        "plain  text": "plain text",
        "<div>" * 20_000 + "deep": "deep",
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}": "\n".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
    }
    rows = [(html, "old") for html in expected_by_html] * 2
    df = with_clashing_columns(create_small_df(spark, rows, "html string, text string"))
    result = extract_main_text(df.coalesce(2))
    assert (
        result.columns == df.columns
        and [row.text for row in result.collect()] == [*expected_by_html.values()] * 2
    )
    assert extract_main_text(df.limit(0)).collect() == []
