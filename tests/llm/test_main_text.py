"""Tests for main text extraction on synthetic HTML pages."""

from random import Random

import pytest

from epitally.llm.main_text import extract_main_text, main_text
from tests.compare import collect_sorted_rows

FIRST_PARAGRAPH = "The river rose in the night, and by morning the fields, the road and the mill were gone."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although the bridge will stay closed until the spring."
BOILERPLATE_TEXT = (
    "Well, I said so, last year, and the year before, and nobody, nobody at all, listened. "
    * 9
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Another story, number {n}, to read next</a>" for n in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><p>{BOILERPLATE_TEXT}</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <aside><p>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div id=cookieNotice><p>{BOILERPLATE_TEXT}</div><div class="page has-sidebar">
        <div class=story>{ARTICLE_HTML}</div><div class=right-sidebar><p>{BOILERPLATE_TEXT}</div></div>""",
    "long comments": f"""<div>{ARTICLE_HTML}</div>
        <section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 20}</section>""",
    "no names": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>© Gazette</div>",
    "unnamed notice": f"""<div class=x1>We use cookies, like everyone, to count you.</div>
        <div class=x2>{ARTICLE_HTML}</div><p>© Gazette, all rights reserved</p>""",
    "title apart": f"""<div class=post><div class=post-header><h1>Flood</h1></div>
        <div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div><div><p>{BOILERPLATE_TEXT[:100]}</div>""",
    "sections": f"""<main><section id=a><h1>Flood</h1><p>{FIRST_PARAGRAPH}</section>
        <section id=b><p>{SECOND_PARAGRAPH}</section></main>""",
    "beside a sidebar": f"""<div class=banner><h1>Gazette</h1></div><div class=content-sidebar-wrap>
        <div><h2>Flood</h2><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><aside>{BOILERPLATE_TEXT}</aside></div>""",
    "split by an advert": f"""<div><h1>Flood</h1><div class=text><p>{FIRST_PARAGRAPH}</div>
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><div class=text><p>{SECOND_PARAGRAPH}</div></div><div>{LINKS_HTML}</div>""",
    "furniture inside": f"""<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</section>
        <form><p>{BOILERPLATE_TEXT}<input></form><script>var p = "<p>{BOILERPLATE_TEXT}</p>";</script><ul>{LINKS_HTML}</ul>
        <p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}<!-- <p>{BOILERPLATE_TEXT} --><div role=dialog>{BOILERPLATE_TEXT}</div></article>""",
    "page in a form": f"""<form><div class=menu>{LINKS_HTML}</div>
        <div class=sidebar-left>{ARTICLE_HTML}</div></form>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>© Gazette</table>",
    "unclosed cells": f"<table><tr><td><ul>{LINKS_HTML}<td><div>{ARTICLE_HTML}<tr><td>© Gazette</table>",
    "breaks": f"<title>{BOILERPLATE_TEXT}</title><BODY><H1>Flood</H1>{FIRST_PARAGRAPH}<br><BR/>{SECOND_PARAGRAPH}",
    "comments open": f"""<article class="post comments-open"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}""",
    "ads enabled": f"""<article><h1>Flood</h1><div class="article-body ads-enabled"><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}</div></article>""",
    "one bad name": f"""<div class="x7 share"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class=comments><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>""",
    "phrases as ids": f"""<article><h2 id=market-share>Flood</h2><section id=related-work><p>{FIRST_PARAGRAPH}
        </section><section id=social-impact><p>{SECOND_PARAGRAPH}</section><p class=share-this>Share this
        <div class=related-reading><p>{FIRST_PARAGRAPH}<ul>{LINKS_HTML}</ul></div></article>""",
    "notice in a phrase": f"<div class=cookie-policy><p>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div>",
    "slashes": f"""<article>{ARTICLE_HTML}<script data-base=/js/>var a = "{BOILERPLATE_TEXT}";</script>
        <form action=/subscribe/><p>{BOILERPLATE_TEXT}</form><svg/><svg><path/><style/></svg></article>""",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 12}</div>",
    "comments in main": f"""<main><article>{ARTICLE_HTML}</article>
        <section>{f"<div class=c7><p>{BOILERPLATE_TEXT}</div>" * 12}</section></main>""",
    "signed comments": f"""<div><div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <ol>{f"<li><b>Ann, 3 May</b><p>{BOILERPLATE_TEXT}" * 2}</ol></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_section_with_boilerplate_keyword_and_table_with_links():
    table = "".join(f"<tr><td><a href=/{n}>Quillmere {n}</a><td>{n}" for n in range(2))
    html = f"<article>{ARTICLE_HTML}<div id=cookies><h2>Cookies</h2><p>{FIRST_PARAGRAPH}</div><table>{table}</table>"
    assert main_text(html).endswith(
        f"{SECOND_PARAGRAPH}\nCookies\n{FIRST_PARAGRAPH}\nQuillmere 0\n0\nQuillmere 1\n1"
    )


def test_repeated_body_sections_are_not_treated_as_comments():
    html = f"<div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div>{f'<div><p>{SECOND_PARAGRAPH}</div>' * 9}</div></div>"
    assert main_text(html).count(SECOND_PARAGRAPH) == 9
    for section in (
        f"<div class=text><p>{SECOND_PARAGRAPH}</div>",
        f"<div><h2>More</h2><p>{BOILERPLATE_TEXT}{SECOND_PARAGRAPH}</div>",
    ):
        assert (
            main_text(
                f"<div><div class=text>{ARTICLE_HTML}</div>{section * 9}</div>"
            ).count(SECOND_PARAGRAPH)
            == 10
        )
    banner = f"<div><h1>Gazette</h1><p>{FIRST_PARAGRAPH}</div>"
    about = f"<div><p>About<p>{FIRST_PARAGRAPH}</div>"
    assert BOILERPLATE_TEXT.strip() in main_text(
        f"{banner}<div><p>By Ann<p>{BOILERPLATE_TEXT}</div>{about}"
    )


def test_short_article_is_not_replaced_by_boilerplate():
    html = f"<article><h1>Hi</h1></article><div class='comments wide'><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>"
    assert main_text(html) == "Hi"


def test_selects_first_container_on_tie():
    template = "<div><div><div><p>{}</div></div><a href=/>Home</a></div>" * 2
    for first, second in (
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper()),
        (FIRST_PARAGRAPH.upper(), FIRST_PARAGRAPH),
    ):
        assert main_text(template.format(first, second)) == first


def test_handles_blocks_html_entities_and_whitespace():
    html = """<article><p title="a>b"> 1 &lt; 2 &amp;amp;\n\t3 < 4,&nbsp;<b>un</b>broken&#33;<p>Ok.
        <ul><li>a<li><a href=x>b</a> and c</ul><p><a href=y>Only a link</a></p><p> </p></article>"""
    assert (
        main_text(html) == "1 < 2 &amp; 3 < 4, unbroken!\nOk.\na\nb and c\nOnly a link"
    )


def test_comma_count_breaks_ties_between_equal_length_containers():
    without_commas, with_commas = (
        "<section><div><p>" + f"word{mark} " * 40 + "</section>" for mark in ".,"
    )
    assert main_text(without_commas + with_commas) == ("word, " * 40).strip()


def test_handles_large_deeply_nested_and_malformed_html():
    assert main_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000).count("\n") == 19_999
    assert main_text("<p>&#" + "9" * 9000 + ";") == "�"
    assert main_text("<a <!-- <![x " * 20_000) == ""
    rng = Random(1)
    fragments = (
        "<p> </p> <div </div> <td> <tr> <li> </ul> <a> <script> <form> <h1>".split()
    )
    fragments += ["<!--", ">", '"', "&", "text"]
    for _ in range(2000):
        main_text("".join(rng.choices(fragments, k=12)))


def test_handles_edge_case_rows(spark):
    schema = "page_id long, url string, html string, text string"
    pages = [
        (1, None, None, "x"),
        (2, "u", "", "x"),
        (None, "u", f"<nav>{LINKS_HTML}</nav>", "x"),
    ]
    pages += [(3, "u", "<p>Hi", "x")] * 2
    actual = collect_sorted_rows(
        extract_main_text(spark.createDataFrame(pages, schema).coalesce(1))
    )
    assert actual == [
        (None, "u", ""),
        (1, None, ""),
        (2, "u", ""),
        (3, "u", "Hi"),
        (3, "u", "Hi"),
    ]
    assert extract_main_text(spark.createDataFrame([], schema).coalesce(1)).isEmpty()
