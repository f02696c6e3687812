"""Main text of small made-up pages."""

import time

from tidewake.llm.page_text import extract_text, main_text

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">About us, and more.</a></li></ul></nav>
<header><h1>Site name</h1></header>
<div class="cookie-notice"><p>We use cookies, as everyone does, to make this page work well.</p></div>
<main><article><h2>A heading &amp; more</h2><p>First   paragraph, with
<b>bold</b> text and a <a href="#">link</a>. It goes on for a while, as such text does.</p>
<p>Second&nbsp;paragraph: caf&eacute; &#x4e2d;. It also has a few sentences, and a comma.</p></article></main>
<div class="comments"><p>A reader says that this is wrong, very wrong, and not for the first time.</p></div>
<aside><p>Read this too, it is just as long as the text, and just as well written.</p></aside>
<form><p>Your name, your mail, and all that.</p><input></form>
<footer><p>All rights reserved, as always.</p></footer></body></html>"""
TEXT = (
    "A heading & more\n\nFirst paragraph, with bold text and a link. It goes on for a while, as such text does."
    "\n\nSecond paragraph: café 中. It also has a few sentences, and a comma."
)


def test_article_without_its_surroundings():
    assert main_text(PAGE) == TEXT


def test_lists_tables_and_quotes_stay_beside_long_paragraphs():
    long = "<p>" + "Words, and more words, follow here. " * 120 + "</p>"
    parts = "<ul><li>flour<li>two eggs</ul><table><tr><td>oven<td>200</table><blockquote><p>So it was said, once.</p></blockquote><ul><li><a href='/s'>Source</a></ul>"
    short = ["flour", "two eggs", "oven", "200", "So it was said, once."]
    menu = "<div><ul><li><a href='/'>Home</a><li><a href='/b'>About</a></ul></div>"
    for start, end, links in (("<article>", "</article>", ["Source"]), ("<div>", "</div>", []), ("", "", [])):
        page = f"<html><body>{menu}{start}<h1>Cake</h1>{long}{parts}{long}{end}</body></html>"
        got = main_text(page).split("\n\n")
        assert [got[0], *got[2:-1]] == ["Cake", *short, *links]


def test_marked_wrappers_of_the_main_text_stay():
    text = "One paragraph, with a few words and a comma. " * 8
    around = '<div class="sidebar"><p>Other news, in short.</p></div><div class="comments"><article><p>' + "I disagree, as ever. " * 90 + "</p></article></div>"
    for title in ("h1", "h2"):
        body = f"<{title}>Title</{title}><p>{text}</p>{around}"
        for page in (f'<div class="content has-sidebar">{body}</div>', f'<form id="all">{body}</form>', f'<form><div id="main-widget">{body}</div></form>{around}'):
            assert main_text(f"<html><body>{page}<div class='cookies'>We use cookies.</div></body></html>") == f"Title\n\n{text.strip()}"


def test_title_in_the_header_of_an_article_stays():
    text = "One paragraph, with a few words and a comma. " * 8
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By me, today.</p></header><p>{text}</p></article>"
    assert main_text(page) == f"Title\n\n{text.strip()}"


def test_time_grows_with_length():
    begin = time.monotonic()
    for piece in ("<div>x", "<div class=sidebar>x", "<div><h1>x", "<section></p>x</b>", "<div class=menu><article>x, y"):
        main_text(piece * 20_000)
    assert time.monotonic() - begin < 20


def test_broken_and_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>x</script>") == ""
    assert main_text("just text, no markup") == "just text, no markup"
    assert main_text("<p>One, two.<p>Three, four.</div></span>") == "One, two.\n\nThree, four."
    assert main_text("<div>" * 3000 + "deep text, still found." + "</div>" * 3000) == "deep text, still found."


def test_rows_and_clashing_columns(spark):
    rows = [(1, PAGE, "x"), (1, PAGE, "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted((r["page_id"] or 0, r["text"]) for r in got.collect()) == [(0, ""), (1, TEXT), (1, TEXT)]
    assert extract_text(pages.limit(0)).collect() == []
