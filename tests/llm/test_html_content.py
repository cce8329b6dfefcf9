from __future__ import annotations

import time

import pytest

from callsift.llm.html_content import extract_pages, main_text

LONG = "Rivers carry silt to the sea, and the sea returns it as sand along the shore."
# Pages made up for the test.
PAGES = {
    "no article element": (
        f"<body><div id='top-nav'><a href='/'>Home</a> <a href='/b'>About</a></div><div class='post-body'><h2>Silt</h2><p>{LONG}</p>"
        f"<p>Short.</p><div class='adBox ads'>Buy now, it is cheap and very good for you and yours</div><p>{LONG} {LONG}</p></div>"
        "<div class='comments'><p>First! I liked this text very much, thank you for writing it.</p></div></body>",
        f"Silt\n{LONG}\nShort.\n{LONG} {LONG}",
    ),
    "unclosed markup": (f"<article><h1>A &amp; B</h1><p><b>{LONG}<p>x\n\n y&nbsp;z<br>w<ul><li>one<li>two</ul></article><footer>f", f"A & B\n{LONG}\nx y z w\none\ntwo"),
    "furniture inside": (
        f"<main><header><h1>T</h1></header><aside>{LONG}</aside><form>Name <input></form><p>{LONG}</p><script>var a='<p>no</p>'</script>"
        f"<section id=comments><p>{LONG}</p></section></main>",
        f"T\n{LONG}",
    ),
    "head without an end tag": (
        f"<html><head><meta charset=utf-8><title lang=en>Silt - News</title><style>p {{}}</style><body><article><p>{LONG}</p></article></body></html>",
        LONG,
    ),
    "neither head end nor body": (f"<head><title>Silt - News</title><script src=x></script><p>{LONG}</p>", LONG),
    "cookie notice first": (f"<div role='dialog'>{LONG}{LONG}</div><article><p>{LONG}</p></article>", LONG),
    "large element in an article": (
        f"<main><p>Other</p><article><h1>Silt</h1><p>{LONG}</p><section><p>{LONG} {LONG}</p><p>{LONG} {LONG}</p></section><p>End.</p></article></main>",
        f"Silt\n{LONG}\n{LONG} {LONG}\n{LONG} {LONG}\nEnd.",
    ),
    "large element without an article": (
        f"<body><div><h1>Silt</h1><p>{LONG}</p><div><p>{LONG} {LONG}</p><p>{LONG} {LONG}</p></div><p>{LONG}</p></div><div><a>x</a></div></body>",
        f"Silt\n{LONG}\n{LONG} {LONG}\n{LONG} {LONG}\n{LONG}",
    ),
    "wrapper named after what lies beside": (
        f"<div class='content has-sidebar'><div id='page-with-menu'><article><p>{LONG}</p></article></div></div><div class='sidebar'>{LONG}</div>",
        LONG,
    ),
    "wrapper with a furniture name": (
        f"<div id='sidebar-left'><h1>Silt</h1><p>{LONG} {LONG}</p><p>{LONG}</p><div class='share'>Share this</div>"
        f"<div class='comments'><article>{LONG}</article></div></div><p>{LONG}</p>",
        f"Silt\n{LONG} {LONG}\n{LONG}\n{LONG}",
    ),
    "main in a wrapper with a furniture name": (f"<div class='menu-open'><main><p>{LONG}</p></main></div><p>{LONG} {LONG}</p>", f"{LONG}\n{LONG} {LONG}"),
    "promotion longer than the article": (f"<div class='promo'>{LONG} {LONG}</div><article><h1>Silt</h1><p>Short.</p></article>", "Silt\nShort."),
    "comments longer than the text": (f"<div><p>{LONG}</p></div><div id='comments'><p>{LONG} {LONG}</p><p>{LONG} {LONG}</p></div>", LONG),
    "paragraph with a furniture word in its name": (
        f"<article><p>{LONG}</p><p class='alert-level'>{LONG}</p><p class='advert'>{LONG}</p><p>{LONG}</p></article>",
        f"{LONG}\n{LONG}\n{LONG}",
    ),
    "no markup": ("just  some\ttext", "just some text"),
    "empty": ("", ""),
    "only tags": ("<html><body><nav>x</nav><img src=a></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert main_text(page) == want


TEXTS = [f"{tag}{LONG} " for tag in ("<div>", "<article>", "<h2 id=x>", "<font color=red>", "</section><div>")]


@pytest.mark.parametrize("piece", [*TEXTS, "<div>", "<div class=menu>", "<p><b class=x>"])
def test_many_open_elements(piece):
    started = time.perf_counter()
    text = main_text(piece * 50_000 + ("" if LONG in piece else LONG))
    assert text.count(LONG) == (50_000 if LONG in piece else 1)
    assert time.perf_counter() - started < 20


def test_rows(spark):
    pages = spark.createDataFrame([(None, None, None, 1), (2, "u", "<p>é</p>", 1), (2, "u", "<p>é</p>", 1)], "page_id long, url string, html string, text int")
    got = [tuple(r) for r in extract_pages(pages).collect()]
    assert got == [(None, None, "", 0), (2, "u", "é", 1), (2, "u", "é", 1)]
