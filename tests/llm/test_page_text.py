"""Main text of small pages that were made up for these tests."""

from __future__ import annotations

import time

from vaultline.llm.page_text import MARKUP, extract_text, main_blocks_of

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<{tag}><h1>Title&nbsp;{n}</h1><p>Body &amp; text   number <b>{n}</b>
goes on.</p><script>var x = "<p>no</p>";</script></{end}>
<div class="comments"><p>First!</p></div><aside>Related {n}</aside><footer>Imprint</footer></body></html>"""


def test_only_the_article_is_left(spark):
    shapes = {"a.org": ("article", "article"), "b.org": ('div class="content"', "div")}
    rows = [(100 * k + n, f"https://{host}/{n}", PAGE.format(tag=tag, end=end, n=n)) for k, (host, (tag, end)) in enumerate(shapes.items()) for n in range(6)]
    expected = {key: f"Title {key % 100}\nBody & text number {key % 100} goes on." for key, _, _ in rows}
    rows += [(900, None, None), (901, "https://a.org/x", ""), (902, "nowhere", "plain   words"), (903, "https://c.org/", "<p>open <b>bold"), (903, "https://c.org/", "<p>open <b>bold")]
    expected |= {900: "", 901: "", 902: "plain words", 903: "open bold"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as slot", "2 as host")
    found = extract_text(pages).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)


def texts(spark, page: str) -> list[str]:
    pages = [(n, f"https://d.org/{n}", page.format(n=n)) for n in range(5)]
    return [r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_nested_containers_belong_to_the_article(spark):
    page = '<div class="content"><p>one {n}</p><section><p>two {n}</p></section><div><div><p>three {n}</p></div></div></div>'
    assert texts(spark, page) == [f"one {n}\ntwo {n}\nthree {n}" for n in range(5)]


def test_a_word_of_its_class_does_not_discard_an_article(spark):
    for tag, name in (("article", "post has-comments"), ("article", "sponsored post"), ("div", "content has-sidebar"), ("div", "social content")):
        page = f'<{tag} class="{name}"><p>text of page {{n}}</p></{tag}><div class="comments">Me {{n}}</div>'
        assert texts(spark, page) == [f"text of page {n}" for n in range(5)]


def test_text_repeated_inside_every_article_is_template(spark):
    page = '<article><p>Tell a friend</p><h1>Title {n}</h1><p>text {n}</p><div class="box">By the editors</div><p>Tell a friend</p></article>'
    assert texts(spark, page) == [f"Title {n}\ntext {n}" for n in range(5)]


def test_an_empty_table_gives_no_rows(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tags_that_never_close_take_linear_time():
    page = "<p>Before</p>" + "<div class=x " * 80_000
    began = time.monotonic()
    assert MARKUP.findall(page)[:2] == [("", "", "p", ""), ("", "/", "p", "")]
    assert time.monotonic() - began < 10


def test_parts_beside_a_short_article_are_left_out_however_long():
    long = "many words of no interest " * 200
    beside = [
        f'<div class="comments"><p>{long}</p><article><p>{long}</p></article></div>',
        f'<div id="cookie-notice">{long}</div>',
        f'<ul class="menu"><li>{long}<ul><li>{long}</li></ul><li>{long}</ul>',
        f'<p class="advert">{long}',
        f"<form><input name=q><p>{long}</p></form>",
        f"<nav>{long}</nav><header>{long}</header><footer>{long}</footer>",
    ]
    for body in ("<article><h1>Title</h1><p>Short.</p></article>", '<div class="content"><h1>Title</h1><p>Short.</p></div>', "<h1>Title</h1><p>Short.</p>"):
        for part in beside:
            for page in (part + body, body + part):
                assert [text for _, text in main_blocks_of(page)[1]] == ["Title", "Short."], page[:90]


def test_a_form_around_the_whole_page_is_no_form():
    inner = ("<article><p>Text</p></article>", '<input name="q"><div class="content"><p>Text</p></div>', "<input type=hidden name=state><p>Text</p>", "<nav>Home</nav><input><p>Text</p>")
    for page in inner:
        assert [text for _, text in main_blocks_of(f"<body><form id=all>{page}</form><footer>End</footer></body>")[1]] == ["Text"], page


def test_deep_and_unclosed_pages_take_linear_time():
    began = time.monotonic()
    for piece in ("<div>x", "<ul><li>x", "<p>x</section>", "<table><tr><td>x"):
        containers, blocks = main_blocks_of(piece * (1_000_000 // len(piece)))
        assert len(blocks) == 1_000_000 // len(piece)
    assert time.monotonic() - began < 60
