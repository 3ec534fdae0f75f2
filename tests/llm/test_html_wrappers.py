"""Main text of web pages, on made-up sites of several kinds."""

from __future__ import annotations

import json
import random

from mercata.llm import html_blocks, html_wrappers

SCHEMA = "page_id long, url string, html string, text string, host string"


def _words(seed: int, n: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "über", "light", "walks"]) for _ in range(n))


def _texts(spark, pages: list[tuple]) -> dict:
    rows = [(i, url, page, "clash", "clash") for i, (url, page) in enumerate(pages)]
    got = html_wrappers.extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    rows = got.collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    return {r.page_id: r.text for r in rows}


def _article(i: int) -> tuple[str, str]:
    """A page with everything that doesn't belong to its article."""
    aside = f"<aside><p>{_words(i + 50)}</p></aside>" if i % 2 else ""
    page = f"""<!doctype html><html><head><title>T{i}</title><style>p {{}}</style></head>
      <body class="has-sidebar"><header><h2>Site</h2></header><div id='cookie-notice'>Cookies!</div>
      <nav><ul><li><a href=/a>A{i}</a><li><a href=/b>B</a></ul></nav>{aside}
      <article><h1>Title &amp; {i}</h1><p>{_words(i)}<p>A <b>b</b>old&nbsp;x<br>y &lt;i&gt;
      <form>Search {i}</form><ul><li>one</li><li>two {i}</li></ul><p>end {i}</p><!-- <p>no</p> -->
      <script>var a = "</p><p>no";</script></article>
      <section class="reader comments"><article><p>{_words(i + 90, 300)}</p></article></section>
      <div class="adBanner">{_words(i + 70)}</div><footer>&copy; {i}</footer></body>"""
    want = f"Title & {i} {_words(i)} A bold x y <i> one two {i} end {i}"
    return page, want


def test_articles_without_the_rest(spark):
    made = [_article(i) for i in range(15)]
    got = _texts(spark, [("https://me@News.example.com:80/x", page) for page, _ in made])
    assert got == {i: want for i, (_, want) in enumerate(made)}


def test_sites_without_telling_elements(spark):
    """The slots themselves show which text is the article, and which notice never changes."""
    menu = "".join(f"<td><a href='/{i}'>Section {i}</a></td>" for i in range(8))
    pages = [f"<body><table><tr>{menu}</tr></table><div><h1>Head {i}</h1><dl><dd>All rights kept"
             f"</dd></dl><p>{_words(i, 80)}</p></div></body>" for i in range(12)]
    got = _texts(spark, [("http://old.example.com/", page) for page in pages])
    assert got == {i: f"Head {i} {_words(i, 80)}" for i in range(12)}


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    pages = [(None, "plain text"), (None, None), ("", ""), ("http://a.example/", deep),
             ("no url", "<p>open <b>tags"), ("http://b.example/", "<article><p>1 < 2 & 3 > 2</article>"),
             ("http://c.example/", "<script>never ends <p>x</p>"), ("http://d.example/", "</p></div>x"),
             ("http://e.example/", '<p class="unclosed>a</p><p>b</p>')]
    got = _texts(spark, pages)
    assert [got[i] for i in range(8)] == ["plain text", "", "", "deep text", "open tags",
                                          "1 < 2 & 3 > 2", "", "x"]
    assert "b" in got[8]
    assert html_wrappers.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def _wrapper(*pages: str) -> html_wrappers.Part:
    wrapper = html_wrappers.Part()
    for page in pages:
        html_wrappers.add_page(wrapper, page)
    return wrapper


def test_wrapper_expressions():
    one = "<div><h1>a</h1><p>b</p><p>c</p></div>"
    assert _wrapper(one).expression() == "div(h1(#) p(#)+)"
    two = "<div><h1>a</h1><ul><li>x</li></ul><p>b</p></div>"
    assert _wrapper(one, two).expression() == "div(h1(#) ul(li(#))? p(#)+)"
    assert _wrapper("<p>a</p><ul><li>b</ul><p>c</p>").expression() == "(p(#)? ul(li(#))?)+"
    assert _wrapper("<h1>a</h1><p>b</p>", "<p>b</p><h1>a</h1>").expression() == "(h1(#)? p(#)?)+"


def test_merged_wrappers_know_all_pages():
    pages = [_article(i)[0] for i in range(9)]
    whole, merged = _wrapper(*pages), _wrapper(*pages[:4])
    merged.merge(html_wrappers.Part.load(json.loads(json.dumps(_wrapper(*pages[4:]).dump()))))
    assert merged.expression() == whole.expression()
    assert html_wrappers.main_slots(merged) == html_wrappers.main_slots(whole)


def test_every_start_has_its_end():
    rng = random.Random(5)
    tags = ["<p>", "</p>", "<div>", "</div>", "<li>", "</ul>", "<ul>", "<td>", "<tr>", "text", "<b>"]
    for _ in range(300):
        depth = 0
        for kind, *_ in html_blocks.blocks("".join(rng.choices(tags, k=30))):
            depth += {html_blocks.START: 1, html_blocks.END: -1, html_blocks.TEXT: 0}[kind]
            assert depth >= 0
        assert depth == 0
