"""Wrapper inference and text extraction on made-up pages."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from touchline.llm import wrappers


def _page(title: str, *paragraphs: str) -> str:
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><script>var a='<p>';</script></head><body>"
        f"<nav><ul><li>{title}<li>Home</ul></nav><div>Daily News since 1900</div>"
        f"<div class='text'><h1>{title}</h1>{body}<div id=comments>{title} is great</div></div>"
        "<aside>More</aside><footer>&copy; us</footer></body></html>"
    )


def _wrapper(*pages: str) -> wrappers.Part:
    first, *others = (wrappers.page_wrapper(wrappers.page_elements(p)) for p in pages)
    for page in others:
        first = wrappers.aligned(first, page)
    return first


def test_alignment_finds_slots_repeats_and_optional_parts():
    whole = _wrapper("<div><h1>A</h1><b>by</b><p>x<p>y</div>", "<div><h1>B</h1><b>by</b><i>!</i><p>z</div>").parts[0]
    assert [(p.label, p.repeated, p.optional) for p in whole.parts] == [
        ("h1", False, False), ("b", False, False), ("i", False, True), ("p", True, False),
    ]
    assert whole.parts[0].parts[0].text is None and whole.parts[1].parts[0].text == "by"


def _pattern(parts: list[wrappers.Part]) -> str:
    """A wrapper as a regular expression over tags, with # for a text."""
    out, at = "", 0
    while at < len(parts):
        end = at + 1
        while end < len(parts) and parts[end].joined:
            end += 1
        group = ""
        for part in parts[at:end]:
            one = f"<{re.escape(part.label)}>{_pattern(part.parts)}</>" if part.tag else "#"
            group += f"(?:{one}){'?' if part.optional else ''}"
        out += f"(?:{group})+" if parts[at].repeated else group
        at = end
    return out


def _tokens(element: wrappers.Element) -> str:
    return "".join("#" if isinstance(x, str) else f"<{x.label}>{_tokens(x)}</>" for x in element.inside)


def test_an_aligned_wrapper_matches_every_page():
    rng = random.Random(5)

    def inside(depth: int) -> str:
        tags = rng.choices(["div", "p", "h2", "b", "section", ""], k=rng.randrange(5))
        return "".join(f"<{t}>{inside(depth + 1) if depth < 3 else 'x'}</{t}>" if t else f"text {depth}" for t in tags)

    for _ in range(300):
        pages = [f"<div>{inside(0)}</div>" for _ in range(rng.randrange(1, 6))]
        pattern = re.compile(_pattern(_wrapper(*pages).parts))
        for page in pages:
            assert pattern.fullmatch(_tokens(wrappers.page_elements(page))), (page, pattern.pattern)


def test_wrappers_stay_small_however_many_pages_they_describe():
    rng = random.Random(6)
    texts = ["<h2 id=s{0}>Part {0}</h2>", "<p>Text {0}</p>", "<ul><li>{0}</ul>", "loose {0}", "<div>fixed</div>"]
    whole = _wrapper(*("<div>" + "".join(t.format(rng.random()) for t in rng.choices(texts, k=30)) + "</div>" for _ in range(200)))
    assert sorted(part.label for part in whole.parts[0].parts) == ["", "div", "h2", "p", "ul"]
    assert whole.pages == 200


def test_text_outside_the_varying_element_is_left_out(spark):
    pages = [_page("One &amp; two", "A  first\n line", "<b>Second</b><br>line"), _page("Three", "Other text here")]
    table = spark.createDataFrame([(i, "http://a.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rows = wrappers.extract_text(table.withColumn("main", F.lit(1))).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["One & two\n\nA first line\n\nSecond line", "Three\n\nOther text here"]


def test_article_inside_plain_divs(spark):
    page = "<body><div><div>Buy our paper<article><p>{}</article></div></div></body>"
    rows = [(i, "http://a.example/x", page.format(text)) for i, text in enumerate(["First story", "Second story"])]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [r.text for r in got.collect()] == ["First story", "Second story"]


def test_each_template_of_a_host_has_its_wrapper(spark):
    """Many pages of one template, few of another in which the first one's main label is site text."""
    site = "All rights reserved by the publisher. "
    news = "<body><div>" + site + "</div><div class=text><p>News {0} of the day</div>"
    blog = "<body><section><div class=text>" + site + "</div><div class=post><p>Post {0} by the editor, about {0}</div></section>"
    rows = [(i, "http://a.example/x", (blog if i % 20 == 0 else news).format(f"n{i}")) for i in range(60)]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Post n{i} by the editor, about n{i}" if i % 20 == 0 else f"News n{i} of the day" for i in range(60)
    }


def test_odd_pages(spark):
    htmls = [None, "", "plain & simple", "<p>a < b<p>c", "<div>" * 5000 + "deep" + "</div>" * 5000, "<a " * 3000, "<!-- open"]
    rows = [(i, None if i % 2 else "no url", h) for i, h in enumerate(htmls)]
    table = spark.createDataFrame([*rows, rows[3], (None, "http://b.example", "<p>x")], "page_id long, url string, html string")
    got = wrappers.extract_text(table).collect()
    assert len(got) == len(rows) + 2
    texts = {r.page_id: r.text for r in got}
    assert [texts[i] for i in range(5)] == ["", "", "plain & simple", "a < b\n\nc", "deep"]
    assert wrappers.extract_text(table.where(F.lit(False))).count() == 0


def test_names_and_forms_around_the_article_do_not_hide_it(spark):
    """The article's container is named for how the page is set up, or lies in a form or a widget."""
    inner = (
        "<div class='site-footer'>Imprint</div><div id=comments><p>Nice one, {0}</div>"
        "<article><h1>Story {0}</h1><p>What {0} did on a long day by the sea</article><form>Search here</form>"
    )
    around = [
        "<main class='has-sidebar'>{}</main>",
        "<div class='wide no-comments'>{}</div>",
        "<div id='ad-free'>{}</div>",
        "<section class='share-enabled'>{}</section>",
        "<form action=/post>{}</form>",
        "<div class='widget'>{}</div>",
        "<div>" * 200 + "{}" + "</div>" * 200,
    ]
    rows = [
        (10 * k + i, f"http://host{k}.example/{i}", f"<body><nav>Home</nav>{page.format(inner.format(name))}</body>")
        for k, page in enumerate(around)
        for i, name in enumerate(["Ann", "Bob", "Cat"])
    ]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    names = ["Ann", "Bob", "Cat"]
    assert {r.page_id: r.text for r in found} == {
        i: f"Story {names[i % 10]}\n\nWhat {names[i % 10]} did on a long day by the sea" for i, *_ in rows
    }


def test_furniture_is_left_out_at_any_depth():
    deep = "<div>" * 400 + "<nav>Home</nav><p>one<p>two<aside>More</aside>" + "</div>" * 400
    assert wrappers.main_text(deep, None) == "one\n\ntwo"
    # Elements that are never closed take no longer the more there are.
    assert wrappers.main_text("<blockquote>" * 50_000 + "<p>x" * 50_000, None).count("x") == 50_000


def test_long_comments_stay_furniture():
    page = "<h1>Title</h1><p>Short story.</p><div class=comments><article class=comment>" + "So true! " * 90 + "</article></div>"
    assert wrappers.main_text(page, None) == "Title\n\nShort story."
