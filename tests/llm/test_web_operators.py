"""Page text and archive revisits on pages and captures invented for the tests."""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from churnlake.llm.revisits import resolve_revisits
from churnlake.llm.wrappers import EVIDENCE, align, article_place, extract_main_text, fold, main_text, template_text, wrapper_of


def page(i: int, extra: str = "") -> str:
    return (
        f"<html><head><title>t</title></head><body><div class='top-menu'><a>Home {i}</a></div><div>Always the same words</div>"
        f"<div id=content><h1>Title {i}</h1><p>First &amp; {i}<p>second <b>bold</b>\n text {i}{extra}</div>"
        f"<script>var a='<p>no</p>'</script><div class='comments'><p>Reader {i}</p></div></body></html>"
    )


def test_wrapper_has_slots_options_and_groups():
    whole = fold(align(wrapper_of(page(1)), wrapper_of(page(2, "<ul><li>a<li>b</ul>"))))
    by_path = {w[0]: w for w in whole}
    assert by_path["html/body/div content/p"][2] and not by_path["html/body/div content/p"][1]
    assert by_path["html/body/div content/ul/li"][1:3] == [True, True]
    assert by_path["html/body/div"][3] and by_path["html/body/div content/h1"][3] is None
    assert not template_text(whole)


def test_main_text_without_template_parts(spark):
    rows = [(i, f"http://Host.example/{i}", page(i)) for i in range(EVIDENCE + 1)]
    rows += [(90, None, None), (91, "http://other.example/", ""), (92, "x", "<p>open <p>tags</div> &lt;b&gt; <")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    out = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert out[2] == "Title 2\n\nFirst & 2\n\nsecond bold text 2"
    assert out[90] == out[91] == "" and out[92] == "open\n\ntags\n\n<b> <"
    assert extract_main_text(pages.where("false")).count() == 0


def test_head_ends_without_its_end_tag():
    for start in ("<head><title>t</title><body>", "<html><head><meta charset=utf-8><title>a <b> c</title>", "<head><title>t</title></head><body>", "<head><title>t<body>"):
        assert main_text(f"{start}<article><p>Text</article>", {}) == "Text"


def test_names_exclude_parts_but_never_the_article():
    kept = [
        "<main class='has-sidebar'><p>Text</main>", "<div class='content no-sidebar'><p>Text</div>", "<article><section id=related-work>Text</section></article>",
        "<div class='content sidebar'><article class=search><p>Text</article></div>", "<div id=widget><main><p>Text</main></div>",
        "<article><div class=header>Text</div></article>",
    ]
    dropped = "<div class='wide top-menu'>Menu</div><div class=comment-list><article>Reader</article></div><div id=ad-1>Buy</div><p class=notice>Notice"
    for html in kept:
        assert main_text(html, {}) == "Text"
    assert main_text(f"<main><p>{'Long text ' * 9}</p>{dropped}</main>", {}) == ("Long text " * 9).strip()


def test_constant_text_stays_within_the_article():
    def texts(html):
        pages = [html(i) for i in range(EVIDENCE + 1)]
        template = template_text(reduce(align, map(wrapper_of, pages)))
        return {main_text(p, template) for p in pages}

    own = {f"Daily report\n\nText {i}" for i in range(EVIDENCE + 1)}
    assert texts(lambda i: f"<div>Our slogan</div><article><h1>Daily report</h1><p>Text {i}</article>") == own
    assert texts(lambda i: f"<div>Our slogan</div><div id=content><h1>Daily report</h1><p>Text {i}</div>") == own
    assert texts(lambda i: f"<nav>{i}</nav><script>{i}</script><article><p>One text</article>") == {"One text"}
    assert texts(lambda i: f"<nav>{i}</nav><div><p>One text</div>") == {"One text"}


def test_wrapper_alone_finds_the_article():
    """No tag or name of these pages tells what is the article."""
    def texts(html):
        pages = [html(i) for i in range(EVIDENCE + 1)]
        whole = reduce(align, map(wrapper_of, pages))
        return [main_text(p, template_text(whole), article_place(whole)) for p in pages]

    article = "<h1>Title {0}</h1><p>The long text of page {0} goes on</p><div>and {0} on</div>"
    expected = [f"Title {i}\n\nThe long text of page {i} goes on\n\nand {i} on" for i in range(EVIDENCE + 1)]
    around = "<div>Go {0}</div><div>" + article + "</div><div>Buy {0}</div><p>Printed {0}</p>"
    assert texts(around.format) == expected
    assert texts(("<form id=page>" + around + "</form>").format) == expected
    assert texts(("<div class=x><header>Site {0}</header>" + article + "</div>").format) == expected
    assert texts(("<div>Go {0}</div><div><header>" + article.replace("</h1>", "</h1></header>") + "</div>").format) == expected
    comments = "<div class=comments><h2>Readers {0}</h2>" + "<p>A reader of page {0} writes much more than the article has</p>" * 3 + "</div>"
    assert texts((around + comments).format) == expected
    # A page of another kind keeps what names and tags don't exclude.
    whole = reduce(align, [wrapper_of(around.format(i)) for i in range(EVIDENCE + 1)])
    assert main_text("<nav>Menu</nav><table><tr><td>Other</table>", {}, article_place(whole)) == "Other"


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [
        (1, "http://A.example:80/p?b=2&a=1#x", at(1), "response", {"etag": "v1", "content-type": "text/html", "date": "1"}),
        (2, "https://a.example/p?a=1&b=2", at(2), "revisit", {"etag": "v1", "date": "2", "server": "s"}),
        (3, "https://a.example/p?a=1&b=2", at(3), "response", {"etag": "v2"}),
        (4, "https://a.example/p?a=1&b=2", at(4), "revisit", {"etag": "v1"}),
        (5, "https://a.example/p?a=1&b=2", at(5), "revisit", None),
        (6, "https://b.example", at(5), "revisit", {"etag": "v1"}),
        (7, None, None, "revisit", {}),
    ]
    # One busy page over many partitions: every revisit finds the same response.
    rows += [(100, "http://busy.example/", at(1), "response", {"etag": "e"})]
    rows += [(101 + i, "http://busy.example/", at(2), "revisit", {"etag": "e"}) for i in range(400)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>")
    out = {r.record_id: r for r in resolve_revisits(records.repartition(8)).collect()}
    assert out[2].response_id == 1 and out[2].headers == {"etag": "v1", "content-type": "text/html", "date": "2"}
    assert [out[i].status for i in (2, 4, 5, 6, 7)] == ["resolved", "changed", "unverified", "missing", "missing"]
    assert all(out[101 + i].response_id == 100 for i in range(400))
    assert resolve_revisits(records.where("false")).count() == 0


def test_unclosed_tags_cost_no_more_than_their_length():
    for piece in ("<script ", '<a "', "<a<", "</ ", "<title>", "<!-- "):
        started = time.process_time()
        main_text(piece * (500_000 // len(piece)), {})
        assert time.process_time() - started < 20, piece  # seconds; with the square of the length it would be minutes


def test_entity_tags_are_compared_weakly(spark):
    """Captures made up for the test."""
    at = dt.datetime(2026, 1, 1)
    tags = {1: ('"v1"', 'W/"v1"'), 2: ('W/"v1"', '"v1"'), 3: ('W/"v1"', 'W/"v2"')}
    rows = [(10 * i + k, f"http://a/{i}", at + dt.timedelta(days=k), ("response", "revisit")[k], {"etag": t}) for i, pair in tags.items() for k, t in enumerate(pair)]
    records = spark.createDataFrame(rows, "record_id int, url string, captured_at timestamp, kind string, headers map<string,string>")
    assert {r.record_id: r.status for r in resolve_revisits(records).collect()} == {11: "resolved", 21: "resolved", 31: "changed"}
