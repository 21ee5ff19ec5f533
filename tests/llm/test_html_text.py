import time

import pytest

from changeflow.llm.html_text import extract_main_text, main_text

PARAGRAPHS = [f"Paragraph {i}, with enough words to read; it ends here." for i in range(4)]
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("only &lt;text&gt;", "only <text>"),
    ("<article><h1>Title</h1><p><b>One &amp; two.<br><p>Three\n  four.</p></p></article>", "Title\nOne & two.\nThree four."),
    ('<script>var t="</p>";</script><style>p{}</style><p>Kept text, whole.</p><!-- <p>no</p> -->', "Kept text, whole."),
    ("<article><p>Unclosed paragraph, and more", "Unclosed paragraph, and more"),
])
def test_small_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("wrap", ["<article><h2>Head</h2>%s</article>", '<div id="content"><h2>Head</h2>%s</div>'])
def test_furniture_is_left_out(wrap):
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    page = (f'<html><head><title>T</title></head><body><header>Site name</header><nav>{MENU}</nav><div class="ad">Buy now, cheap!</div>{MENU}'
            + wrap % (body + '<form><label>Name</label></form><div class="cookie-notice">We use cookies, sorry.</div>')
            + '<section class="comments"><p>First comment, by a reader.</p></section><aside>More, elsewhere.</aside><footer>&copy; us</footer></body></html>')
    assert main_text(page) == "\n".join(["Head", *PARAGRAPHS])


@pytest.mark.parametrize("region", ["article", "main"])
def test_all_parts_of_an_article_are_kept(region):
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    page = (f'<body><nav>{MENU}</nav><{region}><h1>Title</h1><div class="entry">{body}</div>'
            f'<section><h2>Steps</h2><ul><li>Stir</li><li>Wait</li></ul><pre>x = 1</pre></section></{region}><p>Elsewhere, on the page.</p></body>')
    assert main_text(page) == "\n".join(["Title", *PARAGRAPHS, "Steps", "Stir", "Wait", "x = 1"])


def test_a_teaser_in_an_article_element_does_not_hide_the_article():
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    for region in ("main", "div", "article"):
        page = f'<body><{region}><h1>Title</h1>{body}</{region}><article class="card"><h3>Other</h3><p>A teaser, short.</p></article></body>'
        assert main_text(page) == "\n".join(["Title", *PARAGRAPHS]), region


def test_links_and_headers_of_an_article_belong_to_it():
    references = [f"Writer {i}: On rivers and lakes ({1990 + i})" for i in range(5)]
    listed = "<ol>" + "".join(f'<li><a href="/{i}">{r}</a></li>' for i, r in enumerate(references)) + "</ol>"
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    expected = "\n".join(["Title", *PARAGRAPHS, *references])
    for region in ("article", "main", "div"):
        assert main_text(f'<body>{MENU}<{region}><h1><a href="/t">Title</a></h1>{body}{listed}</{region}></body>') == expected, region
    assert main_text(f"<article><header><h1>Title</h1><p>By a writer, today.</p></header>{body}{listed}</article>") == expected


def test_doubtful_class_names_only_count_without_running_text():
    page = ('<article><p class="share-price related">Prices rose, again.</p><div class="share">Tell friends</div>'
            '<div class="related"><a href="/x">Read this, too.</a></div><p>The end, for now.</p></article>')
    assert main_text(page) == "Prices rose, again.\nThe end, for now."


def test_unclosed_tags_take_time_in_proportion():
    def seconds(page):
        begin = time.process_time()
        assert main_text(page).count("\n") == page.count("x, y.") - 1
        return time.process_time() - begin
    for tags in ("<div>", "<b><i><p>", "<ul><li><b>"):
        seconds(f"{tags}x, y." * 2_000)
        assert seconds(f"{tags}x, y." * 32_000) < 40 * max(0.01, seconds(f"{tags}x, y." * 2_000)), tags


def test_pages_table(spark):
    twice = spark.createDataFrame([(1, "u", "<p>x, y.</p>")] * 2, "page_id long, url string, html string")
    assert [tuple(r) for r in extract_main_text(twice).collect()] == [(1, "u", "x, y.")] * 2
    rows = [(1, "http://a", "<p>x, y.</p>", 7), (None, None, None, 7), (3, "u", "<p>word, " * 30_000, 7)]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[1]["text"] == "x, y." and got[None]["text"] == "" and got[3]["text"].count("\n") == 29_999
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
