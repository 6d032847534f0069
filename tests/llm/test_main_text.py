"""Main-text extraction; all pages here are made up."""

import time

import pytest

from simtide.llm.main_text import extract_main_texts, main_text, tag_costs

MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>Books and other things</a></ul></nav>"
FOOTER = "<footer><p>All rights are reserved by nobody in particular, see the imprint.</p></footer>"
STORY = "Once there was a page with quite a few words that told a story."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("just words", "just words"),
        (f"<html><head><title>No</title><style>p{{}}</style></head><body>{MENU}<article><h1>A  title</h1><p>{STORY}</article>{FOOTER}", f"A title\n\n{STORY}"),
        # Known elements within the article go, the rest stays, however short.
        (f"<main><h1>T</h1><div class='cookie-notice'>We use <b>cookies</b>.</div><p>{STORY}</p><aside>Read more</aside><form><p>Mail?</p></form><p>End</p></main>", f"T\n\n{STORY}\n\nEnd"),
        (f"<article><p>{STORY}</p></article><section id='comments'><article><p>{STORY * 9}</p></article></section>", STORY),
        (f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{STORY}</p></article>", f"Title\n\n{STORY}"),
        (f"<body class='has-sidebar'><div class='with-comments'><p>{STORY}</p></div>", STORY),
        # Without labels the stretch with most words is the text.
        (f"<body><div>My site</div><div><h2>Title</h2><p>{STORY}</p><p>More</p></div><div>Imprint</div></body>", f"Title\n\n{STORY}\n\nMore"),
        ("<p>a &lt;b&gt; &amp;amp; c&nbsp;d\n\t<i>e</i>f<br>g 1 < 2</p>", "a <b> &amp; c d ef g 1 < 2"),
        (f"<article><p title='x > y' data-a=\"</article>\">{STORY}</p><!-- <p>no</p> --><script>'<p>no</p>'</script><p>yes</p>", f"{STORY}\n\nyes"),
        (f"<article><p>{STORY}</p><ul><li class='ad'>Buy<li>one<li>two</ul>", f"{STORY}\n\none\n\ntwo"),
        ("<nav><p>only a menu", ""),
    ],
)
def test_pages(page, text):
    assert main_text(page, {}) == text


@pytest.mark.parametrize("part", ["<a", "<a b='", "<!--", "<b>", "</b>", "<li>", "<p x=\"", "<script>", "= ", "<nav>", "<td><span>", "&amp"])
def test_long_broken_pages_take_linear_time(part):
    started = time.time()
    main_text(part * 200_000, {})
    main_text(f"<article>{part * 100_000}", {})
    assert time.time() - started < 20


def test_costs_are_learned_from_labelled_pages(spark):
    # In these pages sections stand in the article and quotes don't, unlike in the first guess.
    page = f"<body><blockquote>Quote of the day</blockquote><article><section><p>{STORY}</p></section><section><p>Then</p></section></article>"
    pages = spark.createDataFrame([(i, "u", f"{page}{i}", 7) for i in range(300)] + [(999, None, None, 7)], "page_id long, url string, html string, text int")
    costs = tag_costs(pages)
    assert costs["section"] < 1 < 10 < costs["blockquote"]
    unlabelled = page.replace("article", "div")
    rows = [(1, "u", unlabelled, 7), (1, "u", unlabelled, 7), (None, None, None, None)]
    found = extract_main_texts(spark.createDataFrame(rows, pages.schema), costs).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "u", f"{STORY}\n\nThen", len(STORY) + 6)] * 2 + [(None, None, "", 0)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert tag_costs(pages) == {} and extract_main_texts(pages, {}).collect() == []
