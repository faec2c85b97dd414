"""Page text, address rules and vector search. All pages and addresses are made up for the tests."""

import numpy as np

from paddock.llm import pages, search, urls

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><div class="main-menu">Menu</div>
<div id="content"><h2>Title &amp; more</h2><p>A long paragraph of text with <b>many words.<p>Short.
<div class="ad-box">Buy this</div><p>Another long
  paragraph of text, with a <a href="/x">link</a> inside.</p></div>
<section id="comments"><p>A reader's comment that goes on and on about nothing at all.</p></section>
<footer>Imprint</footer></body></html>"""


def test_main_text():
    assert pages.main_text(PAGE) == (
        "Title & more\nA long paragraph of text with many words.\nShort.\nAnother long paragraph of text, with a link inside."
    )
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("<article><h1>A</h1><p>b &quot;c&quot</article") == 'A\nb "c"'


def test_whole_article_without_an_article_element():
    long = [f"Paragraph {i} goes on for a good while, as those of an article do, and then it ends." for i in range(12)]
    inside = lambda texts: "".join(f"<p>{t}</p>" for t in texts)
    menu = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12)) + "</ul>"
    page = f"<body>{menu}<h1>Title</h1><p>Lead</p><div>{inside(long)}</div>{menu}</body>"
    assert pages.main_text(page) == "\n".join(["Title", "Lead", *long])
    page = f"<body>{menu}<h1><a href='/'>Title</a></h1><div>{inside(long[:11])}</div>{menu}<div>{inside(long[11:])}</div></body>"
    text = pages.main_text(page).split("\n")
    assert text[0] == "Title" and [t for t in text if t in long] == long


def test_names_made_from_titles_hide_nothing():
    text = "This part of the article goes on for a good while, and then it ends."
    part = f'<h2 id="social-impact">Impact</h2><p>{text}</p><section id="related-work"><h2>Related work</h2><p>{text}</p><p>{text}</p></section>'
    furniture = '<div class="ad">Buy this</div><div class="ad-box"><a href="/">Buy</a> <a href="/">that</a></div>'
    furniture += f'<div id="comments"><p>{text}</p></div>'
    expected = "\n".join(["Impact", text, "Related work", text, text])
    assert pages.main_text(f"<body><article>{part}{furniture}</article></body>") == expected
    assert pages.main_text(f"<body><div>{part}{furniture}</div></body>") == expected


def test_wrappers_with_furniture_names_hide_nothing():
    text = [f"Paragraph {i} goes on for a good while, as those of an article do, and then it ends." for i in range(5)]
    inside = "".join(f"<p>{t}</p>" for t in text)
    around = '<nav><a href="/">Home</a></nav>', '<div class="sidebar"><p>Other news of today</p></div><footer>Imprint</footer>'
    wrappers = ['<form id="aspnetForm">', '<div class="content-sidebar-wrap">', '<div class="site no-sidebar">', '<div id="page-with-navbar">']
    for article in (f"<article>{inside}</article>", f"<main>{inside}</main>", f"<div>{inside}</div>"):
        for wrapper in [*wrappers, "".join(wrappers)]:
            ends = "</div>" * wrapper.count("<div") + "</form>" * wrapper.count("<form")
            assert pages.main_text(f"<body>{wrapper}{around[0]}{article}{around[1]}{ends}</body>") == "\n".join(text), wrapper


def test_a_short_article_among_long_texts():
    long = "".join(f"<p>What reader {i} had to say about all this went on for a good while, and then it ended.</p>" for i in range(20))
    for other in (f"<div>{long}</div>", f'<div id="comments-area">{long}</div>', f'<div class="feedback">{long}</div>'):
        assert pages.main_text(f"<body><main><article><h1>News</h1><p>In brief.</p></article>{other}</main></body>") == "News\nIn brief."
    text = "<p>The article goes on for a while too, and then it ends.</p>"
    assert pages.main_text(f'<body><div>{text}</div><div id="comments-area">{long}</div></body>') == text[3:-4]


def test_every_page_gets_a_row(spark):
    table = spark.createDataFrame([(1, "u", PAGE, 1), (1, "u", PAGE, 1), (2, None, None, 2), (None, "v", "<p>é", 3)], "page_id long, url string, html string, text int")
    out = sorted((r.page_id or 0, r.n_chars) for r in pages.extract(table).collect())
    assert out == [(0, 1), (1, len(pages.main_text(PAGE))), (1, len(pages.main_text(PAGE))), (2, 0)]


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://WWW.Example.org/en/12?x#y": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "https://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "https://a.com/DE/://b.org/": ("a.com", "/DE/://b.org/", None, "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, None])], "page_id long, url string, rule string")
    out = {r.page_id: tuple(r)[1:] for r in urls.judge(table, rules).collect()}
    assert out == dict(enumerate([*cases.values(), cases[None]]))
    assert urls.judge(table, rules.where("false")).where("verdict = 'allow'").count() == len(out)


def test_search_equals_brute_force(spark):
    chance = np.random.default_rng(2)
    vectors = np.round(chance.normal(size=(600, 20)), 1)
    vectors[300:340] = vectors[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 20, "x"), (902, [float("nan")] * 20, "x"), (903, [1.0], "x"), (904, [], "x")]
    table = search.quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string"))
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    queries = table.where("vec_id % 50 = 0")
    for block in (4096, 5):
        assert {tuple(r) for r in search.top_products(table, queries, block_queries=block).collect()} == expected
    assert search.top_products(table, table.where("vec_id = 903")).count() == 0
    assert search.top_products(table.where("false"), queries).count() == 0
