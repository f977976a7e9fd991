"""Main texts of small pages.  All pages are made up for the test."""

from __future__ import annotations

import random

import pytest

from tollgate.llm.page_text import _walk, extract_texts

plain = lambda html: _walk(html, frozenset())[0]


def test_markup():
    assert plain(None) == plain("") == plain("<nav>x</nav>") == ""
    page = '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>{}<footer>f</footer>'
    body = "<article><h1>A &amp; B</h1><p><b>one\n  two<br><p>thr<i>ee</i> &lt;4&gt; &am<!-- no --></p><p hidden>h</p><div id='comments'><p>c</p></div></article>"
    assert plain(page.format(body)) == "A & B one two three <4> &am"
    assert plain(page.format("<main><header>h</header><p>x")) == "h x"
    assert plain(page.format("<p>x < y<p>1")) == "x < y 1"
    assert plain("<article><p>cut <a href='/x") == "cut"
    assert plain("<article>" + "<div>" * 20_000 + "deep") == "deep"
    assert plain("<table><tr><td>a<td>b<tr><td>c</table><p>d</b>e") == "a b c de"
    assert plain('<article>s</article><article class="teaser">longer one</article>') == "longer one"


def test_names_inside_an_article():
    kept = '<h2 id="social-history">a</h2><section id="search-and-rescue">b</section><section id="related-work">c</section><p class="notice">d</p><h2 id="comments">e</h2>'
    gone = '<div class="box ad">x</div><div role="navigation">x</div><div class=share>x</div><div id="respond">x</div>'
    assert plain(f"<article>{kept}{gone}</article>") == "a b c d e"
    assert plain('<body><h2 id="social-history">a</h2><div class="main-menu">x</div>') == "a"
    assert len(_walk('<article><ul class="share-buttons"><li>x</ul><ul><li>y</ul></article>', frozenset())[1]) == 1


def test_several_articles():
    page = "<main><h1>Live</h1><article>first <article>inner</article></article><div><article>the second one</article></div>{}<article>third</article></main>"
    extra = '<article class="card teaser">t</article><article class="related">r</article><article class="comment">c</article>'
    assert plain(page.format(extra)) == "first inner the second one third"
    assert plain("<div role=main>a</div><div role=main>b c</div>") == "a b c"


def test_site_template(spark):
    rows = [(i, f"http://Site.example/{i}", f"<body><div><span>All about cats</span></div><p>Story {i}</p><div>Made with care</div></body>", "old") for i in range(8)]
    rows += [(i, f"http://site.example/{i}", f"<article><p>Quoted by all</p><div>Read on!</div>Own {i}</article>", None) for i in range(8, 16)]
    rows += [(20, "http://other.example", rows[0][2], None), (21, None, rows[1][2], None), (22, "no url", None, None), (20, "http://other.example", rows[0][2], None)]
    df = spark.createDataFrame(rows, "id int, url string, html string, text string")
    got = extract_texts(df).collect()
    assert len(got) == len(rows)
    texts = {r.id: r.text for r in got}
    assert all(texts[i] == f"Story {i}" for i in range(8))
    assert all(texts[i] == f"Quoted by all Own {i}" for i in range(8, 16))
    assert texts[20] == "All about cats Story 0 Made with care" and texts[21] == "All about cats Story 1 Made with care" and texts[22] == ""
    assert extract_texts(df.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div>Site name</div><p>{}</p></body>"
    rows = [(f"http://a.example/{i}", page.format("Copied story" if i < 9 else f"Story {i}")) for i in range(15)]
    texts = {r.url: r.text for r in extract_texts(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert texts == {url: "Copied story" if i < 9 else f"Story {i}" for i, (url, _) in enumerate(rows)}


def test_template_of_a_section_on_a_large_site(spark):
    rows = [(f"http://a.example/{i}", f"<body>{'<div>Section menu</div>' if i < 6 else ''}<p>Story {i}</p></body>") for i in range(200)]
    texts = {r.url: r.text for r in extract_texts(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert texts == {url: f"Story {i}" for i, (url, _) in enumerate(rows)}


def test_sentences_stay_whole_on_pages_without_an_article(spark):
    page = "<body><div class='content has-sidebar'><h2>Background</h2><p>The <b>president</b> flew to <a href='/l'>London</a> {}</p></div><ul><li><a>Home</a><li><a>News</a></ul></body>"
    rows = [(f"http://a.example/{i}", page.format(i), "x") for i in range(6)]
    got = extract_texts(spark.createDataFrame(rows, "url string, html string, host string")).collect()
    assert {r.url: r.text for r in got} == {url: f"Background The president flew to London {i}" for i, (url, _, _) in enumerate(rows)}


KEPT = {
    "<h2 id='related-work'>{}</h2>": "{}", "<p>{} <b>and</b> <a href='/x'>more</a></p>": "{} and more", "<section id='comments-on-tax'><p>{}</p></section>": "{}",
    "<blockquote class=quote>{}</blockquote>": "{}", "<ul><li>{}<li>two</ul>": "{} two", "<div class='ad-free text'>{}</div>": "{}", "<p class='comment-text'>{} &amp; co</p>": "{} & co"}
GONE = ["ad-slot", "comment-list", "comments-area", "share-buttons", "related-posts", "newsletter-signup", "cookie-banner", "advert-box", "ad", "post-comments"]


@pytest.mark.parametrize("around", ["<body>{}</body>", "<body><nav>menu</nav><article>{}</article><footer>f</footer></body>", "<body><main>{}</main></body>"])
def test_pages_put_together_from_known_blocks(around):
    """What belongs to the text is known for each block, so the whole text is too."""
    rnd = random.Random(2)
    for k in range(60):
        blocks, text = [], []
        for j in range(rnd.randrange(12)):
            if rnd.random() < .5:
                blocks.append(f"<{(tag := rnd.choice(['div', 'section']))} class='box {rnd.choice(GONE)}'><p>unwanted {j}</p></{tag}>")
            else:
                html, plainly = rnd.choice(list(KEPT.items()))
                if around.startswith("<body>{") and ("id=" in html or "comment-" in html):
                    continue  # outside articles, single words count in every attribute
                blocks.append(html.format(f"word {k} {j}"))
                text.append(plainly.format(f"word {k} {j}"))
        assert plain(around.format("\n".join(blocks))) == " ".join(text)
