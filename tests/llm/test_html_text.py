import random

from marquee.llm.html_text import main_texts, shared_lines, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="page">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy <div>now</div></div>
<article><h1>Caf&eacute;  &amp;amp; more</h1><p><b>One<br>two&nbsp;three<p>Four <i>fi</i>ve<aside>Side</aside><div id="cookie-notice">Ok?</div>
<p>1 &lt; 2 <form><input name=q>Go</form></p><section class="reader-comments"><p>First!</p></section></article><footer>&copy; x</footer></body></html>"""

SCHEMA = "page_id long, url string, html string, text string"


def test_article_without_its_surroundings():
    blocks, marked = text_blocks(PAGE)
    assert marked and blocks == ["Café & more".replace("&", "&amp;"), "One two three", "Four five", "1 < 2"]


def test_left_out_elements_end_without_their_end_tag():
    article = lambda inner: text_blocks(f"<html><head><title>T</title><body><article>{inner}</article><p>after")[0]
    assert article('<p class="ad">Buy<p>one<p>two') == ["one", "two"]
    assert article('<div><p class="ad">Buy <b>now</b></div>one') == ["one"]
    assert article('<ul><li class="share">Tell<ul><li>x<li>y</ul> more<li>one</ul>two') == ["one", "two"]
    assert article('<ul><li>one<li class="share">Tell <div>all</div></ul>two') == ["one", "two"]
    assert article('<table><tr><td class="ad">Buy<table><tr><td>x</table><td>one<tr class="ad"><td>no</td><td>no<tr><td>two</table>three') == [
        "one", "two", "three"]
    assert article('<dl><dt class="ad">Buy<dd>one</dl>') == ["one"]


def test_article_chapters_stay_whatever_their_link_target():
    page = ('<article><section id="related-work"><h2 id="search">Search</h2><p class="social-history">one</section>'
            '<div class="related-posts">More</div><div class="box ad">Buy</div></article>')
    assert text_blocks(page) == (["Search", "one"], True)


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(shared_lines(a, b)) == best[-1][-1]


def test_unmarked_pages_lose_lines_shared_with_neighbours(spark):
    page = lambda *own: "<div>Site name</div>" + "".join(f"<p>{line}" for line in own) + "<div>Imprint</div>"
    rows = [(1, "http://h.example/a/1", page("one", "two"), "x"), (2, "http://h.example/a/2", page("three"), "x"),
            (3, "http://other.example/a/3", page("four"), None), (4, None, None, None), (5, "http://[bad", "", None),
            (6, "http://c.example/1", page("same"), None), (7, "http://c.example/2", page("same"), None),
            (8, "u", "<p>cut <a href='x", None), (9, "u", PAGE + "<p>" + "long " * 50_000, None)]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    texts = {k: row.text for k, row in got.items()}
    assert texts[1] == "one\n\ntwo" and texts[2] == "three" and texts[3] == "Site name\n\nfour\n\nImprint"
    assert texts[4] == texts[5] == "" and texts[6] == texts[7] == "Site name\n\nsame\n\nImprint"
    assert texts[8].startswith("cut") and texts[9].startswith("Café")
    assert all(row.n_chars == len(row.text) for row in got.values())
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
