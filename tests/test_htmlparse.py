"""The page parser on small hand-written pages (no Spark needed)."""

from trawl.functions.htmlparse import parse_page


def texts(page, flag):
    return " ".join(n["text"] for n in page["nodes"] if n[flag]).split()


def test_script_and_comment_text_is_not_body_text():
    p = parse_page('<html><body><script>var s="</p>";</script><!-- hidden --><p>shown</p></body></html>')
    assert texts(p, "body") == ["shown"]
    assert p["scripts"][0]["text"] == 'var s="</p>";'


def test_unclosed_paragraphs_close_at_the_next_block():
    p = parse_page("<body><p>one <b>bold<p>two<li>a<li>b</body>")
    assert p["blocks"][:2] == ["one  bold", "two"]
    assert p["blocks"][2:] == ["a", "b"]


def test_page_without_body_uses_the_whole_document():
    p = parse_page("<title>T</title><div>x</div>")
    assert texts(p, "body") == ["T", "x"]


def test_scope_excludes_nav_inside_article_and_counts_nested_regions_once():
    p = parse_page("<body><nav>menu</nav><article><section>a</section><nav>b</nav>"
                   "<div class='Post-body'>c</div></article><footer>f</footer></body>")
    assert texts(p, "scoped") == ["a", "c"]


def test_attributes_entities_and_lang():
    p = parse_page('<html lang="en-US"><head><meta name="description" content="A &amp; B">'
                   '<link rel="canonical" href="/x"></head><body><a href="/a?x=1&amp;y=2">l</a></body></html>')
    assert p["lang"] == "en-US"
    assert p["metas"][0]["content"] == "A & B"
    assert p["links"] == [{"rel": "canonical", "href": "/x"}]
    assert p["anchors"] == ["/a?x=1&y=2"]


def test_address_line_breaks_and_itemprops():
    p = parse_page('<body><address>Main St 5<br>Berlin</address><span itemprop="author">Ann <b>Lee</b></span>'
                   '<time datetime="2024-01-02">Jan</time></body>')
    assert p["addresses"] == ["Main St 5\nBerlin"]
    assert p["props"][0]["itemprop"] == "author" and p["props"][0]["text"].split() == ["Ann", "Lee"]
    assert p["props"][1]["datetime"] == "2024-01-02"


def test_null_page():
    assert parse_page(None) is None


def test_deeply_nested_unclosed_markup_stays_linear():
    import time

    html = "<body>" + "<div><b>x " * 20000 + "</body>"
    t = time.perf_counter()
    p = parse_page(html)
    assert time.perf_counter() - t < 5
    assert len(texts(p, "body")) == 20000
    assert all(len(b.split()) < 400 for b in p["blocks"])


def test_body_ends_an_open_head():
    page = parse_page("<html><head><title>T</title><body><p>Main text</p></body></html>")
    assert [s["text"] for s in page["segments"]] == ["Main text"]
    page = parse_page("<head><title>T</title><div>Early</div>")
    assert [s["text"] for s in page["segments"]] == ["Early"]


def test_heading_keeps_nested_text_and_nodes_stay_whole():
    page = parse_page("<body><h1>Big <em>News</em> day</h1><p>5<6 &amp; 7</p></body>")
    assert page["h1s"] == ["Big News day"]
    assert [n["text"] for n in page["nodes"]] == ["Big ", "News", " day", "5<6 & 7"]
