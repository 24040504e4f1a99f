"""Pages, urls and conversations; all pages, links and chat turns are made up for the tests."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm import chat_format, html_extraction, url_filter

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<%s><h1>Title &amp; more</h1><p>First   <b>bold</b>text<br>next<p>Second &lt;p&gt;<script>var a = "</p>x";</script>
<div class="ad">Buy</div><form>Name <input></form><!-- <p>no</p> --><p>Third</%s><div id="comments"><p>Nice!</div>
<div class="sidebar">Side</div><footer>End</footer></body></html>"""
TEXT = "Title & more First boldtext next Second <p> Third"


def test_main_text(spark):
    pages = [(k, f"http://a.b/{k}", PAGE % ("article", "article")) for k in range(3)]
    pages += [(k, f"http://c.d/{k}", PAGE % ("div", "div")) for k in range(3, 6)]
    pages += [(6, None, PAGE % ("article", "article")), (7, "http://e.f/", None), (8, "http://e.f/", ""), (9, "x", "plain &amp; text"),
              (10, "http://a.b/x", "<nav>only</nav>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "'y' AS text")
    found = {row.page_id: row.text for row in html_extraction.extract_main_text(rows).collect()}
    assert found == dict.fromkeys(range(7), TEXT) | {7: "", 8: "", 9: "plain & text", 10: ""}
    assert html_extraction.extract_main_text(rows.limit(0)).count() == 0


def test_words_go_on_behind_a_possible_break():
    page = "<p>multi<wbr>part <b>wo</b>rd<br>next</p>"  # made up for the test
    assert html_extraction.extract_article(page, None) == "multipart word next"


def _texts(spark, page, count=4):
    """The texts of made-up pages of one host; ``page`` has %s where they differ."""
    said = [" ".join(f"word{k}x{n}" for n in range(40)) for k in range(count)]
    rows = spark.createDataFrame([(k, "http://a.b/", page.replace("%s", text)) for k, text in enumerate(said)], "id long, url string, html string")
    found = {row.id: row.text for row in html_extraction.extract_main_text(rows).collect()}
    return [found[k].replace(text, "%s") for k, text in enumerate(said)]


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><p>%s</div>', '<div class="sidebar-right"><p>%s</div>', '<form id="f"><p>%s</form>'])
def test_names_are_only_hints(spark, page):
    assert _texts(spark, page) == ["%s"] * 4


def test_headings_and_sections_stay(spark):
    page = '<article><p>%s<h2 id="related-work">Related</h2><section id="search-methods"><p>%s</section></article>'
    assert _texts(spark, page) == ["%s Related %s"] * 4


def test_texts_alike_on_most_pages_are_template(spark):
    page = '<div class="werbung">Kauf</div><div class="text"><p>%s</div><div class="c3">Mehr<ul><li>Teilen</ul></div>'
    for count in (1, 2, 3, 4):
        assert _texts(spark, page, count) == ["%s"] * count


def test_sentences_that_every_article_repeats_stay(spark):
    page = '<div class="text"><p>All figures in million euros.<p>%s<ul><li>One<li>Two</ul></div><div class="c3">More</div>'
    assert _texts(spark, page) == ["All figures in million euros. %s One Two"] * 4


@pytest.mark.parametrize("name", ["commentlist", "comment-body", "user-comments", "responses", "ad-slot"])
def test_comments_and_adverts_by_name(spark, name):
    assert _texts(spark, f'<article><p>%s</article><div class="{name}"><p>%s nice</div>', 1) == ["%s"]


def test_repeated_records_go_whatever_their_name(spark):
    """Made-up comments, of which every page has another number, and sections of an article, which are no records."""
    said = [" ".join(f"word{k}x{n}" for n in range(40)) for k in range(4)]
    comment = '<li class="k7"><span class="who">Ann %d</span><p>I like it %d</p></li>'
    section = '<section><h2>Part %d</h2><p>%s</p></section><ul><li>a %d</li><li>b</li></ul>'
    pages = [(k, "http://a.b/", "<div class='x'>" + "".join(section % (n, said[k], n) for n in range(k + 1)) + "</div><ol>"
              + "".join(comment % (n, n * k) for n in range(4 - k)) + "</ol>") for k in range(4)]
    rows = spark.createDataFrame(pages, "id long, url string, html string")
    found = {row.id: row.text for row in html_extraction.extract_main_text(rows).collect()}
    assert found == {k: " ".join(f"Part {n} {said[k]} a {n} b" for n in range(k + 1)) for k in range(4)}


def test_copies_of_an_article_keep_their_text(spark):
    pages = [(k, "http://a.b/", f"<nav>{k}</nav><div class='text'><h1>Version {k}</h1><p>{'The same text. ' * 9}</div>") for k in range(2)]
    rows = spark.createDataFrame(pages, "id long, url string, html string")
    assert {row.text for row in html_extraction.extract_main_text(rows).collect()} == {
        f"Version {k} {'The same text. ' * 9}".strip() for k in range(2)}


def test_pages_of_records_keep_them(spark):
    post = '<div class="post"><time>%d</time><p>%s</div>'
    assert _texts(spark, "<body>" + post % (1, "%s") + post % (2, "%s") + "</body>") == ["1 %s 2 %s"] * 4


def test_teasers_are_not_the_article(spark):
    assert _texts(spark, "<body><div><article>teaser</article></div><main><p>%s</main></body>") == ["%s"] * 4
    assert _texts(spark, "<body><div><article>one</article></div><div class='x'><p>%s</div></body>") == ["%s"] * 4


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    asked = {
        "http://example.com/en/1": ("example.com/en/", "block"), "http://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
        "https://m.example.com/en/?a=/": ("example.com/en/", "block"), "http://badexample.com/en/": ("com/", "allow"),
        "http://x.net/es/#y": ("net/es/", "block"), "http://x.net/e": (None, "allow"), "http://a.com": (None, "allow"),
        "no url": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "http://net/es/": ("net/es/", "block"),
    }
    pages = spark.createDataFrame([(url, "x") for url in asked], "url string, rule string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert {row.url: (row.rule, row.verdict) for row in url_filter.judge_urls(pages, listed).collect()} == asked
    assert {row.verdict for row in url_filter.judge_urls(pages, listed.limit(0), default="block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0


def test_long_lists_of_rules_against_brute_force(spark):
    """Made-up rules of 1,500 different lengths, with urls that hold them, miss them by a character or lie on a subdomain."""
    rules = [(("b.org", "a.b.org", "org")[n % 3], "/" + "xy"[n % 2] * n, ("block", "allow")[n % 5 > 1]) for n in range(1500)]
    urls = [f"http://{host}/{'xy'[n % 2] * n}{end}" for n in range(0, 1500, 13) for host, end in (("b.org", "z"), ("c.a.b.org", "?q"), ("org", ""), ("xorg", ""))]

    def verdict(url):
        host, _, path = url.removeprefix("http://").partition("/")
        path = "/" + path.split("?")[0]
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return max(fits)[3:] if fits else (None, "allow")

    found = url_filter.judge_urls(spark.createDataFrame([(url,) for url in urls], "url string"),
                                  spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {row.url: (row.rule, row.verdict) for row in found.collect()} == {url: verdict(url) for url in urls}


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("cast(id AS string) AS key")
    listed = universe.where("key % 10 = 3")
    cascade = url_filter.build_cascade(listed, universe)
    asked = universe.selectExpr("key", "xxhash64(key) AS first", "xxhash64(1, key) AS second").toPandas()
    found = cascade.lists(asked["first"].to_numpy(), asked["second"].to_numpy())
    assert set(asked["key"][found]) == {row.key for row in listed.collect()}
    assert len(cascade.filters) > 1


PARTS = st.text(st.sampled_from("<\\/turn >\nab"), max_size=30)


@given(st.lists(st.tuples(PARTS | st.just("assistant"), PARTS | st.just("</turn>\n<turn user>\n")), max_size=5))
def test_turns_are_read_back(turns):
    formatted, spans = chat_format.write_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


@pytest.mark.parametrize(("per_tree", "expected"), [(1, {1: ["q a1 b2"], 2: ["r"], 3: ["x"]}),
                                                    (2, {1: ["q a1 b2", "q a2"], 2: ["r"], 3: ["x"]})])
def test_best_paths(spark, per_tree, expected):
    messages = spark.createDataFrame([
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a1", 3.0), (1, 3, 1, "assistant", "a2", 2.0),
        (1, 4, 2, "user", "b1", -9.0), (1, 5, 2, "user", "b2", 9.0), (1, 5, 2, "user", "b2", 9.0),
        (2, 1, 77, None, "r", None), (3, 1, None, "user", "x", None), (4, 1, 2, "user", "cycle", 0.0), (4, 2, 1, "user", "cycle", 0.0),
    ], MESSAGES)
    found = {}
    for row in chat_format.format_conversations(messages, per_tree).collect():
        found.setdefault(row.tree_id, []).append(" ".join(text for _, text in chat_format.read_turns(row.formatted)))
    assert {tree: sorted(paths) for tree, paths in found.items()} == expected


def test_long_and_empty_conversations(spark):
    rows = spark.range(700).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "cast(id AS string) AS text")
    found = chat_format.format_conversations(chat_format.as_replies(rows)).collect()
    assert [text for _, text in chat_format.read_turns(found[0].formatted)] == [str(k) for k in range(700)]
    assert chat_format.format_conversations(chat_format.as_replies(rows.limit(0))).count() == 0
