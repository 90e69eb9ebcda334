import pytest

from brasa.llm import pagetext

LONG = "Words of the article that go on for a while, with some commas and no links at all. " * 4

#: Made-up pages and the text that belongs to their article.
PAGES = [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    (f"<body><nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1><p><b>{LONG}<br><p>two\n  lines</article><footer>&copy; x", f"T & U\n{LONG.strip()}\ntwo lines"),
    (f"<body><header><h1>Site</h1></header><div id='main-content'><div><p>{LONG}</p><p>{LONG}</p></div></div><div class='sidebar'>{LONG}</div><section id=comments><p>{LONG * 3}</section>", f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<article><p>{LONG}<script>var a='</p>'</script></p><!-- <p>no</p> --><form><input>x</form><div class=ad>buy</div><ul><li>a<li>b</ul>end &lt;b&gt; &#233;&am", f"{LONG.strip()}\na\nb\nend <b> é&am"),
    ("<article><p>short</p></article><div role=alert>" + LONG, "short"),
    (f"<body><div id='content' class='has-sidebar'><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar>{LONG}</div>", f"T\n{LONG.strip()}\n{LONG.strip()}"),
    (f"<body><div class='sidebar-layout'><p>{LONG}</p><p>{LONG}</p></div><div>Call us</div>", f"{LONG.strip()}\n{LONG.strip()}"),
    (
        f"<article><div class='article-header'><h1>T</h1><p>by A</p></div><p>{LONG}</p><h2 id='search'>S</h2><p>{LONG}</p><section id='related-work'><h2 id='related-work-title'>R</h2><p>{LONG}</p></section>"
        f"<div class='related'><h3>More</h3><a href=/a>one</a> <a href=/b>two</a></div><div class='comments'><p>{LONG}</p></div></article>",
        f"T\nby A\n{LONG.strip()}\nS\n{LONG.strip()}\nR\n{LONG.strip()}",
    ),
    (
        f"<body><div><ul><li><a href=/a>Page one</a><li><a href=/b>Page two</a></ul><div><h1>T</h1></div><div><p>{LONG}</p><p>{LONG}</p><ul><li>a<li>b</ul></div>"
        "<div>Call us</div><div><h3>More</h3><a href=/c>Another page</a><a href=/d>And another</a></div></div>",
        f"T\n{LONG.strip()}\n{LONG.strip()}\na\nb",
    ),
    (f"<body><form id=aspnetForm action=/><input type=hidden value=x><nav>Menu</nav><article><h1>T</h1><p>{LONG}</p></article></form>", f"T\n{LONG.strip()}"),
    (f"<body><form action=/><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div></form>", f"T\n{LONG.strip()}\n{LONG.strip()}"),
    (f"<body><form action=/find><p>{LONG}</p><p>{LONG}</p></form><article><p>short</p></article>", "short"),
    (f"<html><head><title>No</title><meta charset=utf-8><script>'<div>'</script><h1>T</h1><p>{LONG}</p>", f"T\n{LONG.strip()}"),
    (
        f"<main><h1>T</h1><p>{LONG}</p><p>{LONG}</p><ul><li><a href=/a>Page one</a><li><a href=/b>Page two</a></ul><div class='cookie-notice'><p>{LONG}</p></div>"
        f"<section class='comment-section'><p>{LONG}</p></section><div class=comment><p>{LONG}</p></div><article class=comment><p>{LONG}</p></article></main>",
        f"T\n{LONG.strip()}\n{LONG.strip()}",
    ),
    (f"<article><div class='cookie-recipe'><h2>Cookies</h2><p>{LONG}</p></div></article>", f"Cookies\n{LONG.strip()}"),
    ("<div>" * 40000 + "deep", "deep"),
    ("just text, 1 < 2 and no tags", "just text, 1 < 2 and no tags"),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_article_text(html, text):
    assert pagetext.main_text(html) == text


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(i, "u", h, 1) for i, (h, _) in enumerate(PAGES)] + [(3, None, "<p>" * 3000 + "deep", 1)], "page_id long, url string, html string, n_chars int")
    out = pagetext.extract_text(pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    assert [(r.text, r.n_chars) for r in out.collect()] == [(t, len(t)) for t in [*(t for _, t in PAGES), "deep"]]
    assert pagetext.extract_text(pages.limit(0)).count() == 0
