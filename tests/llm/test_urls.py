from brasa.llm import urls


def brute(url):
    rest = (url or "").split("://", 1)[1:] or [None]
    if rest[0] is None:
        return "", "", None, "allow"
    whole = rest[0].split("#")[0].split("?")[0]
    host, slash, path = whole.partition("/")
    host, path = host.lower(), slash + path
    fits = [r for r in urls.RULES if ("." + host).endswith("." + r[1].split("/")[0]) and path.startswith(r[1][r[1].index("/") :])]
    verdict, rule = max(fits, key=lambda r: len(r[1]), default=("allow", None))
    return host, path, rule, verdict


def test_longest_rule_decides(spark):
    made_up = [None, "", "no scheme/x", "://", "http://ORG/", "http://org", "https://a.example.org/es/9", "https://example.org/es", "https://example.org/en/12.html?x=/es/", "https://badexample.org/en/1"]
    made_up += ["http://x.com/fr/1#a", "http://x.com/de/", "http://com/de/..", "http://a.b?c://d/e", "http://x.com:80/de/1", "http://.org/a", "x" * 5000 + "://y.org/" + "z/" * 5000]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(made_up)] + [(None, made_up[4], None)], "page_id long, url string, host string")
    out = urls.judge_urls(pages)
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert [(r.host, r.path, r.rule, r.verdict) for r in out.collect()] == [brute(u) for u in [*made_up, made_up[4]]]
    assert urls.judge_urls(pages.limit(0)).count() == 0
