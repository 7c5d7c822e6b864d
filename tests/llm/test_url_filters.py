"""URL verdicts compared with trying every rule on every URL."""

import re

from starweave.llm.url_filters import AD_RULES, SITE_RULES, judge_urls

URLS = [None, "", "no scheme.com/en/", "http://example.com/en/1?x=/es/", "https://WWW.Example.com/en/2#a", "ftp://a.b.com", "http://com/",
        "http://example.comx/en/", "http://notexample.com/en/", "x://news.net/es/3", "x://news.net/ES/3", "http://news.net?/fr/", "http://net/fr/",
        "http://ads-track.example.org/en/5", "http://my.ads.shop.org/x", "http://loads.org/x", "a://b://c.com/", "://pixel.io/\n", "http://é.net/fr/ü",
        "http://tracker.com/x", "http:///com/", "http://x.org/" + "a/" * 20_000]


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [r for r in SITE_RULES for h, p in [r.pattern.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    if fits:
        best = max(fits, key=lambda r: len(r.pattern))
        return host, path, best.pattern, best.action
    blocked = any(re.match(r.regex, host + path) for r in AD_RULES)
    return host, path, None, "block" if blocked else "allow"


def test_verdicts_equal_all_rules_on_all_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[3], "x"), (3, URLS[3], "x")],
                                  "page_id long, url string, host string")
    out = judge_urls(pages, SITE_RULES + AD_RULES).collect()
    assert len(out) == len(URLS) + 2
    assert all(tuple(r)[1:] == plain(URLS[3 if r.page_id is None else r.page_id]) for r in out)
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0
