"""URL rules by hand-made cases, the model by hosts that it has not seen."""

from __future__ import annotations

from gtmforge.llm.url_filter import judge_urls

CASES = [  # url, host, path, rule, verdict (None: the model's)
    ("http://a.net/x?q=/en/", "a.net", "/x", "net/", "block"),
    ("https://WWW.Example.NET/en/5#top", "www.example.net", "/en/5", "example.net/en/", "allow"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://myexample.net/en/5", "myexample.net", "/en/5", "net/", "block"),
    ("https://b.example.com/de/9", "b.example.com", "/de/9", "example.com/de/", "block"),
    ("https://b.example.com/DE/9", "b.example.com", "/DE/9", None, None),
    ("ftp://x.org/fr/://y.net/", "x.org", "/fr/://y.net/", "org/fr/", "allow"),
    ("http://planet", "planet", "", None, None),
    ("http://net?x", "net", "", None, None),
    ("İ://İ.ORG/fr/", "İ.org", "/fr/", "org/fr/", "allow"),
    ("no scheme.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(CASES)], "page_id int, url string, host string")
    for row in judge_urls(pages).collect():
        _, host, path, rule, verdict = CASES[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_model_on_unseen_hosts(spark):
    unwanted = ["casino-star.example", "super-bets.example", "pills-shop.example", "adult-club.example", "spam-blog.example"]
    wanted = ["bakery.example", "blog.mountains.example", "www.orchestra.example", "m.physics.example", "garden.example"]
    pages = spark.createDataFrame([(h, f"https://{h}/en/41") for h in [*unwanted, *wanted]], "page_id string, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert sum(found[h] == "block" for h in unwanted) + sum(found[h] == "allow" for h in wanted) >= 9


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
