"""URLs that no rule names are judged by models of those that rules decide. All are made up."""

import random

from shelfscope.llm.url_filter import UrlRule, filter_urls


def test_unseen_urls_of_both_kinds_are_told_apart(spark):
    rng = random.Random(9)
    good = lambda host: f"https://{host}/" + "-".join(rng.choices("guide notes history garden music".split(), k=4))
    bad = lambda host: f"https://{host}/" + "".join(rng.choices("win cash bonus 777 xxx bet".split(), k=4))
    rows = [(k, kind, make(host), "t") for kind, make, host in (
        ("good", good, "fine.org"), ("bad", bad, "spam.net"), ("new good", good, "other.com"), ("new bad", bad, "other.com"))
        for k in range(150)]
    urls = spark.createDataFrame(rows, "page_id int, kind string, url string, _text string")
    found = filter_urls(urls, [UrlRule("allow", "fine.org"), UrlRule("block", "spam.net")])
    assert {"_text", "verdict"} <= set(found.columns)
    verdicts = [(r.kind, r.verdict) for r in found.collect()]
    for kind, verdict in (("new good", "allow"), ("new bad", "block")):
        assert verdicts.count((kind, verdict)) >= 0.9 * 150
