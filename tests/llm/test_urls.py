"""Verdicts on URLs."""

from __future__ import annotations

from lakehold.llm.url_rules import judged

RULES = [("block", "net/"), ("allow", "good.net/en/"), ("block", "shop.com/de/")]


def test_listed_and_mined_rules(spark):
    urls = {0: "http://A.Good.NET/en/1?x=1", 1: "https://a.good.net/de/2", 2: None, 3: "no scheme",
            4: "ftp://x.net", 5: "http://shop.com/de/3#a", 6: "http://badgood.net/en/1", 7: "",
            8: "http://deals.org/spam/1", 9: "http://plain.org/news/1", 10: "http://h?q#f"}
    urls |= {100 + i: f"http://h{i}.net/spam/{i}" for i in range(50)}
    urls |= {200 + i: f"http://w{i}.good.net/en/news/{i}" for i in range(50)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in judged(pages, RULES).collect()}
    assert len(found) == len(urls)
    assert (found[0].host, found[0].path, found[0].rule) == ("a.good.net", "/en/1", "good.net/en/")
    assert (found[1].rule, found[1].verdict) == ("net/", "block")
    assert [(found[i].host, found[i].path) for i in (2, 3, 7)] == [("", "")] * 3
    assert (found[4].host, found[4].path, found[4].rule) == ("x.net", "", None)
    assert (found[5].rule, found[6].rule) == ("shop.com/de/", "net/")
    assert (found[8].verdict, found[9].verdict) == ("block", "allow")
    assert (found[10].host, found[10].path) == ("h", "")
    assert judged(pages.limit(0), RULES).count() == 0
