"""URL verdicts against a scan of all rules, over URLs made up here."""

import itertools
import re

from churnlake.llm import url_filters

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("net", "", "block"),
         ("net", "", "allow"), ("a.b.net", "/x", "allow"), ("", "", None), ("com", None, "allow"), ("q", "/é", "block")]
HOSTS = ["example.org", "EXAMPLE.org", "www.example.org", "badexample.org", "org", "a.b.net", "z.a.b.net", "b.net:80",
         "com.", ".com", "user@x.com", "q", "", "a." * 3000 + "net"]
PATHS = ["", "/", "/es/", "/es", "/en/1", "/en/123?x=/es/", "/en/2#a", "/x/y", "/é/", "?/es/", "/" + "p" * 5000, "/a\nb"]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + (p or "")), len(h), v, h.lower() + (p or "")) for h, p, v in RULES if v
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_equal_a_scan_of_all_rules(spark):
    urls = [f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)]
    urls += [None, "", "example.org/es/", "://net", "a\nb://net/x", "x://y.net://z.org/", urls[3], urls[3]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r[0]: tuple(r[1:]) for r in url_filters.judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_filters.judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in url_filters.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_no_python_in_the_plan(spark):
    pages = spark.range(3).selectExpr("id AS page_id", "'http://a.org/' AS url")
    rules = spark.sql("SELECT 'org' AS host, '/' AS path, 'block' AS verdict")
    plan = url_filters.judge_urls(pages, rules)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
