import re

import pytest
from mercata.llm.url_filter import RULES, filter_urls, rule_table

URLS = [
    None, "", "no scheme", "://", "http://", "http://COM/", "https://com", "http://example.com/en/x?y=/en/#z", "http://www.Example.com/en/", "http://a.www.example.com/en/1",
    "http://wwww.example.com/en/1", "http://example.com/en", "http://notexample.com/en/", "http://x.net/es/1", "http://net/fr/", "http://x.net/FR/", "http://x.net/de/",
    "http://a..com/", "http://.com/", "http://com./", "http://com:80/", "x://a.net/es/ http://b.com/", "//x.com/a://b.net/fr/q", "http://é.com/ü#", "http://b.com?q=/en/", "\n://q.net/es/\n",
]


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in rules:
        own, slash, tail = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + tail):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules[rule] if rule else "allow"


@pytest.mark.parametrize("rules", [RULES, {}, {"com": "block", "b.com/": "allow"}, {f"h{i}.net/": ("allow", "block")[i % 2] for i in range(40)}])
def test_verdicts_equal_trying_every_rule(spark, rules):
    urls = URLS + [f"http://h{i % 90}.h{i % 50}.net/{i}" for i in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = rule_table(spark, rules) if rules else spark.createDataFrame([], "rule string, verdict string")
    found = filter_urls(pages, table, ["page_id"]).collect()
    assert len(found) == len(urls)
    for r in found:
        assert tuple(r)[1:] == plain_verdict(urls[r.page_id], rules), urls[r.page_id]


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), rule_table(spark, RULES), ["page_id"]).count() == 0


def test_clashing_columns_repeated_rows_and_hosts_of_many_labels(spark):
    urls = ["http://" + "a." * 15000 + "example.com/en/x", "http://example.net/fr/", "http://example.net/fr/", None]
    pages = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(urls)], "page_id long, url string, host string, keys string")
    found = filter_urls(pages, rule_table(spark, RULES), ["page_id", "host", "keys", "url"]).orderBy("page_id").collect()
    assert [(r["keys"], r.rule, r.verdict) for r in found] == [
        ("mine", "example.com/en/", "block"), ("mine", "net/fr/", "block"), ("mine", "net/fr/", "block"), ("mine", None, "allow")]
    assert [r.url for r in found] == urls and found[1].host == "example.net"
